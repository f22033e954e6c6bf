"""Adapter for filesystems supported by Spark's Hadoop connectors but not PyArrow, such as HDFS without libhdfs.

Connectors can only be called from the driver, so use this for directories, listings and commit files, not bulk data.
"""

import io
import posixpath
from collections.abc import Iterator
from contextlib import closing, contextmanager

import pyarrow as pa
from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.errors import PySparkRuntimeError
from pyspark.sql import SparkSession

from loadbay.sinks import connectors


@contextmanager
def _translate_file_not_found(uri: str) -> Iterator[None]:
    try:
        yield
    except Py4JJavaError as error:
        if "FileNotFoundException" in error.java_exception.toString():
            raise FileNotFoundError(uri) from error
        raise


def _file_info(uri: str, status: JavaObject) -> FileInfo:
    if status.isDirectory():
        return FileInfo(uri, FileType.Directory)
    return FileInfo(uri, FileType.File, size=status.getLen())


class _InputFile(io.RawIOBase):
    def __init__(self, stream: JavaObject, size: int):
        self._stream = stream
        self._size = size
        self._position = 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
                whence
            ]
        )
        return self._position

    def read(self, n_bytes: int = -1) -> bytes:
        if self._position >= self._size:
            return b""
        self._stream.seek(self._position)
        content = bytes(
            self._stream.readNBytes(
                self._size - self._position if n_bytes < 0 else n_bytes
            )
        )
        self._position += len(content)
        return content

    def close(self) -> None:
        if not self.closed:
            self._stream.close()
        super().close()


class HadoopStore:
    """Hadoop-backed implementation of the PyArrow filesystem methods that `storage` uses. Paths are full URIs."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._filesystem = connectors.filesystem_of(spark, root)

    @classmethod
    def connect(cls, root: str) -> "HadoopStore | None":
        """Return the store at `root`, or None if there is no connector or no active session (as on executors)."""
        try:
            spark = SparkSession.active()
        except PySparkRuntimeError:
            return None
        return cls(spark, root) if connectors.has_connector(spark, root) else None

    def get_file_info(self, target: str | FileSelector) -> FileInfo | list[FileInfo]:
        return (
            self._entries(target.base_dir)
            if isinstance(target, FileSelector)
            else self._describe(target)
        )

    def create_dir(self, uri: str) -> None:
        if not self._filesystem.mkdirs(self._path(uri)):
            raise OSError(f"could not create the folder {uri}")

    def delete_dir(self, uri: str) -> None:
        if not self._filesystem.delete(
            self._path(uri), True
        ) and self._filesystem.exists(self._path(uri)):
            raise OSError(f"could not remove the folder {uri}")

    def move(self, source: str, target: str) -> None:
        with _translate_file_not_found(source):
            connectors.move(self._spark, source, target)

    def open_input_file(self, uri: str) -> pa.NativeFile:
        with _translate_file_not_found(uri):
            size = self._filesystem.getFileStatus(self._path(uri)).getLen()
            return pa.PythonFile(
                _InputFile(self._filesystem.open(self._path(uri)), size), mode="r"
            )

    def open_output_stream(self, uri: str, compression: None = None) -> closing:
        return closing(self._filesystem.create(self._path(uri), False))

    def _path(self, uri: str) -> JavaObject:
        return connectors.path_of(self._spark, uri)

    def _describe(self, uri: str) -> FileInfo:
        try:
            with _translate_file_not_found(uri):
                return _file_info(uri, self._filesystem.getFileStatus(self._path(uri)))
        except FileNotFoundError:
            return FileInfo(uri, FileType.NotFound)

    def _entries(self, directory: str) -> list[FileInfo]:
        try:
            with _translate_file_not_found(directory):
                statuses = self._filesystem.listStatus(self._path(directory))
        except FileNotFoundError:
            return []
        return [
            _file_info(posixpath.join(directory, status.getPath().getName()), status)
            for status in statuses
        ]
