"""Byte-level file I/O for operations that Spark's readers and writers do not cover.

Paths are Spark-style URIs (``s3a://bucket/a b.csv``, not percent-encoded).
`loadbay.session.qualify` converts a plain path to a URI. All functions also work inside tasks, on any filesystem
that PyArrow supports. The driver falls back to Spark's Hadoop connectors for other filesystems.
Credentials come from the process environment and are never passed as arguments.
``sftp://`` URIs require the optional packages fsspec and paramiko.
"""

from __future__ import annotations

import errno
import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from typing import TYPE_CHECKING

from pyarrow import ArrowException, NativeFile
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import TaskContext

if TYPE_CHECKING:
    from loadbay.hadoop_store import HadoopStore

CHUNK_BYTES = 8 << 20
# Name prefix of the staging folders that hold files until they are fully written.
STAGING_PREFIX = ".incoming-"

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]+):(?://(?P<authority>[^/]*))?(?P<path>/.*|)",
    re.DOTALL,
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "sftp": "fsspec+sftp"}
_HARD_LINK_UNSUPPORTED_ERRNOS = {
    errno.EPERM,
    errno.ENOSYS,
    errno.ENOTSUP,
    errno.EOPNOTSUPP,
}


class _ConnectionCache(dict[str, tuple["FileSystem | HadoopStore", str]]):
    """Filesystem connections keyed by root URI. Pickles as an empty dict, so connections are not shipped to tasks."""

    def __reduce__(self):
        return dict, ()


_connection_cache = _ConnectionCache()


def is_uri(path: str) -> bool:
    """Return whether `path` is a URI with a filesystem scheme."""
    return _URI_PATTERN.fullmatch(path) is not None


def _connect(scheme: str, authority: str) -> tuple[FileSystem | HadoopStore, str]:
    try:
        return FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        )
    except (ArrowException, OSError) as error:
        root_uri = f"{scheme}://{authority}/"
        if TaskContext.get() is None:
            # Import locally because this module's globals are serialized with its tasks.
            from loadbay.hadoop_store import HadoopStore

            if store := HadoopStore.connect(root_uri):
                return store, root_uri
        error.add_note(
            f"Tasks that handle files need a store that PyArrow opens, and it cannot open {root_uri}"
        )
        raise


def resolve_filesystem(uri: str) -> tuple[FileSystem | HadoopStore, str]:
    """Return the filesystem for `uri` and the path within it. Connections are cached."""
    match = _URI_PATTERN.fullmatch(uri)
    if match is None:
        raise ValueError(f"not a full URI: {uri!r}")
    if match["scheme"] == "file":
        return LocalFileSystem(), match["path"]
    scheme = match["scheme"]
    authority = match["authority"] or ""
    root_uri = f"{scheme}://{authority}/"
    if root_uri not in _connection_cache:
        _connection_cache[root_uri] = _connect(scheme, authority)
    filesystem, base_path = _connection_cache[root_uri]
    return filesystem, base_path.rstrip("/") + match["path"]


def is_pyarrow_supported(uri: str) -> bool:
    """Return whether PyArrow supports the filesystem of `uri`, which is required for file access inside tasks."""
    return isinstance(resolve_filesystem(uri)[0], FileSystem)


def get_file_info(uri: str) -> FileInfo:
    """Return the file type and size of `uri`."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.get_file_info(path)


def list_folder(folder: str) -> list[FileInfo]:
    """List `folder` non-recursively. Return an empty list if it does not exist."""
    filesystem, path = resolve_filesystem(folder)
    return filesystem.get_file_info(FileSelector(path, allow_not_found=True))


def scan_folder(folder: str) -> Iterator[tuple[str, int | None]]:
    """Yield (name, size) for each direct child of `folder`. The size is None for subfolders.

    Mounted folders are streamed regardless of entry count. Other filesystems load the full listing at once.
    """
    if not is_mounted(folder):
        yield from (
            (e.base_name, e.size)
            for e in list_folder(folder)
            if e.type in (FileType.File, FileType.Directory)
        )
        return
    with suppress(FileNotFoundError, NotADirectoryError), os.scandir(
        resolve_filesystem(folder)[1] or "/"
    ) as entries:
        for entry in entries:
            with suppress(FileNotFoundError):
                if entry.is_dir() or entry.is_file():
                    yield entry.name, None if entry.is_dir() else entry.stat().st_size


def open_file(uri: str) -> NativeFile:
    """Open a file for random-access reads, without decompression."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def read_chunks(uri: str, start: int = 0, stop: int | None = None) -> Iterator[bytes]:
    """Read a file or a byte range in chunks, so memory usage is independent of file size."""
    with open_file(uri) as file:
        stop = file.size() if stop is None else min(stop, file.size())
        for offset in range(start, stop, CHUNK_BYTES):
            yield file.read_at(min(CHUNK_BYTES, stop - offset), offset)


def make_folder(uri: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, path = resolve_filesystem(uri)
    filesystem.create_dir(path)


def move(source: str, target: str) -> None:
    """Rename a file within one filesystem, overwriting `target` if it exists."""
    filesystem, path = resolve_filesystem(source)
    filesystem.move(path, resolve_filesystem(target)[1])


def _try_hard_link(source: str, target: str) -> bool:
    """Hard-link a mounted file. Return False if unsupported, as on many network shares and mounted buckets."""
    try:
        os.link(resolve_filesystem(source)[1], resolve_filesystem(target)[1])
    except OSError as error:
        if error.errno in _HARD_LINK_UNSUPPORTED_ERRNOS:
            return False
        raise
    return True


def commit_file(source: str, target: str) -> None:
    """Commit a fully written file to `target`, or raise `FileExistsError` if `target` exists.

    This is atomic on mounted filesystems with hard links. Elsewhere it is an existence check followed by a rename.
    """
    if is_mounted(target) and _try_hard_link(source, target):
        return
    if get_file_info(target).type != FileType.NotFound:
        raise FileExistsError(target)
    move(source, target)


def renames_by_copy(uri: str) -> bool:
    """Return whether `uri` is on S3, where a rename is a server-side copy."""
    return uri.startswith(("s3:", "s3a:", "s3n:"))


def write_file(uri: str, chunks: Iterable[bytes], staging_folder: str) -> None:
    """Write to a staging file and move it to `uri` once complete, so a partial file is never visible.

    Each attempt writes to a unique path in `staging_folder`, which must be on the same
    filesystem, so retried and speculative tasks cannot conflict.
    """
    attempt_uri = f"{staging_folder}/attempt-{uuid.uuid4().hex}"
    filesystem, path = resolve_filesystem(attempt_uri)
    with filesystem.open_output_stream(path, compression=None) as output:
        for chunk in chunks:
            output.write(chunk)
    move(attempt_uri, uri)


def is_mounted(uri: str) -> bool:
    """Return whether `uri` is on an OS-mounted filesystem, such as a network share mounted on every node."""
    return uri.startswith("file:")


def write_at(uri: str, offset: int, chunks: Iterable[bytes]) -> None:
    """Write to a mounted file at `offset` without truncating it, creating the file if needed."""
    with open(
        os.open(resolve_filesystem(uri)[1], os.O_WRONLY | os.O_CREAT, 0o666), "wb"
    ) as output:
        output.seek(offset)
        output.writelines(chunks)


def supports_random_writes(folder: str) -> bool:
    """Return whether `write_at` works in the mounted `folder`. Some mounts only allow one sequential write per file."""
    with fresh_folder(folder, STAGING_PREFIX) as probe_folder:
        try:
            write_at(f"{probe_folder}/file", 1, [b"b"])
            write_at(f"{probe_folder}/file", 0, [b"a"])
        except OSError:
            # The error code varies by mount. A real I/O failure will resurface in the subsequent write.
            return False
        return b"".join(read_chunks(f"{probe_folder}/file")) == b"ab"


def parent(uri: str) -> str:
    """Return the parent folder of `uri`."""
    return posixpath.dirname(uri)


@contextmanager
def fresh_folder(parent_folder: str, prefix: str, keep: bool = False) -> Iterator[str]:
    """Create a uniquely named folder in `parent_folder` and delete it on exit.

    With `keep`, it is deleted only if the block raises. This is the library's only way of deleting
    files, so it can never delete anything that the same run did not create.
    """
    folder = f"{parent_folder}/{prefix}{uuid.uuid4().hex}"
    filesystem, path = resolve_filesystem(folder)
    filesystem.create_dir(path)
    should_keep = False
    try:
        yield folder
        should_keep = keep
    finally:
        if not should_keep:
            with suppress(FileNotFoundError):
                filesystem.delete_dir(path)
