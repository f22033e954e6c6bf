"""Server-side operations on large files, using Hadoop filesystem connectors.

PyArrow does not expose these operations. The calling process handles only paths, never file contents.
"""

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_MISSING_CONNECTOR_ERRORS = ("UnsupportedFileSystemException", "ClassNotFoundException")


def _hadoop_fs_package(spark: SparkSession):
    return spark._jvm.org.apache.hadoop.fs


def _to_java_array(
    spark: SparkSession, element_class, values: Sequence[JavaObject]
) -> JavaObject:
    array = spark.sparkContext._gateway.new_array(element_class, len(values))
    for index, value in enumerate(values):
        array[index] = value
    return array


def path_of(spark: SparkSession, uri: str) -> JavaObject:
    """Return the Hadoop `Path` for `uri`."""
    return _hadoop_fs_package(spark).Path(uri)


def filesystem_of(spark: SparkSession, uri: str) -> JavaObject:
    """Return the Hadoop `FileSystem` for `uri`."""
    return path_of(spark, uri).getFileSystem(spark._jsc.hadoopConfiguration())


def has_connector(spark: SparkSession, uri: str) -> bool:
    """Check whether a Hadoop connector is installed for `uri`."""
    try:
        filesystem_of(spark, uri)
    except Py4JJavaError as error:
        if any(
            name in error.java_exception.toString()
            for name in _MISSING_CONNECTOR_ERRORS
        ):
            return False
        raise
    return True


def resolve_mount(spark: SparkSession, uri: str) -> str:
    """Resolve `uri` through the mount table. Trailing segments need not exist and may contain a glob pattern."""
    path = path_of(spark, uri)
    filesystem, suffix = filesystem_of(spark, uri), ""
    while not path.isRoot() and not filesystem.exists(path):
        path, suffix = path.getParent(), f"/{path.getName()}{suffix}"
    return filesystem.resolvePath(path).toString().rstrip("/") + suffix


def can_concatenate(spark: SparkSession, folder: str) -> bool:
    """Check whether `folder` has a connector that supports `concatenate`, such as the HDFS connector."""
    if not has_connector(spark, folder):
        return False
    return filesystem_of(spark, folder).hasPathCapability(
        path_of(spark, folder), "fs.capability.paths.concat"
    )


def concatenate(spark: SparkSession, parts: Sequence[str], target: str) -> None:
    """Concatenate `parts` into a new file `target` in the same folder. Parts must be non-empty and may be deleted."""
    filesystem = filesystem_of(spark, target)
    path = path_of(spark, target)
    filesystem.create(path, False).close()
    filesystem.concat(
        path,
        _to_java_array(
            spark,
            _hadoop_fs_package(spark).Path,
            [path_of(spark, part) for part in parts],
        ),
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file of any size, overwriting `target`. Object stores use a multipart copy."""
    hadoop = _hadoop_fs_package(spark)
    src = path_of(spark, source)
    dst = path_of(spark, target)
    overwrite = _to_java_array(
        spark, hadoop.Options.Rename, [hadoop.Options.Rename.OVERWRITE]
    )
    hadoop.FileContext.getFileContext(
        src.toUri(), spark._jsc.hadoopConfiguration()
    ).rename(src, dst, overwrite)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file like `rename`, without requiring FileContext support. Atomic only on some filesystems."""
    hadoop = _hadoop_fs_package(spark)
    overwrite = _to_java_array(
        spark, hadoop.Options.Rename, [hadoop.Options.Rename.OVERWRITE]
    )
    hadoop.FileUtil.rename(
        filesystem_of(spark, source),
        path_of(spark, source),
        path_of(spark, target),
        overwrite,
    )
