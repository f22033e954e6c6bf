"""File listings as DataFrames of `object_name`, `path` and `n_bytes`.

Spark's ``binaryFile`` source skips empty files and names that start with ``_`` or ``.``, and holds the
whole listing on the driver. This module includes every file, and lists all but small folders on executors.
Storage that tasks cannot open directly is listed on the driver through its Hadoop connector.
"""

import itertools
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay import storage
from loadbay.functions.text import matches
from loadbay.operators.tasks import flat_map
from loadbay.session import materialize, qualify, new_scratch_path
from loadbay.sources.patterns import parse_pattern

# Folders down to this depth are distributed across tasks; deeper ones are walked by the task that finds them.
FAN_OUT_DEPTH = 2
BYTES_PER_TASK = 128 << 20
# Opening a file costs about as much as reading this many bytes.
OPEN_COST_BYTES = 64 << 10
MAX_TASKS = 200_000
MIN_RANGE_BYTES = 4 << 20
# A mounted folder with at most this many files is listed on the driver, which saves several Spark jobs.
FEW_FILES = 10_000

_ENTRY_SCHEMA = "object_name string, n_bytes bigint"
LISTING_SCHEMA = f"{_ENTRY_SCHEMA}, path string"
_STAGING_NAME_PATTERN = re.compile(re.escape(storage.STAGING_PREFIX) + "[0-9a-f]{32}")


def _walk(
    root: str, folder: str, prefix: str, descend: bool
) -> Iterator[tuple[str, int | None]]:
    """Yield the name and size of each file in `folder` that matches `prefix`.

    Subfolders that may contain matches are walked if `descend` is set, and otherwise yielded with a size of None.
    """
    for base_name, n_bytes in storage.scan_folder(f"{root}/{folder}".removesuffix("/")):
        name = folder + base_name
        if n_bytes is not None:
            if name.startswith(prefix):
                yield name, n_bytes
        elif (
            name.startswith(prefix) or prefix.startswith(f"{name}/")
        ) and not _STAGING_NAME_PATTERN.fullmatch(base_name):
            yield from (
                _walk(root, f"{name}/", prefix, descend)
                if descend
                else [(f"{name}/", None)]
            )


def _expand_folders(
    entries: DataFrame, root: str, prefix: str, descend: bool
) -> DataFrame:
    def expand_entry(object_name: str, n_bytes: int | None):
        return (
            _walk(root, object_name, prefix, descend)
            if n_bytes is None
            else [(object_name, n_bytes)]
        )

    return flat_map(entries, expand_entry, _ENTRY_SCHEMA)


def _list_by_connector(
    spark: SparkSession, root: str, prefix: str, recursive: bool
) -> DataFrame:
    """Walk `root` on the driver, writing the listing to scratch storage in batches to limit memory use."""
    files = (
        entry
        for entry in _walk(root, "", prefix, descend=recursive)
        if entry[1] is not None
    )
    scratch_path = new_scratch_path(spark, "listing")
    storage.make_folder(scratch_path)
    for batch in itertools.batched(files, FEW_FILES):
        create_listing(spark, root, list(batch)).write.parquet(
            scratch_path, mode="append"
        )
    return spark.read.schema(LISTING_SCHEMA).parquet(scratch_path)


def list_files(
    spark: SparkSession,
    root: str,
    prefix: str = "",
    recursive: bool = True,
    missing_ok: bool = False,
) -> DataFrame:
    """List the files under `root` whose relative path starts with `prefix`, without reading their contents.

    As in an object store, the prefix is a literal string: ``data`` also matches ``data2/x`` and ``data_x``.
    Folders that cannot match are pruned. The listing is materialized once, so downstream steps and
    retried tasks all see the same files. Raises `FileNotFoundError` if `root` is not a folder, unless
    `missing_ok` is set.
    """
    root = qualify(spark, root)
    if not missing_ok and storage.get_file_info(root).type != FileType.Directory:
        raise FileNotFoundError(f"there is no folder at {root}")
    if not storage.is_pyarrow_supported(root):
        return _list_by_connector(spark, root, prefix, recursive)
    if storage.is_mounted(root):
        first_entries = list(
            itertools.islice(_walk(root, "", prefix, descend=recursive), FEW_FILES + 1)
        )
        if len(first_entries) <= FEW_FILES:
            return create_listing(
                spark, root, [entry for entry in first_entries if entry[1] is not None]
            )
    root_entry = spark.range(1, numPartitions=1).selectExpr(
        "'' AS object_name", "bigint(NULL) AS n_bytes"
    )
    entries = _expand_folders(root_entry, root, prefix, descend=False)
    for depth in range(1, FAN_OUT_DEPTH + 1) if recursive else ():
        repartitioned = entries.repartition(
            spark.sparkContext.defaultParallelism, "object_name"
        )
        entries = _expand_folders(
            repartitioned, root, prefix, descend=depth == FAN_OUT_DEPTH
        )
    return with_paths(materialize(entries.filter("n_bytes IS NOT NULL")), root)


def create_listing(
    spark: SparkSession, root: str, files: list[tuple[str, int]]
) -> DataFrame:
    """Create a listing from a small list of (name, size) pairs for files under `root`."""
    names = pa.array([name for name, _ in files], pa.string())
    sizes = pa.array([n for _, n in files], pa.int64())
    return with_paths(
        spark.createDataFrame(pa.table({"object_name": names, "n_bytes": sizes})), root
    )


def list_matching_files(
    spark: SparkSession, pattern: str, missing_ok: bool = False
) -> DataFrame:
    """List a single file, a folder (recursively), or the files matching a glob pattern.

    A wildcard in the last segment matches file names only, not the contents of matching folders. Raises
    `FileNotFoundError` if the file or folder does not exist or nothing matches, unless `missing_ok` is set.
    """
    pattern = qualify(spark, pattern)
    literal, regex, files_only = parse_pattern(pattern)
    root, _, prefix = literal.rpartition("/")
    if not regex:
        file_info = storage.get_file_info(literal)
        if file_info.is_file:
            return create_listing(spark, root, [(prefix, file_info.size)])
        return list_files(spark, literal, missing_ok=missing_ok)
    candidates = list_files(
        spark,
        root,
        prefix,
        recursive=pattern.count("/") > literal.count("/"),
        missing_ok=True,
    )
    files = candidates.filter(
        matches(
            "object_name",
            f"(?s){re.escape(prefix)}{regex}{'' if files_only else '(?:/.*)?'}",
        )
    )
    if not missing_ok and files.isEmpty():
        raise FileNotFoundError(f"no file matches {pattern}")
    return files


def with_paths(objects: DataFrame, root: str) -> DataFrame:
    """Add a `path` column with the fully qualified path of each `object_name` under `root`."""
    root = qualify(objects.sparkSession, root)
    return objects.withColumn("path", F.concat(F.lit(f"{root}/"), "object_name"))


def find_file(spark: SparkSession, root: str, substring: str) -> str | None:
    """Return the path of the lexicographically first top-level file whose name contains `substring`, or None."""
    candidates = list_files(spark, root, recursive=False).filter(
        F.col("object_name").contains(substring)
    )
    return candidates.agg(F.min("path")).first()[0]


class Workload(NamedTuple):
    """File statistics for a listing, used to size tasks because Spark cannot infer the I/O cost from its rows."""

    n_files: int
    n_bytes: int
    largest: int

    def range_bytes(self, spark: SparkSession, max_bytes: int) -> int:
        """Return a byte range size that keeps all cores busy, capped at `max_bytes`."""
        return min(
            max(
                math.ceil(self.n_bytes / spark.sparkContext.defaultParallelism),
                MIN_RANGE_BYTES,
            ),
            max_bytes,
        )

    def n_tasks(self, spark: SparkSession, range_bytes: int | None = None) -> int:
        """Return the number of tasks for processing the files, either whole or split into ranges of `range_bytes`."""
        n_splits = self.n_files + (self.n_bytes // range_bytes if range_bytes else 0)
        tasks_by_size = math.ceil(
            (self.n_bytes + n_splits * OPEN_COST_BYTES) / BYTES_PER_TASK
        )
        return max(
            1,
            min(
                n_splits,
                MAX_TASKS,
                max(tasks_by_size, spark.sparkContext.defaultParallelism),
            ),
        )


def measure_workload(files: DataFrame) -> Workload:
    """Compute the file count, total size and largest file size of a listing."""
    return Workload(
        *files.selectExpr(
            "count(*)", "nvl(sum(n_bytes), 0)", "nvl(max(n_bytes), 0)"
        ).first()
    )


def split_into_byte_ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    """Split each listed file into one row per [`start`, `stop`) byte range. Empty files produce no rows."""
    starts = files.filter("n_bytes > 0").selectExpr(
        "*", f"explode(sequence(0L, n_bytes - 1, {range_bytes})) AS start"
    )
    return starts.selectExpr("*", f"least(start + {range_bytes}, n_bytes) AS stop")
