"""Spark session helpers and shared scratch storage for intermediate results."""

import functools
import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from loadbay import storage
from loadbay.sinks import connectors

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 shuffle partitions Spark reports average block sizes, which would hide data skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Share the codegen cache across sessions and enlarge it so multi-step jobs and streams can reuse generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
MAX_CONCURRENT_JOBS = 8


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended configuration. The library also works with any other session."""
    builder = SparkSession.builder.appName("loadbay").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@functools.lru_cache(maxsize=8)
def _default_filesystem(spark: SparkSession) -> str:
    return spark.sql("SET fs.defaultFS").first().value


def _qualify_path(spark: SparkSession, path: str) -> str:
    if storage.is_uri(path):
        return path.rstrip("/")
    default_fs = _default_filesystem(spark)
    if default_fs.startswith("file:"):
        return f"file://{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(f"a path on {default_fs} must be absolute: {path!r}")
    return default_fs.rstrip("/") + path.rstrip("/")


def qualify(spark: SparkSession, path: str | os.PathLike) -> str:
    """Return the fully qualified URI of `path`, so that Spark and Python tasks resolve it to the same location.

    A ``viewfs`` path that tasks cannot open is resolved to its underlying filesystem.
    """
    uri = _qualify_path(spark, os.fspath(path))
    if uri.startswith("viewfs:") and not storage.is_pyarrow_supported(uri):
        return connectors.resolve_mount(spark, uri)
    return uri


@functools.lru_cache(maxsize=8)
def _is_shared(spark: SparkSession, folder: str) -> bool:
    """Check whether executors can see the driver's writes to `folder`. A mounted path may be local to each node."""
    if not storage.is_mounted(folder):
        return True
    sc = spark.sparkContext
    with storage.fresh_folder(folder, ".probe-") as probe:
        paths_rdd = sc.parallelize(
            [storage.resolve_filesystem(probe)[1]] * sc.defaultParallelism
        )
        return all(paths_rdd.map(os.path.isdir).collect())


def _shared_warehouse(spark: SparkSession) -> str | None:
    configured_path = spark.conf.get("spark.sql.warehouse.dir", None)
    warehouse = configured_path and qualify(spark, configured_path)
    return warehouse if warehouse and _is_shared(spark, warehouse) else None


def get_shared_folder(spark: SparkSession) -> str:
    """This application's part of the folder named by ``spark.checkpoint.dir``, which outlives executors.

    All machines must reach the folder, as for Spark's own checkpoints. A plain path is on the default filesystem.
    If none is named, a local session gets a temporary folder, and a cluster uses its warehouse if tasks reach it.
    The warehouse also stands in if tasks can open files there and not in the named folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None and sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="loadbay-")
        sc.setCheckpointDir(folder)
    folder = qualify(spark, folder) if folder else _shared_warehouse(spark)
    if folder is None:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    if not storage.is_pyarrow_supported(folder):
        warehouse = _shared_warehouse(spark)
        if warehouse and storage.is_pyarrow_supported(warehouse):
            folder = warehouse
    return f"{folder}/loadbay-{sc.applicationId}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, for output with no caller-specified destination."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def create_scratch_database(spark: SparkSession, label: str) -> str:
    """Create an empty database in the shared folder and return its name."""
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {{folder}}",
        folder=new_scratch_path(spark, label),
    )
    return name


def materialize(
    rows: DataFrame, base_folder: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` as Parquet under `base_folder` (the shared folder by default) and read them back.

    This truncates the lineage and survives executor loss. It also gives the planner accurate size statistics,
    whereas a checkpoint keeps the original estimate, which can cause an oversized broadcast if it is wrong.
    """
    spark = rows.sparkSession
    folder = f"{base_folder or get_shared_folder(spark)}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(folder, partitionBy=list(partition_by) or None)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    return materialized_df.select(*rows.columns) if partition_by else materialized_df


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager that creates a subfolder of the shared folder and deletes it on exit."""
    return storage.fresh_folder(get_shared_folder(spark), "work-")


def run_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` for each item in a thread pool. Any failure is raised after all jobs have finished."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def using_settings(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
