"""Helpers for comparing results and for building small datasets."""

import contextlib
import errno
import functools
import io
import math
import os
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadbay import storage
from loadbay.sources.datasets import SCHEMAS


def require_data_folder(scale: str) -> str:
    """Return the shared data directory for a scale factor, or skip the test if TEST_DATA_DIR is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_cases_concurrently(
    request, spark: SparkSession, test: Callable, check: Callable
) -> dict[object, Future]:
    """Run `check` on the parameter of each selected case of `test`. Small jobs mostly wait, so use a thread pool."""
    cases = [
        item.callspec.params for item in request.session.items if item.function is test
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            value: pool.submit(inheritable_thread_target(spark)(check), value)
            for case in cases
            for value in case.values()
        }


def unset_checkpoint_folder(
    spark: SparkSession, patch: pytest.MonkeyPatch, warehouse: str | None = None
) -> None:
    """Make the session look as if it had been started without ``spark.checkpoint.dir``, and with `warehouse`."""
    get = spark.conf.get
    overrides = {
        "spark.checkpoint.dir": None,
        "spark.sql.warehouse.dir": warehouse or get("spark.sql.warehouse.dir"),
    }
    patch.setattr(
        spark.conf,
        "get",
        lambda key, *default: (
            overrides[key] if key in overrides else get(key, *default)
        ),
    )
    patch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)


def make_hadoop_only_uri(
    spark: SparkSession, folder: Path, scheme: str = "lake"
) -> str:
    """Return a URI for the local `folder` that only Hadoop resolves, using ``viewfs`` or the test scheme ``lake``."""
    mount_table = f"store{uuid.uuid4().hex}"
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(
        "fs.lake.impl", "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme"
    )
    hadoop_conf.set(f"fs.viewfs.mounttable.{mount_table}.link./shared", folder.as_uri())
    return f"{scheme}://{mount_table}/shared"


def patch_shared_folders(
    spark: SparkSession, patch: pytest.MonkeyPatch, checkpoints: str, warehouse: str
) -> None:
    """Patch the session to report the given checkpoint and warehouse directories."""
    get = spark.conf.get
    overrides = {
        "spark.checkpoint.dir": checkpoints,
        "spark.sql.warehouse.dir": warehouse,
    }
    patch.setattr(
        spark.conf,
        "get",
        lambda key, *default: (
            overrides[key] if key in overrides else get(key, *default)
        ),
    )


def _make_failing_stub(error_code: int) -> Callable:
    def raise_os_error(*args):
        raise OSError(error_code, os.strerror(error_code))

    return raise_os_error


def disable_hard_links(
    patch: pytest.MonkeyPatch, error_code: int = errno.ENOTSUP
) -> None:
    """Simulate a mount where creating a hard link fails with `error_code`."""
    patch.setattr(os, "link", _make_failing_stub(error_code))


def disable_random_writes(patch: pytest.MonkeyPatch) -> None:
    """Simulate a mount that supports only sequential writes. Also applies inside Spark tasks."""
    patch.setattr(storage, "write_at", _make_failing_stub(errno.ENOTSUP))


def _get_cursor(data_dir: str):
    return _connect_database(data_dir).cursor()


@functools.cache
def _connect_database(data_dir: str):
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    return _get_cursor(data_dir).sql(sql).fetchall()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as plain tuples, with timestamps in UTC regardless of the system time zone."""
    columns = [
        map(_normalize_value, column.to_pylist()) for column in df.toArrow().columns
    ]
    return list(zip(*columns))


def _row_sort_key(row: tuple) -> list:
    return [
        f"{value:z.6f}" if isinstance(value, float) else repr(value) for value in row
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that `df` contains exactly the `expected` rows, including duplicates, in any order."""
    actual = sorted(collect_rows(df), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"got {got!r:.400}, not {want!r:.400}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    assert df.columns == _get_cursor(data_dir).sql(sql).columns
    assert_rows(df, run_sql(data_dir, sql))


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_datasets(folder: Path, **datasets: Iterable[tuple]) -> str:
    """Write every dataset to `folder` as Parquet and return its path. Unspecified datasets are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(datasets.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_answer(
    id,
    owner="u",
    date="2019-01-01T00:00:00Z",
    score="1",
    parent=None,
    landed="2019-06-01",
    body="",
):
    return id, owner, date, parent, score, body, datetime.fromisoformat(landed)


def make_question(
    id,
    owner="u",
    date="2019-01-01T00:00:00Z",
    score="1",
    closed=None,
    landed="2019-06-01",
    text=("", ""),
):
    return id, owner, date, closed, score, *text, datetime.fromisoformat(landed)


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def write_files(root: Path, files: Mapping[str, str | bytes]) -> str:
    root.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def read_files(root: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def list_table_names(spark: SparkSession, database: str) -> list[str]:
    return sorted(
        row.tableName for row in spark.sql(f"SHOW TABLES IN {database}").collect()
    )
