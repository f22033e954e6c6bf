"""All-or-nothing replacement of catalog tables.

Spark's overwrite mode deletes the existing data before writing the new data, so a failed job loses
the table's contents, and a table cannot be overwritten by a query that reads from it.
"""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadbay import storage
from loadbay.schemas import conform_to_schema, quoted
from loadbay.session import run_concurrently

VERSIONS_SUFFIX = ".versions"

logger = logging.getLogger(__name__)


def _ensure_database_location(spark: SparkSession, database: str) -> str:
    """Create `database` if it does not exist and return its storage location."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    return unquote(spark.catalog.getDatabase(quoted(database)).locationUri).rstrip("/")


def _unique_table_name(database: str, prefix: str) -> str:
    return f"{quoted(database)}.{prefix}_{uuid.uuid4().hex}"


def _promote_staging_table(
    spark: SparkSession, staging: str, target: str, retired: str
) -> bool:
    """Rename `staging` to `target`. Return True if an existing target was first renamed to `retired`."""
    target_existed = spark.catalog.tableExists(target)
    if target_existed:
        spark.sql(f"ALTER TABLE {target} RENAME TO {retired}")
    try:
        spark.sql(f"ALTER TABLE {staging} RENAME TO {target}")
    except Exception:
        if target_existed:
            spark.sql(f"ALTER TABLE {retired} RENAME TO {target}")
        raise
    return target_existed


def _drop_retired_table(spark: SparkSession, retired: str) -> None:
    """Drop a replaced table from the catalog. Managed tables are kept, since dropping them deletes their files."""
    if spark.catalog.getTable(retired).tableType == "MANAGED":
        logger.warning(
            "The replaced table manages its own files, so it is kept as %s", retired
        )
    else:
        spark.sql(f"DROP TABLE {retired}")


def replace_table(
    df: DataFrame,
    name: str,
    schema: StructType | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Create the table ``[database.]table`` or replace its data and schema, and return the saved table.

    If `schema` is given, `df` is conformed to it and its REQUIRED fields are enforced. `df` may read
    from the table being replaced. On failure, the old table is preserved and the staging table is dropped.
    The swap takes two renames, so new readers may briefly find the table missing.
    """
    spark = df.sparkSession
    database, _, table = name.rpartition(".")
    database = database or spark.catalog.currentDatabase()
    target = f"{quoted(database)}.{quoted(table)}"
    staging = _unique_table_name(database, "staging")
    retired = _unique_table_name(database, "replaced")
    writer = (df if schema is None else conform_to_schema(df, schema)).write.format(
        "parquet"
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)

    versions_path = (
        f"{_ensure_database_location(spark, database)}/{table.lower()}{VERSIONS_SUFFIX}"
    )
    with storage.fresh_folder(versions_path, "version-", keep=True) as folder:
        try:
            writer.saveAsTable(staging, mode="append", path=folder)
            replaced = _promote_staging_table(spark, staging, target, retired)
        except Exception:
            spark.sql(f"DROP TABLE IF EXISTS {staging}")
            raise
    if replaced:
        _drop_retired_table(spark, retired)
    return spark.table(target)


def replace_tables(
    spark: SparkSession, database: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Run `replace_table` concurrently for each entry in `tables`. Each succeeds or fails independently."""
    saved_dfs = run_concurrently(
        spark, lambda name: replace_table(tables[name], f"{database}.{name}"), tables
    )
    return dict(zip(tables, saved_dfs))


def save_query_as_table(spark: SparkSession, query: str, destination: str) -> DataFrame:
    """Run a Spark SQL query and replace the table `destination` with its result."""
    return replace_table(spark.sql(query), destination)


@contextmanager
def staged(df: DataFrame, database: str) -> Iterator[DataFrame]:
    """Write `df` to a staging table, yield the table, and drop it on exit, even after an error.

    The table name is unique, so concurrent runs never share a table.
    """
    spark = df.sparkSession
    name = _unique_table_name(database, "staging")
    with storage.fresh_folder(
        _ensure_database_location(spark, database), "staging-"
    ) as folder:
        try:
            df.write.saveAsTable(name, format="parquet", mode="append", path=folder)
            yield spark.table(name)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
