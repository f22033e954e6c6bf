"""Scheduled report pipeline: load CSV dumps, compute and export a report, and deliver the files."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.functions.text import matches
from loadbay.operators.columns import union_all
from loadbay.operators.objects import DATA_PREFIX
from loadbay.operators.records import parse_records_strict
from loadbay.plans.delivery import deliver_csv_files, deliver_folder
from loadbay.reports.scores import (
    REPORT_SCHEMA,
    USER_YEAR_SCORES_SQL,
    build_score_report,
    user_year_scores,
)
from loadbay.schemas import Manifest, quoted
from loadbay.session import qualify, run_concurrently, new_scratch_path
from loadbay.sinks.csv import export_csv_file, export_csv_files
from loadbay.sinks.replacing import supersede_files
from loadbay.sinks.tables import replace_table, staged
from loadbay.sources.csv import list_csv_files, scan_records
from loadbay.sources.listing import list_files, with_paths

# The report file name that downstream consumers expect.
EXPORT_FILE_NAME = "archivo_final_agrupado.csv"

Tables = Mapping[str, DataFrame]


def load_tables(
    spark: SparkSession, root: str, database: str, manifest: Manifest
) -> Tables:
    """Concurrently load ``<root>/data/<name>.csv`` into ``<database>.<name>`` for each manifest entry.

    A missing file raises before any table is modified. A malformed record fails the load of its
    table, which keeps its existing rows. Returns the loaded tables by name.
    """
    files_by_table = {
        name: list_csv_files(spark, f"{root}/{DATA_PREFIX}/{name}.csv")
        for name in manifest
    }

    def load_table(name: str) -> DataFrame:
        return replace_table(
            parse_records_strict(scan_records(files_by_table[name]), manifest[name]),
            f"{database}.{name}",
        )

    return dict(zip(manifest, run_concurrently(spark, load_table, manifest)))


def _compute_field_totals(name: str, table: DataFrame) -> DataFrame:
    field_aggs = ", ".join(
        f"(count_if({field} IS NULL) AS n_null, zeroifnull(sum(length(string({field})))) AS n_chars)"
        for field in map(quoted, table.columns)
    )
    totals = table.selectExpr("count(*) AS n_rows", f"array({field_aggs}) AS fields")
    return totals.select("n_rows", F.posexplode("fields")).select(
        F.lit(name).alias("table_name"),
        F.get(F.lit(table.columns), "pos").alias("field_name"),
        F.expr("pos + 1 AS field_no"),
        "n_rows",
        "col.*",
    )


def compute_control_totals(tables: Tables) -> DataFrame:
    """Count rows, nulls and characters per field of each table, to reconcile a load with the source totals."""
    return union_all(
        _compute_field_totals(name, table) for name, table in tables.items()
    )


def mean_scores(tables: Tables) -> DataFrame:
    """Build the score report from ``Answers`` and ``Questions``. This is the pipeline's standard query."""
    return build_score_report(tables["Answers"], tables["Questions"])


def load_query_export(
    spark: SparkSession,
    root: str,
    database: str,
    manifest: Manifest,
    query: str | Callable[[Tables], DataFrame],
    destination: str,
) -> DataFrame:
    """Load the dumps, export the result of `query` to the same folder, and deliver both.

    `query` is Spark SQL over ``<database>.<name>``, or a function of the loaded tables. The run fails
    fast, so no stale or partial output is delivered, and the staging table is always dropped.
    Rerun the job to recover. Returns the delivery receipts.
    """
    tables = load_tables(spark, root, database, manifest)
    result = spark.sql(query) if isinstance(query, str) else query(tables)
    with staged(result, database) as report:
        export_csv_file(report, f"{root}/{DATA_PREFIX}/{EXPORT_FILE_NAME}")
    return deliver_csv_files(spark, root, DATA_PREFIX, destination)


def deliver_by_year(
    report: DataFrame, export_folder: str, destination: str
) -> DataFrame:
    """Export `report` as ``scores_YYYY.csv`` files and deliver them; odd years share ``scores_other.csv``.

    The file of a year that has left the report is set aside at the destination. Returns the receipts.
    """
    spark = report.sparkSession
    year_suffix = F.when(matches("year", r"\d{4}"), F.col("year")).otherwise("other")
    with_file_name = report.withColumn(
        "file_name", F.concat(F.lit("scores_"), year_suffix, F.lit(".csv"))
    )
    receipts = deliver_folder(
        spark, export_csv_files(with_file_name, export_folder), destination
    )
    existing_files = list_files(spark, destination, "scores_", recursive=False)
    yearly_files = existing_files.filter(
        matches("object_name", r"scores_(\d{4}|other)\.csv")
    )
    supersede_files(
        yearly_files.join(receipts, "object_name", "anti"), qualify(spark, destination)
    )
    return receipts


def report_files_by_year(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Deliver the score report as one file per year, and read the delivered files back."""
    destination = destination or new_scratch_path(spark, "destination")
    receipts = deliver_by_year(
        user_year_scores(spark, data_dir),
        new_scratch_path(spark, "scores"),
        destination,
    )
    records = scan_records(with_paths(receipts, destination))
    delivered = parse_records_strict(
        records, StructType.fromDDL(REPORT_SCHEMA), keep=["file_path"], exported=True
    )
    return delivered.withColumnRenamed("file_path", "file_name")


REPORT_FILES_BY_YEAR_SQL = rf"""
SELECT 'scores_' || if(regexp_full_match(year, '\d\d\d\d'), year, 'other') || '.csv' AS file_name, *
FROM ({USER_YEAR_SCORES_SQL})"""
