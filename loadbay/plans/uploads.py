"""Load uploaded CSV files, rejecting invalid data at either the file or the record level."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay import sql_fragments as sql
from loadbay.operators.headers import parse_records_by_header
from loadbay.operators.joins import broadcast_if_small
from loadbay.operators.records import (
    get_invalid_records,
    validate_records,
    get_valid_rows,
    split_csv_records,
    cast_fields,
)
from loadbay.schemas import Manifest
from loadbay.session import materialize, create_scratch_database, temporary_folder
from loadbay.sinks.tables import replace_table, replace_tables
from loadbay.sources.csv import scan_records
from loadbay.sources.datasets import read_uploads
from loadbay.sources.listing import list_files

REJECTED_FILES_SCHEMA = (
    "file_path string, n_bad bigint, record_no bigint, reason string, field_name string"
)
QUARANTINE_TABLE = "quarantined_records"


@contextmanager
def sorted_out(
    files: DataFrame, schema: StructType
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the rows of valid files with their `file_path`, and the rejected files, for use within the context.

    Each rejected file has its invalid record count and the location and reason of its first error. Every record
    is parsed and validated once. Rows are shuffled only if the rejected file list is too large to broadcast.
    """
    error = F.when(
        F.col("reason").isNotNull(), F.struct("record_no", "reason", "field_name")
    ).alias("fault")
    row = F.when(F.col("reason").isNull(), F.struct(*cast_fields(schema))).alias("row")
    with temporary_folder(files.sparkSession) as folder:
        validated = materialize(
            validate_records(scan_records(files), schema).select(
                "file_path", error, row
            ),
            folder,
        )
        errors_by_file = validated.filter("fault IS NOT NULL").groupBy("file_path")
        rejected = materialize(
            errors_by_file.agg(
                F.count("*").alias("n_bad"), F.min("fault").alias("first")
            ),
            folder,
        )
        accepted = validated.join(
            broadcast_if_small(rejected.select("file_path")), "file_path", "anti"
        )
        yield accepted.select("file_path", "row.*"), rejected.select(
            "file_path", "n_bad", "first.*"
        )


def load_uploads(
    spark: SparkSession, folder: str, schema: StructType, table: str
) -> DataFrame:
    """Replace `table` with the rows of the CSV files under `folder`, rejecting any file with an invalid record.

    Rejected files are listed in ``<table>_rejected``. Returns the loaded table.
    """
    with sorted_out(list_files(spark, folder), schema) as (
        accepted_rows,
        rejected_files,
    ):
        replace_table(rejected_files, f"{table}_rejected")
        return replace_table(accepted_rows, table)


def load_valid_records(
    records: DataFrame, manifest: Manifest, database: str
) -> dict[str, DataFrame]:
    """Replace one typed table per manifest entry with the valid records for its `table_name`.

    All other records go to ``quarantined_records`` with their raw text, position and failure reason. The
    records are read and validated once for all tables. Returns the tables by name.
    """
    payload_cols = {
        "record": F.expr("if(reason IS NULL, NULL, record)"),
        "fields": F.expr("nvl2(reason, NULL, fields)"),
    }
    with temporary_folder(records.sparkSession) as folder:
        validated = materialize(
            validate_records(records, manifest).withColumns(payload_cols),
            folder,
            ["table_name"],
        )
        outputs = {
            name: get_valid_rows(
                validated.filter(F.col("table_name") == name),
                schema,
                keep=["file_path"],
            )
            for name, schema in manifest.items()
        }
        return replace_tables(
            records.sparkSession,
            database,
            outputs | {QUARANTINE_TABLE: get_invalid_records(validated)},
        )


def csv_bad_record_quarantine(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    by_header: bool = False,
) -> DataFrame:
    """Run `load_valid_records` on all uploads, and return each quarantined record's location and failure reason."""
    uploads, manifest = read_uploads(spark, data_dir)
    records = (
        parse_records_by_header(uploads, manifest)
        if by_header
        else split_csv_records(uploads)
    )
    tables = load_valid_records(
        records, manifest, database or create_scratch_database(spark, "uploads")
    )
    return tables[QUARANTINE_TABLE].select(
        "file_path", "record_no", "reason", "field_name"
    )


def csv_load_by_header(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Run `csv_bad_record_quarantine` with fields matched by header name, allowing reordered and extra columns."""
    return csv_bad_record_quarantine(spark, data_dir, database, by_header=True)


CSV_BAD_RECORD_QUARANTINE_SQL = (
    f"SELECT * FROM {sql.UPLOADED_RECORDS} WHERE reason IS NOT NULL"
)
