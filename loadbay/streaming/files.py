"""Streaming jobs that publish, load and deliver incoming files.

`arrivals_df` is a stream of file listing rows, one per file. It comes from an `Inbox`, or from
bucket event notifications via `with_paths`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from loadbay.operators.lines import to_records
from loadbay.operators.objects import select_csv_objects
from loadbay.plans.text_files import NAMES_SCHEMA
from loadbay.plans.uploads import REJECTED_FILES_SCHEMA, sorted_out
from loadbay.schemas import conform_to_schema, schema_from_pairs
from loadbay.session import temporary_folder
from loadbay.sinks.delivery import RECEIPT_SCHEMA, deliver_files
from loadbay.sinks.state import TransactionalStore, TableSpec
from loadbay.sinks.topics import build_stream_writer
from loadbay.sources.lines import read_lines_from_files
from loadbay.streaming.runner import build_transactional_writer


def publish_lines(arrivals_df: DataFrame, topic: str) -> DataStreamWriter:
    """Publish every line of each incoming file as one message."""
    return build_stream_writer(read_lines_from_files(arrivals_df), topic)


def append_records(
    arrivals_df: DataFrame, folder: str, schema: str = NAMES_SCHEMA
) -> DataStreamWriter:
    """Append the records of each incoming file to the Parquet table in `folder`, skipping the header."""
    target_schema = schema_from_pairs(schema)
    records_df = to_records(
        read_lines_from_files(arrivals_df, skip_header=True), target_schema.names
    )
    return (
        conform_to_schema(records_df, target_schema)
        .writeStream.format("parquet")
        .option("path", folder)
    )


def get_upload_tables(
    spark: SparkSession, folder: str, schema: StructType
) -> TransactionalStore:
    """Return the store where `load_uploads` writes accepted ``rows`` and the list of ``rejected`` files."""
    rows_spec = TableSpec(f"file_path string, {schema.toNullable().toDDL()}")
    return TransactionalStore(
        spark, folder, {"rows": rows_spec, "rejected": TableSpec(REJECTED_FILES_SCHEMA)}
    )


def load_uploads(
    arrivals_df: DataFrame, schema: StructType, folder: str
) -> DataStreamWriter:
    """Append each incoming CSV file to `get_upload_tables`, all or nothing. Invalid files do not stop the stream."""
    store = get_upload_tables(arrivals_df.sparkSession, folder, schema)

    def load_batch(files_df: DataFrame) -> None:
        with sorted_out(files_df, schema) as (valid_df, rejected_df):
            store.write("rejected", rejected_df)
            store.write("rows", valid_df)

    return build_transactional_writer(arrivals_df, store, load_batch)


def get_receipt_tables(spark: SparkSession, folder: str) -> TransactionalStore:
    """Return the store where `deliver_arrivals` writes ``receipts``, one per file at the destination."""
    return TransactionalStore(
        spark, folder, {"receipts": TableSpec(RECEIPT_SCHEMA, key=["file_name"])}
    )


def deliver_arrivals(
    arrivals_df: DataFrame, prefix: str, destination: str, folder: str
) -> DataStreamWriter:
    """Deliver the selected objects from `arrivals_df`, a stream of file listing rows, and store the receipts.

    An object is skipped if one with a greater `object_name` was delivered under the same file name, so the
    destination's final state is independent of arrival order. An object that arrives again is redelivered.
    """
    store = get_receipt_tables(arrivals_df.sparkSession, folder)

    def deliver_batch(objects_df: DataFrame) -> None:
        selected_df = select_csv_objects(objects_df, prefix)
        receipts_df = store.lookup("receipts", selected_df.select("file_name"))
        joined_df = selected_df.join(
            receipts_df.selectExpr("file_name", "object_name AS sent"),
            "file_name",
            "left",
        )
        pending_df = joined_df.filter("sent IS NULL OR object_name >= sent")
        with temporary_folder(objects_df.sparkSession) as temp_folder:
            store.write(
                "receipts",
                deliver_files(pending_df, destination, receipts_folder=temp_folder),
            )

    return build_transactional_writer(arrivals_df, store, deliver_batch)
