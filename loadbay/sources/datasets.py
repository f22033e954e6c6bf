"""Readers for the raw datasets used by the built-in queries, each stored as ``<name>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.schemas import Manifest, manifest_from_table

_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
SCHEMAS = {
    "answers": (
        "id bigint, owneruserid string, creationdate string, parentid bigint, score string, body string,"
        " landed_at timestamp_ntz"
    ),
    "questions": (
        "id bigint, owneruserid string, creationdate string, closeddate string, score string, title string,"
        " body string, landed_at timestamp_ntz"
    ),
    "question_tags": "questionid bigint, tag string",
    "load_manifest": "table_name string, dataset string, fields_json string",
    "csv_uploads": "file_path string, table_name string, csv_text string",
    "name_lines": _LINES_SCHEMA,
    "people_lines": _LINES_SCHEMA,
    "script_lines": _LINES_SCHEMA,
    "topic_messages": "message_id bigint, published_at timestamp_ntz, payload string",
    "bucket_objects": "object_name string, updated_at timestamp_ntz, file_bytes binary",
    "remote_files": "file_name string, file_bytes binary",
}

# Field names for each type of text file, in the order they appear on a line.
NAME_FIELDS = ("state", "gender", "year", "name", "number", "created_date")
PEOPLE_FIELDS = ("location", "name", "age", "color", "coffee")
SCRIPT_FIELDS = ("index", "season", "episode", "episode_name", "actor_name", "line")
LINE_FIELDS = {
    "name_lines": NAME_FIELDS,
    "people_lines": PEOPLE_FIELDS,
    "script_lines": SCRIPT_FIELDS,
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_posts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the answers and questions datasets, in that order."""
    return read_dataset(spark, data_dir, "answers"), read_dataset(
        spark, data_dir, "questions"
    )


def read_manifest(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> Manifest:
    """Read the declared table schemas, optionally filtered to tables whose target database is `dataset`."""
    entries = read_dataset(spark, data_dir, "load_manifest")
    return manifest_from_table(
        entries if dataset is None else entries.filter(F.col("dataset") == dataset)
    )


def read_uploads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Manifest]:
    """Return the CSV uploads for tables declared in the manifest, along with the manifest itself."""
    manifest = read_manifest(spark, data_dir)
    return (
        read_dataset(spark, data_dir, "csv_uploads").filter(
            F.col("table_name").isin(*manifest)
        ),
        manifest,
    )
