"""Jobs that ingest delimited text files without shuffling their lines."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.casts import equals_whole_number
from loadbay.functions.dates import date_stamp
from loadbay.operators.lines import to_json_lines, to_records
from loadbay.schemas import schema_from_pairs
from loadbay.sinks.tables import replace_table
from loadbay.sinks.topics import publish
from loadbay.sources.datasets import PEOPLE_FIELDS, SCRIPT_FIELDS
from loadbay.sources.lines import read_lines
from loadbay.sources.listing import find_file
from loadbay.sources.patterns import escape_glob

# Default target table and schema for birth-name files. All fields are loaded as strings.
NAMES_TABLE = "lake.usa_names"
NAMES_SCHEMA = "state:STRING,gender:STRING,year:STRING,name:STRING,number:STRING,created_date:STRING"


def text_to_table(
    spark: SparkSession,
    pattern: str,
    table: str = NAMES_TABLE,
    schema: str = NAMES_SCHEMA,
) -> DataFrame:
    """Replace `table` with one record per line of the matching files, skipping each file's header.

    `schema` is a ``name:TYPE`` list. Quotes are stripped and do not escape commas. Returns the table.
    """
    target_schema = schema_from_pairs(schema)
    records = to_records(
        read_lines(spark, pattern, skip_header=True), target_schema.names
    )
    return replace_table(records, table, target_schema)


def text_to_topic(spark: SparkSession, pattern: str, topic: str) -> None:
    """Publish each line of the matching files as a message, including headers and blank lines."""
    publish(read_lines(spark, pattern), topic)


def lines_to_json(
    spark: SparkSession,
    pattern: str,
    folder: str,
    field_names: Sequence[str] = PEOPLE_FIELDS,
) -> None:
    """Write one JSON document per line of the matching files to `folder`, which must not already exist."""
    to_json_lines(read_lines(spark, pattern), field_names).write.text(folder)


def json_to_table(
    spark: SparkSession, folder: str, table: str, schema: str
) -> DataFrame:
    """Replace `table` with the JSON documents in `folder`, parsed using the ``name:TYPE`` list `schema`.

    Missing keys become null. A malformed document fails the load. Returns the table.
    """
    target_schema = schema_from_pairs(schema)
    return replace_table(
        spark.read.json(folder, target_schema, mode="FAILFAST"), table, target_schema
    )


def read_first_matching_file(
    spark: SparkSession, root: str, name_substring: str
) -> DataFrame:
    """Read the first top-level file whose name contains `name_substring`, keeping CRs; empty if none matches."""
    path = find_file(spark, root, name_substring)
    if path is None:
        return spark.range(0).selectExpr("string(id) AS value")
    return read_lines(spark, escape_glob(path), keep_cr=True)


def filter_episode(script: DataFrame, season: int, episode: int) -> DataFrame:
    """Filter script lines to one episode, ignoring number padding; ``1.0`` and ``S1`` do not match 1."""
    return script.filter(
        equals_whole_number("season", season) & equals_whole_number("episode", episode)
    )


def extract_episode(
    spark: SparkSession,
    root: str,
    name_substring: str,
    season: int = 1,
    episode: int = 1,
    run_at: datetime | None = None,
) -> DataFrame:
    """Extract one episode from the script file matching `name_substring`, with the local run date as `date_stamp`.

    Lines are split on every comma, so dialogue is truncated at its first comma. `run_at` defaults to now.
    """
    script = to_records(
        read_first_matching_file(spark, root, name_substring),
        SCRIPT_FIELDS,
        strip_quotes=False,
    )
    run_at_utc = (
        (run_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%d %H:%M:%S")
    )
    run_date = date_stamp(F.to_timestamp_ntz(F.lit(run_at_utc)))
    return filter_episode(script, season, episode).withColumn("date_stamp", run_date)
