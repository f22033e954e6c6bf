"""Individual steps of the text and delivery jobs, for inspecting intermediate results on the landed data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay import sql_fragments as sql
from loadbay.functions.dates import date_stamp
from loadbay.functions.text import (
    array_to_columns,
    drop_trailing_cr,
    split_literal,
    strip_quotes_and_crlf,
)
from loadbay.operators.lines import to_json_lines, to_records
from loadbay.operators.objects import CSV_MARKER, filter_csv_objects
from loadbay.plans.text_files import filter_episode
from loadbay.session import new_scratch_path
from loadbay.sinks.topics import publish, read_topic
from loadbay.sources.datasets import (
    NAME_FIELDS,
    PEOPLE_FIELDS,
    SCRIPT_FIELDS,
    read_dataset,
)

_POSITION_COLUMNS = ("file_name", "line_no")


def strip_quotes_crlf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip double quotes and CRLF pairs from each question's body, and count the removed characters."""
    cleaned = read_dataset(spark, data_dir, "questions").withColumn(
        "clean_body", strip_quotes_and_crlf("body")
    )
    return cleaned.selectExpr(
        "id", "clean_body", "octet_length(body) - octet_length(clean_body) AS n_removed"
    )


def people_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the people lines into comma-separated tokens with zero-based positions, keeping empty tokens."""
    tokens = F.posexplode(split_literal("line_text")).alias("piece_no", "piece")
    return read_dataset(spark, data_dir, "people_lines").select(
        *_POSITION_COLUMNS, tokens
    )


def people_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each people line into named columns by position."""
    lines = read_dataset(spark, data_dir, "people_lines")
    return lines.select(
        *_POSITION_COLUMNS, *array_to_columns(split_literal("line_text"), PEOPLE_FIELDS)
    )


def people_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw people line to a JSON document, preserving any trailing CR."""
    return to_json_lines(
        read_dataset(spark, data_dir, "people_lines"), PEOPLE_FIELDS, column="line_text"
    )


def published_people_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the people lines to a new topic, and read its messages back."""
    topic = new_scratch_path(spark, "topic")
    lines = read_dataset(spark, data_dir, "people_lines")
    publish(lines.select(drop_trailing_cr("line_text").alias("value")), topic)
    return read_topic(spark, topic)


def name_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw birth-name line into a record, including headers."""
    return to_records(
        read_dataset(spark, data_dir, "name_lines"), NAME_FIELDS, column="line_text"
    )


def script_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first six fields of each script line into a record, preserving quotes."""
    lines = read_dataset(spark, data_dir, "script_lines")
    return to_records(lines, SCRIPT_FIELDS, column="line_text", strip_quotes=False)


def script_kept_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each script line to its first six fields."""
    truncated = F.array_join(
        F.slice(split_literal("line_text"), 1, len(SCRIPT_FIELDS)), ","
    )
    return read_dataset(spark, data_dir, "script_lines").select(
        *_POSITION_COLUMNS, truncated.alias("kept_text")
    )


def first_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records for season 1, episode 1 from all scripts."""
    return filter_episode(script_records(spark, data_dir), season=1, episode=1)


def object_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first two path segments of each object name; the second is null for top-level objects."""
    segments = array_to_columns(
        split_literal("object_name", "/"), ["first_segment", "second_segment"]
    )
    return read_dataset(spark, data_dir, "bucket_objects").select(
        "object_name", *segments
    )


def object_marker_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag object names that contain `CSV_MARKER`, using a case-sensitive substring match."""
    has_marker = F.col("object_name").contains(CSV_MARKER).alias("has_marker")
    return read_dataset(spark, data_dir, "bucket_objects").select(
        "object_name", has_marker
    )


def deliverable_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects eligible for delivery, before file name collisions are resolved."""
    return filter_csv_objects(read_dataset(spark, data_dir, "bucket_objects")).select(
        "object_name", "file_name"
    )


def message_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local date under which each received message is archived."""
    messages = read_dataset(spark, data_dir, "topic_messages")
    return messages.select(
        "message_id", "published_at", date_stamp("published_at").alias("date_stamp")
    )


def _split_fields_sql(table: str, line_expr: str = "line_text") -> str:
    return f"(SELECT file_name, line_no, string_split({line_expr}, ',') AS fields FROM {table})"


STRIP_QUOTES_CRLF_SQL = r"""
SELECT id, regexp_replace(body, '\r"*\n|"', '', 'g') AS clean_body,
       (length(body) - length(clean_body))::INT AS n_removed
FROM questions"""
PEOPLE_PIECES_SQL = f"""
SELECT file_name, line_no, (generate_subscripts(fields, 1) - 1)::INT AS piece_no, unnest(fields) AS piece
FROM {_split_fields_sql("people_lines")}"""
PEOPLE_FIELDS_SQL = f"SELECT file_name, line_no, {sql.select_fields_by_position(PEOPLE_FIELDS)} FROM {_split_fields_sql('people_lines')}"
PEOPLE_DOCUMENTS_SQL = f"""
SELECT file_name, line_no, {sql.json_object(PEOPLE_FIELDS)} AS json_text FROM {_split_fields_sql("people_lines")}"""
PUBLISHED_PEOPLE_LINES_SQL = f"SELECT {sql.LINE} AS value FROM people_lines"
NAME_RECORDS_SQL = f"""
SELECT file_name, line_no, {sql.select_fields_by_position(NAME_FIELDS)}
FROM {_split_fields_sql("name_lines", "replace(line_text, chr(34), '')")}"""
SCRIPT_RECORDS_SQL = f"SELECT file_name, line_no, {sql.select_fields_by_position(SCRIPT_FIELDS)} FROM {_split_fields_sql('script_lines')}"
SCRIPT_KEPT_TEXT_SQL = f"""
SELECT file_name, line_no, array_to_string(fields[:6], ',') AS kept_text FROM {_split_fields_sql("script_lines")}"""
FIRST_EPISODES_SQL = rf"""
SELECT * FROM ({SCRIPT_RECORDS_SQL})
WHERE regexp_full_match(season, '[[:space:]]*\+?0*1[[:space:]]*')
  AND regexp_full_match(episode, '[[:space:]]*\+?0*1[[:space:]]*')"""
OBJECT_SEGMENTS_SQL = """
SELECT object_name, string_split(object_name, '/')[1] AS first_segment,
       string_split(object_name, '/')[2] AS second_segment
FROM bucket_objects"""
OBJECT_MARKER_TESTS_SQL = "SELECT object_name, contains(object_name, '.csv') AS has_marker FROM bucket_objects"
DELIVERABLE_OBJECTS_SQL = """
SELECT object_name, string_split(object_name, '/')[2] AS file_name FROM bucket_objects
WHERE starts_with(object_name, 'data') AND contains(file_name, '.csv')"""
MESSAGE_DATES_SQL = f"SELECT message_id, published_at, {sql.LOCAL_DATE} AS date_stamp FROM topic_messages"
