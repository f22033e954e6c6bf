"""Jobs that convert an ingested dataset to CSV, JSON, UTF-8, records or a date-partitioned archive.

Each job writes to the given location, or to a new one in the shared scratch folder by default, then reads
the output back and returns it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay import sql_fragments as sql
from loadbay.functions.dates import date_stamp
from loadbay.functions.text import decode, detect_charset, drop_trailing_cr
from loadbay.operators.lines import map_lines, to_json_lines
from loadbay.plans.text_files import json_to_table
from loadbay.session import create_scratch_database, new_scratch_path, temporary_folder
from loadbay.sinks.archive import archive_by_date, read_archive
from loadbay.sinks.csv import export_csv
from loadbay.sinks.tables import replace_table
from loadbay.sources.csv import read_csv
from loadbay.sources.datasets import NAME_FIELDS, PEOPLE_FIELDS, read_dataset

QUOTED_NAME_SCHEMA = ", ".join(
    [*(f"{name} string" for name in NAME_FIELDS), "n_fields int"]
)


def csv_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the answers, including free-text columns, as a set of CSV files."""
    answers = read_dataset(spark, data_dir, "answers").drop("landed_at")
    return read_csv(
        spark,
        export_csv(answers, folder or new_scratch_path(spark, "answers")),
        answers.schema,
    )


def people_json_to_table(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Convert the people lines to JSON Lines and load them into the ``people`` table."""
    database = database or create_scratch_database(spark, "people")
    lines = read_dataset(spark, data_dir, "people_lines").select(
        drop_trailing_cr("line_text").alias("value")
    )
    schema = ",".join(f"{name}:STRING" for name in PEOPLE_FIELDS)
    with temporary_folder(spark) as json_dir:
        to_json_lines(lines, PEOPLE_FIELDS).write.mode("append").text(json_dir)
        return json_to_table(spark, json_dir, f"{database}.people", schema)


def decode_text(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Decode every uncompressed object as UTF-8, falling back to Latin-1, and store it in ``decoded_objects``."""
    database = database or create_scratch_database(spark, "objects")
    objects = read_dataset(spark, data_dir, "bucket_objects").filter(
        "NOT endswith(object_name, '.gz')"
    )
    decoded = objects.select(
        "object_name",
        detect_charset("file_bytes").alias("charset"),
        decode("file_bytes").alias("decoded"),
    )
    stored = replace_table(decoded, f"{database}.decoded_objects")
    return stored.selectExpr("*", "bigint(length(decoded)) AS n_chars")


def local_date_archive(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate the received messages, archive them by local date, and return per-date archive statistics."""
    folder = folder or new_scratch_path(spark, "archive")
    messages = read_dataset(spark, data_dir, "topic_messages").distinct()
    archive_by_date(
        messages.withColumn("date_stamp", date_stamp("published_at")), folder
    )
    grouped_by_date = read_archive(spark, folder).groupBy("date_stamp")
    return grouped_by_date.agg(
        F.count("*").alias("n_messages"),
        F.sum(F.octet_length("payload")).alias("n_bytes"),
        F.min("published_at").alias("first_at"),
        F.max("published_at").alias("last_at"),
    )


def parse_quoted_name_line(line: str) -> tuple:
    """Parse a birth-name line into six fields plus its actual field count. Quoted commas are not delimiters."""
    fields = [""]
    for index, segment in enumerate(line.removesuffix("\r").split('"')):
        first, *rest = [segment] if index % 2 else segment.split(",")
        fields[-1] += first
        fields += rest
    padded = fields + [None] * len(NAME_FIELDS)
    return (*padded[: len(NAME_FIELDS)], len(fields))


def map_lines_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every birth-name line with plain Python code, as an example of `map_lines`."""
    lines = read_dataset(spark, data_dir, "name_lines")
    return map_lines(
        lines, parse_quoted_name_line, QUOTED_NAME_SCHEMA, column="line_text"
    )


CSV_EXPORT_SQL = "SELECT * EXCLUDE (landed_at) FROM answers"

PEOPLE_JSON_TO_TABLE_SQL = f"""
SELECT {sql.select_fields_by_position(PEOPLE_FIELDS)} FROM (SELECT string_split({sql.LINE}, ',') AS fields FROM people_lines)"""

DECODE_TEXT_SQL = """
SELECT object_name, if(utf8 IS NULL, 'ISO-8859-1', 'UTF-8') AS charset, coalesce(utf8, latin1) AS decoded,
       length(decoded) AS n_chars
FROM (SELECT object_name, try(decode(file_bytes)) AS utf8,
             array_to_string([chr(('0x' || b)::INT) FOR b IN regexp_extract_all(hex(file_bytes), '..')], '')
                 AS latin1
      FROM bucket_objects WHERE NOT ends_with(object_name, '.gz'))"""

LOCAL_DATE_ARCHIVE_SQL = f"""
SELECT {sql.LOCAL_DATE} AS date_stamp, count(*) AS n_messages, sum(strlen(payload))::BIGINT AS n_bytes,
       min(published_at) AS first_at, max(published_at) AS last_at
FROM (SELECT DISTINCT ON (message_id) * FROM topic_messages) GROUP BY ALL"""

MAP_LINES_UDF_SQL = f"""
WITH closed AS (
    SELECT *, {sql.LINE} || repeat('"', len(regexp_extract_all(line_text, '"')) % 2) AS line FROM name_lines),
split AS (
    SELECT *, [replace(f, '"', '') FOR f IN regexp_extract_all(line || ',', '(("[^"]*"|[^",])*),', 1)] AS fields
    FROM closed)
SELECT file_name, line_no, {sql.select_fields_by_position(NAME_FIELDS)}, len(fields)::INT AS n_fields FROM split"""
