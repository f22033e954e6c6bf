"""Pre-load validation of uploaded CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay import sql_fragments as sql
from loadbay.operators.columns import union_all
from loadbay.operators.headers import comparable_name, with_field_names
from loadbay.operators.records import validate_records, split_csv_records
from loadbay.sources.datasets import read_uploads


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and invalid records in each uploaded file, and flag whether it can be loaded."""
    uploads, manifest = read_uploads(spark, data_dir)
    file_key = ["file_path", "table_name"]
    validated = validate_records(split_csv_records(uploads), manifest).select(
        *file_key, "record_no", "reason"
    )
    with_empty_files = union_all([validated, uploads.select(*file_key)])
    return with_empty_files.groupBy(*file_key).agg(
        F.expr("count(record_no) AS n_records"),
        F.expr("count(reason) AS n_bad"),
        F.expr("count(reason) = 0 AS loadable"),
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the positions where a file's header differs from its manifest entry, ignoring ASCII case.

    Fields are loaded by position, so a mismatched file could silently populate the wrong columns.
    """
    uploads, manifest = read_uploads(spark, data_dir)
    return (
        with_field_names(uploads.filter("csv_text <> ''"), manifest)
        .selectExpr(
            "file_path", "posexplode(arrays_zip(declared, found)) AS (i, names)"
        )
        .selectExpr(
            "file_path",
            "i + 1 AS field_no",
            "names.declared AS declared_name",
            "names.found AS found_name",
        )
        .filter(
            ~F.equal_null(
                comparable_name("declared_name"), comparable_name("found_name")
            )
        )
    )


CSV_FILE_VALIDATION_SQL = f"""
SELECT file_path, table_name, count(record_no) AS n_records, count(reason) AS n_bad, n_bad = 0 AS loadable
FROM csv_uploads JOIN load_manifest USING (table_name) LEFT JOIN {sql.UPLOADED_RECORDS} USING (file_path)
GROUP BY file_path, table_name"""

CSV_HEADER_DRIFT_SQL = r"""
WITH headers AS (
    SELECT file_path, json_extract_string(fields_json, '$[*].name') AS declared,
           string_split(regexp_replace(split_part(csv_text, chr(10), 1), '^\x{FEFF}|\r$|"', '', 'g'), ',') AS seen
    FROM csv_uploads JOIN load_manifest USING (table_name) WHERE csv_text <> ''),
positions AS (SELECT *, unnest(range(greatest(len(declared), len(seen)))) + 1 AS i FROM headers)
SELECT file_path, i::INT AS field_no, declared[i] AS declared_name, seen[i] AS found_name
FROM positions WHERE lower(declared_name) IS DISTINCT FROM lower(found_name)"""
