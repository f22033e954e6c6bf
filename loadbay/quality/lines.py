"""Data quality checks for delimited text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay import sql_fragments as sql
from loadbay.functions.text import has_quoted_comma, count_occurrences
from loadbay.operators.columns import union_with_source
from loadbay.sources.datasets import LINE_FIELDS, read_dataset


def line_width_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines per file that a naive comma split would pad, truncate or misalign."""
    lines = union_with_source(
        {
            name: read_dataset(spark, data_dir, name).withColumn(
                "expected", F.lit(len(fields))
            )
            for name, fields in LINE_FIELDS.items()
        }
    )
    line_stats = lines.withColumns(
        {
            "width": count_occurrences("line_text", ",") + 1,
            "blank": F.col("line_text").isin("", "\r"),
        }
    )
    return line_stats.groupBy("source", "file_name").agg(
        F.expr("count(*) AS n_lines"),
        F.expr("count_if(blank) AS n_blank"),
        F.expr("count_if(width < expected AND NOT blank) AS n_short"),
        F.expr("count_if(width = expected) AS n_exact"),
        F.expr("count_if(width > expected) AS n_long"),
        F.count_if(has_quoted_comma("line_text")).alias("n_quoted_comma"),
        F.expr("max(width) AS max_width"),
    )


LINE_WIDTH_AUDIT_SQL = f"""
WITH lines AS (
    SELECT 'name_lines' AS source, 6 AS expected, * FROM name_lines
    UNION ALL SELECT 'people_lines', 5, * FROM people_lines
    UNION ALL SELECT 'script_lines', 6, * FROM script_lines),
measured AS (SELECT *, {sql.LINE} AS line, len(string_split(line, ',')) AS width FROM lines)
SELECT source, file_name, count(*) AS n_lines, count(*) FILTER (line = '') AS n_blank,
       count(*) FILTER (line <> '' AND width < expected) AS n_short,
       count(*) FILTER (width = expected) AS n_exact, count(*) FILTER (width > expected) AS n_long,
       count(*) FILTER (contains(array_to_string(string_split(line, '"')[2:-1:2], ''), ',')) AS n_quoted_comma,
       max(width)::INT AS max_width
FROM measured GROUP BY ALL"""
