"""Profile the dumps' string columns to help choose their types and modes in the manifest."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay import sql_fragments as sql
from loadbay.functions.casts import parse
from loadbay.functions.posts import PLACEHOLDER, has_value
from loadbay.operators.columns import union_with_source
from loadbay.schemas import SPARK_TYPES
from loadbay.sources.datasets import read_dataset

# Candidate types for inference, narrowest first where a value can parse as more than one.
SUGGESTED_TYPES = ("BOOLEAN", "INTEGER", "FLOAT", "DATE", "TIMESTAMP")


def unpivot_string_columns(df: DataFrame) -> DataFrame:
    """Unpivot the string columns of `df` into one (`column_name`, `value`) row per cell, with `n` = 1.

    Each column also gets one null row with `n` = 0, so the columns of an empty table still appear.
    """
    string_cols = [name.lower() for name, dtype in df.dtypes if dtype == "string"]
    unpivoted = df.unpivot([], string_cols, "column_name", "value").withColumn(
        "n", F.lit(1)
    )
    return unpivoted.union(
        df.sparkSession.sql("SELECT explode(?), NULL, 0", args=[F.lit(string_cols)])
    )


def _read_post_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    datasets = ("answers", "questions", "question_tags")
    return union_with_source(
        {
            name: unpivot_string_columns(read_dataset(spark, data_dir, name))
            for name in datasets
        }
    )


def post_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, placeholder, multiline and distinct counts and the maximum length of each string column.

    An exact distinct count requires a shuffle by value. Long strings are replaced with their SHA-256
    hash first, which keeps the shuffle to a small fraction of the input size.
    """
    cell_stats = _read_post_cells(spark, data_dir).selectExpr(
        "source",
        "column_name",
        "n",
        "if(octet_length(value) < 64, value, sha2(value, 256)) AS identity",
        "length(value) AS n_chars",
        r"contains(value, '\n') OR contains(value, '\r') AS multiline",
    )
    value_counts = cell_stats.groupBy(*cell_stats.drop("n").columns).agg(
        F.sum("n").alias("n")
    )
    return value_counts.groupBy("source", "column_name").agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(if(identity IS NULL, n, 0)) AS n_null"),
        F.expr("sum(if(identity = '', n, 0)) AS n_empty"),
        F.expr(f"sum(if(identity = '{PLACEHOLDER}', n, 0)) AS n_placeholder"),
        F.expr("sum(if(multiline, n, 0)) AS n_multiline"),
        F.expr("count(identity) AS n_distinct"),
        F.expr("max(n_chars) AS max_chars"),
    )


def column_type_suggestions(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Infer a manifest type and mode for each string column, and count the values that would need cleaning.

    The type is the narrowest that parses at least a `threshold` fraction of the non-placeholder values.
    `n_unfit` counts every value that a load with that type would reject, including ``NA`` and ``''``.
    The mode is REQUIRED if every row has a value.
    """
    value = F.col("value")
    n_values = F.count_if(has_value(value))

    def build_suggestion(type_name: str, n_parsed: Column) -> Column:
        return F.struct(
            F.lit(type_name).alias("type"), (F.count(value) - n_parsed).alias("n_unfit")
        )

    parsed_counts = {
        name: F.count(parse(value, SPARK_TYPES[name])) for name in SUGGESTED_TYPES
    }
    candidates = (
        F.when((n > 0) & (n >= threshold * n_values), build_suggestion(name, n))
        for name, n in parsed_counts.items()
    )
    best = F.coalesce(*candidates, build_suggestion("STRING", F.count(value)))
    grouped = _read_post_cells(spark, data_dir).groupBy("source", "column_name")
    return grouped.agg(
        F.sum("n").alias("n_rows"), n_values.alias("n_values"), best.alias("best")
    ).selectExpr(
        "source",
        "column_name",
        "best.type AS suggested_type",
        "if(n_values = n_rows, 'REQUIRED', 'NULLABLE') AS suggested_mode",
        "n_values",
        "best.n_unfit",
    )


_CELLS_SQL = """(
    SELECT table_name AS source, column_name FROM information_schema.columns
    WHERE table_name IN ('answers', 'questions', 'question_tags') AND data_type = 'VARCHAR')
LEFT JOIN (
    SELECT 'answers' AS source, column_name, content FROM answers
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (owneruserid, creationdate, score, body))
    UNION ALL SELECT 'questions', column_name, content FROM questions
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (owneruserid, creationdate, closeddate, score, title, body))
    UNION ALL SELECT 'question_tags', 'tag', tag FROM question_tags) cells USING (source, column_name)"""

POST_COLUMN_PROFILE_SQL = rf"""
SELECT source, column_name, count(cells.source) AS n_rows, n_rows - count(content) AS n_null,
       count(*) FILTER (content = '') AS n_empty, count(*) FILTER (content = 'NA') AS n_placeholder,
       count(*) FILTER (regexp_matches(content, '[\r\n]')) AS n_multiline,
       count(DISTINCT content) AS n_distinct, max(length(content))::INT AS max_chars
FROM {_CELLS_SQL} GROUP BY ALL"""

COLUMN_TYPE_SUGGESTIONS_SQL = f"""
WITH trials AS (
    SELECT *, cells.source AS cell, unnest({list(SUGGESTED_TYPES)}) AS type, unnest(range(5)) AS preference
    FROM {_CELLS_SQL}),
counts AS (
    SELECT source, column_name, type, preference, count(cell) AS n_rows, count(content) AS n_written,
           count(*) FILTER (content NOT IN ('', 'NA')) AS n_values, count(*) FILTER ({sql.FITS_TYPE}) AS n_fit
    FROM trials GROUP BY ALL)
SELECT source, column_name, if(n_fit > 0 AND n_fit >= 0.95 * n_values, type, 'STRING') AS suggested_type,
       if(n_values = n_rows, 'REQUIRED', 'NULLABLE') AS suggested_mode, n_values,
       if(suggested_type = 'STRING', 0, n_written - n_fit) AS n_unfit
FROM counts
QUALIFY row_number() OVER (PARTITION BY source, column_name ORDER BY suggested_type = 'STRING', preference) = 1"""
