"""Speaker statistics, from raw lines of television scripts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay import sql_fragments as sql
from loadbay.functions.casts import to_count
from loadbay.functions.text import (
    array_to_columns,
    drop_trailing_cr,
    split_literal,
    word_count,
)
from loadbay.operators.columns import with_column_no_pushdown
from loadbay.sources.datasets import SCRIPT_FIELDS, read_dataset


def script_speaker_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and words per file, episode and speaker.

    Commas in dialogue are preserved. `n_cut` counts the lines that splitting on every comma would truncate.
    """
    fields = split_literal(drop_trailing_cr("line_text"), limit=len(SCRIPT_FIELDS))
    dialogue_lines = (
        with_column_no_pushdown(
            read_dataset(spark, data_dir, "script_lines"), "fields", fields
        )
        .select("file_name", *array_to_columns("fields", SCRIPT_FIELDS))
        .withColumns({name: to_count(F.trim(name)) for name in ("season", "episode")})
        .dropna()
    )
    return dialogue_lines.groupBy("file_name", "season", "episode", "actor_name").agg(
        F.count("*").alias("n_lines"),
        F.sum(word_count("line")).alias("n_words"),
        F.expr("count_if(contains(line, ',')) AS n_cut"),
    )


SCRIPT_SPEAKER_STATS_SQL = rf"""
SELECT file_name, trim(fields[2], ' ')::INT AS season, trim(fields[3], ' ')::INT AS episode,
       fields[5] AS actor_name, count(*) AS n_lines,
       sum(len(regexp_extract_all(array_to_string(fields[6:], ','), '[^ ]+')))::BIGINT AS n_words,
       count(*) FILTER (len(fields) > 6) AS n_cut
FROM (SELECT file_name, string_split({sql.LINE}, ',') AS fields FROM script_lines)
WHERE len(fields) >= 6
  AND regexp_full_match(fields[2], ' *\d{{1,9}} *') AND regexp_full_match(fields[3], ' *\d{{1,9}} *')
GROUP BY ALL"""
