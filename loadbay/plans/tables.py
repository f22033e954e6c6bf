"""Jobs that build database tables from the landed dumps."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay import sql_fragments as sql
from loadbay.functions.posts import has_value
from loadbay.operators.posts import union_posts
from loadbay.session import create_scratch_database
from loadbay.sinks.tables import replace_tables, save_query_as_table
from loadbay.sources.datasets import read_dataset

# Spark SQL: count questions, answers and unanswered questions per tag, using the latest version of each post.
TAG_ACTIVITY_QUERY = """
WITH replies AS (
    SELECT questionid, count(*) AS n
    FROM (SELECT max_by(parentid, landed_at) AS questionid FROM {database}.answers GROUP BY id)
    GROUP BY questionid),
threads AS (
    SELECT * FROM (SELECT DISTINCT id AS questionid FROM {database}.questions) LEFT JOIN replies USING (questionid)),
tags AS (SELECT DISTINCT questionid, lower(trim(tag)) AS tag FROM {database}.question_tags WHERE trim(tag) <> '')
SELECT tag, count(*) AS n_questions, sum(zeroifnull(n)) AS n_answers, count_if(n IS NULL) AS n_unanswered
-- Null-safe equality lets adaptive execution split a question with very many tags.
FROM tags JOIN threads ON tags.questionid <=> threads.questionid
GROUP BY tag"""

SAMPLE_SEED = 7


def save_datasets_as_tables(
    spark: SparkSession, data_dir: str, dataset_names: Iterable[str], database: str
) -> None:
    """Create or replace one table in `database` for each named dataset."""
    replace_tables(
        spark,
        database,
        {name: read_dataset(spark, data_dir, name) for name in dataset_names},
    )


def query_to_table(
    spark: SparkSession,
    data_dir: str,
    query: str = TAG_ACTIVITY_QUERY,
    destination: str = "tag_activity",
    database: str | None = None,
) -> DataFrame:
    """Load the three dumps into `database`, and replace the `destination` table with the result of `query`.

    The query is Spark SQL, with ``{database}`` as a placeholder for the database name.
    """
    database = database or create_scratch_database(spark, "posts")
    save_datasets_as_tables(
        spark, data_dir, ["answers", "questions", "question_tags"], database
    )
    return save_query_as_table(
        spark, query.replace("{database}", database), f"{database}.{destination}"
    )


def is_sampled(user_id: Column, fraction: float, seed: int = SAMPLE_SEED) -> Column:
    """Return whether a user is in the sample. Only the ID and `seed` are hashed, so sampling is deterministic."""
    normalized_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), user_id), 11) / 2**53
    return has_value(user_id) & (normalized_hash < fraction)


def user_sample_extract(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.1,
    database: str | None = None,
) -> DataFrame:
    """Save a development sample as ``answers_sample`` and ``questions_sample``.

    It contains all rows for a `fraction` of the users, so their report rows match those of the full dataset.
    """
    database = database or create_scratch_database(spark, "sample")
    in_sample = is_sampled(F.col("owneruserid"), fraction)
    tables = {
        f"{name}_sample": read_dataset(spark, data_dir, name).filter(in_sample)
        for name in ("answers", "questions")
    }
    sample = union_posts(*replace_tables(spark, database, tables).values())
    return sample.select("source", "id", "owneruserid", "creationdate", "score")


TAG_ACTIVITY_SQL = f"""
SELECT tag, count(DISTINCT questionid) AS n_questions, count(a.id) AS n_answers,
       count(*) FILTER (a.id IS NULL) AS n_unanswered
FROM {sql.TAGS} LEFT JOIN {sql.CURRENT_ANSWERS} a ON parentid = questionid
WHERE questionid IN (SELECT id FROM questions) GROUP BY tag"""
