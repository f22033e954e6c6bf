"""Intermediate steps of the score report, for tracing a metric back to its source rows.

These follow the report's definition literally: filter, cast, average each table, then join.
`loadbay.reports.scores` computes the same result in a single aggregation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay import sql_fragments as sql
from loadbay.functions.casts import has_digit, to_float64
from loadbay.functions.dates import year_prefix
from loadbay.operators.joins import align_summaries
from loadbay.plans.tables import save_datasets_as_tables
from loadbay.reports.scores import (
    ANSWER_MEAN,
    QUESTION_MEAN,
    prepare_report_inputs,
    user_year_scores,
)
from loadbay.session import create_scratch_database, new_scratch_path
from loadbay.sinks.csv import export_csv
from loadbay.sinks.tables import staged
from loadbay.sources.csv import read_csv
from loadbay.sources.datasets import read_dataset, read_posts

# The report in Spark SQL over the output of `prepare_report_inputs`; a template for queries passed as strings.
SCORE_REPORT_QUERY = f"""
WITH scored AS (SELECT * FROM {{inputs}} WHERE score IS NOT NULL),
answered AS (SELECT userid, year, avg(score) AS {ANSWER_MEAN} FROM scored WHERE source = 'answers' GROUP BY ALL),
asked AS (SELECT userid, year, avg(score) AS {QUESTION_MEAN} FROM scored WHERE source = 'questions' GROUP BY ALL)
SELECT * FROM answered FULL JOIN asked USING (userid, year)"""


def _select_keyed_scores(posts: DataFrame) -> DataFrame:
    return posts.select(
        "id",
        F.col("owneruserid").alias("userid"),
        year_prefix("creationdate").alias("year"),
        "score",
    )


def yearly_mean_scores(posts: DataFrame, alias: str) -> DataFrame:
    """Compute the mean valid score per user and year as a column named `alias`."""
    means = (
        _select_keyed_scores(posts)
        .groupBy("userid", "year")
        .agg(F.avg(to_float64(F.col("score"))).alias(alias))
    )
    return means.dropna(subset=[alias])


def stored_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the answers as a table, and read the report's columns back using the qualified table name."""
    database = create_scratch_database(spark, "posts")
    save_datasets_as_tables(spark, data_dir, ["answers"], database)
    return spark.table(f"{database}.answers").select(
        "id", "owneruserid", "creationdate", "score"
    )


def keyed_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each answer with the report's grouping keys, user and year."""
    return _select_keyed_scores(read_dataset(spark, data_dir, "answers"))


def answer_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each answer's raw creation date and the year extracted from it."""
    answers = read_dataset(spark, data_dir, "answers")
    return answers.select(
        "id", "creationdate", year_prefix("creationdate").alias("year")
    )


def answer_digit_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each answer's raw score and whether it contains a digit."""
    answers = read_dataset(spark, data_dir, "answers")
    return answers.select("id", "score", has_digit(F.col("score")).alias("has_digit"))


def answers_with_digit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return answers whose score contains a digit, which filters out placeholders."""
    return keyed_answers(spark, data_dir).filter(has_digit(F.col("score")))


def answer_score_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each answer's raw score and its numeric value, which is null if it cannot be parsed."""
    answers = read_dataset(spark, data_dir, "answers")
    return answers.select(
        "id", "score", to_float64(F.col("score")).alias("score_value")
    )


def answer_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count answer rows per user and year regardless of score; null keys form their own groups."""
    return (
        keyed_answers(spark, data_dir)
        .groupBy("userid", "year")
        .agg(F.count("*").alias("n_rows"))
    )


def answer_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean answer score per user and year."""
    return yearly_mean_scores(read_dataset(spark, data_dir, "answers"), "mean_score")


def joined_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report as a full outer join of the answer and question means."""
    answers, questions = read_posts(spark, data_dir)
    return align_summaries(
        yearly_mean_scores(answers, ANSWER_MEAN),
        yearly_mean_scores(questions, QUESTION_MEAN),
        ["userid", "year"],
    )


def leading_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answer mean for each report row, falling back to the question mean if it is null."""
    report = user_year_scores(spark, data_dir)
    return report.select(
        "userid", "year", F.coalesce(ANSWER_MEAN, QUESTION_MEAN).alias("mean_score")
    )


def report_from_query_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report by running `SCORE_REPORT_QUERY`."""
    return spark.sql(
        SCORE_REPORT_QUERY, inputs=prepare_report_inputs(*read_posts(spark, data_dir))
    )


def exported_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report to CSV, and read it back after its staging table has been dropped."""
    report = user_year_scores(spark, data_dir)
    with staged(report, create_scratch_database(spark, "posts")) as staging_table:
        export_path = export_csv(staging_table, new_scratch_path(spark, "scores"))
    return read_csv(spark, export_path, report.schema)


STORED_ANSWERS_SQL = "SELECT id, owneruserid, creationdate, score FROM answers"
KEYED_ANSWERS_SQL = (
    f"SELECT id, owneruserid AS userid, {sql.YEAR_PREFIX} AS year, score FROM answers"
)
ANSWER_YEARS_SQL = f"SELECT id, creationdate, {sql.YEAR_PREFIX} AS year FROM answers"
ANSWER_DIGIT_TESTS_SQL = (
    "SELECT id, score, regexp_matches(score, '[0-9]') AS has_digit FROM answers"
)
ANSWERS_WITH_DIGIT_SQL = f"{KEYED_ANSWERS_SQL} WHERE regexp_matches(score, '[0-9]')"
ANSWER_SCORE_VALUES_SQL = f"SELECT id, score, {sql.SCORE} AS score_value FROM answers"
ANSWER_GROUP_SIZES_SQL = (
    f"SELECT userid, year, count(*) AS n_rows FROM ({KEYED_ANSWERS_SQL}) GROUP BY ALL"
)
ANSWER_MEANS_SQL = f"SELECT userid, year, {ANSWER_MEAN} AS mean_score FROM {sql.score_report()} WHERE n_answers > 0"
LEADING_MEANS_SQL = f"""
SELECT userid, year, if(n_answers > 0, {ANSWER_MEAN}, {QUESTION_MEAN}) AS mean_score FROM {sql.score_report()}"""
