"""Reports on user scores and activity by year.

Unlike the score report, these use only the latest version of each post, and accept only real
accounts and four-digit years.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay import sql_fragments as sql
from loadbay.operators.medians import exact_medians
from loadbay.operators.posts import union_posts, get_latest_posts
from loadbay.operators.ranking import top_per_group
from loadbay.sources.datasets import read_dataset, read_posts


def yearly_answer_totals(answers: DataFrame) -> DataFrame:
    """Compute `n_answers`, `total_score` and `mean_score` per user and year from answers with valid scores."""
    totals = (
        get_latest_posts(answers)
        .dropna(subset=["userid", "year", "score"])
        .groupBy("userid", "year")
        .agg(F.count("*").alias("n_answers"), F.sum("score").alias("total_score"))
    )
    return totals.selectExpr("*", "total_score / n_answers AS mean_score")


def top_users_per_year(
    spark: SparkSession, data_dir: str, k: int = 10, min_answers: int = 3
) -> DataFrame:
    """Return the top `k` users per year by mean answer score, among those with at least `min_answers` answers."""
    totals = yearly_answer_totals(read_dataset(spark, data_dir, "answers"))
    order_by = [F.desc("mean_score"), F.desc("n_answers"), "userid"]
    top_users = top_per_group(
        totals.filter(f"n_answers >= {min_answers:d}"), ["year"], order_by, k
    )
    return top_users.select("year", "place", "userid", "n_answers", "mean_score")


def user_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's yearly mean answer score, its change since their previous active year, and a running mean.

    The window runs over yearly totals, so even the most active user's partition has at most one row per year.
    """
    user_window = Window.partitionBy("userid").orderBy("year")
    return yearly_answer_totals(read_dataset(spark, data_dir, "answers")).select(
        "userid",
        "year",
        "mean_score",
        F.lag("year").over(user_window).alias("previous_year"),
        (F.col("mean_score") - F.lag("mean_score").over(user_window)).alias(
            "score_change"
        ),
        (
            F.sum("total_score").over(user_window)
            / F.sum("n_answers").over(user_window)
        ).alias("running_mean"),
    )


def user_year_median_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median answer and question scores per user and year, which are robust to outliers."""
    posts = get_latest_posts(union_posts(*read_posts(spark, data_dir))).dropna(
        subset=["userid", "year"]
    )
    medians = exact_medians(posts, ["userid", "year", "source"], "score")
    return medians.groupBy("userid", "year").agg(
        F.expr("max(median) FILTER (WHERE source = 'answers') AS median_answer_score"),
        F.expr(
            "max(median) FILTER (WHERE source = 'questions') AS median_question_score"
        ),
    )


def year_score_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean post score and the mean of per-user means by source and year, labeling totals ``all``."""
    posts = get_latest_posts(union_posts(*read_posts(spark, data_dir))).dropna(
        subset=["year", "score"]
    )
    grouping_sets = [
        ["userid", "source", "year"],
        ["userid", "source"],
        ["userid", "year"],
        ["userid"],
    ]
    user_totals = posts.groupingSets(grouping_sets, "userid", "source", "year").agg(
        F.count("*").alias("n"), F.sum("score").alias("total")
    )
    totals = user_totals.groupBy("source", "year").agg(
        F.expr("sum(n) AS n_posts"),
        F.expr("sum(total) / sum(n) AS mean_score"),
        F.expr("count(userid) AS n_users"),
        F.expr("avg(total / n) FILTER (WHERE userid IS NOT NULL) AS mean_user_score"),
    )
    return totals.fillna("all", ["source", "year"])


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who first posted in `cohort_year` and also posted in each `year`.

    Each user's collected set and each cohort's window partition hold at most one entry per year.
    """
    posts = get_latest_posts(union_posts(*read_posts(spark, data_dir))).dropna(
        subset=["userid", "year"]
    )
    cohort_counts = (
        posts.groupBy("userid")
        .agg(F.min("year").alias("cohort_year"), F.collect_set("year").alias("years"))
        .select("cohort_year", F.explode("years").alias("year"))
        .groupBy("cohort_year", "year")
        .agg(F.count("*").alias("n_users"))
    )
    return cohort_counts.selectExpr(
        "*", "n_users / max(n_users) OVER (PARTITION BY cohort_year) AS retention"
    )


_USER_SCORES = "userid IS NOT NULL AND year IS NOT NULL AND score IS NOT NULL"

TOP_USERS_PER_YEAR_SQL = f"""
SELECT year, row_number() OVER (PARTITION BY year ORDER BY avg(score) DESC, count(*) DESC, userid)::INT AS place,
       userid, count(*) AS n_answers, avg(score) AS mean_score
FROM {sql.CURRENT_ANSWERS} WHERE {_USER_SCORES}
GROUP BY year, userid HAVING count(*) >= 3 QUALIFY place <= 10"""

USER_SCORE_TREND_SQL = f"""
SELECT userid, year, avg(score) AS mean_score, lag(year) OVER w AS previous_year,
       avg(score) - lag(avg(score)) OVER w AS score_change,
       sum(sum(score)) OVER w / sum(count(*)) OVER w AS running_mean
FROM {sql.CURRENT_ANSWERS} WHERE {_USER_SCORES}
GROUP BY userid, year WINDOW w AS (PARTITION BY userid ORDER BY year)"""

USER_YEAR_MEDIAN_SCORES_SQL = f"""
SELECT userid, year, median(score) FILTER (source = 'answers') AS median_answer_score,
       median(score) FILTER (source = 'questions') AS median_question_score
FROM {sql.CURRENT_POSTS} WHERE {_USER_SCORES} GROUP BY ALL"""

YEAR_SCORE_ROLLUP_SQL = f"""
WITH by_source AS (
    SELECT unnest([source, 'all']) AS source, year, userid, score
    FROM {sql.CURRENT_POSTS} WHERE year IS NOT NULL AND score IS NOT NULL),
posts AS (SELECT source, unnest([year, 'all']) AS year, userid, score FROM by_source),
users AS (SELECT source, year, userid, avg(score) AS mean FROM posts WHERE userid IS NOT NULL GROUP BY ALL)
SELECT source, year, n_posts, mean_score, coalesce(n_users, 0) AS n_users, mean_user_score
FROM (SELECT source, year, count(*) AS n_posts, avg(score) AS mean_score FROM posts GROUP BY ALL)
LEFT JOIN (SELECT source, year, count(*) AS n_users, avg(mean) AS mean_user_score FROM users GROUP BY ALL)
USING (source, year)"""

USER_COHORT_RETENTION_SQL = f"""
WITH active AS (
    SELECT DISTINCT userid, year, min(year) OVER (PARTITION BY userid) AS cohort_year
    FROM {sql.CURRENT_POSTS} WHERE userid IS NOT NULL AND year IS NOT NULL),
cohorts AS (SELECT cohort_year, count(DISTINCT userid) AS size FROM active GROUP BY ALL)
SELECT cohort_year, year, count(*) AS n_users, count(*) / size AS retention
FROM active JOIN cohorts USING (cohort_year) GROUP BY cohort_year, year, size"""
