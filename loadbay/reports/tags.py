"""Reports by tag. Only the latest version of each post is used, and tags are deduplicated per question."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay import sql_fragments as sql
from loadbay.operators.joins import skew_join
from loadbay.operators.pairs import count_repeated_pairs
from loadbay.operators.posts import (
    union_posts,
    get_latest_posts,
    join_threads,
    normalize_tags,
)
from loadbay.operators.ranking import top_per_group
from loadbay.session import materialize
from loadbay.sources.datasets import read_dataset, read_posts


def tag_year_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean question and answer scores per tag and year. Answers inherit their question's tags.

    Posts are pre-aggregated by thread and year, so even a large thread contributes few rows to the tag join.
    """
    tags = normalize_tags(read_dataset(spark, data_dir, "question_tags"))
    thread_totals = (
        get_latest_posts(union_posts(*read_posts(spark, data_dir)))
        .groupBy(
            F.expr("if(source = 'answers', parentid, id) AS questionid"),
            "source",
            "year",
        )
        .agg(F.count("score").alias("n"), F.sum("score").alias("total"))
        .withColumn(
            "question_exists",
            F.expr("any(source = 'questions') OVER (PARTITION BY questionid)"),
        )
        .filter("question_exists AND year IS NOT NULL AND n > 0")
    )
    sum_exprs = [
        F.expr(f"sum(if(source = '{source}', {measure}, 0)) AS {measure}_{source}")
        for measure in ("n", "total")
        for source in ("questions", "answers")
    ]
    tag_totals = (
        skew_join(tags, thread_totals, ["questionid"])
        .groupBy("tag", "year")
        .agg(*sum_exprs)
    )
    return tag_totals.selectExpr(
        "tag",
        "year",
        "n_questions",
        "n_answers",
        "try_divide(total_questions, n_questions) AS mean_question_score",
        "try_divide(total_answers, n_answers) AS mean_answer_score",
    )


def tag_top_answerers(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top `k` users per tag by total answer score."""
    tags = normalize_tags(read_dataset(spark, data_dir, "question_tags"))
    user_totals = (
        join_threads(read_dataset(spark, data_dir, "answers"), tags)
        .dropna(subset=["userid", "score"])
        .groupBy("tag", "userid")
        .agg(F.sum("score").alias("total_score"), F.count("*").alias("n_answers"))
    )
    top_users = top_per_group(
        user_totals, ["tag"], [F.desc("total_score"), "userid"], k
    )
    return top_users.select("tag", "place", "userid", "total_score", "n_answers")


def tag_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tag pairs that co-occur on at least two questions, with their `lift` (observed / expected count)."""
    basket_items = materialize(
        normalize_tags(read_dataset(spark, data_dir, "question_tags")).toDF(
            "basket", "item"
        )
    )
    n_tagged = basket_items.select("basket").distinct().count()
    tag_counts = basket_items.groupBy("item").count()
    pairs = count_repeated_pairs(basket_items)
    for side in ("a", "b"):
        pairs = skew_join(
            pairs, tag_counts.toDF(f"item_{side}", f"n_{side}"), [f"item_{side}"]
        )
    return pairs.selectExpr(
        "item_a AS tag_a",
        "item_b AS tag_b",
        "n AS n_questions",
        f"n * {n_tagged}D / (double(n_a) * n_b) AS lift",
    )


TAG_YEAR_SCORES_SQL = f"""
SELECT tag, year, count(*) FILTER (source = 'questions') AS n_questions,
       count(*) FILTER (source = 'answers') AS n_answers,
       avg(score) FILTER (source = 'questions') AS mean_question_score,
       avg(score) FILTER (source = 'answers') AS mean_answer_score
FROM {sql.CURRENT_POSTS} JOIN {sql.TAGS} ON questionid = if(source = 'answers', parentid, id)
WHERE year IS NOT NULL AND score IS NOT NULL AND questionid IN (SELECT id FROM questions)
GROUP BY ALL"""

TAG_TOP_ANSWERERS_SQL = f"""
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY sum(score) DESC, userid)::INT AS place,
       userid, sum(score) AS total_score, count(*) AS n_answers
FROM {sql.CURRENT_ANSWERS} JOIN {sql.TAGS} ON questionid = parentid
WHERE userid IS NOT NULL AND score IS NOT NULL
GROUP BY tag, userid QUALIFY place <= 3"""

TAG_PAIR_COUNTS_SQL = f"""
WITH tags AS (SELECT *, count(*) OVER (PARTITION BY tag) AS n FROM {sql.TAGS})
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_questions,
       count(*) * (SELECT count(DISTINCT questionid) FROM tags) / (a.n * b.n) AS lift
FROM tags a JOIN tags b ON a.questionid = b.questionid AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.n, b.n HAVING count(*) >= 2"""
