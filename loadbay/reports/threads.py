"""Reports on question threads and the asker-to-answerer user graph.

Only the latest version of each post is used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay import sql_fragments as sql
from loadbay.operators.columns import union_all
from loadbay.operators.graphs import connected_components, page_rank
from loadbay.operators.joins import skew_join
from loadbay.operators.posts import union_posts, get_latest_posts, join_threads
from loadbay.session import materialize
from loadbay.sources.datasets import read_posts


def question_answer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's answer count, highest-scoring answer and time to first answer.

    Questions are unioned into the aggregation as rows with null answer columns. An outer join from questions
    to answers would give the same result, but could not split a skewed thread across multiple tasks.
    """
    answers, questions = read_posts(spark, data_dir)
    latest_questions = get_latest_posts(questions).selectExpr(
        "id AS questionid", "posted_at AS asked_at"
    )
    matched_answers = join_threads(answers, latest_questions).selectExpr(
        "questionid", "id", "score", "bigint(posted_at - asked_at) AS wait"
    )
    threads = union_all(
        [matched_answers, latest_questions.select("questionid")]
    ).groupBy("questionid")
    summary = threads.agg(
        F.expr("count(id) AS n_answers"),
        F.expr(
            "min(struct(-score, id, score)) FILTER (WHERE score IS NOT NULL) AS best"
        ),
        F.expr("min(wait) FILTER (WHERE wait >= 0) AS first_answer_seconds"),
    )
    return summary.selectExpr(
        "questionid",
        "n_answers",
        "best.id AS best_answer_id",
        "best.score AS best_score",
        "first_answer_seconds",
    )


def build_answer_edges(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Build edges from asker (`node`) to answerer (`target`), excluding self-loops. `weight` is the answer count."""
    askers = get_latest_posts(questions).selectExpr(
        "id AS questionid", "userid AS node"
    )
    edges = (
        join_threads(answers, askers)
        .selectExpr("node", "userid AS target")
        .filter("node <> target")
    )
    return edges.groupBy("node", "target").agg(F.count("*").alias("weight"))


def user_authority_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank over `build_answer_edges`, so that answers to highly ranked users carry more weight."""
    return page_rank(
        materialize(build_answer_edges(*read_posts(spark, data_dir)))
    ).toDF("userid", "authority")


def user_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to a connected component of the answer graph, labeled by its minimum user id."""
    answers, questions = read_posts(spark, data_dir)
    components = connected_components(build_answer_edges(answers, questions)).toDF(
        "userid", "component"
    )
    users = (
        get_latest_posts(union_posts(answers, questions))
        .select("userid")
        .dropna()
        .distinct()
    )
    members = users.join(components, "userid", "left").selectExpr(
        "userid", "nvl(component, userid) AS component"
    )
    communities = members.groupBy("component").agg(
        F.min("userid").alias("community"), F.count("*").alias("n_members")
    )
    return skew_join(members, communities, ["component"]).drop("component")


QUESTION_ANSWER_SUMMARY_SQL = f"""
SELECT q.id AS questionid, count(a.id) AS n_answers,
       first(a.id ORDER BY a.score DESC, a.id) FILTER (a.score IS NOT NULL) AS best_answer_id,
       max(a.score) AS best_score,
       min(date_diff('second', q.posted_at, a.posted_at)) FILTER (a.posted_at >= q.posted_at)
           AS first_answer_seconds
FROM {sql.CURRENT_QUESTIONS} q LEFT JOIN {sql.CURRENT_ANSWERS} a ON a.parentid = q.id GROUP BY q.id"""

ANSWER_LINKS_SQL = f"""
SELECT q.userid AS node, a.userid AS target, count(*) AS weight
FROM {sql.CURRENT_QUESTIONS} q JOIN {sql.CURRENT_ANSWERS} a ON a.parentid = q.id
WHERE q.userid <> a.userid GROUP BY ALL"""

USER_COMMUNITIES_SQL = f"""
WITH RECURSIVE links AS ({ANSWER_LINKS_SQL}),
edges AS (SELECT node, target FROM links UNION SELECT target, node FROM links),
reached(origin, userid) AS (
    SELECT userid, userid FROM {sql.CURRENT_POSTS} WHERE userid IS NOT NULL
    UNION SELECT origin, target FROM reached JOIN edges ON node = userid WHERE origin < target)
SELECT userid, min(origin) AS community, count(*) OVER (PARTITION BY min(origin)) AS n_members
FROM reached GROUP BY userid"""
