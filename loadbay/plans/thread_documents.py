"""Build one nested JSON document per question, with its tags and answers, and publish it to a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay import sql_fragments as sql
from loadbay.operators.posts import normalize_tags
from loadbay.operators.versions import latest_per_key
from loadbay.session import new_scratch_path
from loadbay.sinks.topics import publish, read_topic
from loadbay.sources.datasets import read_dataset, read_posts

# JSON keys of a question document and its nested answers, in output order.
QUESTION_KEYS = (
    "id",
    "owneruserid",
    "creationdate",
    "closeddate",
    "score",
    "title",
    "body",
    "tags",
    "answers",
)
ANSWER_KEYS = ("id", "owneruserid", "creationdate", "score", "body")


def build_thread_documents(
    answers: DataFrame, questions: DataFrame, question_tags: DataFrame
) -> DataFrame:
    """Serialize the latest version of each question and its answers to JSON in a `value` column.

    Tags are normalized and sorted, and answers are sorted by ID. Null fields are omitted, and empty arrays
    are kept. Duplicates, outdated versions and orphaned answers are dropped before aggregation, so a task
    holds only the data needed for each thread's message.
    """
    matched_answers = latest_per_key(answers).join(
        questions.selectExpr("id AS parentid"), "parentid", "semi"
    )
    answers_by_question = matched_answers.groupBy("parentid").agg(
        F.sort_array(F.collect_list(F.struct(*ANSWER_KEYS)))
    )
    tags_by_question = (
        normalize_tags(question_tags)
        .groupBy("questionid")
        .agg(F.sort_array(F.collect_list("tag")))
    )
    threads = latest_per_key(questions).join(
        tags_by_question.toDF("id", "tags"), "id", "left"
    )
    threads = threads.join(answers_by_question.toDF("id", "answers"), "id", "left")
    filled = threads.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("tags", "answers")}
    )
    return filled.select(
        F.to_json(F.struct(*QUESTION_KEYS), {"ignoreNullFields": "true"}).alias("value")
    )


def thread_documents_to_topic(
    spark: SparkSession, data_dir: str, topic: str | None = None
) -> DataFrame:
    """Append the output of `build_thread_documents` to a topic (a new folder by default), and read it back."""
    topic = topic or new_scratch_path(spark, "threads")
    publish(
        build_thread_documents(
            *read_posts(spark, data_dir), read_dataset(spark, data_dir, "question_tags")
        ),
        topic,
    )
    return read_topic(spark, topic).selectExpr(
        "from_json(value, 'id bigint').id AS questionid", "value AS json_text"
    )


def _json_object_sql(keys: tuple[str, ...]) -> str:
    return (
        "'{' || concat_ws(',', "
        + ", ".join(f"""'"{key}":' || to_json({key})""" for key in keys)
        + ")"
    )


_IS_LATEST = "row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1"
THREAD_DOCUMENTS_SQL = f"""
WITH replies AS (
    SELECT parentid AS questionid, string_agg({_json_object_sql(ANSWER_KEYS)} || '}}', ',' ORDER BY id) AS answer_list
    FROM (FROM answers QUALIFY {_IS_LATEST}) GROUP BY ALL),
tags AS (SELECT questionid, string_agg(to_json(tag), ',' ORDER BY tag) AS tag_list FROM {sql.TAGS} GROUP BY ALL)
SELECT id AS questionid,
       concat({_json_object_sql(QUESTION_KEYS[:-2])}, ',"tags":[', tag_list, '],"answers":[', answer_list, ']}}')
           AS json_text
FROM (FROM questions QUALIFY {_IS_LATEST})
LEFT JOIN tags ON tags.questionid = id LEFT JOIN replies ON replies.questionid = id"""
