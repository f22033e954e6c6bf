"""Clean the Q&A site dumps for analysis.

A dump contains every ingested version of each post, with owner, date and score as raw strings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.casts import to_float64
from loadbay.functions.dates import calendar_year, parse_utc_timestamp
from loadbay.functions.posts import (
    has_value,
    landed_before,
    normalize_tag,
    question_words,
    valid_user_id,
)
from loadbay.operators.columns import union_with_source
from loadbay.operators.joins import salted_join
from loadbay.operators.versions import earliest_per_key, latest_per_key


def union_posts(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Union both tables, adding a `source` column set to ``answers`` or ``questions``."""
    return union_with_source({"answers": answers, "questions": questions})


def parse_posts(posts: DataFrame) -> DataFrame:
    """Add `userid`, `year` and `posted_at`, and cast `score` to double. Invalid values become null."""
    return posts.withColumns(
        {
            "userid": valid_user_id(F.col("owneruserid")),
            "year": calendar_year("creationdate"),
            "posted_at": parse_utc_timestamp(F.col("creationdate")),
            "score": to_float64(F.col("score")),
        }
    )


def get_latest_posts(posts: DataFrame) -> DataFrame:
    """Return the most recently ingested version of each post, parsed with `parse_posts`."""
    return latest_per_key(
        parse_posts(posts), [name for name in ("id", "source") if name in posts.columns]
    )


def join_threads(
    answers: DataFrame, questions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Apply `get_latest_posts` to the raw `answers` and join them to question-level rows on `questionid`.

    One thread may contain a large share of all answers, so the join is salted to handle skew.
    """
    latest_answers = get_latest_posts(answers).withColumnRenamed(
        "parentid", "questionid"
    )
    return salted_join(
        latest_answers, questions, "questionid", "id", answers.select("parentid"), how
    )


def get_first_seen_questions(questions: DataFrame, cutoff: str) -> DataFrame:
    """Return each question's earliest version as `id`, `closed`, `words` and `trains` (ingested before `cutoff`)."""
    return earliest_per_key(questions).select(
        "id",
        has_value(F.col("closeddate")).alias("closed"),
        question_words().alias("words"),
        landed_before(cutoff).alias("trains"),
    )


def normalize_tags(question_tags: DataFrame) -> DataFrame:
    """Trim and lowercase tags, drop empty ones, and return the distinct (`questionid`, `tag`) pairs."""
    return (
        question_tags.select("questionid", normalize_tag("tag").alias("tag"))
        .filter("tag <> ''")
        .distinct()
    )
