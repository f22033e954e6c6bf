"""Streaming jobs over answers and questions. Results are independent of arrival order and micro-batch boundaries."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loadbay.operators.columns import union_all
from loadbay.operators.posts import parse_posts
from loadbay.operators.sessions import merge_spans, find_adjacent_spans
from loadbay.reports.scores import REPORT_TABLE, prepare_report_inputs, aggregate_scores
from loadbay.session import materialize, qualify, temporary_folder
from loadbay.sinks.commits import write_commit, read_last_commit
from loadbay.sinks.state import TransactionalStore, TableSpec
from loadbay.streaming.copies import deduplicate_stream
from loadbay.streaming.runner import build_transactional_writer

FAST_ANSWERS_SCHEMA = "questionid bigint, answerid bigint, delay_seconds bigint"
_WEEK_SECONDS = 7 * 86_400
_SESSION_KEY = ["userid", "started_at"]
_SESSIONS_TABLE = TableSpec(
    "userid string, started_at timestamp_ntz, ended_at timestamp_ntz, n_events bigint",
    _SESSION_KEY,
)


def get_report_tables(spark: SparkSession, folder: str) -> TransactionalStore:
    """Return the store where `track_score_report` writes the ``report`` table."""
    return TransactionalStore(spark, folder, {"report": REPORT_TABLE})


def track_score_report(
    answers_df: DataFrame, questions_df: DataFrame, folder: str
) -> DataStreamWriter:
    """Update the score report incrementally. Each micro-batch upserts only the changed rows."""
    store = get_report_tables(answers_df.sparkSession, folder)
    totals_df = aggregate_scores(prepare_report_inputs(answers_df, questions_df))
    return build_transactional_writer(
        totals_df,
        store,
        lambda updates_df: store.write("report", updates_df),
        mode="update",
    )


def find_fast_answers(
    answers_df: DataFrame,
    questions_df: DataFrame,
    n_salts: int,
    max_delay_seconds: int = 86_400,
) -> DataFrame:
    """Return distinct (`questionid`, `answerid`, `delay_seconds`) rows for answers posted within `max_delay_seconds`.

    Either side may arrive first, and every version of a post can match. The join key also includes the
    answer's week and a salt derived from its id. Questions are replicated across all salts and every week
    they can match, so the answers of a skewed thread are spread over many state partitions.
    """
    seconds_expr = "bigint(posted_at - TIMESTAMP_NTZ '0001-01-01')"
    answer_times_df = parse_posts(answers_df).selectExpr(
        "parentid AS questionid", "id AS answerid", f"{seconds_expr} AS answered"
    )
    salted_answers_df = deduplicate_stream(answer_times_df.dropna()).selectExpr(
        "*",
        f"answered DIV {_WEEK_SECONDS} AS week",
        f"pmod(hash(answerid), {n_salts}) AS salt",
    )
    salted_questions_df = (
        deduplicate_stream(
            parse_posts(questions_df)
            .selectExpr("id AS questionid", f"{seconds_expr} AS asked")
            .dropna()
        )
        .selectExpr(
            "*",
            f"explode(sequence(asked DIV {_WEEK_SECONDS}, (asked + {max_delay_seconds}) DIV {_WEEK_SECONDS})) AS week",
        )
        .selectExpr("*", f"explode(sequence(0, {n_salts - 1})) AS salt")
    )
    return (
        salted_answers_df.join(salted_questions_df, ["questionid", "week", "salt"])
        .selectExpr("questionid", "answerid", "answered - asked AS delay_seconds")
        .filter(f"delay_seconds BETWEEN 0 AND {max_delay_seconds}")
        .distinct()
    )


def salts_for(state_partitions: int) -> int:
    """Return the salt count that minimizes peak state partition load, assuming one thread has a third of all answers.

    More salts spread that thread's answers but replicate every question. At about three answers per
    question, the two costs balance at the square root of the partition count.
    """
    return max(math.isqrt(state_partitions), 4)


def write_fast_answers(
    answers_df: DataFrame,
    questions_df: DataFrame,
    folder: str,
    state_partitions: int | None = None,
) -> DataStreamWriter:
    """Append answers posted within a day of their question to the Parquet table in `folder`.

    Pass the `state_partitions` used when the query is first started. Its state depends on the salt count,
    so the count is persisted in `folder` and reused on any later cluster.
    """
    spark = answers_df.sparkSession
    folder = qualify(spark, folder)
    if not read_last_commit(folder):
        write_commit(
            folder,
            {},
            n_salts=salts_for(
                state_partitions or spark.sparkContext.defaultParallelism
            ),
        )
    matches_df = find_fast_answers(
        answers_df, questions_df, read_last_commit(folder)["n_salts"]
    )
    return matches_df.writeStream.format("parquet").option("path", folder)


def get_session_tables(spark: SparkSession, folder: str) -> TransactionalStore:
    """Return the store where `track_sessions` writes the ``sessions`` table."""
    return TransactionalStore(spark, folder, {"sessions": _SESSIONS_TABLE})


def _diff_sessions(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return new and updated sessions, plus tombstones (null `n_events`) for sessions merged into others."""
    grouped = union_all(
        [after_df, before_df.selectExpr(*_SESSION_KEY, "n_events AS n_before")]
    ).groupBy(*_SESSION_KEY)
    comparison_df = grouped.agg(
        *(F.max(name).alias(name) for name in ("ended_at", "n_events", "n_before"))
    )
    return comparison_df.filter("NOT (n_events <=> n_before)")


def track_sessions(
    answers_df: DataFrame, folder: str, gap_seconds: int = 1800
) -> DataStreamWriter:
    """Sessionize each user's answers, starting a new session after more than `gap_seconds` of inactivity.

    Spark's session windows either drop late events or re-emit every session in each micro-batch. Here
    the stream only deduplicates events, and each micro-batch merges its new events with adjacent
    stored sessions, so a late event can still merge two sessions.
    """
    store = get_session_tables(answers_df.sparkSession, folder)

    def upsert_sessions(batch_df: DataFrame) -> None:
        spans_df = batch_df.selectExpr(
            "userid",
            "posted_at AS started_at",
            "posted_at AS ended_at",
            "1L AS n_events",
        )
        with temporary_folder(batch_df.sparkSession) as temp_folder:
            spans_df = materialize(spans_df, temp_folder)
            stored_df = store.lookup("sessions", spans_df.select("userid").distinct())
            adjacent_df = find_adjacent_spans(
                stored_df, spans_df, ["userid"], gap_seconds
            )
            merged_df = merge_spans(
                adjacent_df.unionByName(spans_df), ["userid"], gap_seconds
            )
            store.write(
                "sessions",
                _diff_sessions(adjacent_df, merged_df),
                delete_if="n_events IS NULL",
            )

    events_df = deduplicate_stream(
        parse_posts(answers_df).select("userid", "id", "posted_at").dropna()
    )
    return build_transactional_writer(events_df, store, upsert_sessions)
