"""Incrementally update stored results from newly landed dumps instead of rebuilding them.

Batches may arrive out of order or be replayed: a row is applied only if it landed later than the stored
version of its post. An update reads only the partitions that its keys map to, and shuffles and writes
only the affected data.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay import sql_fragments as sql
from loadbay.functions.posts import landed_before
from loadbay.operators.versions import latest_per_key
from loadbay.reports.scores import (
    ANSWER_MEAN,
    QUESTION_MEAN,
    REPORT_COLUMNS,
    REPORT_TABLE,
    prepare_report_inputs,
    report_key,
)
from loadbay.session import new_scratch_path
from loadbay.sinks.state import TransactionalStore, TableSpec
from loadbay.sources.datasets import SCHEMAS, read_dataset, read_posts

# Default `landed_at` boundaries that the built-in queries use to split rows into batches.
BATCH_CUTOFFS = ("2020-01-01", "2020-07-01")


def _get_upserts(
    store: TransactionalStore, table_name: str, key: Sequence[str], batch: DataFrame
) -> DataFrame:
    """Return the batch's latest row per key if it is new or newer than the stored row, included as `old`."""
    existing = store.lookup(table_name, batch.select(*key).distinct()).select(
        *key, F.struct(*batch.columns).alias("old")
    )
    return (
        latest_per_key(batch, key)
        .join(existing, list(key), "left")
        .filter("old IS NULL OR landed_at > old.landed_at")
    )


class LatestPosts:
    """A stored table with the latest version of each post."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._store = TransactionalStore(
            spark, folder, {"posts": TableSpec(schema, key=["id"])}
        )

    def merge(self, batch: DataFrame) -> None:
        """Atomically upsert a batch, inserting new posts and overwriting all columns of outdated ones."""
        with self._store.transaction():
            self._store.write(
                "posts", _get_upserts(self._store, "posts", ["id"], batch)
            )

    def read(self) -> DataFrame:
        """Return the current snapshot, with one row per post."""
        return self._store.read("posts")


class IncrementalScoreReport:
    """An incrementally maintained score report over the latest version of each post.

    The state holds each post's current contribution and the count of each score per report row.
    Retracting from a count is exact, whereas subtracting from a floating-point sum would accumulate
    rounding errors, and one very large score would corrupt a mean even after it was corrected.
    """

    _POST_KEY = ("id", "source")
    _TALLY_KEY = ("userid", "year", "source", "score")
    _TABLES = {
        "posts": TableSpec(
            "source string, id bigint, landed_at timestamp_ntz, userid string, year string, score double,"
            " old struct<userid: string, year: string, score: double>",
            _POST_KEY,
        ),
        "tallies": TableSpec(
            "userid string, year string, source string, score double, n bigint",
            _TALLY_KEY,
        ),
        "report": REPORT_TABLE,
    }

    def __init__(self, spark: SparkSession, folder: str):
        self._store = TransactionalStore(spark, folder, self._TABLES)

    def update(self, answers: DataFrame, questions: DataFrame) -> None:
        """Apply a batch. A newer version retracts the previous one, even if its own score is invalid."""
        batch = prepare_report_inputs(answers, questions).select(
            "id", "landed_at", *self._TALLY_KEY
        )
        with self._store.transaction():
            changes = self._store.write(
                "posts", _get_upserts(self._store, "posts", self._POST_KEY, batch)
            )
            score_counts = self._store.write(
                "tallies", self._touched_tallies(changes), delete_if="n = 0"
            )
            delete_condition = f"{ANSWER_MEAN} IS NULL AND {QUESTION_MEAN} IS NULL"
            self._store.write(
                "report", self._means(score_counts), delete_if=delete_condition
            )

    def read(self) -> DataFrame:
        """Return the current snapshot of the report."""
        return self._store.read("report").select(*REPORT_COLUMNS)

    def _touched_tallies(self, changes: DataFrame) -> DataFrame:
        """Return the full updated score counts of each (user, year) group that a changed post enters or leaves."""
        deltas = changes.selectExpr(
            "source",
            "stack(2, userid, year, score, 1L, old.userid, old.year, old.score, -1L) AS (userid, year, score, n)",
        ).filter("score IS NOT NULL")
        existing = self._store.lookup(
            "tallies", deltas.select("userid", "year").distinct()
        )
        return (
            existing.unionByName(deltas)
            .groupBy(*self._TALLY_KEY)
            .agg(F.sum("n").alias("n"))
        )

    @staticmethod
    def _means(score_counts: DataFrame) -> DataFrame:
        def weighted_mean(source: str) -> Column:
            filter_clause = f"FILTER (WHERE source = '{source}' AND n > 0)"
            return F.expr(f"sum(score * n) {filter_clause} / sum(n) {filter_clause}")

        grouped = score_counts.groupBy(*report_key())
        return grouped.agg(
            weighted_mean("answers").alias(ANSWER_MEAN),
            weighted_mean("questions").alias(QUESTION_MEAN),
        )


def landing_period_filters(cutoffs: Sequence[str]) -> list[Column]:
    """Return predicates that split rows into consecutive batches by landing time."""
    upper_bounds = [F.lit(False), *map(landed_before, cutoffs), F.lit(True)]
    return [
        ~before_start & before_end
        for before_start, before_end in itertools.pairwise(upper_bounds)
    ]


def answers_upsert(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[str] = BATCH_CUTOFFS
) -> DataFrame:
    """Load the answers of the first landing period, then upsert the later periods, newest first.

    The `action` column records whether each post was ``inserted``, ``updated`` or ``kept``.
    """
    answers = read_dataset(spark, data_dir, "answers")
    initial_filter, *incremental_filters = landing_period_filters(cutoffs)
    table = LatestPosts(spark, new_scratch_path(spark, "answers"), SCHEMAS["answers"])
    table.merge(answers.filter(initial_filter))
    initial_snapshot = table.read().selectExpr("id", "landed_at AS started_as")
    for period_filter in reversed(incremental_filters):
        table.merge(answers.filter(period_filter))
    action = "CASE WHEN started_as IS NULL THEN 'inserted' WHEN started_as < landed_at THEN 'updated' ELSE 'kept' END"
    return (
        table.read()
        .join(initial_snapshot, "id", "left")
        .withColumn("action", F.expr(action))
        .drop("started_as")
    )


def user_year_scores_incremental(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[str] = BATCH_CUTOFFS
) -> DataFrame:
    """Update an `IncrementalScoreReport` with each landing period in order and return the final report."""
    answers, questions = read_posts(spark, data_dir)
    report = IncrementalScoreReport(spark, new_scratch_path(spark, "report"))
    for period_filter in landing_period_filters(cutoffs):
        report.update(answers.filter(period_filter), questions.filter(period_filter))
    return report.read()


ANSWERS_UPSERT_SQL = """
SELECT *, CASE WHEN min(landed_at) OVER (PARTITION BY id) >= '2020-01-01' THEN 'inserted'
               WHEN landed_at >= '2020-01-01' THEN 'updated' ELSE 'kept' END AS action
FROM answers QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1"""

USER_YEAR_SCORES_INCREMENTAL_SQL = f"""
SELECT * EXCLUDE (n_answers, n_questions) FROM {sql.score_report(f"(FROM {sql.POSTS} QUALIFY {sql.IS_LATEST})")}"""
