"""Track every version of each post with its validity period (SCD Type 2), so past reports can be reproduced."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay import sql_fragments as sql
from loadbay.operators.columns import union_all
from loadbay.operators.posts import union_posts
from loadbay.operators.versions import latest_per_key
from loadbay.plans.incremental import BATCH_CUTOFFS, landing_period_filters
from loadbay.session import materialize, new_scratch_path, temporary_folder
from loadbay.sinks.state import TransactionalStore, TableSpec
from loadbay.sources.datasets import read_posts

_POST_KEY = ["id", "source"]
_CONTENT_COLUMNS = [
    "owneruserid",
    "creationdate",
    "parentid",
    "closeddate",
    "score",
    "title",
    "body",
]
_VERSIONS_TABLE = TableSpec(
    "source string, id bigint, version_no bigint, valid_from timestamp_ntz, valid_to timestamp_ntz,"
    " owneruserid string, creationdate string, parentid bigint, closeddate string, score string, title string,"
    " body string",
    [*_POST_KEY, "valid_from"],
)


def _detect_version_changes(snapshots: DataFrame) -> DataFrame:
    """Return the post snapshots (`valid_from`, `digest`) that differ from the previous one, with validity periods.

    Windows run within each post and day, then over each post's daily aggregates. This avoids sorting all
    snapshots of a frequently ingested post in a single task.
    """
    intraday_window = Window.partitionBy(*_POST_KEY, "day").orderBy("valid_from")
    changed_at = F.when(
        F.col("digest") != F.lag("digest").over(intraday_window), F.col("valid_from")
    )
    with_changes = snapshots.withColumn("day", F.expr("date(valid_from)")).withColumn(
        "changed_at", changed_at
    )

    daily_window = Window.partitionBy(*_POST_KEY).orderBy("day")
    later_days_window = (
        Window.partitionBy(*_POST_KEY)
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    matches_previous_day = F.col("first.digest").eqNullSafe(
        F.lag("last.digest").over(daily_window)
    )
    n_new_versions = F.col("n_changes") + F.col("opened_at").isNotNull().cast("int")
    snapshot = F.struct("valid_from", "digest")
    daily_summary = (
        with_changes.groupBy(*_POST_KEY, "day")
        .agg(
            F.min(snapshot).alias("first"),
            F.max(snapshot).alias("last"),
            F.count("changed_at").alias("n_changes"),
            F.min("changed_at").alias("first_change"),
        )
        .withColumn(
            "opened_at", F.when(~matches_previous_day, F.col("first.valid_from"))
        )
        .withColumn(
            "n_before", F.sum(n_new_versions).over(daily_window) - n_new_versions
        )
        .withColumn(
            "next_start",
            F.min(F.coalesce("opened_at", "first_change")).over(later_days_window),
        )
    )
    version_starts = with_changes.join(daily_summary, [*_POST_KEY, "day"]).filter(
        "valid_from IN (opened_at, changed_at)"
    )
    return version_starts.select(
        *_POST_KEY,
        "valid_from",
        (F.col("n_before") + F.row_number().over(intraday_window)).alias("version_no"),
        F.coalesce(F.lead("valid_from").over(intraday_window), "next_start").alias(
            "valid_to"
        ),
    )


class PostHistory:
    """An SCD Type 2 table of posts. A row starts a new version if its content differs from the post's previous row."""

    def __init__(self, spark: SparkSession, folder: str):
        self._store = TransactionalStore(spark, folder, {"versions": _VERSIONS_TABLE})

    def extend(self, answers: DataFrame, questions: DataFrame) -> None:
        """Merge a batch of ingested rows into the history, reading only the stored versions of posts in the batch.

        The update is idempotent and atomic: a replayed or failed batch changes nothing. Batches must arrive
        in ingestion order; one that would insert a new version before a stored one raises an error.
        """
        batch = union_posts(answers, questions).withColumnRenamed(
            "landed_at", "valid_from"
        )
        stored = self._store.lookup("versions", batch.select(*_POST_KEY).distinct())
        existing_versions = stored.withColumnsRenamed(
            {"version_no": "stored_no", "valid_to": "stored_to"}
        )
        with temporary_folder(
            batch.sparkSession
        ) as temp_dir, self._store.transaction():
            combined = union_all(
                [existing_versions, batch.withColumn("stored_no", F.lit(0))]
            )
            snapshots = materialize(
                latest_per_key(combined, _VERSIONS_TABLE.key, "stored_no"), temp_dir
            )
            digest = F.sha2(F.to_json(F.struct(*_CONTENT_COLUMNS)), 256).alias("digest")
            versions = snapshots.join(
                _detect_version_changes(snapshots.select(*_VERSIONS_TABLE.key, digest)),
                _VERSIONS_TABLE.key,
                "left",
            )
            is_in_order = "stored_no = 0 OR stored_no <=> version_no"
            needs_upsert = "version_no IS NOT NULL AND (stored_no = 0 OR NOT stored_to <=> valid_to)"
            out_of_order_error = "raise_error('rows of ' || source || ' ' || id || ' landed before its stored versions')"
            self._store.write(
                "versions",
                versions.filter(
                    f"if({is_in_order}, {needs_upsert}, {out_of_order_error})"
                ),
            )

    def read(self) -> DataFrame:
        """Return all versions. `valid_to` is exclusive, and null for a post's current version."""
        return self._store.read("versions")

    def as_of(self, timestamp: str) -> DataFrame:
        """Return the version of each post that was current at the given UTC date or timestamp."""
        as_of_time = F.to_timestamp_ntz(F.lit(timestamp))
        return self.read().filter(
            (F.col("valid_from") <= as_of_time)
            & F.coalesce(as_of_time < F.col("valid_to"), F.lit(True))
        )


def post_history_table(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[str] = BATCH_CUTOFFS
) -> DataFrame:
    """Build a `PostHistory` incrementally by ingestion period, and return the versions without their text."""
    answers, questions = read_posts(spark, data_dir)
    history = PostHistory(spark, new_scratch_path(spark, "history"))
    for period_filter in landing_period_filters(cutoffs):
        history.extend(answers.filter(period_filter), questions.filter(period_filter))
    return history.read().drop("parentid", "closeddate", "title", "body")


POST_HISTORY_SQL = f"""
WITH sightings AS (SELECT DISTINCT *, to_json(({", ".join(_CONTENT_COLUMNS)})) AS content FROM {sql.POSTS}),
starts AS (
    FROM sightings QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY source, id ORDER BY landed_at))
SELECT source, id, row_number() OVER post AS version_no, landed_at AS valid_from,
       lead(landed_at) OVER post AS valid_to, owneruserid, creationdate, score
FROM starts WINDOW post AS (PARTITION BY source, id ORDER BY landed_at)"""
