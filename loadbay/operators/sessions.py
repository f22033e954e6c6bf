"""Sessionization: merge activity spans into sessions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.dates import seconds_between


def _time_bucket(timestamp_col: str, gap_seconds: int) -> Column:
    return F.floor(
        seconds_between(F.expr("TIMESTAMP_NTZ '1970-01-01'"), F.col(timestamp_col))
        / gap_seconds
    )


def find_adjacent_spans(
    spans: DataFrame, events: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Return the distinct `spans` that `events` may extend: those in the same or an adjacent `gap_seconds` bucket."""
    bucket_range = F.sequence(
        _time_bucket("started_at", gap_seconds) - 1,
        _time_bucket("ended_at", gap_seconds) + 1,
    )
    event_buckets = events.select(
        *keys, _time_bucket("started_at", gap_seconds).alias("slot")
    ).distinct()
    adjacent_spans = spans.withColumn("slot", F.explode(bucket_range)).join(
        event_buckets, [*keys, "slot"], "semi"
    )
    return adjacent_spans.select(*spans.columns).distinct()


def merge_spans(spans: DataFrame, keys: Sequence[str], gap_seconds: int) -> DataFrame:
    """Merge each key's spans (`started_at`, `ended_at`, `n_events`) that are at most `gap_seconds` apart.

    A single event is a zero-length span, so new events can be merged with existing sessions. Spans that
    start in the same `gap_seconds` time bucket always belong to one session and are pre-aggregated.
    Each window partition therefore has at most one row per bucket, even for a hot key.
    """
    aggregations = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_events").alias("n_events"),
    ]
    start = F.col("started_at")
    key_window = Window.partitionBy(*keys).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(*keys, _time_bucket("started_at", gap_seconds).alias("slot"))
        .agg(*aggregations)
        .withColumn(
            "after_pause", seconds_between(max_previous_end, start) > gap_seconds
        )
        .withColumn("session", F.count_if("after_pause").over(key_window))
        .groupBy(*keys, "session")
        .agg(*aggregations)
        .drop("session")
    )
