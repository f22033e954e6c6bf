"""Global cumulative sums using only built-in functions and no single-partition window."""

import itertools
import json
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES_PER_PARTITION = 128
MAX_RANGES = 100_000

_MIN_LONG = -(2**63)


def _constant_array(values: Sequence[int], element_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _search_sorted(
    bounds: Sequence[int], compare: Callable[[Column, Column], Column], key: Column
) -> Column:
    """Count the sorted `bounds` that precede `key` according to `compare`, using binary search."""
    steps = [1 << power for power in reversed(range(len(bounds).bit_length()))]
    bounds_array = _constant_array(bounds, "long")
    return F.aggregate(
        _constant_array(steps, "int"),
        F.lit(0),
        lambda index, step: F.when(
            compare(F.get(bounds_array, index + step - 1), key), index + step
        ).otherwise(index),
    )


def _assign_ranges(
    df: DataFrame, key: Column, tiebreaker: Column
) -> tuple[Column, int]:
    """Return a range id column that follows the order of `key` and `tiebreaker`, and the number of ranges.

    Range bounds are randomly sampled keys. A key sampled more than once is a hot key and is split by `tiebreaker`.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(RANGES_PER_PARTITION * n_partitions, MAX_RANGES / 2) / max(
        df.count(), 1
    )
    sample_df = df.select(key).sample(min(fraction, 1.0), seed=0)
    bounds = [
        row[0]
        for row in sample_df.sort(sample_df.columns).limit(MAX_RANGES - 1).collect()
    ]
    range_id = _search_sorted(bounds, operator.lt, key)
    if len(set(bounds)) < len(bounds):
        n_key_ranges = _search_sorted(bounds, operator.le, key) - range_id + 1
        range_id += F.shiftright(
            (F.shiftright(tiebreaker, 32) + 2**31) * n_key_ranges, 32
        ).cast("int")
    return range_id, len(bounds) + 1


def exclusive_prefix_sum(
    df: DataFrame, key: str, weight: Column, tiebreaker: Column | None = None
) -> tuple[Column, int]:
    """Return a column that sums `weight` over all preceding rows of `df`, and the total weight.

    Rows are ordered by the integer `key`, nulls first, and then by the 64-bit hash `tiebreaker`.
    They are split into at most `MAX_RANGES` ranges. Only the range totals are collected; a window computes the
    sums within each range. The range bounds affect load balancing, never the result. `df` is scanned several
    times, mostly for just the key and the weight, so it must be deterministic.
    """
    sort_keys = F.coalesce(key, F.lit(_MIN_LONG)), (
        F.lit(0).cast("long") if tiebreaker is None else tiebreaker
    )
    range_id, n_ranges = _assign_ranges(df, *sort_keys)
    totals = dict(df.groupBy(range_id).agg(F.sum(weight)).collect())
    offsets = [
        0,
        *itertools.accumulate(totals.get(index, 0) for index in range(n_ranges)),
    ]
    window = (
        Window.partitionBy(range_id)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        F.get(_constant_array(offsets, "long"), range_id)
        + F.sum(weight).over(window)
        - weight,
        offsets[-1],
    )
