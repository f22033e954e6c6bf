"""Exact medians that, unlike Spark's built-in ``median``, do not hold a whole group in memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.operators.joins import skew_join
from loadbay.session import materialize

MAX_DISTINCT_VALUES = 1_000_000
SKETCH_ACCURACY = 100_000


def _clamp_to_median_bounds(
    counts: DataFrame, high_cardinality_rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Clamp the values of high-cardinality groups to a narrow range that is guaranteed to contain the median.

    The median is unchanged, but all values outside the range collapse to its lower and upper bounds.
    """
    margin = 3 / SKETCH_ACCURACY
    bounds = F.percentile_approx("value", [0.5 - margin, 0.5 + margin], SKETCH_ACCURACY)
    group_bounds = materialize(
        high_cardinality_rows.groupBy(*keys).agg(bounds.alias("ends"))
    )
    clamped = F.expr("least(greatest(value, ends[0]), ends[1]) AS value")
    return (
        skew_join(counts, group_bounds, keys, "left")
        .groupBy(*keys, clamped)
        .agg(F.sum("n").alias("n"))
    )


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    max_distinct: int = MAX_DISTINCT_VALUES,
) -> DataFrame:
    """Return the `median` of `value_column` per group, ignoring nulls and averaging the middle two for even counts.

    Only distinct values and their counts are sorted. A group with more than `max_distinct` distinct values is
    first narrowed down with a quantile sketch, which does not change the result.
    """
    values = df.select(*keys, F.col(value_column).alias("value")).filter(
        "value IS NOT NULL"
    )
    counts = materialize(values.groupBy(*keys, "value").agg(F.count("*").alias("n")))
    high_cardinality_groups = (
        counts.groupBy(*keys).count().filter(f"count > {max_distinct:d}").select(*keys)
    )
    if not high_cardinality_groups.isEmpty():
        counts = _clamp_to_median_bounds(
            counts,
            skew_join(values, materialize(high_cardinality_groups), keys, "semi"),
            keys,
        )

    window = Window.partitionBy(*keys)
    cumulative_counts = counts.withColumns(
        {
            "through": F.sum("n").over(window.orderBy("value")),
            "total": F.sum("n").over(window),
        }
    )
    middle_values = cumulative_counts.filter(
        "2 * through >= total AND 2 * (through - n) <= total"
    )
    return middle_values.groupBy(*keys).agg(F.avg("value").alias("median"))
