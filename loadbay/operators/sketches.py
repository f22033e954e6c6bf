"""Fixed-size sketches, built in a single pass."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_MERGE_GROUPS = 256


def merge_group_id() -> Column:
    """Group input partitions for a first-stage merge, so that no task receives a sketch from every partition."""
    return (F.spark_partition_id() % NUM_MERGE_GROUPS).alias("part")


def frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return each `value` found in at least a `min_support` fraction of non-null rows, with its `approx_rows`.

    Values below half that support are never returned, so there are at most ``2 / min_support`` rows. The
    sketch error is under a quarter of `min_support`, so a threshold of three quarters satisfies both bounds.
    """
    k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(20 / min_support)
    values = df.select(F.col(column).alias("value"), merge_group_id())
    merged = (
        values.dropna()
        .groupBy("part")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS summary"),
            F.expr("count(*) AS n"),
        )
        .groupBy(
            F.lit("all")
        )  # Unlike a global aggregate, this avoids combining zero sketches on empty input
        .agg(
            F.expr(f"approx_top_k_combine(summary, {max_items_tracked}) AS summary"),
            F.expr("sum(n) AS n"),
        )
    )
    estimates = merged.selectExpr(
        "n", f"inline(approx_top_k_estimate(summary, {k})) AS (value, approx_rows)"
    )
    return estimates.filter(
        F.col("approx_rows") >= 0.75 * min_support * F.col("n")
    ).drop("n")
