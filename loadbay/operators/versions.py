"""Deduplicate records to one version per key.

Both operators use aggregations rather than window functions, so rows are partially aggregated before the
shuffle, however many duplicates a key has, and unused columns are pruned from the scan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.schemas import quoted


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: str, agg_func: str
) -> DataFrame:
    value_cols = map(quoted, df.drop(*keys).columns)
    aggregations = (
        F.expr(f"{agg_func}({name}, {quoted(order)}) AS {name}") for name in value_cols
    )
    return df.groupBy(*keys).agg(*aggregations).selectExpr(*map(quoted, df.columns))


def latest_per_key(
    df: DataFrame, keys: Sequence[str] = ("id",), order: str = "landed_at"
) -> DataFrame:
    """Return the row with the greatest `order` per key, preserving null values. Tied rows must be identical."""
    return _deduplicate_by_key(df, keys, order, "max_by")


def earliest_per_key(
    df: DataFrame, keys: Sequence[str] = ("id",), order: str = "landed_at"
) -> DataFrame:
    """Return the row with the smallest `order` per key, preserving null values. Tied rows must be identical."""
    return _deduplicate_by_key(df, keys, order, "min_by")
