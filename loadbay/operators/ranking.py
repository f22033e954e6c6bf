"""Top-k reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group sorted by `order_by`, with a 1-based row number in `place`.

    Spark pushes a row number limit (up to 1,000) below the shuffle, so each task shuffles only `k` rows
    per group, even for a very large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {k:d}")
