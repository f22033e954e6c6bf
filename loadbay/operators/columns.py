"""Helpers for adding columns and unioning DataFrames."""

import functools
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown for downstream filters on it.

    Catalyst inlines a regular column's expression into every filter that references it, which would
    split a line once per condition. A generator's output is computed once and stays in the same stage.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source(dfs_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Like `union_all`, but add a `source` column with the name of the DataFrame each row came from."""
    return union_all(
        df.withColumn("source", F.lit(name)) for name, df in dfs_by_source.items()
    )
