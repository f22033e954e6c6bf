"""Helpers for reading corpus tables, sanitising text and identifying documents."""

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `embeddings`, `labels` or `benchmark` table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def row_key() -> Column:
    """Build a composite key that identifies rows even if `doc_id` is null or not unique. Only duplicates share a key."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in itertools.count()
        if (name := f"_work_{suffix}") not in existing_names
    )
