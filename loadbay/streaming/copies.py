"""Stream deduplication."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def _distinct_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def deduplicate_stream(
    stream_df: DataFrame, key_columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep the first row per key, however late its duplicates arrive. `key_columns` defaults to all columns.

    A streaming ``dropDuplicates`` shuffles every row, so a heavily duplicated row would skew a single
    task. To avoid this, each task deduplicates within its own Arrow batches before the shuffle.
    """
    return stream_df.mapInArrow(_distinct_per_batch, stream_df.schema).dropDuplicates(
        list(key_columns or stream_df.columns)
    )
