"""Run file operations on the executors."""

import itertools
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 10_000


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call `func` with each row's columns as keyword arguments, and flatten the resulting tuples into a DataFrame.

    Intended for rows that each describe an I/O operation, such as a file to copy, rather than for data rows.
    Spark may retry a task, so `func` must be idempotent.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(**row)
        )
        while rows := list(itertools.islice(results, ROWS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=arrow_schema
            )

    return df.mapInArrow(process_batches, schema)


def for_each(df: DataFrame, func: Callable[..., None]) -> None:
    """Eagerly call `func` on each row for its side effects. See `flat_map`."""
    flat_map(df, lambda **row: func(**row) or (), "nothing int").collect()
