"""Helpers for the Arrow and NumPy code that runs inside tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes of text a task processes at a time, regardless of Spark's batch size.
SLICE_BYTES = 2 << 20


def bounded_ranges(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items totalling at most `max_size`. An oversized item gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets,
                    end_offsets[start] - sizes[start] + max_size,
                    side="right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def text_ranges(texts: pa.Array) -> Iterator[slice]:
    """Return slices of `texts` of about `SLICE_BYTES` each, without splitting any text."""
    return bounded_ranges(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from `data` and byte `offsets`. This is the inverse of `flatten`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def map_texts(
    text: Column, batch_fn: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `batch_fn` to size-bounded slices in an Arrow UDF, with one result per text. Texts must be non-null."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_ranges(texts):
                yield batch_fn(texts[row_slice])
        # The Python worker is reused across tasks and would otherwise hold its peak memory through later stages.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, result_type)(text)
