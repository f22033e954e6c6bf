"""Read text files as one row per line.

Only LF terminates a line; a lone CR or a byte order mark (BOM) is treated as data. Files are not filtered by name.
Spark's text reader is unsuitable because it skips names that start with ``_`` or ``.``, strips the BOM,
and does not identify a file's first line. Instead, files are split into byte ranges, and tasks pass the lines
of each range to the JVM as slices of one buffer. No Python code runs per line, and lines are never shuffled.
"""

import posixpath
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay import storage
from loadbay.operators.joins import without_size_estimate
from loadbay.sources.listing import list_matching_files, measure_workload

BLOCK_BYTES = 1 << 20
MAX_RANGE_BYTES = 16 << 20
# Codecs by file extension. Compressed files are not split, so each is streamed by a single task.
CODECS = {".gz": "gzip", ".bz2": "bz2", ".zst": "zstd"}

_CR, _LF = b"\r\n"


def iter_line_blocks(
    chunks: Iterable[bytes], start: int = 0, stop: float = np.inf
) -> Iterator[bytes]:
    """Yield blocks of the complete, LF-terminated lines that begin in the byte range [`start`, `stop`).

    `chunks` must begin one byte before `start`, or at the beginning of the file if `start` is 0.
    """
    position = max(start - 1, 0)
    pending = []
    in_previous_line = start > 0
    for chunk in chunks:
        line_start = chunk.find(b"\n") + 1 if in_previous_line else 0
        last_line_end = (
            chunk.find(b"\n", int(min(max(stop - 1 - position, 0), len(chunk)))) + 1
        )
        position += len(chunk)
        if in_previous_line and not line_start:
            if position >= stop:
                return
            continue
        in_previous_line = False
        end = last_line_end or chunk.rfind(b"\n") + 1
        if end > line_start:
            yield b"".join([*pending, chunk[line_start:end]])
            pending = []
        if last_line_end:
            return
        pending.append(chunk[end:])
    if any(pending):
        yield b"".join([*pending, b"\n"])


def read_range_blocks(path: str, start: int, stop: int) -> Iterator[bytes]:
    """Apply `iter_line_blocks` to a byte range of an uncompressed file."""
    with storage.open_file(path) as file:
        file.seek(max(start - 1, 0))
        yield from iter_line_blocks(
            iter(lambda: file.read(BLOCK_BYTES), b""), start, stop
        )


def split_lines(block: bytes, keep_cr: bool = False) -> pa.Array:
    """Split a block into lines, stripping each LF and, unless `keep_cr` is set, one preceding CR."""
    data = np.frombuffer(block, np.uint8)
    breaks = np.flatnonzero(data == _LF)
    offsets = np.zeros(2 * len(breaks) + 1, np.int32)
    offsets[1::2], offsets[2::2] = (
        breaks if keep_cr else breaks - (data[breaks - 1] == _CR)
    ), breaks + 1
    segments = pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(block)],
    )
    return segments.take(np.arange(0, len(segments), 2))


def plan_line_ranges(files: DataFrame, range_bytes: int | None = None) -> DataFrame:
    """Split the files of a batch or streaming listing into [`start`, `stop`) byte ranges, partitioned across tasks."""
    spark = files.sparkSession
    if files.isStreaming:
        range_bytes = range_bytes or MAX_RANGE_BYTES
        n_tasks = spark.sparkContext.defaultParallelism
    else:
        workload = measure_workload(files)
        range_bytes = range_bytes or workload.range_bytes(spark, MAX_RANGE_BYTES)
        n_tasks = workload.n_tasks(spark, range_bytes)
    is_compressed = F.concat(F.lit("."), F.substring_index("path", ".", -1)).isin(
        *CODECS
    )
    max_start = F.when(is_compressed | (F.col("n_bytes") == 0), 0).otherwise(
        F.col("n_bytes") - 1
    )
    starts = files.withColumn(
        "start", F.explode(F.sequence(F.lit(0), max_start, F.lit(range_bytes)))
    )
    ranges = starts.withColumn("stop", F.col("start") + range_bytes).repartition(
        n_tasks
    )
    return ranges if files.isStreaming else without_size_estimate(ranges)


def _is_checksum_file(path: str) -> bool:
    """Return whether `path` is a CRC sidecar file, which Hadoop writes on mounted filesystems."""
    name = posixpath.basename(path)
    return (
        name.startswith(".")
        and name.endswith(".crc")
        and b"".join(storage.read_chunks(path, 0, 4)) == b"crc\0"
    )


def _read_blocks(path: str, start: int, stop: int) -> Iterator[bytes]:
    if codec := CODECS.get("." + path.rpartition(".")[2]):
        with pa.CompressedInputStream(storage.open_file(path), codec) as stream:
            yield from iter_line_blocks(iter(lambda: stream.read(BLOCK_BYTES), b""))
    elif not _is_checksum_file(path):
        yield from read_range_blocks(path, start, stop)


def read_lines_from_files(
    files: DataFrame,
    skip_header: bool = False,
    keep_cr: bool = False,
    range_bytes: int | None = None,
) -> DataFrame:
    """Read the files of a batch or streaming listing into a `value` column, one row per line.

    Blank and duplicate lines are kept. One trailing CR is stripped unless `keep_cr` is set.
    `skip_header` drops the first line of every file, regardless of its content.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            for block_index, block in enumerate(_read_blocks(**split)):
                has_header = skip_header and split["start"] == block_index == 0
                yield pa.record_batch(
                    {"value": split_lines(block, keep_cr)[has_header:]}
                )

    ranges = plan_line_ranges(files, range_bytes).select("path", "start", "stop")
    return ranges.mapInArrow(read_partition, "value binary").selectExpr(
        "string(value) AS value"
    )


def read_lines(
    spark: SparkSession, pattern: str, skip_header: bool = False, keep_cr: bool = False
) -> DataFrame:
    """Read lines from a file, a folder or a glob pattern. See `read_lines_from_files`.

    Raises `FileNotFoundError` if the file or folder does not exist, or no file matches the pattern.
    """
    return read_lines_from_files(
        list_matching_files(spark, pattern), skip_header, keep_cr
    )
