"""Splittable reader for CSV files with quoted line breaks.

Spark's ``multiLine`` reader assigns each file to a single task, because a task that starts mid-file
cannot tell whether it is inside quotes. This module computes the quote state up front. Files are split into
byte ranges, tasks count the quotes in each range, and a running total gives each range's initial state.
Only the counts are shuffled; each task passes its records directly to the JVM, which parses and casts
the fields.
"""

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay import storage
from loadbay.functions.text import BYTE_ORDER_MARK
from loadbay.operators.joins import without_size_estimate
from loadbay.operators.records import parse_records_strict
from loadbay.operators.tasks import flat_map
from loadbay.session import qualify
from loadbay.sources.listing import (
    split_into_byte_ranges,
    list_files,
    create_listing,
    measure_workload,
)

MAX_RANGE_BYTES = 16 << 20
LOOKAHEAD_BYTES = 64 << 10
# Close to the JVM's string size limit. A longer record is treated like any other malformed record.
MAX_RECORD_BYTES = 1 << 30
# An unclosed quote turns the rest of the file into one record, which is truncated to this size for reporting.
MAX_UNCLOSED_BYTES = 1 << 20
RECORDS_PER_BATCH = 10_000

_QUOTE, _CR, _LF = b'"\r\n'
_RANGE_SCHEMA = "file_path string, path string, start bigint, stop bigint"
_COUNTS_SCHEMA = "n_quotes bigint, n_if_outside bigint, n_if_inside bigint"


class _Block(NamedTuple):
    """A byte range plus lookahead bytes. Sentinel LFs mark the start and end of the file."""

    data: np.ndarray
    reaches_end: bool
    n_quotes: int  # excludes the lookahead
    breaks: np.ndarray  # offsets of all LFs
    parity: np.ndarray  # per LF: number of preceding quotes, modulo 2
    leads_line: (
        np.ndarray
    )  # per LF: whether it is within the range and precedes a line that is not skipped


def _read_block(
    path: str, start: int, stop: int, lookahead: int, keep_empty: bool
) -> _Block:
    with storage.open_file(path) as file:
        reaches_end = stop + lookahead >= file.size()
        raw = file.read_at(min(stop + lookahead, file.size()) - start, start)
    range_length = stop - start
    if start == 0:
        text = raw.removeprefix(BYTE_ORDER_MARK.encode())
        range_length = 1 + max(0, range_length - (len(raw) - len(text)))
        raw = b"\n" + text
    data = np.frombuffer(raw + b"\n" if reaches_end else raw, np.uint8)
    quotes = np.flatnonzero(data == _QUOTE)
    breaks = np.flatnonzero(data == _LF)
    first_byte = data.take(breaks + 1, mode="clip")
    second_byte = data.take(breaks + 2, mode="clip")
    is_non_empty = (first_byte != _LF) & ~((first_byte == _CR) & (second_byte == _LF))
    leads_line = (breaks < range_length) & (
        breaks < len(raw) - 1 if keep_empty else is_non_empty
    )
    parity = np.searchsorted(quotes, breaks) % 2
    return _Block(
        data,
        reaches_end,
        int(np.searchsorted(quotes, range_length)),
        breaks,
        parity,
        leads_line,
    )


def _count_range(
    keep_empty: bool, file_path: str, path: str, start: int, stop: int, n_bytes: int
) -> list[tuple]:
    """Count the quotes in a range, and the records that start in it for each possible initial quote state."""
    if stop == n_bytes:
        return [
            (file_path, path, start, stop, 0, 0, 0)
        ]  # The counts of a file's last range are never used
    block = _read_block(path, start, stop, LOOKAHEAD_BYTES, keep_empty)
    n_records = np.bincount(block.parity[block.leads_line], minlength=2).tolist()
    return [(file_path, path, start, stop, block.n_quotes, *n_records)]


def _find_record_end(path: str, position: int, in_quotes: int) -> tuple[int, int]:
    """Return the end offset of the record spanning `position`, and whether it hits EOF with an unclosed quote."""
    for chunk in storage.read_chunks(path, position):
        data = np.frombuffer(chunk, np.uint8)
        quotes = np.flatnonzero(data == _QUOTE)
        breaks = np.flatnonzero(data == _LF)
        line_ends = breaks[np.searchsorted(quotes, breaks) % 2 == in_quotes]
        if len(line_ends):
            return position + int(line_ends[0]), 0
        position = position + len(chunk)
        in_quotes = (in_quotes + len(quotes)) % 2
    return position, in_quotes


def _split_block_records(block: _Block, in_quotes: int) -> tuple[pa.Array, bool]:
    """Return the records that start in a block's range, and whether the block fully contains the last one."""
    line_ends = block.breaks[block.parity == in_quotes]
    starts = block.breaks[(block.parity == in_quotes) & block.leads_line] + 1
    if not len(starts):
        return pa.array([], pa.binary()), True
    ends = np.append(
        line_ends - (block.data[line_ends - 1] == _CR), len(block.data) - 1
    )
    spans = np.column_stack([starts, ends[np.searchsorted(line_ends, starts)]]).astype(
        np.int32
    )
    records = pa.Array.from_buffers(
        pa.binary(),
        spans.size - 1,
        [None, pa.py_buffer(spans), pa.py_buffer(block.data)],
    )
    return records[::2], block.reaches_end or line_ends[-1] > starts[-1]


def _read_range_records(
    path: str, start: int, stop: int, in_quotes: int, keep_empty: bool
) -> pa.Array:
    """Read the records that start in a range, continuing past `stop` to complete the last one."""
    block = _read_block(path, start, stop, LOOKAHEAD_BYTES, keep_empty)
    records, is_complete = _split_block_records(block, in_quotes)
    if is_complete:
        return records
    end, is_unclosed = _find_record_end(path, stop, (in_quotes + block.n_quotes) % 2)
    if end - stop <= (MAX_UNCLOSED_BYTES if is_unclosed else MAX_RECORD_BYTES):
        return _split_block_records(
            _read_block(path, start, stop, end + 1 - stop, keep_empty), in_quotes
        )[0]
    truncated = (
        records[-1].as_py()[:MAX_UNCLOSED_BYTES].decode(errors="ignore").encode()
    )
    placeholder = (
        truncated + b'"' * (1 - truncated.count(b'"') % 2) if is_unclosed else None
    )
    return pa.concat_arrays([records[:-1], pa.array([placeholder], pa.binary())])


def _read_record_batches(
    keep_empty: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        records = _read_range_records(
            split["path"], split["start"], split["stop"], split["inside"], keep_empty
        )
        for offset in range(0, len(records), RECORDS_PER_BATCH):
            batch_records = records.slice(offset, RECORDS_PER_BATCH)
            record_numbers = np.arange(len(batch_records)) + split["n_before"] + offset
            columns = [
                pa.repeat(split["file_path"], len(batch_records)),
                record_numbers,
                batch_records,
            ]
            yield pa.record_batch(columns, names=["file_path", "record_no", "record"])


def _with_start_state(ranges: DataFrame, keep_empty: bool) -> DataFrame:
    """Add each range's initial quote state (`inside`) and the count of earlier records in its file (`n_before`)."""
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_records = F.expr("if(inside = 1, n_if_inside, n_if_outside)")
    return (
        flat_map(
            ranges,
            functools.partial(_count_range, keep_empty),
            f"{_RANGE_SCHEMA}, {_COUNTS_SCHEMA}",
        )
        .withColumn(
            "inside", F.zeroifnull(F.sum("n_quotes").over(preceding_window)) % 2
        )
        .withColumn("n_before", F.zeroifnull(F.sum(n_records).over(preceding_window)))
    )


def scan_records(
    files: DataFrame,
    encoding: str = "UTF-8",
    range_bytes: int | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """Read the data records of the listed files as `file_path`, 1-based `record_no` and the raw `record`.

    Records end in LF or CRLF, and each file's first record is skipped as its header. Empty lines are ignored
    unless `keep_empty` is set. `encoding` must be ASCII-compatible for quotes and line endings. `range_bytes`
    defaults to a size that keeps all cores busy.
    """
    spark = files.sparkSession
    workload = measure_workload(files)
    range_bytes = range_bytes or workload.range_bytes(spark, MAX_RANGE_BYTES)
    n_tasks = workload.n_tasks(spark, range_bytes)

    ranges = split_into_byte_ranges(
        files.selectExpr("object_name AS file_path", "path", "n_bytes"), range_bytes
    )
    if workload.largest > range_bytes:
        ranges = _with_start_state(ranges.repartition(n_tasks), keep_empty)
    else:
        ranges = ranges.selectExpr("*", "0 AS inside", "0 AS n_before")
    records = without_size_estimate(ranges.repartition(n_tasks)).mapInArrow(
        lambda batches: _read_record_batches(keep_empty, batches),
        "file_path string, record_no bigint, record binary",
    )
    text = (
        F.col("record").cast("string")
        if encoding.upper() == "UTF-8"
        else F.decode("record", encoding)
    )
    return records.filter("record_no > 0").withColumn("record", text)


def list_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """List the file at `path` or, if it is a folder, its top-level data files."""
    path = qualify(spark, path)
    file_info = storage.get_file_info(path)
    if file_info.type == FileType.Directory:
        return list_files(spark, path, recursive=False).filter(
            "object_name NOT RLIKE '^[._]'"
        )
    if not file_info.is_file:
        raise FileNotFoundError(f"there is no CSV file at {path}")
    return create_listing(
        spark, storage.parent(path), [(file_info.base_name, file_info.size)]
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, encoding: str = "UTF-8"
) -> DataFrame:
    """Read a CSV file, or a folder of CSV files, with an explicit schema.

    The header is skipped, and fields are matched by position and not trimmed. An empty field is null, or ``''``
    if quoted. An invalid record fails the job with an error giving its file, position and reason.
    Accepts any output of `loadbay.sinks.csv`; with a single-field schema, an empty line is read as null.
    """
    records = scan_records(
        list_csv_files(spark, path), encoding, keep_empty=len(schema) == 1
    )
    return parse_records_strict(records, schema, exported=True)
