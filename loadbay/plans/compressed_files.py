"""Load a bucket's people files (gzip or uncompressed, UTF-8 or Latin-1) into one table.

Validity, charset and line numbers all depend on the whole file, so loading takes two passes. The first inspects
byte ranges, and a window over those few rows derives each file's charset and line offsets. The second reads the
lines without shuffling them. Large uncompressed files are split across tasks. Gzip is not splittable, so each
gzip file is read by a single task.
"""

import gzip
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay import storage
from loadbay.operators.joins import without_size_estimate
from loadbay.operators.lines import to_records
from loadbay.operators.tasks import flat_map
from loadbay.session import materialize, temporary_folder
from loadbay.sinks.tables import replace_table
from loadbay.sources.datasets import PEOPLE_FIELDS
from loadbay.sources.lines import (
    BLOCK_BYTES,
    MAX_RANGE_BYTES,
    plan_line_ranges,
    read_range_blocks,
    split_lines,
    iter_line_blocks,
)
from loadbay.sources.listing import list_files, measure_workload

_INSPECTION_SCHEMA = "object_name string, path string, start bigint, stop bigint, n_lines bigint, is_utf8 boolean, reason string"


def _read_blocks(path: str, start: int, stop: int) -> Iterator[bytes]:
    if not path.endswith(".gz"):
        yield from read_range_blocks(path, start, stop)
        return
    with storage.open_file(path) as file, gzip.open(file) as decompressed:
        if not file.size():
            raise EOFError("the file is empty")
        yield from iter_line_blocks(iter(lambda: decompressed.read(BLOCK_BYTES), b""))


def _is_utf8(block: bytes) -> bool:
    try:
        block.decode()
    except UnicodeDecodeError:
        return False
    return True


def _inspect_range(object_name: str, path: str, start: int, stop: int) -> list[tuple]:
    n_lines, is_utf8, reason = 0, True, None
    try:
        for block in _read_blocks(path, start, stop):
            n_lines, is_utf8 = n_lines + block.count(b"\n"), is_utf8 and _is_utf8(block)
    except EOFError:
        reason = "cut_short"
    except (gzip.BadGzipFile, zlib.error):
        reason = "not_gzip"
    return [(object_name, path, start, stop, n_lines, is_utf8, reason)]


def _read_numbered_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for byte_range in (row for batch in batches for row in batch.to_pylist()):
        line_offset = byte_range["n_before"]
        for block in _read_blocks(
            byte_range["path"], byte_range["start"], byte_range["stop"]
        ):
            lines = split_lines(
                block if byte_range["is_utf8"] else block.decode("latin-1").encode()
            )
            columns = [
                pa.repeat(byte_range["object_name"], len(lines)),
                line_offset + 1 + np.arange(len(lines)),
            ]
            yield pa.record_batch(
                [*columns, lines.view(pa.string())],
                names=["object_name", "line_no", "value"],
            )
            line_offset += len(lines)


def load_people_files(
    spark: SparkSession, root: str, table: str, range_bytes: int | None = None
) -> DataFrame:
    """Overwrite `table` with the non-header lines of every ``.csv`` and ``.csv.gz`` file under `root`.

    Each row has its `object_name`, its `line_no` (the header is line 1) and the people fields, split on every
    comma. A file is decoded as UTF-8 if it is entirely valid UTF-8, and as Latin-1 otherwise. Truncated or
    corrupt gzip files are skipped and recorded in ``<table>_rejected``. Returns the stored table.
    """
    files = list_files(spark, root).filter(
        "endswith(object_name, '.csv') OR endswith(object_name, '.csv.gz')"
    )
    workload = measure_workload(files)
    range_bytes = range_bytes or workload.range_bytes(spark, MAX_RANGE_BYTES)
    file_window = Window.partitionBy("object_name")
    with temporary_folder(spark) as temp_dir:
        inspected = materialize(
            flat_map(
                plan_line_ranges(files, range_bytes).drop("n_bytes"),
                _inspect_range,
                _INSPECTION_SCHEMA,
            ),
            temp_dir,
        )
        valid_ranges = inspected.filter("reason IS NULL AND n_lines > 0").withColumns(
            {
                "n_before": F.sum("n_lines").over(file_window.orderBy("start"))
                - F.col("n_lines"),
                "is_utf8": F.every("is_utf8").over(file_window),
            }
        )
        ranges = without_size_estimate(
            valid_ranges.repartition(workload.n_tasks(spark, range_bytes))
        )
        lines = ranges.mapInArrow(
            _read_numbered_lines, "object_name string, line_no bigint, value string"
        )
        stored = replace_table(
            to_records(lines.filter("line_no > 1"), PEOPLE_FIELDS, strip_quotes=False),
            table,
        )
        replace_table(
            inspected.filter("reason IS NOT NULL").select("object_name", "reason"),
            f"{table}_rejected",
        )
    return stored
