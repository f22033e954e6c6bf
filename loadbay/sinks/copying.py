"""Assemble output files from source files, copying byte ranges in parallel where supported."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay import storage
from loadbay.operators.tasks import for_each
from loadbay.sinks import connectors
from loadbay.sources.listing import split_into_byte_ranges

RANGE_BYTES = 64 << 20


def supports_range_writes(spark: SparkSession, folder: str) -> bool:
    """Check whether multiple tasks can write byte ranges of a single file in `folder`."""
    if storage.is_mounted(folder):
        return storage.supports_random_writes(folder)
    return connectors.can_concatenate(spark, folder)


def _read_range(path: str, n_bytes: int, start: int, stop: int) -> Iterator[bytes]:
    if storage.get_file_info(path).size != n_bytes:
        raise OSError(f"{path} has changed since it was listed")
    return storage.read_chunks(path, start, stop)


def _copy_in_place(staging: str, name: str, position: int, **source) -> None:
    storage.write_at(f"{staging}/{name}", position, _read_range(**source))


def _copy_to_part(parts: str, name: str, position: int, **source) -> None:
    folder = f"{parts}/{name}"
    storage.make_folder(folder)
    storage.write_file(f"{folder}/{position}", _read_range(**source), folder)


def _copy_and_concatenate(ranges_df: DataFrame, staging: str) -> None:
    """Write each byte range to its own part file, then concatenate the parts server-side."""
    # Hadoop rejects some characters that are valid in file names, so name each part folder by a hash instead.
    hashed_df = ranges_df.withColumns(
        {"file_name": F.col("name"), "name": F.sha2("name", 256)}
    )
    with storage.fresh_folder(staging, storage.STAGING_PREFIX) as parts_folder:
        for_each(hashed_df.drop("file_name"), partial(_copy_to_part, parts_folder))
        files_df = hashed_df.groupBy("file_name", "name").agg(
            F.sort_array(F.collect_list("position"))
        )
        for file_name, name_hash, positions in files_df.toLocalIterator():
            folder = f"{parts_folder}/{name_hash}"
            connectors.concatenate(
                ranges_df.sparkSession,
                [f"{folder}/{pos}" for pos in positions],
                f"{folder}/whole",
            )
            storage.move(f"{folder}/whole", f"{staging}/{file_name}")


def _copy_sequentially(staging: str, name: str, paths: list[str]) -> None:
    storage.write_file(
        f"{staging}/{name}",
        (chunk for path in paths for chunk in storage.read_chunks(path)),
        staging,
    )


def assemble_files(parts_df: DataFrame, staging: str, n_tasks: int) -> None:
    """Assemble files in `staging` by copying each part (`path`, `n_bytes`) to `offset` in the output file `name`.

    Tasks write byte ranges in parallel: in place on mounts that support random writes, or as part files on
    filesystems that support concatenation. Task retries are idempotent. All other filesystems support only
    sequential writes, so each file is streamed by a single task.
    """
    parts_df = parts_df.select("name", "offset", "path", "n_bytes")
    ranges_df = (
        split_into_byte_ranges(parts_df, RANGE_BYTES)
        .withColumn("position", F.expr("offset + start"))
        .drop("offset")
    )
    if not supports_range_writes(parts_df.sparkSession, staging):
        files_df = parts_df.groupBy("name").agg(
            F.expr("sort_array(collect_list((offset, path))).path AS paths")
        )
        for_each(files_df.repartition(n_tasks), partial(_copy_sequentially, staging))
    elif storage.is_mounted(staging):
        for_each(ranges_df.repartition(n_tasks), partial(_copy_in_place, staging))
    else:
        _copy_and_concatenate(ranges_df.repartition(n_tasks), staging)
