"""Copy files byte for byte to a flat destination folder.

DataFrames hold only file metadata. Tasks stream the contents from source to destination in bounded memory.
Small files are batched per task, and large files are split into byte ranges if the destination supports it.
"""

import hashlib
from functools import partial

from pyspark.sql import DataFrame

from loadbay import storage
from loadbay.operators.tasks import flat_map
from loadbay.session import materialize, qualify
from loadbay.sinks import copying
from loadbay.sinks.replacing import move_files
from loadbay.sources.listing import measure_workload

RECEIPT_SCHEMA = "file_name string, object_name string, n_bytes bigint, sha256 string"


def fingerprint_file(path: str, max_bytes: int | None = None) -> tuple[int, str]:
    """Return the size and SHA-256 checksum of a file, or of its first `max_bytes` bytes."""
    digest, n_bytes = hashlib.sha256(), 0
    for chunk in storage.read_chunks(path, stop=max_bytes):
        digest.update(chunk)
        n_bytes += len(chunk)
    return n_bytes, digest.hexdigest()


def stage_file(
    staging: str, file_name: str, object_name: str, path: str | None
) -> list[tuple]:
    """Copy a file to `staging` and compute its checksum in a single pass, then return its receipt.

    If `path` is None, the file was already staged in byte ranges and only needs to be hashed.
    """
    staged_path = f"{staging}/{file_name}"
    if path is None:
        return [(file_name, object_name, *fingerprint_file(staged_path))]
    digest = hashlib.sha256()
    storage.write_file(
        staged_path,
        (digest.update(chunk) or chunk for chunk in storage.read_chunks(path)),
        staging,
    )
    return [
        (
            file_name,
            object_name,
            storage.get_file_info(staged_path).size,
            digest.hexdigest(),
        )
    ]


def deliver_files(
    files_df: DataFrame, destination: str, receipts_folder: str | None = None
) -> DataFrame:
    """Copy each file listed in `files_df` to `destination` under its `file_name`, which must be unique.

    All files are staged in a hidden subfolder before being moved to their final paths, so partially
    written files are never visible and a failed copy leaves the destination unchanged.

    Returns one receipt per file, including its SHA-256 checksum regardless of size. Receipts are materialized
    in `receipts_folder` or the shared folder, so reading them does not rerun the copy.
    """
    spark = files_df.sparkSession
    destination = qualify(spark, destination)
    files_df = files_df.filter(
        "if(contains(file_name, '/'), raise_error('not a plain file name: ' || file_name), true)"
    )
    workload = measure_workload(files_df)
    range_copy_condition = "false"
    with storage.fresh_folder(destination, storage.STAGING_PREFIX) as staging:
        if workload.largest > copying.RANGE_BYTES and copying.supports_range_writes(
            spark, destination
        ):
            range_copy_condition = f"n_bytes > {copying.RANGE_BYTES}"
            parts_df = files_df.filter(range_copy_condition).selectExpr(
                "file_name AS name", "0L AS offset", "path", "n_bytes"
            )
            copying.assemble_files(
                parts_df, staging, workload.n_tasks(spark, copying.RANGE_BYTES)
            )
        pending_df = files_df.repartition(workload.n_tasks(spark)).selectExpr(
            "file_name",
            "object_name",
            f"if({range_copy_condition}, NULL, path) AS path",
        )
        receipts_df = materialize(
            flat_map(pending_df, partial(stage_file, staging), RECEIPT_SCHEMA),
            receipts_folder,
        )
        move_files(
            receipts_df.selectExpr("file_name AS object_name", "n_bytes"),
            staging,
            destination,
        )
    return receipts_df
