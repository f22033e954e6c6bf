"""Non-destructive file replacement for folders read by external tools.

Existing files are first moved to ``_superseded`` with an ``.old`` suffix, where standard readers ignore them.
The new files are then moved in. A reader may briefly see an incomplete version, but never a mix of the two.
"""

import itertools
import uuid
from functools import partial

from pyspark.sql import DataFrame

from loadbay import storage
from loadbay.operators.tasks import for_each
from loadbay.session import run_concurrently
from loadbay.sinks import connectors

SUPERSEDED_FOLDER = "_superseded"
# On S3, PyArrow renames with a single copy request, which is limited to this size.
MAX_SIMPLE_RENAME_BYTES = 5_000_000_000
NAMES_PER_PORTION = 1_000


def move_file(source: str, target: str, ending: str, object_name: str) -> None:
    """Move a file between two folders. This is a no-op if a previous task attempt already moved it."""
    target_path = f"{target}/{object_name}{ending}"
    if "/" in object_name:
        storage.make_folder(storage.parent(target_path))
    try:
        storage.move(f"{source}/{object_name}", target_path)
    except FileNotFoundError:
        if not storage.get_file_info(target_path).is_file:
            raise


def _move_large_files(
    files_df: DataFrame, source: str, target: str, ending: str
) -> None:
    """Move files using the Hadoop connector's server-side multipart copy. No file data passes through the driver."""
    spark = files_df.sparkSession

    def move(name: str) -> None:
        storage.make_folder(storage.parent(f"{target}/{name}"))
        connectors.rename(spark, f"{source}/{name}", f"{target}/{name}{ending}")

    run_concurrently(
        spark,
        move,
        [row.object_name for row in files_df.select("object_name").collect()],
    )


def _move_by_connector(
    files_df: DataFrame, source: str, target: str, ending: str
) -> None:
    """Move files in batches from the driver when tasks cannot open the filesystem. Only file names are fetched."""
    names = (
        row.object_name for row in files_df.select("object_name").toLocalIterator()
    )
    for batch in itertools.batched(names, NAMES_PER_PORTION):
        run_concurrently(
            files_df.sparkSession, partial(move_file, source, target, ending), batch
        )


def move_files(files_df: DataFrame, source: str, target: str, ending: str = "") -> None:
    """Move the listed files (`object_name`, `n_bytes`) from the folder `source` to `target` on the same filesystem."""
    storage.make_folder(target)
    if not storage.is_pyarrow_supported(target):
        _move_by_connector(files_df, source, target, ending)
        return
    if storage.renames_by_copy(target):
        _move_large_files(
            files_df.filter(f"n_bytes > {MAX_SIMPLE_RENAME_BYTES}"),
            source,
            target,
            ending,
        )
        files_df = files_df.filter(f"n_bytes <= {MAX_SIMPLE_RENAME_BYTES}")
    for_each(files_df.select("object_name"), partial(move_file, source, target, ending))


def supersede_files(files_df: DataFrame, folder: str) -> None:
    """Hide the listed files from readers by moving them to the ``_superseded`` subfolder of `folder`."""
    if not files_df.isEmpty():
        move_files(
            files_df, folder, f"{folder}/{SUPERSEDED_FOLDER}/{uuid.uuid4().hex}", ".old"
        )
