"""Plan, run, resume or audit the delivery of a bucket's CSV objects.

See `loadbay.operators.objects` for the selection rules. `root` and `destination` are paths
or URIs; credentials come from the environment.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.joins import align_summaries
from loadbay.operators.objects import (
    copy_status,
    get_delivery_outcomes,
    select_csv_objects,
)
from loadbay.operators.tasks import flat_map
from loadbay.session import materialize, run_concurrently
from loadbay.sinks.delivery import deliver_files, fingerprint_file
from loadbay.sources.listing import list_files, measure_workload

_COMPARISON_SCHEMA = (
    "file_name string, object_name string, path string, source_bytes bigint, remote_bytes bigint,"
    " remote_sha256 string, starts_alike boolean"
)


def plan_delivery(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """Dry-run a delivery: list each object under `prefix` with its outcome. No content is read."""
    outcomes = get_delivery_outcomes(list_files(spark, root, prefix), prefix)
    return outcomes.select("object_name", "file_name", "n_bytes", "outcome")


def deliver_csv_files(
    spark: SparkSession, root: str, prefix: str, destination: str
) -> DataFrame:
    """Copy the selected objects under `prefix` to the flat folder `destination`; return the receipts."""
    return deliver_files(
        select_csv_objects(list_files(spark, root, prefix), prefix), destination
    )


def deliver_folder(spark: SparkSession, folder: str, destination: str) -> DataFrame:
    """Copy the files in `folder` (non-recursively) to `destination`, keeping their names; return the receipts."""
    files = list_files(spark, folder, recursive=False)
    return deliver_files(
        files.withColumn("file_name", F.col("object_name")), destination
    )


def _compare_with_remote(
    file_name: str,
    object_name: str | None,
    path: str | None,
    source_bytes: int | None,
    remote_path: str | None,
) -> list[tuple]:
    remote_bytes, remote_sha256 = remote_fingerprint = (
        fingerprint_file(remote_path) if remote_path else (None, None)
    )
    is_comparable = (
        path is not None and remote_path is not None and remote_bytes <= source_bytes
    )
    prefix_matches = (
        is_comparable and fingerprint_file(path, remote_bytes) == remote_fingerprint
    )
    return [
        (
            file_name,
            object_name,
            path,
            source_bytes,
            remote_bytes,
            remote_sha256,
            prefix_matches,
        )
    ]


def audit_destination(
    spark: SparkSession, root: str, prefix: str, destination: str
) -> DataFrame:
    """Compare the files in `destination` with the selected source objects by content, modifying neither.

    Returns one row per `file_name` found on either side. Its `status` is ``equal``, ``missing``,
    ``truncated``, ``different`` or ``unexpected``.
    """
    listing_kwargs = [
        {"root": root, "prefix": prefix},
        {"root": destination, "recursive": False, "missing_ok": True},
    ]
    source_listing, remote_listing = run_concurrently(
        spark, lambda kwargs: list_files(spark, **kwargs), listing_kwargs
    )
    source_files = select_csv_objects(source_listing, prefix).withColumnRenamed(
        "n_bytes", "source_bytes"
    )
    remote_files = remote_listing.selectExpr(
        "object_name AS file_name", "path AS remote_path", "n_bytes"
    )
    file_pairs = align_summaries(source_files, remote_files, ["file_name"])
    repartitioned = file_pairs.drop("n_bytes").repartition(
        measure_workload(file_pairs).n_tasks(spark)
    )
    comparisons = materialize(
        flat_map(repartitioned, _compare_with_remote, _COMPARISON_SCHEMA)
    )
    return comparisons.withColumn("status", copy_status(F.col("starts_alike"))).drop(
        "starts_alike"
    )


def resume_delivery(
    spark: SparkSession, root: str, prefix: str, destination: str
) -> DataFrame:
    """Deliver only the files that are missing, truncated or outdated at `destination`.

    Returns one row per destination file after delivery, with its final size, digest and the `action`
    taken: ``copied``, ``replaced``, ``kept``, or ``foreign`` for a file from another sender.
    """
    audit = audit_destination(spark, root, prefix, destination).withColumn(
        "action",
        F.expr(
            "decode(status, 'missing', 'copied', 'equal', 'kept', 'unexpected', 'foreign', 'replaced')"
        ),
    )
    pending = audit.filter("action IN ('copied', 'replaced')")
    receipts = deliver_files(
        pending.withColumnRenamed("source_bytes", "n_bytes"), destination
    )
    delivered = pending.select("file_name", "action").join(
        receipts.drop("object_name"), "file_name"
    )
    unchanged = audit.filter("action IN ('kept', 'foreign')")
    return delivered.union(
        unchanged.select("file_name", "action", "remote_bytes", "remote_sha256")
    )
