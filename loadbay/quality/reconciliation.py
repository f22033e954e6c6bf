"""Source-to-destination reconciliation of delivered files and published messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay import sql_fragments as sql
from loadbay.functions.text import drop_trailing_cr
from loadbay.operators.columns import union_with_source
from loadbay.operators.joins import align_summaries, broadcast_if_small
from loadbay.operators.objects import copy_status, select_csv_objects
from loadbay.session import materialize
from loadbay.sources.datasets import read_dataset


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that are missing, truncated, different or unexpected at the destination.

    The initial join carries sizes and digests instead of file contents. A source file is reread only
    if its copy is shorter, to distinguish truncation from modification.
    """
    objects = read_dataset(spark, data_dir, "bucket_objects")
    source_files = select_csv_objects(
        objects.selectExpr(
            "object_name",
            "bigint(length(file_bytes)) AS source_bytes",
            "sha2(file_bytes, 256) AS digest",
        )
    )
    remote_files = read_dataset(spark, data_dir, "remote_files").selectExpr(
        "file_name",
        "bigint(length(file_bytes)) AS remote_bytes",
        "sha2(file_bytes, 256) AS remote_digest",
    )
    diff = materialize(
        align_summaries(source_files, remote_files, ["file_name"]).filter(
            "NOT (digest <=> remote_digest)"
        )
    )

    is_shorter = F.expr("(remote_bytes < source_bytes) IS TRUE")
    truncation_candidates = objects.join(
        broadcast_if_small(diff.filter(is_shorter)), "object_name"
    )
    prefix_digests = truncation_candidates.withColumn(
        "digest", F.expr("sha2(substring(file_bytes, 1, remote_bytes), 256)")
    )
    mismatches = diff.filter(~is_shorter).unionByName(
        prefix_digests.select(*diff.columns)
    )
    status = copy_status(F.expr("digest = remote_digest")).alias("status")
    return mismatches.select("file_name", status, "source_bytes", "remote_bytes")


def publish_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payloads whose counts differ between the topic and the published files.

    Redelivered messages are deduplicated before counting.
    """
    lines = read_dataset(spark, data_dir, "people_lines").select(
        drop_trailing_cr("line_text").alias("payload")
    )
    messages = (
        read_dataset(spark, data_dir, "topic_messages")
        .select("message_id", "payload")
        .distinct()
    )
    counts = (
        union_with_source({"lines": lines, "messages": messages})
        .groupBy("payload")
        .agg(
            *(
                F.expr(f"count_if(source = '{source}') AS n_{source}")
                for source in ("lines", "messages")
            )
        )
    )
    status_expr = "CASE WHEN n_lines = 0 THEN 'foreign' WHEN n_messages < n_lines THEN 'lost' ELSE 'doubled' END"
    return counts.filter("n_lines <> n_messages").withColumn(
        "status", F.expr(status_expr)
    )


DELIVERY_RECONCILIATION_SQL = f"""
SELECT file_name,
       CASE WHEN r.file_bytes IS NULL THEN 'missing' WHEN s.file_bytes IS NULL THEN 'unexpected'
            WHEN starts_with(hex(s.file_bytes), hex(r.file_bytes)) THEN 'truncated' ELSE 'different' END AS status,
       octet_length(s.file_bytes) AS source_bytes, octet_length(r.file_bytes) AS remote_bytes
FROM {sql.SELECTED_OBJECTS} s FULL JOIN remote_files r USING (file_name)
WHERE s.file_bytes IS DISTINCT FROM r.file_bytes"""

PUBLISH_RECONCILIATION_SQL = f"""
SELECT payload, coalesce(l.n, 0) AS n_lines, coalesce(m.n, 0) AS n_messages,
       CASE WHEN n_lines = 0 THEN 'foreign' WHEN n_messages < n_lines THEN 'lost' ELSE 'doubled' END AS status
FROM (SELECT {sql.LINE} AS payload, count(*) AS n FROM people_lines GROUP BY ALL) l
FULL JOIN (SELECT payload, count(DISTINCT message_id) AS n FROM topic_messages GROUP BY ALL) m USING (payload)
WHERE n_lines <> n_messages"""
