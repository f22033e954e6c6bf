"""Topic consumers. The input is a stream of `message_id`, `published_at` and `payload` that may contain duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loadbay.functions.text import count_occurrences
from loadbay.operators.columns import union_all
from loadbay.operators.lines import to_json_lines
from loadbay.sinks.state import TransactionalStore, TableSpec
from loadbay.sinks.topics import build_stream_writer
from loadbay.sources.datasets import PEOPLE_FIELDS
from loadbay.streaming.copies import deduplicate_stream
from loadbay.streaming.runner import build_transactional_writer

DOCUMENTS_SCHEMA = "message_id bigint, published_at timestamp_ntz, value string"
_HOURLY_VOLUME_SCHEMA = "hour_start timestamp_ntz, n_deliveries bigint, n_messages bigint, n_bytes bigint, n_malformed bigint"


def forward_as_json(messages_df: DataFrame, topic: str) -> DataStreamWriter:
    """Deduplicate messages and publish them to `topic`, with each people record as a JSON document in `value`."""
    documents_df = to_json_lines(
        deduplicate_stream(messages_df, ["message_id"]), PEOPLE_FIELDS, column="payload"
    )
    return build_stream_writer(
        documents_df.withColumnRenamed("json_text", "value"), topic
    )


def get_volume_tables(spark: SparkSession, folder: str) -> TransactionalStore:
    """Return the store where `track_hourly_volume` writes the ``hours`` table."""
    return TransactionalStore(
        spark, folder, {"hours": TableSpec(_HOURLY_VOLUME_SCHEMA, key=["hour_start"])}
    )


def track_hourly_volume(messages_df: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain the delivery count and the deduplicated message, byte and malformed payload counts per UTC hour."""
    with_hour_df = messages_df.withColumn(
        "hour_start",
        F.expr(
            "cast(date(published_at) AS timestamp_ntz) + make_dt_interval(0, hour(published_at))"
        ),
    )
    metrics_df = with_hour_df.select(
        "message_id",
        "hour_start",
        F.octet_length("payload").alias("size"),
        (count_occurrences("payload", ",") != len(PEOPLE_FIELDS) - 1).alias(
            "malformed"
        ),
    )
    deliveries_df = with_hour_df.selectExpr("hour_start", "true AS delivered")
    events_df = union_all(
        [deliveries_df, deduplicate_stream(metrics_df, ["message_id"])]
    )
    hourly_df = events_df.groupBy("hour_start").agg(
        F.expr("count(delivered) AS n_deliveries"),
        F.expr("count(message_id) AS n_messages"),
        F.expr("sum(size) AS n_bytes"),
        F.expr("count_if(malformed) AS n_malformed"),
    )
    store = get_volume_tables(messages_df.sparkSession, folder)
    return build_transactional_writer(
        hourly_df,
        store,
        lambda updates_df: store.write("hours", updates_df),
        mode="update",
    )
