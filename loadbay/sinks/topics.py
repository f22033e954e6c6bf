"""Read and write topics, which are append-only collections of messages.

A topic is either ``kafka://host:port/name``, which requires Spark's Kafka connector, or a folder of Parquet
files that emulates one. Write to a folder from either batch jobs or a single streaming query: once a stream
has written there, Spark's readers see only that stream's files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

_KAFKA_PREFIX = "kafka://"


def _get_format_and_options(
    topic: str, topic_option: str
) -> tuple[str, dict[str, str]]:
    """Return the data source format and options for `topic`."""
    if not topic:
        raise ValueError("a topic is required")
    if not topic.startswith(_KAFKA_PREFIX):
        return "parquet", {"path": topic}
    servers, _, name = topic.removeprefix(_KAFKA_PREFIX).partition("/")
    return "kafka", {"kafka.bootstrap.servers": servers, topic_option: name}


def publish(messages: DataFrame, topic: str) -> None:
    """Append one message per row to `topic`, using `value` as the payload. Ordering is not guaranteed."""
    data_format, options = _get_format_and_options(topic, "topic")
    messages.write.format(data_format).options(**options).mode("append").save()


def build_stream_writer(messages: DataFrame, topic: str) -> DataStreamWriter:
    """Build a streaming writer for `topic`. Delivery is exactly-once to a folder and at-least-once to Kafka."""
    data_format, options = _get_format_and_options(topic, "topic")
    return messages.writeStream.format(data_format).options(**options)


def read_topic(
    spark: SparkSession, topic: str, schema: str = "value string"
) -> DataFrame:
    """Read all messages in `topic`. For a folder-backed topic, `schema` describes the published columns."""
    data_format, options = _get_format_and_options(topic, "subscribe")
    reader = spark.read.format(data_format).options(**options)
    if data_format == "kafka":
        return reader.load().selectExpr("string(value) AS value")
    return reader.schema(schema).load()
