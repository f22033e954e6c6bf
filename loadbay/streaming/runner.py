"""Helpers for starting streaming queries and writing to tables with exactly-once semantics."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loadbay.session import using_settings
from loadbay.sinks.state import TransactionalStore

# Store state on executor disks rather than on the heap. Leave changelog checkpointing disabled: with it,
# an interrupted task can leave a state store that retries on the same executor cannot load.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A query copies the session config on start, so only one query may override it at a time.
_QUERY_START_LOCK = threading.Lock()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_location: str,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start `writer` and return the running query. `checkpoint_location` must be on shared storage.

    Each state partition adds a commit to every micro-batch, so the default is one per core. The count
    is fixed on the first start; set `state_partitions` higher if the cluster is expected to grow.
    """
    n_partitions = state_partitions or spark.sparkContext.defaultParallelism
    with _QUERY_START_LOCK, using_settings(
        spark, {**STATE_STORE_CONFIG, "spark.sql.shuffle.partitions": str(n_partitions)}
    ):
        return writer.option("checkpointLocation", checkpoint_location).start()


def run_available_now(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_location: str,
    state_partitions: int | None = None,
) -> None:
    """Process all data that has arrived since the last run, then stop. Query failures are raised."""
    query = start(
        spark, writer.trigger(availableNow=True), checkpoint_location, state_partitions
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def build_transactional_writer(
    stream_df: DataFrame,
    store: TransactionalStore,
    write_batch: Callable[[DataFrame], object],
    mode: str = "append",
) -> DataStreamWriter:
    """Build a stream writer that calls `write_batch` on each micro-batch within a single transaction on `store`.

    If the query stops between that commit and its checkpoint commit, it replays the batch. A replayed batch
    is not rewritten, but is still evaluated because that is the only way to rebuild the streaming state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.has_batch(batch_id):
            batch_df.write.format("noop").mode("append").save()
            return
        with store.transaction(batch_id):
            write_batch(batch_df)

    return stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
