"""Watch a folder for new files.

Spark's file stream source skips empty files and names that start with ``_`` or ``.``, and tracks every seen
file name on the driver. Instead, each poll here lists the folder and appends an entry for each new file to a
journal, which the stream then reads.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadbay import storage
from loadbay.session import qualify
from loadbay.sources.listing import LISTING_SCHEMA, list_matching_files

# By default, a file stream ignores files more than a week older than the newest one.
_MAX_FILE_AGE = "36500d"


class Inbox:
    """Discovers new files in a folder or matching a glob pattern, and emits each once.

    Files must arrive fully written. The `journal` folder tracks them, so retain it as long as the stream's checkpoint.
    """

    def __init__(self, spark: SparkSession, pattern: str, journal: str):
        self._spark = spark
        self._pattern = pattern
        self._journal = qualify(spark, journal)

    def poll(self) -> None:
        """Record files that have arrived since the last poll in the journal. Safe to retry if interrupted."""
        storage.make_folder(self._journal)
        current_files = list_matching_files(self._spark, self._pattern, missing_ok=True)
        seen_files = self._spark.read.schema(LISTING_SCHEMA).parquet(self._journal)
        new_files = current_files.join(seen_files, "path", "anti")
        if not new_files.isEmpty():
            new_files.hint("rebalance").write.parquet(self._journal, mode="append")

    def arrivals(self) -> DataFrame:
        """Poll once, then return a streaming listing of the files discovered by all past and future polls."""
        self.poll()
        return (
            self._spark.readStream.schema(LISTING_SCHEMA)
            .option("maxFileAge", _MAX_FILE_AGE)
            .parquet(self._journal)
        )

    def feed(self, query: StreamingQuery, interval_seconds: int = 10) -> None:
        """Poll every `interval_seconds` until `query` terminates. Raises the query's exception if it fails."""
        while not query.awaitTermination(interval_seconds):
            self.poll()
