"""A date-partitioned archive in which a rerun overwrites only the partitions present in its input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay import storage
from loadbay.session import qualify
from loadbay.sinks.commits import write_commit, read_last_commit
from loadbay.sinks.replacing import move_files, supersede_files
from loadbay.sources.listing import list_files


def _list_partition_files(spark: SparkSession, folder: str) -> DataFrame:
    files_df = list_files(spark, folder, prefix="date_stamp=").filter(
        F.col("object_name").endswith(".parquet")
    )
    return files_df.withColumn("date", F.substring_index("object_name", "/", 1))


def archive_by_date(df: DataFrame, folder: str) -> None:
    """Write `df` to ``date_stamp=<date>`` partitions under `folder`, readable by any Parquet reader.

    The archive is unchanged until all new files are staged. Rebalancing writes a small partition as a
    single file and splits a large one across multiple tasks.
    """
    spark = df.sparkSession
    folder = qualify(spark, folder)
    previous_commit = read_last_commit(folder)
    with storage.fresh_folder(folder, storage.STAGING_PREFIX) as staging:
        df.hint("rebalance", "date_stamp").write.partitionBy("date_stamp").parquet(
            staging, mode="append"
        )
        write_commit(folder, previous_commit, schema=df.schema.jsonValue())
        staged_df = _list_partition_files(spark, staging)
        supersede_files(
            _list_partition_files(spark, folder).join(
                staged_df.select("date"), "date", "semi"
            ),
            folder,
        )
        move_files(staged_df, staging, folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive using its committed schema. Filtering on `date_stamp` enables partition pruning."""
    folder = qualify(spark, folder)
    commit = read_last_commit(folder)
    if not commit:
        raise FileNotFoundError(f"there is no archive at {folder}")
    schema = StructType.fromJson(commit["schema"])
    return spark.read.schema(schema).parquet(folder).select(*schema.names)
