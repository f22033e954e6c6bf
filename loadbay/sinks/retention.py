"""List superseded files for retention cleanup.

The library never deletes output from previous runs. These listings tell the storage owner which files can
be expired. Run them only when no writes are in progress, because uncommitted files also appear obsolete.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.session import qualify
from loadbay.sinks.commits import read_last_commit
from loadbay.sinks.replacing import SUPERSEDED_FOLDER
from loadbay.sinks.tables import VERSIONS_SUFFIX
from loadbay.sources.listing import list_files


def list_superseded_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files superseded by an export, archive or delivery, or no longer referenced by a `TransactionalStore`."""
    live_folders = read_last_commit(qualify(spark, folder)).get("live")
    if live_folders is None:
        return list_files(spark, folder, f"{SUPERSEDED_FOLDER}/")
    layer_folder = F.regexp_extract("object_name", "^([^/]+/[^/]+)/", 1)
    return list_files(spark, folder).filter(~layer_folder.isin("", *live_folders))


def list_superseded_table_files(spark: SparkSession, table_name: str) -> DataFrame:
    """List the files from previous versions of a table written by `replace_table`."""
    details_df = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", args={"name": table_name}
    )
    location = details_df.filter("col_name = 'Location'").tail(1)[0].data_type
    versions_folder, _, current_version = unquote(location).rpartition("/")
    if not versions_folder.endswith(VERSIONS_SUFFIX):
        raise ValueError(f"{table_name} was not written by replace_table")
    return list_files(spark, versions_folder, "version-").filter(
        ~F.col("object_name").startswith(f"{current_version}/")
    )
