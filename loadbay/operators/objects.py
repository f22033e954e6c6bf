"""Select the objects to deliver and derive their destination file names.

The file name is the second path segment of `object_name`. An object under the prefix is delivered if that
name contains ``.csv`` anywhere, so ``data2/x.csv`` and ``data/x.csv.bak`` match, while ``data/archive/x.csv``
and ``data/x.CSV`` do not. Objects with the same file name are deduplicated by keeping the greatest
`object_name`, which gives the same result as copying them sequentially in sorted order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.text import split_literal
from loadbay.operators.versions import latest_per_key

# The prefix of dumps and exports under a root, and the substring a file name must contain to be delivered.
DATA_PREFIX = "data"
CSV_MARKER = ".csv"


def _is_csv() -> Column:
    return F.col("file_name").contains(CSV_MARKER)


def with_file_names(objects: DataFrame, prefix: str = DATA_PREFIX) -> DataFrame:
    """Filter objects by `prefix` and add `file_name`, which is null if there is no second path segment."""
    filtered = objects.filter(F.col("object_name").startswith(prefix))
    return filtered.withColumn("file_name", F.get(split_literal("object_name", "/"), 1))


def filter_csv_objects(objects: DataFrame, prefix: str = DATA_PREFIX) -> DataFrame:
    """Return the objects eligible for delivery, with their `file_name`. Supports streaming DataFrames."""
    return with_file_names(objects, prefix).filter(_is_csv())


def select_csv_objects(objects: DataFrame, prefix: str = DATA_PREFIX) -> DataFrame:
    """Return the objects to deliver, deduplicated by `file_name`."""
    return latest_per_key(
        filter_csv_objects(objects, prefix), ["file_name"], order="object_name"
    )


def get_delivery_outcomes(objects: DataFrame, prefix: str = DATA_PREFIX) -> DataFrame:
    """Return every object under `prefix` with its `file_name` and delivery `outcome`.

    The join key is the unique object name, so a very common file name causes no skew.
    """
    selected = select_csv_objects(objects, prefix).selectExpr(
        "object_name", "true AS wins"
    )
    outcome = (
        F.when(F.isnull("file_name"), "no_file_name")
        .when(~_is_csv(), "not_csv")
        .when(F.col("wins"), "deliver")
        .otherwise("overwritten")
    )
    joined = with_file_names(objects, prefix).join(selected, "object_name", "left")
    return joined.withColumn("outcome", outcome).drop("wins")


def copy_status(prefix_matches: Column) -> Column:
    """Classify a remote file against its source, using the `remote_bytes` and `source_bytes` columns.

    `prefix_matches` is true if the remote file's content is a byte prefix of the source.
    """
    return (
        F.when(F.isnull("remote_bytes"), "missing")
        .when(F.isnull("source_bytes"), "unexpected")
        .when(
            prefix_matches,
            F.expr("if(remote_bytes < source_bytes, 'truncated', 'equal')"),
        )
        .otherwise("different")
    )
