"""Join helpers for broadcasting small tables and handling skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.operators.sketches import frequent_values

MAX_BROADCAST_BYTES = 128 << 20
# Per-row overhead in a broadcast hash table, in addition to the row's values.
ROW_OVERHEAD_BYTES = 48
# A key is salted if it holds this fraction of the rows. The sketch can report at most 400 such keys.
HOT_KEY_SHARE = 0.005
MIN_ROWS_PER_SALT = 1_000


def align_summaries(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two summaries, returning one row per key found in either.

    Measures from a missing side are null. A key containing null never matches, so it may appear once per side.
    """
    return left.join(right, list(keys), "full")


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the estimated size of `df` is within `max_bytes`; otherwise leave it to a shuffle join.

    Estimating the size triggers a job, so `df` should be stored or cheap to compute.
    """
    n_bytes = df.selectExpr(
        f"sum(octet_length(string(struct(*))) + {ROW_OVERHEAD_BYTES})"
    ).first()[0]
    return F.broadcast(df) if (n_bytes or 0) <= max_bytes else df


def without_size_estimate(df: DataFrame) -> DataFrame:
    """Return `df` without a size estimate. Use for a short list of files that tasks expand into their contents.

    Spark would assume the contents are as small as the list, and broadcast them. A union with an empty source
    that has no statistics costs nothing, and defers the join strategy to the sizes observed at run time.
    """
    spark = df.sparkSession
    return df.union(spark.createDataFrame(spark.sparkContext.emptyRDD(), df.schema))


def skew_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that splits the hot keys of `facts` across tasks.

    Adaptive query execution (AQE) splits skewed join partitions, but only if both inputs come directly from a
    shuffle and nothing downstream relies on the join's partitioning. It therefore skips the common case of a
    lookup that was just grouped by the join key. Null-safe equality gives the join its own shuffles, so it
    qualifies, as does a subsequent plain join on the same key. Null keys match one another.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return facts.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: str,
    all_keys: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of `facts` by a hash of `salt_by` to balance tasks.

    Unlike `skew_join`, this does not need AQE, but it costs a scan of `all_keys`: a single cheap column with
    the same distribution as the join key in `facts`. A sketch of it finds the hot keys, and only their
    `lookup` rows are replicated. Null keys never match, and are salted as well.
    """
    max_salts = 4 * int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_counts = frequent_values(all_keys.toDF(key), key, HOT_KEY_SHARE).selectExpr(
        f"value AS {key}",
        f"least(ceil(approx_rows / {MIN_ROWS_PER_SALT}), {max_salts}) AS _n_salts",
    )
    # The sketch is approximate, so collect it once; otherwise the two sides might get different salt counts.
    hot_keys = facts.sparkSession.createDataFrame(
        salt_counts.toArrow(), salt_counts.schema
    )

    def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        return (
            df.join(F.broadcast(hot_keys), key, "left")
            .withColumn("_salt", F.expr(salt_sql))
            .drop("_n_salts")
        )

    salted_facts = with_salt(
        facts,
        f"pmod(xxhash64({salt_by}), if({key} IS NULL, {max_salts}, nvl(_n_salts, 1)))",
    )
    replicated_lookup = with_salt(lookup, "explode(sequence(0L, nvl(_n_salts, 1) - 1))")
    return salted_facts.join(replicated_lookup, [key, "_salt"], how).drop("_salt")
