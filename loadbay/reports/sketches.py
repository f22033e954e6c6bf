"""Approximate aggregations using sketches. Each scans its posts once and shuffles only the sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.posts import union_posts, parse_posts
from loadbay.operators.sketches import frequent_values, merge_group_id
from loadbay.session import create_scratch_database
from loadbay.sinks.tables import replace_table
from loadbay.sources.datasets import read_dataset, read_posts

# 2^14 registers give distinct counts with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
KLL_SIZE = 8192


def build_user_sketches(posts: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of user ids per source and year from the output of `parse_posts`."""
    grouped = (
        posts.select("source", "year", "userid", merge_group_id())
        .dropna()
        .groupBy("source", "year", "part")
    )
    partial_sketches = grouped.agg(
        F.hll_sketch_agg("userid", HLL_LG_CONFIG_K).alias("sketch")
    )
    return partial_sketches.groupBy("source", "year").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )


def estimate_distinct_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per source and year from `build_user_sketches`, labeling totals ``all``."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_users")
    return (
        sketches.cube("source", "year").agg(estimate).fillna("all", ["source", "year"])
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Write the sketches to ``user_sketches`` in `database`, and estimate distinct users from that table alone."""
    database = database or create_scratch_database(spark, "sketches")
    sketches = build_user_sketches(
        parse_posts(union_posts(*read_posts(spark, data_dir)))
    )
    return estimate_distinct_users(replace_table(sketches, f"{database}.user_sketches"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of valid scores per source and year."""
    posts = parse_posts(union_posts(*read_posts(spark, data_dir)))
    quantiles = f"kll_sketch_get_quantile_double(kll_merge_agg_double(sketch, {KLL_SIZE}), array(0.5D, 0.9D, 0.99D))"
    return (
        posts.select("source", "year", "score", merge_group_id())
        .dropna()
        .groupBy("source", "year", "part")
        .agg(
            F.count("*").alias("n"),
            F.kll_sketch_agg_double("score", KLL_SIZE).alias("sketch"),
        )
        .groupBy("source", "year")
        .agg(F.sum("n").alias("n_scores"), F.expr(quantiles).alias("p"))
        .selectExpr(
            "source", "year", "n_scores", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
        )
    )


def approx_hot_owners(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find owner ids, including placeholders, that account for at least `min_share` of all answer rows."""
    owners = frequent_values(
        read_dataset(spark, data_dir, "answers"), "owneruserid", min_share
    )
    return owners.withColumnRenamed("value", "userid")
