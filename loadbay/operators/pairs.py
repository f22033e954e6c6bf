"""Count item pairs that co-occur in more than one basket.

The input contains distinct (`basket`, `item`) rows. All pairs are enumerated only for narrow baskets, those
within the width limit. Wide baskets are checked only for pairs that can also occur elsewhere, which
avoids quadratic cost on skewed data, such as one basket with a third of all rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.operators.columns import union_all
from loadbay.operators.joins import skew_join
from loadbay.session import materialize

MAX_BASKET_WIDTH = 32
PAIR_COLUMNS = ("item_a", "item_b")


def _count_narrow_basket_pairs(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    exploded = baskets.selectExpr("items", "posexplode(items) AS (position, item_a)")
    pairs = exploded.selectExpr(
        "item_a", "explode(slice(items, position + 2, size(items))) AS item_b"
    )
    return pairs.groupBy(*PAIR_COLUMNS).agg(F.count("*").alias("n"))


def _generate_tiled_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Generate each basket's pairs in tiles of about `tile_size` by `tile_size`, distributed across tasks."""
    block_counts = basket_items.groupBy("basket").agg(
        F.ceil(F.count("*") / tile_size).alias("n_blocks")
    )
    blocks = (
        skew_join(basket_items, block_counts, ["basket"])
        .groupBy(
            "basket", "n_blocks", F.expr("pmod(xxhash64(item), n_blocks) AS block")
        )
        .agg(F.collect_list("item").alias("items"))
        .selectExpr(
            "basket", "block", "explode(sequence(0L, n_blocks - 1)) AS partner", "items"
        )
    )
    tiles = blocks.toDF("basket", "row", "column", "items_a").join(
        blocks.toDF("basket", "column", "row", "items_b").hint("merge"),
        ["basket", "row", "column"],
    )
    exploded = tiles.selectExpr("explode(items_a) AS item_a", "items_b")
    return exploded.selectExpr(
        "item_a", "explode(items_b) AS item_b", "1L AS n"
    ).filter("item_a < item_b")


def _count_wide_basket_pairs(
    basket_items: DataFrame, known_pairs: DataFrame, tile_size: int
) -> DataFrame:
    """Return partial counts from wide baskets for the pairs whose total can reach two.

    An item in only one wide basket can repeat only in pairs known from narrow baskets, so those pairs
    are looked up in that basket. Only items in multiple wide baskets are paired with one another.
    """
    item_stats = basket_items.groupBy("item").agg(
        F.count("*").alias("n_baskets"), F.min("basket").alias("basket")
    )
    recurring_items = skew_join(
        basket_items,
        item_stats.filter("n_baskets > 1").select("item"),
        ["item"],
        "semi",
    )
    single_basket_items = item_stats.filter("n_baskets = 1").select("item", "basket")

    symmetric_pairs_sql = "inline(array((item_a AS x, item_b AS y), (item_b AS x, item_a AS y))) AS (item, partner)"
    candidates = skew_join(
        known_pairs.selectExpr(*PAIR_COLUMNS, symmetric_pairs_sql),
        single_basket_items,
        ["item"],
    )
    matched = skew_join(
        candidates,
        basket_items.withColumnRenamed("item", "partner"),
        ["basket", "partner"],
        "semi",
    )
    return union_all(
        [
            matched.selectExpr(*PAIR_COLUMNS, "1L AS n").distinct(),
            _generate_tiled_pairs(recurring_items, tile_size),
        ]
    )


def count_repeated_pairs(
    basket_items: DataFrame, max_width: int = MAX_BASKET_WIDTH
) -> DataFrame:
    """Return all pairs `item_a` < `item_b` that share at least two baskets, with the exact basket count `n`.

    `basket_items` is scanned several times, so it should be persisted or materialized.
    """
    wide_baskets = (
        basket_items.groupBy("basket")
        .count()
        .filter(f"count > {max_width:d}")
        .select("basket")
    )
    if wide_baskets.isEmpty():
        return _count_narrow_basket_pairs(basket_items).filter("n >= 2")
    wide_baskets = materialize(wide_baskets)
    narrow_counts = materialize(
        _count_narrow_basket_pairs(
            skew_join(basket_items, wide_baskets, ["basket"], "anti")
        )
    )
    wide_counts = _count_wide_basket_pairs(
        materialize(skew_join(basket_items, wide_baskets, ["basket"], "semi")),
        narrow_counts,
        max_width,
    )
    return (
        union_all([narrow_counts, wide_counts])
        .groupBy(*PAIR_COLUMNS)
        .agg(F.sum("n").alias("n"))
        .filter("n >= 2")
    )
