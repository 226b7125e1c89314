"""Frequent itemset mining."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.operators.joins import lookup_join
from lakestar.sources.scratch import materialize

ITEM_BLOCK_SIZE = 32


def find_frequent_pairs(basket_items: DataFrame, min_support_count: int) -> DataFrame:
    """Return the item pairs that co-occur in at least ``min_support_count`` baskets, with exact counts.

    ``basket_items`` has one row per ``basket`` and ``item``. In the result, ``item_a`` sorts before ``item_b``,
    ``baskets`` counts the baskets containing both, and ``baskets_a`` and ``baskets_b`` count those containing each.

    Avoids a self-join on baskets. Infrequent items are pruned first, baskets that become identical are
    deduplicated and weighted, and large baskets are split into blocks that are distributed across
    tasks. Each task partially aggregates its counts before the shuffle.
    """
    support_counts = basket_items.groupBy("item").agg(F.count("*").alias("support"))
    frequent_items = lookup_join(
        basket_items,
        materialize(support_counts.filter(F.col("support") >= min_support_count)),
        "item",
        "basket",
        "inner",
    )
    baskets = frequent_items.groupBy("basket").agg(
        F.sort_array(F.collect_list(F.struct("item", "support"))).alias("items")
    )
    item_count = F.size("items")
    weighted_baskets = (
        baskets.filter(item_count > 1)
        .groupBy("items")
        .agg(F.count("*").alias("weight"))
    )

    # Each block pairs each of its first ITEM_BLOCK_SIZE items with all subsequent items.
    block_starts = weighted_baskets.withColumn(
        "start", F.explode(F.sequence(F.lit(1), item_count - 1, F.lit(ITEM_BLOCK_SIZE)))
    )
    blocks = block_starts.select(
        "weight", F.slice("items", "start", item_count).alias("items")
    ).hint("rebalance", "items")
    left_items = blocks.select(
        "*", F.posexplode(F.slice("items", 1, ITEM_BLOCK_SIZE)).alias("index", "a")
    )
    pairs = left_items.select(
        "weight",
        "a",
        F.explode(F.slice("items", F.col("index") + 2, item_count)).alias("b"),
    )
    pair_counts = pairs.groupBy(
        F.col("a.item").alias("item_a"),
        F.col("b.item").alias("item_b"),
        F.col("a.support").alias("baskets_a"),
        F.col("b.support").alias("baskets_b"),
    ).agg(F.sum("weight").alias("baskets"))
    return pair_counts.filter(F.col("baskets") >= min_support_count)
