"""Market basket analysis. Each cart is treated as a set of distinct products."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.baskets import (
    basket_pagerank,
    frequent_itemsets,
    filter_representatives,
    neighbour_counts,
    repeated_pairs,
    find_equivalent_items,
)
from starmart.operators.graph import connected_components
from starmart.operators.joins import lookup_join
from starmart.storage.scratch import materialize


def cart_items(orders: DataFrame) -> DataFrame:
    """Return distinct cart-product pairs as ``basket`` and ``item``, materialized for reuse."""
    items = orders.select(
        F.col("cart_id").alias("basket"), F.col("product_id").alias("item")
    )
    return materialize(items.dropna().distinct())


def _count_carts_per_item(items: DataFrame) -> DataFrame:
    return items.groupBy("item").agg(F.count("*").alias("carts"))


def _count_item_pairs(items: DataFrame) -> DataFrame:
    """Return pairs found in at least two carts, with cart counts for the pair and each product."""
    pairs = materialize(
        repeated_pairs(items).toDF("product_a", "product_b", "pair_carts")
    )
    pair_counts = pairs
    for side in "ab":
        item_counts = _count_carts_per_item(items).toDF(
            f"product_{side}", f"carts_{side}"
        )
        pair_counts = lookup_join(
            pair_counts, item_counts, f"product_{side}", keys_like=pairs
        )
    return pair_counts


def pair_affinity(orders: DataFrame) -> DataFrame:
    """Compute confidence and lift for product pairs that co-occur in at least two carts."""
    items = cart_items(orders)
    n_carts = items.select(F.count_distinct("basket")).scalar()
    both, a, b = (
        F.col(name).cast("double") for name in ("pair_carts", "carts_a", "carts_b")
    )
    measures = {"confidence_a_to_b": both / a, "confidence_b_to_a": both / b}
    return _count_item_pairs(items).withColumns(
        {**measures, "lift": both * n_carts / (a * b)}
    )


def affinity_groups(orders: DataFrame, confidence_divisor: int = 5) -> DataFrame:
    """Group products into connected components, each identified by its lowest product id.

    Two products share an edge if they co-occur in at least two carts and in at least
    ``1 / confidence_divisor`` of each product's carts. Products found in exactly the same carts are
    linked to the one with the lowest id, and only that representative is paired with others.
    """
    items = cart_items(orders)
    equivalents = find_equivalent_items(items)
    pairs = repeated_pairs(
        filter_representatives(items, equivalents), one_basket_in=confidence_divisor
    )
    edges = pairs.select("a", "b").union(equivalents.select("item", "leader"))
    groups = connected_components(items.select("item").distinct(), edges)
    return groups.toDF("product_id", "group_id", "group_size")


def copurchase_rank(orders: DataFrame) -> DataFrame:
    """Compute each product's neighbour count and PageRank in the co-purchase graph."""
    items = cart_items(orders)
    ranked = neighbour_counts(items).join(basket_pagerank(items), "item")
    return ranked.withColumnRenamed("item", "product_id")


def frequent_sets(
    orders: DataFrame, min_carts: int = 5, support_divisor: int = 500
) -> DataFrame:
    """Find all frequent itemsets of two or more products.

    An itemset must appear in at least ``min_carts`` carts and ``1 / support_divisor`` of all carts.
    """
    items = cart_items(orders)
    n_carts = items.select("basket").distinct().count()
    itemsets = frequent_itemsets(
        items, max(min_carts, math.ceil(n_carts / support_divisor))
    )
    return itemsets.select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").cast("long").alias("set_size"),
        F.col("baskets").alias("carts"),
        (F.col("baskets") / n_carts).alias("support"),
    )
