"""Exact item co-occurrence analysis that avoids expanding very large baskets into all pairs.

``items`` is always a materialized DataFrame of distinct ``basket`` and integer ``item`` pairs.

Pairs are generated in tiles of about ``tile_size`` items per side to bound the work per task. A
basket that exceeds one tile is *large*. An item's largest such basket is its *anchor*, which is
only probed for that item, never expanded. The cost therefore stays linear in basket size even if
one basket contains the whole catalog.
"""

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.frames import estimate_num_partitions, union_all
from starmart.operators.joins import lookup_join
from starmart.storage.scratch import CheckpointChain, materialize

TILE_SIZE = 256
LINKS_PER_SLICE = 10_000
_SIGNATURE_COLUMNS = ["spread", "first_sum", "second_sum"]


def _basket_sizes(items: DataFrame) -> DataFrame:
    return items.groupBy("basket").agg(F.count("*").alias("size"))


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))


def _hash_salt(column: str, num_salts: Column) -> Column:
    return F.pmod(F.xxhash64(column), num_salts)


def _tiled_join(
    left: DataFrame, left_column: str, right: DataFrame, right_column: str
) -> DataFrame:
    """Join two DataFrames on ``basket``, salting each basket into a ``tiles`` by ``tiles`` grid."""
    tiles = F.col("tiles")
    left = left.withColumn("x", _hash_salt(left_column, tiles)).withColumn(
        "y", _explode_salts(tiles)
    )
    right = right.withColumn("x", _explode_salts(tiles))
    right = right.withColumn("y", _hash_salt(right_column, tiles))
    return left.join(right.drop("tiles"), ["basket", "x", "y"])


class _BasketSplit:
    """Splits the rows of ``items`` by basket type: ordinary, large or anchor."""

    def __init__(self, items: DataFrame, tile_size: int):
        large_baskets = materialize(
            _basket_sizes(items).filter(F.col("size") > tile_size)
        )
        self.has_large = not large_baskets.isEmpty()
        self.ordinary = items.withColumn("tiles", F.lit(1).cast("long"))
        if self.has_large:
            self.ordinary = lookup_join(self.ordinary, large_baskets, "basket", "anti")
            self.large = materialize(
                lookup_join(items, large_baskets, "basket", "inner")
            )
            largest_basket = F.max(F.struct("size", "basket")).alias("anchor")
            self.anchors = materialize(self.large.groupBy("item").agg(largest_basket))
            anchor_keys = self.anchors.select("anchor.basket", "item")
            self.unanchored = self.large.join(anchor_keys, ["basket", "item"], "anti")


def find_equivalent_items(items: DataFrame) -> DataFrame:
    """Group items that appear in exactly the same baskets, skipping items in only one basket.

    Returns each ``item`` with its group's representative (``leader``, the smallest item) and basket
    count (``spread``). Results for a pair also apply to equivalent items, so only representatives
    need to be paired. Basket sets are compared by size and two 64-bit checksums.
    """
    checksums = [
        F.sum(F.xxhash64(F.lit(seed), "basket").cast("decimal(20,0)"))
        for seed in (1, 2)
    ]
    signatures = (
        items.groupBy("item")
        .agg(F.count("*"), *checksums)
        .toDF("item", *_SIGNATURE_COLUMNS)
    )
    signatures = materialize(signatures.filter(F.col("spread") > 1))
    representatives = signatures.groupBy(_SIGNATURE_COLUMNS).agg(
        F.min("item").alias("leader")
    )
    return materialize(
        lookup_join(signatures, representatives, _SIGNATURE_COLUMNS).select(
            "item", "leader", "spread"
        )
    )


def filter_representatives(items: DataFrame, equivalent_items: DataFrame) -> DataFrame:
    """Filter ``items`` to the representatives in ``equivalent_items`` and add their ``spread``."""
    representatives = equivalent_items.filter(F.col("item") == F.col("leader")).drop(
        "leader"
    )
    return materialize(lookup_join(items, representatives, "item", "inner"))


def repeated_pairs(
    items: DataFrame, tile_size: int = TILE_SIZE, one_basket_in: int | None = None
) -> DataFrame:
    """Return item pairs ``a < b`` that share at least two baskets, with the count in ``baskets``.

    The smaller of two shared baskets is neither item's anchor, so excluding anchors loses no pairs
    (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006). A pair's count can miss at most one
    basket, the smaller of the two anchors, which is probed separately.

    If ``one_basket_in`` is set, ``items`` must include each item's ``spread``, and a pair must also
    share at least ``1 / one_basket_in`` of each item's baskets. Pairs whose basket counts differ
    too much to meet that threshold are pruned before aggregation.
    """
    split = _BasketSplit(items, tile_size)
    to_expand = split.ordinary
    if split.has_large:
        unanchored = materialize(split.unanchored.drop("size"))
        tile_counts = _basket_sizes(unanchored).select(
            "basket", F.ceil(F.col("size") / tile_size).alias("tiles")
        )
        to_expand = to_expand.unionByName(
            lookup_join(unanchored, tile_counts, "basket")
        )
    left, right = (
        to_expand.withColumnsRenamed({"item": side, "spread": f"spread_{side}"})
        for side in "ab"
    )
    candidates = _tiled_join(left, "a", right, "b").filter(F.col("a") < F.col("b"))
    min_support = F.lit(2)
    if one_basket_in:
        min_support = F.greatest(
            min_support, F.ceil(F.greatest("spread_a", "spread_b") / one_basket_in)
        )
        candidates = candidates.filter(F.least("spread_a", "spread_b") >= min_support)
    pairs = candidates.groupBy("a", "b", min_support.alias("needed")).agg(
        F.count("*").alias("baskets")
    )
    if split.has_large:
        pairs = _add_shared_anchor_counts(materialize(pairs), split)
    return pairs.filter(F.col("baskets") >= F.col("needed")).drop("needed")


def _add_shared_anchor_counts(pairs: DataFrame, split: _BasketSplit) -> DataFrame:
    with_anchors = pairs
    for side in "ab":
        anchors = split.anchors.toDF(side, f"anchor_{side}")
        with_anchors = lookup_join(with_anchors, anchors, side, keys_like=pairs)
    a_is_smaller = F.col("anchor_a") <= F.col("anchor_b")
    smaller_anchor = F.when(a_is_smaller, F.col("anchor_a.basket")).otherwise(
        F.col("anchor_b.basket")
    )
    other_item = F.when(a_is_smaller, F.col("b")).otherwise(F.col("a"))
    probes = with_anchors.select(
        *pairs.columns, smaller_anchor.alias("basket"), other_item.alias("item")
    )
    match_count = F.col("size").isNotNull().cast("long")
    joined = lookup_join(probes, split.large, ["basket", "item"])
    return joined.select(
        "a", "b", "needed", (F.col("baskets") + match_count).alias("baskets")
    )


def neighbour_counts(items: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Count the distinct other items that share a basket with each ``item``.

    Baskets are encoded as bitsets with 64 IDs per word. ``neighbours`` is the size of the item's
    anchor plus the bits set only by its other baskets, minus one for the item itself.
    """

    def build_bitsets(df: DataFrame, output_column: str) -> DataFrame:
        bit_mask = F.expr("shiftleft(1L, CAST(item & 63 AS INT))")
        by_word = df.groupBy("basket", "tiles", F.shiftright("item", 6).alias("word"))
        return by_word.agg(F.bit_or(bit_mask).alias(output_column))

    def with_tile_counts(df: DataFrame) -> DataFrame:
        return df.select(
            "basket", "item", F.ceil(F.col("size") / tile_size).alias("tiles")
        )

    split = _BasketSplit(items, tile_size)
    to_expand = members = split.ordinary
    if split.has_large:
        to_expand = to_expand.unionByName(with_tile_counts(split.unanchored))
        large_members = lookup_join(
            split.large, split.unanchored.select("basket").distinct(), "basket", "semi"
        )
        members = members.unionByName(with_tile_counts(large_members))
    item_bitsets = _tiled_join(
        to_expand, "item", build_bitsets(members, "bits"), "word"
    )
    neighbour_bitsets = item_bitsets.groupBy("item", "word").agg(
        F.bit_or("bits").alias("bits")
    )
    counts = neighbour_bitsets.select("item", F.bit_count("bits").alias("size"))
    if split.has_large:
        anchors = split.anchors.select("item", "anchor.basket", "anchor.size")
        probes = lookup_join(
            materialize(neighbour_bitsets), anchors.drop("size"), "item"
        )
        joined = lookup_join(
            probes,
            build_bitsets(with_tile_counts(split.large), "known"),
            ["basket", "word"],
        )
        non_anchor_bits = F.col("bits").bitwiseAND(F.bitwise_not(F.zeroifnull("known")))
        counts = joined.select("item", F.bit_count(non_anchor_bits).alias("size"))
        counts = counts.unionByName(anchors.drop("basket"))
    return counts.groupBy("item").agg((F.sum("size") - 1).alias("neighbours"))


def basket_pagerank(
    items: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_slice: int = LINKS_PER_SLICE,
) -> DataFrame:
    """Compute a PageRank ``score`` for each non-isolated item, weighting edges by shared baskets.

    Item pairs are never generated. Each item contributes a share of its score to each of its
    baskets and receives the other items' contributions, so an iteration is linear in the rows of
    ``items``. Items and baskets with more than ``links_per_slice`` rows are salted into slices.
    """
    size = F.col("size")
    item_slices = F.ceil(F.col("degree") / links_per_slice)
    degree_aggs = F.count("*").alias("degree"), F.sum(size - 1).alias("weight")
    links = materialize(
        lookup_join(items, _basket_sizes(items).filter(size > 1), "basket", "inner")
    )
    nodes = materialize(
        links.groupBy("item").agg(*degree_aggs, F.max(size).alias("size"))
    )
    node_count, max_basket_size = nodes.agg(F.count("*"), F.max(size)).first()
    if not node_count:
        return nodes.select("item", F.lit(0.0).alias("score"))

    links_with_degree = lookup_join(links, nodes.drop("size"), "item")
    salted_links = (
        links_with_degree.select(
            *links.columns, _hash_salt("basket", item_slices).alias("slice")
        )
        .repartition(estimate_num_partitions(links), "item", "slice")
        .sortWithinPartitions("item", "slice")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    share = (F.col("score") / F.col("weight")).alias("share")
    score = (1 - damping) / node_count + damping * F.sum(F.col("pool") - F.col("share"))
    scores = nodes.withColumn("score", F.lit(1 / node_count))
    checkpoints = CheckpointChain()
    try:
        for _ in range(iterations):
            shares = scores.select(
                "item", _explode_salts(item_slices).alias("slice"), share
            )
            contributions = salted_links.join(shares, ["item", "slice"])
            with_totals = _with_basket_share_totals(
                contributions, links_per_slice, max_basket_size
            )
            scores = checkpoints.advance(
                with_totals.groupBy("item").agg(*degree_aggs, score.alias("score"))
            )
    finally:
        salted_links.unpersist()
    return scores.select("item", "score")


def _with_basket_share_totals(
    links: DataFrame, links_per_slice: int, max_basket_size: int
) -> DataFrame:
    """Add a ``pool`` column holding the total ``share`` of each link's basket."""
    fits_one_slice = F.col("size") <= links_per_slice
    num_slices = F.ceil(F.col("size") / links_per_slice)
    small_with_totals = links.filter(fits_one_slice).withColumn(
        "pool", F.sum("share").over(Window.partitionBy("basket"))
    )
    if max_basket_size <= links_per_slice:
        return small_with_totals
    large_links = links.filter(~fits_one_slice).withColumn(
        "slice", _hash_salt("item", num_slices)
    )
    totals = large_links.groupBy("basket", "size").agg(F.sum("share").alias("pool"))
    totals = totals.select("basket", _explode_salts(num_slices).alias("slice"), "pool")
    return small_with_totals.unionByName(large_links.join(totals, ["basket", "slice"]))


def frequent_itemsets(items: DataFrame, min_baskets: int) -> DataFrame:
    """Return itemsets of two or more items that appear in at least ``min_baskets`` baskets.

    Each row holds an itemset (``items``) and its support count (``baskets``). Baskets are first
    pruned to individually frequent items. There are at most ``items.count() / min_baskets`` of
    those, which bounds the size of every basket.

    Itemsets then grow by one item per iteration. Each row represents all baskets with the same
    frequent ``prefix`` and the same suffix of larger items (``rest``). The suffix is pruned to the
    items that keep the prefix frequent. MLlib's FP-Growth is not used because its in-memory trees
    overflow the stack on a basket with a few hundred frequent items.
    """
    suffix = F.col("rest")
    support = F.sum("baskets").alias("baskets")
    frequent_items = items.groupBy("item").count().filter(F.col("count") >= min_baskets)
    projections = (
        lookup_join(items, materialize(frequent_items), "item", "semi")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("rest"))
        .select(
            F.slice(suffix, 1, 0).alias("prefix"), suffix, F.lit(1).alias("baskets")
        )
    )
    extended_prefix = F.array_append("prefix", F.col("item"))
    itemset_levels = []
    while not (itemset_levels and itemset_levels[-1].isEmpty()):
        projections = materialize(
            projections.select("*", F.posexplode(suffix).alias("position", "item"))
            .filter(F.col("position") + 1 < F.size(suffix))
            .withColumn("rest", F.slice(suffix, F.col("position") + 2, F.size(suffix)))
            .groupBy(extended_prefix.alias("prefix"), suffix)
            .agg(support)
        )
        candidates = (
            projections.withColumn("item", F.explode(suffix))
            .groupBy("prefix", "item")
            .agg(support)
        )
        itemset_levels.append(
            materialize(candidates.filter(F.col("baskets") >= min_baskets))
        )
        extensions = (
            itemset_levels[-1]
            .groupBy("prefix")
            .agg(F.collect_list("item").alias("viable"))
        )
        projections = lookup_join(projections, extensions, "prefix", "inner")
        projections = projections.withColumn(
            "rest", F.array_intersect(suffix, "viable")
        ).drop("viable")
    return union_all(itemset_levels).select(extended_prefix.alias("items"), "baskets")
