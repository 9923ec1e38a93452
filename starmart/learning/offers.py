"""Recommend products to shop users using association rules mined from carts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.analytics.affinity import cart_items
from starmart.functions.dates import with_day
from starmart.operators.baskets import (
    filter_representatives,
    repeated_pairs,
    find_equivalent_items,
)
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import with_running_totals
from starmart.operators.repeat import repeat_rows
from starmart.storage.scratch import materialize

MIN_CONFIDENCE = 0.05
# Pseudocount added to the denominator so that low-support rules do not get high confidence.
PRIOR_CARTS = 5
POPULARITY_WEIGHT = 0.3


def mine_association_rules(items: DataFrame, item_groups: DataFrame) -> DataFrame:
    """Mine rules from antecedent ``leader`` to consequent ``offered``, with their ``confidence``.

    Each side is the representative of a group of equivalent items. A rule applies to all members of
    both groups, so a group with multiple items also gets a rule to itself.
    """
    pairs = materialize(repeated_pairs(filter_representatives(items, item_groups)))
    group_sizes = item_groups.groupBy("leader", "spread").count()
    self_rules = group_sizes.filter(F.col("count") > 1).select(
        "leader", "leader", "spread"
    )
    rules = pairs.union(pairs.select("b", "a", "baskets")).union(self_rules)
    confidence = F.col("baskets") / (F.col("spread") + PRIOR_CARTS)
    return (
        lookup_join(rules.toDF("leader", "offered", "baskets"), group_sizes, "leader")
        .select("leader", "offered", confidence.alias("confidence"))
        .filter(F.col("confidence") >= MIN_CONFIDENCE)
    )


def _rule_based_candidates(
    order_lines: DataFrame,
    purchases: DataFrame,
    popularity_ranks: DataFrame,
    top_k: int,
) -> DataFrame:
    """Generate candidates per user from association rules, with ``votes`` and ``popularity``.

    Equivalent items have the same ``votes`` (summed confidence), so only the ``top_k`` most popular
    unpurchased items in each group are needed.
    """
    items = cart_items(order_lines)
    item_groups = find_equivalent_items(items)
    members = item_groups.select(F.col("item").alias("offer"), "leader").join(
        popularity_ranks, "offer"
    )
    ranked_members = materialize(
        with_running_totals(members, ["leader", "place"], {"turn": F.lit(1)})
    )
    group_ranges = ranked_members.groupBy(F.col("leader").alias("offered")).agg(
        F.min("turn").alias("first_turn"), F.count("*").alias("members")
    )
    rules = materialize(
        lookup_join(
            materialize(mine_association_rules(items, item_groups)),
            group_ranges,
            "offered",
        )
    )

    purchased_groups = lookup_join(
        purchases.toDF("user_id", "item"), item_groups, "item", "inner"
    )
    purchased_groups = materialize(
        purchased_groups.groupBy("user_id", "leader").agg(F.count("*").alias("held"))
    )
    # Sum as decimals so that ties, and therefore ranks, are deterministic regardless of row order.
    rule_score = F.sum(F.col("confidence").cast("decimal(8,7)") * F.col("held")).cast(
        "double"
    )
    purchased_count = F.zeroifnull(
        F.max(F.when(F.col("leader") == F.col("offered"), F.col("held")))
    )
    scored_groups = (
        lookup_join(purchased_groups, rules, "leader", "inner")
        .groupBy("user_id", "first_turn", "members")
        .agg(rule_score.alias("votes"), (purchased_count + top_k).alias("depth"))
    )
    candidate_slots = repeat_rows(
        materialize(scored_groups), F.least("members", "depth"), "index"
    )
    position = (F.col("first_turn") + F.col("index")).alias("turn")
    offers = ranked_members.select("turn", "offer", "popularity")
    return lookup_join(
        candidate_slots.select("user_id", "votes", position), offers, "turn", "inner"
    ).drop("turn")


def recommend(order_lines: DataFrame, top_k: int = 10) -> DataFrame:
    """Recommend the ``top_k`` unpurchased products for each user, ranked by ``offer_rank``.

    A product's ``score`` is the summed confidence of the rules from the user's purchases to that
    product, plus a weighted popularity term. The result is exact without a user-product cross join:
    a product with no matching rule can qualify only if it is among the most popular products that
    the user has not purchased.
    """
    purchases = materialize(order_lines.select("user_id", "product_id").distinct())
    user_counts = purchases.groupBy("user_id").count()
    buyer_counts = purchases.groupBy(F.col("product_id").alias("offer")).count()
    popularity = (
        POPULARITY_WEIGHT * F.col("count") / user_counts.select(F.count("*")).scalar()
    )
    popularity_ranks = with_running_totals(
        buyer_counts, [F.desc("count"), "offer"], {"place": F.lit(1)}
    )
    popularity_ranks = materialize(
        popularity_ranks.select("offer", "place", popularity.alias("popularity"))
    )

    rule_candidates = _rule_based_candidates(
        order_lines, purchases, popularity_ranks, top_k
    )
    candidate_slots = repeat_rows(user_counts, F.col("count") + top_k, "index")
    candidate_ranks = candidate_slots.select(
        "user_id", (F.col("index") + 1).alias("place")
    )
    popular_candidates = lookup_join(
        candidate_ranks, popularity_ranks, "place", "inner"
    ).drop("place")
    excluded = purchases.toDF("user_id", "offer").withColumn("is_owned", F.lit(True))

    rule_score = F.zeroifnull(F.max("votes"))
    rank_window = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    return (
        rule_candidates.unionByName(popular_candidates, allowMissingColumns=True)
        .unionByName(excluded, allowMissingColumns=True)
        .groupBy("user_id", F.col("offer").alias("product_id"))
        .agg(
            (rule_score + F.max("popularity")).alias("score"),
            F.count("is_owned").alias("owned"),
        )
        .filter(F.col("owned") == 0)
        .withColumn("offer_rank", F.row_number().over(rank_window))
        .filter(F.col("offer_rank") <= top_k)
        .select("user_id", F.col("offer_rank").cast("long"), "product_id", "score")
    )


def backtest_offers(orders: DataFrame, split_date: date, top_k: int = 10) -> DataFrame:
    """Recommend from orders before ``split_date`` and flag holdout hits as ``bought_later``."""
    order_lines = with_day(orders, "order_date").dropna(
        subset=["user_id", "product_id", "order_date"]
    )
    is_training = F.col("order_date") < split_date
    holdout = (
        order_lines.filter(~is_training).select("user_id", "product_id").distinct()
    )
    offers = recommend(order_lines.filter(is_training), top_k)
    return (
        offers.join(
            holdout.withColumn("bought_later", F.lit(True)), holdout.columns, "left"
        )
        .fillna(False, "bought_later")
        .select(*offers.columns, "bought_later")
    )
