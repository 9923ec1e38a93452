import itertools
import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starmart.operators.baskets import (
    basket_pagerank,
    frequent_itemsets,
    filter_representatives,
    neighbour_counts,
    repeated_pairs,
    find_equivalent_items,
)
from starmart.operators.checks import NotNull, Relationship, Unique, run_checks
from starmart.operators.difference import find_missing_rows, compute_checksums
from starmart.operators.frames import rebalance_for_write
from starmart.operators.graph import connected_components
from starmart.operators.joins import lookup_join, split_by_bloom_filter
from starmart.operators.profile import profile_columns
from starmart.operators.ranking import with_running_totals
from starmart.operators.repeat import repeat_rows
from starmart.operators.skew import rebalance_for_partitioned_write
from starmart.storage.scratch import materialize
from tests.builders import row_multiset, with_read_counter, values


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 5000)
    return spark.range(60_000, numPartitions=16).select("id", key.alias("key"))


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(table, skewed, no_broadcast, how):
    lookup_df = table(
        "key int, name string", (7, "a"), (7, "b"), (8, "c"), (None, "d"), (-1, "e")
    )
    actual = lookup_join(skewed, lookup_df, "key", how)
    assert actual.columns[:2] == skewed.columns
    assert row_multiset(actual) == row_multiset(
        skewed.join(lookup_df, "key", how).select(actual.columns)
    )


def test_lookup_join_distributes_hot_and_null_keys(
    spark, skewed, no_broadcast, setting
):
    setting("spark.sql.adaptive.enabled", "false")
    lookup_df = spark.range(5000).select(
        F.col("id").alias("key"), F.lit("x").alias("name")
    )
    assert max_partition_fraction(skewed.join(lookup_df, "key", "left")) > 0.33
    assert max_partition_fraction(lookup_join(skewed, lookup_df, "key")) < 0.2


def test_bloom_filter_splits_rows_without_shuffle(table, skewed, no_broadcast):
    candidate_df, unmatched_df = split_by_bloom_filter(
        skewed, table("key bigint", (7,), (None,), (-1,)), ["key"]
    )
    assert row_multiset(candidate_df) == row_multiset(
        skewed.filter("key = 7 OR key IS NULL")
    )
    assert row_multiset(unmatched_df) == row_multiset(skewed.filter("key != 7"))
    assert candidate_df.rdd.getNumPartitions() == skewed.rdd.getNumPartitions()


def test_salted_partitioning_is_stable_under_rounding_error(
    table, skewed, no_broadcast, setting
):
    setting("spark.sql.adaptive.enabled", "false")

    def get_partition_assignments(noise):
        joined = lookup_join(
            skewed.withColumn("sum", F.lit(0.3 + noise)), table("key int", (7,)), "key"
        )
        return row_multiset(joined.select("id", F.spark_partition_id()))

    assert get_partition_assignments(0) == get_partition_assignments(1e-16)


def test_partitioned_write_splits_only_hot_keys_across_tasks(
    skewed, no_broadcast, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rebalanced = materialize(
        rebalance_for_partitioned_write(skewed, "key").withColumn(
            "task", F.spark_partition_id()
        )
    )
    task_counts = rebalanced.groupBy("key").agg(F.count_distinct("task").alias("tasks"))
    assert values(task_counts.filter("tasks > 1"), "key") == [7, None]
    assert row_multiset(rebalanced.drop("task")) == row_multiset(skewed)


def test_repeated_rows_are_indexed_and_distributed_across_partitions(table):
    df = table(
        "name string, n int", ("a", 1000), ("b", 1), ("c", 0), ("d", None), ("e", -2)
    )
    copies = repeat_rows(df, F.col("n"), "copy", block_size=7)
    assert row_multiset(copies.drop("n")) == row_multiset(
        [*(("a", i) for i in range(1000)), ("b", 0)]
    )
    assert max_partition_fraction(copies) < 0.25


def test_rebalance_writes_single_file_after_selective_filter(spark):
    filtered = spark.range(200_000_000, numPartitions=40).filter("id % 1000000 = 0")
    assert len(materialize(rebalance_for_write(filtered)).inputFiles()) == 1


def test_find_missing_rows_counts_duplicates_and_is_null_safe(table):
    source = table("a int, b int", (1, None), (1, None), (1, None), (2, 2), (3, 3))
    target = table("b int, a int", (None, 1), (2, 2), (2, 2), (9, 9))
    assert row_multiset(find_missing_rows(source, target, F.col("b"))) == row_multiset(
        [(1, None), (1, None), (3, 3)]
    )


def test_find_missing_rows_detects_mismatch_with_equal_row_counts(table):
    schema = "day int, a int, b int"
    source = table(schema, (1, 5, None), (2, 0, 0))
    target = table(schema, (1, None, 5), (2, 0, 0))
    assert row_multiset(
        find_missing_rows(source, target, F.col("day"))
    ) == row_multiset([(1, 5, None)])


@pytest.mark.parametrize(
    ("stored", "ignored"), [("a bigint", []), ("a smallint", []), ("a int", ["a"])]
)
def test_checksum_schema_mismatch_does_not_flag_equal_rows(table, stored, ignored):
    source, read_counter = with_read_counter(
        table("day int, a int", (1, 5), (None, None))
    )
    target = table(f"day int, {stored}", (1, 5), (None, None))
    day = F.col("day")
    missing = find_missing_rows(
        source, target, day, ignored, compute_checksums(source, day)
    )
    reads_before = read_counter.value
    assert (missing.collect(), read_counter.value) == ([], reads_before)


def test_running_totals_match_sequential_sum(table):
    rng = random.Random(1)
    rows = [(key, rng.choice([5, 5, rng.randint(-9, 99)])) for key in range(300)]
    ordered = sorted(rows, key=lambda row: (-row[1], row[0]))
    sums = list(itertools.accumulate(value for _, value in ordered))
    measures = {"sum": F.col("value")}
    actual = with_running_totals(
        table("key int, value int", *rows), [F.desc("value"), "key"], measures
    )
    assert row_multiset(actual) == row_multiset(
        [(*row, total, sums[-1]) for row, total in zip(ordered, sums)]
    )


def test_connected_components_of_long_chain_star_and_isolated_nodes(table):
    ids = random.Random(2).sample(range(-(2**40), 2**40), 1000)
    chain = ids[:600]
    star = ids[600:990]
    isolated = ids[990:]
    edges = [
        *itertools.pairwise(chain),
        *((node, star[0]) for node in star),
        (chain[1], chain[0]),
    ]
    actual = connected_components(
        table("id bigint", *((node,) for node in ids)),
        table("a bigint, b bigint", *edges),
    )
    components = [chain, star, *([node] for node in isolated)]
    assert row_multiset(actual) == row_multiset(
        [(node, min(nodes), len(nodes)) for nodes in components for node in nodes]
    )


def test_connected_components_without_edges(table):
    actual = connected_components(table("id bigint", (4,)), table("a bigint, b bigint"))
    assert row_multiset(actual) == row_multiset([(4, 4, 1)])


@pytest.fixture
def baskets():
    """Return small, large overlapping and single-item baskets, including negative and 64-bit IDs."""
    rng = random.Random(3)
    catalog = [*range(-70, 70), *(2**40 + step * 1000 for step in range(30))]
    sizes = [rng.randint(1, 6) for _ in range(150)] + [120, 60, 60, 25, 9]
    return [set(rng.sample(catalog, size)) for size in sizes] + [{999}]


@pytest.fixture
def items(table, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return materialize(table("basket bigint, item bigint", *rows))


def count_item_pairs(baskets):
    return Counter(
        pair for basket in baskets for pair in itertools.permutations(basket, 2)
    )


@pytest.mark.parametrize("tile_size", [3, 8, 100, 256])
def test_repeated_pairs_match_brute_force(items, baskets, tile_size):
    expected = [
        (a, b, n) for (a, b), n in count_item_pairs(baskets).items() if a < b and n >= 2
    ]
    assert row_multiset(repeated_pairs(items, tile_size)) == row_multiset(expected)


def test_representative_pairs_cover_all_high_confidence_pairs(items, baskets):
    support = Counter(item for basket in baskets for item in basket)
    equivalent_items = find_equivalent_items(items)
    representatives = {row.item: row.leader for row in equivalent_items.collect()}
    membership = {
        item: [item in basket for basket in baskets]
        for item in support
        if support[item] > 1
    }
    assert representatives == {
        a: min(b for b in membership if membership[b] == membership[a])
        for a in membership
    }
    expected = {
        (representatives[a], representatives[b], n)
        for (a, b), n in count_item_pairs(baskets).items()
        if n >= 2
        and 2 * n >= max(support[a], support[b])
        and representatives[a] < representatives[b]
    }
    assert row_multiset(
        repeated_pairs(
            filter_representatives(items, equivalent_items), 8, one_basket_in=2
        )
    ) == row_multiset([*expected])


@pytest.mark.parametrize("tile_size", [3, 8, 100, 256])
def test_neighbour_counts_match_brute_force(items, baskets, tile_size):
    neighbours = Counter(a for a, _ in count_item_pairs(baskets))
    expected = [(item, neighbours[item]) for item in set().union(*baskets)]
    assert row_multiset(neighbour_counts(items, tile_size)) == row_multiset(expected)


def test_pagerank_matches_brute_force(items, baskets):
    weights = count_item_pairs(baskets)
    out_weights = Counter()
    for (item, _), weight in weights.items():
        out_weights[item] += weight
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(3):
        contributions = Counter()
        for (src, dst), weight in weights.items():
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            item: 0.15 / len(out_weights) + 0.85 * contributions[item]
            for item in out_weights
        }
    actual = dict(basket_pagerank(items, iterations=3, links_per_slice=4).collect())
    assert actual == pytest.approx(scores, rel=1e-9)


def test_full_catalog_basket_is_not_expanded_into_pairs(spark):
    catalog_basket = spark.range(200_000).select(
        F.lit(-1).cast("long").alias("basket"), "id"
    )
    two_item_baskets = spark.range(10).select((F.col("id") / 2).cast("long"), "id")
    items = materialize(catalog_basket.union(two_item_baskets).toDF("basket", "item"))
    assert row_multiset(repeated_pairs(items)) == row_multiset(
        [(a, a + 1, 2) for a in range(0, 10, 2)]
    )
    assert row_multiset(
        neighbour_counts(items).groupBy("neighbours").count()
    ) == row_multiset([(199_999, 200_000)])


def test_frequent_itemsets_match_brute_force_with_large_basket(table):
    rng = random.Random(4)
    small_baskets = [rng.sample(range(-3, 9), rng.randint(1, 6)) for _ in range(60)]
    small_baskets += [[item] for item in range(100, 700)] * 2 + [range(20, 27)] * 2
    large_basket = range(-3, 700)
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate([*small_baskets, large_basket])
        for item in basket
    ]
    support = Counter(
        itemset
        for basket in small_baskets
        for size in range(2, len(basket) + 1)
        for itemset in itertools.combinations(sorted(basket), size)
    )
    actual = frequent_itemsets(
        materialize(table("basket bigint, item bigint", *rows)), 3
    )
    expected = [
        (itemset, count + 1) for itemset, count in support.items() if count + 1 >= 3
    ]
    assert row_multiset(
        [(tuple(itemset), count) for itemset, count in actual.collect()]
    ) == row_multiset(expected)


def test_all_checks_run_and_report_failure_counts(table):
    models = {
        "child": table("id int", (1,), (9,), (9,), (None,)),
        "parent": table("key int", (1,), (1,), (2,), (None,), (None,)),
    }
    checks = [
        NotNull("parent", "key"),
        Unique("parent", "key"),
        Relationship("child", "id", "parent", "key"),
        Relationship("child", "id", "child", "id"),
    ]
    assert row_multiset(run_checks(checks, models)) == row_multiset(
        [
            ("parent", "key", "not_null", 2, False),
            ("parent", "key", "unique", 1, False),
            ("child", "id", "relationships", 2, False),
            ("child", "id", "relationships", 0, True),
        ]
    )
    assert row_multiset(checks[1].violations(models)) == row_multiset([(1, 2)])
    assert row_multiset(checks[2].violations(models)) == row_multiset([(9,), (9,)])


def test_profile_columns_compares_values_using_native_types(table):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 999999)
    df = table(
        "n bigint, at timestamp_ntz, nothing decimal(18,2)",
        *[(9, timestamp, None), (10, None, None), (10, None, None)],
    )
    assert row_multiset(profile_columns(df)) == row_multiset(
        [
            ("n", 3, 0, 2, "9", "10", 2),
            ("at", 3, 2, 1, "2024-03-10 02:30:00", "2024-03-10 02:30:00", 1),
            ("nothing", 3, 3, 0, None, None, 0),
        ]
    )
