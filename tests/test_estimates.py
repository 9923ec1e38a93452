"""Tests that compare approximate aggregations and samples with exact results."""

import bisect
import math
from collections import Counter

from pyspark.sql import functions as F

from starmart.analytics import customers, estimates, queries
from starmart.sources.tables import DataFolder
from tests.builders import row_multiset, jan, sale, make_sales_df, values
from tests.comparison import run_sql


def get_exact_rows(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def test_approx_distinct_buyers_are_within_error_tolerance(spark, data_dir):
    sql = """
        SELECT channel_id, level,
            CASE WHEN level = 'month' THEN date_trunc('month', time_id)::DATE
                WHEN level = 'year' THEN date_trunc('year', time_id)::DATE END,
            count(*), count(DISTINCT cust_id)
        FROM (SELECT *, unnest(['month', 'year', 'all']) AS level FROM db_sales)
        WHERE cust_id IS NOT NULL AND time_id IS NOT NULL GROUP BY ALL"""
    exact = {row[:4]: row[4] for row in get_exact_rows(sql, data_dir)}
    approx = {
        row[:4]: row[4]
        for row in queries.approx_distinct_buyers(spark, data_dir).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[key] - count) <= 0.03 * count for key, count in exact.items())


def test_buyer_sketches_have_bounded_size_and_ignore_duplicates_and_order(spark):
    def build_sketches(ids):
        month = F.make_date(F.lit(2024), F.col("id") % 2 + 1, F.lit(1)).cast(
            "timestamp_ntz"
        )
        sales = ids.select(F.col("id").alias("cust_id"), month.alias("time_id"))
        return estimates.buyer_sketches(
            sales.withColumn("channel_id", F.lit(None).cast("long"))
        )

    def estimate_buyers(ids):
        return values(estimates.distinct_buyers(build_sketches(ids)), "approx_buyers")

    ids = spark.range(400_000, numPartitions=1)
    approx = estimate_buyers(ids)
    assert all(
        abs(n / exact - 1) < 0.03
        for n, exact in zip(approx, [200_000] * 2 + [400_000] * 2)
    )
    assert approx == estimate_buyers(ids.union(ids).repartition(7))
    assert all(
        len(sketch) < 140_000 for sketch in values(build_sketches(ids), "buyers")
    )


def test_approx_percentiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    sql = """
        SELECT prod_category, year(time_id), list(amount_sold ORDER BY amount_sold)
        FROM db_sales JOIN db_products USING (prod_id)
        WHERE time_id IS NOT NULL AND amount_sold IS NOT NULL GROUP BY ALL"""
    amounts_by_group = {row[:2]: row[2] for row in get_exact_rows(sql, data_dir)}
    approx = queries.approx_amount_percentiles(spark, data_dir).collect()
    assert {row[:2] for row in approx} == amounts_by_group.keys()
    for row in approx:
        amounts = amounts_by_group[row[:2]]
        count = row.sale_rows
        assert count == len(amounts)
        for name, quantile in estimates.PERCENTILES.items():
            min_rank = bisect.bisect_left(amounts, row[name]) + 1
            max_rank = bisect.bisect_right(amounts, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - (0.002 * count + 1)
                <= quantile * count
                <= max_rank + (0.002 * count + 1)
            )


def test_percentiles_preserve_precision_of_large_decimals(spark, table):
    max_amount = "9999999999999999.99"
    sales = make_sales_df(
        spark, sale(jan(1), f"-{max_amount}"), sale(jan(1), max_amount)
    )
    products = table("prod_id int, prod_category string", (1, None))
    df = estimates.amount_percentiles(sales, products)
    assert [str(amount) for amount in df.first()[3:]] == [
        f"-{max_amount}",
        max_amount,
        max_amount,
    ]


def test_hot_keys_are_those_above_one_percent_frequency(spark, data_dir):
    sql = """
        SELECT name, value, count(*) AS n, sum(count(*)) OVER (PARTITION BY name) AS filled
        FROM (UNPIVOT db_sales ON cust_id, prod_id) GROUP BY name, value QUALIFY n > filled / 100"""
    assert row_multiset(queries.approx_hot_keys(spark, data_dir)) == row_multiset(
        get_exact_rows(sql, data_dir)
    )


def test_detects_hot_key_that_occurs_only_at_start_of_input(spark):
    key = F.when(F.col("id") < 1100, -1).when(F.col("id") < 100_000, F.col("id"))
    df = spark.range(900_000, numPartitions=3).select(key.alias("key"))
    assert row_multiset(estimates.find_hot_keys(df, ["key"])) == row_multiset(
        [("key", -1, 1100, 100_000)]
    )


def test_samples_ten_percent_of_customers_per_country_with_all_their_sales(
    spark, data_dir
):
    sql = """
        SELECT cust_id, country_id, count(committed_at), sum(amount_sold)
        FROM db_customers LEFT JOIN db_sales USING (cust_id) GROUP BY ALL"""
    population = get_exact_rows(sql, data_dir)
    sample = queries.sales_dev_sample(spark, data_dir).collect()
    assert row_multiset(sample) <= row_multiset(population)
    sample_counts = Counter(row.country_id for row in sample)
    for country, total in Counter(row[1] for row in population).items():
        assert abs(sample_counts[country] - total / 10) <= 1.5 * math.sqrt(total) + 1


def test_sample_membership_is_independent_of_other_customers(
    spark, data_dir, workspace
):
    folder = DataFolder(spark, data_dir)

    def get_sampled_ids(df):
        sample_df, sales = customers.write_sample(
            df, folder.sales(), workspace.warehouse.main
        )
        assert sales.join(sample_df, "cust_id", "anti").isEmpty()
        return values(sample_df, "cust_id")

    full_sample = get_sampled_ids(folder.sales("customers"))
    subset_sample = get_sampled_ids(
        folder.sales("customers").filter("cust_id > 700").repartition(3)
    )
    assert subset_sample == [id_ for id_ in full_sample if id_ > 700]
