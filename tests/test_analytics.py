"""Boundary tests for the analytics marts and audits, using small inputs and hand-computed results."""

import math
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.analytics import affinity, customers, orders, revenue
from starmart.learning.offers import recommend
from starmart.operators.profile import find_spelling_variants
from starmart.plans.sales import late_rows, validation
from starmart.plans.shop import lake_audit
from starmart.storage.scratch import materialize, get_checkpoint_dir
from tests.builders import (
    row_multiset,
    jan,
    get_physical_plan,
    sale,
    make_sales_df,
    get_shuffle_row_counts,
)

PRODUCTS = "prod_id bigint, prod_category string"
CART_LINE_COLUMNS = "cart_id bigint, product_id bigint"


def day(day_number: int) -> date:
    return date(2024, 1, 1) + timedelta(day_number - 1)


def to_epoch_millis(value: date) -> int:
    return (value - date(1970, 1, 1)).days * 86_400_000


class TestRevenue:
    def test_rollup_separates_null_class_from_subtotal_and_counts_distinct_buyers(
        self, spark, table
    ):
        april = datetime(2024, 4, 1)
        times = table(
            f"time_id timestamp_ntz, {' bigint, '.join(revenue.PERIOD_COLUMNS)} bigint",
            *[(jan(1), 2024, 1, 1), (april, 2024, 2, 4)],
        )
        channels = table(
            "channel_id bigint, channel_class string", (1, "web"), (2, None)
        )
        matched_rows = [
            sale(jan(1), "1"),
            sale(april, "2"),
            sale(jan(1), "4", channel=2),
        ]
        matched_rows.append(sale(jan(1), None, channel=2, customer=None))
        sales = make_sales_df(
            spark, *matched_rows, sale(jan(1, 9)), sale(jan(1), channel=9)
        )
        assert row_multiset(
            revenue.calendar_rollup(sales, times, channels)
        ) == row_multiset(
            [
                ("month", False, 2024, 1, 1, "web", 1, 1, 1),
                ("month", False, 2024, 1, 1, None, 2, 1, 4),
                ("month", True, 2024, 1, 1, None, 3, 1, 5),
                ("month", False, 2024, 2, 4, "web", 1, 1, 2),
                ("month", True, 2024, 2, 4, None, 1, 1, 2),
                ("quarter", False, 2024, 1, None, "web", 1, 1, 1),
                ("quarter", False, 2024, 1, None, None, 2, 1, 4),
                ("quarter", True, 2024, 1, None, None, 3, 1, 5),
                ("quarter", False, 2024, 2, None, "web", 1, 1, 2),
                ("quarter", True, 2024, 2, None, None, 1, 1, 2),
                ("year", False, 2024, None, None, "web", 2, 1, 3),
                ("year", False, 2024, None, None, None, 2, 1, 4),
                ("year", True, 2024, None, None, None, 4, 1, 7),
                ("all", False, None, None, None, "web", 2, 1, 3),
                ("all", False, None, None, None, None, 2, 1, 4),
                ("all", True, None, None, None, None, 4, 1, 7),
            ]
        )

    def test_yoy_growth_requires_positive_total_for_same_month_of_prior_year(
        self, spark, table
    ):
        totals = {(2020, 1): 8, (2022, 1): 4, (2023, 1): 0, (2024, 1): 5, (2025, 2): 7}
        sales = make_sales_df(
            spark,
            *(sale(datetime(*period, 28), amount) for period, amount in totals.items()),
        )
        assert row_multiset(
            revenue.year_over_year(sales, table(PRODUCTS, (1, None)))
        ) == row_multiset(
            [
                (None, date(2020, 1, 1), 8, None, None),
                (None, date(2022, 1, 1), 4, None, None),
                (None, date(2023, 1, 1), 0, 4, -100),
                (None, date(2024, 1, 1), 5, 0, None),
                (None, date(2025, 2, 1), 7, None, None),
            ]
        )

    def test_trailing_window_spans_28_days_across_year_boundary(self, spark):
        rows = [
            sale(datetime(2023, 12, 31, 23), "100"),
            sale(jan(27), "10"),
            sale(jan(28), "-1"),
        ]
        assert row_multiset(
            revenue.running_revenue(make_sales_df(spark, *rows, sale(jan(5), None)))
        ) == row_multiset(
            [
                (1, day(0), 100, 100, 100),
                (1, day(27), 10, 10, 110),
                (1, day(28), -1, 9, 9),
            ]
        )

    def test_running_revenue_shuffles_only_daily_sums_and_sorts_them_once(self, spark):
        sales = materialize(make_sales_df(spark, *[sale(jan(1)), sale(jan(2))] * 50))
        plan = get_physical_plan(revenue.running_revenue(sales))
        exchange_input = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)[-1]
        assert re.findall(r"(\w+)#", exchange_input) == ["prod_id", "sale_date", "sold"]
        assert len(re.findall(r"\) Sort\n", plan)) == 1
        assert get_shuffle_row_counts(revenue.running_revenue(sales)) == [2, 2]

    def test_running_revenue_is_exact_with_gaps_duplicates_nulls_and_large_amounts(
        self, spark
    ):
        max_amount = Decimal("9999999999999999.99")
        pre_epoch = datetime(1969, 12, 31, 23)
        later_same_day = jan(2, 9)
        skipped_rows = [sale(None), sale(jan(3), None), sale(jan(3), product=None)]
        valid_rows = [
            *[sale(pre_epoch, max_amount)] * 20,
            sale(jan(1), "0"),
            sale(jan(2), "5"),
            sale(later_same_day, "-7"),
        ]
        sales = make_sales_df(
            spark, *skipped_rows, *valid_rows, sale(jan(2), "0.01", product=2)
        )
        assert row_multiset(revenue.running_revenue(sales)) == row_multiset(
            [
                (1, pre_epoch.date(), *[20 * max_amount] * 3),
                (1, day(1), 0, 0, 0),
                (1, day(2), -2, -2, -2),
                (2, day(2), *[Decimal("0.01")] * 3),
            ]
        )
        assert revenue.running_revenue(make_sales_df(spark, *skipped_rows)).isEmpty()
        assert revenue.running_revenue(make_sales_df(spark)).isEmpty()

    def test_top_ten_products_break_ties_by_lowest_id(self, spark, table):
        products = table(
            f"{PRODUCTS}, prod_name string", *((n, None, "same") for n in range(12))
        )
        rows = [sale(jan(1), product=n) for n in (*range(12), 11, 99, 99, 99)]
        sales = make_sales_df(
            spark, *rows, sale(datetime(2023, 12, 31, 23), product=10)
        )
        result = revenue.top_products_by_category(sales, products)
        expected = [(2023, 1, 10), (2024, 1, 11), *((2024, n + 2, n) for n in range(9))]
        assert row_multiset(
            result.select("sale_year", "product_rank", "prod_id")
        ) == row_multiset(expected)

    @pytest.mark.parametrize(
        ("totals", "classes"),
        [(["80", "15", "5"], "ABC"), (["79.99", "15", "5", "0.01", "0", "-9"], "AABC")],
    )
    def test_abc_class_boundaries_are_exactly_80_and_95_percent(
        self, spark, totals, classes
    ):
        rows = (sale(None, total, product=n) for n, total in enumerate(totals))
        result = (
            revenue.abc_classes(make_sales_df(spark, *rows))
            .sort("product_rank")
            .collect()
        )
        assert "".join(row.abc_class for row in result) == classes
        assert result[-1].cumulative_share == 1

    def test_sale_at_minimum_price_is_not_a_violation(self, spark, table):
        products = table(
            "prod_id bigint, prod_min_price decimal(18,2)", (1, "0.99"), (2, None)
        )
        checked_rows = [
            sale(None, "1.98", quantity="2"),
            sale(None, "0.49", quantity="0.5"),
        ]
        skipped_rows = [
            sale(None, None),
            sale(None, "-1", quantity="0"),
            sale(None, "0", product=2),
        ]
        sales = make_sales_df(
            spark, *checked_rows, *skipped_rows, sale(None, "0.99", channel=None)
        )
        result = revenue.below_minimum_price(sales, products)
        assert row_multiset(result) == row_multiset([(1, 1, 2, 1, Decimal("0.005"))])

    def test_return_matches_latest_purchase_on_or_before_return_date(self, spark):
        purchases = [sale(jan(2)), sale(jan(4)), sale(jan(6), "0"), sale(jan(9, 18))]
        returns = [sale(jan(day_number), "-2") for day_number in (1, 7, 7, 9)]
        sales = make_sales_df(spark, *purchases, *returns, sale(jan(5), customer=2))
        assert row_multiset(
            revenue.match_returns_to_purchases(sales).drop("cust_id", "prod_id")
        ) == row_multiset(
            [(day(1), 2, None, None), (day(7), 4, day(4), 3), (day(9), 2, day(9), 0)]
        )

    def test_price_elasticity_uses_per_product_aggregates(
        self, spark, table, no_broadcast
    ):
        """Three units sell at list price, and halving the price quadruples the quantity."""
        product_rows = [
            (1, "a", 8),
            (2, "a", 100),
            (3, None, 1),
            (4, "wide", 1),
            (5, "free", 0),
        ]
        sale_rows = [(1, 3, 24), (1, 12, 48), (2, 48, 1200), (1, -1, -8), (5, 1, 1)]
        sale_rows += [
            (3, 1, "1000"),
            (3, 1, "1001.99"),
            (4, 1, "1000"),
            (4, 1, "1002.01"),
        ]
        sales = make_sales_df(
            spark, *(sale(None, a, product=p, quantity=q) for p, q, a in sale_rows)
        )
        products = table(f"{PRODUCTS}, prod_list_price decimal(18,2)", *product_rows)
        result = revenue.price_elasticity(sales, products)
        assert not re.search(r"Exchange\nInput.*amount_sold", get_physical_plan(result))
        assert {row[0]: row[1:] for row in result.collect()} == {
            "a": pytest.approx((3, -2, math.log(3))),
            None: (2, None, None),
            "wide": (2, 0, 0),
        }


class TestCustomers:
    def test_demographics_groups_by_birth_decade_and_includes_accounts_without_sales(
        self, spark, table
    ):
        accounts = table(
            "cust_id bigint, country_id bigint, cust_gender string, cust_year_of_birth bigint, "
            "cust_income_level string",
            *(
                (n, 7, None, birth_year, "low")
                for n, birth_year in enumerate([1979, 1980, 1989, None])
            ),
        )
        rows = [sale(None, "5"), sale(None, "-2"), sale(None, None, customer=3)]
        result = customers.demographics(
            make_sales_df(spark, *rows, sale(None, customer=9)), accounts
        )
        assert row_multiset(
            result.drop("country_id", "cust_gender", "cust_income_level")
        ) == row_multiset([(1970, 1, 0, 0, 0), (1980, 2, 1, 2, 3), (None, 1, 1, 1, 0)])

    def test_rfm_ties_are_scored_by_count_of_strictly_worse_values(self, spark):
        purchases = [
            (1, 1, 1),
            (2, 1, 2),
            (3, 5, 2),
            (4, 5, 1),
            (4, 5, 1),
            (5, 2, 4),
            (5, 9, 5),
        ]
        ignored = [(1, 10, 50), (2, 9, -1), (6, 9, 0)]
        rows = (
            sale(jan(day_number), amount, customer=cust_id)
            for cust_id, day_number, amount in purchases + ignored
        )
        assert row_multiset(
            customers.rfm_scores(make_sales_df(spark, *rows), day(10))
        ) == row_multiset(
            [
                (1, 9, 1, 1, 1, 1, 1),
                (2, 9, 1, 2, 1, 1, 2),
                (3, 5, 1, 2, 3, 1, 2),
                (4, 5, 1, 2, 3, 1, 2),
                (5, 1, 2, 9, 5, 5, 5),
            ]
        )

    def test_cohorts_count_calendar_months_from_the_first_purchase(self, spark):
        year_end = datetime(2023, 12, 31, 23)
        rows = [sale(year_end), sale(jan(1)), sale(jan(31)), sale(year_end, customer=2)]
        rows += [sale(year_end, "-1", customer=3), sale(jan(1), customer=3)]
        december = date(2023, 12, 1)
        assert row_multiset(
            customers.cohort_retention(make_sales_df(spark, *rows))
        ) == row_multiset(
            [
                (december, 0, 2, 2, 1, 2),
                (december, 1, 2, 1, 0.5, 2),
                (day(1), 0, 1, 1, 1, 1),
            ]
        )

    def test_identity_clusters_link_accounts_transitively_by_valid_contacts_only(
        self, table
    ):
        # Synthetic email addresses and phone numbers.
        contacts = [(" A@x", None), ("a@X", "123-4567"), ("n/a", "(123) 4567")]
        contacts += [
            ("n/a", "123456"),
            (None, "123456"),
            (None, "10000000"),
            (None, "10000000"),
        ]
        schema = "cust_id bigint, cust_email string, cust_phone string"
        accounts = table(schema, *((n, *contact) for n, contact in enumerate(contacts)))
        expected = [(0, 0, 3), (1, 0, 3), (2, 0, 3), *((n, n, 1) for n in range(3, 7))]
        assert row_multiset(customers.identity_clusters(accounts)) == row_multiset(
            expected
        )


class TestOrders:
    @pytest.mark.parametrize(("carts_of_first", "is_linked"), [(10, True), (11, False)])
    def test_affinity_link_requires_at_least_two_carts_and_20_percent_overlap(
        self, table, carts_of_first, is_linked
    ):
        carts = [[1, 2, 3]] * 2 + [[1]] * (carts_of_first - 2) + [[4, 5, 5]]
        lines = table(
            CART_LINE_COLUMNS,
            *((n, item) for n, cart in enumerate(carts) for item in cart),
        )
        expected_groups = (
            [(1, 1), (2, 1), (3, 1)] if is_linked else [(1, 1), (2, 2), (3, 2)]
        )
        result = affinity.affinity_groups(lines).drop("group_size")
        assert row_multiset(result) == row_multiset([*expected_groups, (4, 4), (5, 5)])

    def test_two_large_identical_carts_use_linear_checkpoint_space(self, spark):
        bytes_before = get_checkpoint_dir(spark).size_in_bytes()
        lines = spark.range(100_001).selectExpr(
            "id div 50000 AS cart_id",
            "id div 50000 AS user_id",
            "id % 50000 AS product_id",
        )
        groups = (
            affinity.affinity_groups(lines).groupBy("group_id", "group_size").count()
        )
        assert row_multiset(groups) == row_multiset([(0, 50_000, 50_000)])
        assert row_multiset(recommend(lines).drop("score")) == row_multiset(
            [(2, n, n) for n in range(1, 11)]
        )
        assert (
            0 < get_checkpoint_dir(spark).size_in_bytes() - bytes_before < 200 * 100_000
        )

    def test_duplicate_user_rows_do_not_double_count_carts(self, table):
        users = table(
            "user_id bigint, country string, state string",
            (1, "A", "z"),
            (1, "B", None),
        )
        lines = table(
            "cart_id bigint, user_id bigint, total double, discounted_total double",
            *[
                (1, 1, 10, 8),
                (1, 1, 10, 8),
                (2, 1, 5, 5),
                (2, 9, 3, 2),
                (3, None, 1, 1),
            ],
            *[(None, 1, 7, 7), (4, 1, None, 7)],
        )
        expected = [("B", None, 2, 3, 25, 21, 10.5), (None, None, 2, 2, 4, 3, 1.5)]
        assert row_multiset(orders.regional_cart_value(lines, users)) == row_multiset(
            expected
        )

    def test_stock_cover_counts_the_28_days_before_the_snapshot(self, table):
        products = table(
            "product_id bigint, stock bigint", (1, 9), (1, 6), (2, 5), (3, None)
        )
        boundary_sales = [
            (day(1), -1, 100),
            (day(1), 0, 1),
            (day(29), -1, 2),
            (day(29), 0, 100),
        ]
        lines = table(
            "product_id bigint, order_date bigint, quantity bigint",
            *(
                (1, to_epoch_millis(order_date) + offset_ms, units)
                for order_date, offset_ms, units in boundary_sales
            ),
            *[(1, to_epoch_millis(day(5)), -7), (3, to_epoch_millis(day(5)), 1)],
        )
        expected = [(1, 6, 3, 56), (2, 5, 0, None), (3, None, 1, None)]
        assert row_multiset(
            orders.stock_cover(products, lines, F.lit(day(29)))
        ) == row_multiset(expected)


class TestAudits:
    def test_exactly_double_or_half_baseline_volume_is_not_an_anomaly(
        self, spark, table
    ):
        volumes = dict.fromkeys(range(1, 57), 4) | {57: 8, 58: 9, 59: 2, 60: 1}
        rows = (
            sale(f"{day(n)} 09:00:00")
            for n, row_count in volumes.items()
            for _ in range(row_count)
        )
        times = table(
            "time_id timestamp_ntz", *((f"{day(n)} 00:00:00",) for n in range(1, 70))
        )
        result = validation.detect_volume_anomalies(make_sales_df(spark, *rows), times)
        assert sorted(result.collect())[55:] == [
            (day(56), 4, None, "unknown"),
            (day(57), 8, 4, "normal"),
            (day(58), 9, 4, "spike"),
            (day(59), 2, 4, "normal"),
            (day(60), 1, 4, "drop"),
        ]

    def test_longer_lookback_recovers_more_late_rows_but_not_undated_sales(self, spark):
        late_sales = [
            sale(time, "2", jan(20))
            for time in (jan(10), jan(3, 23), jan(3), None, jan(11))
        ]
        result = late_rows.lookback_coverage(
            make_sales_df(spark, sale(jan(10)), *late_sales)
        )
        assert row_multiset(result) == row_multiset([(0, 1, 2, 0.25), (7, 3, 6, 0.75)])

    def test_added_cart_dated_before_previous_snapshot_is_late(self, table):
        before = [(1, 5, 10), (2, 5, 20), (3, 5, 30)]
        after = [(1, 5, 10), (2, 5, 20), (2, 5, 20), (4, 9, 1), (5, 10, 2)]
        history = table(
            "cart_id bigint, order_date bigint, total double, snapshot_date date",
            *(
                (cart_id, to_epoch_millis(day(order_day)), total, day(10))
                for cart_id, order_day, total in before
            ),
            *(
                (cart_id, to_epoch_millis(day(order_day)), total, day(20))
                for cart_id, order_day, total in after
            ),
        )
        expected = [
            ("edited", 1, 20),
            ("vanished", 1, -30),
            ("late", 1, 1),
            ("new", 1, 2),
        ]
        assert row_multiset(lake_audit.cart_drift(history)) == row_multiset(
            [(day(20), *row) for row in expected]
        )

    def test_amount_validation_tolerates_differences_below_half_a_cent(self, table):
        expected_errors = {
            (10.004, 10.008): None,
            (10.0, 0.0): None,
            (10.006, 20.0): "wrong_total",
            (10.0, 10.006): "surcharge",
            (None, -0.001): "negative_net",
        }
        schema = "price double, quantity bigint, total double, discounted_total double"
        result = lake_audit.find_invalid_amounts(
            table(schema, *((5, 2, *totals) for totals in expected_errors))
        )
        assert row_multiset(result) == row_multiset(
            [
                (5, 2, *totals, error)
                for totals, error in expected_errors.items()
                if error
            ]
        )

    def test_canonical_spelling_is_most_frequent_with_lexicographic_tiebreak(
        self, table
    ):
        names = ["café", "café", "CAFE ", "Toys", "toys", "tools", None, "", " "]
        result = find_spelling_variants(
            table("category string", *zip(names)), "category"
        )
        assert row_multiset(result) == row_multiset(
            [("CAFE ", 1, "café"), ("toys", 1, "Toys")]
        )

    def test_freshness_compares_against_freshest_table_and_previous_snapshot(
        self, table
    ):
        def make_history_df(*day_numbers: int):
            return table(
                "snapshot_date date",
                *((day(day_number),) for day_number in day_numbers),
            )

        result = lake_audit.check_freshness(
            {"a": make_history_df(1, 2, 2, 2, 2, 9, 9, 9), "b": make_history_df(7)}
        )
        assert row_multiset(result) == row_multiset(
            [("a", day(9), 3, 0, -25), ("b", day(7), 1, 2, None)]
        )
