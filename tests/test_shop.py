"""Tests for the shop models and jobs."""

from datetime import date

import pytest

from starmart.plans.loading import audit_row_counts, get_load_log
from starmart.plans.shop import models, queries
from starmart.plans.shop.extract import extract_shop
from starmart.plans.shop.job import FolderTarget, build_warehouses, run_shop_job
from starmart.plans.shop.load import publish_shop
from starmart.plans.steps import RetryPolicy
from starmart.sources.rest import StoredPages
from starmart.storage.files import MissingDataError
from starmart.storage.warehouse import Warehouse
from tests.builders import (
    row_multiset,
    reopen_with_fresh_catalog,
    page,
    responses,
    values,
)

DAY = date(2025, 1, 4)
NEXT_DAY = date(2025, 1, 5)
NO_DELAY_RETRY = RetryPolicy(delay_seconds=0)

EXPECTED_CATEGORY_MART = [("tools", 2, 400, pytest.approx(20)), ("toys", 2, 80, 25)]
EXPECTED_DAILY_MART = [
    (date(2024, 1, 1), 2024, 1, 2, 400),
    (date(2024, 2, 29), 2024, 2, 1, 0),
    (date(2024, 12, 31), 2024, 12, 1, 40),
    (None, None, None, 1, 80),
]


def make_cart(cart_id, user_id, *items):
    lines = [
        {"id": id_, "total": total, "discountedTotal": net} for id_, total, net in items
    ]
    return {"id": cart_id, "userId": user_id, "products": lines}


@pytest.fixture
def pages(spark):
    """API pages with a leap day, a zero total, an empty cart, unknown IDs and a cart outside the date dimension."""
    products = [{"id": 1, "category": "tools"}, {"id": 2, "category": "tools"}]
    carts = [
        make_cart(1, 1, (1, 100, 90), (2, 300, 210)),
        make_cart(2, 1),
        make_cart(60, 2, (3, 0, 0)),
        make_cart(366, 2, (99, 40, 40)),
        make_cart(367, 9, (3, 80, 60)),
    ]
    return responses(
        spark,
        page(1, "products", [*products, {"id": 3, "category": "toys"}]),
        page(2, "users", [{"id": 1}, {"id": 2}]),
        page(3, "carts", carts),
    )


def test_daily_job_builds_marts_and_is_idempotent(spark, pages, folder, workspace):
    pages.write.parquet((folder / "pages").path)
    for run_date in (DAY, DAY, NEXT_DAY):
        run_shop_job(StoredPages(spark, (folder / "pages").path), run_date, workspace)

    models_schema = reopen_with_fresh_catalog(workspace.warehouse).models
    assert (
        sorted(map(tuple, models_schema.table("mart_revenue_by_category").collect()))
        == EXPECTED_CATEGORY_MART
    )
    assert row_multiset(models_schema.table("mart_orders_daily")) == row_multiset(
        EXPECTED_DAILY_MART
    )
    date_keys = values(models_schema.table("fct_orders"), "date_id")
    assert date_keys == [20240101, 20240101, 20240229, 20241231, None]
    assert workspace.lake.dates("orders") == [DAY, NEXT_DAY]
    load_log_df = (
        get_load_log(workspace.warehouse).read().filter("table_name = 'fct_orders'")
    )
    assert values(load_log_df, "rows_written") == [0, 0, 5]

    check_results_df = models.check_models(models_schema)
    assert check_results_df.count() == 13
    assert row_multiset(
        check_results_df.filter("NOT passed").drop("passed")
    ) == row_multiset(
        [
            ("example_first", "id", "not_null", 1),
            ("fct_orders", "product_id", "relationships", 1),
            ("fct_orders", "user_id", "relationships", 1),
        ]
    )


def test_daily_mart_is_sorted_by_date_with_nulls_last(spark, data_dir):
    *dates, last_date = (
        row.date for row in queries.mart_orders_daily(spark, data_dir).collect()
    )
    assert dates == sorted(dates)
    assert last_date is None


def test_unknown_source_raises(workspace):
    with pytest.raises(ValueError, match="unknown source"):
        run_shop_job("somewhere", DAY, workspace)


def test_empty_cart_yields_no_orders_snapshot_and_empty_mart(spark, folder, workspace):
    responses(spark, page(1, "carts", [make_cart(1, 1)])).write.parquet(
        (folder / "pages").path
    )
    run_shop_job(StoredPages(spark, (folder / "pages").path), DAY, workspace)
    assert (workspace.lake.dates("orders"), workspace.lake.dates("users")) == (
        [],
        [DAY],
    )
    assert "fct_orders" not in values(
        audit_row_counts(workspace.warehouse), "table_name"
    )
    assert workspace.warehouse.models.table("mart_revenue_by_category").isEmpty()


def test_missing_snapshot_fails_publish_before_any_write(spark, workspace):
    workspace.lake.write_snapshot("products", spark.range(1), DAY)
    with pytest.raises(MissingDataError):
        publish_shop(workspace.lake, workspace.warehouse.staging)
    assert workspace.warehouse.staging.table_names() == []


def test_duplicate_product_keys_fan_out_order_lines(table):
    order_lines_df = table(
        "product_id int, total decimal(18,2), discounted_total decimal(18,2)",
        *[(1, 10, 5), (1, None, 1), (2, None, None), (None, 7, 7)],
    )
    product_rows = [(1, "a"), (1, "a"), (1, "A"), (2, None), (None, "b")]
    mart_df = models.revenue_by_category(
        order_lines_df, table("product_id int, category string", *product_rows)
    )
    assert row_multiset(mart_df) == row_multiset(
        [("a", 4, 20, 50), ("A", 2, 10, 50), (None, 1, None, None)]
    )


class TestFanOut:
    @pytest.fixture
    def target(self, pages, folder, workspace):
        """Return a factory for targets that record calls and fail each step's first N attempts."""
        extract_shop(pages, DAY, workspace.lake)

        def make_target(name, calls, dates_as_millis=False, **failure_counts):
            def record_and_maybe_fail(step):
                calls.append(step)
                if calls.count(step) <= failure_counts.get(step, 0):
                    raise ConnectionError(name)

            class FlakyTarget(FolderTarget):
                def load(self, lake):
                    record_and_maybe_fail("load")
                    super().load(lake)

                def build(self, lake):
                    record_and_maybe_fail("build")
                    super().build(lake)

            warehouse = Warehouse(f"{workspace.warehouse.name}_{name}", folder / name)
            return FlakyTarget(warehouse, dates_as_millis)

        return make_target

    def test_retries_only_failed_step(self, target, workspace):
        calls = []
        cloud = target("cloud", calls, dates_as_millis=True, load=1, build=2)
        build_warehouses(workspace.spark, workspace.lake, [cloud], NO_DELAY_RETRY)
        assert calls == ["load", "load", "build", "build", "build"]
        assert (
            dict(cloud.warehouse.staging.table("orders").dtypes)["order_date"]
            == "bigint"
        )
        assert row_multiset(
            cloud.warehouse.models.table("mart_orders_daily")
        ) == row_multiset(EXPECTED_DAILY_MART)

    def test_exhausted_retries_do_not_block_other_target(self, target, workspace):
        calls = []
        cloud = target("cloud", calls, load=99)
        local = target("local", [])
        with pytest.raises(ConnectionError, match="cloud"):
            build_warehouses(
                workspace.spark, workspace.lake, [cloud, local], NO_DELAY_RETRY
            )
        assert calls == ["load"] * 3
        assert row_multiset(
            local.warehouse.models.table("mart_orders_daily")
        ) == row_multiset(EXPECTED_DAILY_MART)
