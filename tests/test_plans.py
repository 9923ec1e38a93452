"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from datetime import datetime

import pytest

from starmart.cli import get_query_registry
from starmart.operators.snapshots import get_latest_snapshot
from starmart.sources.tables import DataFolder
from tests.builders import get_physical_plan


@pytest.fixture
def plan_of(spark, data_dir):
    return lambda name: get_physical_plan(get_query_registry()[name](spark, data_dir))


def test_watermark_filter_is_pushed_down_to_scan(spark, data_dir):
    source = DataFolder(spark, data_dir).sales_database()
    plan = get_physical_plan(
        source.rows_after("sales", "time_id", datetime(2024, 9, 30, 12))
    )
    assert "GreaterThan(time_id,2024-09-30T12:00)" in plan


def test_latest_snapshot_prunes_partitions(spark, table, folder):
    history = table("id int, snapshot_date date", (1, "2024-01-01"), (2, "2024-01-02"))
    history.write.partitionBy("snapshot_date").parquet((folder / "history").path)
    plan = get_physical_plan(
        get_latest_snapshot(spark.read.parquet((folder / "history").path))
    )
    assert re.search(r"PartitionFilters: .*snapshot_date#\d+ = Subquery", plan)


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("revenue_by_channel", "channel_id"),
        ("top_products", "prod_id"),
        ("revenue_by_year", "time_id"),
    ],
)
def test_reports_prune_columns_and_aggregate_before_shuffle(
    plan_of, no_broadcast, name, key
):
    plan = plan_of(name)
    assert re.search(
        rf"ReadSchema: struct<{key}:\w+,amount_sold:decimal\(18,2\)>", plan
    )
    assert not re.search(r"Exchange\nInput.*amount_sold", plan)


def test_top_products_per_category_applies_window_limit_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of("top_products_per_category")
    )


@pytest.mark.parametrize(
    "name", ["flatten_products", "flatten_users", "explode_cart_lines"]
)
def test_response_bodies_are_parsed_once_in_jvm_and_never_shuffled(plan_of, name):
    plan = plan_of(name)
    assert plan.count("from_json(") == 1
    assert "Python" not in plan
    assert not re.search(r"Exchange\nInput.*body", plan)


@pytest.mark.parametrize(
    "name", ["join_sales_products", "check_relationships", "top_products"]
)
def test_unbounded_tables_have_no_broadcast_hints(plan_of, no_broadcast, name):
    assert "Broadcast" not in plan_of(name)
