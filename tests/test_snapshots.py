"""Tests for change feeds, SCD Type 2 histories and merges of dated snapshots."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from starmart.operators.snapshots import (
    as_of_join,
    build_change_feed,
    deduplicate_by_keys,
    build_scd2,
)
from starmart.plans.shop import merges
from starmart.storage.lake import StackedSnapshots
from starmart.storage.versioned import VersionedTable
from tests.builders import row_multiset, fail_on_read, get_physical_plan, values

D1, D2, D3, D4 = (date(2024, month, 1) for month in (1, 2, 3, 4))


def test_deduplicate_keeps_max_row_per_key(table):
    rows = [
        (1, "～", 9),
        (1, "\U0001f600", None),
        (1, None, 99),
        (2, None, None),
        (None, "", 1),
    ]
    deduplicated_df = deduplicate_by_keys(
        table("id int, name string, n int", *rows), "id"
    )
    assert row_multiset(deduplicated_df) == row_multiset(
        [(1, "\U0001f600", None), (2, None, None)]
    )


def test_change_feed_handles_gaps_nulls_and_case_changes(table):
    history_df = table(
        "id int, name string, price double, snapshot_date date",
        *[(1, "a", None, D1), (1, "a", None, D2), (1, "A", 2, D3)],
        *[(2, None, None, D1), (2, None, None, D3), (None, "x", 1, D4)],
    )
    assert row_multiset(build_change_feed(history_df, "id")) == row_multiset(
        [
            (1, D3, "update", ("a", None), ("A", 2), "name,price"),
            (1, D4, "delete", ("A", 2), None, None),
            (2, D2, "delete", (None, None), None, None),
            (2, D3, "insert", None, (None, None), None),
            (2, D4, "delete", (None, None), None, None),
        ]
    )


def test_as_of_join_uses_latest_snapshot_containing_key(table):
    history_df = table(
        "id int, snapshot_date date, price int", (1, D1, 10), (2, D2, 7), (1, D3, None)
    )
    days = [date(2023, 12, 31), D1, D2, date(2024, 2, 29), D3, date.max, None]
    left_df = table(
        "id int, day date", *((1, day) for day in days), (None, D3), (9, D3)
    )
    matches = [
        (None, None),
        (D1, 10),
        (D1, 10),
        (D1, 10),
        (D3, None),
        (D3, None),
        (None, None),
    ]
    expected = [(1, day, *match) for day, match in zip(days, matches)]
    expected += [(None, D3, None, None), (9, D3, None, None)]
    assert row_multiset(as_of_join(left_df, history_df, "id", "day")) == row_multiset(
        expected
    )


def test_as_of_join_plan_stays_small_with_far_future_snapshot(table):
    history_df = table(
        "id int, snapshot_date date, price int", (1, D1, 10), (1, date.max, 99)
    )
    left_df = table("id int, day date", (1, date(9999, 12, 30)), (1, date.max))
    joined_df = as_of_join(left_df, history_df, "id", "day")
    assert values(joined_df, "price") == [10, 99]
    assert len(get_physical_plan(joined_df)) < 10_000


class TestAddressHistory:
    EXPECTED = [
        (1, 1, "A", None, None, D1, D3, False),
        (1, 2, "B", None, None, D3, D4, False),
        (1, 3, "A", None, None, D4, None, True),
        (2, 1, None, None, None, D1, D2, False),
        (2, 2, None, None, None, D3, None, True),
        (3, 1, "C", None, None, D2, D4, False),
    ]

    @pytest.fixture
    def users(self, table):
        """User snapshots covering SCD Type 2 edge cases.

        User 1 has an untracked age change and an address change that later reverts.
        User 2 has a null address and is missing from one snapshot. User 3 is deleted.
        """
        rows = [(1, 20, "A", D1), (1, 21, "A", D2), (1, 21, "B", D3), (1, 20, "Z", D3)]
        rows += [(1, 21, "A", D4), *((2, 5, None, day) for day in (D1, D3, D4))]
        rows += [(3, 9, "C", D2), (3, 9, "C", D3), (None, 1, "N", D4)]
        users_df = table(
            "user_id bigint, age int, city string, snapshot_date date", *rows
        )
        return users_df.withColumns(
            dict.fromkeys(["state", "country"], F.lit(None).cast("string"))
        )

    def test_builds_scd2_from_full_history(self, users):
        assert row_multiset(
            build_scd2(users, "user_id", merges.ADDRESS)
        ) == row_multiset(self.EXPECTED)

    def test_incremental_merge_handles_reruns_and_corrected_snapshot(
        self, users, folder
    ):
        lake = StackedSnapshots({"users": users})
        addresses = VersionedTable(folder)
        for snapshot_date, merge_date in [
            (D1, D1),
            (D2, D2),
            (D2, D2),
            (D1, D3),
            (D3, D3),
            (D4, D4),
            (D4, D4),
        ]:
            merges.merge_addresses(
                addresses, lake.snapshot("users", snapshot_date), merge_date
            )
        assert row_multiset(addresses.read()) == row_multiset(self.EXPECTED)
        with pytest.raises(ValueError, match="already been merged"):
            merges.merge_addresses(addresses, lake.snapshot("users", D2), D2)


def test_product_merge_handles_reruns_failures_and_out_of_order_snapshots(
    table, folder
):
    snapshots = {
        D1: [(1, "old"), (2, "gone")],
        D2: [(1, None), (3, "a"), (3, "b"), (None, "x")],
    }
    dimension = VersionedTable(folder)
    for day in (D2, D1, D2, D1):
        products_df = table("product_id bigint, name string", *snapshots[day])
        merges.merge_products(dimension, products_df, day)
    with pytest.raises(Exception, match="stopped for the test"):
        merges.merge_products(dimension, fail_on_read(products_df), D3)
    assert row_multiset(dimension.read()) == row_multiset(
        [(1, None, D1, D2, True), (2, "gone", D1, D1, False), (3, "b", D2, D2, True)]
    )


def test_cart_merge_replaces_entire_cart_and_quarantines_null_cart_ids(
    table, folder, workspace
):
    snapshots = {
        D1: [(1, 0, 1), (1, 0, 2), (2, -1, 3)],
        D2: [(1, None, 4)] * 2 + [(None, 0, 5)],
    }
    facts = VersionedTable(folder / "facts")
    for day in (D1, D2, D2):
        order_lines_df = table(
            "cart_id bigint, order_date bigint, quantity int", *snapshots[day]
        )
        merges.merge_carts(facts, order_lines_df, day, workspace.lake)
    assert row_multiset(facts.read()) == {
        (1, None, 4, D2): 2,
        (2, date(1969, 12, 31), 3, D1): 1,
    }
    assert values(workspace.lake.history(merges.CARTLESS_LINES), "quantity") == [5]
