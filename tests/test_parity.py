"""Tests for row-level reconciliation of tables and warehouse models. All data is synthetic."""

import json
from types import SimpleNamespace

from starmart.operators.difference import difference, drop_approximate_matches
from starmart.plans.shop.models import MARTS, MODELS
from starmart.plans.shop.parity import compare_warehouses
from starmart.storage.versioned import VersionedTable
from tests.builders import row_multiset, get_physical_plan


def test_difference_matches_rows_exactly_and_one_to_one(table):
    schema = "a string, b string"
    common_rows = [("x", None), (None, None)]
    first_df = table(schema, *common_rows, *common_rows, ("Tea", "1"), ("moved", None))
    second_df = table(
        schema, *common_rows, ("x", None), ("tea", "1"), *[(None, "moved")] * 2
    )
    diff = difference(first_df, second_df.select("b", "a"))
    assert (diff.first_rows, diff.second_rows) == (6, 6)
    assert row_multiset(diff.left_over) == row_multiset(
        [(None, None, 1), ("Tea", "1", 1), ("moved", None, 1)]
        + [("tea", "1", -1), (None, "moved", -2)]
    )


def test_equal_tables_skip_row_level_comparison(spark):
    diff = difference(spark.range(1000), spark.range(999, -1, -1))
    assert "Exchange" not in get_physical_plan(diff.left_over)
    assert diff.left_over.isEmpty()


def test_approximate_matching_respects_tolerance_and_is_one_to_one(table):
    pairs = {
        "large": (1e6, 1e6 + 0.0009),
        "too large": (1e6, 1e6 + 0.0011),
        None: (0.0, 0.9e-9),
        "too small": (0.0, 1.1e-9),
        "null": (None, 0.0),
        "doubled": (5.0, 5.0 + 1e-12),
    }
    first = [(key, a) for key, (a, _) in pairs.items()] + [
        ("doubled", 5.0),
        ("doubled", 1.0),
    ]
    second = [(key, b) for key, (_, b) in pairs.items()]
    diff = difference(
        *(table("key string, value double", *rows) for rows in (first, second))
    )
    unmatched_keys = ("too large", "too small", "null")
    unmatched_rows = [
        (key, *side) for key in unmatched_keys for side in zip(pairs[key], (1, -1))
    ]
    assert row_multiset(
        drop_approximate_matches(diff.left_over, ["value"], 1e-9)
    ) == row_multiset([*unmatched_rows, ("doubled", 5.0, 1), ("doubled", 1.0, 1)])


def test_rounding_tolerance_applies_only_to_marts(table, folder):
    def stub_warehouse(*rows):
        return SimpleNamespace(
            model=lambda _name: table("key string, total double", *rows)
        )

    unmatched_table = VersionedTable(folder)
    summary = compare_warehouses(
        stub_warehouse((None, 0.3)), stub_warehouse((None, 0.1 + 0.2)), unmatched_table
    )
    assert row_multiset(summary) == row_multiset(
        [(name, 1, 1, *[int(name not in MARTS)] * 2) for name in MODELS]
    )
    unmatched_rows = unmatched_table.read().filter("model = 'fct_orders'").collect()
    assert {row.warehouse: json.loads(row.row) for row in unmatched_rows} == {
        "local": {"key": None, "total": 0.3},
        "cloud": {"key": None, "total": 0.1 + 0.2},
    }
