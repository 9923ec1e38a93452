"""Tests for source schema evolution in the sales job. All rows are synthetic."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from starmart.plans.sales.extract import SALES, extract_facts
from starmart.plans.sales.job import load_sales
from starmart.plans.sales.late_rows import repair_facts
from starmart.storage.evolution import SchemaChangeError, can_represent
from starmart.storage.warehouse import MANIFEST_FILE, FactTable
from tests.builders import (
    InMemoryTables,
    row_multiset,
    reopen_with_fresh_catalog,
    jan,
    get_file_mtimes,
    values,
)


def run(workspace, day, sales):
    extract_facts(InMemoryTables(sales=sales), jan(day), workspace)
    load_sales(jan(day), workspace, [SALES.facts])


def history(workspace):
    return row_multiset(
        SALES.fact_table(workspace.warehouse).column_history().drop("load_id")
    )


def test_schema_evolves_with_added_dropped_reordered_and_widened_columns(
    table, workspace
):
    sources = {
        1: table(
            "time_id timestamp_ntz, sold decimal(6,2), note string",
            (jan(1), "1.25", "a"),
        ),
        2: table(
            "PROMO int, NOTE string, SOLD decimal(6,2), TIME_ID timestamp_ntz",
            *[(7, "b", "2.50", jan(2))] * 2,
            (8, "late", "9.00", jan(1)),
        ),
        3: table(
            "time_id timestamp_ntz, sold decimal(22,4), promo int",
            (jan(3), "0.0001", None),
        ),
    }
    for day in (1, 2, 2, 1, 3, 3, 2):
        run(workspace, day, sources[day])

    for warehouse in (
        workspace.warehouse,
        reopen_with_fresh_catalog(workspace.warehouse),
    ):
        facts = SALES.fact_table(warehouse).read()
        assert facts.dtypes[1:] == [
            ("sold", "decimal(22,4)"),
            ("note", "string"),
            ("promo", "int"),
        ]
        assert row_multiset(facts) == {
            (jan(1), Decimal("1.25"), "a", None): 1,
            (jan(2), Decimal("2.5"), "b", 7): 2,
            (jan(3), Decimal("0.0001"), None, None): 1,
        }
        assert facts.filter("sold = 1.25").count() == 1
    assert history(workspace) == {
        (jan(2), "promo", "added", None, "int"): 1,
        (jan(3), "sold", "widened", "decimal(6,2)", "decimal(22,4)"): 1,
        (jan(3), "note", "dropped", "string", None): 1,
    }
    lake = workspace.lake
    batch_schemas = [
        lake.batch(SALES.facts, name).dtypes for name in lake.batch_names(SALES.facts)
    ]
    assert sorted(batch_schemas) == sorted(source.dtypes for source in sources.values())
    assert lake.batches(SALES.facts).agg(F.sum("sold")).first()[0] == Decimal("6.2501")


def test_logs_dropped_column_once_and_restored_column_as_added(table, workspace):
    for day in (1, 2, 3, 4):
        sales = table("time_id timestamp_ntz, note string", (jan(day), "x"))
        run(workspace, day, sales.drop("note") if day in (2, 3) else sales)
    assert history(workspace) == {
        (jan(2), "note", "dropped", "string", None): 1,
        (jan(4), "note", "added", None, "string"): 1,
    }


def test_empty_batch_still_adds_and_widens_columns(table, workspace):
    run(workspace, 1, table("time_id timestamp_ntz, units int", (jan(1), 1)))
    run(workspace, 2, table("time_id timestamp_ntz, units bigint, promo int"))
    facts = SALES.fact_table(workspace.warehouse).read()
    assert facts.dtypes[1:] == [("units", "bigint"), ("promo", "int")]
    assert row_multiset(facts) == {(jan(1), 1, None): 1}


def test_repair_does_not_duplicate_rows_loaded_before_column_was_added(
    table, workspace
):
    rows = [(jan(1), None, 7), (jan(2), 2, 8), (jan(1), None, 7), (jan(1), 3, 9)]
    schema = "time_id timestamp_ntz, units int, promo int"
    run(workspace, 1, table(schema, rows[0]).drop("promo"))
    run(workspace, 2, table(schema, *rows))
    assert row_multiset(repair_facts(table(schema, *rows), workspace)) == row_multiset(
        rows[2:]
    )
    assert repair_facts(table(schema, *rows), workspace).isEmpty()


def test_incompatible_schema_change_raises_without_modifying_files(table, workspace):
    run(
        workspace,
        1,
        table("time_id timestamp_ntz, sold decimal(6,2)", (jan(1), "1.25")),
    )
    mtimes_before = get_file_mtimes(workspace.home)
    new_df = table("time_id timestamp_ntz, sold decimal(6,2)", (jan(2), "2.50"))
    lossy_types = (
        "decimal(6,1)",
        "decimal(6,4)",
        "decimal(5,2)",
        "double",
        "bigint",
        "string",
    )
    lossy_dfs = [
        new_df.withColumn("sold", F.col("sold").cast(dtype)) for dtype in lossy_types
    ]
    for source in (
        *lossy_dfs,
        new_df.drop("time_id"),
        new_df.select("*", F.lit(1).alias("SOLD")),
    ):
        with pytest.raises(SchemaChangeError):
            run(workspace, 2, source)
    with pytest.raises(SchemaChangeError):
        SALES.fact_table(workspace.warehouse).append(lossy_dfs[0])
    assert get_file_mtimes(workspace.home) == mtimes_before


def test_supported_type_widenings_preserve_values_in_existing_files(
    spark, table, workspace
):
    cases = [
        ("tinyint", "smallint", -128, -128),
        ("smallint", "decimal(12,2)", 32767, 32767),
        ("int", "bigint", -(2**31), -(2**31)),
        ("int", "double", 2**31 - 1, 2**31 - 1),
        ("bigint", "decimal(22,2)", 2**63 - 1, 2**63 - 1),
        ("float", "double", 0.5, 0.5),
        ("date", "timestamp_ntz", date(2024, 1, 1), jan(1)),
    ]
    narrow, wide, stored, expected = zip(*cases)
    fact_table = FactTable(workspace.warehouse.main, "facts", "c0")
    for dtypes, rows in [(narrow, [stored]), (wide, [])]:
        fact_table.append(
            table(", ".join(f"c{i} {dtype}" for i, dtype in enumerate(dtypes)), *rows)
        )
    assert row_multiset(fact_table.read()) == {expected: 1}
    assert not any(
        can_represent(*map(DataType.fromDDL, pair)) for pair in zip(narrow, wide)
    )
    assert not can_represent(DataType.fromDDL("double"), DataType.fromDDL("bigint"))


def test_preserves_all_columns_when_manifest_has_no_schema(table, workspace):
    fact_table = FactTable(workspace.warehouse.main, "facts", "day")
    fact_table.append(table("day int, note string", (1, "a")))
    (manifest,) = Path(workspace.home.path).rglob(MANIFEST_FILE)
    manifest.write_text(
        json.dumps({"rows_added": 1, "row_count": 1, "high_watermark": "1"})
    )
    manifest.with_name(f".{MANIFEST_FILE}.crc").unlink()
    fact_table.load(table("day bigint", (1,), (2,)))
    assert values(fact_table.read(), "note") == ["a", None]
