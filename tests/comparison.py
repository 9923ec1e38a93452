"""Helpers for comparing query results against reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            conn.execute(
                f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return conn.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so that rounding errors cannot reorder them."""
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    sort_cols = [name for _, name in sorted(zip(is_float, table.column_names))]
    sorted_table = table.sort_by([(name, "ascending") for name in sort_cols])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def assert_tables_equal(found: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert found.column_names == expected.column_names
    assert found.schema.types == expected.schema.types
    assert found.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    assert_tables_equal(result.toArrow(), run_sql(sql, data_dir))
