"""Verify that each query matches its reference SQL on both original and generated dirty data."""

import random
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmart.cli import get_query_registry
from starmart.plain_sql import plain_sql
from tests.comparison import assert_tables_equal, run_sql

QUERIES = {
    name: query for name, query in get_query_registry().items() if plain_sql(query)
}

# Non-nullable columns, and tables whose first column is a unique key.
NON_NULL_COLUMNS = {
    "endpoint",
    "fetched_at",
    "page_skip",
    "store_id",
    "committed_at",
    "snapshot_date",
}
UNIQUE_KEY_TABLES = {
    "api_pages",
    "db_channels",
    "db_customers",
    "db_products",
    "db_times",
}
# Columns to skew by assigning the same value to a third of the rows.
SKEWED_COLUMNS = {
    "db_sales": ("cust_id", "prod_id", "time_id"),
    "db_customers": ("cust_email",),
    "lake_orders": ("cart_id", "user_id", "product_id"),
}


def make_dirty_table(name: str, table: pa.Table, rng: random.Random) -> pa.Table:
    """Return a shuffled copy of the table with injected nulls, duplicate rows and skew."""
    rows = table.to_pylist()
    for column in SKEWED_COLUMNS.get(name, ()):
        hot_key = next(row[column] for row in rows if row[column])
        for row in rng.sample(rows, len(rows) // 3):
            row[column] = hot_key
    for column in table.column_names[name in UNIQUE_KEY_TABLES :]:
        if column not in NON_NULL_COLUMNS:
            for row in rng.sample(rows, len(rows) // 11):
                row[column] = None
    if name not in UNIQUE_KEY_TABLES:
        rows += rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows, table.schema)


@pytest.fixture(scope="module")
def rough_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("rough")
    rng = random.Random(7)
    for file in sorted((data_root / "sf0.001").glob("*.parquet")):
        if file.name.startswith(("api_", "db_", "lake_")):
            pq.write_table(
                make_dirty_table(file.stem, pq.read_table(file), rng),
                output_dir / file.name,
            )
    return str(output_dir)


@pytest.fixture(
    scope="module", params=["given tables", "rough tables without broadcasts"]
)
def results(
    request, spark, data_dir, rough_dir
) -> Iterator[tuple[str, dict[str, Future]]]:
    """Yield the input directory and a future for each selected query's result. The queries run
    concurrently because a single small query leaves most cores idle.
    """
    session, input_dir = spark.newSession(), data_dir
    if request.param != "given tables":
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        input_dir = rough_dir
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](session, input_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield input_dir, {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, name):
    input_dir, futures = results
    assert_tables_equal(
        futures[name].result(), run_sql(plain_sql(QUERIES[name]), input_dir)
    )
