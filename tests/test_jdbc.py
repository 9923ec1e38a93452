"""Tests for the JDBC source and sink, using the embedded Derby database that ships with Spark."""

import uuid
from datetime import date
from decimal import Decimal

import pytest
from starmart.plain_sql import plain_sql
from starmart.plans.sales.extract import SALES, SPLIT_COLUMNS
from starmart.plans.sales.job import run_sales_job
from starmart.plans.sales.queries import BACKFILL_RUNS, sales_incremental_elt
from starmart.plans.sales.reports import build_reports
from starmart.plans.shop import queries as shop
from starmart.plans.shop.load import publish_shop
from starmart.sources.database import JdbcDatabase, build_partition_predicates
from starmart.sources.tables import DataFolder
from starmart.storage.jdbc import JdbcSchema
from tests.builders import row_multiset, jan, sale, make_sales_df, values
from tests.comparison import assert_matches_sql


@pytest.fixture
def url():
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def upload(spark, url, table_name, df):
    uppercase_df = df.toDF(*(column.upper() for column in df.columns))
    JdbcSchema(spark, url, "TRADE").replace(table_name, uppercase_df)


@pytest.mark.parametrize(
    "split_by", [None, "time_id", "cust_id", "amount_sold", "promo_id"]
)
def test_partitioned_read_returns_every_row_once_with_exact_values(
    spark, url, split_by
):
    rows = [sale(jan(day, day % 24), f"{day}.10", customer=day) for day in range(1, 29)]
    sales = make_sales_df(
        spark, *rows, rows[0], sale(None, "9999999999999999.99", customer=None)
    )
    upload(spark, url, "sales", sales)
    partition_cols = {"sales": split_by} if split_by else None
    df = JdbcDatabase(
        spark, url, "TRADE", split_by=partition_cols, connections=4
    ).table("sales")
    assert df.dtypes == sales.dtypes
    assert row_multiset(df) == row_multiset(sales)
    assert (df.rdd.getNumPartitions() > 1) == (split_by not in (None, "promo_id"))


def test_single_day_of_facts_is_partitioned_evenly_despite_outlier_id():
    column_bounds = {"time_id": (jan(2), jan(2)), "prod_id": (1, 2**40)}
    partition_col = SPLIT_COLUMNS[SALES.facts]
    assert (
        build_partition_predicates("time_id", *column_bounds["time_id"], parts=3) == []
    )
    assert build_partition_predicates(
        partition_col, *column_bounds[partition_col], parts=3
    ) == [
        "{fn MOD(prod_id, 3)} IN (0, 0)",
        "{fn MOD(prod_id, 3)} IN (1, -1)",
        "{fn MOD(prod_id, 3)} IN (2, -2)",
        "prod_id IS NULL",
    ]


def test_incremental_filter_is_pushed_down_to_database(spark, url):
    upload(
        spark,
        url,
        "sales",
        make_sales_df(spark, *map(sale, [jan(1), jan(2), jan(2, 6), None])),
    )
    source = JdbcDatabase(spark, url, "TRADE", split_by={"sales": "time_id"})
    incremental_df = source.rows_after("sales", "time_id", jan(1))
    assert (
        "Filter (" not in incremental_df._jdf.queryExecution().executedPlan().toString()
    )
    assert values(incremental_df, "time_id") == [jan(2), jan(2, 6)]
    assert values(incremental_df, "amount_sold") == [Decimal("1.00")] * 2
    assert source.rows_after("sales", "time_id", jan(3)).isEmpty()


def test_sales_reports_from_jdbc_source_match_reference_sql(
    spark, url, data_root, workspace
):
    folder = DataFolder(spark, str(data_root / "sf0.001"))
    for name in SALES.tables:
        upload(spark, url, name, folder.sales(name))
    source = JdbcDatabase(
        spark, url, "TRADE", split_by={"sales": "time_id"}, connections=4
    )
    for run_at in BACKFILL_RUNS:
        run_sales_job(source, run_at, workspace)
    reports = build_reports(workspace.warehouse)
    assert_matches_sql(reports, plain_sql(sales_incremental_elt), folder.path)


def test_publish_is_idempotent_and_preserves_values(spark, url, table, workspace):
    products = table(
        "product_id bigint, product_name string, price double",
        *[(1, "Ünï \U0001f600 " * 900, 0.1), (1, None, None), (None, "", 2.5)],
    )
    for name in ("products", "users", "orders"):
        workspace.lake.write_snapshot(name, products, date(2024, 1, 1))
    for _ in range(2):
        target = JdbcSchema(spark, url)
        publish_shop(workspace.lake, target)
    assert target.table("PRODUCTS").columns == ["PRODUCT_ID", "PRODUCT_NAME", "PRICE"]
    assert row_multiset(target.table("PRODUCTS")) == row_multiset(products)
    assert target.table("DATES").count() == 366
