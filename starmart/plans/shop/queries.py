"""Run the shop's jobs and models on a data folder. Queries that write tables use a new workspace."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import with_day
from starmart.functions.money import discount_pct
from starmart.operators.checks import NotNull, Relationship, Unique
from starmart.operators.frames import prepend_literal_columns, union_all
from starmart.operators.profile import row_counts, find_spelling_variants
from starmart.operators.snapshots import build_change_feed
from starmart.plans.loading import audit_row_counts, replace_all
from starmart.plans.shop import api_audit, extract, lake_audit, merges, models
from starmart.plans.shop.job import run_shop_job
from starmart.plans.shop.load import (
    SHOP,
    read_latest_snapshot,
    load_shop,
    publish_shop,
    stage_shop,
)
from starmart.plans.steps import parallel_map, run_in_parallel
from starmart.sources.calendar import generate_calendar, generate_covering_calendar
from starmart.sources.pages import deduplicate_pages, parse_pages, scan_listings
from starmart.sources.tables import DataFolder
from starmart.storage.lake import SNAPSHOT_DATE, Snapshots
from starmart.storage.versioned import VersionedTable
from starmart.storage.warehouse import FactTable, Schema
from starmart.storage.workspace import Workspace

EXTRACTED_TABLES = ("products", "users", "orders")
# Key column of each landed table, used for distinct counts.
LANDED_KEYS = {
    "products": "product_id",
    "users": "user_id",
    "orders": "cart_id",
    "dates": "date",
}

log = logging.getLogger(__name__)


def _lake(spark: SparkSession, data_dir: str) -> Snapshots:
    return DataFolder(spark, data_dir).shop_snapshots(*EXTRACTED_TABLES)


def _read_latest_snapshot(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return DataFolder(spark, data_dir).shop_snapshots(table).latest(table)


def _save_model(name: str, rows: DataFrame) -> DataFrame:
    return Workspace.scratch(rows.sparkSession, "shop").warehouse.models.replace(
        name, rows
    )


def _read_deduplicated_pages(
    spark: SparkSession, data_dir: str, endpoint: str
) -> DataFrame:
    responses = DataFolder(spark, data_dir).shop_api().responses()
    endpoint_responses = responses.filter(F.col("endpoint") == endpoint)
    return deduplicate_pages(
        parse_pages(endpoint_responses, [endpoint], rate_others=False)
    )


def _build_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.build_order_facts(
        stg_shop_orders(spark, data_dir), generate_calendar(spark)
    )


def _build_models(
    spark: SparkSession, data_dir: str, dates_as_millis: bool = False
) -> Schema:
    warehouse = Workspace.scratch(spark, "shop").warehouse
    stage_shop(_lake(spark, data_dir), warehouse.staging, dates_as_millis)
    models.build_models(warehouse.staging, warehouse.models)
    return warehouse.models


def shop_elt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job on the raw API pages and return the materialized category mart."""
    source = DataFolder(spark, data_dir).shop_api()
    workspace = Workspace.scratch(spark, "shop")
    run_shop_job(source, extract.get_extract_date(source.responses()), workspace)
    return workspace.warehouse.models.table("mart_revenue_by_category")


def shop_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw API pages as snapshots and return row and distinct key counts per table."""
    responses = DataFolder(spark, data_dir).shop_api().responses()
    lake = Workspace.scratch(spark, "shop").lake
    run_date = extract.get_extract_date(responses)
    extract.extract_shop(responses, run_date, lake)

    def profile_table(table: str, key: str) -> DataFrame:
        snapshot_df = (
            lake.latest(table) if lake.dates(table) else spark.range(0).toDF(key)
        )
        count_exprs = F.count("*").alias("row_count"), F.count_distinct(key).alias(
            "distinct_keys"
        )
        return prepend_literal_columns(
            snapshot_df.agg(*count_exprs), table_name=table, snapshot_date=run_date
        )

    key_columns = {**LANDED_KEYS, extract.QUARANTINE: "page_id"}
    return union_all(profile_table(table, key) for table, key in key_columns.items())


def rest_paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and id of every record in the complete listings.

    Failed listings are written to a separate table.
    """
    scan = scan_listings(DataFolder(spark, data_dir).shop_api().responses())
    staging = Workspace.scratch(spark, "shop").warehouse.staging
    failures = staging.replace("failed_listings", scan.failures)
    if first_failure := failures.first():
        failures_table = staging.qualified("failed_listings")
        log.warning(
            "%s of store %s has no answer at offset %s; see %s for all",
            *first_failure,
            failures_table,
        )
    return scan.records


def flatten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the product records in the raw API pages."""
    return extract.parse_products(_read_deduplicated_pages(spark, data_dir, "products"))


def flatten_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the user records in the raw API pages."""
    return extract.parse_users(_read_deduplicated_pages(spark, data_dir, "users"))


def explode_cart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the carts in the raw API pages into order lines with an order date."""
    return extract.parse_orders(_read_deduplicated_pages(spark, data_dir, "carts"))


def api_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each listing in the raw API pages for completeness."""
    return api_audit.audit_listings(DataFolder(spark, data_dir).shop_api().responses())


def api_required_fields_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each required key in the raw records is missing and how often it is null."""
    return api_audit.check_required_keys(
        DataFolder(spark, data_dir).shop_api().responses()
    )


def calendar_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the calendar, extended to cover the latest order date in any snapshot."""
    return generate_covering_calendar(
        DataFolder(spark, data_dir).shop_history("orders"), "order_date"
    )


def lake_scan_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest order snapshot without transforming it."""
    return _read_latest_snapshot(spark, data_dir, "orders")


def staging_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the staging tables with the latest snapshots and return their row counts."""
    staging = Workspace.scratch(spark, "shop").warehouse.staging
    stage_shop(_lake(spark, data_dir), staging)
    return row_counts({table: staging.table(table) for table in staging.table_names()})


def shop_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the warehouse with one load per snapshot date and return its row counts."""
    lake = _lake(spark, data_dir)
    warehouse = Workspace.scratch(spark, "shop").warehouse
    for run_date in sorted(
        {snapshot_date for table in SHOP.tables for snapshot_date in lake.dates(table)}
    ):
        load_shop(lake, run_date, warehouse)
    return audit_row_counts(warehouse)


def _read_order_snapshots(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read order snapshots, oldest first, with their snapshot date and ``order_date`` as a date."""
    folder = DataFolder(spark, data_dir)
    history = with_day(folder.shop_history("orders"), "order_date")
    snapshot_dates = folder.shop_snapshots("orders").dates("orders")
    return [
        history.filter(F.col(SNAPSHOT_DATE) == snapshot_date)
        for snapshot_date in snapshot_dates
    ] or [history]


def _load_facts(snapshots: list[DataFrame], spark: SparkSession) -> FactTable:
    facts = SHOP.fact_table(Workspace.scratch(spark, "shop").warehouse)
    for snapshot in snapshots:
        facts.load(snapshot)
    return facts


def fact_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each order snapshot by watermark, replay the last one, and return the facts."""
    snapshots = _read_order_snapshots(spark, data_dir)
    return _load_facts([*snapshots, snapshots[-1]], spark).read()


def filter_above_target_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines the latest order snapshot would append after loading the earlier ones."""
    *earlier_snapshots, latest_snapshot = _read_order_snapshots(spark, data_dir)
    return _load_facts(earlier_snapshots, spark).pending(latest_snapshot)


def pending_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order lines the next load would append, without loading them."""
    return filter_above_target_max(spark, data_dir).agg(
        F.count("*").alias("pending_rows")
    )


def warehouse_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest snapshots to a separate warehouse twice and profile its tables."""
    lake = _lake(spark, data_dir)
    target = Workspace.scratch(spark, "external").warehouse.staging
    publish_shop(lake, target)
    published_dates = publish_shop(lake, target)
    text_lengths = {
        "PRODUCTS": F.length("PRODUCT_NAME"),
        "USERS": F.length("LAST_NAME"),
    }

    def profile_table(table: str) -> DataFrame:
        stats_df = target.table(table).agg(
            F.lit(published_dates[table]).cast("date").alias(SNAPSHOT_DATE),
            F.count("*").alias("row_count"),
            F.count_distinct(LANDED_KEYS[table.lower()].upper()).alias("distinct_keys"),
            F.max(text_lengths.get(table, F.lit(None)).cast("long")).alias(
                "longest_text"
            ),
        )
        return prepend_literal_columns(
            stats_df, schema_name="STAGING", table_name=table
        )

    return union_all(map(profile_table, published_dates))


def shop_models_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models from the latest snapshots and list their materializations and row counts."""
    schema = _build_models(spark, data_dir)
    models_by_materialization = {
        "view": schema.view_names(),
        "table": schema.table_names(),
    }
    row_count = F.count("*").alias("row_count")
    return union_all(
        prepend_literal_columns(
            schema.table(model).agg(row_count),
            model=model,
            materialization=materialization,
        )
        for materialization, names in models_by_materialization.items()
        for model in names
    )


def stg_shop_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the staging columns from the latest product snapshot."""
    return models.select_staging_columns(
        "products", DataFolder(spark, data_dir).shop("products")
    )


def stg_shop_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the staging columns from the latest user snapshot."""
    return models.select_staging_columns(
        "users", DataFolder(spark, data_dir).shop("users")
    )


def stg_shop_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the staging columns from the latest order snapshot, with ``order_date`` as a date."""
    return models.select_staging_columns(
        "orders", DataFolder(spark, data_dir).shop("orders")
    )


def stg_shop_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models from dates staged as epoch milliseconds and return ``stg_dates``."""
    return _build_models(spark, data_dir, dates_as_millis=True).table("stg_dates")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the product dimension from the latest snapshot."""
    products = _read_latest_snapshot(spark, data_dir, "products")
    return _save_model("dim_products", models.build_dimension("products", products))


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the user dimension from the latest snapshot."""
    return _save_model(
        "dim_users",
        models.build_dimension(
            "users", _read_latest_snapshot(spark, data_dir, "users")
        ),
    )


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models and return the date dimension referenced by the fact table."""
    return _build_models(spark, data_dir).table("dim_dates")


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table, looking up each order line's date key in the calendar."""
    return _save_model("fct_orders", _build_order_facts(spark, data_dir))


def join_orders_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that feed the category mart, joined to their product category."""
    return models.with_category(
        _build_order_facts(spark, data_dir), stg_shop_products(spark, data_dir)
    )


def join_orders_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that feed the daily mart, joined to their date, year and month."""
    return models.with_calendar(
        _build_order_facts(spark, data_dir), generate_calendar(spark)
    )


def line_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with its discount percentage."""
    discount = discount_pct("discounted_total", "total")
    return stg_shop_orders(spark, data_dir).withColumn("discount_pct", discount)


def mart_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart of line count, revenue and mean discount per category."""
    order_lines = stg_shop_orders(spark, data_dir)
    products = stg_shop_products(spark, data_dir)
    return _save_model(
        "mart_revenue_by_category", models.revenue_by_category(order_lines, products)
    )


def mart_orders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart of daily line count and revenue and return it sorted by date, nulls last."""
    mart = models.orders_daily(
        _build_order_facts(spark, data_dir), generate_calendar(spark)
    )
    return _save_model("mart_orders_daily", mart).orderBy(F.asc_nulls_last("date"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models that have checks from the latest snapshots and return the check results."""
    lake = _lake(spark, data_dir)
    schema = Workspace.scratch(spark, "shop").warehouse.models

    def build_star_schema() -> None:
        views = parallel_map(
            spark,
            lambda t: models.select_staging_columns(
                t, read_latest_snapshot(spark, lake, t)
            ),
            SHOP.tables,
        )
        replace_all(schema, models.build_star_tables(views))

    run_in_parallel(spark, build_star_schema, lambda: models.build_examples(schema))
    return models.check_models(schema)


def _dimensions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "dim_products": stg_shop_products(spark, data_dir),
        "dim_users": stg_shop_users(spark, data_dir),
    }


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with a null ``cart_id``."""
    tables = {"fct_orders": _build_order_facts(spark, data_dir)}
    return NotNull("fct_orders", "cart_id").violations(tables)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate product and user ids."""
    dimensions = _dimensions(spark, data_dir)
    checks = [Unique(model, models.PRIMARY_KEYS[model]) for model in dimensions]
    return union_all(
        prepend_literal_columns(
            check.violations(dimensions).withColumnRenamed(check.column, "key_value"),
            model=check.model,
            column_name=check.column,
        )
        for check in checks
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with an orphaned product or user foreign key, one row per violation."""
    tables = {
        **_dimensions(spark, data_dir),
        "fct_orders": stg_shop_orders(spark, data_dir),
    }
    return union_all(
        check.violations(tables).select(
            F.lit(check.column).alias("column_name"),
            F.col(check.column).alias("missing_key"),
            "cart_id",
            "total",
        )
        for check in models.CHECKS
        if isinstance(check, Relationship)
    )


def snapshot_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each table's latest snapshot lags the others and how its row count changed."""
    folder = DataFolder(spark, data_dir)
    return lake_audit.check_freshness(
        {table: folder.shop_history(table) for table in EXTRACTED_TABLES}
    )


def cart_snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the new, late-arriving, updated and deleted carts in each order snapshot."""
    return lake_audit.cart_drift(DataFolder(spark, data_dir).shop_history("orders"))


def order_amount_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with inconsistent amounts."""
    return lake_audit.find_invalid_amounts(stg_shop_orders(spark, data_dir))


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spelling variants that split a category in the mart, with the canonical spelling."""
    return find_spelling_variants(stg_shop_products(spark, data_dir), "category")


def product_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive product snapshots."""
    changes = build_change_feed(
        DataFolder(spark, data_dir).shop_history("products"), "product_id"
    )
    price_columns = F.col("before.price").alias("old_price"), F.col(
        "after.price"
    ).alias("new_price")
    return changes.select(
        SNAPSHOT_DATE, "product_id", "change_type", "changed_columns", *price_columns
    )


def user_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 address history from earlier user snapshots, then merge the latest."""
    folder = DataFolder(spark, data_dir)
    lake = folder.shop_snapshots("users")
    latest_snapshot = lake.latest("users")
    latest_date = lake.latest_date("users")
    addresses = VersionedTable(Workspace.scratch(spark, "shop").home / "user_addresses")
    earlier_snapshots = folder.shop_history("users").filter(
        F.col(SNAPSHOT_DATE) < latest_date
    )
    merges.rebuild_addresses(addresses, earlier_snapshots)
    merges.merge_addresses(addresses, latest_snapshot, latest_date)
    return addresses.read()


def product_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all product snapshots in date order into a dimension with one row per id."""
    lake = DataFolder(spark, data_dir).shop_snapshots("products")
    dimension = VersionedTable(Workspace.scratch(spark, "shop").home / "dim_products")
    for snapshot_date in lake.dates("products"):
        merges.merge_products(
            dimension, lake.snapshot("products", snapshot_date), snapshot_date
        )
    return dimension.read()


def orders_cart_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all order snapshots in date order into one fact table, keyed on ``cart_id``."""
    lake = DataFolder(spark, data_dir).shop_snapshots("orders")
    workspace = Workspace.scratch(spark, "shop")
    facts = VersionedTable(workspace.home / "fct_orders")
    for snapshot_date in lake.dates("orders"):
        merges.merge_carts(
            facts, lake.snapshot("orders", snapshot_date), snapshot_date, workspace.lake
        )
    return facts.read()
