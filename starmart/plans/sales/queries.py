"""Sales jobs and reports over a data folder. Queries that write tables use a scratch workspace."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import midnight
from starmart.functions.money import MONEY_TOTAL_TYPE, exact_sum
from starmart.operators.frames import prepend_literal_columns, union_all
from starmart.operators.profile import profile_columns, describe_tables, count_non_nulls
from starmart.plans.loading import audit_row_counts
from starmart.plans.sales import (
    daily_mart,
    extract,
    late_rows,
    models,
    reports,
    validation,
)
from starmart.plans.sales.extract import SALES
from starmart.plans.sales.job import load_sales, run_sales_job
from starmart.sources.database import DatabaseAsOf
from starmart.sources.tables import DataFolder
from starmart.storage.files import Location
from starmart.storage.partitioned import PartitionedTable
from starmart.storage.workspace import Workspace

# Default run timestamps for the backfills below.
BACKFILL_RUNS = (
    datetime(2024, 7, 1, 6),
    datetime(2024, 10, 1, 6),
    datetime(2025, 1, 1, 6),
)
EXTRACT_RUNS = (datetime(2024, 4, 1, 6), *BACKFILL_RUNS, datetime(2025, 4, 1, 6))
FULL_EXTRACT_AT = datetime(2025, 2, 1, 6)
MART_BUILT_AT = datetime(2024, 12, 1, 6)
LAST_EXTRACTED = datetime(2024, 9, 30, 12)


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [DataFolder(spark, data_dir).sales(name) for name in names]


def _read_star_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    folder = DataFolder(spark, data_dir)
    return folder.sales(), {table: folder.sales(table) for table in SALES.dimensions}


def _aggregate_sales(sales: DataFrame, group_col: Column | str) -> DataFrame:
    measures = F.count("*").alias("row_count"), exact_sum("amount_sold").alias(
        "total_sold"
    )
    return sales.groupBy(group_col).agg(*measures)


def sales_incremental_elt(
    spark: SparkSession, data_dir: str, runs: Sequence[datetime] = BACKFILL_RUNS
) -> DataFrame:
    """Backfill the warehouse by running the sales job at each of ``runs``, then build reports."""
    source = DataFolder(spark, data_dir).sales_database()
    workspace = Workspace.scratch(spark, "sales")
    for run_at in runs:
        run_sales_job(source, run_at, workspace)
    return reports.build_reports(workspace.warehouse)


def _run_extract(spark: SparkSession, data_dir: str, run_at: datetime) -> Workspace:
    workspace = Workspace.scratch(spark, "sales")
    extract.extract_sales(
        DataFolder(spark, data_dir).sales_database(), run_at, workspace
    )
    return workspace


def sales_extract_full(
    spark: SparkSession, data_dir: str, run_at: datetime = FULL_EXTRACT_AT
) -> DataFrame:
    """Run the initial full extract and return each landed table's size and the saved watermark."""
    workspace = _run_extract(spark, data_dir, run_at)
    watermark = extract.read_watermark(workspace)

    def summarize_table(
        table: str, df: DataFrame, total_sold: Column, last_extracted: str | None = None
    ) -> DataFrame:
        stats_df = df.agg(
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).cast("long").alias("column_count"),
            total_sold.cast(MONEY_TOTAL_TYPE).alias("total_sold"),
            F.lit(last_extracted).cast("timestamp_ntz").alias("last_extracted"),
        )
        return prepend_literal_columns(stats_df, table_name=table)

    lake = workspace.lake
    dimension_stats = [
        summarize_table(table, lake.latest(table), F.lit(None))
        for table in SALES.dimensions
    ]
    facts = extract.read_landed_facts(lake)
    watermark_iso = watermark and watermark.isoformat()
    return union_all(
        [
            *dimension_stats,
            summarize_table(SALES.facts, facts, F.sum("amount_sold"), watermark_iso),
        ]
    )


def table_row_counts(
    spark: SparkSession, data_dir: str, run_at: datetime = FULL_EXTRACT_AT
) -> DataFrame:
    """Run a full extract and load, and return the row count of each warehouse table."""
    workspace = _run_extract(spark, data_dir, run_at)
    load_sales(run_at, workspace)
    return audit_row_counts(workspace.warehouse)


def dimension_full_refresh(
    spark: SparkSession, data_dir: str, run_at: datetime = FULL_EXTRACT_AT
) -> DataFrame:
    """Land and load only the dimensions, and return ``dim_customers``."""
    source = DataFolder(spark, data_dir).sales_database()
    workspace = Workspace.scratch(spark, "sales")
    extract.land_dimensions(source, run_at.date(), workspace.lake)
    load_sales(run_at, workspace, SALES.dimensions)
    return workspace.warehouse.main.table("dim_customers")


def fact_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial fact table load, which keeps all rows, even those with a null timestamp."""
    fact_table = SALES.fact_table(Workspace.scratch(spark, "sales").warehouse)
    fact_table.load(DataFolder(spark, data_dir).sales())
    return fact_table.read()


def filter_after_watermark(
    spark: SparkSession, data_dir: str, watermark: datetime = LAST_EXTRACTED
) -> DataFrame:
    """Return sales after the start of the watermark's day, pushing the filter to the source."""
    source = DataFolder(spark, data_dir).sales_database()
    return source.rows_after(SALES.facts, SALES.time_column, midnight(watermark))


def high_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source's row count and maximum timestamp, to compare with a saved watermark."""
    return extract.compute_fact_stats(DataFolder(spark, data_dir).sales())


def _run_fact_extracts(
    spark: SparkSession, data_dir: str, runs: Sequence[datetime]
) -> Workspace:
    source = DataFolder(spark, data_dir).sales_database()
    workspace = Workspace.scratch(spark, "sales")
    for run_at in runs:
        extract.extract_facts(DatabaseAsOf(source, run_at), run_at, workspace)
    return workspace


def watermark_state(
    spark: SparkSession, data_dir: str, runs: Sequence[datetime] = EXTRACT_RUNS
) -> DataFrame:
    """Extract the facts at each of ``runs`` and return the extract log."""
    return extract.get_extract_log(_run_fact_extracts(spark, data_dir, runs)).read()


def union_batches(
    spark: SparkSession, data_dir: str, runs: Sequence[datetime] = BACKFILL_RUNS
) -> DataFrame:
    """Extract the facts at each of ``runs`` and return the union of all batches."""
    return extract.read_landed_facts(_run_fact_extracts(spark, data_dir, runs).lake)


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per channel in descending order."""
    return reports.channel_revenue(*_tables(spark, data_dir, "sales", "channels"))


def channel_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by revenue."""
    return reports.rank_channels(*_tables(spark, data_dir, "sales", "channels"))


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per product name."""
    return reports.product_revenue(*_tables(spark, data_dir, "sales", "products"))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten product names with the most revenue."""
    return reports.best_products(*_tables(spark, data_dir, "sales", "products"))


def revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per calendar year."""
    return reports.yearly_revenue(*_tables(spark, data_dir, "sales", "times"))


def join_sales_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to channel descriptions, giving the detail rows for the channel reports."""
    sales, channels = _tables(spark, data_dir, "sales", "channels")
    return models.with_attribute(sales, channels, "channel_id", "channel_desc")


def join_sales_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to product names, giving the detail rows for the product report."""
    sales, products = _tables(spark, data_dir, "sales", "products")
    return models.with_attribute(sales, products, "prod_id", "prod_name")


def join_sales_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to calendar years, giving the detail rows for the yearly report."""
    sales, times = _tables(spark, data_dir, "sales", "times")
    return models.with_attribute(sales, times, "time_id", "calendar_year")


def sales_staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the five staging views and return row and non-null counts for each column."""
    folder = DataFolder(spark, data_dir)
    warehouse = Workspace.scratch(spark, "sales").warehouse
    for table in SALES.tables:
        warehouse.staging.attach(table, Location(spark, folder.path_of(f"db_{table}")))
    views = models.create_staging_views(warehouse.staging, warehouse.models)
    return union_all(
        prepend_literal_columns(count_non_nulls(df), view_name=name)
        for name, df in views.items()
    )


def stg_sales_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the staging columns of the channel dimension."""
    return models.select_staging_columns(
        "channels", DataFolder(spark, data_dir).sales("channels")
    )


def stg_sales_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the staging columns of the customer dimension."""
    return models.select_staging_columns(
        "customers", DataFolder(spark, data_dir).sales("customers")
    )


def stg_sales_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the staging columns of the product dimension."""
    return models.select_staging_columns(
        "products", DataFolder(spark, data_dir).sales("products")
    )


def stg_sales_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the staging columns of the time dimension."""
    return models.select_staging_columns(
        "times", DataFolder(spark, data_dir).sales("times")
    )


def stg_sales_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the staging columns of the sales fact table."""
    return models.select_staging_columns("sales", DataFolder(spark, data_dir).sales())


def sales_star_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the wide table of sales with their dimension attributes."""
    schema = Workspace.scratch(spark, "sales").warehouse.models
    return schema.replace(
        "sales_wide", models.build_wide_sales(*_read_star_tables(spark, data_dir))
    )


def sales_late_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales missed by a daily strict-watermark load, per run and reason."""
    return late_rows.missed_sales_per_run(DataFolder(spark, data_dir).sales())


def lookback_window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missed sales that each lookback window size would recover."""
    return late_rows.lookback_coverage(DataFolder(spark, data_dir).sales())


def sales_lookback_reload(
    spark: SparkSession, data_dir: str, runs: Sequence[datetime] = BACKFILL_RUNS
) -> DataFrame:
    """Load each run with a one-week lookback, repeat the last run, and return daily totals."""
    source = DataFolder(spark, data_dir).sales_database()
    fact_table = PartitionedTable(
        Workspace.scratch(spark, "sales").home / "fct_sales", "time_id"
    )
    for run_at in (*runs, runs[-1]):
        late_rows.reload_recent(DatabaseAsOf(source, run_at), fact_table)
    return _aggregate_sales(fact_table.read(), F.to_date("time_id").alias("sale_date"))


def daily_revenue_incremental_refresh(
    spark: SparkSession, data_dir: str, built_at: datetime = MART_BUILT_AT
) -> DataFrame:
    """Build the daily revenue mart as of ``built_at``, then refresh the dates changed since."""
    source = DataFolder(spark, data_dir).sales_database()
    mart = PartitionedTable(
        Workspace.scratch(spark, "sales").home / "daily_revenue", "sale_date"
    )
    daily_mart.build_daily_revenue(
        DatabaseAsOf(source, built_at).table(SALES.facts), mart
    )
    daily_mart.refresh_daily_revenue(source.table(SALES.facts), built_at, mart)
    return mart.read()


def sales_validate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sales into clean and quarantine tables, and aggregate both by status."""
    staging = Workspace.scratch(spark, "sales").warehouse.staging
    valid_df, quarantined_df = validation.quarantine_invalid(
        *_read_star_tables(spark, data_dir), staging
    )
    return _aggregate_sales(
        prepend_literal_columns(valid_df, status=validation.VALID).unionByName(
            quarantined_df
        ),
        "status",
    )


def inferred_customer_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension with inferred members for IDs that appear only in sales."""
    customers_with_inferred = validation.add_inferred_customers(
        *_tables(spark, data_dir, "customers", "sales")
    )
    dim_customers = Workspace.scratch(spark, "sales").warehouse.main.replace(
        "dim_customers", customers_with_inferred
    )
    name_columns = ("cust_first_name", "cust_last_name")
    return dim_customers.select(
        "cust_id", *name_columns, "country_id", "is_inferred", "first_referenced_at"
    )


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each day's sales count against the same weekday in previous weeks."""
    return validation.detect_volume_anomalies(
        *_tables(spark, data_dir, "sales", "times")
    )


def sales_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sales column: null count, distinct count, range and most frequent value."""
    return profile_columns(DataFolder(spark, data_dir).sales())


def lake_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored schema, row count and snapshot count of every landed table."""
    folder = DataFolder(spark, data_dir)
    return describe_tables(
        {name: folder.table(name) for name in folder.landed_tables()}
    )
