"""Load the shop's latest lake snapshots into the warehouse, or publish them to an external one."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.dates import epoch_millis, midnight, with_day
from starmart.plans.loading import StarSchema, TableStore, load_star, publish
from starmart.plans.steps import parallel_map
from starmart.sources.calendar import generate_calendar
from starmart.storage.lake import Lake, Snapshots
from starmart.storage.warehouse import LoadManifest, Warehouse

SHOP = StarSchema(
    dimensions=("products", "users", "dates"), facts="orders", time_column="order_date"
)
DATE_COLUMNS = {"dates": "date", "orders": "order_date"}

log = logging.getLogger(__name__)


def read_latest_snapshot(
    spark: SparkSession, lake: Snapshots, table: str, as_of: date = date.max
) -> DataFrame:
    """Read a table's latest snapshot, generating the calendar if ``dates`` has none."""
    if table == "dates" and lake.latest_date(table, as_of) is None:
        return generate_calendar(spark)
    return lake.latest(table, as_of)


def convert_date_column(
    table: str, df: DataFrame, as_millis: bool = False
) -> DataFrame:
    """Convert the table's date column, if it has one, to a date or to epoch milliseconds."""
    if table not in DATE_COLUMNS:
        return df
    column = DATE_COLUMNS[table]
    converted_df = with_day(df, column)
    return (
        converted_df.withColumn(column, epoch_millis(column))
        if as_millis
        else converted_df
    )


def load_shop(lake: Snapshots, run_date: date, warehouse: Warehouse) -> None:
    """Load staging and the core star schema from each table's latest snapshot as of ``run_date``.

    Older snapshots are ignored because they would duplicate every key. Tables that have not been
    extracted yet are skipped. A snapshot that has its own folder and needs no date conversion is
    linked into staging instead of copied.
    """
    staging = warehouse.staging
    lake_tables = {table for table in SHOP.tables if lake.latest_date(table, run_date)}
    tables = [
        table for table in SHOP.tables if table in lake_tables or table == "dates"
    ]
    for table in set(SHOP.tables).difference(tables):
        log.warning("%s has no snapshot up to %s and is not loaded", table, run_date)

    def stage_snapshot(table: str, _manifest: LoadManifest) -> DataFrame:
        snapshot_df = read_latest_snapshot(staging.spark, lake, table, run_date)
        converted_df = convert_date_column(table, snapshot_df)
        if (
            isinstance(lake, Lake)
            and table in lake_tables
            and converted_df.dtypes == snapshot_df.dtypes
        ):
            return staging.link(table, lake.latest_folder(table, run_date))
        return staging.replace(table, converted_df)

    load_star(warehouse, SHOP, tables, stage_snapshot, midnight(run_date))


def stage_table(
    lake: Snapshots,
    staging: TableStore,
    table: str,
    as_of: date = date.max,
    dates_as_millis: bool = False,
) -> None:
    """Overwrite a staging table with a copy of its latest snapshot on or before ``as_of``."""
    snapshot_df = read_latest_snapshot(staging.spark, lake, table, as_of)
    staging.replace(table, convert_date_column(table, snapshot_df, dates_as_millis))


def stage_shop(
    lake: Snapshots, staging: TableStore, dates_as_millis: bool = False
) -> None:
    """Overwrite the four staging tables, which are the only inputs to the models."""
    stage_fn = partial(stage_table, lake, staging, dates_as_millis=dates_as_millis)
    parallel_map(staging.spark, stage_fn, SHOP.tables)


def publish_shop(lake: Snapshots, target: TableStore) -> dict[str, date | None]:
    """Copy the latest snapshots unchanged to an external warehouse, overwriting its tables.

    Fails before overwriting anything if a table has no snapshot. Returns the published snapshot
    dates, keyed by target table name.
    """
    publish(
        target,
        {
            table: read_latest_snapshot(target.spark, lake, table)
            for table in SHOP.tables
        },
    )
    return {table.upper(): lake.latest_date(table) for table in SHOP.tables}
