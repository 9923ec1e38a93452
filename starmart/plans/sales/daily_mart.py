"""Data mart of revenue by day and channel, refreshed incrementally for days with new sales."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import midnight, timestamp
from starmart.functions.money import exact_sum
from starmart.storage.partitioned import PartitionedTable
from starmart.storage.scratch import materialize


def daily_revenue(sales_df: DataFrame) -> DataFrame:
    """Aggregate sales count, distinct buyers and revenue by day and channel."""
    return (
        sales_df.dropna(subset="time_id")
        .groupBy(F.to_date("time_id").alias("sale_date"), "channel_id")
        .agg(
            F.count("*").alias("sale_rows"),
            F.count_distinct("cust_id").alias("buyers"),
            exact_sum("amount_sold").alias("total_sold"),
        )
    )


def _materialize_mart_rows(sales_df: DataFrame, refreshed: bool) -> DataFrame:
    """Materialize the mart rows to avoid recomputation if the table reads them before writing."""
    return materialize(
        daily_revenue(sales_df).withColumn("refreshed", F.lit(refreshed))
    )


def build_daily_revenue(sales_df: DataFrame, mart: PartitionedTable) -> None:
    """Run a full refresh of the mart, overwriting any existing data."""
    mart.replace_all(_materialize_mart_rows(sales_df, refreshed=False))


def refresh_daily_revenue(
    sales_df: DataFrame, since: datetime, mart: PartitionedTable
) -> list[date]:
    """Recompute the dates that have sales committed after ``since`` and return those dates.

    Distinct buyer counts are not additive, so each affected date is recomputed from all of its
    sales. The recomputed rows are flagged as ``refreshed``.
    """
    sale_date = F.to_date("time_id")
    affected_dates_df = (
        sales_df.filter(F.col("committed_at") > timestamp(since))
        .select(sale_date)
        .dropna()
        .distinct()
    )
    affected_dates = sorted(sale_date for (sale_date,) in affected_dates_df.collect())
    if affected_dates:
        # The isin filter implies the lower bound, but only the bound is pushed down to the scan.
        affected_sales_df = sales_df.filter(
            (F.col("time_id") >= timestamp(midnight(affected_dates[0])))
            & sale_date.isin(affected_dates)
        )
        mart.replace_days(
            affected_dates, _materialize_mart_rows(affected_sales_df, refreshed=True)
        )
    return affected_dates
