"""Measure and backfill late-arriving sales, committed after the watermark passed their event time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import midnight, month_start
from starmart.functions.money import exact_sum, zero_if_null
from starmart.operators.difference import (
    PartitionChecksums,
    find_missing_rows,
    compute_checksums,
)
from starmart.operators.frames import (
    prepend_literal_columns,
    create_literal_df,
    observe_metrics,
    union_all,
)
from starmart.plans.sales.extract import SALES
from starmart.sources.database import Database
from starmart.storage.partitioned import PartitionedTable
from starmart.storage.workspace import Workspace

RUN_HOUR = 6
LOOKBACK_DAYS = 7
REPAIRS = "sales_repairs"


def first_run_date(commit_time_col: str) -> Column:
    """Return the date of the first daily run at or after the commit time."""
    shifted_time = F.col(commit_time_col) - F.expr(
        f"INTERVAL {RUN_HOUR} HOURS 1 MICROSECOND"
    )
    return F.date_add(F.to_date(shifted_time), 1)


def find_missed_sales(sales_df: DataFrame) -> DataFrame:
    """Find the sales missed by a daily strict-watermark load, with their run date and ``reason``.

    A run's watermark is the maximum event time across all earlier runs. With one row per day, the
    runs fit in an unpartitioned window and a broadcast, so sales are read twice but never shuffled.
    """
    event_time = F.col("time_id")
    watermark = F.col("watermark")
    with_run_date_df = sales_df.withColumn("run_date", first_run_date("committed_at"))
    preceding_window = Window.orderBy("run_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    runs_df = with_run_date_df.groupBy("run_date").agg(
        F.max(event_time).alias("greatest")
    )
    watermarks_df = runs_df.select(
        "run_date", F.max("greatest").over(preceding_window).alias("watermark")
    )
    reason = (
        F.when(event_time.isNull(), "no_time")
        .when(event_time == watermark, "equal_time")
        .when(event_time < watermark, "late")
    )
    joined_df = with_run_date_df.join(F.broadcast(watermarks_df.dropna()), "run_date")
    return joined_df.withColumn("reason", reason).dropna(subset="reason")


def missed_sales_per_run(sales_df: DataFrame) -> DataFrame:
    """Aggregate the count and amount of missed sales by run and reason."""
    grouped_sales = find_missed_sales(sales_df).groupBy(
        "run_date", "reason", "watermark"
    )
    lost_amount = exact_sum("amount_sold").alias("lost_amount")
    return grouped_sales.agg(F.count("*").alias("lost_rows"), lost_amount)


def lookback_coverage(sales_df: DataFrame) -> DataFrame:
    """Return the cumulative missed sales recovered at each lookback length that adds coverage.

    No lookback recovers sales with a null event time, so the share may stay below 1. The
    unpartitioned windows contain only one row per lookback length in days.
    """
    lookback_days = F.col("lookback_days")
    sales_by_lookback = find_missed_sales(sales_df).groupBy(
        F.datediff("watermark", "time_id").alias("lookback_days")
    )
    running_window = Window.orderBy(lookback_days.asc_nulls_last())
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        sales_by_lookback.agg(
            F.count("*").alias("rows"), exact_sum("amount_sold").alias("sold")
        )
        .select(
            lookback_days.cast("long"),
            F.sum("rows").over(running_window).alias("recovered_rows"),
            F.sum("sold").over(running_window).alias("recovered_amount"),
            (
                F.sum("rows").over(running_window) / F.sum("rows").over(total_window)
            ).alias("recovered_share"),
        )
        .filter(lookback_days.isNotNull())
    )


def reload_recent(
    source: Database, fact_table: PartitionedTable, lookback_days: int = LOOKBACK_DAYS
) -> None:
    """Load new and late facts by reloading from ``lookback_days`` before the table's latest date.

    Falls back to a full reload if the table is missing or has no non-null event times.
    """
    max_date = fact_table.last_day() if fact_table.exists() else None
    if max_date is None:
        fact_table.replace_all(source.table(SALES.facts))
        return
    cutoff_date = max_date - timedelta(days=lookback_days)
    lower_bound = midnight(cutoff_date) - timedelta(seconds=1)
    fact_table.replace_from(
        cutoff_date, source.rows_after(SALES.facts, SALES.time_column, lower_bound)
    )


def _sale_day() -> Column:
    return F.to_date(SALES.time_column).alias("day")


def _repair_partition_columns(sales_df: DataFrame) -> list[Column]:
    """Return the sale date and, if commit times are available, a flag for sales over a day late.

    Many days are missing only a few late sales. Checksumming those separately keeps the same days'
    on-time sales out of the row-level comparison.
    """
    if not dict(sales_df.dtypes).get("committed_at", "").startswith("timestamp"):
        return [_sale_day()]
    return [_sale_day(), F.datediff("committed_at", SALES.time_column) > 1]


def compute_sales_checksums(sales_df: DataFrame) -> PartitionChecksums:
    """Compute row counts and checksums by day.

    Repairs and the reconciliation report can reuse the result until the sales change.
    """
    return compute_checksums(sales_df, _repair_partition_columns(sales_df))


def repair_facts(
    source_df: DataFrame,
    workspace: Workspace,
    source_checksums: PartitionChecksums | None = None,
    stored_tally: PartitionChecksums | None = None,
) -> DataFrame:
    """Append only the source rows missing from the fact table, and return them.

    The rows are saved to the lake as a repair batch. Rerunning the repair adds no rows. Columns
    that the source ever added or dropped are null in some loads, so the comparison ignores them.

    ``source_checksums`` and ``stored_tally`` are optional ``compute_sales_checksums`` results for
    the source and the fact table. A side with precomputed checksums is read only if the two differ.
    """
    fact_table = SALES.fact_table(workspace.warehouse)
    lake = workspace.lake
    batch_name = f"repair-{len(lake.batch_names(REPAIRS)) + 1:06}"
    ignored_cols = fact_table.partial_columns()
    partition_cols = _repair_partition_columns(source_df.drop(*ignored_cols))
    missing_df = find_missing_rows(
        source_df,
        fact_table.read(),
        partition_cols,
        ignored_cols,
        source_checksums,
        stored_tally,
    )
    observed_df, observation = observe_metrics(missing_df, rows=F.count("*"))
    lake.write_batch(REPAIRS, observed_df, batch_name)
    repair_batch_df = lake.batch(REPAIRS, batch_name)
    if observation.get["rows"]:
        fact_table.append(repair_batch_df)
    return repair_batch_df


def _daily_row_counts(
    sales_df: DataFrame, checksums: PartitionChecksums | None
) -> DataFrame:
    """Return partial counts (``rows``) that sum to the number of sales for each ``day``."""
    if not checksums:
        return sales_df.select(_sale_day(), F.lit(1).alias("rows"))
    daily_counts = [
        (day, row_count) for (day, *_), (row_count, _) in checksums.totals.items()
    ]
    return create_literal_df(
        sales_df.sparkSession, daily_counts, "day date, rows bigint"
    )


def build_reconciliation_report(
    source_df: DataFrame,
    repair_batch_df: DataFrame,
    repaired_df: DataFrame,
    source_checksums: PartitionChecksums | None = None,
    repaired_checksums: PartitionChecksums | None = None,
) -> DataFrame:
    """Report source, pre-repair, backfilled and post-repair row counts for each sale month.

    A table is not read again if its ``compute_sales_checksums`` result is provided.
    """
    tables = {
        "source": prepend_literal_columns(
            _daily_row_counts(source_df, source_checksums), amount_sold=None
        ),
        "repair": repair_batch_df.select(
            _sale_day(), F.lit(1).alias("rows"), "amount_sold"
        ),
        "repaired": prepend_literal_columns(
            _daily_row_counts(repaired_df, repaired_checksums), amount_sold=None
        ),
    }
    combined_df = union_all(
        prepend_literal_columns(df, side=side) for side, df in tables.items()
    )
    source_count, missing_count, post_repair_count = (
        F.sum(F.when(F.col("side") == side, F.col("rows")).otherwise(0))
        for side in tables
    )
    return combined_df.groupBy(month_start("day").alias("sale_month")).agg(
        source_count.alias("source_rows"),
        (post_repair_count - missing_count).alias("loaded_rows"),
        missing_count.alias("missing_rows"),
        zero_if_null(exact_sum("amount_sold")).alias("missing_amount"),
        post_repair_count.alias("rows_after_repair"),
    )
