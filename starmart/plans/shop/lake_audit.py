"""Data quality checks on the shop's lake snapshots: freshness, drift and amount consistency."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import with_day
from starmart.operators.difference import row_checksum
from starmart.operators.frames import prepend_literal_columns, union_all
from starmart.operators.snapshots import (
    build_change_feed,
    latest_date,
    with_adjacent_snapshot_dates,
)
from starmart.storage.lake import SNAPSHOT_DATE

AMOUNT_TOLERANCE = 0.005


def check_freshness(histories: Mapping[str, DataFrame]) -> DataFrame:
    """Report ``days_behind`` and ``growth_pct`` for each table's latest snapshot.

    ``days_behind`` is relative to the latest snapshot across all tables. A failed extract silently
    leaves a stale snapshot in use, and a partial extract lowers the row count.
    """
    row_count = F.count("*").alias("row_count")
    counts_df = union_all(
        prepend_literal_columns(
            history.groupBy(SNAPSHOT_DATE).agg(row_count), table_name=name
        )
        for name, history in histories.items()
    )
    table_window = Window.partitionBy("table_name").orderBy(SNAPSHOT_DATE)
    freshness_columns = {
        "days_behind": F.datediff(latest_date(counts_df), SNAPSHOT_DATE).cast("long"),
        "growth_pct": 100
        * (F.col("row_count") / F.lag("row_count").over(table_window) - 1),
        "is_newest": F.lead(SNAPSHOT_DATE).over(table_window).isNull(),
    }
    return (
        counts_df.withColumns(freshness_columns).filter("is_newest").drop("is_newest")
    )


def cart_drift(order_history: DataFrame) -> DataFrame:
    """Count changed carts and sum their revenue change for each snapshot after the first.

    Changes are classified as ``new``, ``late`` (new but dated before the previous snapshot),
    ``edited`` or ``vanished``. A watermark-based append only captures ``new`` carts.
    """
    order_lines = with_day(order_history, "order_date")
    carts = order_lines.groupBy("cart_id", SNAPSHOT_DATE).agg(
        F.sum(row_checksum(order_lines.drop(SNAPSHOT_DATE).columns)).alias("checksum"),
        F.max("order_date").alias("day"),
        F.sum(F.col("total").cast("decimal(28,2)")).alias("revenue"),
    )
    change_type = F.col("change_type")
    drift_type = (
        F.when(change_type == "update", "edited")
        .when(change_type == "delete", "vanished")
        .when(F.col("after.day") < F.col("previous_date"), "late")
        .otherwise("new")
    )
    revenue_change = F.zeroifnull("after.revenue") - F.zeroifnull("before.revenue")
    return (
        with_adjacent_snapshot_dates(build_change_feed(carts, "cart_id"), order_history)
        .groupBy(SNAPSHOT_DATE, drift_type.alias("drift"))
        .agg(F.count("*").alias("carts"), F.sum(revenue_change).alias("revenue_change"))
    )


def find_invalid_amounts(order_lines: DataFrame) -> DataFrame:
    """Return order lines with invalid amounts, with the reason in ``fault``.

    The extract copies amounts without validating them.
    """
    total = F.col("total")
    net = F.col("discounted_total")
    failure_reason = (
        F.when(
            F.abs(total - F.col("price") * F.col("quantity")) > AMOUNT_TOLERANCE,
            "wrong_total",
        )
        .when(net > total + AMOUNT_TOLERANCE, "surcharge")
        .when(net < 0, "negative_net")
    )
    return order_lines.withColumn("fault", failure_reason).dropna(subset="fault")
