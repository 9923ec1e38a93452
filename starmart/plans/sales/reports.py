"""The four sales reports. Sums are exact, and sales with no matching dimension row are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import exact_sum
from starmart.operators.frames import prepend_literal_columns
from starmart.plans.sales.extract import SALES
from starmart.storage.warehouse import Warehouse

TOP_PRODUCTS = 10


def revenue_by(
    sales: DataFrame, dimension: DataFrame, join_key: str, label_col: str
) -> DataFrame:
    """Return ``total_sold`` per ``label_col`` of a dimension, combining keys that share a label.

    Sales are pre-aggregated by join key, so individual fact rows are never shuffled. This also
    avoids skew: a hot key with a third of the sales is reduced to one row before the join.
    """
    totals_by_key = sales.groupBy(join_key).agg(F.sum("amount_sold").alias("sold"))
    labeled_totals = totals_by_key.join(dimension.select(join_key, label_col), join_key)
    return labeled_totals.groupBy(label_col).agg(exact_sum("sold").alias("total_sold"))


def channel_revenue(sales: DataFrame, channels: DataFrame) -> DataFrame:
    """Return revenue per channel description in descending order."""
    totals = revenue_by(sales, channels, "channel_id", "channel_desc")
    return totals.orderBy(F.desc_nulls_last("total_sold"), "channel_desc")


def rank_channels(sales: DataFrame, channels: DataFrame) -> DataFrame:
    """Dense-rank channels by revenue. The unpartitioned window holds only one row per channel."""
    totals = revenue_by(sales, channels, "channel_id", "channel_desc")
    rank = F.dense_rank().over(Window.orderBy(F.desc_nulls_last("total_sold")))
    ranked_df = totals.withColumn("channel_rank", rank.cast("long"))
    return ranked_df.orderBy("channel_rank", "channel_desc")


def product_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return revenue per product name."""
    return revenue_by(sales, products, "prod_id", "prod_name")


def best_products(
    sales: DataFrame, products: DataFrame, top_n: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top product names by revenue, breaking ties by name for a deterministic result."""
    sort_order = F.desc_nulls_last("total_sold"), F.asc_nulls_last("prod_name")
    return product_revenue(sales, products).orderBy(*sort_order).limit(top_n)


def yearly_revenue(sales: DataFrame, times: DataFrame) -> DataFrame:
    """Return revenue per calendar year. The join matches the full timestamp, not just the date."""
    totals = revenue_by(sales, times, "time_id", "calendar_year")
    return totals.orderBy(F.asc_nulls_last("calendar_year"))


def build_reports(warehouse: Warehouse) -> DataFrame:
    """Build the reports from the core tables, as rows of ``report``, ``label`` and ``total_sold``.

    The channel ranking is included as the ``channel_rank`` column of the channel rows.
    """
    sales = SALES.fact_table(warehouse).read()
    main = warehouse.main

    def format_report(name: str, df: DataFrame) -> DataFrame:
        label_col, *measures = df.columns
        string_label = F.col(label_col).cast("string").alias("label")
        return prepend_literal_columns(df.select(string_label, *measures), report=name)

    unranked_reports = format_report(
        "product", best_products(sales, main.table("dim_products"))
    ).unionByName(format_report("year", yearly_revenue(sales, main.table("dim_times"))))
    channel_report = format_report(
        "channel", rank_channels(sales, main.table("dim_channels"))
    )
    return channel_report.unionByName(unranked_reports, allowMissingColumns=True)
