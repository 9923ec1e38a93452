"""Reports that join the shop's order lines to its users and product catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import with_day
from starmart.operators.joins import lookup_join
from starmart.operators.snapshots import as_of_join, deduplicate_by_keys
from starmart.storage.lake import SNAPSHOT_DATE


def regional_cart_value(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate carts, lines and revenue by user country and state (null for unknown users)."""
    regions = deduplicate_by_keys(
        users.select("user_id", "country", "state"), "user_id"
    )
    valid_lines = orders.dropna(subset=["cart_id", "total", "discounted_total"])
    carts = valid_lines.groupBy("cart_id", "user_id").agg(
        F.count("*").alias("lines"),
        F.sum("total").alias("gross"),
        F.sum("discounted_total").alias("net"),
    )
    return (
        lookup_join(carts, regions, "user_id", keys_like=valid_lines)
        .groupBy("country", "state")
        .agg(
            F.count_distinct("cart_id").alias("carts"),
            F.sum("lines").alias("line_count"),
            F.sum("gross").alias("gross_revenue"),
            F.sum("net").alias("net_revenue"),
        )
        .withColumn("avg_cart_value", F.col("net_revenue") / F.col("carts"))
    )


def stock_cover(
    products: DataFrame, orders: DataFrame, as_of: Column, days: int = 28
) -> DataFrame:
    """Compute each product's days of cover from its sales rate in the ``days`` before ``as_of``.

    If a product has multiple stock values, the lowest is used.
    """
    day = F.col("order_date")
    units = F.col("units_sold")
    is_recent = (day >= F.date_sub(as_of, days)) & (day < as_of)
    recent_orders = with_day(orders, "order_date").filter(
        is_recent & (F.col("quantity") > 0)
    )
    product_sales = recent_orders.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold")
    )
    stock_by_product = products.dropna(subset="product_id").groupBy("product_id")
    return (
        stock_by_product.agg(F.min("stock").alias("stock"))
        .join(product_sales, "product_id", "left")
        .fillna(0, "units_sold")
        .withColumn(
            "days_of_cover", F.try_divide(F.col("stock").cast("double") * days, units)
        )
    )


def with_catalog_price(orders: DataFrame, product_history: DataFrame) -> DataFrame:
    """Join each order line to the catalog price as of its order date, with the snapshot date."""
    listings = product_history.groupBy("product_id", SNAPSHOT_DATE)
    prices = listings.agg(F.max("price").alias("catalog_price"))
    lines = with_day(orders, "order_date").select(
        "cart_id", "product_id", "order_date", "price"
    )
    priced_lines = as_of_join(lines, prices, "product_id", "order_date")
    return priced_lines.withColumnRenamed(SNAPSHOT_DATE, "catalog_date")
