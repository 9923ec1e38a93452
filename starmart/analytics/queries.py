"""Entry points that run the analytics marts and reports against a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import affinity, customers, estimates, orders, revenue
from starmart.operators.snapshots import latest_date, get_latest_snapshot
from starmart.sources.tables import DataFolder
from starmart.storage.workspace import Workspace

SCORING_DATE = date(2025, 1, 1)


def sales_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by month, quarter and year, per channel class and across all channels."""
    folder = DataFolder(spark, data_dir)
    return revenue.calendar_rollup(
        folder.sales(), folder.sales("times"), folder.sales("channels")
    )


def revenue_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly revenue with the same month of the prior year."""
    folder = DataFolder(spark, data_dir)
    return revenue.year_over_year(folder.sales(), folder.sales("products"))


def product_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's daily revenue with year-to-date and trailing 28-day totals."""
    return revenue.running_revenue(DataFolder(spark, data_dir).sales())


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each category and year."""
    folder = DataFolder(spark, data_dir)
    return revenue.top_products_by_category(folder.sales(), folder.sales("products"))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative share of revenue."""
    return revenue.abc_classes(DataFolder(spark, data_dir).sales())


def sales_below_min_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales below the minimum price and the revenue shortfall, by product and channel."""
    folder = DataFolder(spark, data_dir)
    return revenue.below_minimum_price(folder.sales(), folder.sales("products"))


def returns_matched_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the date the customer last purchased the product, if any."""
    return revenue.match_returns_to_purchases(DataFolder(spark, data_dir).sales())


def category_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    folder = DataFolder(spark, data_dir)
    return revenue.price_elasticity(folder.sales(), folder.sales("products"))


def revenue_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers, buyers and revenue by country, gender, birth decade and income band."""
    folder = DataFolder(spark, data_dir)
    return customers.demographics(folder.sales(), folder.sales("customers"))


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = SCORING_DATE
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(DataFolder(spark, data_dir).sales(), as_of)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue for monthly cohorts of first-time buyers."""
    return customers.cohort_retention(DataFolder(spark, data_dir).sales())


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts connected by shared emails or phone numbers."""
    return customers.identity_clusters(DataFolder(spark, data_dir).sales("customers"))


def sales_dev_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 10% customer sample with its sales and return per-customer totals."""
    folder = DataFolder(spark, data_dir)
    schema = Workspace.scratch(spark, "sample").warehouse.main
    sample = customers.write_sample(folder.sales("customers"), folder.sales(), schema)
    totals = customers.with_sales_totals(*sample)
    return totals.select("cust_id", "country_id", "sale_rows", "total_sold")


def cart_value_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cart count, revenue and average cart value by user country and state."""
    folder = DataFolder(spark, data_dir)
    return orders.regional_cart_value(folder.shop("orders"), folder.shop("users"))


def product_stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's days of stock cover at its recent sales rate."""
    folder = DataFolder(spark, data_dir)
    catalog = folder.shop_history("products")
    return orders.stock_cover(
        get_latest_snapshot(catalog), folder.shop("orders"), latest_date(catalog)
    )


def orders_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to the catalog price as of its order date."""
    folder = DataFolder(spark, data_dir)
    return orders.with_catalog_price(
        folder.shop("orders"), folder.shop_history("products")
    )


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for pairs of products bought together."""
    return affinity.pair_affinity(DataFolder(spark, data_dir).shop("orders"))


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products linked by strong co-purchase affinity, directly or transitively."""
    return affinity.affinity_groups(DataFolder(spark, data_dir).shop("orders"))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by their centrality in the co-purchase graph."""
    return affinity.copurchase_rank(DataFolder(spark, data_dir).shop("orders"))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets in carts as candidates for product bundles."""
    return affinity.frequent_sets(DataFolder(spark, data_dir).shop("orders"))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly buyer sketches per channel and merge them to estimate longer periods."""
    sketches = estimates.buyer_sketches(DataFolder(spark, data_dir).sales())
    schema = Workspace.scratch(spark, "sales").warehouse.models
    return estimates.distinct_buyers(schema.replace("buyer_sketches", sketches))


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale amounts per category and year."""
    folder = DataFolder(spark, data_dir)
    return estimates.amount_percentiles(folder.sales(), folder.sales("products"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products that each account for more than 1% of sales rows."""
    return estimates.find_hot_keys(
        DataFolder(spark, data_dir).sales(), ["cust_id", "prod_id"]
    )
