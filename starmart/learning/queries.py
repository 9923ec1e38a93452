"""ML queries over a data folder. The default dates hold out later data for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics.queries import SCORING_DATE
from starmart.learning.categories import impute_categories
from starmart.learning.forecast import forecast_channels
from starmart.learning.lapse import lapse_scores
from starmart.learning.matching import unify_customers
from starmart.learning.offers import backtest_offers
from starmart.learning.segments import segment_customers
from starmart.sources.tables import DataFolder


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = SCORING_DATE
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(DataFolder(spark, data_dir).sales(), as_of)


def customer_lapse_scores(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 7, 1)
) -> DataFrame:
    """Return each recent buyer's probability of no purchase in six months, with actual outcomes."""
    return lapse_scores(DataFolder(spark, data_dir).sales(), as_of)


def channel_revenue_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 12, 1), days: int = 31
) -> DataFrame:
    """Forecast daily revenue per channel one month ahead, alongside the actuals."""
    folder = DataFolder(spark, data_dir)
    return forecast_channels(folder.sales(), folder.sales("channels"), start, days)


def product_recommendations(
    spark: SparkSession, data_dir: str, split: date = date(2024, 10, 1)
) -> DataFrame:
    """Recommend ten new products per shop user and flag those the user later purchased."""
    return backtest_offers(DataFolder(spark, data_dir).shop("orders"), split)


def product_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product's category, imputing missing values from the product text."""
    return impute_categories(DataFolder(spark, data_dir).sales("products"))


def cross_source_customer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge shop users and sales database customers into a dimension with one row per person."""
    folder = DataFolder(spark, data_dir)
    return unify_customers(
        folder.shop_history("users"), folder.sales("customers")
    ).people


def user_person_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-to-person bridge table that joins order lines to the person dimension."""
    folder = DataFolder(spark, data_dir)
    return unify_customers(
        folder.shop_history("users"), folder.sales("customers")
    ).bridge
