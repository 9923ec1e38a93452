"""Sales models: staging views and a denormalized wide table built from the star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.plans.sales.extract import FIRST_EXTRACT_PREDICATE
from starmart.storage.lake import BATCH
from starmart.storage.warehouse import Schema

# Staging columns selected from each source table, in output order.
STAGED_COLUMNS = {
    "channels": ("channel_id", "channel_desc", "channel_class"),
    "products": (
        "prod_id",
        "prod_name",
        "prod_desc",
        "prod_subcategory",
        "prod_category",
        "prod_category_desc",
        "prod_status",
        "prod_list_price",
        "prod_min_price",
    ),
    "customers": (
        "cust_id",
        "cust_first_name",
        "cust_last_name",
        "cust_gender",
        "cust_year_of_birth",
        "cust_marital_status",
        "cust_city",
        "cust_state_province",
        "country_id",
        "cust_income_level",
        "cust_credit_limit",
    ),
    "times": (
        "time_id",
        "day_name",
        "day_number_in_week",
        "day_number_in_month",
        "calendar_week_number",
        "calendar_month_number",
        "calendar_month_desc",
        "calendar_month_name",
        "calendar_quarter_desc",
        "calendar_quarter_number",
        "calendar_year",
    ),
    "sales": (
        "prod_id",
        "cust_id",
        "time_id",
        "channel_id",
        "quantity_sold",
        "amount_sold",
    ),
}

# Join key between the sales fact table and each dimension.
DIMENSION_KEYS = {
    "products": "prod_id",
    "customers": "cust_id",
    "times": "time_id",
    "channels": "channel_id",
}

# Dimension attributes included in the wide table.
WIDE_COLUMNS = {
    "products": ("prod_name", "prod_category"),
    "customers": ("cust_state_province", "country_id"),
    "channels": ("channel_desc", "channel_class"),
    "times": ("calendar_year", "calendar_month_number"),
}


def select_staging_columns(table: str, df: DataFrame) -> DataFrame:
    """Select the staging columns of a source table, raising an error if any is missing."""
    return df.select(*STAGED_COLUMNS[table])


def create_staging_views(staging: Schema, models: Schema) -> dict[str, DataFrame]:
    """Create a ``stg_<table>`` view over each staging table and return the views by name."""

    def create_view(table: str) -> DataFrame:
        predicate = (
            FIRST_EXTRACT_PREDICATE if BATCH in staging.table(table).columns else "true"
        )
        relation = staging.relation(table)
        return models.create_view(
            f"stg_{table}", STAGED_COLUMNS[table], relation, predicate
        )

    return {f"stg_{table}": create_view(table) for table in STAGED_COLUMNS}


def with_attribute(
    sales: DataFrame, dimension: DataFrame, join_key: str, attribute: str
) -> DataFrame:
    """Inner join sales to ``dimension`` on ``join_key``, adding the ``attribute`` column."""
    return lookup_join(sales, dimension.select(join_key, attribute), join_key, "inner")


def build_wide_sales(
    sales: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Enrich every sale with the dimension attributes dashboards use, null for unmatched keys."""
    # The source partition ID spreads duplicate rows across salts in all four salted joins.
    wide_df = select_staging_columns("sales", sales).withColumn(
        "origin", F.spark_partition_id()
    )
    for table, columns in WIDE_COLUMNS.items():
        join_key = DIMENSION_KEYS[table]
        wide_df = lookup_join(
            wide_df,
            dimensions[table].select(join_key, *columns),
            join_key,
            keys_like=sales,
        )
    return wide_df.drop("origin")
