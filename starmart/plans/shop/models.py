"""The shop's models: staging views, a star schema of order lines, and two marts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import day_sql
from starmart.functions.money import discount_pct
from starmart.operators.checks import NotNull, Relationship, Unique, run_checks
from starmart.operators.frames import create_literal_df
from starmart.operators.joins import lookup_join
from starmart.plans.loading import replace_all
from starmart.plans.shop.load import DATE_COLUMNS
from starmart.plans.steps import run_in_parallel
from starmart.storage.warehouse import Schema

LINE_MEASURES = ("quantity", "price", "total", "discounted_total")
DISCOUNT_PARTS = ("discount_sum", "discount_count")

# Columns selected from each staging table, in output order.
STAGED_COLUMNS = {
    "products": (
        "product_id",
        "product_name",
        "category",
        "price",
        "brand",
        "rating",
        "stock",
    ),
    "users": (
        "user_id",
        "first_name",
        "last_name",
        "age",
        "gender",
        "city",
        "state",
        "country",
    ),
    "dates": ("date_id", "date", "day", "month", "year", "quarter"),
    "orders": ("cart_id", "user_id", "product_id", "order_date", *LINE_MEASURES),
}

# Columns of each dimension, in output order.
DIMENSION_COLUMNS = {
    "products": (
        "product_id",
        "product_name",
        "category",
        "brand",
        "price",
        "rating",
        "stock",
    ),
    "users": STAGED_COLUMNS["users"],
    "dates": STAGED_COLUMNS["dates"],
}

# Staging views mapped to their source tables, and all models in build order.
VIEWS = {f"stg_{table}": table for table in STAGED_COLUMNS}
MARTS = ("mart_revenue_by_category", "mart_orders_daily")
MODELS = (
    *VIEWS,
    *(f"dim_{table}" for table in DIMENSION_COLUMNS),
    "fct_orders",
    *MARTS,
)

# The two example models verify the checks: the null id in example_first must be reported.
PRIMARY_KEYS = {
    "dim_products": "product_id",
    "dim_users": "user_id",
    "dim_dates": "date_id",
    "example_first": "id",
    "example_second": "id",
}
CHECKS = (
    *(
        check_cls(model, key)
        for model, key in PRIMARY_KEYS.items()
        for check_cls in (NotNull, Unique)
    ),
    NotNull("fct_orders", "cart_id"),
    Relationship("fct_orders", "product_id", "dim_products", "product_id"),
    Relationship("fct_orders", "user_id", "dim_users", "user_id"),
)


def staging_select_exprs(table: str, df: DataFrame) -> list[str]:
    """Return a staging view's select expressions. Dates may be staged as dates or epoch millis."""
    return [
        (
            f"{day_sql(df, name)} AS `{name}`"
            if name == DATE_COLUMNS.get(table)
            else f"`{name}`"
        )
        for name in STAGED_COLUMNS[table]
    ]


def select_staging_columns(table: str, df: DataFrame) -> DataFrame:
    """Apply the staging view projection for ``table`` to ``df``."""
    return df.selectExpr(*staging_select_exprs(table, df))


def build_dimension(table: str, df: DataFrame) -> DataFrame:
    """Select the dimension columns, keeping all rows so checks can find duplicate and null keys."""
    return df.select(*DIMENSION_COLUMNS[table])


def build_order_facts(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Build order line facts with a ``date_id``, which is null for dates outside the calendar."""
    date_keys = dates.select(F.col("date").alias("order_date"), "date_id")
    joined_df = lookup_join(orders, date_keys, "order_date")
    return joined_df.select(
        "cart_id", "user_id", "product_id", "date_id", *LINE_MEASURES
    )


def with_category(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``category`` by inner-joining to products. Duplicate product rows fan out the lines."""
    return lookup_join(
        order_lines, products.select("product_id", "category"), "product_id", "inner"
    )


def with_calendar(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Add ``date``, ``year`` and ``month``, which are null for facts without a date key."""
    return lookup_join(
        facts, dates.select("date_id", "date", "year", "month"), "date_id"
    )


def category_sums(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the category mart's additive measures, which can be summed across batches.

    Both sides are pre-aggregated by product, so neither best sellers nor heavily duplicated
    products skew the join.
    """
    discount = discount_pct("discounted_total", "total")
    product_totals = order_lines.groupBy("product_id").agg(
        F.count("*").alias("total_orders"),
        F.sum("total").alias("total_revenue"),
        F.sum(discount).alias("discount_sum"),
        F.count(discount).alias("discount_count"),
    )
    listing_counts = products.groupBy("product_id", "category").agg(
        F.count("*").alias("listings")
    )
    weighted_sums = [
        F.sum(F.col(name) * F.col("listings")).alias(name)
        for name in product_totals.columns[1:]
    ]
    return (
        product_totals.join(listing_counts, "product_id")
        .groupBy("category")
        .agg(*weighted_sums)
    )


def with_mean_discount(category_totals: DataFrame) -> DataFrame:
    """Add ``avg_discount_pct`` to the output of ``category_sums``."""
    return category_totals.withColumn("avg_discount_pct", F.try_divide(*DISCOUNT_PARTS))


def revenue_by_category(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate line count, pre-discount revenue and unweighted mean discount by category.

    ``total_orders`` counts lines, not carts. Lines with unknown products are dropped, and lines
    with a zero total are excluded from the mean discount.
    """
    return with_mean_discount(category_sums(order_lines, products)).drop(
        *DISCOUNT_PARTS
    )


def orders_daily(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Count lines with a non-null ``cart_id`` and sum all revenue for each day with orders.

    Lines without a date are grouped into a single row.
    """

    def alias_measures(order_count: Column, revenue: Column) -> list[Column]:
        return [order_count.alias("total_orders"), revenue.alias("total_revenue")]

    totals_by_date_id = facts.groupBy("date_id").agg(
        *alias_measures(F.count("cart_id"), F.sum("total"))
    )
    grouped_by_date = totals_by_date_id.join(dates, "date_id", "left").groupBy(
        "date", "year", "month"
    )
    return grouped_by_date.agg(
        *alias_measures(F.sum("total_orders"), F.sum("total_revenue"))
    )


def example_rows(spark: SparkSession) -> DataFrame:
    return create_literal_df(spark, [(1,), (None,)], "id int")


def build_star_tables(views: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the three dimensions and ``fct_orders`` from the staging views."""
    dimensions = {
        f"dim_{table}": build_dimension(table, views[table])
        for table in DIMENSION_COLUMNS
    }
    return {
        **dimensions,
        "fct_orders": build_order_facts(views["orders"], views["dates"]),
    }


def build_mart_tables(star_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build both marts from the star schema tables."""
    return {
        "mart_revenue_by_category": revenue_by_category(
            star_tables["fct_orders"], star_tables["dim_products"]
        ),
        "mart_orders_daily": orders_daily(
            star_tables["fct_orders"], star_tables["dim_dates"]
        ),
    }


def build_examples(models: Schema) -> None:
    """Create the ``example_first`` table (ids 1 and null) and ``example_second`` view (id 1)."""
    models.replace("example_first", example_rows(models.spark))
    _create_example_view(models)


def _create_example_view(models: Schema) -> None:
    models.create_view(
        "example_second", ["id"], models.relation("example_first"), "id = 1"
    )


def create_staging_view(staging: Schema, models: Schema, table: str) -> DataFrame:
    """Create a view over the staging table columns that the models use."""
    select_exprs = staging_select_exprs(table, staging.table(table))
    return models.create_view(f"stg_{table}", select_exprs, staging.relation(table))


def build_models(staging: Schema, models: Schema) -> None:
    """Fully refresh every model in the ``models`` namespace from the staging tables.

    Builds the staging views, then the star schema, then the marts from the materialized star schema.
    """

    def build_star_and_marts() -> None:
        views = {
            table: create_staging_view(staging, models, table)
            for table in STAGED_COLUMNS
        }
        replace_all(
            models, build_mart_tables(replace_all(models, build_star_tables(views)))
        )

    run_in_parallel(models.spark, build_star_and_marts, lambda: build_examples(models))


def check_models(models: Schema) -> DataFrame:
    """Run the declared data quality checks on the built models and return their results."""
    # A session-scoped catalog does not retain views created by an earlier session's build.
    if "example_second" not in models.view_names():
        _create_example_view(models)
    models_to_check = {check.model for check in CHECKS}
    return run_checks(CHECKS, {model: models.table(model) for model in models_to_check})
