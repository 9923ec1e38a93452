"""Shop extract: flatten raw API pages into tables and land them as dated lake snapshots."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import day_number_to_date
from starmart.operators.frames import rebalance_for_write
from starmart.plans.steps import parallel_map
from starmart.sources.calendar import FIRST_DAY, generate_calendar
from starmart.sources.pages import deduplicate_pages, parse_pages, unusable_responses
from starmart.storage.lake import Lake
from starmart.storage.scratch import materialize

QUARANTINE = "quarantine"


def parse_products(pages: DataFrame) -> DataFrame:
    """Return one row per product record. Missing fields, most often ``brand``, are null."""
    return pages.select(F.inline("products")).withColumnsRenamed(
        {"id": "product_id", "title": "product_name"}
    )


def parse_users(pages: DataFrame) -> DataFrame:
    """Return one row per user record, with the address struct flattened into columns."""
    users = pages.select(F.inline("users")).select("*", "address.*").drop("address")
    return users.withColumnsRenamed(
        {"id": "user_id", "firstName": "first_name", "lastName": "last_name"}
    )


def parse_cart_lines(pages: DataFrame, *page_columns: str) -> DataFrame:
    """Explode carts into line items, dropping empty carts. Totals are copied, not recomputed."""
    carts = pages.select(
        *page_columns, F.inline("carts").alias("cart_id", "user_id", "entries")
    )
    cart_lines = carts.select(*page_columns, "cart_id", "user_id", F.inline("entries"))
    return cart_lines.withColumnsRenamed(
        {"id": "product_id", "discountedTotal": "discounted_total"}
    )


def parse_orders(pages: DataFrame) -> DataFrame:
    """Return cart lines with an ``order_date``. Carts have none, so cart n gets calendar day n."""
    cart_lines = parse_cart_lines(pages)
    keys = ["cart_id", "user_id", "product_id"]
    order_date = day_number_to_date(FIRST_DAY, F.col("cart_id")).alias("order_date")
    return cart_lines.select(*keys, order_date, *cart_lines.drop(*keys).columns)


def get_extract_date(responses: DataFrame) -> date:
    """Return the date on which the latest response was fetched."""
    extract_date = responses.agg(F.to_date(F.max("fetched_at"))).first()[0]
    if extract_date is None:
        raise ValueError("there are no responses to date the extract by")
    return extract_date


def extract_shop(responses: DataFrame, run_date: date, lake: Lake) -> None:
    """Land products, users, dates, orders and unusable responses as snapshots for ``run_date``.

    Each response body is parsed once for all five tables. A rerun overwrites that date's snapshots.
    The orders snapshot is skipped if there are no order lines, so that an outage does not empty
    the warehouse.
    """
    has_lines = F.exists("carts", lambda cart: F.array_size(cart["products"]) > 0)
    pages = materialize(parse_pages(responses).withColumn("has_lines", has_lines))

    def get_deduplicated_pages(endpoint: str) -> DataFrame:
        return deduplicate_pages(pages.filter(F.col("endpoint") == endpoint))

    tables = {
        "products": parse_products(get_deduplicated_pages("products")),
        "users": parse_users(get_deduplicated_pages("users")),
        "dates": generate_calendar(lake.spark),
        "orders": parse_orders(get_deduplicated_pages("carts")),
        QUARANTINE: rebalance_for_write(unusable_responses(pages)),
    }

    def land_table(table: str) -> None:
        if (
            table != "orders"
            or not get_deduplicated_pages("carts").filter("has_lines").isEmpty()
        ):
            lake.write_snapshot(table, tables[table], run_date)

    parallel_map(lake.spark, land_table, tables)
