"""Incremental loads that merge each snapshot into a table instead of overwriting or appending.

Each merge writes a new table version, so an interrupted merge leaves the previous version readable.
Merging the same snapshot again is idempotent.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import with_day
from starmart.operators.frames import rebalance_for_write
from starmart.operators.snapshots import merge_scd2, replace_groups, upsert, build_scd2
from starmart.storage.lake import SNAPSHOT_DATE, Lake
from starmart.storage.versioned import VersionedTable

ADDRESS = ("city", "state", "country")
CARTLESS_LINES = "orders_without_cart"


def _read_if_exists(table: VersionedTable) -> DataFrame | None:
    return table.read() if table.exists() else None


def _reject_stale_snapshot(
    existing_df: DataFrame, merged_date: Column, snapshot_date: date
) -> None:
    if not existing_df.filter(merged_date > snapshot_date).isEmpty():
        raise ValueError(
            f"a snapshot later than {snapshot_date} has already been merged"
        )


def merge_products(
    dimension: VersionedTable, products: DataFrame, snapshot_date: date
) -> None:
    """Upsert a product snapshot into the dimension.

    Removed products are soft-deleted (``is_active`` is false) so that historical facts still join.
    """
    existing_df = _read_if_exists(dimension)
    latest_date = F.lit(snapshot_date)
    if existing_df is not None:
        latest_date = F.greatest(
            latest_date, existing_df.select(F.max("last_seen")).scalar()
        )
    merged_df = upsert(existing_df, products, snapshot_date, "product_id")
    dimension.write(
        merged_df.withColumn("is_active", F.col("last_seen") == latest_date)
    )


def rebuild_addresses(addresses: VersionedTable, user_history: DataFrame) -> None:
    """Rebuild the SCD Type 2 address history from all snapshots in ``user_history``."""
    addresses.write(build_scd2(user_history, "user_id", ADDRESS))


def merge_addresses(
    addresses: VersionedTable, users: DataFrame, snapshot_date: date
) -> None:
    """Merge the latest user snapshot into the SCD Type 2 address history."""
    existing_df = _read_if_exists(addresses)
    if existing_df is None:
        rebuild_addresses(
            addresses, users.withColumn(SNAPSHOT_DATE, F.lit(snapshot_date))
        )
    else:
        _reject_stale_snapshot(
            existing_df, F.greatest("valid_from", "valid_to"), snapshot_date
        )
        addresses.write(
            merge_scd2(existing_df, users, snapshot_date, "user_id", ADDRESS)
        )


def merge_carts(
    facts: VersionedTable, orders: DataFrame, snapshot_date: date, quarantine: Lake
) -> None:
    """Replace the order lines of each cart in the latest snapshot, leaving other carts unchanged.

    Unlike a watermark-based append, this captures late-arriving and updated carts. Lines with a
    null ``cart_id`` could never be replaced, so they are quarantined.
    """
    existing_df = _read_if_exists(facts)
    if existing_df is not None:
        _reject_stale_snapshot(existing_df, F.col(SNAPSHOT_DATE), snapshot_date)
    has_cart = F.col("cart_id").isNotNull()
    quarantine.write_snapshot(
        CARTLESS_LINES, rebalance_for_write(orders.filter(~has_cart)), snapshot_date
    )
    incoming_df = with_day(orders.filter(has_cart), "order_date").withColumn(
        SNAPSHOT_DATE, F.lit(snapshot_date)
    )
    facts.write(replace_groups(existing_df, incoming_df, "cart_id"))
