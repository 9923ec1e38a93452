"""Streaming jobs for the shop's API pages, users and order lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starmart.operators.snapshots import get_latest_records
from starmart.plans.shop.extract import QUARANTINE, parse_cart_lines
from starmart.plans.shop.models import DISCOUNT_PARTS, category_sums, with_mean_discount
from starmart.sources.pages import deduplicate_pages, parse_pages, unusable_responses
from starmart.storage.files import Location
from starmart.storage.lake import BATCH, Lake
from starmart.storage.versioned import MergedTable, VersionedTable
from starmart.streaming.job import StreamJob, merge_sums

USER_COLUMNS = (
    "user_id bigint, first_name string, last_name string, age bigint, gender string, "
    "city string, state string, country string, snapshot_date date"
)
ORDER_COLUMNS = (
    "cart_id bigint, user_id bigint, product_id bigint, order_date bigint, quantity bigint, "
    "price double, total double, discounted_total double"
)
_PAGE_OFFSET_COLUMNS = ["store_id", "page_skip"]


def _get_latest_page_rows(rows: DataFrame) -> DataFrame:
    """Return the rows with the highest ``page_id`` per offset, from that page's latest batch."""
    newest_first = Window.partitionBy(*_PAGE_OFFSET_COLUMNS).orderBy(
        F.desc("page_id"), F.desc("batch_id")
    )
    return (
        rows.withColumn("age", F.rank().over(newest_first))
        .filter("age = 1")
        .drop("age")
    )


class CartLines(StreamJob):
    """Extract order lines from cart pages. A refetch replaces a page's lines only if it succeeds.

    Each page also writes one marker row, so that an empty page still replaces the previous lines.
    """

    def __init__(self, root: Location):
        super().__init__(root)
        self._rows = MergedTable(
            root / "lines", _PAGE_OFFSET_COLUMNS, _get_latest_page_rows
        )
        self._lake = Lake(root)

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._add)

    def result(self) -> DataFrame:
        return (
            self._rows.read()
            .filter("is_line")
            .drop(*_PAGE_OFFSET_COLUMNS, "batch_id", "is_line")
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined responses from all endpoints."""
        return self._lake.batches(QUARANTINE).drop(BATCH)

    def _add(self, responses: DataFrame, batch_id: int) -> None:
        pages = parse_pages(responses, ["carts"]).persist()
        try:
            self._lake.write_batch(QUARANTINE, unusable_responses(pages), str(batch_id))
            cart_pages = deduplicate_pages(pages.filter(F.col("endpoint") == "carts"))
            lines = parse_cart_lines(
                cart_pages, *_PAGE_OFFSET_COLUMNS, "page_id"
            ).withColumn("is_line", F.lit(True))
            markers = cart_pages.select(
                *_PAGE_OFFSET_COLUMNS, "page_id", F.lit(False).alias("is_line")
            )
            rows = lines.unionByName(markers, allowMissingColumns=True)
            self._rows.add(rows.withColumn("batch_id", F.lit(batch_id)), batch_id)
        finally:
            pages.unpersist()


class UserDimension(StreamJob):
    """Upsert the latest snapshot of each user, ignoring older snapshots that arrive late."""

    def __init__(self, root: Location):
        super().__init__(root)
        self._users = MergedTable(
            root / "dim_users",
            ["user_id"],
            lambda rows: get_latest_records(rows, "user_id"),
        )

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._users.add)

    def result(self) -> DataFrame:
        return self._users.read()


class CategoryMart(StreamJob):
    """Aggregate revenue by category, storing a running sum and count for the mean discount."""

    def __init__(self, root: Location, products: DataFrame):
        super().__init__(root)
        self._products = products
        self._mart = VersionedTable(root / "mart_revenue_by_category")

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._add)

    def result(self) -> DataFrame:
        return self._mart.read().drop(*DISCOUNT_PARTS)

    def _add(self, lines: DataFrame, batch_id: int) -> None:
        sums = merge_sums(
            [category_sums(lines, self._products)], "category", self._mart
        )
        self._mart.write(with_mean_discount(sums), batch_id)
