"""Read a data directory containing Parquet exports of both sources.

``api_pages`` holds the shop's raw responses, ``lake_<table>`` its snapshot history, and
``db_<table>`` the tables of the sales database.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.frames import lower_case_columns
from starmart.operators.snapshots import get_latest_snapshot
from starmart.sources.database import FolderDatabase
from starmart.sources.rest import StoredPages
from starmart.storage.files import Location
from starmart.storage.lake import SNAPSHOT_DATE, StackedSnapshots


class DataFolder:
    """Reads the tables at ``path`` and lowercases their column names."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def path_of(self, name: str) -> str:
        return posixpath.join(self.path, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return lower_case_columns(self.spark.read.parquet(self.path_of(name)))

    def landed_tables(self) -> list[str]:
        """List the names of the flat ``db_`` and ``lake_`` source tables."""
        entries = Location(self.spark, self.path).names()
        names = [
            name.removesuffix(".parquet")
            for name in entries
            if name.endswith(".parquet")
        ]
        return [name for name in names if name.startswith(("db_", "lake_"))]

    def sales(self, table: str = "sales") -> DataFrame:
        """Read a sales database table, defaulting to the fact table."""
        return self.table(f"db_{table}")

    def sales_database(self) -> FolderDatabase:
        return FolderDatabase(self.spark, self.path_of("db_{table}"))

    def shop_api(self) -> StoredPages:
        return StoredPages(self.spark, self.path_of("api_pages"))

    def shop_history(self, table: str) -> DataFrame:
        """Read all snapshots of a shop table."""
        return self.table(f"lake_{table}")

    def shop(self, table: str) -> DataFrame:
        """Read the latest snapshot of a shop table."""
        return get_latest_snapshot(self.shop_history(table)).drop(SNAPSHOT_DATE)

    def shop_snapshots(self, *tables: str) -> StackedSnapshots:
        return StackedSnapshots({table: self.shop_history(table) for table in tables})
