"""Resolve a URL or path to a source. Unrecognized addresses raise an error, with no fallback."""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from starmart.sources.database import Database, FolderDatabase, JdbcDatabase
from starmart.sources.rest import HttpFetcher, LivePages, PageSource, StoredPages
from starmart.storage.files import Location


class UnknownSourceError(ValueError):
    def __init__(self, expected: str):
        super().__init__(f"unknown source: expected {expected}")


def open_pages(
    spark: SparkSession, address: str, store_ids: Sequence[int] = (1,)
) -> PageSource:
    """Open a live API URL with ``{endpoint}`` and ``{skip}``, or a path to stored responses."""
    if "{endpoint}" in address and "{skip}" in address:
        return LivePages(spark, HttpFetcher(address), store_ids)
    if (
        not address.startswith(("http:", "https:", "jdbc:"))
        and Location(spark, address).exists()
    ):
        return StoredPages(spark, address)
    raise UnknownSourceError("a URL with {endpoint} and {skip}, or stored pages")


def open_database(
    spark: SparkSession,
    address: str,
    schema: str | None = None,
    options: Mapping[str, str] | None = None,
    partition_columns: Mapping[str, str] | None = None,
) -> Database:
    """Open a schema at a JDBC URL, or Parquet tables at a path template containing ``{table}``."""
    if address.startswith("jdbc:") and schema:
        return JdbcDatabase(spark, address, schema, options, partition_columns)
    if "{table}" in address:
        return FolderDatabase(spark, address)
    raise UnknownSourceError("a JDBC URL and a schema, or a path with {table}")
