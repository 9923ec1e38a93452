"""The shop's daily job and its fan-out to multiple warehouses."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.frames import lower_case_columns
from starmart.plans.loading import publish
from starmart.plans.shop.extract import extract_shop, parse_orders
from starmart.plans.shop.load import (
    SHOP,
    read_latest_snapshot,
    load_shop,
    stage_shop,
    convert_date_column,
)
from starmart.plans.shop.models import (
    STAGED_COLUMNS,
    VIEWS,
    build_models,
    create_staging_view,
    build_mart_tables,
    select_staging_columns,
    build_star_tables,
)
from starmart.plans.steps import RetryPolicy, parallel_map
from starmart.sources.addresses import UnknownSourceError
from starmart.sources.pages import parse_pages
from starmart.sources.rest import PageSource
from starmart.storage.jdbc import JdbcSchema
from starmart.storage.lake import Snapshots
from starmart.storage.warehouse import Warehouse
from starmart.storage.workspace import Workspace

# Partition column for parallel JDBC reads of each large model.
SPLIT_COLUMNS = {
    "stg_products": "product_id",
    "dim_products": "product_id",
    "stg_users": "user_id",
    "dim_users": "user_id",
    "stg_orders": "cart_id",
    "fct_orders": "cart_id",
}


def run_shop_job(source: PageSource, run_date: date, workspace: Workspace) -> None:
    """Extract the API pages, load staging and the core star schema, and rebuild the models.

    The job is idempotent: every step either overwrites its output or appends only new rows.
    """
    if not isinstance(source, PageSource):
        raise UnknownSourceError("the live API or stored pages")
    warehouse = workspace.warehouse
    responses = source.responses()
    extract_shop(responses, run_date, workspace.lake)
    load_shop(workspace.lake, run_date, warehouse)
    if "orders" not in warehouse.staging.table_names():
        # No orders yet: stage an empty table so the fact table and marts are built empty.
        warehouse.staging.replace(
            "orders", parse_orders(parse_pages(responses.filter(F.lit(False))))
        )
    build_models(warehouse.staging, warehouse.models)


class Target(Protocol):
    """A destination warehouse for the shop's staging tables and models."""

    @property
    def name(self) -> str: ...

    def load(self, lake: Snapshots) -> None: ...

    def build(self, lake: Snapshots) -> None: ...

    def model(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class FolderTarget:
    """A Parquet-backed warehouse that stages dates as either date values or epoch milliseconds."""

    warehouse: Warehouse
    dates_as_millis: bool = False

    @property
    def name(self) -> str:
        return self.warehouse.name

    def load(self, lake: Snapshots) -> None:
        stage_shop(lake, self.warehouse.staging, self.dates_as_millis)

    def build(self, lake: Snapshots) -> None:
        build_models(self.warehouse.staging, self.warehouse.models)

    def model(self, name: str) -> DataFrame:
        staging = self.warehouse.staging
        models = self.warehouse.models
        # A session-scoped catalog loses views built in earlier sessions, so recreate if missing.
        if name in VIEWS and name not in models.view_names():
            return create_staging_view(staging, models, VIEWS[name])
        return models.table(name)


@dataclass(frozen=True)
class DatabaseTarget:
    """A warehouse accessed over JDBC. ``connect`` opens one of its schemas by name.

    Spark computes the tables from the lake, so staged rows are never read back over JDBC. Dates
    are staged as date values, so the views need no dialect-specific SQL.
    """

    name: str
    connect: Callable[[str], JdbcSchema]

    def load(self, lake: Snapshots) -> None:
        staging = self.connect("STAGING")
        models = self.connect("MODELS")
        tables = {
            t: convert_date_column(t, read_latest_snapshot(staging.spark, lake, t))
            for t in SHOP.tables
        }
        # Drop the views first, since databases cannot replace a table with dependent views.
        for view in VIEWS:
            models.drop_view(view.upper())
        publish(staging, tables)

    def build(self, lake: Snapshots) -> None:
        staging = self.connect("STAGING")
        models = self.connect("MODELS")
        for view, table in VIEWS.items():
            columns = [column.upper() for column in STAGED_COLUMNS[table]]
            models.create_view(view.upper(), columns, staging.qualified(table.upper()))
        star_tables = build_star_tables(
            {
                t: select_staging_columns(
                    t, read_latest_snapshot(models.spark, lake, t)
                )
                for t in SHOP.tables
            }
        )
        publish(models, {**star_tables, **build_mart_tables(star_tables)})

    def model(self, name: str) -> DataFrame:
        partition_column = (
            SPLIT_COLUMNS[name].upper() if name in SPLIT_COLUMNS else None
        )
        return lower_case_columns(
            self.connect("MODELS").table(name.upper(), partition_column)
        )


def build_warehouses(
    spark: SparkSession,
    lake: Snapshots,
    targets: Iterable[Target],
    retry: RetryPolicy = RetryPolicy(),
) -> None:
    """Load each target from the lake and build its models, running all targets in parallel.

    Only the failed step is retried. A target that fails permanently does not block the others,
    and its error is raised after they finish.
    """

    def load_and_build(target: Target) -> None:
        retry.run(f"loading {target.name}", lambda: target.load(lake))
        retry.run(f"building {target.name}", lambda: target.build(lake))

    parallel_map(spark, load_and_build, targets)
