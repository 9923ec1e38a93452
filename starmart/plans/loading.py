"""Load logic shared by both sources: landed tables to staging, then to the core star schema."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.frames import (
    prepend_literal_columns,
    observe_metrics,
    union_all,
)
from starmart.operators.profile import row_counts
from starmart.plans.steps import parallel_map
from starmart.storage.files import MissingDataError
from starmart.storage.state import RunLog
from starmart.storage.warehouse import FactTable, LoadManifest, Warehouse


class TableStore(Protocol):
    """A catalog or JDBC database schema that supports full table overwrites."""

    spark: SparkSession

    def replace(self, table: str, df: DataFrame) -> DataFrame: ...


def replace_all(
    store: TableStore, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite multiple tables in parallel and return the stored tables by name."""
    return parallel_map(
        store.spark, lambda name: store.replace(name, tables[name]), tables
    )


def publish(store: TableStore, tables: Mapping[str, DataFrame]) -> None:
    """Overwrite tables using uppercase identifiers, which external warehouses accept unquoted."""

    def upper_case_columns(df: DataFrame) -> DataFrame:
        return df.toDF(*(column.upper() for column in df.columns))

    replace_all(
        store, {name.upper(): upper_case_columns(df) for name, df in tables.items()}
    )


@dataclass(frozen=True)
class StarSchema:
    """A source's dimension and fact tables, and the watermark column used to detect new facts."""

    dimensions: tuple[str, ...]
    facts: str
    time_column: str

    @property
    def tables(self) -> tuple[str, ...]:
        return (*self.dimensions, self.facts)

    def fact_table(self, warehouse: Warehouse) -> FactTable:
        return FactTable(warehouse.main, f"fct_{self.facts}", self.time_column)


def get_load_log(warehouse: Warehouse) -> RunLog:
    """Return the log of rows written and resulting row counts per load and core table."""
    schema = (
        "run_at timestamp_ntz, table_name string, rows_written bigint, row_count bigint"
    )
    return RunLog(warehouse.root / "load_log", schema)


def load_star(
    warehouse: Warehouse,
    star_schema: StarSchema,
    tables: Collection[str],
    stage_table: Callable[[str, LoadManifest], DataFrame],
    run_at: datetime,
) -> None:
    """Overwrite the staging ``tables``, then overwrite the core dimensions and append new facts.

    ``stage_table`` takes a table name and the fact table's load manifest, replaces that staging
    table and returns the rows to load from it. A corrupt fact table aborts the load before anything
    is written. Tables are then loaded independently and in parallel. The load is idempotent.
    """
    staging, main = warehouse.staging, warehouse.main
    fact_table = star_schema.fact_table(warehouse)
    manifest = fact_table.state() if star_schema.facts in tables else LoadManifest()

    def load_table(table: str) -> None:
        staged_df = stage_table(table, manifest)
        if table == star_schema.facts:
            load_result = fact_table.load(staged_df, manifest, run_at)
            target_name = fact_table.name
            rows_written = load_result.rows_added
            row_count = load_result.row_count
        else:
            target_name, (observed_df, observation) = f"dim_{table}", observe_metrics(
                staged_df, rows=F.count("*")
            )
            main.replace(target_name, observed_df)
            rows_written = row_count = observation.get["rows"]
        entry = {
            "table_name": target_name,
            "rows_written": rows_written,
            "row_count": row_count,
        }
        get_load_log(warehouse).record([{"run_at": run_at, **entry}])

    parallel_map(staging.spark, load_table, tables)


def audit_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return the ``row_count`` of every table in the ``staging`` and ``main`` schemas."""
    schemas = {"staging": warehouse.staging, "main": warehouse.main}
    count_dfs = [
        prepend_literal_columns(
            row_counts({table: schema.table(table)}), schema_name=name
        )
        for name, schema in schemas.items()
        for table in schema.table_names()
    ]
    if not count_dfs:
        raise MissingDataError(f"nothing has been loaded into {warehouse.name}")
    return union_all(count_dfs)
