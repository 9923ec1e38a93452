"""Refresh the shop's lake, staging tables and star schema from flat extracts, layer by layer."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from starmart.plans.shop.load import read_latest_snapshot, stage_table
from starmart.plans.shop.models import (
    build_dimension,
    build_order_facts,
    select_staging_columns,
)
from starmart.plans.steps import run_and_collect_failures
from starmart.storage.workspace import Workspace


def refresh_shop(
    extracts: Mapping[str, DataFrame], run_date: date, workspace: Workspace
) -> None:
    """Overwrite each extract's ``run_date`` snapshot, then its staging table, then its model.

    Each table is replaced atomically, and a failed write leaves the old data in place. Staging is
    copied rather than linked, so lake writes do not affect it until the staging layer runs.

    All writes in a layer run to completion. Any failures are raised together, and later layers are
    skipped. No cleanup is needed before a retry.
    """
    spark = workspace.spark
    lake = workspace.lake
    warehouse = workspace.warehouse
    staging = warehouse.staging
    models = warehouse.models

    def write_snapshot(table: str) -> None:
        lake.write_snapshot(table, extracts[table], run_date)

    def write_model(table: str) -> None:
        staged_df = select_staging_columns(table, staging.table(table))
        if table == "orders":
            dates = select_staging_columns(
                "dates", read_latest_snapshot(spark, lake, "dates", run_date)
            )
            models.replace("fct_orders", build_order_facts(staged_df, dates))
        else:
            models.replace(f"dim_{table}", build_dimension(table, staged_df))

    write_staging = partial(stage_table, lake, staging, as_of=run_date)
    for layer, write_fn in {
        "lake": write_snapshot,
        "staging": write_staging,
        "model": write_model,
    }.items():
        if failures := run_and_collect_failures(spark, write_fn, extracts):
            message = f"the {layer} layer keeps its old {', '.join(failures)}"
            raise ExceptionGroup(message, list(failures.values()))
