"""Sales job: an incremental extract followed by a warehouse load."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import lower_case_columns
from starmart.plans.loading import load_star
from starmart.plans.sales.extract import FIRST_EXTRACT_PREDICATE, SALES, extract_sales
from starmart.sources.addresses import UnknownSourceError
from starmart.sources.database import Database, DatabaseAsOf
from starmart.storage.evolution import find_missing_columns
from starmart.storage.files import MissingDataError
from starmart.storage.lake import BATCH
from starmart.storage.warehouse import LoadManifest
from starmart.storage.workspace import Workspace


def load_sales(
    run_at: datetime, workspace: Workspace, tables: Collection[str] = SALES.tables
) -> None:
    """Overwrite the dimensions with their latest snapshots and append the pending facts.

    Staging tables link to the lake, with the staged facts covering all batches. Every batch that
    may contain pending facts is scanned, so nothing is lost when several extracts land between
    loads. Only the columns of those batches are passed to the fact table, which lets it detect
    columns that the source added, dropped or widened. If a table has never landed, an error is
    raised before anything is overwritten.
    """
    lake = workspace.lake
    staging = workspace.warehouse.staging
    snapshot_paths = {
        table: lake.latest_folder(table) for table in tables if table != SALES.facts
    }
    batches = lake.batch_names(SALES.facts)
    if SALES.facts in tables and not batches:
        raise MissingDataError(f"nothing has landed for {SALES.facts}")

    def stage_table(table: str, manifest: LoadManifest) -> DataFrame:
        if table in snapshot_paths:
            return staging.link(table, snapshot_paths[table])
        watermark = (
            datetime.fromisoformat(manifest.high_watermark)
            if manifest.high_watermark
            else None
        )
        pending_batches = lake.batch_names(table, ending_after=watermark)
        staged_df = staging.link(table, lake.root / table, batches)
        batch_schema = lake.batch_columns(table, pending_batches or batches)
        pending_df = staged_df.filter(F.col(BATCH).isin(pending_batches)).filter(
            FIRST_EXTRACT_PREDICATE
        )
        return lower_case_columns(
            pending_df.drop(*find_missing_columns(staged_df.schema, batch_schema))
        )

    load_star(workspace.warehouse, SALES, tables, stage_table, run_at)


def run_sales_job(source: Database, run_at: datetime, workspace: Workspace) -> None:
    """Extract and load the rows committed by ``run_at``.

    The first run is a full load and later runs are incremental appends. All state is stored in the
    workspace, so an interrupted run can simply be restarted.
    """
    if not isinstance(source, Database):
        raise UnknownSourceError("a database or its exported tables")
    extract_sales(DatabaseAsOf(source, run_at), run_at, workspace)
    load_sales(run_at, workspace)
