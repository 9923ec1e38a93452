"""Sales extract: dimensions as dated snapshots, and facts as watermark-based incremental batches.

Each batch is named after its starting watermark, and the watermark advances only after the batch is
written. An extract interrupted at any point therefore overwrites its own batch on retry.
"""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import midnight
from starmart.operators.frames import rebalance_for_write, observe_metrics
from starmart.plans.loading import StarSchema
from starmart.plans.steps import parallel_map, run_in_parallel
from starmart.sources.database import Database
from starmart.storage.evolution import (
    SchemaChangeError,
    merge_schemas,
    is_schema_compatible,
    require_compatible_schema,
)
from starmart.storage.lake import BATCH, Lake
from starmart.storage.state import RunLog
from starmart.storage.workspace import Workspace

SALES = StarSchema(
    dimensions=("channels", "products", "customers", "times"),
    facts="sales",
    time_column="time_id",
)
SOURCE_NAME = "sales_database"
# Partition columns for parallel reads of large tables. Facts are not split by time because nearly
# all of a day's facts share one timestamp.
SPLIT_COLUMNS = {"products": "prod_id", "customers": "cust_id", "sales": "prod_id"}

FULL_BATCH = "full"
_DELTA_PREFIX = "after-"
# SQL predicate that excludes the overlapping rows a batch re-extracted by starting from midnight.
FIRST_EXTRACT_PREDICATE = (
    f"CASE WHEN startswith({BATCH}, '{_DELTA_PREFIX}') THEN {SALES.time_column} > "
    f"to_timestamp_ntz(replace(substr({BATCH}, {len(_DELTA_PREFIX) + 1}), 'T', ' '), "
    "'yyyyMMdd HHmmss.SSSSSS') ELSE true END"
)


@dataclass(frozen=True)
class LandedFacts:
    """Result of a fact extract. ``batch`` is None if nothing was written."""

    batch: str | None
    rows: int
    watermark_before: datetime | None
    watermark_after: datetime | None


def _delta_batch_name(watermark: datetime) -> str:
    """Return a path-safe batch name, such as ``after-20240930T120000.000000``."""
    iso_timestamp = watermark.isoformat(timespec="microseconds")
    return _DELTA_PREFIX + iso_timestamp.replace("-", "").replace(":", "")


def read_watermark(workspace: Workspace) -> datetime | None:
    """Return the high watermark of the extracted facts, or None before the first extract."""
    return workspace.watermarks.read(SOURCE_NAME, SALES.facts)


def get_extract_log(workspace: Workspace) -> RunLog:
    """Return the run log, which has one entry per completed fact extract."""
    schema = (
        "run_at timestamp_ntz, extract_mode string, watermark_before timestamp_ntz, "
        "rows_extracted bigint, watermark_after timestamp_ntz"
    )
    return RunLog(workspace.home / "extract_log", schema)


def _max_event_time() -> Column:
    return F.max(SALES.time_column).cast("timestamp_ntz")


def compute_fact_stats(facts_df: DataFrame) -> DataFrame:
    """Compute the ``row_count`` and ``high_watermark`` (maximum event time) of the facts."""
    return facts_df.agg(
        F.count("*").alias("row_count"), _max_event_time().alias("high_watermark")
    )


def land_dimensions(source: Database, snapshot_date: date, lake: Lake) -> None:
    """Write a full snapshot of each dimension for ``snapshot_date``."""

    def land_dimension(table: str) -> None:
        lake.write_snapshot(table, source.table(table), snapshot_date)

    parallel_map(lake.spark, land_dimension, SALES.dimensions)


def land_facts(
    source: Database,
    workspace: Workspace,
    from_midnight: bool = False,
    expect_rows: bool = True,
) -> LandedFacts:
    """Land the raw facts newer than the watermark, or all facts if no watermark is saved.

    An empty delta is landed only if it adds or widens a column. If the source lacks the time column
    or has a type incompatible with the landed schema, an error is raised and nothing is written.

    A delta is read once into a draft, which is published as a batch if it is non-empty. If
    ``expect_rows`` is False, the source is first checked for new rows, which is cheaper when there
    are none.

    ``from_midnight`` truncates the watermark to midnight, for sources that can only filter by date.
    """
    lake = workspace.lake
    watermark = read_watermark(workspace)
    batch_name = _delta_batch_name(watermark) if watermark else FULL_BATCH
    if overlapping_batches := set(
        lake.batch_names(SALES.facts, ending_after=watermark)
    ) - {batch_name}:
        raise RuntimeError(
            f"the watermark was lost or set back: {min(overlapping_batches)} would land again"
        )
    if SALES.time_column not in map(str.lower, source.column_names(SALES.facts)):
        raise SchemaChangeError(
            f"the source's {SALES.facts} have no {SALES.time_column}"
        )
    landed_schema = lake.batch_columns(SALES.facts, lake.batch_names(SALES.facts))
    if watermark is None:
        df = source.table(SALES.facts)
        skip_if_empty = False
    else:
        start_time = midnight(watermark) if from_midnight else watermark
        df = source.rows_after(SALES.facts, SALES.time_column, start_time)
        skip_if_empty = (
            not landed_schema
            or merge_schemas([landed_schema, df.schema]) == landed_schema
        )
        check_empty_first = not (
            expect_rows and is_schema_compatible(landed_schema, df.schema)
        )
        if skip_if_empty and check_empty_first and df.isEmpty():
            return LandedFacts(None, 0, watermark, watermark)
        df = rebalance_for_write(df)
    require_compatible_schema(landed_schema, df.schema)
    df, observation = observe_metrics(
        df, count=F.count("*"), last=_max_event_time().cast("string")
    )
    if skip_if_empty:
        with lake.draft(df) as draft:
            if not observation.get["count"]:
                return LandedFacts(None, 0, watermark, watermark)
            lake.publish_batch(SALES.facts, draft, batch_name)
    else:
        lake.write_batch(SALES.facts, df, batch_name)
    row_count = observation.get["count"]
    max_event_time = observation.get["last"]
    if max_event_time is None:
        return LandedFacts(batch_name, row_count, watermark, watermark)
    new_watermark = datetime.fromisoformat(max_event_time)
    lake.record_last_time(SALES.facts, batch_name, new_watermark)
    return LandedFacts(batch_name, row_count, watermark, new_watermark)


def commit_facts(landed: LandedFacts, run_at: datetime, workspace: Workspace) -> None:
    """Advance the watermark to the end of the landed batch and log the extract."""
    if landed.watermark_after != landed.watermark_before:
        workspace.watermarks.save(SOURCE_NAME, SALES.facts, landed.watermark_after)
    entry = {
        "run_at": run_at,
        "extract_mode": "incremental" if landed.watermark_before else "full",
        "watermark_before": landed.watermark_before,
        "rows_extracted": landed.rows,
        "watermark_after": landed.watermark_after,
    }
    get_extract_log(workspace).record([entry])


def extract_facts(
    source: Database,
    run_at: datetime,
    workspace: Workspace,
    from_midnight: bool = False,
) -> LandedFacts:
    """Land the new facts and advance the watermark only after the write succeeds."""
    is_rerun = any(
        entry["run_at"] == str(run_at) for entry in get_extract_log(workspace).last()
    )
    landed = land_facts(source, workspace, from_midnight, expect_rows=not is_rerun)
    commit_facts(landed, run_at, workspace)
    return landed


def extract_sales(source: Database, run_at: datetime, workspace: Workspace) -> None:
    """Land the four dimensions and the new facts in parallel, keeping all source columns."""
    run_in_parallel(
        workspace.spark,
        lambda: land_dimensions(source, run_at.date(), workspace.lake),
        lambda: extract_facts(source, run_at, workspace),
    )


def read_landed_facts(lake: Lake) -> DataFrame:
    """Read all fact batches, excluding overlapping rows re-extracted by ``from_midnight`` runs."""
    return lake.batches(SALES.facts).filter(FIRST_EXTRACT_PREDICATE).drop(BATCH)
