"""Erase users from all historical snapshots in the shop's lake while preserving revenue."""

from collections.abc import Mapping
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import observe_metrics
from starmart.operators.joins import lookup_join
from starmart.plans.steps import parallel_map
from starmart.storage.lake import SNAPSHOT_DATE, Lake
from starmart.storage.scratch import materialized_for_now
from starmart.storage.state import RunLog
from starmart.storage.versioned import VersionedTable
from starmart.storage.workspace import Workspace

USER_KEY = "user_id"
TABLES = ("users", "orders")
_REQUESTED = "_requested"


class IncompleteErasureError(RuntimeError):
    """Raised when files in the lake still contain a user whose erasure was requested."""


def erase_users(requests: DataFrame, workspace: Workspace) -> None:
    """Erase each ``user_id`` in ``requests`` from every users and orders snapshot.

    User rows are deleted, and their order lines are kept with a null ``user_id``. Null and
    duplicate requests are ignored, and there is no limit on the number of requests.

    A single scan of the ID column finds the affected snapshots, and only those are rewritten. Each
    stays readable throughout, so an interrupted erasure can be completed by rerunning it. A final
    scan verifies the result: files that the lake did not write are never deleted, and
    ``IncompleteErasureError`` is raised if they still contain a requested user.
    """
    lake = workspace.lake
    log = _get_run_log(workspace)
    log.record([])
    with materialized_for_now(
        requests.select(USER_KEY).dropna().distinct()
    ) as requested_ids:
        parallel_map(
            lake.spark,
            lambda table: _erase_table(lake, table, requested_ids, log),
            TABLES,
        )


def read_erasure_log(workspace: Workspace) -> DataFrame:
    """Return total ``rows_erased`` per ``table_name`` and ``snapshot_date``, with no user IDs."""
    grouped_entries = (
        _get_run_log(workspace)
        .read()
        .groupBy("table_name", SNAPSHOT_DATE, "replaced_version")
    )
    latest_attempts = grouped_entries.agg(
        F.max_by("rows_erased", "erased_at").alias("rows")
    )
    return latest_attempts.groupBy("table_name", SNAPSHOT_DATE).agg(
        F.sum("rows").alias("rows_erased")
    )


def _get_run_log(workspace: Workspace) -> RunLog:
    schema = (
        f"erased_at timestamp_ntz, table_name string, {SNAPSHOT_DATE} date, "
        "replaced_version bigint, rows_erased bigint"
    )
    return RunLog(workspace.home / "erasure_log", schema)


def _erase_table(lake: Lake, table: str, requested_ids: DataFrame, log: RunLog) -> None:
    snapshots = lake.started_snapshots(table)
    # Files left by an interrupted write may be unreadable, so assume they contain requested users.
    interrupted_dates = {
        day for day, snapshot in snapshots.items() if snapshot.has_stopped_write()
    }
    affected_snapshots = {
        day: snapshots[day]
        for day in _find_dates_with_users(requested_ids, snapshots) | interrupted_dates
    }

    def rewrite_snapshot(day: date) -> None:
        snapshot = affected_snapshots[day]
        if snapshot.exists():
            _write_erased(snapshot, table, day, requested_ids, log)
            snapshot.supersede_all()

    parallel_map(lake.spark, rewrite_snapshot, sorted(affected_snapshots))
    unreadable_dates = {
        day for day in interrupted_dates if snapshots[day].has_stopped_write()
    }
    if (
        failed_dates := _find_dates_with_users(requested_ids, affected_snapshots)
        | unreadable_dates
    ):
        paths = ", ".join(snapshots[day].root.path for day in sorted(failed_dates))
        raise IncompleteErasureError(
            f"files that no snapshot uses must be removed from {paths}"
        )


def _write_erased(
    snapshot: VersionedTable,
    table: str,
    day: date,
    requested_ids: DataFrame,
    log: RunLog,
) -> None:
    """Rewrite a snapshot with the requested users erased.

    The erased row count is logged just before the commit. A retry logs the same version.
    """
    is_requested = F.col(_REQUESTED).isNotNull()
    flagged_df = lookup_join(
        snapshot.read(), requested_ids.withColumn(_REQUESTED, F.lit(True)), USER_KEY
    )
    flagged_df, observation = observe_metrics(flagged_df, erased=F.count(_REQUESTED))
    if table == "users":
        redacted_df = flagged_df.filter(~is_requested)
    else:
        redacted_df = flagged_df.withColumn(
            USER_KEY, F.when(~is_requested, F.col(USER_KEY))
        )
    log_entry = {
        "table_name": table,
        SNAPSHOT_DATE: day,
        "replaced_version": snapshot.version(),
    }

    def log_erasure(_written_df: DataFrame) -> None:
        now = datetime.now(UTC).replace(tzinfo=None)
        log.record(
            [{**log_entry, "erased_at": now, "rows_erased": observation.get["erased"]}]
        )

    snapshot.write(redacted_df.drop(_REQUESTED), confirm=log_erasure)


def _find_dates_with_users(
    requested_ids: DataFrame, snapshots: Mapping[date, VersionedTable]
) -> set[date]:
    """Return the dates where any complete version, current or superseded, has a requested user."""
    paths = [
        version.path for snapshot in snapshots.values() for version in snapshot.copies()
    ]
    if not paths:
        return set()
    reader = requested_ids.sparkSession.read.schema(f"{USER_KEY} bigint").option(
        "ignoreCorruptFiles", False
    )
    day = F.substring_index("_metadata.file_path", f"/{SNAPSHOT_DATE}=", -1).substr(
        1, 10
    )
    stored_ids = reader.parquet(*paths).select(USER_KEY, day.cast("date").alias("day"))
    return {
        day
        for (day,) in lookup_join(stored_ids, requested_ids, USER_KEY, "semi")
        .select("day")
        .distinct()
        .collect()
    }
