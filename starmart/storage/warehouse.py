"""The warehouse: catalog schemas whose tables are backed by Parquet directories.

The files are the source of truth. The catalog is synced with them when a table is first accessed,
so it can safely be stale or empty, as the default catalog is in each new session.
"""

import json
import re
from collections.abc import Container, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.frames import (
    rebalance_for_write,
    create_literal_df,
    observe_metrics,
)
from starmart.storage.evolution import (
    DROPPED,
    WIDENED,
    ColumnChange,
    find_missing_columns,
    merge_schemas,
    diff_schemas,
)
from starmart.storage.files import Location, MissingDataError
from starmart.storage.lake import BATCH
from starmart.storage.state import JsonState
from starmart.storage.versioned import ParquetDataset, VersionedTable

LOAD_ID = "load_id"
MANIFEST_FILE = "_receipt.json"
_LINK_PREFIX = "_link-"


def validate_identifier(name: str) -> str:
    """Return ``name``, or raise ``ValueError`` if it is not a valid unquoted SQL identifier."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain SQL name")
    return name


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_path_literal(location: Location) -> str:
    """Quote the absolute path; the catalog would resolve a relative one under its own directory."""
    return _sql_string_literal(location.absolute().path)


def _iter_committed_loads(
    folder: Location, exclude: Container[int] = ()
) -> Iterator[int]:
    """Yield a fact table's committed load IDs, newest first, checking each for a manifest lazily."""
    for load_id in sorted(map(int, folder.names(f"{LOAD_ID}=")), reverse=True):
        if (
            load_id not in exclude
            and (folder / f"{LOAD_ID}={load_id}" / MANIFEST_FILE).exists()
        ):
            yield load_id


@dataclass(frozen=True)
class LoadManifest:
    """Metadata for one fact table load: what it added and the resulting table state.

    ``columns`` is the full table schema as DDL. ``absent`` lists the columns that the source no
    longer provides, and ``changes`` records how this load changed either.
    """

    rows_added: int = 0
    row_count: int = 0
    high_watermark: str | None = None
    run_at: str | None = None
    columns: str | None = None
    absent: Sequence[str] = ()
    changes: Sequence[ColumnChange] = ()


def _read_manifest(folder: Location, load_id: int) -> LoadManifest:
    return LoadManifest(
        **json.loads((folder / f"{LOAD_ID}={load_id}" / MANIFEST_FILE).read_text())
    )


def _read_fact_schema(folder: Location) -> StructType:
    """Read a fact table's schema from its latest manifest, falling back to its Parquet files."""
    latest_load_id = next(_iter_committed_loads(folder), None)
    if latest_load_id is not None and (
        ddl := _read_manifest(folder, latest_load_id).columns
    ):
        return StructType.fromDDL(ddl)
    paths = (
        (folder / f"{LOAD_ID}={load_id}").path
        for load_id in sorted(_iter_committed_loads(folder))
    )
    return merge_schemas(folder.spark.read.parquet(path).schema for path in paths)


class Schema:
    """A catalog namespace of tables and views, created if it does not exist."""

    def __init__(self, name: str, location: Location):
        self.name = validate_identifier(name)
        self.location = location
        self.spark = location.spark
        self._registered: dict[str, Mapping[str | None, ParquetDataset]] = {}
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_sql_path_literal(location)}"
        )

    def qualified(self, table: str) -> str:
        return f"{self.name}.{validate_identifier(table)}"

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite ``table`` with ``df`` and read it back. Old rows stay readable until commit."""
        self._own(table).write(df)
        self._registered.pop(table, None)
        return self.table(table)

    def link(
        self, table: str, source: Location, batches: Sequence[str] = ()
    ) -> DataFrame:
        """Point ``table`` at a lake directory, or some of its ``batches``, without copying data.

        If the linked data is rewritten in the lake, the table reflects the new rows.
        """
        version = self._own(table).version()
        path = source.absolute().path
        self._link(table).save(
            {"replaces_version": version, "path": path, "batches": batches}
        )
        self._registered.pop(table, None)
        return self.table(table)

    def attach(self, table: str, location: Location) -> None:
        """Register existing Parquet data as ``table`` for the lifetime of the catalog."""
        self.spark.catalog.createTable(
            self.qualified(table), location.absolute().path, "parquet"
        )

    def create_view(
        self, view: str, columns: Sequence[str], relation: str, condition: str = "true"
    ) -> DataFrame:
        """Create or replace ``view`` from SQL expressions over ``relation``. No data is stored."""
        query = f"SELECT {', '.join(columns)} FROM {relation} WHERE {condition}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {query}")
        return self.spark.table(self.qualified(view))

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.relation(table))

    def relation(self, table: str) -> str:
        """Return the qualified name of a table or view. Raise if it was never fully written."""
        if datasets := self._parts(table):
            if datasets != self._registered.get(table):
                self._register(table, datasets)
        elif not self.spark.catalog.tableExists(self.qualified(table)):
            self.register_loads(table)
        return self.qualified(table)

    def table_names(self) -> list[str]:
        def is_table(folder: Location) -> bool:
            is_stored = VersionedTable(folder).exists() or any(
                _iter_committed_loads(folder)
            )
            return is_stored or bool(JsonState(folder, _LINK_PREFIX).read())

        return [
            name for name in self.location.names() if is_table(self.location / name)
        ]

    def view_names(self) -> list[str]:
        views = self.spark.sql(f"SHOW VIEWS IN {self.name}").collect()
        return sorted(view.viewName for view in views if not view.isTemporary)

    def register_loads(self, table: str) -> None:
        """Register a fact table's committed loads and new or widened columns in the catalog."""
        name = self.qualified(table)
        folder = self.location / table
        registered_ids = set()
        if is_registered := self.spark.catalog.tableExists(name):
            specs = self.spark.sql(f"SHOW PARTITIONS {name}").collect()
            registered_ids = {
                int(spec.removeprefix(f"{LOAD_ID}=")) for (spec,) in specs
            }
        load_ids = set(_iter_committed_loads(folder, registered_ids))
        if not load_ids:
            if not registered_ids:
                raise MissingDataError(f"{name} has not been written")
            self.spark.catalog.refreshTable(name)
            return
        table_schema = _read_fact_schema(folder)
        if not (is_registered and self._extend(name, table_schema)):
            if is_registered:
                self.spark.sql(f"DROP TABLE {name}")
            self._create(table, table_schema, folder, partitioned_by=f"{LOAD_ID} INT")
            load_ids |= registered_ids
        clauses = " ".join(
            f"PARTITION ({LOAD_ID}={load_id})" for load_id in sorted(load_ids)
        )
        self.spark.sql(f"ALTER TABLE {name} ADD {clauses}")

    def _extend(self, name: str, table_schema: StructType) -> bool:
        """Add new columns to a fact table's catalog entry. Return False if existing ones differ."""
        catalog_schema = self.spark.table(name).drop(LOAD_ID).schema
        if (
            catalog_schema.simpleString()
            != table_schema[: len(catalog_schema)].simpleString()
        ):
            return False
        if new_columns := table_schema[len(catalog_schema) :]:
            self.spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({new_columns.toDDL()})")
        return True

    def _own(self, table: str) -> VersionedTable:
        return VersionedTable(self.location / validate_identifier(table))

    def _link(self, table: str) -> JsonState:
        return JsonState(self.location / validate_identifier(table), _LINK_PREFIX)

    def _parts(self, table: str) -> dict[str | None, ParquetDataset]:
        """Return a replaced or linked table's current datasets, keyed by batch (None if unbatched)."""
        versioned_table = self._own(table)
        link = self._link(table).read()
        if not link or link["replaces_version"] != versioned_table.version():
            return {None: versioned_table.current()} if versioned_table.exists() else {}
        source = Location(self.spark, link["path"])
        folders = {name: source / f"{BATCH}={name}" for name in link["batches"]} or {
            None: source
        }
        return {
            name: VersionedTable(folder).current() for name, folder in folders.items()
        }

    def _register(
        self, table: str, datasets: Mapping[str | None, ParquetDataset]
    ) -> None:
        """Point the catalog at ``datasets``. Tables are external, so dropping one deletes no files."""
        name = self.qualified(table)
        unbatched = datasets.get(None)
        exists = self.spark.catalog.tableExists(name)
        if exists and unbatched and self.spark.table(name).schema == unbatched.schema:
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION {_sql_path_literal(unbatched.folder)}"
            )
        else:
            if exists:
                self.spark.sql(f"DROP TABLE {name}")
            if unbatched:
                self._create(table, unbatched.schema, unbatched.folder)
            else:
                self._create_over_batches(table, datasets)
        self._registered[table] = datasets

    def _create_over_batches(
        self, table: str, batches: Mapping[str, ParquetDataset]
    ) -> None:
        table_schema = merge_schemas(batch.schema for batch in batches.values())
        self._create(
            table, table_schema, self.location / table, partitioned_by=f"{BATCH} STRING"
        )
        clauses = " ".join(
            f"PARTITION ({BATCH} = {_sql_string_literal(name)}) LOCATION {_sql_path_literal(batch.folder)}"
            for name, batch in batches.items()
        )
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} ADD {clauses}")

    def _create(
        self,
        table: str,
        table_schema: StructType,
        folder: Location,
        partitioned_by: str | None = None,
    ) -> None:
        partition_clause = (
            f"PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table)} ({table_schema.toDDL()}) USING parquet "
            f"{partition_clause} LOCATION {_sql_path_literal(folder)}"
        )


class FactTable:
    """An append-only table with one partition per load.

    A load is committed once its manifest is written next to its data files. An interrupted load
    therefore exposes no rows and does not advance the watermark, and loads never overwrite data.
    The next load resumes from the latest manifest, after validating it against the Parquet footers.
    """

    def __init__(self, schema: Schema, name: str, time_column: str):
        self.schema = schema
        self.name = name
        self.time_column = time_column
        self._folder = schema.location / name

    def read(self) -> DataFrame:
        self.schema.register_loads(self.name)
        return self.schema.table(self.name).drop(LOAD_ID)

    def receipts(self) -> list[LoadManifest]:
        """Return the manifests of all committed loads, oldest first."""
        return list(self._receipts().values())

    def loads(self) -> DataFrame:
        """Return one row per committed load with its run time, joinable to the table on ``load_id``."""
        rows = [
            (load_id, manifest.run_at, manifest.rows_added)
            for load_id, manifest in self._receipts().items()
        ]
        ddl = f"{LOAD_ID} int, run_at timestamp_ntz, rows_added bigint"
        return create_literal_df(self.schema.spark, rows, ddl)

    def column_history(self) -> DataFrame:
        """Return one row per column added, dropped or widened by a load, with the load's run time."""
        manifests = self._receipts().items()
        rows = [
            (load_id, manifest.run_at, *change)
            for load_id, manifest in manifests
            for change in manifest.changes
        ]
        change_ddl = ", ".join(f"{name} string" for name in ColumnChange._fields)
        ddl = f"{LOAD_ID} int, run_at timestamp_ntz, {change_ddl}"
        return create_literal_df(self.schema.spark, rows, ddl)

    def partial_columns(self) -> list[str]:
        """Return the columns that are missing from some loads."""
        changes = (
            ColumnChange(*change)
            for manifest in self.receipts()
            for change in manifest.changes
        )
        return sorted(
            {change.column_name for change in changes if change.change != WIDENED}
        )

    def state(self) -> LoadManifest:
        """Return the latest manifest, or an empty one if the table is missing or has no rows.

        Raise if the files are unreadable or their row count does not match the manifest.
        """
        load_ids = list(_iter_committed_loads(self._folder))
        if not load_ids:
            return LoadManifest()
        manifest = _read_manifest(self._folder, load_ids[0])
        reader = self.schema.spark.read.schema(StructType()).option(
            "ignoreCorruptFiles", False
        )
        actual_count = reader.parquet(
            *(self._load_folder(load_id).path for load_id in load_ids)
        ).count()
        if actual_count not in (0, manifest.row_count):
            raise MissingDataError(
                f"{self.name} has {actual_count} rows, not {manifest.row_count}"
            )
        return manifest if actual_count else LoadManifest()

    def has_rows(self) -> bool:
        return self.state().row_count > 0

    def pending(
        self, staged_df: DataFrame, state: LoadManifest | None = None
    ) -> DataFrame:
        """Return the staged rows for the next load. Pass ``state`` to avoid reading it again.

        If the table is missing or empty, all rows are returned. Otherwise only rows strictly after
        the high watermark are, which excludes late-arriving rows and rows with a null timestamp.
        """
        state = state or self.state()
        if not state.row_count:
            return staged_df
        return staged_df.filter(
            F.col(self.time_column) > self._watermark(state, staged_df)
        )

    def load(
        self,
        staged_df: DataFrame,
        state: LoadManifest | None = None,
        run_at: datetime | None = None,
    ) -> LoadManifest:
        """Append the pending rows of ``staged_df``. Reloading the same data adds no rows."""
        state = state or self.state()
        pending_df = self.pending(staged_df, state)
        return self.append(
            rebalance_for_write(pending_df) if state.row_count else pending_df,
            state,
            run_at,
        )

    def append(
        self,
        df: DataFrame,
        state: LoadManifest | None = None,
        run_at: datetime | None = None,
    ) -> LoadManifest:
        """Append ``df`` without filtering on the watermark.

        Columns are matched by name and may be added, widened or missing. Any other type change
        raises before anything is written. An empty load neither drops nor restores a column.
        """
        state, existing_schema = state or self.state(), _read_fact_schema(self._folder)
        changes = (
            diff_schemas(existing_schema, df.schema, state.absent)
            if existing_schema
            else []
        )
        merged_schema = merge_schemas([existing_schema, df.schema])
        folder = self._load_folder(
            max(map(int, self._folder.names(f"{LOAD_ID}=")), default=0) + 1
        )
        high_watermark = F.greatest(F.max(self.time_column), self._watermark(state, df))
        observed_df, observation = observe_metrics(
            df, added=F.count("*"), greatest=high_watermark.cast("string")
        )
        observed_df.write.parquet(folder.path)
        rows_added = observation.get["added"]
        if not rows_added:
            active_column_changes = (
                change for change in changes if change.column_name not in state.absent
            )
            changes = [
                change for change in active_column_changes if change.change != DROPPED
            ]
        manifest = LoadManifest(
            rows_added=rows_added,
            row_count=state.row_count + rows_added,
            high_watermark=observation.get["greatest"],
            run_at=run_at and run_at.isoformat(),
            columns=merged_schema.toDDL(),
            absent=(
                find_missing_columns(merged_schema, df.schema)
                if rows_added
                else state.absent
            ),
            changes=changes,
        )
        (folder / MANIFEST_FILE).write_text(json.dumps(asdict(manifest)))
        self.schema.register_loads(self.name)
        return manifest

    def _load_folder(self, load_id: int) -> Location:
        return self._folder / f"{LOAD_ID}={load_id}"

    def _receipts(self) -> dict[int, LoadManifest]:
        load_ids = sorted(_iter_committed_loads(self._folder))
        return {load_id: _read_manifest(self._folder, load_id) for load_id in load_ids}

    def _watermark(self, state: LoadManifest, reference_df: DataFrame) -> Column:
        return F.lit(state.high_watermark).cast(
            reference_df.schema[self.time_column].dataType
        )


class Warehouse:
    """Three schemas sharing a prefix: ``<name>_staging``, ``<name>_main`` and ``<name>_models``."""

    def __init__(self, name: str, root: Location):
        self.name = name
        self.root = root

    @cached_property
    def staging(self) -> Schema:
        """Landed data, replaced on each load and linked to the lake's files where possible."""
        return Schema(f"{self.name}_staging", self.root / "staging")

    @cached_property
    def main(self) -> Schema:
        """The loader's star schema: fully refreshed dimensions and append-only facts."""
        return Schema(f"{self.name}_main", self.root / "main")

    @cached_property
    def models(self) -> Schema:
        """Staging views, the modelled star schema and the marts, fully rebuilt on each run."""
        return Schema(f"{self.name}_models", self.root / "models")
