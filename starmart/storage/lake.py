"""Data lake storage for raw extracts: dated full snapshots and named batches of facts."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.storage.evolution import merge_schemas
from starmart.storage.files import Location, MissingDataError
from starmart.storage.versioned import ParquetDataset, VersionedTable

SNAPSHOT_DATE = "snapshot_date"
BATCH = "lake_batch"
_LAST_TIME = "_last_time"


def snapshot_dates(history_df: DataFrame) -> list[date]:
    """Return the distinct ``snapshot_date`` values in ascending order."""
    return sorted(
        day for (day,) in history_df.select(SNAPSHOT_DATE).distinct().collect()
    )


class Snapshots(ABC):
    """Base class for reading full table snapshots by date."""

    @abstractmethod
    def dates(self, table: str) -> list[date]:
        """Return the snapshot dates of ``table`` in ascending order."""

    @abstractmethod
    def snapshot(self, table: str, snapshot_date: date) -> DataFrame:
        """Read one snapshot, without the ``snapshot_date`` column."""

    def latest_date(self, table: str, as_of: date = date.max) -> date | None:
        """Return the latest snapshot date on or before ``as_of``, if any."""
        return max((day for day in self.dates(table) if day <= as_of), default=None)

    def latest(self, table: str, as_of: date = date.max) -> DataFrame:
        """Read the latest snapshot on or before ``as_of``, or raise ``MissingDataError``."""
        return self.snapshot(table, self._required_date(table, as_of))

    def _required_date(self, table: str, as_of: date) -> date:
        if not (snapshot_date := self.latest_date(table, as_of)):
            raise MissingDataError(f"the lake has no snapshot of {table}")
        return snapshot_date


class Lake(Snapshots):
    """Parquet folders ``<table>/snapshot_date=<day>`` and ``<table>/lake_batch=<name>``.

    Each is a versioned table: writing it again replaces it, but only once that write is whole, and
    touches no other. Readers open only the folders they ask for.
    """

    def __init__(self, root: Location):
        self.root = root
        self.spark = root.spark

    def write_snapshot(self, table: str, df: DataFrame, snapshot_date: date) -> None:
        self._folder(table, SNAPSHOT_DATE, snapshot_date).write(df)

    def dates(self, table: str) -> list[date]:
        return [date.fromisoformat(day) for day in self._finished(table, SNAPSHOT_DATE)]

    def latest_date(self, table: str, as_of: date = date.max) -> date | None:
        dates = map(
            date.fromisoformat, reversed((self.root / table).names(f"{SNAPSHOT_DATE}="))
        )
        candidates = (day for day in dates if day <= as_of)
        return next(
            (d for d in candidates if self._folder(table, SNAPSHOT_DATE, d).exists()),
            None,
        )

    def latest_folder(self, table: str, as_of: date = date.max) -> Location:
        """Return the directory of the snapshot that ``latest`` reads."""
        return self._folder(
            table, SNAPSHOT_DATE, self._required_date(table, as_of)
        ).root

    def snapshot(self, table: str, snapshot_date: date) -> DataFrame:
        return self._folder(table, SNAPSHOT_DATE, snapshot_date).read()

    def started_snapshots(self, table: str) -> dict[date, VersionedTable]:
        """Return the versioned table for each snapshot date, including uncommitted writes."""
        dates = map(date.fromisoformat, (self.root / table).names(f"{SNAPSHOT_DATE}="))
        return {day: self._folder(table, SNAPSHOT_DATE, day) for day in dates}

    def history(self, table: str) -> DataFrame:
        """Read all snapshots with their ``snapshot_date``, filling missing columns with null."""
        return self._read_many(table, SNAPSHOT_DATE, "date", self.dates(table))

    def write_batch(self, table: str, df: DataFrame, name: str) -> None:
        self._folder(table, BATCH, name).write(df)

    @contextmanager
    def draft(self, df: DataFrame) -> Iterator[ParquetDataset]:
        """Stage ``df``, hidden from readers. The data is deleted on exit unless published."""
        staging_dir = self.root.new_temporary_folder()
        try:
            staged = ParquetDataset(staging_dir / "rows", df.schema)
            df.write.parquet(staged.folder.path)
            yield staged
        finally:
            staging_dir.remove()

    def publish_batch(self, table: str, staged: ParquetDataset, name: str) -> None:
        """Commit a dataset staged by ``draft``, with the same effect as ``write_batch``."""
        self._folder(table, BATCH, name).adopt(staged)

    def batch_names(
        self, table: str, ending_after: datetime | None = None
    ) -> list[str]:
        """List committed batches, skipping those known to end at or before ``ending_after``."""
        names = self._finished(table, BATCH)
        return [name for name in names if not self._ends_by(table, name, ending_after)]

    def batch(self, table: str, name: str) -> DataFrame:
        return self._folder(table, BATCH, name).read()

    def batch_columns(self, table: str, names: Iterable[str]) -> StructType:
        """Return the merged schema of the given batches, using each column's widest type."""
        return merge_schemas(
            self._folder(table, BATCH, name).current().schema for name in names
        )

    def record_last_time(self, table: str, name: str, max_timestamp: datetime) -> None:
        """Record the maximum timestamp of a newly written batch, so that readers can skip it."""
        self._last_time(table, name).write_text(max_timestamp.isoformat())

    def batches(self, table: str) -> DataFrame:
        """Read all committed batches, with the batch name in ``lake_batch``."""
        return self._read_many(table, BATCH, "string", self.batch_names(table))

    def tables(self) -> dict[str, DataFrame]:
        """Return all landed tables, keyed by name."""
        return {
            name: self.history(name) if self.dates(name) else self.batches(name)
            for name in self.root.names()
            if self.dates(name) or self.batch_names(name)
        }

    def _folder(self, table: str, column: str, value: date | str) -> VersionedTable:
        return VersionedTable(self.root / table / f"{column}={value}")

    def _finished(self, table: str, column: str) -> list[str]:
        values = (self.root / table).names(f"{column}=")
        return [
            value for value in values if self._folder(table, column, value).exists()
        ]

    def _last_time(self, table: str, name: str) -> Location:
        return self._folder(table, BATCH, name).current().folder / _LAST_TIME

    def _ends_by(self, table: str, name: str, cutoff: datetime | None) -> bool:
        if cutoff is None:
            return False
        marker = self._last_time(table, name)
        return marker.exists() and datetime.fromisoformat(marker.read_text()) <= cutoff

    def _read_many(
        self, table: str, column: str, column_type: str, values: list
    ) -> DataFrame:
        datasets = [self._folder(table, column, value).current() for value in values]
        if not datasets:
            raise MissingDataError(f"nothing has landed for {table}")
        schema = merge_schemas(dataset.schema for dataset in datasets).add(
            column, column_type
        )
        reader = self.spark.read.schema(schema).option(
            "basePath", (self.root / table).path
        )
        return reader.parquet(*(dataset.folder.path for dataset in datasets))


class StackedSnapshots(Snapshots):
    """Snapshots held in one DataFrame per table and identified by a ``snapshot_date`` column."""

    def __init__(self, histories: Mapping[str, DataFrame]):
        self._histories = histories
        self._dates: dict[str, list[date]] = {}

    def dates(self, table: str) -> list[date]:
        if table in self._histories and table not in self._dates:
            self._dates[table] = snapshot_dates(self._histories[table])
        return self._dates.get(table, [])

    def snapshot(self, table: str, snapshot_date: date) -> DataFrame:
        return (
            self._histories[table]
            .filter(F.col(SNAPSHOT_DATE) == snapshot_date)
            .drop(SNAPSHOT_DATE)
        )
