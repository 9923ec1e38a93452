"""Tables that remain readable while being rewritten, even from their own contents."""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.joins import split_by_bloom_filter
from starmart.storage.files import Location, MissingDataError

_MARKER = "_version_"


def _slot_path(root: Location, slot_id: int | str) -> Location:
    return root / f"slot-{slot_id}"


def _slots_by_version(root: Location) -> dict[int, Location]:
    slots = [_slot_path(root, slot_id) for slot_id in root.names("slot-")]
    return {int(version): slot for slot in slots for version in slot.names(_MARKER)}


def _marker_path(slot: Location, version: int) -> Location:
    return slot / f"{_MARKER}{version}"


@dataclass(frozen=True)
class ParquetDataset:
    """A Parquet directory with a known schema. Later versions may reuse the directory."""

    folder: Location
    schema: StructType
    version: int = -1

    def read(self) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(self.folder.path)


class VersionedTable:
    """A table that retains its last ``keep`` versions, each in its own Parquet directory (slot).

    A write uses a free slot or overwrites the oldest version, then commits by writing a marker with
    the version number and schema. Reads use the latest committed version. If there is none, they
    fall back to a completed unversioned write in ``root``.
    """

    def __init__(self, root: Location, keep: int = 2):
        if keep < 2:
            raise ValueError("the current version must outlast the writing of the next")
        self.root = root
        self._keep = keep

    def version(self) -> int:
        """Return the current version number, or -1 before the first write."""
        return max(_slots_by_version(self.root), default=-1)

    def exists(self) -> bool:
        return self.version() >= 0 or self.root.is_finished()

    def current(self) -> ParquetDataset:
        if slots := _slots_by_version(self.root):
            version = max(slots)
            schema = json.loads(_marker_path(slots[version], version).read_text())
            return ParquetDataset(
                slots[version], StructType.fromJson(schema).toNullable(), version
            )
        if self.root.is_finished():
            return ParquetDataset(
                self.root, self.root.spark.read.parquet(self.root.path).schema
            )
        raise MissingDataError(f"nothing has been written to {self.root.path}")

    def read(self) -> DataFrame:
        return self.current().read()

    def copies(self) -> list[Location]:
        """Return the directory of every complete copy, current or superseded."""
        unversioned = [self.root] if self.root.is_finished() else []
        return [*unversioned, *_slots_by_version(self.root).values()]

    def has_stopped_write(self) -> bool:
        """Return whether an uncommitted write has left any data on disk."""
        committed = _slots_by_version(self.root).values()
        prefix = "slot-" if self.root.is_finished() else ""
        entries = (self.root / f"{prefix}{name}" for name in self.root.names(prefix))
        return any(entry.size_in_bytes() for entry in entries if entry not in committed)

    def supersede_all(self) -> None:
        """Rewrite the table until every retained version contains only the current rows."""
        for _ in range(self._keep - 1):
            self.write(self.read())

    def write(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
        confirm: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Commit ``df`` as the current version, unless ``confirm`` raises on the written data.

        Streaming jobs pass their batch ID as ``version``. The write is skipped unless it is newer
        than the current version, which makes replaying a batch after a restart idempotent.
        """
        committed = _slots_by_version(self.root)
        current_version = max(committed, default=-1)
        version = current_version + 1 if version is None else version
        if version <= current_version:
            return
        slots = (_slot_path(self.root, slot_id) for slot_id in range(self._keep))
        slot = next((slot for slot in slots if slot not in committed.values()), None)
        slot = slot or committed[min(committed)]
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(slot.path, partitionBy=list(partition_by) or None)
        if confirm:
            confirm(ParquetDataset(slot, df.schema).read())
        _marker_path(slot, version).write_text(df.schema.json())

    def adopt(self, dataset: ParquetDataset) -> None:
        """Commit ``dataset``, which must be on the same file system, as the current version.

        Its directory is moved into place. The data is rewritten only if the target slot exists.
        """
        version = self.version() + 1
        slot = _slot_path(self.root, version % self._keep)
        if slot.exists():
            self.write(dataset.read())
        else:
            dataset.folder.move_to(slot)
            _marker_path(slot, version).write_text(dataset.schema.json())


@dataclass
class _Manifest:
    """Metadata for a merged table: each bucket's active copy (0 or 1) and the uncompacted runs.

    Each run records its ``slot``, number of ``batches``, size in ``bytes`` and ``buckets``.
    """

    schema: dict
    copies: list[int | None]
    runs: list[dict] = field(default_factory=list)


class MergedTable:
    """A large merge-on-read table for streaming upserts, whose write cost scales with batch size.

    ``merge`` reduces any mix of existing and new rows to the final rows for each key. Its result
    must not depend on how the rows are batched, and keys must not be null.

    The table is hash-partitioned by key into ``buckets``. Batches are stored separately as delta
    runs and merged at read time. Runs are combined into runs of doubling length, which keeps both
    the run count and write amplification low. Once the runs reach ``compaction_ratio`` of the size
    of the buckets they affect, only those buckets are compacted.
    """

    def __init__(
        self,
        root: Location,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        compaction_ratio: float = 0.1,
        buckets: int = 32,
    ):
        self._spark = root.spark
        self._table = root / "buckets"
        self._runs = root / "runs"
        self._keys = list(keys)
        self._merge = merge
        self._fold_share = compaction_ratio
        self._buckets = buckets
        self._bucket = F.pmod(F.hash(*self._keys), buckets)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Merge one batch into the table. Adding the same batch again is a no-op."""
        committed = _slots_by_version(self._runs)
        if batch_id <= max(committed, default=-1):
            return
        manifest = _Manifest(df.schema.jsonValue(), [None] * self._buckets)
        used_slots = []
        if committed:
            manifest = self._contents()
            used_slots = [committed[max(committed)], *self._folders(manifest.runs)]
        slot_id = next(
            i for i in count() if _slot_path(self._runs, i) not in used_slots
        )
        self._write_run(df, manifest, slot_id)

        affected_buckets = {
            bucket for run in manifest.runs for bucket in run["buckets"]
        }
        base_bytes = sum(
            folder.size_in_bytes()
            for folder in self._bucket_folders(manifest, affected_buckets)
        )
        if (
            affected_buckets
            and sum(run["bytes"] for run in manifest.runs)
            >= self._fold_share * base_bytes
        ):
            self._fold(manifest, affected_buckets)
        _marker_path(_slot_path(self._runs, slot_id), batch_id).write_text(
            json.dumps(asdict(manifest))
        )

    def read(self) -> DataFrame:
        unaffected_df, merged_df = self._applied(self._contents(), range(self._buckets))
        return unaffected_df.unionByName(merged_df)

    def _contents(self) -> _Manifest:
        if not (committed := _slots_by_version(self._runs)):
            raise MissingDataError(f"nothing has been written to {self._runs.path}")
        manifest = _Manifest(
            **json.loads(
                _marker_path(committed[max(committed)], max(committed)).read_text()
            )
        )
        if len(manifest.copies) != self._buckets:
            raise ValueError(f"{self._table.path} has {len(manifest.copies)} buckets")
        return manifest

    def _folders(self, runs: list[dict]) -> list[Location]:
        return [_slot_path(self._runs, run["slot"]) for run in runs]

    def _bucket_folders(
        self, manifest: _Manifest, buckets: Collection[int]
    ) -> list[Location]:
        stored_buckets = (
            bucket for bucket in buckets if manifest.copies[bucket] is not None
        )
        return [
            self._table / f"key_bucket={n}" / f"copy={manifest.copies[n]}"
            for n in stored_buckets
        ]

    def _rows_in(self, folders: list[Location], manifest: _Manifest) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(manifest.schema))
        return reader.parquet(*(folder.path for folder in folders))

    def _write_run(self, df: DataFrame, manifest: _Manifest, slot_id: int) -> None:
        runs_to_merge, batch_count = [], 1
        while manifest.runs and manifest.runs[-1]["batches"] <= batch_count:
            runs_to_merge.append(manifest.runs.pop())
            batch_count += runs_to_merge[-1]["batches"]
        if runs_to_merge:
            df = self._rows_in(self._folders(runs_to_merge), manifest).unionByName(df)
        run_df = self._merge(df)
        folder = _slot_path(self._runs, slot_id)
        run_df.write.mode("overwrite").parquet(folder.path)
        manifest.schema = run_df.schema.jsonValue()
        (buckets,) = (
            self._rows_in([folder], manifest).agg(F.collect_set(self._bucket)).first()
        )
        run_stats = {"batches": batch_count, "bytes": folder.size_in_bytes()}
        manifest.runs.append({"slot": slot_id, "buckets": buckets, **run_stats})

    def _applied(
        self, manifest: _Manifest, buckets: Collection[int]
    ) -> tuple[DataFrame, ...]:
        """Return the unaffected rows of ``buckets``, and the rest merged with the delta runs."""
        base_df = self._rows_in(self._bucket_folders(manifest, buckets), manifest)
        delta_df = self._rows_in(self._folders(manifest.runs), manifest)
        if not manifest.runs:
            return base_df, delta_df
        affected_df, unaffected_df = split_by_bloom_filter(
            base_df, delta_df, self._keys
        )
        return unaffected_df, self._merge(affected_df.unionByName(delta_df))

    def _fold(self, manifest: _Manifest, affected_buckets: set[int]) -> None:
        """Compact the runs into the affected buckets, overwriting each bucket's inactive copy."""
        unaffected_df, merged_df = self._applied(manifest, affected_buckets)
        inactive_copies = [int(copy == 0) for copy in manifest.copies]
        partition_cols = {
            "key_bucket": self._bucket,
            "copy": F.lit(inactive_copies)[self._bucket],
        }
        merged_df = merged_df.withColumns(partition_cols).hint(
            "rebalance", "key_bucket"
        )
        writer = (
            unaffected_df.withColumns(partition_cols)
            .unionByName(merged_df)
            .write.partitionBy(*partition_cols)
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._table.path, "overwrite"
        )
        manifest.runs.clear()
        for bucket in affected_buckets:
            manifest.copies[bucket] = inactive_copies[bucket]
