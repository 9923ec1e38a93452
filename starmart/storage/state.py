"""Job state persisted between runs as small JSON files: watermarks and run logs."""

import json
import time
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from starmart.storage.files import Location


class JsonState:
    """A small, updatable value persisted as JSON.

    Each save writes a new numbered file and reads use the latest, so an interrupted save leaves the
    previous value intact.
    """

    def __init__(self, folder: Location, prefix: str):
        self._folder = folder
        self._prefix = prefix

    def read(self) -> dict | None:
        suffixes = self._folder.names(self._prefix)
        return json.loads(self._file(suffixes[-1]).read_text()) if suffixes else None

    def save(self, value: dict) -> None:
        suffixes = self._folder.names(self._prefix)
        latest_version = max(
            (int(suffix.removesuffix(".json") or 0) for suffix in suffixes), default=0
        )
        self._file(f"{latest_version + 1:08}.json").write_text(json.dumps(value))

    def _file(self, suffix: str) -> Location:
        return self._folder / f"{self._prefix}{suffix}"


class Watermarks:
    """Per-table extraction watermarks, stored as ``{"last_extracted": "<ISO time>"}``."""

    def __init__(self, root: Location):
        self._root = root

    def read(self, source: str, table: str) -> datetime | None:
        state = self._note(source, table).read()
        return state and datetime.fromisoformat(state["last_extracted"])

    def save(self, source: str, table: str, last_extracted: datetime) -> None:
        self._note(source, table).save({"last_extracted": last_extracted.isoformat()})

    def _note(self, source: str, table: str) -> JsonState:
        return JsonState(self._root / source / table, "watermark-")


class RunLog:
    """A log with one JSON Lines file per run, readable as a DataFrame with the given columns."""

    def __init__(self, folder: Location, columns: str):
        self._folder = folder
        self._columns = columns

    def record(self, entries: Iterable[Mapping[str, object]]) -> None:
        lines = "".join(json.dumps(entry, default=str) + "\n" for entry in entries)
        (self._folder / f"{time.time_ns()}-{uuid.uuid4().hex[:8]}.json").write_text(
            lines
        )

    def last(self) -> list[dict]:
        """Return the most recently recorded entries, with timestamps as strings."""
        names = [name for name in self._folder.names() if name.endswith(".json")]
        lines = (self._folder / names[-1]).read_text().splitlines() if names else []
        return [json.loads(line) for line in lines]

    def read(self) -> DataFrame:
        reader = self._folder.spark.read.schema(self._columns)
        return reader.json(self._folder.path, mode="FAILFAST")
