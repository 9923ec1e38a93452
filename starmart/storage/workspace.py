"""Storage locations shared by all jobs for one source."""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from starmart.storage.files import Location
from starmart.storage.lake import Lake
from starmart.storage.scratch import get_checkpoint_dir
from starmart.storage.state import Watermarks
from starmart.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Workspace:
    """A lake, a warehouse, and a home directory for state and logs.

    The shop and the sales database need separate workspaces because both have a ``products`` table.
    """

    home: Location
    lake: Lake
    warehouse: Warehouse

    @classmethod
    def at(cls, spark: SparkSession, path: str, name: str) -> "Workspace":
        """Return a workspace rooted at ``path``. ``name`` prefixes its catalog schemas."""
        home = Location(spark, path)
        return cls(home, Lake(home / "lake"), Warehouse(name, home / "warehouse"))

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Workspace":
        """Create an empty workspace in the shared checkpoint directory."""
        name = f"{label}_{uuid.uuid4().hex[:12]}"
        return cls.at(spark, (get_checkpoint_dir(spark) / name).path, name)

    @property
    def spark(self) -> SparkSession:
        return self.home.spark

    @property
    def watermarks(self) -> Watermarks:
        return Watermarks(self.home / "watermarks")
