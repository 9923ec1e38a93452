"""Hadoop file system helpers for directory listings and small marker files."""

import posixpath
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"


class MissingDataError(LookupError):
    """Raised when a required table, snapshot or page is missing or incomplete."""


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return an overwriting Parquet writer that emits ``_SUCCESS`` regardless of cluster config."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    return writer.format("parquet").mode("overwrite")


@dataclass(frozen=True)
class Location:
    """A path on any file system accessible to Spark. Use ``/`` to build a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, posixpath.join(self.path, name))

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def absolute(self) -> "Location":
        fs, path = self._resolve()
        return Location(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_finished(self) -> bool:
        """Return whether this directory has the ``_SUCCESS`` marker of a completed write."""
        return (self / SUCCESS_MARKER).exists()

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with ``prefix``, with the prefix removed."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        entry_names = (entry.getPath().getName() for entry in fs.listStatus(path))
        return sorted(
            name.removeprefix(prefix) for name in entry_names if name.startswith(prefix)
        )

    def size_in_bytes(self) -> int:
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        tmp_file = (
            Location(self.spark, posixpath.dirname(self.path))
            / f".draft-{uuid.uuid4().hex}"
        )
        fs, path = tmp_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        tmp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, which must not exist."""
        fs, path = self._resolve()
        _, new_path = target._resolve()
        if fs.exists(new_path):
            raise FileExistsError(target.path)
        fs.mkdirs(new_path.getParent())
        if not fs.rename(path, new_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def new_temporary_folder(self) -> "TemporaryFolder":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        return TemporaryFolder(self)


class TemporaryFolder:
    """A temporary directory created and owned by this object. Only its owner may delete it."""

    def __init__(self, parent: Location):
        self._location = parent / f"temporary-{uuid.uuid4().hex}"
        self._system, self._path = self._location._resolve()
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def __truediv__(self, name: str) -> Location:
        return self._location / name

    def remove(self) -> None:
        self._system.delete(self._path, True)
