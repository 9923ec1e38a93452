"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starmart.storage.files import Location, TemporaryFolder


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and return a DataFrame that reads them back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size
    statistics for planning downstream joins. The files are kept until the application ends.
    """
    return _materialize(
        get_checkpoint_dir(rows.sparkSession).new_temporary_folder(), rows
    )


@contextmanager
def materialized_for_now(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the ``with`` block exits."""
    folder = get_checkpoint_dir(rows.sparkSession).new_temporary_folder()
    try:
        yield _materialize(folder, rows)
    finally:
        folder.remove()


class CheckpointChain:
    """Checkpoints steps that each depend only on the previous one, keeping at most two on disk."""

    def __init__(self):
        self._last: TemporaryFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` and, on success, delete the previous checkpoint."""
        folder = get_checkpoint_dir(rows.sparkSession).new_temporary_folder()
        materialized_df = _materialize(folder, rows)
        if self._last:
            self._last.remove()
        self._last = folder
        return materialized_df


def _materialize(folder: TemporaryFolder, rows: DataFrame) -> DataFrame:
    path = (folder / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
