"""Shared components for streaming jobs: a file source, checkpointing and persisted results."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starmart.storage.files import Location
from starmart.storage.versioned import VersionedTable

MAX_BATCH_BYTES = 64 * 2**30
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read Parquet files under ``path`` recursively as a stream with the given schema."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(path, recursiveFileLookup=True)


def _with_isolated_session(stream_df: DataFrame, num_partitions: int) -> DataFrame:
    """Return ``stream_df`` in a new session that differs only in its shuffle partition count."""
    shared_session = stream_df.sparkSession
    view = f"stream_{uuid.uuid4().hex}"
    isolated_session = shared_session.newSession()
    for name, value in (
        shared_session.conf.getAll.items() - isolated_session.conf.getAll.items()
    ):
        isolated_session.conf.set(name, value)
    isolated_session.conf.set(_SHUFFLE_PARTITIONS_CONF, num_partitions)
    stream_df.createGlobalTempView(view)
    try:
        return isolated_session.table(
            f"{shared_session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        shared_session.catalog.dropGlobalTempView(view)


class StreamJob(ABC):
    """A job that stores its checkpoint and result under ``root`` so a new instance can resume."""

    # Spark keeps one state store per shuffle partition. A job with little state can set a low
    # partition count, in which case it runs in an isolated session.
    state_partitions: int | None = None

    def __init__(self, root: Location):
        self.root = root
        self.spark = root.spark

    @abstractmethod
    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer that processes ``stream_df``, without starting it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the persisted result."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        if self.state_partitions:
            stream_df = _with_isolated_session(stream_df, self.state_partitions)
        writer = self.sink(stream_df).option(
            "checkpointLocation", (self.root / "progress").path
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data available since the last checkpoint, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()


def merge_sums(
    batch_dfs: Sequence[DataFrame], key: str, totals_table: VersionedTable
) -> DataFrame:
    """Sum ``batch_dfs`` by ``key``, adding the matching columns of the small ``totals_table``."""
    df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), batch_dfs)
    if totals_table.exists():
        df = df.unionByName(totals_table.read().select(df.columns))
    return df.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in df.drop(key).columns)
    )
