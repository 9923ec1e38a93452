"""Test data builders and helpers for inspecting results. All names and values are synthetic."""

import json
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.frames import create_literal_df
from starmart.sources.database import Database
from starmart.sources.pages import RESPONSE_COLUMNS
from starmart.storage.files import Location
from starmart.storage.warehouse import Warehouse
from starmart.streaming.sales import POSTING_COLUMNS


def row_multiset(rows: DataFrame | list) -> Counter:
    """Return rows as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, with nulls last."""
    return [
        value
        for (value,) in df.select(column).orderBy(F.asc_nulls_last(column)).collect()
    ]


def jan(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, day, hour)


def sale(
    time,
    amount="1.00",
    committed=None,
    *,
    product=1,
    customer=1,
    channel=1,
    quantity="1",
):
    """Build a sales row. The commit time defaults to the sale time."""
    return (
        product,
        customer,
        time,
        channel,
        None,
        quantity,
        amount,
        committed or time or jan(1),
    )


def make_sales_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_literal_df(spark, rows, POSTING_COLUMNS)


def page(page_id, endpoint, records, *, skip=0, total=None, store=1):
    """Build a successful API response. ``total`` defaults to the number of records."""
    body = {endpoint: records, "total": len(records) if total is None else total}
    return make_response(page_id, endpoint, json.dumps(body), skip=skip, store=store)


def make_response(page_id, endpoint, body, *, status=200, skip=0, store=1):
    return (page_id, endpoint, store, skip, datetime(2025, 1, 4, 6), status, body)


def responses(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_literal_df(spark, rows, RESPONSE_COLUMNS)


def fail_on_read(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that fails at runtime when a job reads its rows."""
    return df.filter(
        F.assert_true(F.spark_partition_id() < 0, "stopped for the test").isNull()
    )


@contextmanager
def started_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the IDs of the Spark jobs started in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids.extend(sc.statusTracker().getJobIdsForGroup(job_group))


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the same rows and an accumulator that is incremented each time a row is read."""
    read_count = df.sparkSession.sparkContext.accumulator(0)

    def record_read() -> bool:
        read_count.add(1)
        return True

    return df.filter(F.udf(record_read, "boolean").asNondeterministic()()), read_count


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
            "formatted"
        )
    )


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the number of rows written by each shuffle, last shuffle first."""

    def iter_shuffle_counts(node) -> Iterator[int]:
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_counts(node.plan())
        for i in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(i))

    df.collect()
    return list(
        iter_shuffle_counts(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def get_file_mtimes(directory: Location) -> dict[Path, int]:
    """Return the modification time of every file under a local directory."""
    files = filter(Path.is_file, Path(directory.path).rglob("*"))
    return {file: file.stat().st_mtime_ns for file in files}


def reopen_with_fresh_catalog(warehouse: Warehouse) -> Warehouse:
    """Simulate a new process by reopening the warehouse under a name that is not in the catalog."""
    return Warehouse(f"{warehouse.name}_again", warehouse.root)


class InMemoryTables(Database):
    def __init__(self, **tables: DataFrame):
        self._tables = tables

    def table(self, name: str) -> DataFrame:
        return self._tables[name]
