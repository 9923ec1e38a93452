"""General-purpose DataFrame helpers."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

PARTITION_BYTES = 16 * 2**20
LARGE_INPUT_BYTES = 2**30


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def prepend_literal_columns(rows: DataFrame, **literals: object) -> DataFrame:
    """Add constant columns before the existing columns of ``rows``."""
    return rows.select(
        *(F.lit(value).alias(name) for name, value in literals.items()), "*"
    )


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Return ``rows`` with ``metrics`` attached, and the Observation populated once it is written."""
    observation = Observation()
    aliased_metrics = (metric.alias(name) for name, metric in metrics.items())
    return rows.observe(observation, *aliased_metrics), observation


def lower_case_columns(rows: DataFrame) -> DataFrame:
    names = [name.lower() for name in rows.columns]
    return rows if names == rows.columns else rows.toDF(*names)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Build a small DataFrame as a literal in the query plan, so no Python worker is needed."""
    schema = StructType.fromDDL(columns)
    rows_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    parsed = F.from_json(F.lit(rows_json), ArrayType(schema), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, in bytes."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def estimate_num_partitions(rows: DataFrame) -> int:
    """Estimate a partition count from data size, capped at the session's shuffle partitions."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return min(
        get_shuffle_partitions(rows),
        max(parallelism, estimate_size_bytes(rows) // PARTITION_BYTES),
    )


def rebalance_for_write(rows: DataFrame) -> DataFrame:
    """Rebalance a small result filtered from a large input before writing it.

    Otherwise each of the input's many partitions would produce a tiny file.
    """
    return (
        rows.hint("rebalance")
        if estimate_size_bytes(rows) > LARGE_INPUT_BYTES
        else rows
    )
