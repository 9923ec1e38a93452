"""Sharding with jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is
needed. When shards are added, a row either stays in place or moves to one of the new shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.corpus import row_hash, unused_column_name
from starmart.llm.workers import ship_library
from starmart.storage.files import Location

# Multiplier of the 64-bit linear congruential generator in the published algorithm.
LCG_MULTIPLIER = np.uint64(2862933555777941757)
# monotonically_increasing_id() puts the row number in these low bits and the partition id above.
_ROW_BITS = 33


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Compute the shard of each unsigned 64-bit key in about ``ln(num_shards)`` jumps."""
    shard = np.zeros(len(keys), np.int64)
    active_idx, state = np.arange(len(keys)), keys
    while len(active_idx):
        state = state * LCG_MULTIPLIER + np.uint64(1)
        next_shard = (shard[active_idx] + 1) * (
            2.0**31 / ((state >> np.uint64(33)) + 1)
        )
        in_range = next_shard < num_shards
        active_idx = active_idx[in_range]
        state = state[in_range]
        shard[active_idx] = next_shard[in_range]
    return shard.astype(np.int32)


def shard_for_key(spark: SparkSession, key: Column | str, num_shards: int) -> Column:
    """Return the zero-based shard of ``key``. Null is a valid key. The key type must not change."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    ship_library(spark)

    def jump_hash_batch(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return F.arrow_udf(jump_hash_batch, "int")(F.xxhash64(key))


def write_shards(
    df: DataFrame, folder: Location, num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Write ``df`` to the new ``folder``, partitioned by shard, and return the rows read back.

    The result adds ``shard`` and ``slot``, the zero-based row number within the shard ordered by
    key, nulls last. Existing columns with these names are replaced. All other values, including
    null, empty and very long ones, are unchanged. Rows with the same key go to the same shard, with
    a row hash as the tiebreaker, and each duplicate row gets its own slot. Empty shards have no
    subfolder, so empty input creates none.

    Each shard can be written by many tasks. Every task numbers its own rows, and one offset per
    (task, shard) pair converts those ids to slots. The number of offsets is at most ``num_shards``
    plus the number of shuffle partitions.
    """
    df = df.drop("shard", "slot")
    tiebreak_col, input_partition_col, row_id_col, task_col, offset_col = (
        unused_column_name(df, name)
        for name in ("tie", "origin", "number", "task", "shift")
    )
    sharded = df.withColumns(
        {
            "shard": shard_for_key(folder.spark, key, num_shards),
            tiebreak_col: row_hash(df),
            input_partition_col: F.spark_partition_id(),
        }
    )
    sort_keys = ["shard", F.asc_nulls_last(key), tiebreak_col]
    sorted_df = sharded.repartitionByRange(
        *sort_keys, input_partition_col
    ).sortWithinPartitions(*sort_keys)
    numbered = sorted_df.withColumn(row_id_col, F.monotonically_increasing_id()).drop(
        tiebreak_col, input_partition_col
    )
    numbered.write.partitionBy("shard").parquet(folder.path)

    stored = folder.spark.read.schema(numbered.schema).parquet(folder.path)
    stored = stored.withColumn(task_col, F.shiftright(row_id_col, _ROW_BITS))
    preceding_tasks = (
        Window.partitionBy("shard")
        .orderBy(task_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows_before = F.zeroifnull(F.sum("count").over(preceding_tasks))
    task_stats = stored.groupBy("shard", task_col).agg(
        F.count("*").alias("count"), F.min(row_id_col).alias("first")
    )
    offsets = task_stats.select(
        "shard", task_col, (rows_before - F.col("first")).alias(offset_col)
    )
    joined = stored.join(F.broadcast(offsets), ["shard", task_col])
    return joined.withColumn("slot", F.col(row_id_col) + F.col(offset_col)).drop(
        row_id_col, task_col, offset_col
    )


def rows_to_move(sharded: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Return the rows that move when resharding to ``num_shards``, with their new ``shard``."""
    target_col = unused_column_name(sharded, "target")
    with_target = sharded.withColumn(
        target_col, shard_for_key(sharded.sparkSession, key, num_shards)
    )
    reassigned = with_target.filter(F.col(target_col) != F.col("shard"))
    return reassigned.withColumn("shard", F.col(target_col)).drop(target_col)
