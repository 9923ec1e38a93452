"""Data skew handling: detect hot keys and salt them to spread their rows across tasks."""

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType, TimestampNTZType

from starmart.operators.frames import fits_broadcast

SAMPLE_FRACTION = 0.01
HOT_WRITE_PARTITION_SHARE = 0.1
WRITE_SALT_BUCKETS = 64
_DETERMINISTIC_TYPES = (IntegralType, StringType, DateType, TimestampNTZType)


def estimate_salt_buckets(
    df: DataFrame, key: Column, hot_key_share: float, total_buckets: int
) -> Column:
    """Estimate the number of salt buckets for each non-null ``key`` from a sample of ``df``.

    Roughly ``total_buckets`` are allocated in proportion to key frequency. Keys with at most
    ``hot_key_share`` of the sample get one bucket. No more than ``1 / hot_key_share`` keys can
    exceed that, so they are inlined as literals, with one ``isin`` list per power of two.
    """
    sample_df = df.select(key.alias("key")).sample(False, SAMPLE_FRACTION, seed=0)
    counts_df = sample_df.rollup("key").count().orderBy(F.desc("count"))
    top_counts = dict(counts_df.take(int(1 / hot_key_share) + 1))
    sample_size = top_counts.pop(None, 0)
    keys_by_bucket_count = defaultdict(list)
    for value, count in top_counts.items():
        if count > max(1, sample_size * hot_key_share):
            keys_by_bucket_count[
                2 ** math.ceil(math.log2(total_buckets * count / sample_size))
            ].append(value)
    return F.coalesce(
        *(
            F.when(key.isin(keys), num_buckets)
            for num_buckets, keys in keys_by_bucket_count.items()
        ),
        F.lit(1),
    )


def deterministic_salt(df: DataFrame, num_buckets: Column) -> Column:
    """Return a per-row salt in ``[0, num_buckets)`` that is stable across task retries.

    Floating-point sums and collected arrays may differ between attempts, so they are excluded from
    the hash. Including the partition ID spreads duplicate rows across buckets.
    """
    hash_cols = [
        f"`{f.name}`" for f in df.schema if isinstance(f.dataType, _DETERMINISTIC_TYPES)
    ]
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *hash_cols), num_buckets)
    return F.when(num_buckets > 1, salt).otherwise(0)


def rebalance_for_partitioned_write(
    df: DataFrame, partition_col: str, proxy_df: DataFrame | None = None
) -> DataFrame:
    """Rebalance ``df`` so a write partitioned by ``partition_col`` yields few files per partition.

    Spark coalesces and splits partitions by compressed size, which underestimates the cost of
    writing similar rows, so hot partitions are also salted. If ``df`` is expensive to compute,
    pass a cheaper DataFrame with the same value distribution as ``proxy_df``.
    """
    estimation_df = df if proxy_df is None else proxy_df
    if fits_broadcast(estimation_df):
        return df.hint("rebalance", partition_col)
    num_buckets = estimate_salt_buckets(
        estimation_df,
        F.xxhash64(partition_col),
        HOT_WRITE_PARTITION_SHARE,
        WRITE_SALT_BUCKETS,
    )
    salted_df = df.withColumn("_salt", deterministic_salt(df, num_buckets))
    return salted_df.hint("rebalance", partition_col, "_salt").drop("_salt")
