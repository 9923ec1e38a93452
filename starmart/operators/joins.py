"""Skew-resistant joins between a large DataFrame and a keyed lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import fits_broadcast, get_shuffle_partitions
from starmart.operators.skew import deterministic_salt, estimate_salt_buckets

# A key is hot if its rows alone would fill this fraction of an average shuffle partition.
HOT_PARTITION_SHARE = 0.25
# Salts are hash-partitioned, so several per partition are needed to even out collisions.
SALTS_PER_PARTITION = 16
BLOOM_FILTER_WORDS = 2**20
_SALT = "_salt"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``df`` to ``lookup_df``, which should have few rows per join key.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. The result matches a regular join, with
    the columns of ``df`` first and in their original order.

    If either side is small enough to broadcast, a regular Spark join is used. Otherwise hot keys,
    including null, are detected by sampling and salted in proportion to their frequency, and their
    ``lookup_df`` rows are replicated once per salt. Sampling affects only partitioning, never the
    result.

    The salt is derived from most columns, so select only those needed first. If ``df`` is expensive
    to compute, pass a cheaper DataFrame with the same key distribution as ``keys_like``.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"unsupported kind of lookup: {how}")
    keys = [keys] if isinstance(keys, str) else list(keys)
    keys_df = (df if keys_like is None else keys_like).select(keys)
    if fits_broadcast(lookup_df) or fits_broadcast(keys_df):
        joined = df.join(lookup_df, keys, how)
    else:
        joined = _salted_join(df, lookup_df, keys, how, keys_df)
    added_columns = [name for name in joined.columns if name not in df.columns]
    return joined.select(*(f"`{name}`" for name in df.columns + added_columns))


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str, keys_df: DataFrame
) -> DataFrame:
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    num_partitions = get_shuffle_partitions(df)
    hot_key_threshold = HOT_PARTITION_SHARE / num_partitions
    num_salts = estimate_salt_buckets(
        keys_df, key_hash, hot_key_threshold, SALTS_PER_PARTITION * num_partitions
    )
    salted = df.withColumn(_SALT, deterministic_salt(df, num_salts))
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return salted.join(
        lookup_df.withColumn(_SALT, exploded_salts), [*keys, _SALT], how
    ).drop(_SALT)


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose keys may be in ``lookup_df`` and rows with no possible match.

    Key matching is null-safe. ``df`` is not shuffled: it is probed against a broadcast Bloom filter
    of at most ``BLOOM_FILTER_WORDS`` words, regardless of the size of ``lookup_df``.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), BLOOM_FILTER_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = F.broadcast(
        lookup_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return df.join(bloom_filter, is_set, "semi"), df.join(bloom_filter, is_set, "anti")
