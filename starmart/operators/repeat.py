"""Row replication that scales to large repeat counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import get_shuffle_partitions

COPIES_PER_BLOCK = 100_000


def repeat_rows(
    df: DataFrame,
    num_copies: Column,
    index_col: str,
    block_size: int = COPIES_PER_BLOCK,
) -> DataFrame:
    """Repeat each row ``num_copies`` times, with a zero-based copy index in ``index_col``.

    Rows with more than ``block_size`` copies are first split into blocks and repartitioned, so
    even billions of copies are not concentrated in a single task or array.
    """
    count = F.col("_times")
    start = F.col("_start")
    zero = F.lit(0).cast("long")
    with_count_df = df.withColumn("_times", num_copies.cast("long"))
    single_block_df = with_count_df.filter(count.between(1, block_size)).withColumn(
        "_start", zero
    )
    multi_block_df = (
        with_count_df.filter(count > block_size)
        .withColumn("_start", F.explode(F.sequence(zero, count - 1, F.lit(block_size))))
        .repartition(get_shuffle_partitions(df), *df.columns, "_start")
    )
    copy_indices = F.sequence(start, F.least(start + block_size, count) - 1)
    return (
        single_block_df.union(multi_block_df)
        .withColumn(index_col, F.explode(copy_indices))
        .drop("_times", "_start")
    )
