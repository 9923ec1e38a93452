"""Compaction of the lake's small fact batches into a few large files per sale month."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.functions.money import exact_sum
from starmart.operators.difference import row_checksum
from starmart.operators.skew import rebalance_for_partitioned_write
from starmart.plans.sales.extract import SALES
from starmart.storage.lake import BATCH, Lake
from starmart.storage.versioned import VersionedTable

SALE_MONTH = "sale_month"


def compact_facts(lake: Lake, compacted_table: VersionedTable) -> None:
    """Compact all landed batches into one table partitioned by month, leaving the batches intact.

    Spark sizes the files by coalescing small months and splitting large ones. The new version is
    published only if its row count, total amount and checksum of all values match the batches.
    """
    landed_df = lake.batches(SALES.facts)

    def compute_control_totals(df: DataFrame) -> Row:
        checksum = F.sum(row_checksum(landed_df.columns))
        return df.agg(F.count("*"), exact_sum("amount_sold"), checksum).first()

    def validate_totals(written_df: DataFrame) -> None:
        expected = compute_control_totals(landed_df)
        actual = compute_control_totals(written_df)
        if actual != expected:
            raise RuntimeError(
                f"the compacted facts add up to {actual}, not {expected}"
            )

    with_month_df = landed_df.withColumn(SALE_MONTH, month_start(SALES.time_column))
    sorted_df = rebalance_for_partitioned_write(
        with_month_df, SALE_MONTH
    ).sortWithinPartitions(SALE_MONTH, SALES.time_column)
    compacted_table.write(sorted_df, partition_by=[SALE_MONTH], confirm=validate_totals)


def compaction_summary(compacted_table: VersionedTable) -> DataFrame:
    """Return the row count, revenue, source batch count and file count for each month."""
    df = compacted_table.read()
    file_stats_df = df.groupBy(
        SALE_MONTH, BATCH, F.col("_metadata.file_path").alias("file")
    ).agg(F.count("*").alias("rows"), F.sum("amount_sold").alias("sold"))
    return file_stats_df.groupBy(SALE_MONTH).agg(
        F.sum("rows").alias("row_count"),
        exact_sum("sold").alias("total_sold"),
        F.count_distinct(BATCH).alias("source_batches"),
        F.count_distinct("file").alias("file_count"),
    )
