"""Global running totals that avoid the single-task bottleneck of an unpartitioned window."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.frames import estimate_num_partitions
from starmart.storage.scratch import materialize

_RANGE_ID = "_slice"


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], measures: Mapping[str, Column]
) -> DataFrame:
    """Add each measure's inclusive running total as ``<name>``, grand total as ``<name>_overall``.

    ``order_by`` must not have ties. Rows are range-partitioned and materialized to fix the
    partition boundaries. Running totals are then computed within each partition and offset by the
    sum of the preceding partitions. The offsets have one row per shuffle partition, so they can be
    broadcast.
    """
    partitioned_df = df.repartitionByRange(estimate_num_partitions(df), *order_by)
    materialized_df = materialize(
        partitioned_df.withColumn(_RANGE_ID, F.spark_partition_id())
    )

    preceding_window = Window.orderBy(_RANGE_ID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    total_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals_df = materialized_df.groupBy(_RANGE_ID).agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    offsets_df = subtotals_df.select(
        _RANGE_ID,
        *(F.sum(name).over(preceding_window).alias(name) for name in measures),
        *(F.sum(name).over(total_window).alias(f"{name}_overall") for name in measures),
    )

    running_window = (
        Window.partitionBy(_RANGE_ID)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.zeroifnull(name) + F.sum(measures[name]).over(running_window)
        for name in measures
    }
    return (
        materialized_df.join(F.broadcast(offsets_df), _RANGE_ID)
        .withColumns(running_totals)
        .drop(_RANGE_ID)
    )
