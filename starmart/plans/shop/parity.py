"""Row-level reconciliation of the shop's models between two warehouses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.difference import (
    COUNT_DIFF,
    TableDiff,
    difference,
    drop_approximate_matches,
)
from starmart.operators.frames import create_literal_df, union_all
from starmart.plans.shop.job import Target
from starmart.plans.shop.models import MARTS, MODELS
from starmart.plans.steps import parallel_map
from starmart.storage.versioned import VersionedTable

# Floating-point sums in the marts depend on summation order, which can differ between warehouses.
MART_TOLERANCE = 1e-9


def compare_warehouses(
    local: Target, cloud: Target, unmatched_table: VersionedTable
) -> DataFrame:
    """Return ``local_rows``, ``cloud_rows``, ``only_local`` and ``only_cloud`` per ``model``.

    Each model is read from both warehouses, and equal rows are matched one to one. Only the marts'
    double columns get a rounding tolerance. ``unmatched_table`` is overwritten with the unmatched
    rows, each as a JSON ``row`` with its ``model``, ``warehouse`` and number of ``copies``.

    A model that is identical in both warehouses is scanned once, without shuffling its rows.
    """
    spark = unmatched_table.root.spark
    diffs = parallel_map(
        spark, lambda name: difference(local.model(name), cloud.model(name)), MODELS
    )
    unmatched_table.write(
        union_all(_format_unmatched_rows(name, diff) for name, diff in diffs.items())
    )

    def count_only_in(warehouse: str) -> Column:
        return F.sum(
            F.when(F.col("warehouse") == warehouse, F.col("copies")).otherwise(0)
        )

    counts_df = (
        unmatched_table.read()
        .groupBy("model")
        .agg(count_only_in("local"), count_only_in("cloud"))
    )
    unmatched_counts = {name: counts for name, *counts in counts_df.collect()}
    summary = [
        (name, diff.first_rows, diff.second_rows, *unmatched_counts.get(name, (0, 0)))
        for name, diff in diffs.items()
    ]
    counts_schema = (
        "local_rows bigint, cloud_rows bigint, only_local bigint, only_cloud bigint"
    )
    return create_literal_df(spark, summary, f"model string, {counts_schema}")


def _format_unmatched_rows(model: str, diff: TableDiff) -> DataFrame:
    unmatched_df = diff.left_over
    if model in MARTS:
        double_columns = [
            name for name, dtype in unmatched_df.dtypes if dtype == "double"
        ]
        unmatched_df = drop_approximate_matches(
            unmatched_df, double_columns, MART_TOLERANCE
        )
    return unmatched_df.select(
        F.lit(model).alias("model"),
        F.when(F.col(COUNT_DIFF) > 0, "local").otherwise("cloud").alias("warehouse"),
        F.abs(COUNT_DIFF).alias("copies"),
        F.to_json(
            F.struct(*unmatched_df.drop(COUNT_DIFF).columns),
            {"ignoreNullFields": False},
        ).alias("row"),
    )
