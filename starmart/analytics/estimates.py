"""Approximate aggregates from bounded-size sketches, to avoid shuffling every sale."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.operators.joins import lookup_join

# A theta sketch keeps at most 2**14 hashes, which gives a standard error of 0.8%.
SKETCH_LOG_SIZE = 14
# A KLL quantile sketch keeps about three times this many values. Rank error is about 0.04%.
QUANTILE_SKETCH_SIZE = 8192
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def buyer_sketches(sales: DataFrame) -> DataFrame:
    """Build a theta sketch of distinct buyers per channel and month.

    A theta sketch keeps the smallest hashes, so it is unaffected by duplicates or row order.
    """
    return (
        sales.dropna(subset=["cust_id", "time_id"])
        .groupBy("channel_id", month_start("time_id").alias("month"))
        .agg(
            F.count("*").alias("sale_rows"),
            F.theta_sketch_agg("cust_id", SKETCH_LOG_SIZE).alias("buyers"),
        )
    )


def distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers per channel by month, year and all time."""
    level = F.when(F.grouping("month") == 0, "month").when(
        F.grouping("year") == 0, "year"
    )
    groupings = [["channel_id", "month"], ["channel_id", "year"], ["channel_id"]]
    buyers = F.theta_sketch_estimate(F.theta_union_agg("buyers", SKETCH_LOG_SIZE))
    return (
        sketches.withColumn("year", F.trunc("month", "year"))
        .groupingSets(groupings, "channel_id", "month", "year")
        .agg(
            level.otherwise("all").alias("time_level"),
            F.coalesce("month", "year").alias("period_start"),
            F.sum("sale_rows").alias("sale_rows"),
            buyers.alias("approx_buyers"),
        )
        .drop("month", "year")
    )


def amount_percentiles(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of sale amounts per category and year.

    Amounts are sketched as integer cents, so each estimate exactly matches an observed amount.
    """
    amounts = sales.select("prod_id", "time_id", "amount_sold").dropna()
    cents = (F.col("amount_sold") * 100).cast("long")
    sketch = F.kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE)

    def estimate_quantile(rank: float) -> Column:
        quantile_cents = F.kll_sketch_get_quantile_bigint(sketch, F.lit(rank))
        return (quantile_cents.cast("decimal(18,0)") / 100).cast("decimal(18,2)")

    return (
        lookup_join(
            amounts, products.select("prod_id", "prod_category"), "prod_id", "inner"
        )
        .groupBy("prod_category", F.year("time_id").cast("long").alias("sale_year"))
        .agg(
            F.count("*").alias("sale_rows"),
            *(
                estimate_quantile(rank).alias(name)
                for name, rank in PERCENTILES.items()
            ),
        )
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.01
) -> DataFrame:
    """Find values whose fraction of a column's non-null rows exceeds ``threshold``.

    The first pass uses a fixed number of counters per task to find candidates with no false
    negatives (Karp, Shenker and Papadimitriou, 2003). The second pass counts only the candidates.
    """
    candidates = df.freqItems(list(columns), threshold / 2).first()

    def build_entry(column: str, values: list) -> Column:
        key = F.when(F.col(column).isin(values), F.col(column)).alias("key_value")
        return F.struct(F.when(F.isnotnull(column), column).alias("column_name"), key)

    entries = df.select(F.inline(F.array(*map(build_entry, columns, candidates))))
    return (
        entries.groupBy(entries.columns)
        .agg(F.count("*").alias("approx_rows"))
        .withColumn(
            "filled_rows", F.sum("approx_rows").over(Window.partitionBy("column_name"))
        )
        .filter(F.col("approx_rows") > threshold * F.col("filled_rows"))
        .dropna(subset="key_value")
    )
