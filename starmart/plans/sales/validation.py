"""Pre-load checks on sales: referential integrity, null measures and daily volume anomalies."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import fits_broadcast, rebalance_for_write
from starmart.operators.joins import lookup_join
from starmart.plans.loading import replace_all
from starmart.plans.sales.models import DIMENSION_KEYS
from starmart.plans.steps import parallel_map
from starmart.storage.scratch import materialize
from starmart.storage.warehouse import Schema

VALID = "valid"
# Status assigned when a key is missing from each dimension, in evaluation order.
UNKNOWN_STATUS = {
    "products": "unknown_product",
    "customers": "unknown_customer",
    "times": "unknown_time",
    "channels": "unknown_channel",
}
BASELINE_WEEKS = 8


def has_null_key() -> Column:
    return reduce(or_, (F.col(key).isNull() for key in DIMENSION_KEYS.values()))


def find_unknown_keys(
    sales: DataFrame, dimension: DataFrame, join_key: str, *group_cols: str
) -> DataFrame:
    """Return non-null keys missing from ``dimension``, with a sales ``count`` per key and group."""
    return (
        sales.dropna(subset=join_key)
        .groupBy(join_key, *group_cols)
        .count()
        .join(dimension, join_key, "anti")
    )


def with_validation_status(
    sales: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a ``status`` column holding each sale's first failed check, or ``valid``.

    Unknown keys are computed first, from one column per dimension. They are usually few enough to
    broadcast even when the dimension is too large, which avoids shuffling sales for each dimension.
    Otherwise the result is materialized, so it is cheap to reread in either case.
    """

    def materialize_unknown_keys(table: str) -> DataFrame:
        return materialize(
            find_unknown_keys(sales, dimensions[table], DIMENSION_KEYS[table])
        )

    unknown_keys = parallel_map(
        sales.sparkSession, materialize_unknown_keys, UNKNOWN_STATUS
    )
    flagged_df = sales
    status = F.when(has_null_key(), "null_key")
    for table, error_status in UNKNOWN_STATUS.items():
        join_key = DIMENSION_KEYS[table]
        flagged_df = lookup_join(
            flagged_df,
            unknown_keys[table].toDF(join_key, error_status),
            join_key,
            keys_like=sales,
        )
        status = status.when(F.isnotnull(error_status), error_status)
    status = status.when(
        F.isnull("quantity_sold") | F.isnull("amount_sold"), "null_measure"
    )
    validated_df = flagged_df.select(
        *sales.columns, status.otherwise(VALID).alias("status")
    )
    return (
        validated_df
        if all(map(fits_broadcast, unknown_keys.values()))
        else materialize(validated_df)
    )


def quarantine_invalid(
    sales: DataFrame, dimensions: Mapping[str, DataFrame], schema: Schema
) -> tuple[DataFrame, DataFrame]:
    """Write valid sales to ``sales_clean`` and the rest, with status, to ``sales_quarantine``."""
    validated_df = with_validation_status(sales, dimensions)
    tables = {
        "sales_clean": validated_df.filter(F.col("status") == VALID).drop("status"),
        "sales_quarantine": rebalance_for_write(
            validated_df.filter(F.col("status") != VALID)
        ),
    }
    written_tables = replace_all(schema, tables)
    return written_tables["sales_clean"], written_tables["sales_quarantine"]


def detect_volume_anomalies(sales: DataFrame, times: DataFrame) -> DataFrame:
    """Classify the sales volume of each calendar day up to the last sale.

    The baseline is the median volume of the same weekday in previous weeks. More than twice the
    baseline is a ``spike`` and less than half is a ``drop``, suggesting a duplicate or missed load.
    The calendar's first weeks have no baseline and are ``unknown``.
    """
    sale_date = F.col("sale_date")
    weeks_back = F.col("weeks_back")
    row_count = F.col("sale_rows")
    baseline = F.col("baseline")
    daily_volumes = (
        sales.dropna(subset="time_id")
        .groupBy(F.to_date("time_id").alias("day"))
        .count()
    )
    calendar_dates = times.select(F.to_date("time_id").alias("sale_date")).distinct()
    first_date_with_baseline = calendar_dates.select(
        F.date_add(F.min(sale_date), 7 * BASELINE_WEEKS)
    ).scalar()
    volume = F.zeroifnull("count")
    volumes_with_baseline = (
        calendar_dates.filter(sale_date <= daily_volumes.select(F.max("day")).scalar())
        .withColumn(
            "weeks_back", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_WEEKS)))
        )
        .join(
            daily_volumes, F.col("day") == F.date_sub(sale_date, 7 * weeks_back), "left"
        )
        .groupBy(sale_date)
        .agg(
            F.max(F.when(weeks_back == 0, volume)).alias("sale_rows"),
            F.median(F.when(weeks_back > 0, volume)).alias("baseline"),
        )
        .withColumn("baseline", F.when(sale_date >= first_date_with_baseline, baseline))
    )
    verdict = (
        F.when(baseline.isNull(), "unknown")
        .when(row_count > 2 * baseline, "spike")
        .when(row_count < baseline / 2, "drop")
        .otherwise("normal")
    )
    return volumes_with_baseline.withColumn("verdict", verdict)


def add_inferred_customers(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Add an inferred member, flagged ``is_inferred``, for each customer ID found only in sales.

    Every sale with a customer ID then matches exactly one row. Inferred members are recomputed on
    each load, so a late-arriving customer record replaces its placeholder.
    """
    first_referenced_at = F.min("committed_at").alias("first_referenced_at")
    referenced_customers = (
        sales.dropna(subset="cust_id").groupBy("cust_id").agg(first_referenced_at)
    )
    source_customers = customers.withColumn("is_inferred", F.lit(False))
    return source_customers.join(referenced_customers, "cust_id", "full").fillna(
        True, "is_inferred"
    )
