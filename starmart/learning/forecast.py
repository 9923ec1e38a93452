"""Forecast daily revenue per channel a month ahead as level * weekday factor * seasonal factor.

The factors are pooled across channels. All estimates are medians, making them robust to spikes,
outages and outlier sales. After the first aggregation, each DataFrame has at most one row per day
and channel.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import midnight, timestamp
from starmart.functions.money import exact_sum, zero_if_null
from starmart.storage.scratch import materialize

LEVEL_DAYS = 91
SEASON_HALF_WIDTH_DAYS = 5


def forecast_channels(
    sales: DataFrame, channels: DataFrame, start: date, horizon_days: int
) -> DataFrame:
    """Forecast daily revenue for ``horizon_days`` from ``start``, per channel with prior sales.

    ``forecast_sold`` is fitted only on sales before ``start``. ``baseline_sold`` is a seasonal
    naive forecast that repeats the week before ``start``, and ``actual_sold`` is observed revenue.
    """
    day, sold = F.col("day"), F.col("sold")
    sales_in_range = sales.filter(
        F.col("time_id") < timestamp(midnight(start + timedelta(horizon_days)))
    )
    by_channel_day = sales_in_range.groupBy(
        "channel_id", F.datediff("time_id", F.lit(start)).alias("day")
    )
    revenue = by_channel_day.agg(zero_if_null(exact_sum("amount_sold")).alias("sold"))
    revenue = materialize(revenue.join(channels, "channel_id", "semi"))

    history = revenue.filter(day < 0)
    daily_totals = _with_weekday(
        history.groupBy(day).agg(F.sum(sold).cast("double").alias("sold"))
    )
    weekday_factors = _weekday_factors(daily_totals)
    season_factors = _season_factors(
        daily_totals.join(weekday_factors, "weekday"), start, horizon_days
    )

    day_offsets = F.explode(
        F.sequence(F.lit(-LEVEL_DAYS), F.lit(horizon_days - 1))
    ).alias("day")
    first_sale_days = history.groupBy("channel_id").agg(F.min(day).alias("first_day"))
    date_spine = (
        _with_weekday(first_sale_days.select("*", day_offsets))
        .join(revenue, ["channel_id", "day"], "left")
        .join(weekday_factors, "weekday", "left")
        .join(season_factors, "day", "left")
        .withColumn("sold", zero_if_null(sold))
        .fillna(1.0, ["weekday_factor", "season_factor"])
    )

    channel_window = Window.partitionBy("channel_id")
    weekday_window = Window.partitionBy("channel_id", "weekday")
    adjusted_revenue = F.when(
        day.between(F.col("first_day"), -1), sold / F.col("weekday_factor")
    )
    level = F.greatest(F.median(adjusted_revenue).over(channel_window), F.lit(0.0))
    return date_spine.select(
        "channel_id",
        F.date_add(F.lit(start), day).alias("sale_date"),
        sold.alias("actual_sold"),
        F.max(F.when(day.between(-7, -1), sold))
        .over(weekday_window)
        .alias("baseline_sold"),
        (level * F.col("weekday_factor") * F.col("season_factor")).alias(
            "forecast_sold"
        ),
    ).filter(F.col("sale_date") >= start)


def _with_weekday(df: DataFrame) -> DataFrame:
    return df.withColumn("weekday", F.pmod("day", F.lit(7)))


def _weekday_factors(daily_totals: DataFrame) -> DataFrame:
    """Compute each weekday's median ratio to the weekly mean, using days with positive revenue."""
    week_window = Window.partitionBy(F.floor(F.col("day") / 7))
    ratios = daily_totals.filter("sold > 0").withColumn(
        "ratio", F.col("sold") / F.avg("sold").over(week_window)
    )
    return ratios.groupBy("weekday").agg(
        F.round(F.median("ratio"), 9).alias("weekday_factor")
    )


def _season_factors(
    daily_totals: DataFrame, start: date, horizon_days: int
) -> DataFrame:
    """Compute the median lift over the preceding level around each forecast date in past years."""
    day = F.col("day")
    years_back = F.col("years_back")
    shift_days = F.datediff(F.lit(start), F.add_months(F.lit(start), -12 * years_back))
    adjusted_revenue = F.greatest(F.col("sold"), F.lit(0.0)) / F.col("weekday_factor")
    historical_level = F.median(F.when(day < 0, F.col("adjusted"))).over(
        Window.partitionBy(years_back)
    )
    smoothing_days = F.sequence(
        day - SEASON_HALF_WIDTH_DAYS, day + SEASON_HALF_WIDTH_DAYS
    )
    max_years_back = F.ceil((horizon_days + SEASON_HALF_WIDTH_DAYS - day) / 365).cast(
        "int"
    )
    return (
        daily_totals.withColumn(
            "years_back", F.explode(F.sequence(F.lit(1), max_years_back))
        )
        .select(
            years_back,
            (day + shift_days).alias("day"),
            adjusted_revenue.alias("adjusted"),
        )
        .filter(day.between(-LEVEL_DAYS, horizon_days + SEASON_HALF_WIDTH_DAYS))
        .withColumn("lift", F.try_divide("adjusted", historical_level))
        .select(F.explode(smoothing_days).alias("day"), "lift")
        .groupBy(day)
        .agg(F.median("lift").alias("season_factor"))
    )
