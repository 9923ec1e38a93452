"""The shop's date dimension, which is generated rather than extracted."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, date_parts, day_number_to_date, with_day

# The shop's calendar covers the leap year 2024, starting on the date of the first cart.
FIRST_DAY = date(2024, 1, 1)
CALENDAR_DAYS = 366


def generate_calendar(
    spark: SparkSession, start_date: date = FIRST_DAY, num_days: int = CALENDAR_DAYS
) -> DataFrame:
    """Generate one row per day: ``date_id``, ``date``, ``day``, ``month``, ``year``, ``quarter``."""
    if not 0 <= num_days <= (date.max - start_date).days + 1:
        raise ValueError(
            f"a calendar of {num_days} days from {start_date} cannot be made"
        )
    day_numbers = spark.range(1, num_days + 1, numPartitions=1)
    dates = day_numbers.select(
        day_number_to_date(start_date, F.col("id")).alias("date")
    )
    return dates.select(date_key("date").alias("date_id"), "date", *date_parts("date"))


def generate_covering_calendar(
    facts: DataFrame,
    date_column: str,
    start_date: date = FIRST_DAY,
    min_days: int = CALENDAR_DAYS,
) -> DataFrame:
    """Generate a calendar extended to the latest ``date_column`` value, ignoring years after 9999."""
    day_number = F.datediff(date_column, F.lit(start_date)) + 1
    valid_df = with_day(facts, date_column).filter(F.col(date_column) <= date.max)
    required_days = valid_df.agg(F.max(day_number)).first()[0] or 0
    return generate_calendar(
        facts.sparkSession, start_date, max(min_days, required_days)
    )
