"""Date and TIMESTAMP_NTZ helpers. All expressions are independent of the session time zone."""

from collections.abc import Collection
from datetime import date, datetime, time
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampType

MILLIS_PER_DAY = 86_400_000


def day_sql(df: DataFrame, column: str) -> str:
    """Build SQL that converts a date, timestamp or epoch-millisecond column to a UTC date.

    Milliseconds are floored, so -1 maps to 1969-12-31. The expression is returned as a string so
    that it can also be used in view definitions.
    """
    data_type = df.select(column).schema[0].dataType
    if isinstance(data_type, TimestampType):
        millis = f"unix_millis(`{column}`)"
    elif isinstance(data_type, NumericType):
        millis = f"`{column}`"
    else:
        return f"CAST(`{column}` AS DATE)"
    return f"date_from_unix_date(try_cast(floor({millis} / {MILLIS_PER_DAY}) AS INT))"


def with_day(df: DataFrame, column: str) -> DataFrame:
    """Replace a date, timestamp or epoch-millisecond ``column`` with its UTC date."""
    return df.withColumn(column, F.expr(day_sql(df, column)))


def epoch_millis(day: Column | str) -> Column:
    """Convert a date to epoch milliseconds at the start of that day in UTC."""
    return F.unix_date(day).cast("long") * MILLIS_PER_DAY


def timestamp(value: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal. Plain ``F.lit`` would apply the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def midnight(day: date) -> datetime:
    """Return the start of ``day``, truncating any time component."""
    return datetime(day.year, day.month, day.day)


def on_days(column: str, days: Collection[date | None]) -> Column:
    """Build a predicate for timestamps on ``days``, using ranges to allow Parquet pushdown."""
    conditions = [f"`{column}` IS NULL" if None in days else "false"]
    indexed_days = enumerate(sorted(day for day in days if day))
    for _, entries in groupby(
        indexed_days, lambda entry: entry[1].toordinal() - entry[0]
    ):
        consecutive_days = [day for _, day in entries]
        start = midnight(consecutive_days[0])
        end = datetime.combine(consecutive_days[-1], time.max)
        conditions.append(
            f"`{column}` >= TIMESTAMP_NTZ '{start}' AND `{column}` <= TIMESTAMP_NTZ '{end}'"
        )
    return F.expr(" OR ".join(conditions))


def month_start(column: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(column), "month")


def date_key(day: Column | str) -> Column:
    """Convert a date to a YYYYMMDD integer key, such as 20240229."""
    return F.year(day).cast("long") * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def date_parts(day: Column | str) -> list[Column]:
    """Extract ``day``, ``month``, ``year`` and ``quarter`` columns from a date."""
    extractors = {
        "day": F.dayofmonth,
        "month": F.month,
        "year": F.year,
        "quarter": F.quarter,
    }
    return [
        extract(day).cast("long").alias(name) for name, extract in extractors.items()
    ]


def day_number_to_date(origin: date, day_number: Column) -> Column:
    """Convert a day number to a date, with ``origin`` as day 1; null outside years 1 to 9999."""
    in_range = day_number.between(
        (date.min - origin).days + 1, (date.max - origin).days + 1
    )
    return F.date_add(F.lit(origin), F.when(in_range, day_number).cast("int") - 1)
