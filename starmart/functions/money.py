"""Aggregations and ratios for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(38,2)"


def exact_sum(amount: Column | str) -> Column:
    """Sum a decimal column without rounding; null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def zero_if_null(total: Column | str) -> Column:
    """Replace a null monetary total with zero."""
    return F.coalesce(total, F.lit(0).cast(MONEY_TOTAL_TYPE))


def discount_pct(net: str, gross: str) -> Column:
    """Compute the discount percentage from ``gross`` to ``net``; null if ``gross`` is zero."""
    return (
        1 - F.try_divide(F.col(net).cast("double"), F.col(gross).cast("double"))
    ) * 100
