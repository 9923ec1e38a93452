"""A date-partitioned Parquet table that supports overwriting selected days."""

import json
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.dates import month_start
from starmart.operators.skew import rebalance_for_partitioned_write
from starmart.storage.files import Location, MissingDataError
from starmart.storage.state import JsonState

_PERIOD = "period"
# The directory name Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionedTable:
    """A Parquet table partitioned as ``period=<first day>``, by month or, if ``daily``, by day.

    Replacing days rewrites only the partitions that contain them. Spark does not overwrite multiple
    partitions atomically, so their new contents are fully staged first. If the swap is interrupted,
    reads use the staged data and the next write completes the swap. New rows may add columns, which
    are null in existing rows.
    """

    def __init__(self, root: Location, time_column: str, daily: bool = False):
        self._spark = root.spark
        self._day = F.to_date(time_column)
        self._period = self._day if daily else month_start(time_column)
        self._daily = daily
        self._data = root / "data"
        self._schema = JsonState(self._data, "_schema")
        self._staged = root / "staged"
        self._staged_periods = self._staged / "_periods.json"
        self._swapped = self._staged / "_swapped"

    def exists(self) -> bool:
        return self._schema.read() is not None

    def read(self) -> DataFrame:
        return self._rows().drop(_PERIOD)

    def last_day(self) -> date | None:
        """Return the latest date in the table, read from its last non-empty partition."""
        for period in sorted(
            {*self._periods(), *self._unswapped_periods()} - {None}, reverse=True
        ):
            day = (
                self._rows()
                .filter(F.col(_PERIOD) == period)
                .agg(F.max(self._day))
                .first()[0]
            )
            if day:
                return day
        return None

    def replace_all(self, df: DataFrame) -> None:
        if self.exists():
            self._replace(F.lit(True), [*self._settled(), None], df)
            return
        rebalanced_df = rebalance_for_partitioned_write(
            df.withColumn(_PERIOD, self._period), _PERIOD
        )
        self._overwrite(rebalanced_df, "static")
        self._schema.save(rebalanced_df.schema.jsonValue())

    def replace_from(self, first_day: date, df: DataFrame) -> None:
        """Overwrite the rows on or after ``first_day`` with the rows of ``df`` in that range."""
        periods = [
            period for period in self._settled() if period >= self._start_of(first_day)
        ]
        self._replace(self._day >= first_day, periods, df)

    def replace_days(self, days: Collection[date], df: DataFrame) -> None:
        """Overwrite the rows for ``days`` with the rows of ``df`` for those days."""
        periods = set(self._settled()) & {self._start_of(day) for day in days}
        self._replace(self._day.isin(list(days)), sorted(periods), df)

    def _replace(
        self, predicate: Column, periods: list[date | None], df: DataFrame
    ) -> None:
        retained_df = self._rows().filter(F.col(_PERIOD).isin(periods) & ~predicate)
        incoming_df = df.filter(predicate).withColumn(_PERIOD, self._period)
        staged_df = retained_df.unionByName(incoming_df, allowMissingColumns=True)
        rebalance_for_partitioned_write(staged_df, _PERIOD).write.mode(
            "overwrite"
        ).parquet(self._staged.path)
        if staged_df.dtypes != retained_df.dtypes:
            self._schema.save(staged_df.schema.jsonValue())
        self._staged_periods.write_text(json.dumps(periods, default=str))
        self._swap()

    def _swap(self) -> None:
        if not self._is_swap_due():
            return
        staged_df = self._read(self._staged)
        non_empty_periods = self._filled_periods()
        self._overwrite(staged_df, "dynamic")
        for period in self._replaced_periods() - non_empty_periods:
            partition_dir = self._data / f"{_PERIOD}={period or _NULL_PARTITION}"
            staged_df.drop(_PERIOD).limit(0).write.mode("overwrite").parquet(
                partition_dir.path
            )
        self._swapped.write_text("")

    def _overwrite(self, df: DataFrame, mode: str) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", mode)
        writer.partitionBy(_PERIOD).parquet(self._data.path)

    def _rows(self) -> DataFrame:
        stored_df = self._read(self._data)
        if not self._is_swap_due():
            return stored_df
        periods = self._unswapped_periods()
        period_col = F.col(_PERIOD)
        is_stale = F.when(period_col.isNull(), None in periods).otherwise(
            period_col.isin(periods - {None})
        )
        return stored_df.filter(~is_stale).unionByName(self._read(self._staged))

    def _read(self, folder: Location) -> DataFrame:
        if not (schema := self._schema.read()):
            raise MissingDataError(f"nothing has been written to {self._data.path}")
        return self._spark.read.schema(StructType.fromJson(schema)).parquet(folder.path)

    def _start_of(self, day: date) -> date:
        return day if self._daily else day.replace(day=1)

    def _periods(self) -> list[date]:
        names = self._data.names(f"{_PERIOD}=")
        return [date.fromisoformat(name) for name in names if name[0].isdigit()]

    def _settled(self) -> list[date]:
        """Complete any pending swap and return the stored periods."""
        self._swap()
        return self._periods()

    def _is_swap_due(self) -> bool:
        return self._staged_periods.exists() and not self._swapped.exists()

    def _replaced_periods(self) -> set[date | None]:
        raw_periods = json.loads(self._staged_periods.read_text())
        return {period and date.fromisoformat(period) for period in raw_periods}

    def _filled_periods(self) -> set[date | None]:
        return {
            period
            for (period,) in self._read(self._staged)[[_PERIOD]].distinct().collect()
        }

    def _unswapped_periods(self) -> set[date | None]:
        return (
            self._replaced_periods() | self._filled_periods()
            if self._is_swap_due()
            else set()
        )
