"""Streaming jobs for sales data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from starmart.functions.dates import month_start, on_days
from starmart.functions.money import exact_sum
from starmart.operators.joins import split_by_bloom_filter
from starmart.operators.skew import rebalance_for_partitioned_write
from starmart.plans.sales.late_rows import first_run_date
from starmart.plans.sales.models import DIMENSION_KEYS
from starmart.plans.sales.validation import (
    UNKNOWN_STATUS,
    has_null_key,
    find_unknown_keys,
)
from starmart.storage.files import Location
from starmart.storage.versioned import MergedTable, VersionedTable
from starmart.streaming.job import StreamJob, merge_sums

SALE_COLUMNS = (
    "prod_id bigint, cust_id bigint, time_id timestamp_ntz, channel_id bigint, promo_id bigint, "
    "quantity_sold decimal(18,2), amount_sold decimal(18,2)"
)
POSTING_COLUMNS = f"{SALE_COLUMNS}, committed_at timestamp_ntz"
INACTIVITY_DAYS = 30


class SalesIngest(StreamJob):
    """Append every row exactly once with a ``sale_date``, including late and undated rows."""

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        sales = stream.withColumn("sale_date", F.to_date("time_id"))
        return sales.writeStream.format("parquet").option(
            "path", (self.root / "fct_sales").path
        )

    def result(self) -> DataFrame:
        return self.spark.read.parquet((self.root / "fct_sales").path)


def _sale_month_label() -> Column:
    return F.coalesce(month_start("time_id").cast("string"), F.lit("undated"))


class SalesDeduplicator(StreamJob):
    """Deduplicate sales, regardless of how far apart the duplicates arrive.

    Keeping every sale in the state store would duplicate the whole table there. Instead, each batch
    is compared with the existing sales for its dates, which is cheap because the table is
    partitioned by month and sorted by time. Only existing rows that pass a Bloom filter built from
    the batch are shuffled. Each batch writes its own partitions, so a replay overwrites them.
    """

    def __init__(self, root: Location):
        super().__init__(root)
        self._table = root / "sales"

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        sales = stream.select(StructType.fromDDL(SALE_COLUMNS).names)
        return sales.writeStream.foreachBatch(self._add)

    def result(self) -> DataFrame:
        return self._read(self._table).drop("sale_month", "batch_id")

    def _read(self, *locations: Location) -> DataFrame:
        reader = self.spark.read.schema(
            f"{SALE_COLUMNS}, sale_month string, batch_id bigint"
        )
        return reader.option("basePath", self._table.path).parquet(
            *(loc.path for loc in locations)
        )

    def possible_repeats(self, batch: DataFrame) -> DataFrame | None:
        """Return existing sales that ``batch`` may duplicate, or None if all its months are new."""
        month_by_date = dict(
            batch.select(F.to_date("time_id"), _sale_month_label()).distinct().collect()
        )
        if not (
            months := set(self._table.names("sale_month=")).intersection(
                month_by_date.values()
            )
        ):
            return None
        existing = self._read(
            *(self._table / f"sale_month={month}" for month in months)
        )
        candidates, _ = split_by_bloom_filter(
            existing.filter(on_days("time_id", month_by_date)), batch, batch.columns
        )
        return candidates.drop("sale_month")

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        sales = batch.withColumn("batch_id", F.lit(batch_id))
        month = _sale_month_label()
        if (candidates := self.possible_repeats(batch)) is not None:
            sales = sales.unionByName(candidates.filter(F.col("batch_id") < batch_id))
        first_seen = sales.groupBy(batch.columns).agg(
            F.min("batch_id").alias("batch_id")
        )
        new_sales = first_seen.filter(F.col("batch_id") == batch_id).withColumn(
            "sale_month", month
        )
        rebalanced = rebalance_for_partitioned_write(
            new_sales, "sale_month", batch.withColumn("sale_month", month)
        )
        partition_cols = ["sale_month", "batch_id"]
        writer = rebalanced.sortWithinPartitions(
            *partition_cols, "time_id"
        ).write.partitionBy(partition_cols)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._table.path, "overwrite"
        )


class ChannelDailyRevenue(StreamJob):
    """Aggregate revenue by day and channel description. Late sales update their original date.

    The state holds one row per day and channel ID. Descriptions are joined after aggregation, so
    individual sales are never joined.
    """

    state_partitions = 4

    def __init__(self, root: Location, channels: DataFrame):
        super().__init__(root)
        self._channels = channels
        self._revenue = VersionedTable(root / "revenue")

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        totals = (
            stream.dropna(subset=["time_id", "channel_id"])
            .groupBy(F.to_date("time_id").alias("sale_date"), "channel_id")
            .agg(F.count("*").alias("rows"), F.sum("amount_sold").alias("sold"))
        )
        return totals.writeStream.outputMode("complete").foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self._revenue.read()

    def _store(self, totals: DataFrame, _batch_id: int) -> None:
        # Spark commits state as the batch is computed, so fully materialize it even on a replay.
        totals.persist().count()
        grouped = totals.join(self._channels, "channel_id").groupBy(
            "sale_date", "channel_desc"
        )
        measures = F.sum("rows").alias("sale_rows"), exact_sum("sold").alias(
            "total_sold"
        )
        try:
            self._revenue.write(grouped.agg(*measures))
        finally:
            totals.unpersist()


class QualityMonitor(StreamJob):
    """Count sales per commit date that have null keys, have unknown keys or missed their run."""

    def __init__(self, root: Location, dimensions: Mapping[str, DataFrame]):
        super().__init__(root)
        self._dimensions = dimensions
        self._counts = VersionedTable(root / "counts")

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._add)

    def result(self) -> DataFrame:
        return self._counts.read()

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        is_late = first_run_date("committed_at") > F.date_add(F.to_date("time_id"), 1)
        sales = batch.withColumn("commit_date", F.to_date("committed_at"))

        def count_unknown_keys(table: str) -> DataFrame:
            dimension = self._dimensions[table]
            key = DIMENSION_KEYS[table]
            counts = find_unknown_keys(sales, dimension, key, "commit_date")
            return counts.select(
                "commit_date", F.col("count").alias(f"{UNKNOWN_STATUS[table]}s")
            )

        base_counts = sales.groupBy("commit_date").agg(
            F.count("*").alias("sale_rows"),
            F.count_if(has_null_key()).alias("null_keys"),
            *(F.lit(0).alias(f"{status}s") for status in UNKNOWN_STATUS.values()),
            F.count_if(is_late).alias("late_rows"),
        )
        partial_counts = [base_counts, *map(count_unknown_keys, UNKNOWN_STATUS)]
        self._counts.write(
            merge_sums(partial_counts, "commit_date", self._counts), batch_id
        )


def merge_spells(spells: DataFrame, quiet_days: int = INACTIVITY_DAYS) -> DataFrame:
    """Merge each customer's sessions (spells) that overlap or are at most ``quiet_days`` apart.

    Sessions that start in the same ``quiet_days``-wide bucket always merge, so they are
    pre-aggregated. This limits each window partition to about a dozen rows per year, even for a
    hot key such as a walk-in account.
    """

    def aggregate_sessions(df: DataFrame, group_col: str) -> DataFrame:
        totals = df.groupBy("cust_id", group_col).agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("sale_rows").alias("sale_rows"),
            exact_sum("total_sold").alias("total_sold"),
        )
        return totals.drop(group_col)

    time_bucket = F.floor(F.unix_date(F.to_date("spell_start")) / quiet_days)
    window = Window.partitionBy("cust_id").orderBy("spell_start")
    previous_end = F.max("spell_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = F.col("spell_start") <= previous_end + F.expr(
        f"INTERVAL {24 * quiet_days} HOURS"
    )
    sessionized = (
        aggregate_sessions(spells.withColumn("stretch", time_bucket), "stretch")
        .withColumn("starts", F.when(is_continuation, 0).otherwise(1))
        .withColumn("spell", F.sum("starts").over(window))
    )
    return aggregate_sessions(sessionized, "spell")


class CustomerSessions(StreamJob):
    """Sessionize sales by customer. A late sale can merge two existing sessions of any age."""

    def __init__(self, root: Location):
        super().__init__(root)
        self._spells = MergedTable(root / "spells", ["cust_id"], merge_spells)

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        single_sale_sessions = stream.dropna(subset=["cust_id", "time_id"]).select(
            "cust_id",
            F.col("time_id").alias("spell_start"),
            F.col("time_id").alias("spell_end"),
            F.lit(1).alias("sale_rows"),
            F.col("amount_sold").alias("total_sold"),
        )
        return single_sale_sessions.writeStream.foreachBatch(self._spells.add)

    def result(self) -> DataFrame:
        return self._spells.read()
