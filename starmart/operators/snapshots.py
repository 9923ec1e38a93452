"""Operators for full table snapshots: deduplication, change feeds, SCD2, upserts and as-of joins.

A *history* contains all snapshots of a table, identified by ``snapshot_date``. Windows over a key's
history run after ``deduplicate_by_keys``, so they contain at most one row per snapshot.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.frames import create_literal_df
from starmart.operators.joins import lookup_join
from starmart.storage.lake import SNAPSHOT_DATE, snapshot_dates


def latest_date(history_df: DataFrame) -> Column:
    """Return the maximum ``snapshot_date`` as a scalar subquery."""
    return history_df.select(F.max(SNAPSHOT_DATE)).scalar()


def get_latest_snapshot(history_df: DataFrame) -> DataFrame:
    """Return rows with the latest ``snapshot_date``, pruning partitions and row groups."""
    return history_df.filter(F.col(SNAPSHOT_DATE) == latest_date(history_df))


def deduplicate_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Keep the maximum row per key, comparing column by column with nulls lowest.

    Rows with a null key are dropped. The result does not depend on input row order.
    """
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated_df = (
        df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.max(F.struct(*value_cols)).alias("row"))
    )
    return deduplicated_df.select(*keys, "row.*").select(df.columns)


def get_latest_records(history_df: DataFrame, key: str) -> DataFrame:
    """Return the latest record for each key, breaking ties as in ``deduplicate_by_keys``."""
    date_first_df = history_df.select(
        SNAPSHOT_DATE, *history_df.drop(SNAPSHOT_DATE).columns
    )
    return deduplicate_by_keys(date_first_df, key).select(history_df.columns)


def with_adjacent_snapshot_dates(df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add the table's adjacent snapshot dates to each row as ``previous_date`` and ``next_date``.

    The broadcast side has one row per snapshot, so at most one row per day.
    """
    dates = snapshot_dates(history_df)
    schema = f"{SNAPSHOT_DATE} date, previous_date date, next_date date"
    timeline_df = create_literal_df(
        df.sparkSession, zip(dates, [None, *dates], [*dates[1:], None]), schema
    )
    return df.join(F.broadcast(timeline_df), SNAPSHOT_DATE)


def build_change_feed(history_df: DataFrame, key: str) -> DataFrame:
    """Build a change data feed by comparing each snapshot after the first with the previous one.

    Returns one row per ``snapshot_date`` and changed ``key``, with its ``change_type`` (insert,
    update or delete), the ``changed_columns`` for updates, and the ``before`` and ``after`` values
    as structs.
    """
    value_cols = [
        name for name in history_df.columns if name not in (key, SNAPSHOT_DATE)
    ]
    key_window = Window.partitionBy(key).orderBy(SNAPSHOT_DATE)
    current, previous = F.col("now"), F.col("earlier")
    in_previous_snapshot = F.lag(SNAPSHOT_DATE).over(key_window) == F.col(
        "previous_date"
    )
    is_retained = F.lead(SNAPSHOT_DATE).over(key_window).eqNullSafe(F.col("next_date"))
    comparison_df = (
        with_adjacent_snapshot_dates(
            deduplicate_by_keys(history_df, key, SNAPSHOT_DATE), history_df
        )
        .withColumn("now", F.struct(*value_cols))
        .withColumns(
            {
                "earlier": F.when(
                    in_previous_snapshot, F.lag(current).over(key_window)
                ),
                "stays": is_retained,
            }
        )
    )

    def build_change(
        change_type: str, date_col: str, before: Column, after: Column
    ) -> Column:
        fields = {SNAPSHOT_DATE: F.col(date_col), "change_type": F.lit(change_type)}
        fields |= {"before": before, "after": after}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    is_insert = F.col("previous_date").isNotNull() & previous.isNull()
    changes = F.array(
        F.when(is_insert, build_change("insert", SNAPSHOT_DATE, previous, current)),
        F.when(
            previous != current,
            build_change("update", SNAPSHOT_DATE, previous, current),
        ),
        F.when(
            ~F.col("stays"), build_change("delete", "next_date", current, F.lit(None))
        ),
    )
    before, after = F.col("before"), F.col("after")
    changed_cols = [
        F.when(~before[name].eqNullSafe(after[name]), name) for name in value_cols
    ]
    return comparison_df.select(key, F.inline(F.array_compact(changes))).withColumn(
        "changed_columns",
        F.when(F.col("change_type") == "update", F.concat_ws(",", *changed_cols)),
    )


def build_scd2(
    history_df: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 dimension, collapsing consecutive snapshots with equal ``tracked_cols``.

    ``version`` starts at 1 for each key. ``valid_from`` is the version's first snapshot date.
    ``valid_to`` is the snapshot date following its last, or null if the version ``is_current``.
    A version is also closed when its key is missing from a snapshot.
    """
    key_window = Window.partitionBy(key).orderBy(SNAPSHOT_DATE)
    tracked_values = F.struct(*tracked_cols)
    in_previous_snapshot = F.lag(SNAPSHOT_DATE).over(key_window) == F.col(
        "previous_date"
    )
    new_version_flag = F.when(
        in_previous_snapshot
        & (F.lag(tracked_values).over(key_window) == tracked_values),
        0,
    ).otherwise(1)
    return (
        with_adjacent_snapshot_dates(
            deduplicate_by_keys(history_df, key, SNAPSHOT_DATE), history_df
        )
        .withColumn("starts", new_version_flag)
        .withColumn("version", F.sum("starts").over(key_window))
        .groupBy(key, "version", *tracked_cols)
        .agg(
            F.min(SNAPSHOT_DATE).alias("valid_from"),
            F.max_by("next_date", SNAPSHOT_DATE).alias("valid_to"),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def merge_scd2(
    dimension_df: DataFrame,
    snapshot_df: DataFrame,
    snapshot_date: date,
    key: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Merge a snapshot into an SCD Type 2 dimension.

    The snapshot must not be older than any already merged. Current versions of changed or deleted
    keys are closed, and versions are inserted for new or changed keys. Merging the same date again
    first rolls back that date's changes, so a corrected snapshot replaces the original.
    """
    existing_df = dimension_df.filter(F.col("valid_from") < snapshot_date).withColumn(
        "valid_to", F.when(F.col("valid_to") < snapshot_date, F.col("valid_to"))
    )
    incoming_df = deduplicate_by_keys(snapshot_df, key).select(
        key, F.struct(*tracked_cols).alias("arrived")
    )
    is_current = F.col("valid_to").isNull()
    is_latest_version = F.col("version").eqNullSafe(
        F.max("version").over(Window.partitionBy(key))
    )
    is_unchanged = (
        F.isnotnull("version")
        & is_current
        & F.struct(*tracked_cols).eqNullSafe(F.col("arrived"))
    )
    existing_version = F.struct(
        "version",
        *tracked_cols,
        "valid_from",
        F.when(is_current & ~is_unchanged, snapshot_date)
        .otherwise(F.col("valid_to"))
        .alias("valid_to"),
    )
    new_version = F.struct(
        F.coalesce(F.col("version") + 1, F.lit(1)).alias("version"),
        *(F.col("arrived")[name].alias(name) for name in tracked_cols),
        F.lit(snapshot_date).alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
    )
    merged_versions = F.array(
        F.when(F.col("version").isNotNull(), existing_version),
        F.when(
            F.col("is_last") & F.col("arrived").isNotNull() & ~is_unchanged, new_version
        ),
    )
    return (
        existing_df.join(incoming_df, key, "full")
        .withColumn("is_last", is_latest_version)
        .select(key, F.inline(F.array_compact(merged_versions)))
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def upsert(
    dimension_df: DataFrame | None,
    snapshot_df: DataFrame,
    snapshot_date: date,
    key: str,
) -> DataFrame:
    """Upsert a snapshot into a dimension, keeping one row for every key ever seen.

    Each key takes the values from its latest snapshot, including nulls, along with ``first_seen``
    and ``last_seen`` dates. Snapshots can be replayed or merged out of order.
    """
    metadata_cols = {
        "first_seen": F.lit(snapshot_date),
        "last_seen": F.lit(snapshot_date),
        "is_arrival": F.lit(True),
    }
    candidates_df = snapshot_df.dropna(subset=key).withColumns(metadata_cols)
    if dimension_df is not None:
        existing_df = dimension_df.withColumn("is_arrival", F.lit(False))
        candidates_df = candidates_df.unionByName(
            existing_df.select(candidates_df.columns)
        )
    value_cols = [name for name in snapshot_df.columns if name != key]
    merged_df = candidates_df.groupBy(key).agg(
        F.max(F.struct("last_seen", "is_arrival", *value_cols)).alias("newest"),
        F.min("first_seen").alias("first_seen"),
    )
    return merged_df.select(key, "newest.*", "first_seen").select(
        *snapshot_df.columns, "first_seen", "last_seen"
    )


def replace_groups(
    existing_df: DataFrame | None, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Remove existing rows whose ``key`` is in ``incoming_df``, then append all incoming rows."""
    if existing_df is None:
        return incoming_df
    return lookup_join(
        existing_df, incoming_df.select(key).distinct(), key, "anti"
    ).unionByName(incoming_df)


def as_of_join(
    df: DataFrame, history_df: DataFrame, key: str, as_of_col: str
) -> DataFrame:
    """Join each row to its key's latest snapshot on or before the date in ``as_of_col``.

    ``history_df`` must have at most one row per key and ``snapshot_date``. Its rows are
    forward-filled across snapshots that lack the key, and a binary search of the snapshot dates
    finds the snapshot in effect on each date. This reduces the lookup to an equi-join.
    """
    dates = snapshot_dates(history_df) or [date.max]
    snapshot_index = F.col("_number")
    dates_array = F.lit(dates)
    search_steps = F.lit([2**n for n in reversed(range(len(dates).bit_length()))])

    def find_snapshot_index(date_col: str) -> Column:
        def advance_index(index: Column, step: Column) -> Column:
            is_on_or_before = F.try_element_at(dates_array, index + step) <= F.col(
                date_col
            )
            return F.when(is_on_or_before, index + step).otherwise(index)

        return F.aggregate(search_steps, F.lit(0), advance_index)

    next_index = F.lead(snapshot_index, 1, len(dates) + 1).over(
        Window.partitionBy(key).orderBy(snapshot_index)
    )
    forward_filled_df = (
        history_df.dropna(subset=key)
        .withColumn("_number", find_snapshot_index(SNAPSHOT_DATE))
        .withColumn("_until", next_index - 1)
        .select(
            *history_df.columns,
            F.explode(F.sequence(snapshot_index, "_until")).alias("_number"),
        )
    )
    indexed_df = df.withColumn("_number", find_snapshot_index(as_of_col))
    return lookup_join(indexed_df, forward_filled_df, [key, "_number"]).drop("_number")
