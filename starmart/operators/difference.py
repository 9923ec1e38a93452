"""Diff tables that have no primary key. Comparisons are null-safe and count duplicate rows."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import create_literal_df
from starmart.operators.repeat import repeat_rows

COUNT_DIFF = "_surplus"
HASH_BUCKETS = 4096

# One or more column expressions that split a table into a small number of partitions.
PartitionSpec = Column | Sequence[Column]


@dataclass(frozen=True)
class TableDiff:
    """Row counts of two tables and the rows left unmatched after matching equal rows one to one.

    ``left_over`` lists each unmatched row once. Its ``COUNT_DIFF`` is the row's count in the first
    table minus its count in the second.
    """

    first_rows: int
    second_rows: int
    left_over: DataFrame


@dataclass(frozen=True)
class PartitionChecksums:
    """A table's per-partition row counts and checksums, with the schema of the hashed columns."""

    dtypes: list[tuple[str, str]]
    totals: dict[tuple, tuple[int, Decimal]]

    @property
    def rows(self) -> int:
        return sum(count for count, _ in self.totals.values())


def row_checksum(columns: Sequence[str]) -> Column:
    """Return a row hash, cast to decimal so it can be summed without overflow."""
    return _row_hash(columns).cast("decimal(20,0)")


def compute_checksums(df: DataFrame, partition_by: PartitionSpec) -> PartitionChecksums:
    """Compute partition checksums in one scan, for reuse in diffs with the same ``partition_by``."""
    return _checksums_by_sign(df.withColumn(COUNT_DIFF, F.lit(1)), partition_by, [1])[1]


def difference(
    first: DataFrame,
    second: DataFrame,
    partition_by: PartitionSpec | None = None,
    first_checksums: PartitionChecksums | None = None,
    second_checksums: PartitionChecksums | None = None,
) -> TableDiff:
    """Diff two tables, matching rows on all columns of ``first``.

    To avoid a full shuffle, the tables are first compared by row count and checksum per partition.
    Only mismatched partitions are then compared row by row. ``partition_by`` must have low
    cardinality and defaults to a bucket of the row hash.

    Precomputed checksums must use the same ``partition_by``. They skip that table's checksum scan
    if they cover the same columns and types as the current comparison.
    """
    columns = first.columns
    count_diff = F.col(COUNT_DIFF)
    partition_by = (
        F.pmod(_row_hash(columns), HASH_BUCKETS)
        if partition_by is None
        else partition_by
    )
    signed_df = first.withColumn(COUNT_DIFF, F.lit(1)).unionByName(
        second.select(columns).withColumn(COUNT_DIFF, F.lit(-1))
    )
    precomputed = {1: first_checksums, -1: second_checksums}
    dtypes = signed_df.drop(COUNT_DIFF).dtypes
    if signs_to_scan := [
        sign
        for sign, cached in precomputed.items()
        if not cached or cached.dtypes != dtypes
    ]:
        computed = _checksums_by_sign(signed_df, partition_by, signs_to_scan)
        first_checksums, second_checksums = computed.get(
            1, first_checksums
        ), computed.get(-1, second_checksums)
    mismatched_keys = {
        key
        for key, _ in first_checksums.totals.items() ^ second_checksums.totals.items()
    }
    grouped = _filter_partitions(signed_df, partition_by, mismatched_keys).groupBy(
        columns
    )
    net_counts = grouped.agg(F.sum(count_diff).alias(COUNT_DIFF))
    return TableDiff(
        first_checksums.rows, second_checksums.rows, net_counts.filter(count_diff != 0)
    )


def drop_approximate_matches(
    unmatched_df: DataFrame, approx_columns: Sequence[str], tolerance: float
) -> DataFrame:
    """Drop pairs of ``TableDiff`` rows that differ only by rounding error in ``approx_columns``.

    Two values match if ``abs(a - b) <= tolerance * max(1, abs(a), abs(b))``. The remaining columns
    should form a key, such as an aggregate's grouping columns, because all rows that share their
    values are matched in a single task.
    """
    approx_values = F.struct(*approx_columns)
    count_diff = F.col(COUNT_DIFF)

    def collect_side(sign: int) -> Column:
        repeated = F.array_repeat(approx_values, (sign * count_diff).cast("int"))
        return F.sort_array(F.flatten(F.collect_list(repeated)))

    def is_close(a: Column, b: Column) -> Column:
        scale = F.greatest(F.lit(1), F.abs(a), F.abs(b))
        return a.eqNullSafe(b) | (F.abs(a - b) / scale <= tolerance)

    def remove_first_match(rows: Column, other: Column) -> Column:
        matches = F.transform(
            rows,
            lambda r: reduce(and_, (is_close(r[c], other[c]) for c in approx_columns)),
        )
        return F.filter(
            rows, lambda _, index: index + 1 != F.array_position(matches, True)
        )

    def collect_unmatched(sign: int) -> Column:
        remaining = F.aggregate(
            collect_side(-sign), collect_side(sign), remove_first_match
        )
        return F.transform(
            remaining, lambda row: row.withField(COUNT_DIFF, F.lit(sign).cast("long"))
        )

    exact_columns = [
        name
        for name in unmatched_df.columns
        if name not in (*approx_columns, COUNT_DIFF)
    ]
    groups = unmatched_df.groupBy(exact_columns).agg(
        F.concat(collect_unmatched(1), collect_unmatched(-1)).alias("_unpaired")
    )
    return groups.select(*exact_columns, F.inline("_unpaired")).select(
        unmatched_df.columns
    )


def find_missing_rows(
    source: DataFrame,
    target: DataFrame,
    partition_by: PartitionSpec,
    ignored_columns: Sequence[str] = (),
    source_checksums: PartitionChecksums | None = None,
    target_checksums: PartitionChecksums | None = None,
) -> DataFrame:
    """Return the ``source`` rows missing from ``target``, searching only mismatched partitions.

    Equivalent to ``source.exceptAll(target)``, but avoids generating all duplicates of a row in one
    task. ``ignored_columns`` are not compared. If source rows differ only in those columns, the
    returned rows take the maximum of their values, compared as a struct. Precomputed checksums must
    use the same ``partition_by``.
    """
    compared_df = source.drop(*ignored_columns)
    missing_df = difference(
        compared_df, target, partition_by, source_checksums, target_checksums
    ).left_over
    if passthrough_columns := [
        name for name in source.columns if name not in compared_df.columns
    ]:
        join_key = F.struct(*compared_df.columns).alias("_key")
        missing_keys = missing_df.select(join_key, COUNT_DIFF)
        matched = source.select(
            join_key, F.struct(*passthrough_columns).alias("_rest")
        ).join(missing_keys, "_key")
        deduplicated = matched.groupBy("_key", COUNT_DIFF).agg(
            F.max("_rest").alias("_rest")
        )
        missing_df = deduplicated.select("_key.*", "_rest.*", COUNT_DIFF)
    return repeat_rows(missing_df, F.col(COUNT_DIFF), "_copy").select(source.columns)


def _partition_columns(partition_by: PartitionSpec) -> Sequence[Column]:
    return [partition_by] if isinstance(partition_by, Column) else partition_by


def _checksums_by_sign(
    signed_df: DataFrame, partition_by: PartitionSpec, signs: list[int]
) -> dict[int, PartitionChecksums]:
    """Compute partition checksums for each ``COUNT_DIFF`` value in ``signs``, in a single job."""
    data_df = signed_df.drop(COUNT_DIFF)
    grouped = signed_df.filter(F.col(COUNT_DIFF).isin(signs)).groupBy(
        COUNT_DIFF, *_partition_columns(partition_by)
    )
    checksums_df = grouped.agg(F.count("*"), F.sum(row_checksum(data_df.columns)))
    totals = {sign: {} for sign in signs}
    for sign, *key, count, checksum in checksums_df.collect():
        totals[sign][tuple(key)] = count, checksum
    return {sign: PartitionChecksums(data_df.dtypes, totals[sign]) for sign in signs}


def _filter_partitions(
    df: DataFrame, partition_by: PartitionSpec, keys: Collection[tuple]
) -> DataFrame:
    """Filter ``df`` to the partitions in ``keys``. No data is scanned if ``keys`` is empty."""
    key_columns = [
        column.alias(f"_part{index}")
        for index, column in enumerate(_partition_columns(partition_by))
    ]
    keys_df = create_literal_df(
        df.sparkSession, keys, df.select(key_columns).schema.toNullable().toDDL()
    )
    # Compare as structs to make the join null-safe.
    join_condition = F.struct(*key_columns) == F.struct(*keys_df.columns)
    return df.join(F.broadcast(keys_df), join_condition, "semi").filter(
        F.lit(bool(keys))
    )


def _row_hash(columns: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so also hash a null flag for each column.
    return F.xxhash64(*columns, *map(F.isnull, columns))
