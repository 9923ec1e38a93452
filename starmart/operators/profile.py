"""Table profiling: row counts, schemas and column statistics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

from starmart.functions.text import normalize_name
from starmart.operators.frames import prepend_literal_columns, union_all
from starmart.operators.joins import lookup_join
from starmart.storage.lake import SNAPSHOT_DATE


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` for each ``table_name``. For Parquet, only the footers are read."""
    return union_all(
        prepend_literal_columns(
            df.agg(F.count("*").alias("row_count")), table_name=name
        )
        for name, df in tables.items()
    )


def _explode_column_stats(df: DataFrame, **stats: list[Column]) -> Column:
    """Build a generator that emits one row per column with its name, position and ``stats``."""
    column_structs = (
        F.struct(
            F.lit(name.lower()).alias("column_name"),
            F.lit(index + 1).cast("long").alias("column_position"),
            *(values[index].alias(stat_name) for stat_name, values in stats.items()),
        )
        for index, name in enumerate(df.columns)
    )
    return F.inline(F.array(*column_structs))


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List each table's columns and data types, along with its row and snapshot counts."""

    def describe_table(df: DataFrame) -> DataFrame:
        has_snapshot_date = SNAPSHOT_DATE in df.columns
        snapshot_count = (
            F.count_distinct(SNAPSHOT_DATE)
            if has_snapshot_date
            else F.lit(1).cast("long")
        )
        counts_df = df.agg(
            F.count("*").alias("row_count"), snapshot_count.alias("snapshots")
        )
        data_types = [F.lit(data_type) for _, data_type in df.dtypes]
        return counts_df.select(_explode_column_stats(df, data_type=data_types), "*")

    return union_all(
        prepend_literal_columns(describe_table(df), table_name=name)
        for name, df in tables.items()
    )


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Return each column's non-null count (``filled_count``) and the table's ``row_count``."""
    non_null_counts = F.array(*(F.count(name) for name in df.columns))
    counts_df = df.agg(F.count("*").alias("row_count"), non_null_counts.alias("filled"))
    count_cols = [F.col("filled")[index] for index in range(len(df.columns))]
    stats_df = counts_df.select(
        _explode_column_stats(df, filled_count=count_cols), "row_count"
    )
    return stats_df.select(
        "column_name", "column_position", "row_count", "filled_count"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, min, max and top value frequency.

    Each column is scanned and aggregated separately, so the table is read only once in total and
    the shuffle contains one narrow row per task and distinct value.
    """

    def profile_column(name: str, data_type: DataType) -> DataFrame:
        value, frequency = F.col("value"), F.col("count")
        frequencies_df = df.groupBy(F.col(name).alias("value")).count()
        return frequencies_df.agg(
            F.zeroifnull(F.sum(frequency)).alias("row_count"),
            F.zeroifnull(F.sum(F.when(value.isNull(), frequency))).alias("null_count"),
            F.count(value).alias("distinct_count"),
            _cast_to_string(F.min(value), data_type).alias("min_value"),
            _cast_to_string(F.max(value), data_type).alias("max_value"),
            F.zeroifnull(F.max(F.when(value.isNotNull(), frequency))).alias(
                "top_count"
            ),
        )

    return union_all(
        prepend_literal_columns(
            profile_column(field.name, field.dataType), column_name=field.name
        )
        for field in df.schema
    )


def find_spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Find values that match a more frequent one except for case, spacing, punctuation or accents.

    Each variant is returned with its ``row_count`` and ``usual_spelling``, the most frequent form.
    Ties are broken by the smallest value.
    """
    counts_df = df.groupBy(column).agg(F.count("*").alias("row_count"))
    normalized_df = counts_df.withColumn("key", normalize_name(column))
    most_frequent = F.min(F.struct(-F.col("row_count"), column))[column].alias(
        "usual_spelling"
    )
    joined_df = lookup_join(
        normalized_df, normalized_df.groupBy("key").agg(most_frequent), "key", "inner"
    )
    return joined_df.filter(F.col(column) != F.col("usual_spelling")).drop("key")


def _cast_to_string(value: Column, data_type: DataType) -> Column:
    """Cast a value to string, dropping fractional seconds from timestamps."""
    string_value = value.cast("string")
    is_timestamp = isinstance(data_type, TimestampNTZType | TimestampType)
    return F.substring_index(string_value, ".", 1) if is_timestamp else string_value
