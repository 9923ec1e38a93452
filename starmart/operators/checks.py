"""Declarative data quality checks. A check passes when it finds no violating rows."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join

Models = Mapping[str, DataFrame]
ModelColumn = tuple[str, str]


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a data quality check on one column of a model."""

    name: ClassVar[str]
    model: str
    column: str

    @abstractmethod
    def violations(self, models: Models) -> DataFrame:
        """Return the rows that violate this check. ``models`` maps model names to DataFrames."""

    @abstractmethod
    def failures(self, is_null: Column, *row_counts: Column) -> Column:
        """Return the failure count for one value, given its row count in each of ``columns``."""

    @property
    def columns(self) -> list[ModelColumn]:
        return [(self.model, self.column)]


@dataclass(frozen=True)
class NotNull(Check):
    """Flags rows where the column is null."""

    name = "not_null"

    def violations(self, models: Models) -> DataFrame:
        return models[self.model].filter(F.col(self.column).isNull())

    def failures(self, is_null: Column, *row_counts: Column) -> Column:
        return F.when(is_null, row_counts[0])


@dataclass(frozen=True)
class Unique(Check):
    """Flags duplicate non-null values, reporting each with its number of ``occurrences``."""

    name = "unique"

    def violations(self, models: Models) -> DataFrame:
        grouped = models[self.model].dropna(subset=self.column).groupBy(self.column)
        return grouped.agg(F.count("*").alias("occurrences")).filter(
            F.col("occurrences") > 1
        )

    def failures(self, is_null: Column, *row_counts: Column) -> Column:
        return F.when(~is_null & (row_counts[0] > 1), 1)


@dataclass(frozen=True)
class Relationship(Check):
    """Flags rows whose non-null foreign key has no match in the parent column."""

    name = "relationships"
    parent: str
    parent_column: str

    def violations(self, models: Models) -> DataFrame:
        child_df = models[self.model].dropna(subset=self.column)
        parent_keys = models[self.parent].select(
            F.col(self.parent_column).alias(self.column)
        )
        return lookup_join(child_df, parent_keys.distinct(), self.column, "anti")

    def failures(self, is_null: Column, *row_counts: Column) -> Column:
        child_count, parent_count = row_counts
        return F.when(~is_null & (parent_count == 0), child_count)

    @property
    def columns(self) -> list[ModelColumn]:
        return [*super().columns, (self.parent, self.parent_column)]


def run_checks(checks: Sequence[Check], models: Models) -> DataFrame:
    """Run ``checks`` and return one row each with its ``failures`` count and ``passed`` flag.

    Each checked column is scanned once, and a single aggregation counts rows per value across all
    of them. Related columns are unioned into the same value column, so no joins are needed.
    """
    column_groups = _comparison_groups(checks)
    value_refs = {
        ref
        for check in checks
        if not isinstance(check, NotNull)
        for ref in check.columns
    }

    def scan_column(index: int, ref: ModelColumn) -> DataFrame:
        model, column = ref
        value = F.col(column) if ref in value_refs else F.lit(True)
        tags = F.lit(index).alias("origin"), F.isnull(column).alias("is_null")
        return models[model].select(*tags, value.alias(column_groups[ref]))

    def build_result(check: Check) -> Column:
        row_counts = (F.col(count_columns[ref]) for ref in check.columns)
        return F.struct(
            F.lit(check.model).alias("model"),
            F.lit(check.column).alias("column_name"),
            F.lit(check.name).alias("check_name"),
            F.zeroifnull(F.sum(check.failures(F.col("is_null"), *row_counts))).alias(
                "failures"
            ),
        )

    count_columns = {ref: f"rows_{index}" for index, ref in enumerate(column_groups)}
    scans = [scan_column(index, ref) for index, ref in enumerate(column_groups)]
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), scans)
    value_counts = unioned.groupBy(unioned.drop("origin").columns).agg(
        *(
            F.count_if(F.col("origin") == i).alias(name)
            for i, name in enumerate(count_columns.values())
        )
    )
    results = value_counts.agg(F.array(*map(build_result, checks)).alias("outcomes"))
    return results.select(F.inline("outcomes")).withColumn(
        "passed", F.col("failures") == 0
    )


def _comparison_groups(checks: Sequence[Check]) -> dict[ModelColumn, str]:
    """Map each checked column to a group name shared by all columns it is compared with."""
    column_groups = {}
    for index, check in enumerate(checks):
        groups_to_merge = {column_groups.get(ref) for ref in check.columns}
        members = [
            *check.columns,
            *(ref for ref, name in column_groups.items() if name in groups_to_merge),
        ]
        column_groups |= dict.fromkeys(members, f"value_{index}")
    return column_groups
