"""Sales source readers for a JDBC database or a Parquet export of its tables."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import timestamp
from starmart.operators.frames import lower_case_columns
from starmart.storage.jdbc import build_modulo_predicates
from starmart.storage.warehouse import validate_identifier

FETCH_SIZE = 50_000


class Database(ABC):
    """Base table reader. Column names are lowercased, and columns no model uses pass through."""

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Read all rows of a table."""

    def column_names(self, name: str) -> list[str]:
        """Return a table's current column names without reading its rows."""
        return self.table(name).columns

    def rows_after(self, name: str, column: str, watermark: datetime) -> DataFrame:
        """Read rows with ``column`` strictly after ``watermark``, using predicate pushdown."""
        return self.table(name).filter(F.col(column) > timestamp(watermark))


class FolderDatabase(Database):
    """Reads Parquet tables from ``path``, a template with a ``{table}`` placeholder."""

    def __init__(self, spark: SparkSession, path: str):
        if "{table}" not in path:
            raise ValueError(f"{path} does not say where the table's name goes")
        self._spark = spark
        self._path = path

    def table(self, name: str) -> DataFrame:
        return lower_case_columns(
            self._spark.read.parquet(self._path.replace("{table}", name))
        )


class JdbcDatabase(Database):
    """Reads tables from one database schema, preserving exact decimals and naive timestamps.

    ``split_by`` maps each large table to a numeric, date or timestamp partition column. These
    tables are read in parallel over up to ``connections`` connections. The column should have high
    cardinality, even within a single day, and should not be skewed.

    ``options`` are Spark's JDBC options, such as ``user`` and ``password``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        schema: str,
        options: Mapping[str, str] | None = None,
        split_by: Mapping[str, str] | None = None,
        connections: int = 32,
    ):
        self._spark = spark
        self._url = url
        self._schema = validate_identifier(schema)
        self._options = {"fetchsize": str(FETCH_SIZE), "preferTimestampNTZ": "true"}
        self._options.update(options or {})
        self._split_by = dict(split_by or {})
        self._connections = connections

    def table(self, name: str) -> DataFrame:
        return self._scan(name, "1 = 1")

    def column_names(self, name: str) -> list[str]:
        return self._scan(name, "1 = 0").columns

    def rows_after(self, name: str, column: str, watermark: datetime) -> DataFrame:
        return self._scan(
            name, f"{validate_identifier(column)} > {_jdbc_literal(watermark)}"
        )

    def _scan(self, name: str, condition: str) -> DataFrame:
        table = f"{self._schema}.{validate_identifier(name)}"
        predicates = [condition]
        if name in self._split_by:
            column = validate_identifier(self._split_by[name])
            min_val, max_val = self._extremes(table, column, condition)
            splits = build_partition_predicates(
                column, min_val, max_val, self._connections
            )
            predicates = [
                f"{condition} AND ({split})" for split in splits
            ] or predicates
        df = self._spark.read.jdbc(
            self._url, table, predicates=predicates, properties=self._options
        )
        return lower_case_columns(df)

    def _extremes(
        self, table: str, column: str, condition: str
    ) -> tuple[object, object]:
        query = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table} WHERE {condition}"
        reader = self._spark.read.format("jdbc").options(**self._options)
        return reader.load(url=self._url, query=query).collect()[0]


def build_partition_predicates(
    column: str, min_val: object, max_val: object, parts: int
) -> list[str]:
    """Build disjoint predicates covering all rows, or an empty list if no split is needed.

    Integers are partitioned by modulo, since with equal-width ranges one outlier id would push all
    other rows into the first partition. Dates, timestamps and fractional numbers use such ranges.
    """
    if min_val == max_val or parts == 1:
        return []
    if isinstance(min_val, int) or (
        isinstance(min_val, Decimal) and min_val.as_tuple().exponent >= 0
    ):
        return build_modulo_predicates(column, parts)
    split_points = sorted(
        {min_val + (max_val - min_val) * i // parts for i in range(1, parts)}
    )
    bounds = [_jdbc_literal(point) for point in split_points]
    ranges = [
        f"{column} > {low} AND {column} <= {high}" for low, high in pairwise(bounds)
    ]
    return [
        f"{column} <= {bounds[0]}",
        *ranges,
        f"{column} > {bounds[-1]}",
        f"{column} IS NULL",
    ]


def _jdbc_literal(value: object) -> str:
    """Format a value as a SQL literal using portable JDBC escape syntax."""
    if isinstance(value, datetime):
        return f"{{ts '{value.isoformat(sep=' ')}'}}"
    if isinstance(value, date):
        return f"{{d '{value.isoformat()}'}}"
    return str(value)


class DatabaseAsOf(Database):
    """A point-in-time view of a database, for reproducible runs and backfills.

    Rows committed after ``as_of`` are excluded. Tables without a commit timestamp column are read
    in their current state.
    """

    def __init__(
        self, database: Database, as_of: datetime, commit_column: str = "committed_at"
    ):
        self._database = database
        self._moment = as_of
        self._commit_column = commit_column

    def table(self, name: str) -> DataFrame:
        return self._committed(self._database.table(name))

    def column_names(self, name: str) -> list[str]:
        return self._database.column_names(name)

    def rows_after(self, name: str, column: str, watermark: datetime) -> DataFrame:
        return self._committed(self._database.rows_after(name, column, watermark))

    def _committed(self, df: DataFrame) -> DataFrame:
        if self._commit_column not in df.columns:
            return df
        return df.filter(F.col(self._commit_column) <= timestamp(self._moment))
