"""JDBC access to a schema in an external warehouse."""

import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from starmart.storage.warehouse import validate_identifier

_CATALOG_CLASS = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


def build_modulo_predicates(column: str, modulus: int) -> list[str]:
    """Build disjoint partition predicates on an integer column that together cover all rows."""
    predicates = [
        f"{{fn MOD({column}, {modulus})}} IN ({i}, {-i})" for i in range(modulus)
    ]
    return [*predicates, f"{column} IS NULL"]


class JdbcSchema:
    """Creates the schema if it is missing, and writes using up to ``connections`` connections.

    ``options`` are Spark's JDBC options, such as ``user`` and ``password``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str = "STAGING",
        options: Mapping[str, str] | None = None,
        connections: int = 32,
    ):
        self.spark = spark
        self.name = validate_identifier(name)
        self._options = {"url": url, "preferTimestampNTZ": "true", **(options or {})}
        self._connections = connections
        self._create_if_missing()

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Drop and recreate ``table`` from ``df``, and return the stored table.

        Each task inserts in one transaction. If an executor is lost just after committing, the task
        retry would insert duplicates, so row counts are reconciled after the write.
        """
        writer = df.write.format("jdbc").mode("overwrite")
        writer = writer.options(batchsize=10_000, numPartitions=self._connections)
        writer.options(**self._options).save(dbtable=self.qualified(table))
        count_query = f"SELECT COUNT(*) AS stored FROM {self.qualified(table)}"
        actual = self._load(query=count_query).collect()[0][0]
        expected = df.count()
        if actual != expected:
            raise RuntimeError(
                f"{self.qualified(table)} holds {actual} rows instead of {expected}"
            )
        return self.table(table)

    def table(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table or view, in parallel if ``split_by`` names an integer partition column."""
        if split_by is None:
            return self._load(dbtable=self.qualified(table))
        splits = build_modulo_predicates(self._quoted(split_by), self._connections)
        return self.spark.read.jdbc(
            self._options["url"],
            self.qualified(table),
            predicates=splits,
            properties=self._options,
        )

    def create_view(self, view: str, columns: Sequence[str], relation: str) -> None:
        """Create or replace ``view``, selecting ``columns`` from ``relation``."""
        self.drop_view(view)
        query = f"SELECT {', '.join(map(self._quoted, columns))} FROM {relation}"
        with closing(self._connect()) as connection:
            connection.createStatement().execute(
                f"CREATE VIEW {self.qualified(view)} AS {query}"
            )

    def drop_view(self, view: str) -> None:
        """Drop ``view`` if JDBC metadata lists it, as not all databases support ``IF EXISTS``."""
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            normalize = str
            if metadata.storesLowerCaseIdentifiers():
                normalize = str.lower
            elif metadata.storesUpperCaseIdentifiers():
                normalize = str.upper
            with closing(
                metadata.getTables(None, normalize(self.name), normalize(view), None)
            ) as rs:
                exists = rs.next()
            if exists:
                connection.createStatement().execute(
                    f"DROP VIEW {self.qualified(view)}"
                )

    def qualified(self, table: str) -> str:
        return f"{self.name}.{validate_identifier(table)}"

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._options["url"]
        )

    def _quoted(self, column: str) -> str:
        return self._dialect().quoteIdentifier(validate_identifier(column))

    def _connect(self):
        """Open a connection with Spark's JDBC settings, for statements Spark cannot execute."""
        jvm = self.spark._jvm
        jdbc = jvm.org.apache.spark.sql.execution.datasources.jdbc
        # JDBCOptions requires a table name, even though the connection does not use it.
        scala_options = jvm.PythonUtils.toScalaMap(
            {**self._options, "dbtable": self.name}
        )
        options = jdbc.JDBCOptions(scala_options)
        driver = jdbc.DriverRegistry.get(options.driverClass())
        return driver.connect(options.url(), options.asConnectionProperties())

    def _load(self, **read_options: str) -> DataFrame:
        return (
            self.spark.read.format("jdbc").options(**self._options).load(**read_options)
        )

    def _create_if_missing(self) -> None:
        """Create the schema through a temporary JDBC catalog, then unset the catalog's config."""
        catalog = f"jdbc_{uuid.uuid4().hex}"
        prefix = f"spark.sql.catalog.{catalog}"
        settings = {f"{prefix}.{name}": value for name, value in self._options.items()}
        settings[prefix] = _CATALOG_CLASS
        for name, value in settings.items():
            self.spark.conf.set(name, value)
        try:
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {catalog}.{self.name}")
        finally:
            for name in settings:
                self.spark.conf.unset(name)
