"""Run the shop's and the sales database's jobs, whole or step by step, and single queries."""

import argparse
import difflib
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import queries as analytics_queries
from starmart.learning import queries as learning_queries
from starmart.operators.profile import describe_tables
from starmart.plans.loading import audit_row_counts
from starmart.plans.sales import queries as sales_queries
from starmart.plans.sales.compaction import compact_facts
from starmart.plans.sales.extract import SALES, SPLIT_COLUMNS, extract_sales
from starmart.plans.sales.job import load_sales, run_sales_job
from starmart.plans.sales.late_rows import repair_facts
from starmart.plans.sales.models import create_staging_views
from starmart.plans.sales.reports import build_reports
from starmart.plans.shop import queries as shop_queries
from starmart.plans.shop.erasure import (
    IncompleteErasureError,
    erase_users,
    read_erasure_log,
)
from starmart.plans.shop.extract import extract_shop
from starmart.plans.shop.job import (
    DatabaseTarget,
    FolderTarget,
    build_warehouses,
    run_shop_job,
)
from starmart.plans.shop.load import load_shop, publish_shop
from starmart.plans.shop.models import build_models, check_models
from starmart.plans.shop.parity import compare_warehouses
from starmart.plans.shop.refresh import refresh_shop
from starmart.session import build_session
from starmart.sources.addresses import UnknownSourceError, open_database, open_pages
from starmart.sources.database import Database, DatabaseAsOf, FolderDatabase
from starmart.sources.rest import PageSource
from starmart.storage.evolution import SchemaChangeError
from starmart.storage.files import Location, MissingDataError
from starmart.storage.jdbc import JdbcSchema
from starmart.storage.versioned import VersionedTable
from starmart.storage.warehouse import Warehouse
from starmart.storage.workspace import Workspace

MAX_DISPLAY_ROWS = 100
_USER_FACING_ERRORS = (
    IncompleteErasureError,
    MissingDataError,
    SchemaChangeError,
    UnknownSourceError,
)
_OUT_HELP = f"new folder for the whole result, as Parquet, in place of showing {MAX_DISPLAY_ROWS} rows"


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public queries over a data directory, keyed by function name."""
    return {
        name: function
        for module in (shop_queries, sales_queries, analytics_queries, learning_queries)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


class Steps:
    """Base class for a source's pipeline steps. A step may return a DataFrame or an exit code."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self._spark = spark
        self._args = args
        self._workspace = Workspace.at(spark, args.home, args.name)
        self._warehouse = self._workspace.warehouse

    def profile(self) -> DataFrame:
        """describe the tables in the lake"""
        return describe_tables(self._workspace.lake.tables())

    def audit(self) -> DataFrame:
        """count the rows of the staging and core tables"""
        return audit_row_counts(self._warehouse)

    def _required(self, option: str) -> str:
        if not (value := getattr(self._args, option)):
            raise SystemExit(f"{self._args.step} needs --{option}")
        return value

    def _jdbc_options(self) -> dict[str, str]:
        options_path = self._args.jdbc_options
        return json.loads(options_path.read_text()) if options_path else {}


class ShopSteps(Steps):
    """Pipeline steps for ``starmart shop``. Method docstrings are used as CLI help text."""

    def run(self) -> None:
        """extract, load and build the models"""
        run_shop_job(self._source(), self._args.run_at.date(), self._workspace)

    def extract(self) -> None:
        """land the API's pages as snapshots"""
        extract_shop(
            self._source().responses(), self._args.run_at.date(), self._workspace.lake
        )

    def load(self) -> None:
        """load staging and the core star from the lake"""
        load_shop(self._workspace.lake, self._args.run_at.date(), self._warehouse)

    def models(self) -> None:
        """rebuild the views, the star schema and the marts"""
        build_models(self._warehouse.staging, self._warehouse.models)

    def check(self) -> int:
        """run the data checks; the status is 1 if the star schema fails any"""
        results = check_models(self._warehouse.models).collect()
        for result in results:
            status = "passed" if result.passed else f"{result.failures} failures"
            print(f"{result.model}.{result.column_name} {result.check_name}: {status}")
        return int(
            any(not r.passed and not r.model.startswith("example_") for r in results)
        )

    def publish(self) -> None:
        """copy the newest snapshots to the warehouse at --target"""
        is_database = self._required("target").startswith("jdbc:")
        target = (
            self._database("STAGING")
            if is_database
            else self._second_warehouse().staging
        )
        publish_shop(self._workspace.lake, target)

    def fanout(self) -> None:
        """stage and build the models both here and at --target, with retries"""
        build_warehouses(self._spark, self._workspace.lake, self._targets())

    def compare(self) -> DataFrame:
        """count the models' rows that differ from those at --target; see <home>/left_over"""
        diff_table = VersionedTable(self._workspace.home / "left_over")
        return compare_warehouses(*self._targets(), diff_table)

    def refresh(self) -> None:
        """replace lake, staging and star from flat tables at --source, a path with {table}"""
        source = FolderDatabase(self._spark, self._required("source"))
        extracts = {
            table: source.table(table) for table in shop_queries.EXTRACTED_TABLES
        }
        refresh_shop(extracts, self._args.run_at.date(), self._workspace)

    def erase(self) -> DataFrame:
        """erase the users in --requests from every snapshot in the lake"""
        erase_users(
            self._spark.read.parquet(self._required("requests")), self._workspace
        )
        return read_erasure_log(self._workspace)

    def _targets(self) -> tuple[FolderTarget, FolderTarget | DatabaseTarget]:
        if self._required("target").startswith("jdbc:"):
            return FolderTarget(self._warehouse), DatabaseTarget(
                "the database", self._database
            )
        return FolderTarget(self._warehouse), FolderTarget(self._second_warehouse())

    def _database(self, schema: str) -> JdbcSchema:
        return JdbcSchema(self._spark, self._args.target, schema, self._jdbc_options())

    def _source(self) -> PageSource:
        return open_pages(self._spark, self._required("source"), self._args.stores)

    def _second_warehouse(self) -> Warehouse:
        root = Location(self._spark, self._required("target"))
        return Warehouse(f"{self._args.name}_{self._args.step}", root)


class SalesSteps(Steps):
    """Pipeline steps for ``starmart sales``. Method docstrings are used as CLI help text."""

    def run(self) -> None:
        """extract and load"""
        run_sales_job(self._source(), self._args.run_at, self._workspace)

    def extract(self) -> None:
        """land the dimensions and the facts after the watermark"""
        source = DatabaseAsOf(self._source(), self._args.run_at)
        extract_sales(source, self._args.run_at, self._workspace)

    def load(self) -> None:
        """load staging and the core star from the lake"""
        load_sales(self._args.run_at, self._workspace)

    def models(self) -> None:
        """define the staging views"""
        create_staging_views(self._warehouse.staging, self._warehouse.models)

    def report(self) -> DataFrame:
        """show revenue by channel with its rank, by product and by year"""
        return build_reports(self._warehouse)

    def columns(self) -> DataFrame:
        """list the columns of the facts that the source added, dropped or widened"""
        return SALES.fact_table(self._warehouse).column_history()

    def repair(self) -> None:
        """add the source rows that the watermark loads missed"""
        source_df = DatabaseAsOf(self._source(), self._args.run_at).table(SALES.facts)
        print(f"{repair_facts(source_df, self._workspace).count()} rows added")

    def compact(self) -> None:
        """rewrite the landed facts by month into <home>/sales_by_month"""
        compact_facts(
            self._workspace.lake,
            VersionedTable(self._workspace.home / "sales_by_month"),
        )

    def _source(self) -> Database:
        source_uri = self._required("source")
        options = self._jdbc_options()
        partition_columns = SPLIT_COLUMNS | {SALES.facts: self._args.split_by}
        return open_database(
            self._spark, source_uri, self._args.schema, options, partition_columns
        )


def _utc_moment(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def _add_source_command(
    subparsers, name: str, steps_cls: type[Steps]
) -> argparse.ArgumentParser:
    step_names = [
        step for step in (*vars(steps_cls), *vars(Steps)) if not step.startswith("_")
    ]
    parser = subparsers.add_parser(
        name,
        help=f"the {name} job or one of its steps",
        epilog="\n".join(
            f"{step:10}{getattr(steps_cls, step).__doc__}" for step in step_names
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.set_defaults(
        execute=lambda spark, args: getattr(steps_cls(spark, args), args.step)()
    )
    parser.add_argument("step", choices=step_names)
    parser.add_argument(
        "--home", required=True, help="folder for the lake, warehouse and state"
    )
    parser.add_argument(
        "--name", default=name, help="prefix of the schemas in the catalog"
    )
    now = datetime.now(UTC).isoformat()
    parser.add_argument(
        "--run-at", type=_utc_moment, default=now, help="UTC; by default now"
    )
    parser.add_argument(
        "--jdbc-options", type=Path, help="JSON file with user, password and such"
    )
    parser.add_argument("--out", help=_OUT_HELP)
    return parser


def _query_named(name: str) -> Callable[[SparkSession, str], DataFrame]:
    queries = get_query_registry()
    if name not in queries:
        closest_match = difflib.get_close_matches(name, queries, n=1, cutoff=0)[0]
        raise argparse.ArgumentTypeError(
            f"there is no {name}; did you mean {closest_match}?"
        )
    return queries[name]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="command")

    shop = _add_source_command(subparsers, "shop", ShopSteps)
    shop.add_argument(
        "--source", help="URL with {endpoint} and {skip}, or path of stored pages"
    )
    shop.add_argument(
        "--stores", type=int, nargs="+", default=[1], help="values for {store_id}"
    )
    shop.add_argument("--target", help="JDBC URL or folder of the second warehouse")
    shop.add_argument(
        "--requests", help="Parquet table with the user_id of each user to erase"
    )

    sales = _add_source_command(subparsers, "sales", SalesSteps)
    sales.add_argument("--source", help="JDBC URL, or path with {table} in it")
    sales.add_argument("--schema", help="the schema behind the JDBC URL")
    sales.add_argument(
        "--split-by", default=SPLIT_COLUMNS[SALES.facts], help="column of the facts"
    )

    query = subparsers.add_parser("query", help="one query over a data folder")
    query.set_defaults(execute=lambda spark, args: args.query(spark, args.data_dir))
    query.add_argument(
        "query", type=_query_named, help="a name that 'starmart queries' lists"
    )
    query.add_argument("data_dir")
    query.add_argument("--out", help=_OUT_HELP)

    subparsers.add_parser("queries", help="list the queries")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in get_query_registry().items():
            print(f"{name}: {query.__doc__}")
        return 0
    logging.basicConfig(level=logging.WARNING)
    try:
        result = args.execute(build_session(), args)
    except _USER_FACING_ERRORS as error:
        raise SystemExit(f"starmart: {error}") from error
    if not isinstance(result, DataFrame):
        return result or 0
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0
