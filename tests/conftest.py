import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

import starmart
from starmart.operators.frames import create_literal_df
from starmart.storage.files import Location
from starmart.storage.workspace import Workspace

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a session in a DST time zone far from UTC to catch time-zone-dependent results."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", str(tmp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .config("spark.executorEnv.PYTHONPATH", str(Path(starmart.__file__).parents[1]))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a DataFrame factory: ``table("id int, name string", (1, "a"), (2, None))``."""
    return lambda schema, *rows: create_literal_df(spark, rows, schema)


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def workspace(spark: SparkSession, tmp_path: Path) -> Workspace:
    return Workspace.at(spark, str(tmp_path / "home"), f"test_{uuid.uuid4().hex}")


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(setting: Callable[[str, str], None]) -> None:
    """Disable automatic broadcast joins, so that joins are planned as they would be at scale."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
