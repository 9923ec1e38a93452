"""Helpers for running this package's NumPy and Arrow code in the executors' Python workers."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import starmart
from starmart.storage.scratch import get_checkpoint_dir

ROWS_PER_BATCH = 256
_library_recipients = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the package source to the executors so it does not have to be installed on them."""
    package_dir = Path(starmart.__file__).parent
    with _ship_lock:
        if spark.sparkContext not in _library_recipients and package_dir.is_dir():
            zip_path = (
                get_checkpoint_dir(spark).new_temporary_folder()
                / "starmart-workers.zip"
            )
            zip_path.write_bytes(_zip_package(package_dir))
            spark.sparkContext.addPyFile(zip_path.absolute().path)
            _library_recipients.add(spark.sparkContext)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def iter_arrow_rows(*columns: pa.Array) -> Iterator[tuple]:
    """Yield rows from Arrow columns, converting to Python in small batches to limit memory use."""
    for start in range(0, len(columns[0]), ROWS_PER_BATCH):
        yield from zip(
            *(column.slice(start, ROWS_PER_BATCH).to_pylist() for column in columns)
        )


def batched_udf(
    spark: SparkSession, row_fn: Callable, return_type: str
) -> Callable[..., Column]:
    """Wrap the row-level function ``row_fn`` in a UDF that transfers data in Arrow batches."""
    ship_library(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array([row_fn(*row) for row in iter_arrow_rows(*columns)], arrow_type)

    return F.arrow_udf(apply, spark_type)
