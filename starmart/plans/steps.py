"""Parallel execution and retries for job steps."""

import logging
import time
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_STEPS = 16

Item = TypeVar("Item")
Result = TypeVar("Result")

log = logging.getLogger(__name__)


def parallel_map(
    spark: SparkSession, step: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply ``step`` to each item concurrently, so that small tables do not leave the cluster idle.

    Every step runs to completion even if another fails. The first failure in input order is raised.
    """
    return {
        item: future.result() for item, future in _run_all(spark, step, items).items()
    }


def run_and_collect_failures(
    spark: SparkSession, step: Callable[[Item], object], items: Iterable[Item]
) -> dict[Item, BaseException]:
    """Run the steps like ``parallel_map`` and return the exception for each failed item."""
    futures = _run_all(spark, step, items).items()
    return {
        item: error
        for item, future in futures
        if (error := future.exception()) is not None
    }


def _run_all(
    spark: SparkSession, step: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Future]:
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        return {
            item: pool.submit(inheritable_thread_target(spark)(step), item)
            for item in items
        }


def run_in_parallel(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent steps concurrently, with the same failure handling as ``parallel_map``."""
    parallel_map(spark, lambda step: step(), steps)


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum number of retries for a failed step and the delay between attempts."""

    retries: int = 2
    delay_seconds: float = 60

    def run(self, name: str, step: Callable[[], Result]) -> Result:
        for _ in range(self.retries):
            try:
                return step()
            except Exception as error:
                log.warning(
                    "%s failed and is retried in %s s: %s",
                    name,
                    self.delay_seconds,
                    error,
                )
                time.sleep(self.delay_seconds)
        return step()
