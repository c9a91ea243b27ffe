"""Run Spark jobs concurrently so that small jobs can use task slots left idle by large ones."""

import contextvars
import threading
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_PARALLEL_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Sequence[Item],
    parallel_jobs: int = DEFAULT_PARALLEL_JOBS,
) -> list[Result]:
    """Apply ``action`` to each item concurrently and return the results in input order.

    On failure, pending items are skipped and running items finish before the exception is
    raised. Worker threads inherit the caller's job group and scheduler pool.
    """
    if parallel_jobs == 1 or len(items) <= 1:
        return [action(item) for item in items]
    stop_event = threading.Event()

    def process_item(item: Item) -> Result | None:
        # New threads have no active session, which Spark needs to look up data sources.
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        try:
            return None if stop_event.is_set() else action(item)
        except BaseException:
            stop_event.set()
            raise

    with ThreadPoolExecutor(parallel_jobs) as pool:
        # Create a wrapper per item, because each wrapper holds one mutable set of job properties.
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(process_item),
                item,
            )
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            stop_event.set()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently and return their results."""
    return map_concurrently(spark, lambda action: action(), actions)
