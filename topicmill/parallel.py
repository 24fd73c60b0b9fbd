"""Run independent Spark actions concurrently."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 4


def map_concurrently[T, R](action: Callable[[T], R], items: Sequence[T]) -> list[R]:
    """Apply ``action`` to each item in a thread pool to overlap driver and executor work; preserve input order."""
    if len(items) <= 1:
        return [action(item) for item in items]
    spark = SparkSession.active()
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        # Wrap once per item so that each thread gets its own copy of the caller's job group and tags.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
