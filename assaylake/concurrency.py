"""Helpers for running independent Spark jobs concurrently to make use of idle cores."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any

from pyspark import InheritableThread
from pyspark.sql import SparkSession

_MAX_IO_THREADS = 16


def parallel_for_each(action: Callable[[Any], None], items: Iterable) -> None:
    """Apply an I/O-bound action to each item using a thread pool."""
    with ThreadPoolExecutor(_MAX_IO_THREADS) as pool:
        list(pool.map(action, items))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run ``actions`` concurrently and return their results. All of them finish before the first error is raised.

    The threads inherit the caller's job group, so cancelling it or stopping a stream also cancels their jobs.
    """

    def run_action(action: Callable[[], Any], future: Future) -> None:
        try:
            future.set_result(action())
        except BaseException as error:
            future.set_exception(error)

    futures = [Future() for _ in actions]
    threads = [
        InheritableThread(run_action, args=pair, session=spark)
        for pair in zip(actions, futures)
    ]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    return [future.result() for future in futures]
