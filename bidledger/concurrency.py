"""Run independent Spark actions concurrently."""

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, action: Callable[[str], Result], names: Collection[str]
) -> dict[str, Result]:
    """Call ``action`` for all ``names`` concurrently, so one job's final stage does not leave the cluster idle.

    Each action inherits the caller's job group and ``intermediates`` context. An exception is raised only
    after all actions have finished.
    """
    with ThreadPoolExecutor(len(names)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), name
            )
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}
