"""Concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], T]], parallelism: int = 4
) -> list[T]:
    """Run independent steps in a thread pool so that straggler tasks do not leave cores idle.

    Results are returned in input order. Steps inherit the caller's job group, scheduler pool and scratch scope.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
