"""Run independent Spark jobs concurrently, so small jobs use task slots that large ones leave idle."""

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def idle() -> None:
    """No-op action for callers with nothing to run concurrently with a job."""


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run actions concurrently, waiting for all of them to finish before returning or raising.

    Each action inherits the caller's job group, job tags and scratch directory.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, names: Collection[str], action: Callable[[str], Result]
) -> dict[str, Result]:
    """Call ``action`` for each name via :func:`run_concurrently` and return the results by name."""
    return dict(
        zip(names, run_concurrently(spark, *[partial(action, name) for name in names]))
    )
