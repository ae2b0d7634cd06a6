"""Run independent Spark actions concurrently so that short ones do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cached_property
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run ``steps`` concurrently in the caller's context and job group, and return their results in order.

    Waits for all steps to finish before raising the first error, so no writes continue after the job has failed.
    """
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


class locked_cached_property(cached_property):
    """A thread-safe cached property that is computed only once, even under concurrent access."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", Lock()):
            return super().__get__(instance, owner)


class LazyEvaluationBase:
    """Base class for objects whose ``locked_cached_property`` attributes run Spark actions on first access."""

    spark: SparkSession

    def gather(self, *names: str) -> list[Any]:
        """Return the values of the named properties, computing uncached ones concurrently."""
        uncached_names = [name for name in names if name not in vars(self)]
        run_concurrently(
            self.spark,
            *(lambda name=name: getattr(self, name) for name in uncached_names),
        )
        return [getattr(self, name) for name in names]
