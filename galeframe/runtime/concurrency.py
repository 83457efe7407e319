"""Helpers for submitting independent Spark jobs concurrently, so that small jobs do not leave executors idle."""

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_PARALLEL_STEPS = 8


def run_in_parallel(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run ``steps`` concurrently under the caller's job group and return their results in order."""
    with ThreadPoolExecutor(MAX_PARALLEL_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


class locked_cached_property(cached_property):
    """A thread-safe cached property: one thread computes the value while the others block."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", threading.Lock()):
            return super().__get__(instance, owner)
