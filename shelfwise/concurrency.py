"""Helpers for submitting independent Spark jobs concurrently, so that small jobs do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import FIRST_EXCEPTION, Future, ThreadPoolExecutor, wait
from contextvars import copy_context
from functools import cached_property
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_STEPS = 8

Result = TypeVar("Result")


def run_concurrently(*steps: Callable[[], object]) -> list:
    """Run the steps concurrently and return their results in order.

    If a step fails, pending steps are cancelled and the error is raised once the running ones finish.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        # Wrap each step separately so it gets its own copy of the caller's job group, scheduler pool and scratch scope.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        wait(futures, return_when=FIRST_EXCEPTION)
        pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures]


class ResultCache:
    """A thread-safe cache that computes the result for each key at most once.

    Exceptions are cached too, so an expensive step that fails is not retried by every waiting thread.
    """

    def __init__(self) -> None:
        self._futures: dict[str, Future] = {}

    def get(self, key: str, compute: Callable[[], Result]) -> Result:
        """Return the result for `key`. The first caller computes it; other callers block until it is ready."""
        future = Future()
        if self._futures.setdefault(key, future) is future:
            try:
                future.set_result(compute())
            except BaseException as error:
                future.set_exception(error)
        return self._futures[key].result()


class threadsafe_cached_property(cached_property):
    """A cached property that is computed only once, even under concurrent access."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        cache = vars(instance).setdefault("_shared_results", ResultCache())
        return cache.get(self.attrname, lambda: self.func(instance))
