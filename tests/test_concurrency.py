"""Tests for concurrent step execution and result caching."""

import threading

import pytest

from shelfwise.concurrency import (
    ResultCache,
    run_concurrently,
    threadsafe_cached_property,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_steps_run_concurrently_and_return_results_in_order():
    barrier = threading.Barrier(2, timeout=30)

    def run_step(name):
        barrier.wait()
        return name

    assert run_concurrently(lambda: run_step("first"), lambda: run_step("second")) == [
        "first",
        "second",
    ]


def test_step_exception_propagates_to_caller():
    with pytest.raises(ZeroDivisionError):
        run_concurrently(lambda: 1, lambda: 1 / 0, *[lambda: 2] * 30)


def test_cached_property_is_computed_once_across_threads():
    class Marts:
        builds = 0

        @threadsafe_cached_property
        def table(self):
            self.builds += 1
            return object()

    marts = Marts()
    assert len(set(run_concurrently(*[lambda: marts.table] * 8))) == 1
    assert marts.builds == 1


def test_result_cache_does_not_retry_failures():
    cache = ResultCache()
    for compute in (lambda: 1 / 0, lambda: 1):
        with pytest.raises(ZeroDivisionError):
            cache.get("mart", compute)
