"""Submit independent Spark actions concurrently, so that small tables don't leave the cluster idle."""

from __future__ import annotations

import contextvars
import functools
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_WORKERS = 12


def _submit(
    spark: SparkSession,
    pool: ThreadPoolExecutor,
    action: Callable[[Item], Result],
    item: Item,
) -> Future:
    """Submit an action that inherits the caller's job group, tags and scratch scope."""
    return pool.submit(
        contextvars.copy_context().run, inheritable_thread_target(spark)(action), item
    )


def parallel_map(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to all items concurrently under the caller's job group and tags. Return results in order."""
    with ThreadPoolExecutor(MAX_WORKERS) as pool:
        futures = [_submit(spark, pool, action, item) for item in items]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


@contextmanager
def working_ahead(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = MAX_WORKERS,
) -> Iterator[Iterator[Result]]:
    """Run ``action`` on up to ``at_once`` items concurrently and yield an iterator over the results in input order.

    An exception is raised when iteration reaches the failed item. Exiting early cancels the remaining Spark jobs.
    """
    context = spark.sparkContext
    job_tag = f"sitemerge-{uuid.uuid4().hex}"

    def run_with_job_tag(item: Item) -> Result:
        context.addJobTag(job_tag)
        return action(item)

    with ThreadPoolExecutor(at_once) as pool:
        futures = [_submit(spark, pool, run_with_job_tag, item) for item in items]
        try:
            yield (future.result() for future in futures)
        finally:
            # An action that is between jobs can still submit another, so keep cancelling until all have stopped.
            while running := [
                future
                for future in futures
                if not future.cancel() and not future.done()
            ]:
                context.cancelJobsWithTag(job_tag)
                wait(running, timeout=1)


def run_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in order."""
    return parallel_map(spark, lambda action: action(), actions)


def once(method: Callable[[Any], Result]) -> Callable[[Any], Result]:
    """Memoize a no-argument method per instance. It runs once, and all callers share its result or exception."""
    cache_attr = f"_once_{method.__qualname__}"

    @functools.wraps(method)
    def wrapper(self: Any) -> Result:
        new_future: Future = Future()
        cached_future = vars(self).setdefault(cache_attr, new_future)
        if cached_future is new_future:
            try:
                new_future.set_result(method(self))
            except BaseException as error:
                new_future.set_exception(error)
        return cached_future.result()

    return wrapper
