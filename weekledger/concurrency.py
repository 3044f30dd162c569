"""Concurrent execution of independent loads, so small ones use capacity left idle by large ones."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Concurrently run steps that write to different tables, and return their results in order.

    Each step inherits the caller's job group and scratch scope. Exceptions are raised only after
    all steps have finished, so no write is still in progress when the caller retries.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(copy_context().run, wrap_target(step)) for step in steps]
    return [future.result() for future in futures]
