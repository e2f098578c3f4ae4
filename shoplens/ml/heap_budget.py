"""Memory budgets that throttle concurrent model fits to avoid running out of JVM heap.

A forest fit holds all of its nodes in the driver JVM, and a boosting fit caches its rows on the executors.
"""

import threading
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

HEAP_FRACTION = 0.4
CACHE_FRACTION = 0.6

_budget_condition = threading.Condition()
_heap_reservations: list[int] = []
_cache_reservations: list[int] = []


def reserve_heap(spark: SparkSession, size: int) -> AbstractContextManager:
    """Return a context manager that blocks until it can reserve `size` bytes of driver heap."""
    return _reserve(
        _heap_reservations,
        size,
        HEAP_FRACTION * spark._jvm.java.lang.Runtime.getRuntime().maxMemory(),
    )


def reserve_cache(spark: SparkSession, size: int) -> AbstractContextManager:
    """Return a context manager that blocks until it can reserve `size` bytes of executor storage memory."""
    return _reserve(_cache_reservations, size, CACHE_FRACTION * cache_capacity(spark))


def cache_capacity(spark: SparkSession) -> int:
    """Return the total storage memory of all executors in bytes. In local mode, the driver is the executor."""
    spark_context = spark.sparkContext._jsc.sc()
    memory_status = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        spark_context.getExecutorMemoryStatus()
    )
    capacities = {address: memory_status[address]._1() for address in memory_status}
    driver_capacity = capacities.pop(
        spark_context.env().blockManager().blockManagerId().hostPort(), 0
    )
    return sum(capacities.values()) or driver_capacity


@contextmanager
def _reserve(taken: list[int], size: int, budget: float) -> Iterator[None]:
    """Reserve `size` bytes once they fit in `budget` with the reservations in `taken`. Oversized requests run alone."""
    with _budget_condition:
        _budget_condition.wait_for(lambda: not taken or sum(taken) + size <= budget)
        taken.append(size)
    try:
        yield
    finally:
        with _budget_condition:
            taken.remove(size)
            _budget_condition.notify_all()
