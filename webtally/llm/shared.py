"""Lookup structures that are built once per worker and cached across tasks."""

from collections.abc import Callable
from typing import Generic, TypeVar

from pyspark.sql import SparkSession

Value = TypeVar("Value")


class BroadcastResource(Generic[Value]):
    """Lazily builds and caches `factory(*arguments)` on each worker. The caller must bound the arguments' size.

    Only the arguments are broadcast. They must be plain data because, unlike a task, a broadcast can't ship this
    package's code.
    """

    def __init__(self, spark: SparkSession, factory: Callable[..., Value], *arguments):
        self._build = factory
        self._broadcast = spark.sparkContext.broadcast({"arguments": arguments})

    @property
    def value(self) -> Value:
        """The resource, built on first access and cached for as long as the worker retains the broadcast."""
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = self._build(*cache["arguments"])
        return cache["value"]
