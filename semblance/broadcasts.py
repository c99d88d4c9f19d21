"""Scoped broadcast variables that long-running jobs can release after use."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import Broadcast
from pyspark.sql import SparkSession

_made: ContextVar[list[Broadcast]] = ContextVar("broadcasts")


def share[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a value and register it with the active scope, if any. The caller must bound the value's size."""
    broadcast = spark.sparkContext.broadcast(value)
    _made.get([]).append(broadcast)
    return broadcast


@contextmanager
def broadcast_scope() -> Iterator[None]:
    """On exit, destroy the broadcasts that this thread created with ``share`` inside the block.

    DataFrames built inside the block must not be evaluated after it exits.
    """
    broadcasts = []
    token = _made.set(broadcasts)
    try:
        yield
    finally:
        _made.reset(token)
        for broadcast in broadcasts:
            broadcast.destroy()
