"""Memory management for Python workers, which are reused across tasks and count against executor memory."""

import ctypes
import os
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 << 20

_worker_cache: dict[Hashable, Any] = {}
_used_keys: set[Hashable] = set()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes unless already configured. Both the JVM and Python hold each batch."""
    if spark.conf.get(_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_CONFIG_KEY, _BATCH_BYTES)


def kept[Value](key: Hashable, factory: Callable[[], Value]) -> Value:
    """Get or create an expensive object in the worker cache. It is evicted after a task that does not use it."""
    if key not in _worker_cache:
        _worker_cache[key] = factory()
    _used_keys.add(key)
    return _worker_cache[key]


@contextmanager
def broadcast(spark: SparkSession, value: Any) -> Iterator[Broadcast]:
    """Broadcast a value of bounded size and unpersist it from the executors on exit."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.unpersist()


@contextmanager
def task() -> Iterator[None]:
    """Track a task's cache usage, then evict unused entries and release freed memory to the OS on exit."""
    _used_keys.clear()
    try:
        yield
    finally:
        for key in _worker_cache.keys() - _used_keys:
            del _worker_cache[key]
        pa.default_memory_pool().release_unused()
        # glibc's allocator retains freed memory until it is explicitly trimmed.
        if os.name == "posix" and (
            malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            malloc_trim(0)
