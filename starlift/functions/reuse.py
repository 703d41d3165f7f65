"""Memoization of column expressions shared by many query plans."""

from __future__ import annotations

import threading
from collections.abc import Callable, Hashable
from functools import lru_cache, wraps

from pyspark.sql import Column

_EXPRESSION_CACHE_SIZE = 1024

_build_lock = threading.RLock()


def built_once(builder: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder on its hashable arguments.

    Every function in an expression costs several JVM calls, which adds up to seconds across the
    datasets of a conversion or the micro-batches of a stream. Jobs planned concurrently wait on a
    lock while one of them builds the expression.
    """
    cached_builder = lru_cache(_EXPRESSION_CACHE_SIZE)(builder)

    @wraps(builder)
    def wrapper(*args: Hashable) -> Column:
        with _build_lock:
            return cached_builder(*args)

    return wrapper
