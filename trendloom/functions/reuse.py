"""Caching for column expressions that are expensive to build."""

import functools
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column

Built = TypeVar("Built")


def reusable(build: Callable[..., Built]) -> Callable[..., Built]:
    """Cache the result of `build` when all arguments are column names.

    Each expression node takes several calls from Python to the JVM. For the decoder and the scorer,
    this is a significant share of micro-batch time. Columns are immutable and not bound to a
    session, so they are safe to share.
    """
    cached_build = functools.cache(build)

    @functools.wraps(build)
    def wrapper(*columns: Column | str) -> Built:
        are_names = all(isinstance(column, str) for column in columns)
        return cached_build(*columns) if are_names else build(*columns)

    return wrapper
