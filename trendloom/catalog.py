"""Registry of built-in queries by name: the public functions of each package's `queries` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trendloom.analytics import queries as analytics
from trendloom.audits import queries as audits
from trendloom.jobs import queries as jobs
from trendloom.models import queries as models
from trendloom.operators import queries as operators
from trendloom.streaming import queries as streaming

# A query takes a SparkSession and a data directory.
Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (operators, jobs, streaming, audits, analytics, models)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
