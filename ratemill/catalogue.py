"""Registry of named queries, which take a session and a data directory and return a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratemill.analytics import queries as analytics
from ratemill.ingest import queries as ingest
from ratemill.models import queries as models
from ratemill.plans import queries as plans
from ratemill.streaming import queries as streaming


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public DataFrame-returning functions of the `queries` modules, keyed by name."""
    return {
        name: function
        for module in (ingest, plans, analytics, models, streaming)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and function.__annotations__.get("return") is DataFrame
        and not name.startswith("_")
    }
