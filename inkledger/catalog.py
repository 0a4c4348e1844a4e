"""Registry of named queries. Each takes a SparkSession and an input table directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from inkledger.audits import queries as audits
from inkledger.estimates import queries as estimates
from inkledger.plans import queries as loads
from inkledger.reports import queries as reports
from inkledger.streaming import queries as streams


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the imported ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in (loads, audits, reports, estimates, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
