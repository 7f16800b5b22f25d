"""Registry of the queries that can run against a snapshot directory, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airstats.models import queries as models
from airstats.plans import queries as plans
from airstats.quality import queries as quality
from airstats.reports import queries as reports
from airstats.streaming import queries as streaming
from airstats.warehouse import queries as warehouse

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, warehouse, quality, reports, streaming, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
