"""All queries that take a session and a data folder, by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripmart.analytics import queries as analytics
from tripmart.incremental import queries as incremental
from tripmart.models import queries as models
from tripmart.plans import queries as plans
from tripmart.quality import queries as quality
from tripmart.sources import queries as sources

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (sources, plans, quality, incremental, analytics, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and name[0] != "_"
}
