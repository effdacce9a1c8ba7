"""Registry of the library's queries, keyed by name. Each takes a SparkSession and a folder of input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ruckmart.analytics import queries as analytics
from ruckmart.identity import queries as identity
from ruckmart.jobs import queries as jobs
from ruckmart.learning import queries as learning
from ruckmart.plans import queries as plans
from ruckmart.quality import queries as quality
from ruckmart.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (jobs, plans, quality, identity, analytics, learning, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
