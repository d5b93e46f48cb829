"""Registry of the named queries available on the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from creditloom.plans import (
    features,
    ingestion,
    losses,
    monitoring,
    profiling,
    scorecards,
    scoring,
    servicing,
    steps,
    streams,
    training,
    validation,
)

_QUERY_MODULES = (
    ingestion,
    profiling,
    validation,
    features,
    steps,
    training,
    scoring,
    scorecards,
    losses,
    servicing,
    monitoring,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in _QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
