"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tripmetrics.plans import (
    analyses,
    dashboards,
    monitoring,
    predictions,
    previews,
    reports,
    summaries,
    views,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        views,
        reports,
        summaries,
        dashboards,
        monitoring,
        previews,
        analyses,
        predictions,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
