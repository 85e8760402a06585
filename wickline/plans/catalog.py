"""Registry of this package's queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wickline.plans import (
    dashboard,
    indicators,
    ingestion,
    loading,
    maintenance,
    markets,
    modelling,
    monitoring,
    refreshing,
    streams,
)

QUERY_MODULES = (
    ingestion,
    loading,
    refreshing,
    maintenance,
    dashboard,
    indicators,
    monitoring,
    markets,
    modelling,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in ``QUERY_MODULES``, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
