"""Named query discovery."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from posmart.queries import (
    auditing,
    loading,
    modelling,
    refreshing,
    reporting,
    streams,
    upkeep,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            loading,
            refreshing,
            upkeep,
            auditing,
            reporting,
            streams,
            modelling,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
