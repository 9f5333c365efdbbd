"""Discover dataset jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillstream.plans import (
    delivery,
    erasure,
    exports,
    flow,
    learning,
    letters,
    monitors,
    networks,
    patterns,
    quality,
    reports,
    sketches,
    transfers,
    upkeep,
)

_MODULES = (
    flow,
    exports,
    transfers,
    upkeep,
    erasure,
    letters,
    delivery,
    quality,
    reports,
    patterns,
    monitors,
    networks,
    sketches,
    learning,
)


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's functions whose first two parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
