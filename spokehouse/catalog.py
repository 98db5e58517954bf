"""The ready-made queries by name. Each takes a session and a dataset folder, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics import queries as analytics
from spokehouse.ingest import queries as ingest
from spokehouse.marts import queries as marts
from spokehouse.plans import queries as plans
from spokehouse.prediction import queries as prediction
from spokehouse.quality import queries as quality
from spokehouse.staging import queries as staging
from spokehouse.vault import queries as vault


def discover_dataset_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of each package's `queries` module."""
    return {
        name: function
        for module in (
            ingest,
            staging,
            vault,
            marts,
            quality,
            plans,
            analytics,
            prediction,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
