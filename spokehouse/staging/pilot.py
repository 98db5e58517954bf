"""Map data from the pilot districts, whose docks are polled every ten minutes, to the city reports' input schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokehouse.sources.datasets import Sources


def stage_pilot_trips(sources: Sources) -> DataFrame:
    """Return pilot trips with station keys cast to string station IDs."""
    station_id_exprs = (
        f"string({side}_station_key) AS {side}_station_id" for side in ("start", "end")
    )
    return sources("pilot_trips").selectExpr(
        "started_at", "ended_at", *station_id_exprs
    )


def stage_pilot_reports(sources: Sources) -> DataFrame:
    """Return pilot polls as status reports keyed by `station_code`."""
    columns = (
        "string(station_key) AS station_code",
        "ts",
        "num_bikes_available",
        "true AS is_installed",
        "is_renting",
    )
    return sources("pilot_status").selectExpr(*columns)
