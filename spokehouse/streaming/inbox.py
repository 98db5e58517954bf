"""Input streams over raw Parquet files arriving under `<inbox>/<source name>/`, and the jobs that consume them."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokehouse.sources.datasets import INFORMATION, STATUS, TRIPS
from spokehouse.staging.trips import stage_trips
from spokehouse.streaming import loads, stations, trips
from spokehouse.streaming.batches import read_source_stream


@dataclass(frozen=True)
class Inbox:
    """Builds the input DataFrames for the streaming jobs."""

    spark: SparkSession
    root: str
    cutoff: date | None = None

    def raw_trips(self) -> DataFrame:
        return self._stream(TRIPS)

    def staged_trips(self) -> DataFrame:
        return stage_trips(self.raw_trips(), self.cutoff)

    def information(self) -> DataFrame:
        return self._stream(INFORMATION.table)

    def status(self) -> DataFrame:
        return self._stream(STATUS.table)

    def _stream(self, source_name: str) -> DataFrame:
        return read_source_stream(self.spark, f"{self.root}/{source_name}", source_name)


# Maps each job name to its entry point and the input streams passed after the warehouse argument.
STREAMING_JOBS = {
    "trip-vault": (loads.stream_trip_vault, [Inbox.staged_trips]),
    "station-satellite": (loads.stream_station_satellite, [Inbox.information]),
    "latest-status": (stations.stream_latest_status, [Inbox.status]),
    "empty-alerts": (stations.stream_empty_alerts, [Inbox.status]),
    "departures": (trips.stream_sliding_departures, [Inbox.raw_trips]),
    "trip-supply": (
        trips.stream_trip_supply,
        [Inbox.raw_trips, Inbox.status, Inbox.information],
    ),
}
