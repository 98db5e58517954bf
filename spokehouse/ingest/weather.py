"""Read the city's daily weather from the nearest weather station and export it to CSV."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from spokehouse.functions.geo import haversine_distance_m
from spokehouse.sources import files
from spokehouse.sources.datasets import Sources
from spokehouse.sources.scratch import scratch_path

# Latitude and longitude of the city centre.
CITY_CENTRE = (40.7128, -74.0060)

# Maps source columns to their warehouse names, most of which include the unit.
WAREHOUSE_COLUMN_MAPPING = {
    "obs_date": "date_key",
    "tavg": "tavg_c",
    "prcp": "prcp_mm",
    "wspd": "wind_kph",
}


def get_city_weather(
    sources: Sources, centre: tuple[float, float] = CITY_CENTRE
) -> DataFrame:
    """Return daily observations from the weather station nearest to `centre`. Missing data is not filled in."""
    stations = sources("weather_stations")
    daily = sources("weather_daily")
    distance = haversine_distance_m("latitude", "longitude", *map(lit, centre))
    nearest = (
        stations.dropna(subset=["latitude", "longitude"])
        .orderBy(distance, "wx_station_id")
        .limit(1)
    )
    observations = daily.join(broadcast(nearest), "wx_station_id", "left_semi")
    return observations.drop("wx_station_id").withColumnsRenamed(
        WAREHOUSE_COLUMN_MAPPING
    )


def export_weather(
    weather: DataFrame, path: str, start_date: date, end_date: date
) -> DataFrame:
    """Export an inclusive date range to a single CSV file and return that file's rows.

    There is at most one row per day, so a single task writes the file. Any existing export is overwritten.
    """
    spark = weather.sparkSession
    filtered = weather.filter(col("date_key").between(start_date, end_date))
    staging_dir = scratch_path(spark, "weather")
    filtered.repartition(1).sortWithinPartitions("date_key").write.csv(
        staging_dir, header=True
    )
    files.copy_file(
        spark,
        f"{staging_dir}/{files.greatest_name(spark, staging_dir, 'part-*')}",
        path,
    )
    return spark.read.csv(files.escape_glob(path), schema=filtered.schema, header=True)
