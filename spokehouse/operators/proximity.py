"""Spatial distance join implemented as an equi-join on grid cells, valid across the poles and the date line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, floor, sequence

from spokehouse.functions.geo import haversine_distance_m, to_cartesian
from spokehouse.sources.scratch import prepare_lookup_table

_AXES = ("_cell_x", "_cell_y", "_cell_z")


def join_within_radius(
    points: DataFrame,
    sites: DataFrame,
    point_coords: tuple[str, str],
    site_coords: tuple[str, str],
    radius_m: float,
    how: str = "inner",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join each point to the sites at most `radius_m` away that match it on `keys`.

    Each site is indexed in a 3D grid under its own cell and the adjacent ones. A point probes only
    its own cell, so the large side is never exploded and the join produces no duplicate pairs.
    """
    # A chord is never longer than its arc; the extra metre covers floating-point error.
    cell_size = radius_m + 1
    for name, position in zip(_AXES, to_cartesian(*site_coords)):
        cell = floor(position / cell_size)
        sites = sites.withColumn(name, explode(sequence(cell - 1, cell + 1)))
    site_keys = {key: f"_site_{key}" for key in keys}
    join_conditions = [
        *(col(key) == col(site_key) for key, site_key in site_keys.items()),
        *(
            floor(position / cell_size) == col(name)
            for name, position in zip(_AXES, to_cartesian(*point_coords))
        ),
        haversine_distance_m(*point_coords, *site_coords) <= radius_m,
    ]
    site_index = prepare_lookup_table(sites.withColumnsRenamed(site_keys))
    return points.join(site_index, join_conditions, how).drop(
        *_AXES, *site_keys.values()
    )
