"""Great-circle distances and a spatial grid index for finding nearby points without a cross join."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    transform,
    zip_with,
)

from shelflink.functions.arrays import nested_literal

EARTH_RADIUS_KM = 6371.0


def distance_km(point_a: Column, point_b: Column) -> Column:
    """Return the great-circle distance between two structs of ``latitude`` and ``longitude`` in degrees."""

    def haversine(axis: str) -> Column:
        return F.pow(sin(radians(point_b[axis] - point_a[axis]) / 2), 2)

    cos_lat_product = cos(radians(point_a["latitude"])) * cos(
        radians(point_b["latitude"])
    )
    half_chord = sqrt(haversine("latitude") + cos_lat_product * haversine("longitude"))
    return 2 * EARTH_RADIUS_KM * asin(least(half_chord, lit(1.0)))


def grid_cell(point: Column, cell_size_km: float) -> Column:
    """Return the point's cell in an Earth-centered 3D grid. Poles and the antimeridian need no special handling."""
    latitude = radians(point["latitude"])
    longitude = radians(point["longitude"])
    unit_vector = (
        cos(latitude) * cos(longitude),
        cos(latitude) * sin(longitude),
        sin(latitude),
    )
    return array(
        *(
            floor(component * (EARTH_RADIUS_KM / cell_size_km))
            for component in unit_vector
        )
    )


def surrounding_cells(cell: Column) -> Column:
    """Return a cell and its 26 neighbors, which cover every point within one cell width of it."""
    offsets = nested_literal(
        list(product((-1, 0, 1), repeat=3)), "array<array<bigint>>"
    )
    return transform(
        offsets,
        lambda offset: zip_with(cell, offset, lambda index, delta: index + delta),
    )
