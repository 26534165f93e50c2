"""Geospatial helpers for points, places and the monitored region, in degrees of longitude and latitude."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    exists,
    flatten,
    floor,
    get,
    size,
    when,
)

from postlens.functions.numbers import is_finite

CELLS_PER_DEGREE = 4


class Region(NamedTuple):
    """An axis-aligned bounding box with inclusive bounds."""

    west: float
    south: float
    east: float
    north: float

    def contains(self, point: Column) -> Column:
        """Check whether a [longitude, latitude] pair lies within the region."""
        return get(point, 0).between(self.west, self.east) & get(point, 1).between(
            self.south, self.north
        )

    def touches(self, rings: Column) -> Column:
        """Check whether the bounding box of the rings' valid vertices intersects the region; null if none is valid."""
        vertices = F.filter(flatten(array_compact(rings)), is_point)
        return when(
            size(vertices) > 0,
            exists(vertices, lambda vertex: vertex[0] >= self.west)
            & exists(vertices, lambda vertex: vertex[0] <= self.east)
            & exists(vertices, lambda vertex: vertex[1] >= self.south)
            & exists(vertices, lambda vertex: vertex[1] <= self.north),
        )


# The bounding box of the Netherlands.
NETHERLANDS = Region(
    west=3.31497114423, south=50.803721015, east=7.09205325687, north=53.5104033474
)


def is_point(coordinates: Column) -> Column:
    """Check whether an array consists of exactly two finite numbers."""
    return (
        (size(coordinates) == 2)
        & is_finite(get(coordinates, 0))
        & is_finite(get(coordinates, 1))
    )


def grid_cell(lon: str = "lon", lat: str = "lat") -> list[Column]:
    """Return `cell_x` and `cell_y` of the quarter-degree grid cell containing a point."""
    return [
        floor(col(input_col) * CELLS_PER_DEGREE).cast("int").alias(output_col)
        for input_col, output_col in ((lon, "cell_x"), (lat, "cell_y"))
    ]
