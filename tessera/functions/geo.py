"""Great-circle distance as a column expression."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in metres and metres per mile used by the distance formula.
EARTH_RADIUS_M = 6371000.0
METRES_PER_MILE = 1609.34
EARTH_RADIUS_MILES = EARTH_RADIUS_M / METRES_PER_MILE


def haversine_miles(lat: Column, lon: Column, lat0: Column | float, lon0: Column | float, angles: str = "degrees") -> Column:
    """Great-circle miles from (lat0, lon0), a fixed point or two other columns.

    ``angles="degrees"`` converts degrees to radians first. ``angles="radians"``
    feeds the values to the trigonometry unconverted (the legacy behaviour).
    """
    if angles not in ("degrees", "radians"):
        raise ValueError(f"unknown angles {angles!r}; use degrees or radians")
    if angles == "degrees":
        lat, lon = F.radians(lat), F.radians(lon)
        lat0, lon0 = (F.radians(c) if isinstance(c, Column) else math.radians(c) for c in (lat0, lon0))
    cos0 = F.cos(lat0) if isinstance(lat0, Column) else F.lit(math.cos(lat0))
    a = F.pow(F.sin((lat - lat0) / 2), 2) + cos0 * F.cos(lat) * F.pow(F.sin((lon - lon0) / 2), 2)
    return F.lit(EARTH_RADIUS_MILES) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def latitude_band(lat0: float, radius_miles: float) -> tuple[float, float]:
    """Latitudes (degrees) outside which no point lies within ``radius_miles``.

    The great-circle distance is at least the meridian arc between the two
    latitudes, so this band is a safe pre-filter that Parquet can use to skip
    row groups before the exact distance is computed.
    """
    delta = math.degrees(radius_miles / EARTH_RADIUS_MILES) * 1.0001 + 1e-9
    return lat0 - delta, lat0 + delta


def is_number(c: Column) -> Column:
    """Neither null nor NaN."""
    return c.isNotNull() & ~F.isnan(c)
