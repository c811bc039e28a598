"""Great-circle distance as a native Spark column expression.

The distance is evaluated by the JVM inside whole-stage code generation, on
tables and on streams alike, so no Python function runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used by the rollups.
EARTH_RADIUS_KM = 6371.0


def haversine_term(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """The haversine ``h = sin²(Δφ/2) + cos φ₁ · cos φ₂ · sin²(Δλ/2)``; angles in degrees."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    return F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(dlon / 2), 2
    )


def haversine_km(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = EARTH_RADIUS_KM
) -> Column:
    """Great-circle distance ``2·R·atan2(√h, √(1−h))`` between two positions.

    Returns 0.0, never NULL or NaN, when any coordinate is missing or NaN, and
    when rounding pushes ``h`` outside [0, 1]. ``h`` is deliberately not
    clamped: clamping with ``least`` would skip a NULL and turn a missing
    position into half the globe.
    """
    h = haversine_term(lat1, lon1, lat2, lon2)
    return F.when(h.between(0.0, 1.0), 2.0 * radius_km * F.atan2(F.sqrt(h), F.sqrt(1.0 - h))).otherwise(
        F.lit(0.0)
    )
