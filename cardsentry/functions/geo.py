"""Great-circle distance and travel speed as column expressions.

Distance uses the spherical law of cosines in degrees of arc, converted with
60 nautical miles per degree, 1.1515 statute miles per nautical mile and
1.609344 km per mile, i.e. 111.18957696 km per degree. The cosine is clamped
to [-1, 1] so that rounding never takes it outside acos's domain, and
identical places give exactly 0; a null coordinate gives a null distance.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Degrees of arc to km: 60 nautical miles, 1.1515 miles each, 1.609344 km per mile.
KM_PER_DEGREE = 60 * 1.1515 * 1.609344


def _c(x):
    return F.col(x) if isinstance(x, str) else x


def great_circle_km(lat1, lon1, lat2, lon2) -> Column:
    lat1, lon1, lat2, lon2 = map(_c, (lat1, lon1, lat2, lon2))
    cosine = (F.sin(F.radians(lat1)) * F.sin(F.radians(lat2))
              + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.cos(F.radians(lon1 - lon2)))
    clamped = F.least(F.greatest(cosine, F.lit(-1.0)), F.lit(1.0))
    known = lat1.isNotNull() & lon1.isNotNull() & lat2.isNotNull() & lon2.isNotNull()
    same = (lat1 == lat2) & (lon1 == lon2)
    return (F.when(known & same, F.lit(0.0))
            .when(known, F.degrees(F.acos(clamped)) * F.lit(KM_PER_DEGREE)))


def travel_kmh(km, hours) -> Column:
    """km / hours when time advances, else positive infinity (also for 0 km)."""
    km, hours = _c(km), _c(hours)
    return F.when(hours > 0, km / hours).otherwise(F.lit(float("inf")))


def great_circle_km_np(lat1, lon1, lat2, lon2) -> np.ndarray:
    """The same distance for arrays of places, used inside the per-card fold; NaN where a coordinate is."""
    first, second = np.radians(lat1), np.radians(lat2)
    cosine = np.sin(first) * np.sin(second) + np.cos(first) * np.cos(second) * np.cos(np.radians(lon1 - lon2))
    same = (lat1 == lat2) & (lon1 == lon2)
    return np.where(same, 0.0, np.degrees(np.arccos(np.clip(cosine, -1.0, 1.0))) * KM_PER_DEGREE)
