"""Great-circle distance as a Spark Column expression."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Distance constants of the tracker pipeline: one degree of arc is
# 60 nautical-mile minutes of 1.1515 statute miles; miles convert to
# kilometres by 1.609344 and to nautical miles by 0.8684.
MILES_PER_DEGREE = 60 * 1.1515
KM_PER_MILE = 1.609344
NM_PER_MILE = 0.8684


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def arc_degrees(lat1, lon1, lat2, lon2) -> Column:
    """Central angle in degrees by the spherical law of cosines.

    The cosine is clamped to [-1, 1] so that identical points give 0 rather
    than NaN from rounding. Null when any coordinate is null.
    """
    la1, lo1, la2, lo2 = (F.radians(_col(c)) for c in (lat1, lon1, lat2, lon2))
    x = F.sin(la1) * F.sin(la2) + F.cos(la1) * F.cos(la2) * F.cos(lo1 - lo2)
    clamped = F.when(x > 1.0, F.lit(1.0)).when(x < -1.0, F.lit(-1.0)).otherwise(x)
    return F.degrees(F.acos(clamped))


def distance(lat1, lon1, lat2, lon2, unit: str = "K") -> Column:
    """Distance between two points: unit ``K`` kilometres, ``N`` nautical
    miles, anything else statute miles."""
    miles = arc_degrees(lat1, lon1, lat2, lon2) * F.lit(MILES_PER_DEGREE)
    if unit == "K":
        return miles * F.lit(KM_PER_MILE)
    if unit == "N":
        return miles * F.lit(NM_PER_MILE)
    return miles
