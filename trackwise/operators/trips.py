"""Trips: a tracker's events split at long pauses.

In arrival order, a new trip starts at a tracker's first event and at every
event whose device time is more than ``pause_s`` after the previous
event's (by default the lost-signal timeout). A backward step in device
time does not start a trip. Each trip reports its events, time span, top
speed and the distance of its legs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from trackwise.functions.geo import distance
from trackwise.functions.timefmt import seconds_between
from trackwise.operators.sequence import DEFAULT_SPLIT, SkewSplit, running_sum
from trackwise.operators.windows import trailing_windows


def trip_segments(t: DataFrame, pause_s: int = 600, *, order: Sequence[str] = ("seq",),
                  position: str | Column = "seq",
                  split: SkewSplit | None = DEFAULT_SPLIT) -> DataFrame:
    """One row per trip: ``tracker_id, trip_no`` (1-based), first and last
    event ids (arrival order), start and end device time, events, top speed
    and distance in km (legs within the trip; null distances skipped)."""
    fields = ("seq", "event_dt", "latitude", "longitude")
    w = trailing_windows(t, 2, "_pair", order, position, split, fields)
    e1, e2 = F.get(F.col("_pair"), 0), F.get(F.col("_pair"), 1)
    paired = F.size("_pair") == 2
    gap = seconds_between(e1["event_dt"], e2["event_dt"])
    starts = ~paired | F.coalesce(gap > pause_s, F.lit(False))
    leg_km = F.when(paired & ~starts, distance(e1["latitude"], e1["longitude"], e2["latitude"],
                                               e2["longitude"], "K"))
    d = (w.withColumn("_start", starts.cast("int")).withColumn("_km", leg_km).drop("_pair"))
    d = running_sum(d, "tracker_id", order, position, F.col("_start"), "trip_no", split)
    return (d.groupBy("tracker_id", "trip_no")
            .agg(F.min("seq").alias("first_event_id"), F.max("seq").alias("last_event_id"),
                 F.min("event_dt").alias("start_dt"), F.max("event_dt").alias("end_dt"),
                 F.count(F.lit(1)).alias("events"), F.max("speed").alias("max_speed"),
                 F.coalesce(F.sum("_km"), F.lit(0.0)).alias("distance_km"))
            .withColumn("trip_no", F.col("trip_no").cast("bigint")))
