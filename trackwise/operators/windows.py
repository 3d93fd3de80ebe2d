"""Per-tracker windows over Telemetry: trailing count windows, arrival panes
and legs between consecutive events.

Telemetry rows are ordered per tracker by ``order`` (by default ``seq``);
``position`` is a bigint that never decreases along that order and is used to
split very large trackers across tasks (see :mod:`trackwise.operators.sequence`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from trackwise.functions.geo import distance
from trackwise.functions.timefmt import seconds_between
from trackwise.operators.sequence import DEFAULT_SPLIT, SkewSplit, trailing

#: Fields every window element carries, in wire order after ``seq``.
ITEM_FIELDS = ("seq", "tracker_id", "source_type", "event_dt", "arrival_dt", "latitude",
               "longitude", "speed", "fuel", "power", "gsm_signal", "gps_satellites")


def window_item(fields: Sequence[str] = ITEM_FIELDS) -> Column:
    return F.struct(*[F.col(f) for f in fields])


def trailing_windows(t: DataFrame, n: int = 6, out: str = "window",
                     order: Sequence[str] = ("seq",), position: str | Column = "seq",
                     split: SkewSplit | None = DEFAULT_SPLIT,
                     fields: Sequence[str] = ITEM_FIELDS) -> DataFrame:
    """Each event with the last ``min(n, k)`` events of its tracker in arrival
    order, itself included, oldest first. Short windows at a tracker's start
    are kept."""
    return trailing(t, "tracker_id", order, position, n, window_item(fields), out, split)


def pane_start(ts, period_s: int = 60) -> Column:
    """Start of the ``period_s`` pane holding ``ts``, aligned to 1970-01-01."""
    col = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    micros = F.timestamp_diff("MICROSECOND", epoch, col)
    period = F.lit(period_s * 1_000_000)
    start = F.floor(micros / period) * period
    return F.timestamp_add("MICROSECOND", start, epoch)


def arrival_panes(t: DataFrame, period_s: int = 60, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Groups each tracker's events into arrival-time panes ``[t, t+period)``.

    One row per tracker and non-empty pane: ``event_ids`` ascending,
    ``n_events``, ``max_event_dt`` and the last arrival by ``order`` as
    ``last``. The aggregation combines map-side, so a busy tracker does not
    land in one task; only its own panes do.
    """
    start = pane_start("arrival_dt", period_s)
    last = F.struct("seq", "event_dt", "speed", "power")
    return (t.withColumn("pane_start", start)
            .groupBy("tracker_id", "pane_start")
            .agg(F.sort_array(F.collect_list("seq")).alias("event_ids"),
                 F.count(F.lit(1)).cast("int").alias("n_events"),
                 F.max("event_dt").alias("max_event_dt"),
                 F.max_by(last, F.struct(*order)).alias("last"))
            .withColumn("pane_end", F.timestamp_add("SECOND", F.lit(period_s), F.col("pane_start"))))


def legs(t: DataFrame, order: Sequence[str] = ("seq",), position: str | Column = "seq",
         split: SkewSplit | None = DEFAULT_SPLIT) -> DataFrame:
    """One row per consecutive pair ``(e1, e2)`` of a tracker's events:
    signed whole seconds between event times, both speeds and positions, and the
    great-circle distance in kilometres, nautical miles and miles."""
    fields = ("seq", "event_dt", "arrival_dt", "latitude", "longitude", "speed")
    w = trailing_windows(t, 2, "_pair", order, position, split, fields)
    e1, e2 = F.col("_pair")[0], F.col("_pair")[1]
    args = (e1["latitude"], e1["longitude"], e2["latitude"], e2["longitude"])
    return (w.filter(F.size("_pair") == 2)
            .select("tracker_id",
                    e1["seq"].alias("from_seq"), e2["seq"].alias("to_seq"),
                    e1["event_dt"].alias("from_event_dt"), e2["event_dt"].alias("to_event_dt"),
                    e2["arrival_dt"].alias("to_arrival_dt"),
                    seconds_between(e1["event_dt"], e2["event_dt"]).alias("seconds"),
                    e1["speed"].alias("speed1"), e2["speed"].alias("speed2"),
                    e1["latitude"].alias("latitude1"), e1["longitude"].alias("longitude1"),
                    e2["latitude"].alias("latitude2"), e2["longitude"].alias("longitude2"),
                    distance(*args, unit="K").alias("distance_km"),
                    distance(*args, unit="N").alias("distance_nm"),
                    distance(*args, unit="M").alias("distance_mi")))
