"""What a tracker's stored history tells: clean events, fuel used by day,
periods offline, and where the fleet drives."""

from __future__ import annotations

from datetime import datetime
from math import pi

from pyspark.sql import Column, DataFrame, functions as F

from trackwise.functions.timefmt import epoch_micros, floor_to, ntz
from trackwise.operators.graph import stored
from trackwise.operators.reports import PAYLOAD_COLUMNS
from trackwise.operators.sequence import DEFAULT_SPLIT, SkewSplit, prior_max, running_sum, trailing
from trackwise.operators.state import profile_update_flags
from trackwise.params import SIGNAL_LOST

SOURCE_TYPES = ("GPSTracker", "CanBus", "FuelProbe")
DEEPEST_ZOOM = 14


def clean_events(events: DataFrame, oldest_days: int = 30) -> DataFrame:
    """One row per distinct payload of the stored ``events``.

    Of its copies, the first gives ``event_id`` and ``arrival_dt``. A device
    time after the arrival, or over ``oldest_days`` before it, is replaced by
    the arrival's second (``time_repaired``). Positions at 0, 0 or with one
    coordinate become null, and known source types get their usual spelling.
    """
    first = F.min(F.struct("event_id", F.coalesce("kafka_timestamp", "ins_dt").alias("arrival_dt")))
    once = events.groupBy(*PAYLOAD_COLUMNS).agg(first.alias("first"), F.count("*").alias("copies"))
    at, arrival = F.col("event_dt"), F.col("first.arrival_dt")
    wrong = F.coalesce((at > arrival) | (at < F.timestamp_add("DAY", F.lit(-oldest_days), arrival)), F.lit(False))
    fixed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    plain = F.lower(F.replace("source_type", F.lit(" "), F.lit("")))
    source = F.coalesce(*[F.when(plain == name.lower(), name) for name in SOURCE_TYPES], "source_type")
    return once.select(
        "first.event_id", "tracker_id", source.alias("source_type"), F.when(wrong, floor_to(arrival, 1)).otherwise(at).alias("event_dt"),
        arrival.alias("arrival_dt"), wrong.alias("time_repaired"), "fuel", "power", "speed",
        F.when(fixed, F.col("latitude")).alias("latitude"), F.when(fixed, F.col("longitude")).alias("longitude"),
        "gsm_signal", "gps_satellites", "copies")


def fuel_ledger(t: DataFrame, step_pct: int = 10, split: SkewSplit | None = DEFAULT_SPLIT) -> DataFrame:
    """Each tracker's fuel by device day: ``start_fuel, end_fuel`` and what was
    ``filled``, ``drained`` and ``burned`` between them.

    A change of at least ``step_pct`` percent of the fuel before it is a
    filling or a drain; smaller ones are consumption. Events without a fuel
    level are left out. A day starts with the level that the day before ended
    with, so changes between days count on the later one.
    """
    order = ("event_dt", "seq")
    levels = t.where("fuel is not null").select("tracker_id", *order, "fuel")
    pairs = trailing(levels, "tracker_id", order, epoch_micros("event_dt"), 2, F.col("fuel"), "pair", split)
    before = F.when(F.size("pair") == 2, F.col("pair")[0]).otherwise(F.col("fuel"))
    changes = pairs.select("tracker_id", F.to_date("event_dt").alias("day"), F.struct(*order).alias("at"), "fuel", before.alias("before"),
                           (F.col("fuel").cast("bigint") - before).alias("change"))
    change = F.col("change")
    step = F.abs(change) * 100 >= F.greatest("before", F.lit(1)).cast("bigint") * step_pct
    total = lambda when: F.coalesce(F.sum(F.when(when, F.abs(change))), F.lit(0))
    return changes.groupBy("tracker_id", "day").agg(
        F.min_by("before", "at").alias("start_fuel"), F.max_by("fuel", "at").alias("end_fuel"),
        total(step & (change > 0)).alias("filled"), total(step & (change < 0)).alias("drained"),
        F.coalesce(-F.sum(F.when(~step, change)), F.lit(0)).alias("burned"))


def outages(t: DataFrame, alert_log: DataFrame, previous: DataFrame, previous_as_of: datetime,
            split: SkewSplit | None = DEFAULT_SPLIT) -> DataFrame:
    """Every period in which a tracker was offline: ``tracker_id, start_dt,
    end_dt, alerts`` and its last known position then.

    A lost-signal alert after ``previous_as_of`` takes a known tracker offline,
    until an event arrives that advances its snapshot; of those at one time, the
    event comes first. ``start_dt`` is null if the ``previous`` snapshot already
    had the tracker offline, ``end_dt`` if it still is.
    """
    start, event, alert = 0, 1, 2
    nothing = F.lit(None).cast("struct<event_dt:timestamp_ntz,latitude:double,longitude:double>").alias("seen")
    marks = profile_update_flags(t, previous, split=split).where("profile_updated").select(
        "tracker_id", F.col("arrival_dt").alias("at"), F.lit(event).alias("kind"), F.col("seq").alias("nr"),
        F.struct("event_dt", "latitude", "longitude").alias("seen"))
    marks = marks.unionByName(alert_log.where((F.col("trigger_type") == SIGNAL_LOST) & (F.col("trigger_dt") > ntz(previous_as_of))).select(
        "tracker_id", F.col("trigger_dt").alias("at"), F.lit(alert).alias("kind"), F.col("trigger_id").alias("nr"), nothing))
    marks = stored(marks.unionByName(previous.where(~F.col("online")).select(
        "tracker_id", ntz(previous_as_of).alias("at"), F.lit(start).alias("kind"), F.lit(0).cast("bigint").alias("nr"), nothing)), "online_marks")

    # a period holds what follows an event, up to and including the next event
    kind, frame = F.col("kind"), ("tracker_id", ("at", "kind", "nr"), epoch_micros("at"))
    came = (kind == event).cast("bigint")
    timeline = prior_max(running_sum(marks, *frame, came, "events", split), *frame, "seen", "last_seen", split)
    periods = timeline.groupBy("tracker_id", (F.col("events") - came).alias("period")).agg(
        F.bool_or(kind == start).alias("from_start"), F.min(F.when(kind == alert, F.col("at"))).alias("alerted"),
        F.min(F.when(kind == event, F.col("at"))).alias("end_dt"), F.count_if(kind == alert).alias("alerts"),
        F.max(F.when(kind == alert, F.col("last_seen"))).alias("seen"))
    offline = periods.where("from_start or alerts > 0").join(
        previous.select("tracker_id", F.struct("latitude", "longitude").alias("was")), "tracker_id", "left")
    place = lambda c: F.when(F.col("seen").isNull(), F.col("was")[c]).otherwise(F.col("seen")[c]).alias(c)
    return offline.where("period > 0 or was is not null").select(
        "tracker_id", F.when(~F.col("from_start"), F.col("alerted")).alias("start_dt"), "end_dt", "alerts", place("latitude"), place("longitude"))


def tile(zoom: int) -> tuple[Column, Column]:
    """Column and row of the web map tile that a position lies in."""
    lat, n = F.radians("latitude"), 1 << zoom
    return (F.floor((F.col("longitude") + 180) / 360 * n).cast("int"),
            F.floor((1 - F.log(F.tan(lat) + 1 / F.cos(lat)) / pi) / 2 * n).cast("int"))


def map_tiles(t: DataFrame, deepest: int = DEEPEST_ZOOM) -> DataFrame:
    """Events, distinct trackers and mean speed of moving trackers per map tile,
    for every zoom from 0 to ``deepest``.

    Events are first counted per tracker and deepest tile. The tiles above are
    sums of these, so events are read and shuffled once, and the one tile of
    zoom 0 is counted from parts.
    """
    x, y = tile(deepest)
    driving = t.where("speed > 0 and latitude between -85 and 85 and longitude >= -180 and longitude < 180 and not (latitude = 0 and longitude = 0)")
    found = driving.groupBy(x.alias("x"), y.alias("y"), "tracker_id").agg(F.count("*").alias("n"), F.sum("speed").alias("speeds"))
    up = F.expr(f"{deepest} - zoom")
    every = found.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(deepest)))).withColumns(
        {c: F.call_function("shiftright", F.col(c), up) for c in ("x", "y")})
    per_tracker = every.groupBy("zoom", "x", "y", "tracker_id").agg(F.sum("n").alias("n"), F.sum("speeds").alias("speeds"))
    return per_tracker.groupBy("zoom", "x", "y").agg(F.sum("n").alias("events"), F.count("*").alias("trackers"),
                                                     (F.sum("speeds") / F.sum("n")).alias("mean_speed"))
