"""The four alert rules, written once as Column predicates on a window.

Each rule reads a trailing window (an array of event structs, oldest first)
or an arrival pane, and yields zero or one alert per row. A window holding a
null in a field the rule reads never fires. ``detect_all`` evaluates the
three count-window rules in one pass over one shared window, so the events
are shuffled and sorted once, and adds the lost-signal panes.

Every alert carries ``tracker_id, trigger_type, seq`` (the closing event),
``event_dt, trigger_dt, trigger_info``, ``window_ids`` and a stable
``trigger_id``; ``window`` keeps the events themselves for wire rendering.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, functions as F

from trackwise.functions.geo import distance
from trackwise.functions.hashing import uuid_text
from trackwise.functions.timefmt import add_seconds, iso_local, ntz, seconds_between
from trackwise.operators.sequence import DEFAULT_SPLIT, SkewSplit, following
from trackwise.operators.windows import arrival_panes, trailing_windows, window_item
from trackwise.params import (
    FUEL_LEVEL_JUMP, POWER_LOST, SIGNAL_LOST, TRACKER_DATA_GAP,
    DataGapParams, FuelJumpParams, PowerLostParams, SignalLostParams,
)

ALERT_COLUMNS = ("tracker_id", "trigger_type", "seq", "event_dt", "trigger_dt", "trigger_info",
                 "window_ids", "trigger_id")


def _true(c: Column) -> Column:
    """A condition that treats null as false."""
    return F.coalesce(c, F.lit(False))


def _ids(w: Column) -> Column:
    return F.transform(w, lambda x: x["seq"])


def _last(w: Column, k: int) -> Column:
    """The last ``min(k, size)`` elements of ``w`` (never an empty slice for
    short windows)."""
    size = F.size(w)
    return F.slice(w, F.greatest(size - k + 1, F.lit(1)), k)


def _common(rule: str, w: Column, event_dt: Column, trigger_dt: Column, info: Column) -> dict:
    seq = F.get(w, F.size(w) - 1)["seq"]
    return {
        "tracker_id": F.col("tracker_id"),
        "trigger_type": F.lit(rule),
        "seq": seq,
        "event_dt": event_dt,
        "trigger_dt": trigger_dt,
        "trigger_info": info,
        "window_ids": _ids(w),
        "trigger_id": uuid_text(F.col("tracker_id"), F.lit(rule), seq),
        "window": w,
    }


# --- data gap -------------------------------------------------------------

def data_gap_rule(window: Column, p: DataGapParams = DataGapParams()):
    """A moving tracker reappears far away after a pause: for the last two
    events, signed seconds ``>= gap_s``, both speeds ``>= speed`` and the
    distance ``>= distance_m``. Returns ``(condition, columns, extras)``."""
    w = _last(window, 2)
    e1, e2 = F.get(w, 0), F.get(w, 1)
    secs = seconds_between(e1["event_dt"], e2["event_dt"])
    metres = distance(e1["latitude"], e1["longitude"], e2["latitude"], e2["longitude"], "K") * 1000.0
    cond = _true((F.size(w) == 2) & (secs >= p.gap_s) & (e1["speed"] >= p.speed)
                 & (e2["speed"] >= p.speed) & (metres >= float(p.distance_m)))
    info = F.format_string("Time gap: %s s, speed1: %s km/h, speed2: %s km/h, distance: %s m.",
                           secs.cast("string"), e1["speed"].cast("string"),
                           e2["speed"].cast("string"), metres.cast("string"))
    cols = _common(TRACKER_DATA_GAP, w, e2["event_dt"], e2["arrival_dt"], info)
    return cond, cols, {"gap_s": secs, "distance_m": metres}


# --- fuel jump ------------------------------------------------------------

def fuel_jump_rule(window: Column, p: FuelJumpParams = FuelJumpParams()):
    """Fuel steps down or up from the window's first event and stays there:
    every later event differs by at least ``spike_pct`` percent of the first
    level (of 1 when that is not positive), all in the same direction."""
    w = _last(window, p.n)
    m = F.size(w)
    e1 = F.get(w, 0)
    first = e1["fuel"]
    rest = F.slice(w, 2, F.greatest(m - 1, F.lit(1)))
    div = F.when(first > 0, first).otherwise(F.lit(1)).cast("double")

    def diff(x):
        return first - x["fuel"]

    big = F.forall(rest, lambda x: F.abs(diff(x).cast("double") / div) * 100.0 >= float(p.spike_pct))
    down = F.forall(rest, lambda x: diff(x) > 0)
    up = F.forall(rest, lambda x: diff(x) < 0)
    cond = _true((m >= 3) & F.forall(w, lambda x: x["fuel"].isNotNull()) & big & (down | up))
    direction = F.when(down, F.lit("DROPPED")).otherwise(F.lit("JUMPED"))
    last = F.get(w, m - 1)
    cols = _common(FUEL_LEVEL_JUMP, w, e1["event_dt"], last["arrival_dt"],
                   F.concat(F.lit("Fuel level "), direction))
    return cond, cols, {"direction": direction}


# --- power lost -----------------------------------------------------------

def power_lost_rule(window: Column, p: PowerLostParams = PowerLostParams()):
    """Power falls to zero and stays there while moving: every speed is above
    ``speed``, the first ``m - zeros`` events have power and the last
    ``zeros`` have none. Windows shorter than ``zeros`` are skipped."""
    w = _last(window, p.n)
    m = F.size(w)
    powered = F.slice(w, 1, F.greatest(m - p.zeros, F.lit(0)))
    dead = F.slice(w, F.greatest(m - p.zeros + 1, F.lit(1)), p.zeros)
    cond = _true((m >= p.zeros)
                 & F.forall(w, lambda x: x["speed"] > p.speed)
                 & F.forall(powered, lambda x: x["power"] > 0)
                 & F.forall(dead, lambda x: x["power"] <= 0))
    info = F.format_string("Power greater then zero for %d and zero for %d events",
                           m - p.zeros, F.lit(p.zeros))
    last = F.get(w, m - 1)
    cols = _common(POWER_LOST, w, last["event_dt"], last["arrival_dt"], info)
    return cond, cols, {}


def _apply(tw: DataFrame, rule, extras: Sequence[str] = (), keep_window: bool = False) -> DataFrame:
    cond, cols, extra = rule
    names = list(ALERT_COLUMNS) + list(extras) + (["window"] if keep_window else [])
    allcols = {**cols, **extra}
    return tw.filter(cond).select(*[allcols[n].alias(n) for n in names])


def data_gap(t: DataFrame, p: DataGapParams = DataGapParams(), *, order=("seq",), position="seq",
             split: SkewSplit | None = DEFAULT_SPLIT, keep_window: bool = False) -> DataFrame:
    """Data-gap alerts with ``gap_s`` and ``distance_m`` measured."""
    tw = trailing_windows(t, 2, "window", order, position, split)
    return _apply(tw, data_gap_rule(F.col("window"), p), ("gap_s", "distance_m"), keep_window)


def fuel_jump(t: DataFrame, p: FuelJumpParams = FuelJumpParams(), *, order=("seq",),
              position="seq", split: SkewSplit | None = DEFAULT_SPLIT,
              keep_window: bool = False) -> DataFrame:
    """Fuel-jump alerts with their ``direction``."""
    tw = trailing_windows(t, p.n, "window", order, position, split)
    return _apply(tw, fuel_jump_rule(F.col("window"), p), ("direction",), keep_window)


def power_lost(t: DataFrame, p: PowerLostParams = PowerLostParams(), *, order=("seq",),
               position="seq", split: SkewSplit | None = DEFAULT_SPLIT,
               keep_window: bool = False) -> DataFrame:
    """Windowed power-lost alerts."""
    tw = trailing_windows(t, p.n, "window", order, position, split)
    return _apply(tw, power_lost_rule(F.col("window"), p), (), keep_window)


def power_lost_instant(t: DataFrame) -> DataFrame:
    """The deprecated instant rule: every event with ``speed > 0`` and
    ``power <= 0``. A stateless filter."""
    info = F.format_string("Speed: %s km/h, powerLevel: %s",
                           F.col("speed").cast("string"), F.col("power").cast("string"))
    return (t.filter(_true((F.col("speed") > 0) & (F.col("power") <= 0)))
            .select("tracker_id", F.lit(POWER_LOST).alias("trigger_type"), "seq", "event_dt",
                    F.col("arrival_dt").alias("trigger_dt"), info.alias("trigger_info")))


# --- lost signal ----------------------------------------------------------

def is_stale(p: SignalLostParams) -> Column:
    """Whether an arrival pane raises a lost-signal alert."""
    cutoff = F.timestamp_add("SECOND", F.lit(-p.timeout_s), F.col("pane_end"))
    return _true((F.col("max_event_dt") < cutoff) & (F.col("last.speed") > p.speed) & (F.col("last.power") > p.power))


def stale_panes(t: DataFrame, p: SignalLostParams = SignalLostParams(), order: Sequence[str] = ("seq",)) -> DataFrame:
    """Arrival panes whose events are all older than ``timeout_s`` at the
    pane's end and whose last arrival is moving and powered."""
    return arrival_panes(t, p.period_s, order).filter(is_stale(p))


def signal_lost_stale(t: DataFrame, p: SignalLostParams = SignalLostParams(),
                      keep_window: bool = False, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Lost-signal alerts as the tracker pipeline raises them: a tracker
    that delivers only stale data in a whole pane. A tracker that simply goes
    quiet never fires here; see :func:`signal_lost_silence`."""
    fired = stale_panes(t, p, order)
    info = F.format_string("Last EventDt: %s, processingDt: %s",
                           iso_local(F.col("last.event_dt")), iso_local(F.col("pane_end")))
    cols = [
        F.col("tracker_id"), F.lit(SIGNAL_LOST).alias("trigger_type"),
        F.col("last.seq").alias("seq"), F.col("last.event_dt").alias("event_dt"),
        F.col("pane_end").alias("trigger_dt"), info.alias("trigger_info"),
        F.col("event_ids").alias("window_ids"),
        uuid_text(F.col("tracker_id"), F.lit(SIGNAL_LOST), F.col("last.seq")).alias("trigger_id"),
    ]
    out = fired.select(*cols, "pane_start")
    if keep_window:
        return out
    return out.drop("pane_start")


def signal_lost_silence(t: DataFrame, as_of: datetime | Column,
                        p: SignalLostParams = SignalLostParams(), *, order=("seq",),
                        position="seq", split: SkewSplit | None = DEFAULT_SPLIT) -> DataFrame:
    """Lost-signal alerts for trackers that go quiet: a moving, powered event
    after which the tracker's next arrival (or ``as_of``) is more than
    ``timeout_s`` later. ``trigger_dt`` is when the timeout expired."""
    nxt = following(t, "tracker_id", order, position, F.struct("arrival_dt"), "_next", split)
    end = F.coalesce(F.col("_next.arrival_dt"),
                     ntz(as_of))
    gap_us = F.timestamp_diff("MICROSECOND", F.col("arrival_dt"), end)
    return (nxt.filter(_true((F.col("speed") > p.speed) & (F.col("power") > p.power)
                             & (gap_us > F.lit(p.timeout_s * 1_000_000))))
            .select("tracker_id", F.lit(SIGNAL_LOST).alias("trigger_type"), "seq", "event_dt",
                    add_seconds("arrival_dt", p.timeout_s).alias("trigger_dt"),
                    seconds_between(F.col("arrival_dt"), end).alias("silence_s")))


# --- all wired rules ------------------------------------------------------

def window_alerts(windows: DataFrame, gap: DataGapParams = DataGapParams(), fuel: FuelJumpParams = FuelJumpParams(),
                  power: PowerLostParams = PowerLostParams(), keep_window: bool = False) -> DataFrame:
    """Alerts of the three count-window rules on shared windows (``window``)
    that are long enough for each of them."""
    w = F.col("window")
    names = list(ALERT_COLUMNS) + (["window"] if keep_window else [])
    structs = [F.when(cond, F.struct(*[cols[k].alias(k) for k in names])) for cond, cols, _ in
               (data_gap_rule(w, gap), fuel_jump_rule(w, fuel), power_lost_rule(w, power))]
    return windows.select(F.explode(F.filter(F.array(*structs), lambda a: a.isNotNull())).alias("a")).select("a.*")


def detect_all(t: DataFrame, gap: DataGapParams = DataGapParams(),
               fuel: FuelJumpParams = FuelJumpParams(), power: PowerLostParams = PowerLostParams(),
               signal: SignalLostParams = SignalLostParams(), *, order=("seq",), position="seq",
               split: SkewSplit | None = DEFAULT_SPLIT, keep_window: bool = False) -> DataFrame:
    """The bag union of the data-gap, fuel-jump, windowed power-lost and
    stale lost-signal alerts. The three count-window rules share one window
    of ``max(2, fuel.n, power.n)`` events; no alert suppresses another."""
    n = max(2, fuel.n, power.n)
    fired = window_alerts(trailing_windows(t, n, "window", order, position, split), gap, fuel, power, keep_window)
    panes = signal_lost_stale(t, signal)
    if keep_window:
        pane_window = panes_with_events(t, panes)
        out = fired.unionByName(pane_window)
    else:
        out = fired.unionByName(panes)
    return out


def panes_with_events(t: DataFrame, alerts: DataFrame) -> DataFrame:
    """Attaches to stale-pane alerts the pane's events (as ``window``, in
    arrival order), for rendering alerts with their events."""
    wanted = alerts.select("tracker_id", "trigger_id", F.explode("window_ids").alias("seq"))
    items = t.select("tracker_id", "seq", window_item().alias("item"))
    grouped = (wanted.join(items, ["tracker_id", "seq"])
               .groupBy("trigger_id")
               .agg(F.sort_array(F.collect_list(F.struct("seq", "item"))).alias("_w"))
               .select("trigger_id", F.transform("_w", lambda x: x["item"]).alias("window")))
    return alerts.join(grouped, "trigger_id", "left").select(*ALERT_COLUMNS, "window")
