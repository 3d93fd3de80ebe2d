"""What a stream knows of every tracker, as changes that can be merged.

A micro-batch sums up its own events and alerts per tracker: counts, the event
with the latest device time, the first arrival and the last lost signal. Such
sums merge in any grouping, so the snapshot that follows from them does not
depend on how a topic was cut into batches or how two topics interleaved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from trackwise.params import ALERT_TYPES, SIGNAL_LOST
from trackwise.sources.messages import ARRIVAL_ORDER, arrival_position

COUNTS = tuple(t.lower() for t in ALERT_TYPES)


def event_changes(t: DataFrame) -> DataFrame:
    """Kept events summed up per tracker. ``winner`` is the event with the
    latest device time, of equal ones the first to arrive; ``first`` is the
    first arrival."""
    when, *place = [arrival_position(), *map(F.col, ARRIVAL_ORDER[1:])]
    winner = F.struct("event_dt", (-when).alias("a"), *[(-c).alias(f"p{k}") for k, c in enumerate(place)],
                      "seq", "arrival_dt", "latitude", "longitude")
    first = F.struct(*ARRIVAL_ORDER, "seq", "arrival_dt")
    none = F.lit(0).cast("bigint")
    return t.groupBy("tracker_id").agg(
        F.count("*").alias("events"), F.max(winner).alias("winner"), F.min(first).alias("first")).select(
        "*", F.lit(None).cast("timestamp_ntz").alias("signal_lost_at"), *[none.alias(c) for c in COUNTS])


def alert_changes(alerts: DataFrame, at: str, like: DataFrame) -> DataFrame:
    """Alerts summed up per tracker: their number by type and the last time
    ``at`` which a signal was lost. ``like`` has the columns of
    :func:`event_changes`."""
    lost = F.max(F.when(F.col("trigger_type") == SIGNAL_LOST, F.col(at)))
    sums = alerts.groupBy("tracker_id").agg(lost.alias("signal_lost_at"), *[
        F.count_if(F.col("trigger_type") == t).alias(t.lower()) for t in ALERT_TYPES])
    empty = {c: F.lit(None).cast(like.schema[c].dataType).alias(c) for c in ("winner", "first")}
    return sums.select("tracker_id", F.lit(0).cast("bigint").alias("events"), *empty.values(), "signal_lost_at", *COUNTS)


def merge_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy("tracker_id").agg(
        F.sum("events").alias("events"), F.max("winner").alias("winner"), F.min("first").alias("first"),
        F.max("signal_lost_at").alias("signal_lost_at"), *[F.sum(c).alias(c) for c in COUNTS])


def with_previous(previous: DataFrame, merged: DataFrame) -> DataFrame:
    """Every tracker of the previous snapshot (``was``) or with events, and
    whether a newer event replaced or made its row (``taken``)."""
    both = (previous.select("tracker_id", F.struct("latitude", "longitude", "last_event_dt", "online", "upd_dt").alias("was"))
            .join(merged, "tracker_id", "full_outer").where(F.col("was").isNotNull() | (F.col("events") > 0)))
    taken = F.col("winner").isNotNull() & (
        F.col("was.last_event_dt").isNull() | (F.col("winner.event_dt") > F.col("was.last_event_dt")))
    return both.withColumn("taken", taken)


def newest(name: str, winner: str | None = None) -> Column:
    """A snapshot value: of the newest event, else the previous one."""
    return F.when(F.col("taken"), F.col(f"winner.{winner or name}")).otherwise(F.col(f"was.{name}")).alias(name)


def count_of(name: str) -> Column:
    return F.coalesce(name, F.lit(0)).alias(name)
