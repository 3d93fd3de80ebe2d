"""The per-tracker snapshot: latest state, upserts, profile flags and the
online flag.

The snapshot keeps one row per tracker. An event replaces a tracker's row
only when its device time is strictly later than the row's; on equal device
times the first arrival wins. A logged ``SIGNAL_LOST`` alert sets a tracker
offline until a later-arriving event replaces its row.

Winners are found with ``max_by`` over a ``(event_dt, -seq)`` ordering, an
aggregate Spark combines map-side, so a tracker with a huge share of events
never gathers in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, functions as F

from trackwise.functions.timefmt import ntz
from trackwise.operators.sequence import DEFAULT_SPLIT, SkewSplit, prior_max
from trackwise.params import SIGNAL_LOST
from trackwise.schemas import MEASURES

SNAPSHOT_COLUMNS = ("tracker_id", *MEASURES, "online", "last_event_dt", "last_event_id",
                    "ins_dt", "upd_dt")


def _ts(v) -> Column:
    return ntz(v)


def winners(t: DataFrame, keys: Sequence[str] = ("tracker_id",)) -> DataFrame:
    """Per key: the winning event ``w`` (greatest ``event_dt``, smallest
    ``seq`` on ties), the first arrival's ``seq`` and ``arrival_dt``."""
    item = F.struct(*[F.col(m) for m in MEASURES], "event_dt", "seq", "arrival_dt")
    rank = F.struct(F.col("event_dt"), (-F.col("seq")).alias("neg_seq"))
    return (t.groupBy(*keys)
            .agg(F.max_by(item, rank).alias("w"),
                 F.min("seq").alias("first_seq"),
                 F.min_by("arrival_dt", F.col("seq")).alias("first_arrival_dt")))


def latest_state(t: DataFrame) -> DataFrame:
    """One snapshot row per tracker from events alone: the winner's measures
    (nulls included), ``ins_dt`` the first arrival's time, ``upd_dt`` the
    winner's arrival unless the winner is the first arrival, online true.
    Also carries ``last_arrival_dt``."""
    w = winners(t)
    return w.select(
        "tracker_id",
        *[F.col(f"w.{m}").alias(m) for m in MEASURES],
        F.lit(True).alias("online"),
        F.col("w.event_dt").alias("last_event_dt"),
        F.col("w.seq").alias("last_event_id"),
        F.col("w.arrival_dt").alias("last_arrival_dt"),
        F.col("first_arrival_dt").alias("ins_dt"),
        F.when(F.col("w.seq") == F.col("first_seq"), F.lit(None).cast("timestamp_ntz"))
        .otherwise(F.col("w.arrival_dt")).alias("upd_dt"),
    )


def merge_snapshot(previous: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert ``previous`` with ``latest`` (from :func:`latest_state`).

    A tracker in both is replaced only when the new winner is strictly newer
    (a null previous time counts as older); then its measures, times and id
    come from the winner, online is true, ``upd_dt`` is the winner's arrival
    and ``ins_dt`` is kept. Adds ``replaced`` and ``last_arrival_dt`` (null
    for rows not replaced)."""
    p = previous.select(*[F.col(c).alias(f"p_{c}") for c in SNAPSHOT_COLUMNS])
    n = latest.select(*[F.col(c).alias(f"n_{c}") for c in (*SNAPSHOT_COLUMNS, "last_arrival_dt")])
    j = p.join(n, F.col("p_tracker_id") == F.col("n_tracker_id"), "full_outer")
    only_new = F.col("p_tracker_id").isNull()
    newer = F.col("n_tracker_id").isNotNull() & (
        F.col("p_last_event_dt").isNull() | (F.col("n_last_event_dt") > F.col("p_last_event_dt")))
    take = only_new | newer

    def pick(c):
        return F.when(take, F.col(f"n_{c}")).otherwise(F.col(f"p_{c}"))

    cols = [F.coalesce("p_tracker_id", "n_tracker_id").alias("tracker_id")]
    cols += [pick(m).alias(m) for m in MEASURES]
    cols += [F.when(take, F.lit(True)).otherwise(F.col("p_online")).alias("online"),
             pick("last_event_dt").alias("last_event_dt"),
             pick("last_event_id").alias("last_event_id"),
             F.when(only_new, F.col("n_ins_dt")).otherwise(F.col("p_ins_dt")).alias("ins_dt"),
             F.when(only_new, F.col("n_upd_dt")).when(newer, F.col("n_last_arrival_dt"))
             .otherwise(F.col("p_upd_dt")).alias("upd_dt"),
             take.alias("replaced"),
             F.when(take, F.col("n_last_arrival_dt")).alias("last_arrival_dt")]
    return j.select(*cols)


def last_signal_lost(alert_log: DataFrame) -> DataFrame:
    """Greatest ``trigger_dt`` of each tracker's ``SIGNAL_LOST`` alerts."""
    return (alert_log.filter(F.col("trigger_type") == SIGNAL_LOST)
            .groupBy("tracker_id").agg(F.max("trigger_dt").alias("last_signal_lost_dt")))


def online_status(latest: DataFrame, alert_log: DataFrame) -> DataFrame:
    """Online flag per tracker of ``latest``: offline when a lost-signal alert
    was logged at or after the winning event's arrival."""
    sl = last_signal_lost(alert_log)
    j = latest.select("tracker_id", "last_arrival_dt").join(sl, "tracker_id", "left")
    off = F.coalesce(F.col("last_signal_lost_dt") >= F.col("last_arrival_dt"), F.lit(False))
    return j.select("tracker_id", "last_arrival_dt", "last_signal_lost_dt", (~off).alias("online"))


def refresh_snapshot(previous: DataFrame, t: DataFrame, alert_log: DataFrame,
                     previous_as_of: datetime | Column) -> DataFrame:
    """The next snapshot from the previous one (taken at ``previous_as_of``),
    new events and the alert log.

    Rows follow :func:`merge_snapshot`. A replaced row is online unless a
    lost-signal alert was logged at or after its winner's arrival; a row
    not replaced goes offline when such an alert was logged after
    ``previous_as_of`` and otherwise keeps its flag. ``upd_dt`` is the time of
    the last change, going offline included."""
    merged = merge_snapshot(previous, latest_state(t))
    sl = last_signal_lost(alert_log)
    j = merged.join(sl, "tracker_id", "left")
    lsl = F.col("last_signal_lost_dt")
    since = F.when(F.col("replaced"), lsl >= F.col("last_arrival_dt")).otherwise(lsl > _ts(previous_as_of))
    lost = F.coalesce(since, F.lit(False))
    return j.withColumns({"online": F.when(lost, F.lit(False)).when(F.col("replaced"), F.lit(True)).otherwise(F.col("online")),
                          "upd_dt": F.when(lost, lsl).otherwise(F.col("upd_dt"))})


def profile_update_flags(t: DataFrame, previous: DataFrame | None = None, *, order=("seq",),
                         position="seq", split: SkewSplit | None = DEFAULT_SPLIT) -> DataFrame:
    """Adds ``profile_updated``: the event's device time is strictly later
    than every earlier-arriving event of its tracker and than the previous
    snapshot's ``last_event_dt`` (missing or null comparands are ignored)."""
    d = prior_max(t, "tracker_id", order, position, "event_dt", "_prior", split)
    if previous is not None:
        d = d.join(previous.select("tracker_id", F.col("last_event_dt").alias("_state")),
                   "tracker_id", "left")
        bound = F.greatest(F.col("_prior"), F.col("_state"))
    else:
        bound = F.col("_prior")
    flag = F.when(bound.isNull(), F.lit(True)).otherwise(F.col("event_dt") > bound)
    out = d.withColumn("profile_updated", F.coalesce(flag, F.lit(False))).drop("_prior")
    return out.drop("_state") if previous is not None else out
