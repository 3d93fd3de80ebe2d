"""Snapshot jobs: latest state per tracker, upserts into the previous
snapshot, profile flags, the online flag and day-by-day versions.

The previous snapshot ``tracker_state`` was taken at 2024-05-01 00:00.
A snapshot is written as a version named after its inputs, so an earlier
version is never modified and a retry gives the same one.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from trackwise.functions.timefmt import ntz
from trackwise.operators import state as S
from trackwise.operators.assignments import assigned_at
from trackwise.plans.common import content_name, stable_output, telemetry
from trackwise.schemas import MEASURES, TRACKER_STATE
from trackwise.sources import fs
from trackwise.sources.tables import read_table, table_path

PREVIOUS_AS_OF = datetime(2024, 5, 1)
QUIET_AS_OF = datetime(2024, 5, 29)

SNAPSHOT_OUTPUT = ("tracker_id", *MEASURES, "online", "last_event_dt", "last_event_id",
                   "ins_dt", "upd_dt")
#: A day's version: snapshot rows and the day that changed them.
DAY_VERSION = T.StructType([TRACKER_STATE[c] for c in SNAPSHOT_OUTPUT] + [T.StructField("version_date", T.DateType())])


def latest_tracker_state(spark: SparkSession, root: str) -> DataFrame:
    """One latest-state row per tracker from stored events alone."""
    return S.latest_state(telemetry(spark, root)).select(
        "tracker_id", *MEASURES, "online", "last_event_dt", "last_event_id", "last_arrival_dt",
        "ins_dt", "upd_dt")


_LATEST_CTE = """
e AS (SELECT *, coalesce(kafka_timestamp, ins_dt) AS arrival_dt FROM tracker_events),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tracker_id
                                                   ORDER BY event_dt DESC, event_id) AS rn
                     FROM e) WHERE rn = 1),
f AS (SELECT tracker_id, min(event_id) AS first_id, arg_min(arrival_dt, event_id) AS first_arrival
      FROM e GROUP BY tracker_id),
latest AS (
  SELECT w.tracker_id, fuel, power, speed, latitude, longitude, gsm_signal, gps_satellites,
         true AS online, event_dt AS last_event_dt, event_id AS last_event_id,
         arrival_dt AS last_arrival_dt, f.first_arrival AS ins_dt,
         CASE WHEN w.event_id = f.first_id THEN NULL ELSE w.arrival_dt END AS upd_dt
  FROM w JOIN f USING (tracker_id))
"""

LATEST_TRACKER_STATE_SQL = "WITH " + _LATEST_CTE + "SELECT * FROM latest"


def write_version(df: DataFrame, folder: str, tables: list[str]) -> DataFrame:
    """Writes ``df`` as a version in ``folder``, named after the content of the
    stored ``tables`` it was made from, and returns it read back.

    A retry with the same files finds that version and writes nothing; new or
    changed files give a new one beside it. What a stopped run left half
    written is ignored."""
    spark = df.sparkSession
    version = f"{folder}/{content_name(spark, tables)}"
    written = [f"{version}/{d}" for d in fs.list_dirs(spark, version) if fs.is_complete(spark, f"{version}/{d}")]
    if not written:
        written = [f"{version}/{uuid.uuid4().hex}"]
        df.write.parquet(written[0])
    return spark.read.schema(df.schema).parquet(written[0])


def _stored_version(df: DataFrame, job: str, root: str, *tables: str) -> DataFrame:
    return write_version(df, stable_output(df.sparkSession, job, root), [table_path(root, t) for t in tables])


def merge_tracker_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Upserts the previous snapshot with the stored events and writes the
    result as a new snapshot version."""
    prev = read_table(spark, root, "tracker_state")
    merged = S.merge_snapshot(prev, S.latest_state(telemetry(spark, root)))
    return _stored_version(merged.select(*SNAPSHOT_OUTPUT), "merge_tracker_snapshot", root, "tracker_state", "tracker_events")


_MERGE_CTE = _LATEST_CTE + """,
merged AS (
  SELECT s.tracker_id IS NULL OR (l.tracker_id IS NOT NULL AND
           (s.last_event_dt IS NULL OR l.last_event_dt > s.last_event_dt)) AS take,
         l.tracker_id IS NOT NULL AND s.tracker_id IS NOT NULL AND
           (s.last_event_dt IS NULL OR l.last_event_dt > s.last_event_dt) AS newer,
         coalesce(s.tracker_id, l.tracker_id) AS tracker_id,
         CASE WHEN take THEN l.fuel ELSE s.fuel END AS fuel,
         CASE WHEN take THEN l.power ELSE s.power END AS power,
         CASE WHEN take THEN l.speed ELSE s.speed END AS speed,
         CASE WHEN take THEN l.latitude ELSE s.latitude END AS latitude,
         CASE WHEN take THEN l.longitude ELSE s.longitude END AS longitude,
         CASE WHEN take THEN l.gsm_signal ELSE s.gsm_signal END AS gsm_signal,
         CASE WHEN take THEN l.gps_satellites ELSE s.gps_satellites END AS gps_satellites,
         CASE WHEN take THEN true ELSE s.online END AS online,
         CASE WHEN take THEN l.last_event_dt ELSE s.last_event_dt END AS last_event_dt,
         CASE WHEN take THEN l.last_event_id ELSE s.last_event_id END AS last_event_id,
         CASE WHEN s.tracker_id IS NULL THEN l.ins_dt ELSE s.ins_dt END AS ins_dt,
         CASE WHEN s.tracker_id IS NULL THEN l.upd_dt WHEN newer THEN l.last_arrival_dt
              ELSE s.upd_dt END AS upd_dt,
         take AS replaced,
         CASE WHEN take THEN l.last_arrival_dt END AS last_arrival_dt
  FROM tracker_state s FULL OUTER JOIN latest l ON s.tracker_id = l.tracker_id)
"""

MERGE_TRACKER_SNAPSHOT_SQL = "WITH " + _MERGE_CTE + """
SELECT tracker_id, fuel, power, speed, latitude, longitude, gsm_signal, gps_satellites, online,
       last_event_dt, last_event_id, ins_dt, upd_dt FROM merged
"""


def profile_update_flags(spark: SparkSession, root: str) -> DataFrame:
    """Marks each stored event that advanced its tracker's snapshot."""
    prev = read_table(spark, root, "tracker_state")
    f = S.profile_update_flags(telemetry(spark, root), prev)
    return f.select(F.col("seq").alias("event_id"), "tracker_id", "profile_updated")


PROFILE_UPDATE_FLAGS_SQL = """
WITH e AS (
  SELECT event_id, tracker_id, event_dt,
         max(event_dt) OVER (PARTITION BY tracker_id ORDER BY event_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
  FROM tracker_events),
b AS (
  SELECT e.*, CASE WHEN pm IS NULL THEN s.last_event_dt
                   WHEN s.last_event_dt IS NULL THEN pm
                   WHEN pm > s.last_event_dt THEN pm ELSE s.last_event_dt END AS bound
  FROM e LEFT JOIN tracker_state s USING (tracker_id))
SELECT event_id, tracker_id, CASE WHEN bound IS NULL THEN true ELSE event_dt > bound END
       AS profile_updated
FROM b
"""


def online_status(spark: SparkSession, root: str) -> DataFrame:
    """Online flag per tracker from its latest event and lost-signal alerts."""
    log = read_table(spark, root, "trigger_log")
    return S.online_status(S.latest_state(telemetry(spark, root)), log)


_SL_CTE = """
sl AS (SELECT tracker_id, max(trigger_dt) AS lsl FROM trigger_log
       WHERE trigger_type = 'SIGNAL_LOST' GROUP BY tracker_id)
"""

ONLINE_STATUS_SQL = "WITH " + _LATEST_CTE + "," + _SL_CTE + """
SELECT tracker_id, last_arrival_dt, lsl AS last_signal_lost_dt,
       NOT coalesce(lsl >= last_arrival_dt, false) AS online
FROM latest LEFT JOIN sl USING (tracker_id)
"""


def refreshed_snapshot(spark: SparkSession, root: str) -> DataFrame:
    prev = read_table(spark, root, "tracker_state")
    log = read_table(spark, root, "trigger_log")
    return S.refresh_snapshot(prev, telemetry(spark, root), log, PREVIOUS_AS_OF)


def refresh_tracker_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The next snapshot from the previous one, stored events and logged
    lost-signal alerts, written as a new version."""
    snap = refreshed_snapshot(spark, root).select(*SNAPSHOT_OUTPUT)
    out = _stored_version(snap, "refresh_tracker_snapshot", root, "tracker_state", "tracker_events", "trigger_log")
    return out.select("tracker_id", *MEASURES, "online", "last_event_dt", "last_event_id")


_REFRESH_CTE = _MERGE_CTE + "," + _SL_CTE + """,
refreshed AS (
  SELECT m.*, sl.lsl,
         CASE WHEN replaced THEN NOT coalesce(sl.lsl >= m.last_arrival_dt, false)
              WHEN coalesce(sl.lsl > TIMESTAMP '2024-05-01 00:00:00', false) THEN false
              ELSE m.online END AS online2
  FROM merged m LEFT JOIN sl USING (tracker_id))
"""

REFRESH_TRACKER_SNAPSHOT_SQL = "WITH " + _REFRESH_CTE + """
SELECT tracker_id, fuel, power, speed, latitude, longitude, gsm_signal, gps_satellites,
       online2 AS online, last_event_dt, last_event_id FROM refreshed
"""


def offline_trackers(spark: SparkSession, root: str) -> DataFrame:
    """Trackers offline after the refresh, with the alert that took them
    offline."""
    snap = refreshed_snapshot(spark, root)
    return snap.filter(~F.col("online")).select("tracker_id", "latitude", "longitude",
                                                "last_event_dt", "last_signal_lost_dt")


OFFLINE_TRACKERS_SQL = "WITH " + _REFRESH_CTE + """
SELECT tracker_id, latitude, longitude, last_event_dt, lsl AS last_signal_lost_dt
FROM refreshed WHERE NOT online2
"""


def fleet_online_summary(spark: SparkSession, root: str, as_of: datetime = QUIET_AS_OF) -> DataFrame:
    """Trackers online and offline after the refresh, and how many have been
    silent for over a day."""
    snap = refreshed_snapshot(spark, root)
    cutoff = ntz(as_of - timedelta(hours=24))
    silent = F.col("last_event_dt").isNull() | (F.col("last_event_dt") < cutoff)
    return snap.groupBy("online").agg(F.count(F.lit(1)).alias("trackers"),
                                      F.count(F.when(silent, 1)).alias("silent_1d"))


FLEET_ONLINE_SUMMARY_SQL = "WITH " + _REFRESH_CTE + """
SELECT online2 AS online, count(*) AS trackers,
       count(*) FILTER (WHERE last_event_dt IS NULL
                        OR last_event_dt < TIMESTAMP '2024-05-28 00:00:00') AS silent_1d
FROM refreshed GROUP BY online2
"""


def fleet_status_board(spark: SparkSession, root: str, as_of: datetime = QUIET_AS_OF) -> DataFrame:
    """Per fleet at ``as_of``: its trackers in the refreshed snapshot, how many
    are online and offline, and how many have been silent for over a day.
    Trackers without a fleet are counted under a null ``fleet_id``."""
    fleets = assigned_at(read_table(spark, root, "fleet_assignments"), ntz(as_of))
    cutoff = ntz(as_of - timedelta(hours=24))
    silent = F.col("last_event_dt").isNull() | (F.col("last_event_dt") < cutoff)
    return (refreshed_snapshot(spark, root).join(fleets, "tracker_id", "left").groupBy("fleet_id")
            .agg(F.count("*").alias("trackers"), F.count_if("online").alias("online"),
                 F.count_if(~F.col("online")).alias("offline"), F.count_if(silent).alias("silent_1d")))


FLEET_STATUS_BOARD_SQL = "WITH " + _REFRESH_CTE + """,
a AS (SELECT * FROM fleet_assignments WHERE assigned_dt <= TIMESTAMP '2024-05-29 00:00:00'
      QUALIFY row_number() OVER (PARTITION BY tracker_id ORDER BY assigned_dt DESC, assignment_id DESC) = 1)
SELECT a.fleet_id, count(*) AS trackers, count(*) FILTER (WHERE online2) AS online,
       count(*) FILTER (WHERE NOT online2) AS offline,
       count(*) FILTER (WHERE last_event_dt IS NULL
                        OR last_event_dt < TIMESTAMP '2024-05-28 00:00:00') AS silent_1d
FROM refreshed r LEFT JOIN a ON r.tracker_id = a.tracker_id GROUP BY a.fleet_id
"""


def quiet_trackers_as_of(spark: SparkSession, root: str, as_of: datetime = QUIET_AS_OF,
                         threshold_h: int = 24) -> DataFrame:
    """Trackers whose merged snapshot got no newer event for over a day."""
    prev = read_table(spark, root, "tracker_state")
    merged = S.merge_snapshot(prev, S.latest_state(telemetry(spark, root)))
    ref = ntz(as_of)
    cutoff = ntz(as_of - timedelta(hours=threshold_h))
    hours = F.floor(F.timestamp_diff("MICROSECOND", F.col("last_event_dt"), ref) / F.lit(3600e6))
    return (merged.filter(F.col("last_event_dt") < cutoff)
            .select("tracker_id", "last_event_dt", hours.cast("bigint").alias("quiet_hours")))


QUIET_TRACKERS_AS_OF_SQL = "WITH " + _MERGE_CTE + """
SELECT tracker_id, last_event_dt,
       CAST(floor((epoch_us(TIMESTAMP '2024-05-29 00:00:00') - epoch_us(last_event_dt))
                  / 3600000000.0) AS BIGINT) AS quiet_hours
FROM merged WHERE last_event_dt < TIMESTAMP '2024-05-28 00:00:00'
"""


# --- day-by-day versions --------------------------------------------------

def day_winners(t: DataFrame) -> DataFrame:
    """Per tracker and arrival day: that day's latest-state row."""
    d = t.withColumn("version_date", F.to_date("arrival_dt"))
    w = S.winners(d, ("tracker_id", "version_date"))
    return w.select("tracker_id", "version_date",
                    *[F.col(f"w.{m}").alias(m) for m in MEASURES],
                    F.col("w.event_dt").alias("last_event_dt"), F.col("w.seq").alias("last_event_id"),
                    F.col("w.arrival_dt").alias("last_arrival_dt"),
                    F.col("first_arrival_dt").alias("ins_dt"),
                    F.when(F.col("w.seq") == F.col("first_seq"), F.lit(None).cast("timestamp_ntz"))
                    .otherwise(F.col("w.arrival_dt")).alias("upd_dt"),
                    F.lit(True).alias("online"))


def day_folders(spark: SparkSession, out: str) -> dict[str, str]:
    """The folder of each day's version, by day: that of the last finished run
    which wrote the day."""
    found = {}
    for run in fs.list_dirs(spark, out):
        if fs.is_complete(spark, f"{out}/{run}"):
            found |= {d.split("=", 1)[1]: f"{out}/{run}/{d}" for d in fs.list_dirs(spark, f"{out}/{run}")}
    return found


def day_versions(spark: SparkSession, out: str, before: str | None = None) -> DataFrame:
    """The rows of every day's version under ``out``, or of those ``before`` a day."""
    folders = [f for day, f in day_folders(spark, out).items() if before is None or day < before]
    if not folders:
        return spark.createDataFrame([], DAY_VERSION)
    return spark.read.schema(DAY_VERSION).option("basePath", out).parquet(*folders).select(*DAY_VERSION.names)


def last_versions(versions: DataFrame, previous: DataFrame) -> DataFrame:
    """Each tracker's row in the latest of ``versions``, else its ``previous`` one."""
    last = versions.groupBy("tracker_id").agg(F.max_by(F.struct(*SNAPSHOT_OUTPUT[1:]), "version_date").alias("r")).select("tracker_id", "r.*")
    return last.unionByName(previous.select(*SNAPSHOT_OUTPUT).join(last.select("tracker_id"), "tracker_id", "left_anti"))


def roll_snapshot_by_day(spark: SparkSession, previous: DataFrame, t: DataFrame,
                         out: str) -> DataFrame:
    """Rolls ``previous`` forward one arrival day at a time and writes, per
    day, the rows that day changed as a version (``run=N/version_date=D``).
    Returns every version's rows.

    All days are computed in one pass: each tracker's winner per arrival
    day (a map-side combined aggregate), then a running maximum of device
    time over the tracker's days (a window over at most one row per day).
    A day's winner changes the snapshot when it is strictly newer than that
    maximum and than the previous snapshot.

    A rerun continues from the last written day. That day is written once more,
    since more of its events may have arrived; earlier days stay as they are.
    What a stopped run left half written is ignored."""
    done = max(day_folders(spark, out), default=None)
    winners = day_winners(t if done is None else t.where(F.to_date("arrival_dt") >= F.lit(done).cast("date")))
    state = last_versions(day_versions(spark, out, done), previous) if done else previous
    w = Window.partitionBy("tracker_id").orderBy("version_date")
    seq = (winners
           .withColumn("_prior", F.max("last_event_dt").over(
               w.rowsBetween(Window.unboundedPreceding, -1)))
           .withColumn("_first_ins", F.first("ins_dt").over(w))
           .withColumn("_first_day", F.min("version_date").over(Window.partitionBy("tracker_id"))))
    prev = state.select("tracker_id", F.col("last_event_dt").alias("_state_dt"),
                        F.col("ins_dt").alias("_state_ins"), F.lit(True).alias("_known"))
    j = seq.join(prev, "tracker_id", "left")
    bound = F.greatest(F.col("_prior"), F.col("_state_dt"))
    changed = bound.isNull() | (F.col("last_event_dt") > bound)
    known_before = F.coalesce(F.col("_known"), F.lit(False)) | (
        F.col("version_date") > F.col("_first_day"))
    rows = (j.filter(changed)
            .withColumn("ins_dt", F.coalesce(F.col("_state_ins"), F.col("_first_ins")))
            .withColumn("upd_dt", F.when(known_before, F.col("last_arrival_dt"))
                        .otherwise(F.col("upd_dt")))
            .select(*SNAPSHOT_OUTPUT, "version_date"))
    runs = [int(d.split("=", 1)[1]) for d in fs.list_dirs(spark, out)]
    rows.write.partitionBy("version_date").parquet(f"{out}/run={max(runs, default=0) + 1:09d}")
    return day_versions(spark, out)


def snapshot_as_of(spark: SparkSession, previous: DataFrame, out: str, day) -> DataFrame:
    """The full snapshot after the versions up to ``day``: the latest
    version row of each tracker, else its previous row."""
    return last_versions(day_versions(spark, out).where(F.col("version_date") <= F.lit(day).cast("date")), previous)


def incremental_snapshot_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot rolled forward one arrival day at a time; the rows each
    day changed."""
    out = stable_output(spark, "incremental_snapshot_by_day", root)
    prev = read_table(spark, root, "tracker_state")
    changed = roll_snapshot_by_day(spark, prev, telemetry(spark, root), out)
    return changed.select("version_date", "tracker_id", "last_event_dt", "last_event_id",
                          "latitude", "longitude")


INCREMENTAL_SNAPSHOT_BY_DAY_SQL = """
WITH e AS (SELECT *, CAST(coalesce(kafka_timestamp, ins_dt) AS DATE) AS d FROM tracker_events),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tracker_id, d
                                                   ORDER BY event_dt DESC, event_id) AS rn
                     FROM e) WHERE rn = 1),
r AS (SELECT w.*, max(event_dt) OVER (PARTITION BY tracker_id ORDER BY d
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM w)
SELECT r.d AS version_date, r.tracker_id, r.event_dt AS last_event_dt, r.event_id AS last_event_id,
       r.latitude, r.longitude
FROM r LEFT JOIN tracker_state s USING (tracker_id)
WHERE (s.tracker_id IS NULL OR s.last_event_dt IS NULL OR r.event_dt > s.last_event_dt)
  AND (prior IS NULL OR r.event_dt > prior)
"""

