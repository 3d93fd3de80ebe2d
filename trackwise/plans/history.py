"""Jobs on the stored history: clean events, fuel, outages and map tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackwise.operators import history as H
from trackwise.plans.common import events, fresh_output, telemetry
from trackwise.plans.snapshot import PREVIOUS_AS_OF
from trackwise.plans.storage import append_events
from trackwise.sources.tables import read_table


def clean_event_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored events ready for analysis: each payload once, with plausible
    times and positions, as a table partitioned by day."""
    path = fresh_output(spark, "clean_events")
    clean = H.clean_events(events(spark, root))
    append_events(clean, path)
    return spark.read.parquet(path).select(*clean.columns)


CLEAN_EVENT_HISTORY_SQL = """
WITH p AS (
  SELECT min(event_id) AS event_id, arg_min(coalesce(kafka_timestamp, ins_dt), event_id) AS arrival_dt, count(*) AS copies,
         tracker_id, source_type AS source, event_dt AS dt, fuel, power, speed, latitude AS la, longitude AS lo, gsm_signal, gps_satellites
  FROM tracker_events GROUP BY ALL),
c AS (SELECT *, dt > arrival_dt OR dt < arrival_dt - INTERVAL 30 DAY AS time_repaired,
             la IS NULL OR lo IS NULL OR (la = 0 AND lo = 0) AS nowhere FROM p)
SELECT event_id, tracker_id, CASE lower(replace(source, ' ', '')) WHEN 'gpstracker' THEN 'GPSTracker' WHEN 'canbus' THEN 'CanBus'
         WHEN 'fuelprobe' THEN 'FuelProbe' ELSE source END AS source_type,
       CASE WHEN time_repaired THEN date_trunc('second', arrival_dt) ELSE dt END AS event_dt, arrival_dt, time_repaired, fuel, power, speed,
       CASE WHEN NOT nowhere THEN la END AS latitude, CASE WHEN NOT nowhere THEN lo END AS longitude, gsm_signal, gps_satellites, copies
FROM c
"""


def daily_fuel_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Each tracker's fuel by day: first and last level, filled, drained and burned."""
    return H.fuel_ledger(telemetry(spark, root))


DAILY_FUEL_LEDGER_SQL = """
WITH e AS (SELECT *, lag(fuel, 1, fuel) OVER (PARTITION BY tracker_id ORDER BY event_dt, event_id) AS was
           FROM tracker_events WHERE fuel IS NOT NULL),
c AS (SELECT *, fuel - was AS change, 10 * abs(fuel - was) >= greatest(was, 1) AS step FROM e)
SELECT tracker_id, CAST(event_dt AS DATE) AS day, first(was ORDER BY event_dt, event_id) AS start_fuel,
       last(fuel ORDER BY event_dt, event_id) AS end_fuel,
       CAST(coalesce(sum(change) FILTER (WHERE step AND change > 0), 0) AS BIGINT) AS filled,
       CAST(coalesce(-sum(change) FILTER (WHERE step AND change < 0), 0) AS BIGINT) AS drained,
       CAST(coalesce(-sum(change) FILTER (WHERE NOT step), 0) AS BIGINT) AS burned
FROM c GROUP BY 1, 2
"""


def tracker_outages(spark: SparkSession, root: str) -> DataFrame:
    """Every period in which a tracker was offline since the previous snapshot."""
    return H.outages(telemetry(spark, root), read_table(spark, root, "trigger_log"), read_table(spark, root, "tracker_state"), PREVIOUS_AS_OF)


def fleet_map_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Where the fleet drives: events and trackers per map tile and zoom."""
    return H.map_tiles(telemetry(spark, root))


FLEET_MAP_TILES_SQL = """
WITH e AS (
  SELECT tracker_id, speed, longitude AS lo, radians(latitude) AS la FROM tracker_events
  WHERE speed > 0 AND latitude BETWEEN -85 AND 85 AND longitude >= -180 AND longitude < 180 AND NOT (latitude = 0 AND longitude = 0))
SELECT CAST(zoom AS INTEGER) AS zoom, CAST(floor((lo + 180) / 360 * 2 ** zoom) AS INTEGER) AS x,
       CAST(floor((1 - ln(tan(la) + 1 / cos(la)) / pi()) / 2 * 2 ** zoom) AS INTEGER) AS y,
       count(*) AS events, count(DISTINCT tracker_id) AS trackers, avg(speed) AS mean_speed
FROM e, generate_series(0, 14) z(zoom) GROUP BY 1, 2, 3
"""
