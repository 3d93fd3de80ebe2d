"""Rolling a stored events table forward by days.

The table is partitioned by day and by load. Expired days leave it by dropping
their partitions, so other days' files stay as they are. New events replace the
partitions of their own load, so a load that runs again adds nothing twice.
"""

from __future__ import annotations

import uuid
from datetime import date, timedelta
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from trackwise.operators.lifecycle import DEFAULT_BUCKET, bucket_name
from trackwise.plans.common import events, fresh_output
from trackwise.schemas import TRACKER_EVENTS
from trackwise.sources.messages import telemetry_from_messages
from trackwise.sources.tables import read_table

AS_OF = date(2024, 6, 1)
EXEMPT_BEFORE = date(2024, 4, 1)


def add_events(table: str, rows: DataFrame, load: str) -> None:
    """Writes events into their days under ``load``, in place of what that load
    wrote there before. A busy day is split between tasks."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (rows.select(*TRACKER_EVENTS.names, F.to_date("event_dt").alias("event_date"), F.lit(load).alias("load"))
     .repartitionByRange(tasks, "event_date", "tracker_id", "event_dt", "event_id")
     .sortWithinPartitions("event_date", "tracker_id", "event_dt")
     .write.option("partitionOverwriteMode", "dynamic").insertInto(table, overwrite=True))


def create_event_table(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Creates the table and loads its first events."""
    spark.sql(f"CREATE TABLE {table} ({TRACKER_EVENTS.simpleString()[7:-1].replace(':', ' ')}, event_date date, load string) "
              "USING parquet PARTITIONED BY (event_date, load)")
    add_events(table, rows, "first")


def events_from_messages(messages: DataFrame) -> DataFrame:
    """Kept telemetry messages as stored events."""
    t = telemetry_from_messages(messages)
    return t.select(F.col("message_id").alias("event_id"), *[c for c in TRACKER_EVENTS.names[1:-2]],
                    F.col("arrival_dt").alias("kafka_timestamp"), F.col("arrival_dt").alias("ins_dt"))


def partitions(spark: SparkSession, table: str) -> list[tuple[date, str]]:
    """Day and load of every partition."""
    specs = [dict(part.split("=", 1) for part in r.partition.split("/")) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    return [(date.fromisoformat(s["event_date"]), unquote(s["load"])) for s in specs]


def roll_events(spark: SparkSession, table: str, new: DataFrame, load: str, as_of: date, keep_days: int = 30,
                ahead_days: int = 30, exempt_before: date | None = None) -> DataFrame:
    """Drops the table's days that begin before ``as_of - keep_days``, adds
    ``new`` events and creates the empty days up to ``ahead_days`` ahead.

    Days before ``exempt_before`` are one bucket that never expires. New events
    of an expired day, or of one further ahead, are refused. Returns per bucket
    the rows ``stored`` by other loads, ``expired``, ``added``, ``refused`` and
    ``remaining``.
    """
    oldest, newest = as_of - timedelta(days=keep_days), as_of + timedelta(days=ahead_days)
    exempt: Column = F.col("day") < F.lit(exempt_before) if exempt_before else F.lit(False)
    open_day = exempt | F.col("day").between(F.lit(oldest), F.lit(newest))
    day = F.col("event_date").alias("day")
    stored = spark.table(table).where(F.col("load") != load).groupBy(day).agg(F.count("*").alias("stored"))
    counted = {r.day: r.stored for r in stored.collect()}  # one small row per day

    expired = [(d, of) for d, of in partitions(spark, table) if d < oldest and not (exempt_before and d < exempt_before)]
    if expired:
        listed = ", ".join(f"PARTITION (event_date = '{d}', load = '{of}')" for d, of in expired)
        spark.sql(f"ALTER TABLE {table} DROP {listed}")
    dated = new.withColumn("day", F.to_date("event_dt"))
    add_events(table, dated.where(open_day), load)
    ahead = " ".join(f"PARTITION (event_date = '{as_of + timedelta(days=k)}', load = '{load}')" for k in range(ahead_days + 1))
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {ahead}")

    before = spark.createDataFrame(list(counted.items()), "day date, stored bigint")
    came = dated.groupBy("day").agg(F.count("*").alias("new"))
    n = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    gone = ~exempt & (F.col("day") < F.lit(oldest))
    bucket = F.when(exempt, F.lit(DEFAULT_BUCKET)).otherwise(bucket_name(F.col("day")))
    return (before.join(came, "day", "full_outer").groupBy(bucket.alias("bucket")).agg(
        n("stored").alias("stored"), n(F.when(gone, F.col("stored"))).alias("expired"),
        n(F.when(open_day, F.col("new"))).alias("added"), n(F.when(~open_day, F.col("new"))).alias("refused"))
        .withColumn("remaining", F.col("stored") - F.col("expired") + F.col("added")))


def roll_event_store(spark: SparkSession, root: str) -> DataFrame:
    """The stored events as a table by day, rolled forward to June 2024 with the
    telemetry topic's events."""
    database = f"events_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{fresh_output(spark, 'event_store')}'")
    create_event_table(spark, f"{database}.events", events(spark, root))
    new = events_from_messages(read_table(spark, root, "telemetry_messages"))
    return roll_events(spark, f"{database}.events", new, "topic", AS_OF, exempt_before=EXEMPT_BEFORE)


ROLL_EVENT_STORE_SQL = """
WITH days AS (
  SELECT CAST(event_dt AS DATE) AS day, count(*) AS stored, 0 AS new FROM tracker_events GROUP BY 1
  UNION ALL
  SELECT CAST(event_dt AS DATE), 0, count(*) FROM kept_messages GROUP BY 1),
judged AS (
  SELECT *, day < DATE '2024-04-01' AS old, day >= DATE '2024-04-01' AND day < DATE '2024-05-02' AS gone,
         day > DATE '2024-07-01' AS ahead FROM days)
SELECT CASE WHEN old THEN 'events_default' ELSE 'events_' || strftime(day, '%Y%m%d') END AS bucket,
       CAST(sum(stored) AS BIGINT) AS stored, CAST(sum(CASE WHEN gone THEN stored ELSE 0 END) AS BIGINT) AS expired,
       CAST(sum(CASE WHEN gone OR ahead THEN 0 ELSE new END) AS BIGINT) AS added,
       CAST(sum(CASE WHEN gone OR ahead THEN new ELSE 0 END) AS BIGINT) AS refused,
       CAST(sum(CASE WHEN gone THEN 0 ELSE stored END) + sum(CASE WHEN gone OR ahead THEN 0 ELSE new END) AS BIGINT) AS remaining
FROM judged GROUP BY 1
"""
