"""Each fleet's activity by the hour, published while the topic is read.

An hour of device time closes once an event arrives ``delay_s`` after its end.
Then every fleet's first report of that hour is published, and a correction
whenever later events change it. Arrival times alone close hours, so a device
whose clock runs fast closes none.

Counts and reports are written per batch id: a batch that is tried again
replaces its own, and a query started again with the same folder goes on where
the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from trackwise.functions.timefmt import epoch_micros, floor_to
from trackwise.operators.assignments import with_assignment
from trackwise.plans.common import fresh_output
from trackwise.sources.messages import telemetry_from_messages
from trackwise.sources.tables import read_table, table_path
from trackwise.streaming.batches import MergedTable, advance_clock, last_version, latest_times
from trackwise.streaming.jobs import _batch_sink, run_until_done
from trackwise.streaming.sources import message_stream

HOUR_S = 3600
NEVER = -(1 << 62)


def merge_hours(rows: DataFrame) -> DataFrame:
    return rows.groupBy("fleet_id", "hour", "tracker_id").agg(*[F.sum(c).alias(c) for c in ("first_events", "events")])


class FleetHours:
    """The steps of one micro-batch, in folder ``out``: counts per fleet, hour
    and tracker, and ``reports``."""

    def __init__(self, out: str, assignments: DataFrame, delay_s: int = 600):
        self.out, self.assignments, self.delay_s = out, assignments, delay_s
        self.counts = MergedTable(f"{out}/_counts", merge_hours)

    def closes(self):
        return epoch_micros("hour") + (HOUR_S + self.delay_s) * 1_000_000

    def step(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        t = telemetry_from_messages(batch).select("tracker_id", "event_dt", "arrival_dt").persist()
        hours = with_assignment(t, self.assignments, "event_dt").withColumn("hour", floor_to("event_dt", HOUR_S))
        on_time = epoch_micros("arrival_dt") < self.closes()
        self.counts.put(hours.groupBy("fleet_id", "hour", "tracker_id").agg(
            F.count_if(on_time).alias("first_events"), F.count("*").alias("events")), batch_id)
        clock = advance_clock(spark, f"{self.out}/_clock", batch_id, *latest_times(t))
        self.reports(spark, hours.select("fleet_id", "hour").distinct(), batch_id, *[NEVER if at is None else at for at in clock]) \
            .write.mode("overwrite").parquet(f"{self.out}/reports/batch_id={batch_id}")
        t.unpersist()

    def reports(self, spark: SparkSession, touched: DataFrame, batch_id: int, before: int, now: int) -> DataFrame:
        """``fleet_id, hour, correction, events, trackers`` of the hours that
        closed since the last batch, and of closed ones that it changed."""
        closed = self.closes() <= now
        new = self.closes() > before
        late = touched.where(closed)
        counts = self.counts.parts(spark, batch_id + 1).where(closed)
        open_before = counts.where(new)
        again = counts.where(~new).join(late.select("hour").distinct(), "hour", "left_semi")
        marked = late.select("fleet_id", "hour", F.lit(None).cast("string").alias("tracker_id"),
                             *[F.lit(0).cast("bigint").alias(c) for c in ("first_events", "events")], F.lit(True).alias("touched"))
        per = totals(open_before.unionByName(again).withColumn("touched", F.lit(False)).unionByName(marked))
        first = per.where(new & (F.col("first_events") > 0)).select(
            "fleet_id", "hour", F.lit(False).alias("correction"), F.col("first_events").alias("events"), F.col("first_trackers").alias("trackers"))
        changed = F.when(new, F.col("events") > F.col("first_events")).otherwise(F.col("touched"))
        return first.unionByName(per.where(changed).select("fleet_id", "hour", F.lit(True).alias("correction"), "events", "trackers"))

    def result(self, spark: SparkSession) -> DataFrame:
        """Every fleet's hours after all batches so far, open ones included."""
        path = last_version(spark, f"{self.out}/_clock", 1 << 62)
        if path is None:
            raise ValueError(f"no batch has been written to {self.out}")
        now = spark.read.parquet(path).first().clock
        counts = self.counts.parts(spark).withColumn("touched", F.lit(False))
        return totals(counts).drop("touched").withColumn("closed", self.closes() <= (NEVER if now is None else now))


def totals(rows: DataFrame) -> DataFrame:
    """Events and distinct trackers per fleet and hour, on time and in all, and
    whether any row is ``touched``."""
    per_tracker = rows.groupBy("fleet_id", "hour", "tracker_id").agg(
        F.sum("first_events").alias("n_first"), F.sum("events").alias("n"), F.bool_or("touched").alias("touched"))
    return per_tracker.groupBy("fleet_id", "hour").agg(
        F.sum("n_first").alias("first_events"), F.count_if(F.col("n_first") > 0).alias("first_trackers"),
        F.sum("n").alias("events"), F.count_if(F.col("n") > 0).alias("trackers"), F.bool_or("touched").alias("touched"))


def start_fleet_hours(messages: DataFrame, hours: FleetHours, every: str | None = None) -> StreamingQuery:
    """Reports the message stream's hours until its backlog ends or, with
    ``every``, until the query is stopped."""
    return _batch_sink(messages, hours.out, "fleet_hours", hours.step, every=every)


def publish_fleet_hours(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each fleet's hours in the stored telemetry topic, with what was reported
    when they closed. The same ``out`` resumes an earlier run."""
    hours = FleetHours(out or fresh_output(spark, "fleet_hours"), read_table(spark, root, "fleet_assignments"))
    run_until_done(start_fleet_hours(message_stream(spark, table_path(root, "telemetry_messages")), hours))
    return hours.result(spark)
