"""Watching a fleet live: one query that runs until it is stopped.

Every micro-batch is decoded once. Its events are stored by day, the alert
rules run over them and the few events kept from before, and alerts are
published, printed and logged at once. Lost signals are found when an arrival
pane closes; the clock that closes panes also runs while no messages come.

All output is written per batch id, so a batch that is tried again replaces
its own rows, and a query started again with the same folder goes on where the
last one stopped. Only messages to a Kafka topic may be sent twice then; their
``triggerId`` is the same.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from trackwise.functions.hashing import topic_partition
from trackwise.functions.timefmt import utc_wall_time
from trackwise.operators import detectors as D
from trackwise.operators.windows import pane_start
from trackwise.params import DataGapParams, FuelJumpParams, PowerLostParams, SignalLostParams
from trackwise.plans.common import fresh_output
from trackwise.sources import wire
from trackwise.sources.messages import ARRIVAL_ORDER
from trackwise.sources.tables import read_table, table_path
from trackwise.sources.topics import publish
from trackwise.streaming import batches as B
from trackwise.streaming import trackers as T
from trackwise.streaming.jobs import (
    ALERT_PARTITIONS, ALERT_TOPIC, ARRIVAL_DELAY_S, _batch_sink, kept_telemetry,
)
from trackwise.streaming.sources import message_stream

#: Alerts of a batch that are printed; the number of the others follows.
PRINTED_ALERTS = 1000


@dataclass(frozen=True)
class Rules:
    """Thresholds of all alert rules."""
    gap: DataGapParams = field(default_factory=DataGapParams)
    fuel: FuelJumpParams = field(default_factory=FuelJumpParams)
    power: PowerLostParams = field(default_factory=PowerLostParams)
    signal: SignalLostParams = field(default_factory=SignalLostParams)


def store_events(t: DataFrame, out: str, batch_id: int) -> None:
    """Kept events into the table by day, under their batch id."""
    (t.select("message_id", "tracker_id", "source_type", "event_dt", "fuel", "power", "speed", "latitude", "longitude",
              "gsm_signal", "gps_satellites", "arrival_dt", "event_date", F.lit(batch_id).alias("batch_id"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date", "batch_id").parquet(f"{out}/events"))


def alert_rows(alerts: DataFrame) -> DataFrame:
    """Alerts with their events (``window``) as topic messages and log text."""
    def event(x, time):
        return wire.wire_event(x["tracker_id"], x["source_type"], x["event_dt"], x["latitude"], x["longitude"], x["speed"],
                               x["fuel"], x["power"], x["gsm_signal"], x["gps_satellites"]).withField("eventDt", time)
    sent = F.transform("window", lambda x: event(x, wire.wire_time(x["event_dt"])))
    logged = F.transform("window", lambda x: event(x, x["event_dt"]))
    value = wire.encode_alert(*[F.col(c) for c in ("tracker_id", "trigger_id", "trigger_type", "trigger_info")], sent,
                              F.col("trigger_dt"), F.col("event_dt"))
    return alerts.select("tracker_id", "trigger_type", "seq", "event_dt", "trigger_dt",
                         topic_partition("tracker_id", ALERT_PARTITIONS).alias("partition"), value.alias("value"),
                         wire.alert_log_text(F.col("trigger_info"), logged).alias("log_text"))


def print_alerts(alerts: DataFrame) -> None:
    """Prints alerts with their type."""
    shown = alerts.select("trigger_type", "tracker_id", "event_dt").limit(PRINTED_ALERTS + 1).collect()
    for a in shown[:PRINTED_ALERTS]:
        print(f"[{a.trigger_type}] {a.tracker_id} {a.event_dt}", flush=True)
    if len(shown) > PRINTED_ALERTS:
        print(f"... and {alerts.count() - PRINTED_ALERTS} more", flush=True)


class FleetMonitor:
    """The steps of one micro-batch and the state between them, in folder
    ``out``: ``events``, ``topic`` (published alerts), ``alert_log`` and the
    changes of every tracker."""

    def __init__(self, out: str, rules: Rules = Rules(), servers: str | None = None, show: bool = True,
                 delay_s: int = ARRIVAL_DELAY_S):
        self.out, self.rules, self.servers, self.show, self.delay_s = out, rules, servers, show, delay_s
        self.waiting = B.MergedTable(f"{out}/_waiting", lambda rows: rows)
        self.trackers = B.MergedTable(f"{out}/_trackers", T.merge_changes)
        longest = max(2, rules.fuel.n, rules.power.n)
        self.windows = B.windowed(out, longest, lambda tw, batch_id: self.send(D.window_alerts(
            tw, rules.gap, rules.fuel, rules.power, keep_window=True), "events", batch_id))

    def send(self, alerts: DataFrame, kind: str, batch_id: int) -> None:
        """Writes alerts to the topic and the log, then prints them."""
        spark, path = alerts.sparkSession, f"{self.out}/topic/kind={kind}/batch_id={batch_id}"
        alert_rows(alerts).write.mode("overwrite").parquet(path)
        rows = spark.read.parquet(path)
        (rows.select("tracker_id", "trigger_type", "trigger_dt", "event_dt", F.col("log_text").alias("trigger_info"))
         .write.mode("overwrite").parquet(f"{self.out}/alert_log/kind={kind}/batch_id={batch_id}"))
        if self.servers:
            publish(rows.select(F.col("tracker_id").alias("key"), "value", "partition"), ALERT_TOPIC, servers=self.servers)
        if self.show:
            print_alerts(rows)

    def lost_signals(self, rows: DataFrame) -> DataFrame:
        """Lost-signal alerts of complete panes, with their events."""
        return D.panes_with_events(rows, D.signal_lost_stale(rows, self.rules.signal, order=ARRIVAL_ORDER))

    def step(self, batch: DataFrame, batch_id: int) -> None:
        spark, period = batch.sparkSession, self.rules.signal.period_s
        t = kept_telemetry(batch.filter(F.col("tick").isNull()).drop("tick")).persist()
        store_events(t, self.out, batch_id)
        self.windows(t, batch_id)

        # lost signals: panes that the clock has passed since the last batch
        times = batch.select(utc_wall_time("arrival_ts").alias("arrival_dt"), "tick")
        before, now = B.advance_clock(spark, f"{self.out}/_clock", batch_id, *B.latest_times(times))
        closes = F.timestamp_diff("MICROSECOND", F.expr(B._EPOCH), pane_start("arrival_dt", period)) \
            + (period + self.delay_s) * 1_000_000
        due = closes <= F.lit(now if now is not None else 0)
        waiting = self.waiting.parts(spark, batch_id)
        closing = t.filter(due)
        if waiting is not None:
            closing = closing.unionByName(waiting.filter(due & (closes > F.lit(before or 0))))
        self.send(self.lost_signals(closing), "panes", batch_id)
        self.waiting.put(t.filter(~due), batch_id, keep=~due)

        changes = T.event_changes(t)
        sent = [spark.read.parquet(f"{self.out}/topic/kind={kind}/batch_id={batch_id}") for kind in ("events", "panes")]
        self.trackers.put(changes.unionByName(T.alert_changes(sent[0].unionByName(sent[1]), "trigger_dt", changes)), batch_id)
        t.unpersist()

    def open_lost_signals(self, spark: SparkSession) -> DataFrame | None:
        """Lost signals of the panes that are still open, if nothing more
        comes."""
        waiting, clock = self.waiting.parts(spark), B.last_version(spark, f"{self.out}/_clock", 1 << 62)
        if waiting is None or clock is None:
            return None
        period = self.rules.signal.period_s
        closes = F.timestamp_diff("MICROSECOND", F.expr(B._EPOCH), pane_start("arrival_dt", period)) \
            + (period + self.delay_s) * 1_000_000
        return self.lost_signals(waiting.filter(closes > F.lit(spark.read.parquet(clock).first().clock or 0)))

    def snapshot(self, spark: SparkSession, previous: DataFrame) -> DataFrame:
        """Every tracker's events, alerts by type, last event time and online
        flag, from the previous snapshot and all batches so far."""
        changes = self.trackers.parts(spark)
        if changes is None:
            raise ValueError(f"no batch has been written to {self.out}")
        if (late := self.open_lost_signals(spark)) is not None:
            changes = changes.unionByName(T.alert_changes(late, "trigger_dt", changes))
        lost = F.col("signal_lost_at")
        online = (F.when(F.col("taken"), F.coalesce(lost < F.col("winner.arrival_dt"), F.lit(True)))
                  .when(lost.isNotNull(), False).otherwise(F.col("was.online")))
        return T.with_previous(previous, T.merge_changes(changes)).select(
            "tracker_id", T.count_of("events"), T.count_of("signal_lost"),
            F.coalesce("tracker_data_gap", F.lit(0)).alias("data_gap"),
            F.coalesce("fuel_level_jump", F.lit(0)).alias("fuel_jump"), T.count_of("power_lost"),
            T.newest("last_event_dt", "event_dt"), online.alias("online"))


def start_monitor(raw: DataFrame, monitor: FleetMonitor, every: str = "10 seconds", timers: bool = True) -> StreamingQuery:
    """Watches the message stream ``raw`` until the returned query is stopped.
    With ``timers``, lost signals are also found while no messages come."""
    return _batch_sink(B.with_ticks(raw, timers), monitor.out, "monitor", monitor.step, every=every)


def watch_stored_topic(spark: SparkSession, root: str, monitor: FleetMonitor) -> None:
    """Watches the stored telemetry topic until all of it is read, then stops."""
    query = start_monitor(message_stream(spark, table_path(root, "telemetry_messages")), monitor, "0 seconds", timers=False)
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def monitor_fleet_live(spark: SparkSession, root: str, out: str | None = None, rules: Rules = Rules()) -> DataFrame:
    """Every tracker's snapshot after watching the stored telemetry topic. The
    same ``out`` resumes an earlier watch."""
    monitor = FleetMonitor(out or fresh_output(spark, "monitor"), rules)
    watch_stored_topic(spark, root, monitor)
    return monitor.snapshot(spark, read_table(spark, root, "tracker_state"))


def detect_alerts_from_messages(spark: SparkSession, root: str, out: str | None = None, rules: Rules = Rules()) -> DataFrame:
    """The alerts published while watching the stored telemetry topic, as wire
    JSON with their alert-topic partition, and those of the panes that are still
    open when the topic's data ends."""
    monitor = FleetMonitor(out or fresh_output(spark, "detect_alerts"), rules)
    watch_stored_topic(spark, root, monitor)
    columns = ["tracker_id", "trigger_type", "seq", "event_dt", "trigger_dt", "partition", "value"]
    alerts = spark.read.parquet(f"{monitor.out}/topic").select(*columns)
    late = monitor.open_lost_signals(spark)
    return alerts if late is None else alerts.unionByName(alert_rows(late).select(*columns))
