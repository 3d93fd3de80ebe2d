"""Streaming jobs over the telemetry and alert topics.

Each ``start_*`` function builds and starts a streaming query from message
streams and output folders; a rerun with the same folders resumes from its
checkpoint. Each ``*_stream`` job of ``(spark, tables_folder)`` runs the
query over the landed tables until everything available is processed and
returns the final result read back from its sink.

Micro-batch output is either exactly-once file-sink output or written per
batch id with overwrite, so a retried batch replaces its own output.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from trackwise.functions.timefmt import ntz, utc_date, utc_wall_time
from trackwise.operators import detectors as D
from trackwise.operators.admission import admit_alerts
from trackwise.params import SIGNAL_LOST, DataGapParams, FuelJumpParams, PowerLostParams, SignalLostParams
from trackwise.plans.common import fresh_output
from trackwise.schemas import MEASURES
from trackwise.sources import wire as Wr
from trackwise.sources.messages import telemetry_from_messages, telemetry_messages_decoded
from trackwise.sources.tables import read_table, table_path
from trackwise.sources import fs
from trackwise.streaming import batches as B
from trackwise.streaming.sources import message_stream

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
ALERT_TOPIC = "tracker-alerts"
ALERT_PARTITIONS = 4
SNAPSHOT_SINCE = datetime(2024, 5, 1)
MONITOR_AS_OF = datetime(2024, 6, 1)
#: How far arrival times may run out of order across topic partitions before
#: a timer fires; the watermark trails the latest arrival by this much.
ARRIVAL_DELAY_S = 600


def _us(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), col)


def _from_us(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_add("MICROSECOND", col, F.expr(_EPOCH))


def run_until_done(q: StreamingQuery) -> None:
    """Waits for an ``availableNow`` query, however long its backlog takes;
    raises if it failed."""
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _file_sink(df: DataFrame, out: str, name: str, partition_by: tuple[str, ...] = (),
               mode: str = "append") -> StreamingQuery:
    w = (df.writeStream.format("parquet").outputMode(mode)
         .option("checkpointLocation", f"{out}/_checkpoints/{name}").option("path", f"{out}/{name}")
         .queryName(f"{name}_{abs(hash(out)) % 10**8}").trigger(availableNow=True))
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.start()


def _batch_sink(df: DataFrame, out: str, name: str, fn, mode: str = "append",
                every: str | None = None) -> StreamingQuery:
    """Starts a query that ends with its backlog or, if ``every`` gives a time
    such as ``10 seconds``, one that takes what has come each time until it is
    stopped."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (df.writeStream.outputMode(mode).foreachBatch(fn)
            .option("checkpointLocation", f"{out}/_checkpoints/{name}")
            .queryName(f"{name}_{abs(hash(out)) % 10**8}").trigger(**trigger).start())


# --- telemetry stream prepared for keyed state -----------------------------

def kept_telemetry(raw: DataFrame) -> DataFrame:
    """Kept telemetry messages, with times also in microseconds."""
    return timed(telemetry_from_messages(raw))


def timed(t: DataFrame) -> DataFrame:
    return t.select("message_id", "seq", "tracker_id", "source_type", "event_dt", "arrival_dt",
                    "latitude", "longitude", "speed", "fuel", "power",
                    F.col("gsm_signal").cast("int").alias("gsm_signal"),
                    F.col("gps_satellites").cast("int").alias("gps_satellites"),
                    "arrival_ts", "topic_partition", "topic_offset", "event_date",
                    _us("event_dt").alias("event_us"), _us("arrival_dt").alias("arrival_us"))


# --- detectors as streams --------------------------------------------------
#
# Count-window rules run per micro-batch on the JVM (see
# :mod:`trackwise.streaming.batches`): the batch's events with the last
# ``n - 1`` events of each tracker kept from earlier batches go through the
# batch form of the trailing windows and rules.


def _emit_rule(out: str, rule_fn, extras=()):
    def emit(tw: DataFrame, batch_id: int) -> None:
        cond, cols, extra = rule_fn(F.col("window"))
        allc = {**cols, **extra}
        names = list(D.ALERT_COLUMNS) + list(extras)
        (tw.filter(cond).select(*[allc[k].alias(k) for k in names])
         .write.mode("overwrite").parquet(f"{out}/alerts/batch_id={batch_id}"))
    return emit


def start_fuel_jump(raw: DataFrame, out: str, p: FuelJumpParams = FuelJumpParams()) -> StreamingQuery:
    fn = B.windowed(out, p.n, _emit_rule(out, lambda w: D.fuel_jump_rule(w, p), ("direction",)))
    return _batch_sink(kept_telemetry(raw), out, "fuel", fn)


def start_power_lost(raw: DataFrame, out: str, p: PowerLostParams = PowerLostParams()) -> StreamingQuery:
    fn = B.windowed(out, p.n, _emit_rule(out, lambda w: D.power_lost_rule(w, p)))
    return _batch_sink(kept_telemetry(raw), out, "power", fn)


def start_data_gap(raw: DataFrame, out: str, p: DataGapParams = DataGapParams()) -> StreamingQuery:
    fn = B.windowed(out, 2, _emit_rule(out, lambda w: D.data_gap_rule(w, p), ("gap_s", "distance_m")))
    return _batch_sink(kept_telemetry(raw), out, "gap", fn)


def _run_table_stream(spark: SparkSession, root: str, job: str, start, table: str = "telemetry_messages",
                      **kw) -> str:
    out = fresh_output(spark, job)
    run_until_done(start(message_stream(spark, table_path(root, table)), out, **kw))
    return out


def fuel_jump_stream(spark: SparkSession, root: str) -> DataFrame:
    """Fuel-jump alerts from the telemetry topic, windows kept across
    micro-batches."""
    out = _run_table_stream(spark, root, "fuel_jump_stream", start_fuel_jump)
    return spark.read.parquet(f"{out}/alerts").select("tracker_id", "seq", "event_dt", "direction",
                                                      "window_ids")


def power_lost_stream(spark: SparkSession, root: str) -> DataFrame:
    """Windowed power-lost alerts from the telemetry topic."""
    out = _run_table_stream(spark, root, "power_lost_stream", start_power_lost)
    return spark.read.parquet(f"{out}/alerts").select("tracker_id", "seq", "event_dt", "window_ids")


def data_gap_stream(spark: SparkSession, root: str) -> DataFrame:
    """Data-gap alerts from the telemetry topic, each event paired with its
    tracker's previous arrival across micro-batches."""
    out = _run_table_stream(spark, root, "data_gap_stream", start_data_gap)
    return spark.read.parquet(f"{out}/alerts").select("tracker_id", "seq", "event_dt", "trigger_dt",
                                                      "gap_s", "distance_m")


# --- stale panes ----------------------------------------------------------

def stale_alerts_from_panes(panes: DataFrame, p: SignalLostParams = SignalLostParams()) -> DataFrame:
    """The stale rule on merged arrival panes, as alert rows with the batch
    columns."""
    t_end = F.col("pane_us") + F.lit(p.period_s * 1_000_000)
    fire = ((F.col("max_event_us") < t_end - F.lit(p.timeout_s * 1_000_000))
            & (F.col("last.speed") > p.speed) & (F.col("last.power") > p.power))
    fired = panes.filter(F.coalesce(fire, F.lit(False)))
    info = F.format_string("Last EventDt: %s, processingDt: %s",
                           D.iso_local(_from_us("last.event_us")), D.iso_local(_from_us(t_end)))
    return fired.select(
        "tracker_id", F.lit(SIGNAL_LOST).alias("trigger_type"), F.col("last.seq").alias("seq"),
        _from_us("last.event_us").alias("event_dt"), _from_us(t_end).alias("trigger_dt"),
        info.alias("trigger_info"), F.sort_array("ids").alias("window_ids"),
        D.uuid_text(F.col("tracker_id"), F.lit(SIGNAL_LOST), F.col("last.seq")).alias("trigger_id"))


def _write_closed(path: str):
    def emit(closed: DataFrame, batch_id: int) -> None:
        closed.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return emit


def start_stale_panes(raw: DataFrame, out: str, p: SignalLostParams = SignalLostParams()) -> StreamingQuery:
    fn = B.panes(out, p.period_s, ARRIVAL_DELAY_S, _write_closed(f"{out}/panes_closed"))
    return _batch_sink(kept_telemetry(raw), out, "panes", fn)


def stale_signal_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stale-data lost-signal alerts from the telemetry topic, pane by pane;
    panes still open when the data ends are included."""
    out = _run_table_stream(spark, root, "stale_signal_stream", start_stale_panes)
    a = stale_alerts_from_panes(B.final_panes(spark, out, f"{out}/panes_closed"))
    return a.select("tracker_id", "seq", "event_dt", "trigger_dt")


# --- silence monitor --------------------------------------------------------

def start_silence_monitor(raw: DataFrame, out: str, p: SignalLostParams = SignalLostParams(),
                          delay_s: int = ARRIVAL_DELAY_S, every: str | None = None) -> StreamingQuery:
    """Watches for trackers that go silent. With ``every`` the watch runs until
    it is stopped, and its timers also fire while the whole topic is silent."""
    fn = B.silence(out, p.timeout_s, p.speed, p.power, delay_s, _write_closed(f"{out}/watch_alerts"))
    return _batch_sink(B.with_ticks(kept_telemetry(raw), live=every is not None), out, "watch", fn, every=every)


def silence_alerts(spark: SparkSession, out: str, as_of: datetime,
                   p: SignalLostParams = SignalLostParams()) -> DataFrame:
    """Alerts raised by the monitor, plus those due when the watch is closed
    at ``as_of``: a tracker's last event, if it qualifies, has not fired and
    nothing came within ``timeout_s``."""
    cols = ["tracker_id", "seq", "event_dt", "arrival_dt"]
    parts = []
    if fs.exists(spark, f"{out}/watch_alerts"):
        parts.append(spark.read.parquet(f"{out}/watch_alerts").select(*cols))
    last = B.open_watch(spark, out)
    if last is not None:
        end = _us(ntz(as_of))
        parts.append(last.filter(F.col("qualifies") & ~F.col("fired")
                                 & (end - F.col("arrival_us") > F.lit(p.timeout_s * 1_000_000)))
                     .select(*cols))
    if not parts:
        return spark.createDataFrame([], "tracker_id string, seq bigint, event_dt timestamp_ntz, "
                                         "trigger_dt timestamp_ntz")
    both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return both.select("tracker_id", "seq", "event_dt",
                       F.timestamp_add("SECOND", F.lit(p.timeout_s), F.col("arrival_dt"))
                       .alias("trigger_dt"))


def signal_silence_monitor_stream(spark: SparkSession, root: str) -> DataFrame:
    """One lost-signal alert when a moving, powered tracker sends nothing for
    ten minutes, watched on the telemetry topic and closed at the end of
    the topic's data."""
    out = _run_table_stream(spark, root, "silence_monitor", start_silence_monitor)
    return silence_alerts(spark, out, MONITOR_AS_OF)


# --- landing, ingestion and counts -------------------------------------------

def start_landing(telemetry: DataFrame, alerts: DataFrame, out: str) -> StreamingQuery:
    both = telemetry.unionByName(alerts).select(
        "topic", "topic_partition", "topic_offset", "message_key", "arrival_ts", "payload",
        utc_date("arrival_ts").alias("arrival_date"))
    return _file_sink(both, out, "raw", ("arrival_date",))


def land_raw_messages(spark: SparkSession, root: str) -> DataFrame:
    """Both topics copied unchanged into a raw folder by arrival date."""
    out = fresh_output(spark, "landing")
    run_until_done(start_landing(message_stream(spark, table_path(root, "telemetry_messages")),
                                 message_stream(spark, table_path(root, "alert_messages")), out))
    return spark.read.parquet(f"{out}/raw").select(
        "topic", "topic_partition", "topic_offset", "message_key", "arrival_ts", "payload",
        "arrival_date")


def start_telemetry_ingest(raw: DataFrame, previous: DataFrame, out: str) -> list[StreamingQuery]:
    """Kept telemetry to the day-partitioned events table with profile flags;
    rejects to quarantine with their reason; reject counts per batch; the
    snapshot kept up to date."""
    t = kept_telemetry(raw)

    def write_events(flagged: DataFrame, batch_id: int) -> None:
        (flagged.select(
            "message_id", "tracker_id", "source_type", "event_dt", "fuel", "power", "speed",
            "latitude", "longitude", F.col("gsm_signal").cast("short").alias("gsm_signal"),
            F.col("gps_satellites").cast("short").alias("gps_satellites"), "arrival_dt",
            "event_date", "profile_updated", F.lit(batch_id).alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date", "batch_id").parquet(f"{out}/events"))

    q1 = _batch_sink(t, out, "events", B.profile_flags(out, previous, write_events))
    d = telemetry_messages_decoded(raw)
    rejects = d.filter(~F.col("admitted")).select(
        "topic", "topic_partition", "topic_offset", "message_id", "arrival_ts",
        F.coalesce("decode_reason", "reason").alias("reason"), "payload")
    q2 = _file_sink(rejects, out, "quarantine", ("reason",))
    counts = rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/reject_counts")
    q3 = _batch_sink(counts, out, "reject_counts", write_counts, mode="complete")
    q4 = start_snapshot(t, None, previous, out)
    return [q1, q2, q3, q4]


def ingest_telemetry_messages(spark: SparkSession, root: str) -> DataFrame:
    """The telemetry topic into stored, day-partitioned events with profile
    flags (plus quarantine, reject counts and the snapshot)."""
    out = fresh_output(spark, "ingest_telemetry")
    raw = message_stream(spark, table_path(root, "telemetry_messages"))
    for q in start_telemetry_ingest(raw, read_table(spark, root, "tracker_state"), out):
        run_until_done(q)
    return spark.read.parquet(f"{out}/events").select(
        "message_id", "tracker_id", "source_type", "event_dt", "fuel", "power", "speed", "latitude",
        "longitude", "gsm_signal", "gps_satellites", "arrival_dt", "event_date", "profile_updated")


def kept_alerts(raw: DataFrame) -> DataFrame:
    """Kept alert messages as alert-log rows (events appended), with their
    admission outcome and arrival."""
    p = Wr.parse_alerts(raw)
    a = p.select("message_id", "topic", "topic_partition", "topic_offset", "arrival_ts", "payload",
                 "decode_reason", F.col("wire.trackerId").alias("tracker_id"),
                 F.col("wire.triggerType").alias("trigger_type"),
                 F.col("wire.triggerInfo").alias("trigger_info"),
                 F.col("wire.triggerEvents").alias("trigger_events"),
                 F.col("wire.triggerDt").alias("trigger_dt"), F.col("wire.eventDt").alias("event_dt"))
    a = admit_alerts(a)
    reason = F.coalesce(F.col("decode_reason"), F.when(F.col("decode_reason").isNull(), F.col("reason")))
    return a.withColumn("reject_reason", reason).withColumn(
        "log_text", Wr.alert_log_text(F.col("trigger_info"), F.col("trigger_events")))


def start_alert_ingest(raw: DataFrame, previous: DataFrame, out: str) -> list[StreamingQuery]:
    a = kept_alerts(raw)
    log = a.filter(F.col("reject_reason").isNull()).select(
        "message_id", "tracker_id", "trigger_type", "trigger_dt", "event_dt",
        F.col("log_text").alias("trigger_info"))
    q1 = _file_sink(log, out, "alert_log")
    rej = a.filter(F.col("reject_reason").isNotNull()).select(
        "topic", "topic_partition", "topic_offset", "message_id", "arrival_ts",
        F.col("reject_reason").alias("reason"), "payload")
    q2 = _file_sink(rej, out, "quarantine", ("reason",))
    sl = a.filter(F.col("reject_reason").isNull() & (F.col("trigger_type") == SIGNAL_LOST))
    q3 = start_snapshot(None, sl, previous, out)
    return [q1, q2, q3]


def ingest_alert_messages(spark: SparkSession, root: str) -> DataFrame:
    """The alert topic into alert-log rows with events appended (plus
    quarantine and trackers set offline)."""
    out = fresh_output(spark, "ingest_alerts")
    raw = message_stream(spark, table_path(root, "alert_messages"))
    for q in start_alert_ingest(raw, read_table(spark, root, "tracker_state"), out):
        run_until_done(q)
    return spark.read.parquet(f"{out}/alert_log").select(
        "message_id", "tracker_id", "trigger_type", "trigger_dt", "event_dt", "trigger_info")


# --- live snapshot -------------------------------------------------------------

def start_snapshot(t: DataFrame | None, sl_alerts: DataFrame | None, previous: DataFrame,
                   out: str, since: datetime = SNAPSHOT_SINCE) -> StreamingQuery:
    """Keeps the snapshot from kept events and kept lost-signal alerts; each
    micro-batch writes the rows it changed as a version."""
    cols = ["tracker_id", "seq", "event_dt", "arrival_dt", _us("arrival_dt").alias("arrival_us"),
            "topic_partition", "topic_offset", *MEASURES]
    parts = []
    if t is not None:
        parts.append(t.select(*cols, F.lit(False).alias("is_alert")))
    if sl_alerts is not None:
        a = sl_alerts.select("tracker_id", F.col("message_id").alias("seq"),
                             F.lit(None).cast("timestamp_ntz").alias("event_dt"),
                             utc_wall_time("arrival_ts").alias("arrival_dt"), "topic_partition",
                             "topic_offset", *[F.lit(None).cast(previous.schema[m].dataType).alias(m)
                                               for m in MEASURES])
        parts.append(a.select(*cols, F.lit(True).alias("is_alert")))
    inp = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    inp = inp.select(*[F.col(m).cast(previous.schema[m].dataType).alias(m) if m in MEASURES
                       else F.col(m) for m in inp.columns])

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out}/snapshot_versions/batch_id={batch_id}")

    return _batch_sink(inp, out, "snapshot", B.snapshot(out, previous, since, write))


def tracker_snapshot_stream(spark: SparkSession, root: str) -> DataFrame:
    """The per-tracker snapshot and online flag kept from both topics,
    starting from the previous snapshot."""
    out = fresh_output(spark, "snapshot_stream")
    prev = read_table(spark, root, "tracker_state")
    t = kept_telemetry(message_stream(spark, table_path(root, "telemetry_messages")))
    a = kept_alerts(message_stream(spark, table_path(root, "alert_messages")))
    sl = a.filter(F.col("reject_reason").isNull() & (F.col("trigger_type") == SIGNAL_LOST))
    run_until_done(start_snapshot(t, sl, prev, out))
    snap = B.final_snapshot(spark, out, prev, SNAPSHOT_SINCE)
    return snap.select("tracker_id", "fuel", "power", "speed", "latitude", "longitude", "online",
                       "last_event_dt")


def with_event_time(t: DataFrame, delay_s: int = 600, column: str = "event_ts") -> DataFrame:
    """Adds ``column``, the device time as an instant (zoneless times read as
    UTC), with a bounded-out-of-orderness watermark of ``delay_s``. For jobs
    that aggregate by event time; the detectors never use it, so late events
    are not dropped from them."""
    ts = F.timestamp_micros(_us("event_dt"))
    return t.withColumn(column, ts).withWatermark(column, f"{int(delay_s)} seconds")


def start_hourly_counts(raw: DataFrame, out: str, delay_s: int = 600) -> StreamingQuery:
    """Per micro-batch, partial counts per tracker and event-time hour,
    written per batch id; the counts are their sum. No state is dropped by
    the watermark, so a device clock that runs ahead costs no other
    tracker's events."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_ts") / 3600) * 3600)
    events = with_event_time(kept_telemetry(raw), delay_s).select("tracker_id", hour.alias("hour_start"))

    def fn(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("tracker_id", "hour_start").agg(F.count(F.lit(1)).alias("events"))
         .write.mode("overwrite").parquet(f"{out}/hourly/batch_id={batch_id}"))
    return _batch_sink(events, out, "hourly_counts", fn)


def hourly_event_counts(spark: SparkSession, partials: str) -> DataFrame:
    return spark.read.parquet(partials).groupBy("tracker_id", "hour_start").agg(F.sum("events").alias("events"))


def hourly_event_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry counts per tracker and event-time hour: every kept event,
    however late, and the hours still open when the data ends."""
    out = _run_table_stream(spark, root, "hourly_counts", start_hourly_counts)
    return hourly_event_counts(spark, f"{out}/hourly")


def start_live_alert_counts(raw: DataFrame, out: str) -> StreamingQuery:
    """Per micro-batch, partial counts per type, arrival hour and tracker,
    written per batch id; the counts are their sum."""
    a = kept_alerts(raw).filter(F.col("reject_reason").isNull())
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("arrival_ts") / 3600) * 3600)
    partial = a.select("trigger_type", hour.alias("arrival_hour"), "tracker_id")

    def fn(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("trigger_type", "arrival_hour", "tracker_id")
         .agg(F.count(F.lit(1)).alias("alerts"))
         .write.mode("overwrite").parquet(f"{out}/partials/batch_id={batch_id}"))
    return _batch_sink(partial, out, "alert_counts", fn)


def live_alert_counts(spark: SparkSession, partials: str) -> DataFrame:
    p = spark.read.parquet(partials)
    return (p.groupBy("trigger_type", "arrival_hour")
            .agg(F.sum("alerts").alias("alerts"), F.count_distinct("tracker_id").alias("trackers")))


def live_alert_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running counts of ingested alerts per type and arrival hour."""
    out = _run_table_stream(spark, root, "live_alert_counts", start_live_alert_counts,
                            table="alert_messages")
    return live_alert_counts(spark, f"{out}/partials")
