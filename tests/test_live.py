"""Queries that keep running: the fleet monitor, both topics ingested together
and timers without messages, against row-by-row models and the batch rules,
over many micro-batches and across restarts."""

import collections
import datetime as dt
import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.test_streaming import ORDER, _split_topic
from trackwise.operators import detectors as D
from trackwise.params import ALERT_TYPES, SIGNAL_LOST, SignalLostParams
from trackwise.plans.common import fresh_output
from trackwise.sources.messages import telemetry_from_messages
from trackwise.sources.tables import read_table
from trackwise.streaming import batches, ingestion, jobs, monitor
from trackwise.streaming.sources import message_stream

UTC = dt.timezone.utc


def snapshot_rows(df):
    return {r.tracker_id: tuple(r)[1:] for r in df.collect()}


def arrivals(spark, root):
    """Kept events in arrival order."""
    t = telemetry_from_messages(read_table(spark, root, "telemetry_messages"))
    return t.orderBy("arrival_ts", "topic_partition", "topic_offset").collect()


def stage(folder, files):
    """Lets files arrive in a topic's folder, those that are not there yet."""
    folder.mkdir(exist_ok=True)
    for f in files:
        if not (folder / os.path.basename(f)).exists():
            os.link(f, folder / os.path.basename(f))
    return str(folder)


def monitored(spark, root):
    """What the monitor should know, from the batch rules."""
    t = telemetry_from_messages(read_table(spark, root, "telemetry_messages"))
    alerts = collections.defaultdict(list)
    for a in D.detect_all(t, **ORDER).select("tracker_id", "trigger_type", "trigger_dt").collect():
        alerts[a.tracker_id].append(a)
    rows = {r.tracker_id: [0, r.last_event_dt, r.online, None] for r in read_table(spark, root, "tracker_state").collect()}
    for e in arrivals(spark, root):
        row = rows.setdefault(e.tracker_id, [0, None, None, None])
        row[0] += 1
        if row[1] is None or e.event_dt > row[1]:
            row[1], row[3] = e.event_dt, e.arrival_dt
    out = {}
    for tracker, (n, last, online, since) in rows.items():
        lost = [a.trigger_dt for a in alerts[tracker] if a.trigger_type == SIGNAL_LOST]
        if since is not None:
            online = not any(at >= since for at in lost)
        elif lost:
            online = False
        count = collections.Counter(a.trigger_type for a in alerts[tracker])
        out[tracker] = (n, *(count[k] for k in ALERT_TYPES), last, online)
    return out


def test_monitor_over_batches_and_restart(spark, sf01, tmp_path):
    _, files = _split_topic(sf01, "telemetry_messages", 5)
    out, expected = fresh_output(spark, "monitor_test"), monitored(spark, sf01)
    for upto in (2, 5):
        watch = monitor.FleetMonitor(out, show=False)
        query = monitor.start_monitor(message_stream(spark, stage(tmp_path / "topic", files[:upto]), 1), watch, "0 seconds", timers=False)
        query.processAllAvailable()
        query.stop()
    assert snapshot_rows(watch.snapshot(spark, read_table(spark, sf01, "tracker_state"))) == expected
    assert spark.read.parquet(f"{out}/events").count() == sum(r[0] for r in expected.values())
    published = spark.read.parquet(f"{out}/topic").groupBy("trigger_type", "seq").count()
    assert published.where("count > 1").isEmpty()


def land(folder, payloads, arrival, first_id=0):
    """Puts made-up messages into a topic folder."""
    n = range(len(payloads))
    pq.write_table(pa.table({
        "message_id": pa.array([first_id + k for k in n], pa.int64()), "topic": ["t"] * len(n),
        "topic_partition": pa.array([0] * len(n), pa.int32()), "topic_offset": pa.array([first_id + k for k in n], pa.int64()),
        "message_key": pa.array([None] * len(n), pa.string()),
        "arrival_ts": pa.array([arrival] * len(n), pa.timestamp("us", "UTC")), "payload": [json.dumps(p) for p in payloads]}),
        os.path.join(folder, f"part-{first_id}.parquet"))


def event(tracker, when, speed=40, power=12):
    return {"trackerId": tracker, "sourceType": "GPSTracker", "eventDt": when.strftime("%d.%m.%Y-%H:%M:%S"),
            "coordinates": [50.0, 30.0], "speed": speed, "fuelLevel": 50, "powerLevel": power, "gsmSignal": 3, "sattelites": 9}


def wait_for(query, found):
    until = time.time() + 90
    while time.time() < until and not found():
        assert query.isActive, query.exception()
        time.sleep(1)
    assert found()


def test_lost_signal_is_published_while_the_topic_is_silent(spark, tmp_path, capfd):
    arrival = dt.datetime(2024, 5, 20, 10, 0, 0, tzinfo=UTC)
    land(tmp_path, [event("stale", arrival - dt.timedelta(hours=1)), event("fresh", arrival)], arrival)
    rules = monitor.Rules(signal=SignalLostParams(period_s=2))
    watch = monitor.FleetMonitor(fresh_output(spark, "monitor_timer"), rules, delay_s=1)
    query = monitor.start_monitor(message_stream(spark, str(tmp_path)), watch, "1 second")
    alerts = lambda: [] if not os.path.isdir(f"{watch.out}/topic".replace("file:", "")) else [
        (r.tracker_id, r.trigger_type) for r in spark.read.schema("tracker_id string, trigger_type string")
        .option("recursiveFileLookup", "true").parquet(f"{watch.out}/topic").collect()]
    try:
        wait_for(query, lambda: alerts() == [("stale", SIGNAL_LOST)])
    finally:
        query.stop()
    assert "[SIGNAL_LOST] stale" in capfd.readouterr().out


def test_silence_timer_fires_without_messages(spark, tmp_path):
    arrival = dt.datetime(2024, 5, 20, 10, 0, 0, tzinfo=UTC)
    land(tmp_path, [event("moving", arrival), event("parked", arrival, speed=0)], arrival)
    out = fresh_output(spark, "silence_timer")
    query = jobs.start_silence_monitor(message_stream(spark, str(tmp_path)), out, SignalLostParams(timeout_s=2), 1, "1 second")
    path = f"{out}/watch_alerts".replace("file:", "")
    fired = lambda: os.path.isdir(path) and [r.tracker_id for r in spark.read.schema("tracker_id string").option(
        "recursiveFileLookup", "true").parquet(path).collect()] == ["moving"]
    try:
        wait_for(query, fired)
    finally:
        query.stop()


def ingested(events, alerts, previous, since):
    """Both topics applied one by one in arrival order."""
    rows = {r.tracker_id: [r.latitude, r.longitude, r.last_event_dt, r.online, r.upd_dt] for r in previous}
    n = collections.defaultdict(lambda: [0, 0])
    order = sorted([(e.arrival_dt, 0, e.topic_partition, e.topic_offset, e) for e in events]
                   + [(a.arrival_dt, 1, a.topic_partition, a.topic_offset, a) for a in alerts], key=lambda r: r[:4])
    for at, is_alert, *_, m in order:
        n[m.tracker_id][is_alert] += 1
        row = rows.get(m.tracker_id)
        if is_alert:
            if row and m.trigger_type == SIGNAL_LOST and at > since:
                row[3:] = [False, at]
        elif row is None:
            rows[m.tracker_id] = [m.latitude, m.longitude, m.event_dt, True, None]
        elif row[2] is None or m.event_dt > row[2]:
            row[:] = [m.latitude, m.longitude, m.event_dt, True, at]
    return {k: (*n[k], *row) for k, row in rows.items()}


def kept_alert_rows(spark, root):
    kept = jobs.kept_alerts(read_table(spark, root, "alert_messages")).where("reject_reason is null")
    return kept.withColumn("arrival_dt", jobs.utc_wall_time("arrival_ts")).collect()


@pytest.mark.parametrize("telemetry_first", [True, False])
def test_both_topics_over_batches_and_restart(spark, sf01, tmp_path, telemetry_first):
    """However the topics' files interleave, the result is that of the whole."""
    _, events = _split_topic(sf01, "telemetry_messages", 3)
    _, alerts = _split_topic(sf01, "alert_messages", 3)
    out = fresh_output(spark, "both_test")
    previous = read_table(spark, sf01, "tracker_state")
    for early, late in ((3, 1), (3, 3)):
        n_events, n_alerts = (early, late) if telemetry_first else (late, early)
        both = ingestion.TopicIngestion(out)
        query = ingestion.start_ingestion(message_stream(spark, stage(tmp_path / "events", events[:n_events]), 1),
                                          message_stream(spark, stage(tmp_path / "alerts", alerts[:n_alerts]), 1), both)
        jobs.run_until_done(query)
    kept, logged = arrivals(spark, sf01), kept_alert_rows(spark, sf01)
    expected = ingested(kept, logged, previous.collect(), jobs.SNAPSHOT_SINCE)
    assert snapshot_rows(both.write_snapshot(spark, previous)) == expected
    assert spark.read.parquet(f"{out}/events").count() == len(kept)
    assert spark.read.parquet(f"{out}/alert_log").count() == len(logged)
    total = sum(read_table(spark, sf01, t).count() for t in ("telemetry_messages", "alert_messages"))
    set_aside = spark.read.parquet(f"{out}/quarantine")
    assert set_aside.count() == total - len(kept) - len(logged)
    same = lambda df: sorted(map(tuple, df.select("topic", "reason", "messages").collect()))
    assert same(both.reject_counts(spark)) == same(set_aside.groupBy("topic", "reason").agg(F.count("*").alias("messages")))


def test_both_topics_literal_cases(spark, tmp_path):
    """Made-up messages: an alert before a tracker's first event changes
    nothing, one at the same moment as an event counts after it."""
    at = lambda minute: dt.datetime(2024, 5, 20, 10, minute, tzinfo=UTC)
    alert = lambda tracker: {"trackerId": tracker, "triggerId": None, "triggerType": SIGNAL_LOST, "triggerInfo": "x",
                             "triggerEvents": [], "triggerDt": "20.05.2024-10:00:00", "eventDt": None}
    events, alerts = tmp_path / "events", tmp_path / "alerts"
    events.mkdir(), alerts.mkdir()
    land(alerts, [alert("early"), alert("old")], at(0))
    land(events, [event(t, at(0)) for t in ("early", "tie", "old", "back")], at(1), 10)
    land(alerts, [alert("tie"), alert("back"), alert("unknown")], at(1), 20)
    land(events, [event("back", at(2)), event("old", at(0) - dt.timedelta(days=900))], at(3), 30)
    both = ingestion.TopicIngestion(fresh_output(spark, "both_literal"))
    jobs.run_until_done(ingestion.start_ingestion(message_stream(spark, str(events)), message_stream(spark, str(alerts)), both))
    was = dt.datetime(2023, 1, 1)
    previous = spark.createDataFrame([("old", 1.0, 2.0, at(0).replace(tzinfo=None), True, was)], "tracker_id string, "
                                     "latitude double, longitude double, last_event_dt timestamp_ntz, online boolean, upd_dt timestamp_ntz")
    got = {k: (r[5], r[6] and r[6].minute) for k, r in snapshot_rows(both.snapshot(spark, previous)).items()}
    assert got == {"early": (True, None), "tie": (False, 1), "old": (False, 0), "back": (True, 3)}


def test_merged_state_stays_small(spark):
    folder = fresh_output(spark, "merged_test")
    table = batches.MergedTable(folder, lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")), every=5)
    for k in range(30):
        table.put(spark.createDataFrame([(k % 3, k)], "k long, n long"), k)
        if k == 17:  # the batch is tried again
            table.put(spark.createDataFrame([(k % 3, k)], "k long, n long"), k)
    assert {r.k: r.n for r in table.merge(table.parts(spark)).collect()} == {j: sum(range(j, 30, 3)) for j in range(3)}
    assert table.merge(table.parts(spark, 28)).agg(F.sum("n")).first()[0] == sum(range(28))
    assert sum(len(d) for _, d, _ in os.walk(folder.replace("file:", ""))) < 15
