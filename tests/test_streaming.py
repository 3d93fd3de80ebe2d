"""Streams equal batch: the streaming jobs against the batch rules on the
same kept events, over a whole table, over many small micro-batches and
across a restart from the checkpoint."""

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from trackwise.functions.timefmt import utc_wall_time
from trackwise.operators import detectors as D
from trackwise.operators import state as S
from trackwise.plans.common import fresh_output
from trackwise.sources.messages import ARRIVAL_ORDER, arrival_position, telemetry_from_messages
from trackwise.sources.tables import read_table
from trackwise.streaming import batches as B
from trackwise.streaming import jobs as J
from trackwise.streaming import monitor
from trackwise.streaming.sources import message_stream
from tests import wire_model as WM



class _Order(dict):
    """Arrival order of messages, built once a session exists."""

    def keys(self):
        return ["order", "position"]

    def __getitem__(self, k):
        return ARRIVAL_ORDER if k == "order" else arrival_position()


ORDER = _Order()


def _keys(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _split_topic(root, name, parts):
    """Copies a landed topic into ``parts`` files in arrival order, so that
    every micro-batch keeps each tracker's arrival order."""
    t = pq.read_table(os.path.join(root, f"{name}.parquet"))
    t = t.sort_by([("arrival_ts", "ascending"), ("topic_partition", "ascending"),
                   ("topic_offset", "ascending")])
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    step = -(-t.num_rows // parts)
    files = []
    base = 1_700_000_000
    for i in range(parts):
        f = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(t.slice(i * step, step), f)
        # the file source takes new files oldest first: make the order explicit
        os.utime(f, (base + i, base + i))
        files.append(f)
    return folder, files


def _staged(files, upto):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for f in files[:upto]:
        os.link(f, os.path.join(folder, os.path.basename(f)))
    return folder


@pytest.fixture(scope="module")
def tm01(spark, sf01):
    return telemetry_from_messages(read_table(spark, sf01, "telemetry_messages"))


def test_fuel_jump_stream_equals_batch(spark, sf01, tm01):
    got = J.fuel_jump_stream(spark, sf01)
    want = D.fuel_jump(tm01, **ORDER)
    cols = ["tracker_id", "seq", "event_dt", "direction", "window_ids"]
    assert _keys(got, cols) == _keys(want, cols)


def test_power_and_gap_streams_equal_batch(spark, sf01, tm01):
    cols = ["tracker_id", "seq", "event_dt", "window_ids"]
    assert _keys(J.power_lost_stream(spark, sf01), cols) == _keys(D.power_lost(tm01, **ORDER), cols)
    gcols = ["tracker_id", "seq", "event_dt", "trigger_dt", "gap_s"]
    assert _keys(J.data_gap_stream(spark, sf01), gcols) == _keys(D.data_gap(tm01, **ORDER), gcols)


def test_fuel_stream_across_micro_batches_and_restart(spark, sf01, tm01):
    folder, files = _split_topic(sf01, "telemetry_messages", 12)
    out = fresh_output(spark, "test_fuel_restart")
    first = _staged(files, 5)
    J.run_until_done(J.start_fuel_jump(message_stream(spark, first, max_files_per_trigger=2), out))
    for f in files[5:]:
        os.link(f, os.path.join(first, os.path.basename(f)))
    J.run_until_done(J.start_fuel_jump(message_stream(spark, first, max_files_per_trigger=3), out))
    got = spark.read.parquet(f"{out}/alerts")
    cols = ["tracker_id", "seq", "event_dt", "direction", "window_ids"]
    assert _keys(got, cols) == _keys(D.fuel_jump(tm01, **ORDER), cols)


def test_stale_stream_equals_batch(spark, sf01, tm01):
    cols = ["tracker_id", "seq", "event_dt", "trigger_dt"]
    assert _keys(J.stale_signal_stream(spark, sf01), cols) == _keys(D.signal_lost_stale(tm01), cols)


def test_stale_stream_across_micro_batches(spark, sf01, tm01):
    folder, files = _split_topic(sf01, "telemetry_messages", 9)
    out = fresh_output(spark, "test_stale_split")
    J.run_until_done(J.start_stale_panes(message_stream(spark, folder, max_files_per_trigger=1), out))
    got = J.stale_alerts_from_panes(B.final_panes(spark, out, f"{out}/panes_closed"))
    cols = ["tracker_id", "seq", "event_dt", "trigger_dt", "window_ids", "trigger_info"]
    assert _keys(got, cols) == _keys(D.signal_lost_stale(tm01), cols)


def test_silence_monitor_equals_batch(spark, sf01, tm01):
    cols = ["tracker_id", "seq", "event_dt", "trigger_dt"]
    want = D.signal_lost_silence(tm01, dt.datetime(2024, 6, 1), **ORDER)
    assert _keys(J.signal_silence_monitor_stream(spark, sf01), cols) == _keys(want, cols)


def test_silence_monitor_across_micro_batches(spark, sf01, tm01):
    folder, files = _split_topic(sf01, "telemetry_messages", 7)
    out = fresh_output(spark, "test_silence_split")
    first = _staged(files, 3)
    J.run_until_done(J.start_silence_monitor(message_stream(spark, first, max_files_per_trigger=1), out))
    for f in files[3:]:
        os.link(f, os.path.join(first, os.path.basename(f)))
    J.run_until_done(J.start_silence_monitor(message_stream(spark, first, max_files_per_trigger=2), out))
    got = J.silence_alerts(spark, out, dt.datetime(2024, 6, 1))
    want = D.signal_lost_silence(tm01, dt.datetime(2024, 6, 1), **ORDER)
    cols = ["tracker_id", "seq", "event_dt", "trigger_dt"]
    assert _keys(got, cols) == _keys(want, cols)


def test_detect_alerts_from_messages(spark, sf01, tm01):
    got = monitor.detect_alerts_from_messages(spark, sf01)
    want = D.detect_all(tm01, **ORDER)
    cols = ["tracker_id", "trigger_type", "seq", "event_dt", "trigger_dt"]
    assert _keys(got, cols) == _keys(want, cols)
    for r in got.collect():
        obj = json.loads(r.value)
        assert set(obj) == {"trackerId", "triggerId", "triggerType", "triggerInfo", "triggerEvents",
                            "triggerDt", "eventDt"}
        a = WM.alert(obj)
        assert (a["trackerId"], a["triggerType"], a["eventDt"]) == (r.tracker_id, r.trigger_type,
                                                                    r.event_dt)
        assert r.partition == abs(int(WM.java_hash(r.tracker_id) % 4 if WM.java_hash(r.tracker_id) >= 0
                                      else -((-WM.java_hash(r.tracker_id)) % 4)))


def test_ingest_telemetry_flags_equal_batch(spark, sf01, tm01):
    got = J.ingest_telemetry_messages(spark, sf01)
    prev = read_table(spark, sf01, "tracker_state")
    want = S.profile_update_flags(tm01, prev, **ORDER)
    assert _keys(got, ["message_id", "profile_updated"]) == _keys(
        want.withColumnRenamed("seq", "message_id"), ["message_id", "profile_updated"])


def test_ingest_alerts_keeps_admitted(spark, odd):
    got = J.ingest_alert_messages(spark, odd)
    rows = got.collect()
    assert all(r.trigger_info.startswith("info: ") for r in rows)
    raw = pq.read_table(os.path.join(odd, "alert_messages.parquet")).to_pylist()
    kept = 0
    for r in raw:
        reason, a = WM.decode(r["payload"], "alert")
        if reason is None and a["triggerType"] and a["trackerId"] is not None and a["triggerDt"] \
                and a["triggerEvents"] is not None and len(a["trackerId"]) <= 50 \
                and (a["triggerInfo"] is None or len(a["triggerInfo"]) <= 3000):
            kept += 1
    assert len(rows) == kept


def test_snapshot_stream_equals_batch_refresh(spark, sf01, tm01):
    got = J.tracker_snapshot_stream(spark, sf01)
    prev = read_table(spark, sf01, "tracker_state")
    a = J.kept_alerts(read_table(spark, sf01, "alert_messages")).filter(
        F.col("reject_reason").isNull()).select(
        "tracker_id", "trigger_type", utc_wall_time("arrival_ts").alias("trigger_dt"))
    want = S.refresh_snapshot(prev, tm01, a, dt.datetime(2024, 5, 1))
    cols = ["tracker_id", "fuel", "power", "speed", "latitude", "longitude", "online", "last_event_dt"]
    assert _keys(got, cols) == _keys(want, cols)


def test_landing_copies_everything(spark, odd):
    got = J.land_raw_messages(spark, odd)
    n = sum(pq.read_metadata(os.path.join(odd, f"{t}.parquet")).num_rows
            for t in ("telemetry_messages", "alert_messages"))
    assert got.count() == n
    assert got.select("topic", "topic_partition", "topic_offset").distinct().count() == n


def test_live_alert_counts_and_hourly(spark, sf01):
    counts = J.live_alert_counts_stream(spark, sf01).collect()
    kept = J.ingest_alert_messages(spark, sf01).count()
    assert sum(r.alerts for r in counts) == kept
    hourly = J.hourly_event_counts_stream(spark, sf01)
    assert hourly.count() > 0


def test_hourly_counts_keep_every_event_beside_a_fast_clock(spark, sf01):
    folder, files = _split_topic(sf01, "telemetry_messages", 3)
    first = pq.read_table(files[0])
    # made up for the test: a device clock that runs weeks ahead
    fast = json.dumps({"trackerId": "fast", "sourceType": "GPSTracker", "eventDt": "30.06.2024-00:00:00",
                       "coordinates": [46.8, 31.6], "speed": 1, "fuelLevel": 1, "powerLevel": 12,
                       "gsmSignal": 4, "sattelites": 9})
    payloads = pa.array([fast, *first["payload"].to_pylist()[1:]], first.schema.field("payload").type)
    stamp = os.stat(files[0]).st_mtime
    pq.write_table(first.set_column(first.schema.get_field_index("payload"), "payload", payloads), files[0])
    os.utime(files[0], (stamp, stamp))
    out = fresh_output(spark, "test_hourly")
    J.run_until_done(J.start_hourly_counts(message_stream(spark, folder, max_files_per_trigger=1), out))
    got = {(r.tracker_id, r.hour_start): r.events for r in J.hourly_event_counts(spark, f"{out}/hourly").collect()}
    hour = F.date_trunc("hour", F.timestamp_micros(J._us("event_dt"))).alias("hour_start")
    want = telemetry_from_messages(spark.read.parquet(folder)).groupBy("tracker_id", hour).count().collect()
    assert any(r.tracker_id == "fast" for r in want)
    assert got == {(r.tracker_id, r.hour_start): r["count"] for r in want}


def test_snapshot_stream_does_not_depend_on_batch_interleaving(spark, sf01, tm01):
    """The alert topic is read in one micro-batch while telemetry arrives over
    many: lost-signal alerts are seen before older telemetry."""
    tfolder, tfiles = _split_topic(sf01, "telemetry_messages", 8)
    afolder, _ = _split_topic(sf01, "alert_messages", 1)
    out = fresh_output(spark, "test_snapshot_interleave")
    prev = read_table(spark, sf01, "tracker_state")
    t = J.kept_telemetry(message_stream(spark, tfolder, max_files_per_trigger=1))
    a = J.kept_alerts(message_stream(spark, afolder, max_files_per_trigger=1))
    sl = a.filter(F.col("reject_reason").isNull() & (F.col("trigger_type") == "SIGNAL_LOST"))
    J.run_until_done(J.start_snapshot(t, sl, prev, out))
    got = B.final_snapshot(spark, out, prev, dt.datetime(2024, 5, 1))
    al = J.kept_alerts(read_table(spark, sf01, "alert_messages")).filter(
        F.col("reject_reason").isNull()).select(
        "tracker_id", "trigger_type", utc_wall_time("arrival_ts").alias("trigger_dt"))
    want = S.refresh_snapshot(prev, tm01, al, dt.datetime(2024, 5, 1))
    cols = ["tracker_id", "fuel", "power", "speed", "latitude", "longitude", "online", "last_event_dt",
            "last_event_id"]
    assert _keys(got, cols) == _keys(want, cols)
