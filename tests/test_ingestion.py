import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from trackwise.plans import ingestion as J
from trackwise.schemas import RAW_MESSAGE
from trackwise.sources import wire as Wr
from tests import wire_model as WM
from tests.oracle import compare


def _raw(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_decode_telemetry_matches_model(spark, request, which):
    root = request.getfixturevalue(which)
    want = {}
    for r in _raw(root, "telemetry_messages"):
        reason, v = WM.decode(r["payload"], "event")
        if reason is None:
            want[r["message_id"]] = v
    got = {r.message_id: r for r in J.decode_telemetry_messages(spark, root).collect()}
    assert set(got) == set(want)
    for mid, v in want.items():
        g = got[mid]
        assert (g.tracker_id, g.source_type, g.event_dt, g.speed, g.fuel_level, g.power_level,
                g.gsm_signal, g.sattelites) == (v["trackerId"], v["sourceType"], v["eventDt"],
                                                v["speed"], v["fuelLevel"], v["powerLevel"],
                                                v["gsmSignal"], v["sattelites"])
        assert g.coordinates == v["coordinates"]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_decode_alerts_matches_model(spark, request, which):
    root = request.getfixturevalue(which)
    want = {}
    for r in _raw(root, "alert_messages"):
        reason, v = WM.decode(r["payload"], "alert")
        if reason is None:
            want[r["message_id"]] = v
    got = {r.message_id: r for r in J.decode_alert_messages(spark, root).collect()}
    assert set(got) == set(want)
    for mid, v in want.items():
        g = got[mid]
        evs = v["triggerEvents"]
        assert (g.tracker_id, g.trigger_id, g.trigger_type, g.trigger_info, g.trigger_dt,
                g.event_dt) == (v["trackerId"], v["triggerId"], v["triggerType"],
                                v["triggerInfo"], v["triggerDt"], v["eventDt"])
        assert g.n_events == (None if evs is None else len(evs))
        assert g.event_trackers == (None if evs is None else [e["trackerId"] for e in evs])


# payloads made up for the test
EVENT_PAYLOADS = [
    ('{"trackerId":"x"}', None), (' {} ', None), ('{"trackerId":null,"speed":3}', None),
    ('{"trackerId":"x","triggerInfo":5}', None), ('{"trackerId":"x","meta":{"trackerId":7}}', None),
    ('{"trackerId":"says \\"trackerId\\":5"}', None), ('{"coordinates":[1,2.5]}', None),
    ("{'trackerId':'x'}", "malformed"), ('{"trackerId":"x"} trailing', "malformed"),
    ('{"trackerId":"x"}{"trackerId":"y"}', "malformed"), ('{"trackerId":"x"},{"trackerId":"y"}', "malformed"),
    ('{"trackerId":"x"}]}', "malformed"), ('{"trackerId":"x"}],"x":[1', "malformed"),
    ('{"trackerId":"x"} ],"closed":true,"x":[{}', "malformed"), ('{"note":[{"a":1}]}', None), ('{"sourceType":"}]"}', None), ('{"coordinates":[NaN,1]}', "malformed"),
    ('{"coordinates":["NaN",1]}', "malformed"), ('{"trackerId":5}', "malformed"),
    ('{"sourceType":{"a":1}}', "malformed"), ('{"trackerId":true}', "malformed"), ('{"eventDt":5}', "malformed"),
    ('{"speed":"5"}', "malformed"), ('{"speed":5.5}', "malformed"), ("[]", "malformed"), ("null", "malformed"),
    ("5", "malformed"), ("[{}]", "malformed"), (" \n", "empty"), (None, "null"),
]
ALERT_PAYLOADS = [
    ('{"triggerType":"POWER_LOST","sourceType":5}', None), ('{"triggerEvents":null}', None),
    ('{"triggerEvents":[{"trackerId":"x","triggerInfo":5},{}]}', None),
    ('{"triggerEvents":[{"trackerId":5}]}', "malformed"), ('{"triggerEvents":[{},{"sourceType":[1]}]}', "malformed"),
    ('{"triggerEvents":[{"speed":"5"}]}', "malformed"), ('{"triggerEvents":[{}]}', None),
    ('{"trackerId":"x","triggerEvents":[{}]}],"x":[1', "malformed"), ('{"triggerInfo":5}', "malformed"),
    ('{"triggerType":"power_lost"}', "malformed"), ('{"triggerId":1} x', "malformed"),
]


@pytest.mark.parametrize("parse,payloads", [(Wr.parse_events, EVENT_PAYLOADS), (Wr.parse_alerts, ALERT_PAYLOADS)],
                         ids=["events", "alerts"])
def test_which_payloads_decode(spark, parse, payloads):
    rows = parse(spark.createDataFrame([(p,) for p, _ in payloads], "payload string")).collect()
    assert [(r.payload, r.decode_reason) for r in rows] == payloads


def test_quarantine_of_clean_topics(spark, tmp_path):
    raw = spark.createDataFrame([(1, "t", 0, 1, None, dt.datetime(2024, 5, 1), "{}")], RAW_MESSAGE)
    for name in ("telemetry_messages", "alert_messages"):
        raw.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert J.quarantine_malformed_messages(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_malformed_counts_and_quarantine(spark, request, which):
    root = request.getfixturevalue(which)
    want = {}
    rows = {}
    for name, topic_kind in (("telemetry_messages", "event"), ("alert_messages", "alert")):
        for r in _raw(root, name):
            reason, _ = WM.decode(r["payload"], topic_kind)
            if reason:
                want[(r["topic"], reason)] = want.get((r["topic"], reason), 0) + 1
                rows[(r["topic"], r["topic_partition"], r["topic_offset"])] = reason
    got = {(r.topic, r.reason): r.n for r in J.malformed_message_counts(spark, root).collect()}
    assert got == want
    q = J.quarantine_malformed_messages(spark, root).collect()
    assert {(r.topic, r.topic_partition, r.topic_offset): r.reason for r in q} == rows


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_encode_alerts_round_trip(spark, request, which):
    root = request.getfixturevalue(which)
    enc = {r.message_id: r.value for r in J.encode_alerts_json(spark, root).collect()}
    dec = {r["message_id"]: WM.decode(r["payload"], "alert")[1]
           for r in _raw(root, "alert_messages") if WM.decode(r["payload"], "alert")[0] is None}
    assert set(enc) == set(dec)
    for mid, value in enc.items():
        obj = json.loads(value)
        assert set(obj) == {"trackerId", "triggerId", "triggerType", "triggerInfo",
                            "triggerEvents", "triggerDt", "eventDt"}
        for e in obj["triggerEvents"] or []:
            assert set(e) == set(WM.EVENT_INTS) | {"trackerId", "sourceType", "eventDt",
                                                   "coordinates"}
        assert WM.alert(obj) == dec[mid]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_alert_topic_partitions(spark, request, which):
    root = request.getfixturevalue(which)
    rows = J.alert_topic_partitions(spark, root).collect()
    assert rows
    for r in rows:
        h = WM.java_hash(r.tracker_id)
        assert r.hash == h
        rem = abs(h) % 4 * (1 if h >= 0 else -1)
        assert r.partition == abs(rem)


def test_java_hash_of_unusual_text(spark):
    # made-up ids with odd characters, for the test
    samples = ["", "a", "353173060726716", "TRK-000-000011-AB2521", " x\t", "Ünïcödé", "😀 car"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    from trackwise.functions.hashing import java_string_hash
    got = [r[0] for r in df.select(java_string_hash("s")).collect()]
    assert got == [WM.java_hash(s) for s in samples]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_stamp_ingest_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert compare(J.stamp_ingest_metadata(spark, root), J.STAMP_INGEST_METADATA_SQL, root) > 0


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_admission_counts_add_up(spark, request, which):
    root = request.getfixturevalue(which)
    got = J.admission_reject_counts(spark, root).collect()
    totals = {}
    for r in got:
        assert r.n > 0
        totals[r.topic] = totals.get(r.topic, 0) + r.n
    assert totals.get("tracker-events", 0) == len(_raw(root, "telemetry_messages"))
    assert totals.get("tracker-alerts", 0) == len(_raw(root, "alert_messages"))


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_admit_event_rows_matches_model(spark, request, which):
    root = request.getfixturevalue(which)
    want = {}
    for r in _raw(root, "telemetry_messages"):
        reason, v = WM.decode(r["payload"], "event")
        if reason:
            continue
        c = v["coordinates"] or []
        lat = c[0] if len(c) > 0 else None
        lon = c[1] if len(c) > 1 else None
        d = v["eventDt"]
        if v["trackerId"] is None:
            why = "no_tracker"
        elif len(v["trackerId"]) > 50 or (v["sourceType"] is not None and len(v["sourceType"]) > 50):
            why = "too_long"
        elif lat is None or lon is None:
            why = "no_coordinates"
        elif d is None:
            why = "no_event_time"
        elif not ("1970-01-01" <= d.date().isoformat() <= "2024-07-01"):
            why = "no_partition"
        else:
            why = None
        want[r["message_id"]] = why
    got = {r.message_id: (r.reason, r.admitted) for r in J.admit_event_rows(spark, root).collect()}
    assert got == {k: (v, v is None) for k, v in want.items()}


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_alert_log_rows_text(spark, request, which):
    root = request.getfixturevalue(which)
    rows = J.alert_log_rows(spark, root).collect()
    plain = {r.message_id: r for r in rows if not r.include_events}
    full = {r.message_id: r for r in rows if r.include_events}
    assert set(plain) == set(full)
    for mid, p in plain.items():
        f = full[mid]
        info = "null" if p.trigger_info is None else p.trigger_info
        assert f.trigger_info.startswith("info: " + info + " events: [")
        assert f.trigger_info.endswith("]")


def test_admit_alert_rows_reasons(spark, odd):
    rows = J.admit_alert_rows(spark, odd).collect()
    reasons = {r.reason for r in rows}
    assert reasons <= {None, "no_type", "no_tracker", "no_trigger_time", "no_events", "too_long"}
    assert all(r.admitted == (r.reason is None) for r in rows)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_replay_round_trip(spark, request, which):
    root = request.getfixturevalue(which)
    sent = {r.event_id: r for r in J.replay_events_to_topic(spark, root).collect()}
    ev = {r["event_id"]: r for r in _raw(root, "tracker_events")}
    assert set(sent) == set(ev)
    for eid, s in sent.items():
        assert s.key is None
        e = ev[eid]
        obj = json.loads(s.value)
        assert set(obj) == set(WM.EVENT_INTS) | {"trackerId", "sourceType", "eventDt", "coordinates"}
        d = WM.event(obj)
        assert d["trackerId"] == e["tracker_id"] and d["sourceType"] == e["source_type"]
        assert d["eventDt"] == e["event_dt"]
        assert (d["speed"], d["fuelLevel"], d["powerLevel"], d["gsmSignal"], d["sattelites"]) == (
            e["speed"], e["fuel"], e["power"], e["gsm_signal"], e["gps_satellites"])
        if e["latitude"] is None or e["longitude"] is None:
            assert d["coordinates"] is None
        else:
            assert d["coordinates"] == [e["latitude"], e["longitude"]]


def test_render_event_text(spark):
    # a made-up event, for the test
    df = spark.createDataFrame([("353173060726716",)], "t string")
    from pyspark.sql import functions as F
    e = F.struct(F.col("t").alias("trackerId"), F.lit("GPSTracker").alias("sourceType"),
                 F.lit("2018-11-27 17:33:00").cast("timestamp_ntz").alias("eventDt"),
                 F.array(F.lit(49.5), F.lit(31.25)).alias("coordinates"),
                 F.lit(0).alias("speed"), F.lit(None).cast("int").alias("fuelLevel"),
                 F.lit(3).alias("powerLevel"), F.lit(1).cast("short").alias("gsmSignal"),
                 F.lit(16).cast("short").alias("sattelites"))
    txt = df.select(Wr.render_event_text(e)).collect()[0][0]
    assert txt == ("TrackerEvent(trackerId=353173060726716, sourceType=GPSTracker, "
                   "eventDt=2018-11-27T17:33, coordinates=[49.5, 31.25], speed=0, fuelLevel=null, "
                   "powerLevel=3, gsmSignal=1, sattelites=16)")
