"""The detector, state and query rules on small hand-built event sequences,
including the boundary cases of every threshold. Some sequences are
well-known cases of the rules, the others are made up for the tests."""

import datetime as dt

import pytest

from trackwise.operators import detectors as D
from trackwise.operators import state as S
from trackwise.params import SignalLostParams

T0 = dt.datetime(2024, 5, 2, 10, 0, 0)
SCHEMA = ("tracker_id string, seq long, source_type string, event_dt timestamp_ntz, "
          "arrival_dt timestamp_ntz, latitude double, longitude double, speed int, fuel int, "
          "power int, gsm_signal smallint, gps_satellites smallint")


def frame(spark, rows):
    """rows: dicts with tracker, seq and any of the measures."""
    out = []
    for r in rows:
        ev = r.get("event_dt", T0)
        out.append((r.get("tracker", "t1"), r["seq"], "GPSTracker", ev, r.get("arrival_dt", ev),
                    r.get("lat", 50.0), r.get("lon", 31.0), r.get("speed", 11), r.get("fuel", 100),
                    r.get("power", 12), 3, 10))
    return spark.createDataFrame(out, SCHEMA)


def seqs(df):
    return sorted(r.seq for r in df.collect())


# --- data gap: 180 s, 500 m, 10 km/h --------------------------------------

@pytest.mark.parametrize("secs,speed2,lon2,fires", [
    (181, 11, 31.52, True), (179, 11, 31.52, False), (181, 11, 31.511, False),
    (181, 9, 31.52, False), (180, 10, 31.52, True), (-181, 11, 31.52, False)])
def test_data_gap_cases(spark, secs, speed2, lon2, fires):
    f = frame(spark, [dict(seq=1, lat=50.07, lon=31.51, speed=11 if speed2 != 10 else 10),
                      dict(seq=2, lat=50.07, lon=lon2, speed=speed2,
                           event_dt=T0 + dt.timedelta(seconds=secs))])
    a = D.data_gap(f).collect()
    assert [r.seq for r in a] == ([2] if fires else [])
    if fires and lon2 == 31.52:
        assert abs(a[0].distance_m - 713.67) < 0.01


def test_data_gap_null_coordinate_and_identical_points(spark):
    f = frame(spark, [dict(seq=1, lat=None), dict(seq=2, event_dt=T0 + dt.timedelta(minutes=5)),
                      dict(tracker="t2", seq=3, lat=45.47, lon=30.0),
                      dict(tracker="t2", seq=4, lat=45.47, lon=30.0,
                           event_dt=T0 + dt.timedelta(minutes=5))])
    assert D.data_gap(f).count() == 0
    from trackwise.operators.windows import legs
    d = {r.to_seq: r.distance_km for r in legs(f).collect()}
    assert d[2] is None and d[4] == 0.0


# --- fuel jump: 10 %, six events -------------------------------------------

@pytest.mark.parametrize("levels,positions,direction", [
    ([115, 100, 100, 100, 100, 100], [3, 4, 5, 6], "DROPPED"),
    ([80, 100, 100, 100, 100, 100], [3, 4, 5, 6], "JUMPED"),
    ([105, 100, 100, 100, 100, 100], [], None),
    ([115, 100, 100, 100, 105, 100], [3, 4], "DROPPED"),
    ([100, 90, 90], [3], "DROPPED"),
    ([100, 91, 90], [], None), ([100, 80, 120], [], None), ([0, 0, 0], [], None),
    ([100, None, 80], [], None), ([0, 1, 1], [3], "JUMPED")])
def test_fuel_jump_cases(spark, levels, positions, direction):
    f = frame(spark, [dict(seq=i + 1, fuel=v) for i, v in enumerate(levels)])
    a = D.fuel_jump(f).collect()
    assert sorted(r.seq for r in a) == positions
    assert all(r.direction == direction and r.trigger_info == f"Fuel level {direction}" for r in a)


def test_fuel_jump_step_after_full_windows(spark):
    levels = [100] * 6 + [80] * 6
    f = frame(spark, [dict(seq=i + 1, fuel=v, event_dt=T0 + dt.timedelta(minutes=i))
                      for i, v in enumerate(levels)])
    a = D.fuel_jump(f).collect()
    assert [(r.seq, r.event_dt) for r in a] == [(11, T0 + dt.timedelta(minutes=5))]


def test_fuel_threshold_divides_first(spark):
    # 29 / 100 * 100 is 28.999999999999996, short of a 29 % threshold
    from trackwise.params import FuelJumpParams
    f = frame(spark, [dict(seq=1, fuel=100), dict(seq=2, fuel=71), dict(seq=3, fuel=71)])
    assert D.fuel_jump(f, FuelJumpParams(spike_pct=29)).count() == 0
    assert D.fuel_jump(f, FuelJumpParams(spike_pct=28)).count() == 1


# --- power lost: two zeros, speed above 2 --------------------------------

@pytest.mark.parametrize("power,speed,positions", [
    ([12, 12, 12, 0, 0], [11] * 5, [5]),
    ([12, 12, 12, 0, 10], [11] * 5, []),
    ([12, 12, 12, 0, 0], [11, 11, 0, 11, 11], []),
    ([12, 0, 12, 0, 0], [11] * 5, []),
    ([0, 0], [11, 11], [2]),
    ([12, 12, 12, 0, 0, 0], [11] * 6, [5]),
    ([12, 12, 12, 0, 0], [11, 11, 2, 11, 11], [])])
def test_power_lost_cases(spark, power, speed, positions):
    f = frame(spark, [dict(seq=i + 1, power=p, speed=s) for i, (p, s) in enumerate(zip(power, speed))])
    a = D.power_lost(f).collect()
    assert sorted(r.seq for r in a) == positions
    for r in a:
        n = min(5, r.seq)
        assert r.trigger_info == f"Power greater then zero for {n - 2} and zero for 2 events"


def test_power_lost_instant(spark):
    f = frame(spark, [dict(seq=1, speed=11, power=0), dict(seq=2, speed=0, power=0),
                      dict(seq=3, speed=None, power=0)])
    a = D.power_lost_instant(f).collect()
    assert [(r.seq, r.trigger_info) for r in a] == [(1, "Speed: 11 km/h, powerLevel: 0")]


# --- lost signal ----------------------------------------------------------

TICK_PANE = dt.datetime(2024, 5, 2, 12, 0, 0)


@pytest.mark.parametrize("age,speed,power,fresh,fires", [
    (601, 6, 12, False, True), (600, 6, 12, False, False), (601, 5, 12, False, False),
    (601, 6, 11, False, False), (601, 6, 12, True, False)])
def test_signal_lost_stale_cases(spark, age, speed, power, fresh, fires):
    pane_end = TICK_PANE + dt.timedelta(seconds=60)
    arrive = TICK_PANE + dt.timedelta(seconds=10)
    rows = [dict(seq=2, event_dt=pane_end - dt.timedelta(seconds=age), arrival_dt=arrive,
                 speed=speed, power=power)]
    if fresh:
        rows.append(dict(seq=1, event_dt=arrive, arrival_dt=arrive))
    a = D.signal_lost_stale(frame(spark, rows)).collect()
    assert [r.seq for r in a] == ([2] if fires else [])
    if fires:
        assert a[0].trigger_dt == pane_end
        assert a[0].trigger_info == "Last EventDt: 2024-05-02T11:50:59, processingDt: 2024-05-02T12:01"


def test_quiet_tracker_fires_only_in_silence_mode(spark):
    f = frame(spark, [dict(seq=1, speed=6, power=12)])
    assert D.signal_lost_stale(f).count() == 0
    a = D.signal_lost_silence(f, T0 + dt.timedelta(hours=1), SignalLostParams()).collect()
    assert [(r.seq, r.trigger_dt, r.silence_s) for r in a] == [
        (1, T0 + dt.timedelta(seconds=600), 3600)]


def test_silence_boundary(spark):
    f = frame(spark, [dict(seq=1, speed=6, power=12),
                      dict(seq=2, arrival_dt=T0 + dt.timedelta(seconds=600), speed=0),
                      dict(seq=3, arrival_dt=T0 + dt.timedelta(seconds=1200), speed=6, power=12),
                      dict(seq=4, arrival_dt=T0 + dt.timedelta(seconds=1801), speed=0)])
    a = D.signal_lost_silence(f, T0 + dt.timedelta(hours=5)).collect()
    assert sorted(r.seq for r in a) == [3]


# --- snapshot -------------------------------------------------------------

def test_latest_state_and_profile_flags(spark):
    times = [T0, T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(minutes=5),
             T0 + dt.timedelta(minutes=2)]
    f = frame(spark, [dict(seq=i + 1, event_dt=t, arrival_dt=T0 + dt.timedelta(minutes=10 + i),
                           fuel=i) for i, t in enumerate(times)])
    s = S.latest_state(f).collect()[0]
    assert (s.last_event_id, s.fuel, s.ins_dt, s.upd_dt) == (
        2, 1, T0 + dt.timedelta(minutes=10), T0 + dt.timedelta(minutes=11))
    flags = sorted((r.seq, r.profile_updated) for r in S.profile_update_flags(f).collect())
    assert [x[1] for x in flags] == [True, True, False, False]


def test_online_sequence(spark):
    ev = frame(spark, [dict(seq=1, event_dt=T0, arrival_dt=T0)])
    log = spark.createDataFrame([("t1", "SIGNAL_LOST", T0 + dt.timedelta(minutes=1))],
                                "tracker_id string, trigger_type string, trigger_dt timestamp_ntz")
    older = frame(spark, [dict(seq=1, event_dt=T0, arrival_dt=T0),
                          dict(seq=2, event_dt=T0 - dt.timedelta(hours=1),
                               arrival_dt=T0 + dt.timedelta(minutes=2))])
    newer = frame(spark, [dict(seq=1, event_dt=T0, arrival_dt=T0),
                          dict(seq=2, event_dt=T0 - dt.timedelta(hours=1),
                               arrival_dt=T0 + dt.timedelta(minutes=2)),
                          dict(seq=3, event_dt=T0 + dt.timedelta(hours=1),
                               arrival_dt=T0 + dt.timedelta(minutes=3))])
    empty_log = log.limit(0)
    assert S.online_status(S.latest_state(ev), empty_log).collect()[0].online is True
    assert S.online_status(S.latest_state(ev), log).collect()[0].online is False
    assert S.online_status(S.latest_state(older), log).collect()[0].online is False
    assert S.online_status(S.latest_state(newer), log).collect()[0].online is True


def test_equal_alert_and_arrival_times_count_as_offline(spark):
    ev = frame(spark, [dict(seq=1, event_dt=T0, arrival_dt=T0)])
    log = spark.createDataFrame([("t1", "SIGNAL_LOST", T0), ("t1", "POWER_LOST", T0 + dt.timedelta(1))],
                                "tracker_id string, trigger_type string, trigger_dt timestamp_ntz")
    assert S.online_status(S.latest_state(ev), log).collect()[0].online is False


# --- track queries --------------------------------------------------------
