"""Random event sequences checked against a plain row-by-row model of the
rules. The trackers, readings and times are made up for the tests."""

import datetime as dt
import math
import random

import pytest

from trackwise.operators import detectors as D
from trackwise.operators.sequence import SkewSplit

T0 = dt.datetime(2024, 5, 3, 8, 0, 0)
SCHEMA = ("tracker_id string, seq long, source_type string, event_dt timestamp_ntz, "
          "arrival_dt timestamp_ntz, latitude double, longitude double, speed int, fuel int, "
          "power int, gsm_signal smallint, gps_satellites smallint")


def make_rows(seed: int, trackers: int = 40):
    rnd = random.Random(seed)
    rows, seq = [], 0
    for t in range(trackers):
        n = rnd.choice([1, 2, 3, 7, 20, 60])
        clock, arrival = T0, T0
        lat, lon = 48 + rnd.random(), 30 + rnd.random()
        fuel = rnd.choice([0, 50, 100, 300])
        for _ in range(n):
            seq += rnd.choice([1, 3])
            step = rnd.choice([5, 60, 179, 180, 181, 900, -300])
            clock += dt.timedelta(seconds=step)
            arrival += dt.timedelta(seconds=rnd.choice([1, 30, 300, 601, 700]))
            if rnd.random() < 0.3:
                fuel = max(0, fuel + rnd.choice([-40, -12, -10, -5, 5, 10, 30]))
            lat += rnd.choice([0, 0.0001, 0.01, -0.02])
            row = dict(tracker=f"T{t}", seq=seq, event_dt=clock, arrival_dt=arrival,
                       lat=None if rnd.random() < 0.03 else lat, lon=lon,
                       speed=None if rnd.random() < 0.03 else rnd.choice([0, 2, 3, 6, 9, 10, 11, 40]),
                       fuel=None if rnd.random() < 0.03 else fuel,
                       power=None if rnd.random() < 0.03 else rnd.choice([0, 0, -1, 11, 12, 13]))
            rows.append(row)
    return rows


def frame(spark, rows):
    return spark.createDataFrame(
        [(r["tracker"], r["seq"], "GPSTracker", r["event_dt"], r["arrival_dt"], r["lat"], r["lon"],
          r["speed"], r["fuel"], r["power"], 1, 9) for r in rows], SCHEMA)


def by_tracker(rows):
    out = {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        out.setdefault(r["tracker"], []).append(r)
    return out


def km(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a["lat"], a["lon"], b["lat"], b["lon"]))
    x = math.sin(la1) * math.sin(la2) + math.cos(la1) * math.cos(la2) * math.cos(lo1 - lo2)
    return math.degrees(math.acos(min(1.0, max(-1.0, x)))) * 60 * 1.1515 * 1.609344


def model_fuel(rows, n=6, pct=10):
    out = []
    for evs in by_tracker(rows).values():
        for k in range(len(evs)):
            w = evs[max(0, k - n + 1): k + 1]
            if len(w) < 3 or any(e["fuel"] is None for e in w):
                continue
            f1 = w[0]["fuel"]
            d = f1 if f1 > 0 else 1
            diffs = [f1 - e["fuel"] for e in w[1:]]
            if all(abs(x / d) * 100 >= pct for x in diffs) and (
                    all(x > 0 for x in diffs) or all(x < 0 for x in diffs)):
                out.append((w[-1]["seq"], "DROPPED" if diffs[0] > 0 else "JUMPED"))
    return sorted(out)


def model_power(rows, n=5, zeros=2, speed=2):
    out = []
    for evs in by_tracker(rows).values():
        for k in range(len(evs)):
            w = evs[max(0, k - n + 1): k + 1]
            if len(w) < zeros or any(e["speed"] is None or e["power"] is None for e in w):
                continue
            m = len(w)
            if all(e["speed"] > speed for e in w) and all(e["power"] > 0 for e in w[:m - zeros]) \
                    and all(e["power"] <= 0 for e in w[m - zeros:]):
                out.append(w[-1]["seq"])
    return sorted(out)


def model_gap(rows, gap_s=180, dist_m=500, speed=10):
    out = []
    for evs in by_tracker(rows).values():
        for a, b in zip(evs, evs[1:]):
            secs = (b["event_dt"] - a["event_dt"]).total_seconds()
            if None in (a["speed"], b["speed"], a["lat"], b["lat"]):
                continue
            if secs >= gap_s and a["speed"] >= speed and b["speed"] >= speed \
                    and km(a, b) * 1000 >= dist_m:
                out.append(b["seq"])
    return sorted(out)


def model_silence(rows, as_of, timeout=600, speed=5, power=11):
    out = []
    for evs in by_tracker(rows).values():
        for i, e in enumerate(evs):
            if e["speed"] is None or e["power"] is None or not (e["speed"] > speed and e["power"] > power):
                continue
            t2 = evs[i + 1]["arrival_dt"] if i + 1 < len(evs) else as_of
            if (t2 - e["arrival_dt"]).total_seconds() > timeout:
                out.append(e["seq"])
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("split", [None, SkewSplit(hot_rows=15, chunk_rows=4)])
def test_rules_match_row_by_row_model(spark, seed, split):
    rows = make_rows(seed)
    f = frame(spark, rows)
    fuel = sorted((r.seq, r.direction) for r in D.fuel_jump(f, split=split).collect())
    assert fuel == model_fuel(rows)
    assert sorted(r.seq for r in D.power_lost(f, split=split).collect()) == model_power(rows)
    assert sorted(r.seq for r in D.data_gap(f, split=split).collect()) == model_gap(rows)
    as_of = T0 + dt.timedelta(days=2)
    got = sorted(r.seq for r in D.signal_lost_silence(f, as_of, split=split).collect())
    assert got == model_silence(rows, as_of)
