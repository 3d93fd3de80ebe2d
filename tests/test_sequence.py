"""Split sequences equal plain window functions, whatever the split. The
random keys and values are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from trackwise.operators.sequence import SkewSplit, following, prior_max, trailing
from trackwise.operators.windows import legs
from trackwise.plans.common import telemetry

SPLITS = [SkewSplit(hot_rows=20, chunk_rows=7), SkewSplit(hot_rows=5, chunk_rows=3),
          SkewSplit(hot_rows=1, chunk_rows=1)]


@pytest.fixture(scope="module")
def frame(spark):
    rnd = random.Random(7)
    rows = []
    seq = 0
    # a hot key with most rows, a few ordinary ones, a key of one row; gaps in
    # the position; null and repeated values
    for key, n in (("hot", 400), ("b", 30), ("c", 3), ("", 1)):
        for _ in range(n):
            seq += rnd.choice([1, 1, 2, 50])
            v = rnd.choice([None, rnd.randint(0, 9), 5])
            rows.append((key, seq, v))
    rows.append((None, seq + 1, 3))
    rnd.shuffle(rows)
    return spark.createDataFrame(rows, "k string, seq long, v int")


def _collect(df, out):
    def norm(v):
        if v is None:
            return None
        if isinstance(v, list):
            return tuple(tuple(x) for x in v)
        return tuple(v)
    return sorted(((r.k, r.seq, norm(r[out])) for r in df.collect()), key=repr)


@pytest.mark.parametrize("split", SPLITS)
@pytest.mark.parametrize("n", [1, 2, 6])
def test_trailing(frame, split, n):
    item = F.struct("seq", "v")
    got = trailing(frame, "k", ["seq"], "seq", n, item, "w", split)
    want = trailing(frame, "k", ["seq"], "seq", n, item, "w", None)
    assert _collect(got, "w") == _collect(want, "w")


@pytest.mark.parametrize("split", SPLITS)
def test_prior_max(frame, split):
    got = prior_max(frame, "k", ["seq"], "seq", "v", "m", split)
    want = prior_max(frame, "k", ["seq"], "seq", "v", "m", None)
    a = sorted(((r.k, r.seq, r.m) for r in got.collect()), key=repr)
    b = sorted(((r.k, r.seq, r.m) for r in want.collect()), key=repr)
    assert a == b


@pytest.mark.parametrize("split", SPLITS)
def test_following(frame, split):
    got = following(frame, "k", ["seq"], "seq", F.struct("seq", "v"), "nx", split)
    want = following(frame, "k", ["seq"], "seq", F.struct("seq", "v"), "nx", None)
    assert _collect(got, "nx") == _collect(want, "nx")


def test_legs_on_stored_events_with_split(spark, odd):
    t = telemetry(spark, odd)
    cols = ["tracker_id", "from_seq", "to_seq", "seconds", "distance_km"]
    a = sorted(tuple(r[c] for c in cols) for r in legs(t, split=SkewSplit(40, 11)).collect())
    b = sorted(tuple(r[c] for c in cols) for r in legs(t, split=None).collect())
    assert a == b


@pytest.mark.parametrize("split", SPLITS)
def test_ranked(frame, split):
    from trackwise.operators.sequence import ranked
    got = ranked(frame, "k", ["seq"], "seq", "r", split)
    want = ranked(frame, "k", ["seq"], "seq", "r", None)
    a = sorted(((r.k, r.seq, r.r) for r in got.collect()), key=repr)
    b = sorted(((r.k, r.seq, r.r) for r in want.collect()), key=repr)
    assert a == b


@pytest.mark.parametrize("split", SPLITS)
def test_running_sum(frame, split):
    from trackwise.operators.sequence import running_sum
    got = running_sum(frame, "k", ["seq"], "seq", F.col("v"), "s", split)
    want = running_sum(frame, "k", ["seq"], "seq", F.col("v"), "s", None)
    a = sorted(((r.k, r.seq, r.s) for r in got.collect()), key=repr)
    b = sorted(((r.k, r.seq, r.s) for r in want.collect()), key=repr)
    assert a == b


@pytest.mark.parametrize("step", [60 * 86_400_000_000 // 40, 2 ** 48 // 20])
def test_default_chunk_size_holds_long_positions(spark, step):
    """Microseconds over 60 days, and ids from several topic partitions."""
    rows = [("hot", i, i * step) for i in range(40)]
    df = spark.createDataFrame(rows, "k string, i int, pos long")
    plain, split = (sorted((r.i, tuple(r.last)) for r in trailing(
        df, "k", ["pos"], "pos", 3, F.col("i"), "last", split=s).collect())
        for s in (None, SkewSplit(hot_rows=10)))
    assert plain == split
