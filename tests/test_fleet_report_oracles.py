import json

import pytest
from tests.oracle import compare


def test_trip_segments_with_split(spark, sf01):
    from trackwise.operators.sequence import SkewSplit
    from trackwise.operators.trips import trip_segments
    from trackwise.plans.common import telemetry
    t = telemetry(spark, sf01)
    cols = ["tracker_id", "trip_no", "first_event_id", "last_event_id", "events"]
    a = sorted(tuple(r[c] for c in cols) for r in trip_segments(t, split=SkewSplit(300, 77)).collect())
    b = sorted(tuple(r[c] for c in cols) for r in trip_segments(t, split=None).collect())
    assert a == b
