"""Clean events, fuel by day, outages and map tiles."""

import collections

import pytest

from tests.oracle import compare
from trackwise.operators import history as H
from trackwise.operators.sequence import SkewSplit
from trackwise.plans import history, snapshot
from trackwise.plans.common import telemetry
from trackwise.sources.tables import read_table

CASES = [(history.clean_event_history, history.CLEAN_EVENT_HISTORY_SQL), (history.daily_fuel_ledger, history.DAILY_FUEL_LEDGER_SQL),
         (history.fleet_map_tiles, history.FLEET_MAP_TILES_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert compare(job(spark, root), sql, root) > 0


def followed(spark, root):
    """Outages found by following every tracker's online flag."""
    state = {r.tracker_id: r for r in read_table(spark, root, "tracker_state").collect()}
    marks = collections.defaultdict(list)
    newest = {k: r.last_event_dt for k, r in state.items()}
    for e in telemetry(spark, root).orderBy("seq").collect():
        if newest.get(e.tracker_id) is None or e.event_dt > newest[e.tracker_id]:
            newest[e.tracker_id] = e.event_dt
            marks[e.tracker_id].append((e.arrival_dt, 0, e.seq, e))
    for a in read_table(spark, root, "trigger_log").collect():
        if a.trigger_type == "SIGNAL_LOST" and a.trigger_dt > snapshot.PREVIOUS_AS_OF:
            marks[a.tracker_id].append((a.trigger_dt, 1, a.trigger_id, None))
    out = []
    for tracker in marks.keys() | state.keys():
        was, seen = state.get(tracker), None
        period = [None, None, 0, was.latitude, was.longitude] if was and was.online is False else None
        for at, _, _, e in sorted(marks[tracker], key=lambda m: m[:3]):
            if e is None and (was or seen):
                place = seen or was
                period = period or [at, None, 0, place.latitude, place.longitude]
                period[2] += 1
            elif e is not None:
                if period:
                    out.append((tracker, period[0], at, *period[2:]))
                    period = None
                seen = e if seen is None or e.event_dt > seen.event_dt else seen
        if period:
            out.append((tracker, *period))
    return sorted(map(str, out))


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_outages_follow_the_online_flag(spark, request, which):
    root = request.getfixturevalue(which)
    got = history.tracker_outages(spark, root).collect()
    assert len(got) > 0 and sorted(str(tuple(r)) for r in got) == followed(spark, root)


def test_busy_trackers_are_split(spark, sf01):
    t, split = telemetry(spark, sf01), SkewSplit(300, 77)
    assert sorted(H.fuel_ledger(t, split=split).collect()) == sorted(H.fuel_ledger(t, split=None).collect())
    args = t, read_table(spark, sf01, "trigger_log"), read_table(spark, sf01, "tracker_state"), snapshot.PREVIOUS_AS_OF
    assert sorted(map(str, H.outages(*args, split=split).collect())) == sorted(map(str, H.outages(*args, split=None).collect()))
