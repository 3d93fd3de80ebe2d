import pytest

from trackwise.plans import snapshot as J
from tests.oracle import compare

CASES = [
    ("latest_tracker_state", J.latest_tracker_state, J.LATEST_TRACKER_STATE_SQL),
    ("merge_tracker_snapshot", J.merge_tracker_snapshot, J.MERGE_TRACKER_SNAPSHOT_SQL),
    ("profile_update_flags", J.profile_update_flags, J.PROFILE_UPDATE_FLAGS_SQL),
    ("online_status", J.online_status, J.ONLINE_STATUS_SQL),
    ("refresh_tracker_snapshot", J.refresh_tracker_snapshot, J.REFRESH_TRACKER_SNAPSHOT_SQL),
    ("offline_trackers", J.offline_trackers, J.OFFLINE_TRACKERS_SQL),
    ("fleet_online_summary", J.fleet_online_summary, J.FLEET_ONLINE_SUMMARY_SQL),
    ("fleet_status_board", J.fleet_status_board, J.FLEET_STATUS_BOARD_SQL),
    ("quiet_trackers_as_of", J.quiet_trackers_as_of, J.QUIET_TRACKERS_AS_OF_SQL),
    ("incremental_snapshot_by_day", J.incremental_snapshot_by_day, J.INCREMENTAL_SNAPSHOT_BY_DAY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert compare(job(spark, root), sql, root) >= 0


def test_incremental_versions_restart_and_law(spark, sf01):
    """Stopping after some days and rerunning gives the same versions, and
    each tracker's last version equals the merge over the whole table."""
    from pyspark.sql import functions as F
    from trackwise.operators import state as S
    from trackwise.plans.common import fresh_output, telemetry
    from trackwise.sources.tables import read_table
    prev = read_table(spark, sf01, "tracker_state")
    t = telemetry(spark, sf01)
    out = fresh_output(spark, "test_incremental")
    J.roll_snapshot_by_day(spark, prev, t.filter(F.col("arrival_dt") < "2024-05-10 12:00:00"), out)
    first = J.day_folders(spark, out)
    got = J.roll_snapshot_by_day(spark, prev, t, out)
    once = J.roll_snapshot_by_day(spark, prev, t, fresh_output(spark, "test_incremental_once"))
    later = J.day_folders(spark, out)
    assert {d for d in first if later[d] != first[d]} == {"2024-05-10"} and max(later) > "2024-05-20"
    cols = ["version_date", "tracker_id", "last_event_dt", "last_event_id", "ins_dt", "upd_dt"]
    def key(r):
        return tuple(str(r[c]) for c in cols)
    assert sorted(map(key, got.collect())) == sorted(map(key, once.collect()))
    final = J.snapshot_as_of(spark, prev, out, "2099-01-01")
    merged = S.merge_snapshot(prev, S.latest_state(t))
    snap_cols = list(J.SNAPSHOT_OUTPUT)
    def k2(r):
        return tuple(str(r[c]) for c in snap_cols)
    assert sorted(map(k2, final.collect())) == sorted(map(k2, merged.select(*snap_cols).collect()))


def test_versions_are_named_after_their_inputs(spark):
    from trackwise.plans.common import fresh_output
    out = fresh_output(spark, "test_versions")
    table, versions = f"{out}/table", f"{out}/versions"
    spark.range(3).write.parquet(table)

    def version():
        return J.write_version(spark.read.parquet(table), versions, [table])
    first = version().inputFiles()
    assert version().inputFiles() == first
    spark.range(2).write.mode("append").parquet(table)
    assert version().count() == 5 and not set(version().inputFiles()) & set(first)
    assert spark.read.parquet(*first).count() == 3


def test_going_offline_changes_the_row(spark):
    """Made-up trackers: one goes offline after its event, one before it, one without any."""
    from datetime import datetime
    from trackwise.operators import state as S
    from trackwise.schemas import TRACKER_EVENTS, TRACKER_STATE, TRIGGER_LOG
    from trackwise.sources.tables import telemetry_from_events
    at = lambda hour: datetime(2024, 5, 2, hour)
    old = datetime(2024, 4, 30)
    previous = spark.createDataFrame([(k, 1, 1, 1, 1.0, 1.0, 1, 1, True, old, 0, old, None) for k in ("after", "before", "silent", "calm")], TRACKER_STATE)
    t = telemetry_from_events(spark.createDataFrame(
        [(n, k, "x", at(10), 1, 1, 1, 1.0, 1.0, 1, 1, at(10), at(10)) for n, k in enumerate(("after", "before"), 1)], TRACKER_EVENTS))
    log = spark.createDataFrame([(1, "after", "SIGNAL_LOST", at(11), None, ""), (2, "before", "SIGNAL_LOST", at(9), None, ""),
                                 (3, "silent", "SIGNAL_LOST", at(12), None, "")], TRIGGER_LOG)
    got = {r.tracker_id: (r.online, r.upd_dt) for r in S.refresh_snapshot(previous, t, log, datetime(2024, 5, 1)).collect()}
    assert got == {"after": (False, at(11)), "before": (True, at(10)), "silent": (False, at(12)), "calm": (True, None)}
