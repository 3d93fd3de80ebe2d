"""Fleet activity by the hour, over many micro-batches and across a restart."""

import collections

import pytest

from tests.oracle import duck, rows
from tests.test_live import stage
from tests.test_streaming import _split_topic
from trackwise.plans.common import fresh_output
from trackwise.sources.messages import telemetry_from_messages
from trackwise.sources.tables import read_table
from trackwise.streaming import fleet_hours as H
from trackwise.streaming.sources import message_stream

FLEET_HOURS_SQL = """
WITH a AS (SELECT * FROM fleet_assignments
           QUALIFY row_number() OVER (PARTITION BY tracker_id, assigned_dt ORDER BY assignment_id DESC) = 1),
e AS (SELECT fleet_id, k.tracker_id, date_trunc('hour', event_dt) AS hour, arrival_dt < date_trunc('hour', event_dt) + INTERVAL 70 MINUTE AS on_time
      FROM kept k ASOF LEFT JOIN a ON k.tracker_id = a.tracker_id AND k.event_dt >= a.assigned_dt)
SELECT fleet_id, hour, count(*) FILTER (WHERE on_time) AS first_events, count(DISTINCT tracker_id) FILTER (WHERE on_time) AS first_trackers,
       count(*) AS events, count(DISTINCT tracker_id) AS trackers,
       hour + INTERVAL 70 MINUTE <= (SELECT max(arrival_dt) FROM kept) AS closed
FROM e GROUP BY 1, 2
"""


def expected(spark, root):
    con = duck(root)
    con.register("kept", telemetry_from_messages(read_table(spark, root, "telemetry_messages"))
                 .select("tracker_id", "event_dt", "arrival_dt").toPandas())
    found = con.execute(FLEET_HOURS_SQL)
    names = [d[0] for d in found.description]
    return names, rows([dict(zip(names, r)) for r in found.fetchall()], names)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_stored_topic(spark, request, which):
    root = request.getfixturevalue(which)
    names, wanted = expected(spark, root)
    assert rows(H.publish_fleet_hours(spark, root).collect(), names) == wanted


def test_reports_over_batches_and_restart(spark, sf01, tmp_path):
    _, files = _split_topic(sf01, "telemetry_messages", 6)
    out, assignments = fresh_output(spark, "fleet_hours_test"), read_table(spark, sf01, "fleet_assignments")
    for upto in (3, 6):
        hours = H.FleetHours(out, assignments)
        query = H.start_fleet_hours(message_stream(spark, stage(tmp_path / "topic", files[:upto]), 1), hours, "0 seconds")
        query.processAllAvailable()
        query.stop()
    names, wanted = expected(spark, sf01)
    result = hours.result(spark).collect()
    assert rows(result, names) == wanted

    reports = collections.defaultdict(list)
    for r in spark.read.parquet(f"{out}/reports").orderBy("batch_id", "correction").collect():
        reports[r.fleet_id, r.hour].append((r.correction, r.events, r.trackers))
    for r in result:
        sent = reports.pop((r.fleet_id, r.hour), [])
        assert bool(sent) == r.closed
        if r.closed:
            assert [s for s in sent if not s[0]] == [(False, r.first_events, r.first_trackers)] * (r.first_events > 0)
            assert sent[-1][1:] == (r.events, r.trackers)
    assert not reports
