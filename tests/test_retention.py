"""Rolling a stored events table forward."""

import datetime as dt
import os

from tests.oracle import duck, rows
from trackwise.plans import retention
from trackwise.plans.common import fresh_output
from trackwise.schemas import TRACKER_EVENTS
from trackwise.sources.messages import telemetry_from_messages
from trackwise.sources.tables import read_table


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names
            if f.endswith(".parquet")}


def test_roll_equals_sql(spark, sf01):
    con = duck(sf01)
    kept = telemetry_from_messages(read_table(spark, sf01, "telemetry_messages")).select("event_dt").toPandas()
    con.register("kept_messages", kept)
    result = con.execute(retention.ROLL_EVENT_STORE_SQL)
    names = [d[0] for d in result.description]
    expected = [dict(zip(names, r)) for r in result.fetchall()]
    assert rows(retention.roll_event_store(spark, sf01).collect(), names) == rows(expected, names)


def test_days_leave_in_place_and_reruns_add_nothing(spark):
    folder = fresh_output(spark, "retention_test")
    name = f"retention_{os.path.basename(folder)}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{folder}'")

    def on(*days, first=0):
        made = [(first + k, dt.datetime.fromisoformat(f"{d} 12:00:00")) for k, d in enumerate(days)]
        return spark.createDataFrame([(i, f"t{i % 2}", "x", at, 1, 1, 1, 1.0, 1.0, 1, 1, at, at) for i, at in made], TRACKER_EVENTS)

    table = f"{name}.events"
    retention.create_event_table(spark, table, on("2019-04-07", "2024-04-20", "2024-05-10", "2024-05-10"))
    before = files(folder.replace("file:", ""))
    new = on("2019-04-08", "2024-04-20", "2024-05-10", "2024-06-02", "2024-07-02", first=10)
    args = spark, table, new, "june", dt.date(2024, 6, 1), 30, 30, dt.date(2024, 4, 1)
    expected = {("events_default", 1, 0, 1, 0, 2), ("events_20240420", 1, 1, 0, 1, 0), ("events_20240510", 2, 0, 1, 0, 3),
                ("events_20240602", 0, 0, 1, 0, 1), ("events_20240702", 0, 0, 0, 1, 0)}
    assert set(map(tuple, retention.roll_events(*args).collect())) == expected
    stored = sorted(r.event_id for r in spark.table(table).collect())
    assert stored == [0, 2, 3, 10, 12, 13]
    after = files(folder.replace("file:", ""))
    left = {f: t for f, t in before.items() if "2024-04-20" not in f}
    assert left.items() <= after.items() and not any("2024-04-20" in f for f in after)
    days = {r.partition.split("/")[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    assert {"event_date=2024-06-01", "event_date=2024-07-01"} <= days

    again = {r.bucket: (r.added, r.remaining) for r in retention.roll_events(*args).collect()}
    assert sorted(r.event_id for r in spark.table(table).collect()) == stored
    assert again["events_20240510"] == (1, 3)
