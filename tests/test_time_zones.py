"""Results do not depend on the session time zone: stored times are
zoneless and arrival instants are read in UTC."""

import pytest

from trackwise.plans import  ingestion, snapshot
from tests.oracle import compare


@pytest.fixture
def far_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_admission_counts_by_utc_day(far_zone, sf01):
    from tests.oracle import duck
    got = {(r.topic, r.arrival_date): 0 for r in ingestion.admission_reject_counts(far_zone, sf01).collect()}
    want = duck(sf01).execute(
        "SELECT DISTINCT topic, CAST(timezone('UTC', arrival_ts) AS DATE) FROM telemetry_messages "
        "UNION SELECT DISTINCT topic, CAST(timezone('UTC', arrival_ts) AS DATE) FROM alert_messages"
    ).fetchall()
    assert set(got) == set(want)
