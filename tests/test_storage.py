import os

import pytest
from trackwise.sources.tables import read_table
from tests.oracle import compare


def test_retention_boundary(spark):
    from datetime import date, datetime
    from trackwise.operators.lifecycle import expire_flags
    df = spark.createDataFrame([(1, datetime(2024, 1, 10, 12)), (2, datetime(2024, 1, 11, 0)),
                                (3, datetime(2019, 4, 7))], "event_id long, event_dt timestamp_ntz")
    got = {r.event_id: r.expired for r in
           expire_flags(df, date(2024, 2, 10), 30, date(2020, 1, 1)).collect()}
    assert got == {1: True, 2: False, 3: False}


def test_bucket_events_assigns_half_open_ranges(spark):
    from datetime import date, datetime
    from trackwise.operators.lifecycle import bucket_events
    df = spark.createDataFrame([(1, datetime(2024, 4, 29, 0, 0)), (2, datetime(2024, 4, 30, 23, 59)),
                                (3, datetime(2024, 5, 1, 0, 0)), (4, datetime(2024, 4, 28, 23, 59)),
                                (5, datetime(2024, 5, 3, 12, 0))],
                               "event_id long, event_dt timestamp_ntz")
    got = {r.event_id: r.bucket for r in
           bucket_events(df, date(2024, 4, 29), date(2024, 5, 1), 2).collect()}
    assert got == {1: "events_20240429", 2: "events_20240429", 3: "events_20240501",
                   4: None, 5: None}
