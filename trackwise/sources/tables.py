"""Reading the stored tables and shaping them into the Telemetry frame.

**Telemetry** is the one frame the detectors and state operators read:
``tracker_id, seq, event_dt, arrival_dt`` plus the measures. ``seq`` orders
a tracker's events by arrival; ``arrival_dt`` is the broker time, or the
store time when the broker time is missing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from trackwise.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``: a ``name.parquet`` file or
    folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table with its fixed schema (no inference)."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(root, name))


def telemetry_from_events(events: DataFrame) -> DataFrame:
    """Stored ``tracker_events`` as Telemetry: ``seq`` is ``event_id``
    (arrival order) and ``arrival_dt`` is ``kafka_timestamp``, else
    ``ins_dt``."""
    return events.select(
        "tracker_id",
        F.col("event_id").alias("seq"),
        "source_type",
        "event_dt",
        F.coalesce("kafka_timestamp", "ins_dt").alias("arrival_dt"),
        "latitude", "longitude", "speed", "fuel", "power", "gsm_signal", "gps_satellites",
    )
