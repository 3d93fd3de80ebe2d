"""Admission: which decoded rows can be stored, and why not.

Each reject gets the first failing reason, so counts by reason add up to the
number of rejected rows. The checks mirror the stored tables' constraints:
keys are required, text columns have length limits, an event needs two
coordinates and an event time inside a stored day partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from trackwise.params import AdmissionParams


def event_reject_reason(p: AdmissionParams = AdmissionParams()) -> Column:
    """Reason a flattened telemetry row cannot be stored, or null."""
    day = F.to_date(F.col("event_dt"))
    return (F.when(F.col("tracker_id").isNull(), F.lit("no_tracker"))
            .when((F.char_length("tracker_id") > p.max_id_len)
                  | F.coalesce(F.char_length("source_type") > p.max_id_len, F.lit(False)),
                  F.lit("too_long"))
            .when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("no_coordinates"))
            .when(F.col("event_dt").isNull(), F.lit("no_event_time"))
            .when((day < F.lit(p.min_date).cast("date")) | (day > F.lit(p.max_date).cast("date")),
                  F.lit("no_partition")))


def admit_events(flat: DataFrame, p: AdmissionParams = AdmissionParams()) -> DataFrame:
    """Adds ``reason`` and ``admitted`` to flattened telemetry rows."""
    return (flat.withColumn("reason", event_reject_reason(p))
            .withColumn("admitted", F.col("reason").isNull()))


def alert_reject_reason(p: AdmissionParams = AdmissionParams()) -> Column:
    """Reason a decoded alert cannot be logged, or null. The length limit
    applies to the alert's own text, not to the appended events."""
    return (F.when(F.col("trigger_type").isNull(), F.lit("no_type"))
            .when(F.col("tracker_id").isNull(), F.lit("no_tracker"))
            .when(F.col("trigger_dt").isNull(), F.lit("no_trigger_time"))
            .when(F.col("trigger_events").isNull(), F.lit("no_events"))
            .when((F.char_length("tracker_id") > p.max_id_len)
                  | F.coalesce(F.char_length("trigger_info") > p.max_info_len, F.lit(False)),
                  F.lit("too_long")))


def admit_alerts(alerts: DataFrame, p: AdmissionParams = AdmissionParams()) -> DataFrame:
    """Adds ``reason`` and ``admitted`` to decoded alerts (before their
    events are appended to the text)."""
    return (alerts.withColumn("reason", alert_reject_reason(p))
            .withColumn("admitted", F.col("reason").isNull()))
