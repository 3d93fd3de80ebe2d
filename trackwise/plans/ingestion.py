"""Ingestion jobs over landed topic messages, in batch form: decoding,
rejects and their reasons, flattening, stamping, admission, encoding and
replay. The streaming jobs in :mod:`trackwise.streaming.jobs` apply the same
functions per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from trackwise.functions.hashing import java_string_hash, topic_partition
from trackwise.functions.timefmt import utc_date
from trackwise.operators.admission import admit_alerts, admit_events
from trackwise.plans.common import events, fresh_output
from trackwise.sources import messages as M
from trackwise.sources import wire as Wr
from trackwise.sources.tables import read_table
from trackwise.sources.topics import publish

STAMP_ZONE = "Europe/Kyiv"
ALERT_TOPIC_PARTITIONS = 4
TELEMETRY_TOPIC = "tracker-events"


def _telemetry_raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "telemetry_messages")


def _alert_raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alert_messages")


def decode_telemetry_messages(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry payloads that decode, as typed wire events."""
    d = Wr.decode_events(_telemetry_raw(spark, root))
    return d.select("message_id", *Wr.EVENT_COLUMNS.values())


def decoded_alerts(spark: SparkSession, root: str) -> DataFrame:
    return Wr.decode_alerts(_alert_raw(spark, root))


def decode_alert_messages(spark: SparkSession, root: str) -> DataFrame:
    """Alert payloads that decode, with nested events and a checked type."""
    d = decoded_alerts(spark, root)
    return d.select("message_id", "tracker_id", "trigger_id", "trigger_type", "trigger_info",
                    "trigger_dt", "event_dt",
                    F.size("trigger_events").alias("n_events"),
                    F.transform("trigger_events", lambda e: e["trackerId"]).alias("event_trackers")
                    ).withColumn("n_events", F.when(F.col("event_trackers").isNull(), F.lit(None))
                                 .otherwise(F.col("n_events")).cast("int"))


def failed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages of both topics that fail decoding, with their reason."""
    t = Wr.parse_events(_telemetry_raw(spark, root))
    a = Wr.parse_alerts(_alert_raw(spark, root))
    cols = ["topic", "topic_partition", "topic_offset", F.col("decode_reason").alias("reason"),
            "payload", "arrival_ts"]
    return (t.filter(F.col("decode_reason").isNotNull()).select(*cols)
            .unionByName(a.filter(F.col("decode_reason").isNotNull()).select(*cols)))


def malformed_message_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages that cannot be decoded, counted by topic and reason."""
    return failed_messages(spark, root).groupBy("topic", "reason").agg(
        F.count(F.lit(1)).alias("n"))


def quarantine_malformed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Writes every message that cannot be decoded, with its reason, to a
    quarantine folder (partitioned by topic and reason) and returns it."""
    out = fresh_output(spark, "quarantine")
    failed = failed_messages(spark, root)
    failed.write.mode("append").partitionBy("topic", "reason").parquet(out)
    return spark.read.schema(failed.schema).parquet(out).select("topic", "topic_partition", "topic_offset", "reason",
                                          "payload")


def encode_alerts_json(spark: SparkSession, root: str) -> DataFrame:
    """Decoded alerts rendered back to wire JSON with null fields written."""
    return Wr.encode_decoded_alerts(decoded_alerts(spark, root)).select("message_id", "value")


def alert_topic_partitions(spark: SparkSession, root: str,
                           partitions: int = ALERT_TOPIC_PARTITIONS) -> DataFrame:
    """The alert-topic partition of each tracker that has alerts."""
    ids = decoded_alerts(spark, root).select("tracker_id").filter(
        F.col("tracker_id").isNotNull()).distinct()
    return ids.select("tracker_id", java_string_hash("tracker_id").alias("hash"),
                      topic_partition("tracker_id", partitions).alias("partition"))


def flatten_wire_events(spark: SparkSession, root: str) -> DataFrame:
    """Decoded wire events as Telemetry columns."""
    return Wr.flatten_events(Wr.decode_events(_telemetry_raw(spark, root))).select(
        "message_id", "tracker_id", "source_type", "event_dt", "latitude", "longitude", "speed",
        "fuel", "power", "gsm_signal", "gps_satellites")


def stamp_ingest_metadata(spark: SparkSession, root: str, zone: str = STAMP_ZONE) -> DataFrame:
    """Each telemetry message with local arrival time, arrival rank and a
    stable surrogate event id."""
    return M.stamp_ingest(_telemetry_raw(spark, root), zone).select(
        "message_id", "arrival_dt", "event_id", "seq")


STAMP_INGEST_METADATA_SQL = """
SELECT message_id, timezone('Europe/Kyiv', arrival_ts) AS arrival_dt,
       CAST(topic_partition AS BIGINT) * 281474976710656 + topic_offset AS event_id,
       row_number() OVER (ORDER BY arrival_ts, topic_partition, topic_offset) AS seq
FROM telemetry_messages
"""


def alert_log_rows(spark: SparkSession, root: str) -> DataFrame:
    """Decoded alerts as alert-log rows, without and with their events."""
    d = decoded_alerts(spark, root)
    plain = Wr.alert_log_rows(d, include_events=False).withColumn("include_events", F.lit(False))
    full = Wr.alert_log_rows(d, include_events=True).withColumn("include_events", F.lit(True))
    cols = ["message_id", "include_events", "tracker_id", "trigger_type", "trigger_dt", "event_dt",
            "trigger_info"]
    return plain.select(*cols).unionByName(full.select(*cols))


def admit_event_rows(spark: SparkSession, root: str) -> DataFrame:
    """Flattened telemetry rows split into storable rows and rejects."""
    flat = Wr.flatten_events(Wr.decode_events(_telemetry_raw(spark, root)))
    return admit_events(flat).select("message_id", "admitted", "reason")


def admit_alert_rows(spark: SparkSession, root: str) -> DataFrame:
    """Decoded alerts split into storable log rows and rejects."""
    return admit_alerts(decoded_alerts(spark, root)).select("message_id", "admitted", "reason")


def alert_events_exploded(spark: SparkSession, root: str) -> DataFrame:
    """One row per event carried inside a decoded alert."""
    d = decoded_alerts(spark, root)
    x = d.select("message_id", "trigger_type", F.col("tracker_id").alias("alert_tracker_id"),
                 F.posexplode("trigger_events").alias("pos", "e"))
    return x.select("message_id", (F.col("pos") + 1).cast("int").alias("position"),
                    "trigger_type", "alert_tracker_id",
                    F.col("e.trackerId").alias("tracker_id"), F.col("e.eventDt").alias("event_dt"),
                    F.get(F.col("e.coordinates"), 0).alias("latitude"),
                    F.get(F.col("e.coordinates"), 1).alias("longitude"),
                    F.col("e.speed").alias("speed"), F.col("e.fuelLevel").alias("fuel"),
                    F.col("e.powerLevel").alias("power"))


def message_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every message of both topics with one outcome: its decoding reason,
    else its admission reason, else ``admitted``."""
    t = M.telemetry_messages_decoded(_telemetry_raw(spark, root))
    t = t.select("topic", "arrival_ts",
                 F.coalesce("decode_reason", "reason", F.lit("admitted")).alias("reason"))
    p = Wr.parse_alerts(_alert_raw(spark, root))
    a = p.select("topic", "arrival_ts", "decode_reason",
                 F.col("wire.trackerId").alias("tracker_id"),
                 F.col("wire.triggerType").alias("trigger_type"),
                 F.col("wire.triggerInfo").alias("trigger_info"),
                 F.col("wire.triggerEvents").alias("trigger_events"),
                 F.col("wire.triggerDt").alias("trigger_dt"))
    a = admit_alerts(a).select(
        "topic", "arrival_ts",
        F.coalesce("decode_reason", F.when(F.col("decode_reason").isNull(), F.col("reason")),
                   F.lit("admitted")).alias("reason"))
    return t.unionByName(a)


def admission_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per topic, arrival day (UTC) and reason: how many messages ingestion
    refused, and how many it admitted."""
    o = message_outcomes(spark, root)
    return (o.groupBy("topic", utc_date("arrival_ts").alias("arrival_date"), "reason")
            .agg(F.count(F.lit(1)).alias("n")))


def replay_events_to_topic(spark: SparkSession, root: str, servers: str | None = None) -> DataFrame:
    """Re-publishes stored events to the telemetry topic as unkeyed wire
    JSON, and returns what was sent."""
    msgs = Wr.encode_events(events(spark, root)).select(
        "event_id", F.lit(None).cast("string").alias("key"), "value")
    out = fresh_output(spark, "replay")
    msgs.write.parquet(f"{out}/sent")
    sent = spark.read.parquet(f"{out}/sent")
    publish(sent, TELEMETRY_TOPIC, servers=servers, folder=None if servers else f"{out}/topics")
    return sent
