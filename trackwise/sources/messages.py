"""Raw topic messages: reading, stamping and telemetry from messages.

A landed message has ``message_id, topic, topic_partition, topic_offset,
message_key, arrival_ts, payload``. Arrival order is ``arrival_ts``, then
partition and offset. Batch jobs read landed messages from Parquet; streaming
jobs read the same columns from Kafka or from a landing folder
(:mod:`trackwise.streaming.sources`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from trackwise.functions.timefmt import utc_wall_time, wall_time
from trackwise.operators.admission import admit_events
from trackwise.params import AdmissionParams
from trackwise.sources.wire import parse_events

#: Arrival order of messages.
ARRIVAL_ORDER = ("arrival_ts", "topic_partition", "topic_offset")


def arrival_position() -> Column:
    """A bigint that never decreases along :data:`ARRIVAL_ORDER`."""
    return F.unix_micros(F.col("arrival_ts"))


def surrogate_event_id() -> Column:
    """``partition * 2^48 + offset``: stable when a topic is replayed."""
    return F.col("topic_partition").cast("bigint") * F.lit(1 << 48) + F.col("topic_offset")


def arrival_rank(df: DataFrame, bucket_seconds: int = 60, out: str = "seq") -> DataFrame:
    """Adds the 1-based rank of each message in arrival order over the whole
    input, without a single-partition sort.

    Messages are counted per arrival bucket (a map-side combined aggregate),
    the bucket counts are turned into offsets by a running sum over the
    buckets alone (one small row per bucket), and each message adds its rank
    within its bucket.
    """
    bucket = F.floor(F.unix_micros(F.col("arrival_ts")) / F.lit(bucket_seconds * 1_000_000))
    d = df.withColumn("_bucket", bucket)
    counts = (d.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_offset", F.sum("_n").over(
                  Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
              .select("_bucket", F.coalesce("_offset", F.lit(0)).alias("_offset")))
    w = Window.partitionBy("_bucket").orderBy(*ARRIVAL_ORDER)
    return (d.join(counts, "_bucket")
            .withColumn(out, F.col("_offset") + F.row_number().over(w))
            .drop("_bucket", "_offset"))


def stamp_ingest(raw: DataFrame, zone: str = "UTC", bucket_seconds: int = 60) -> DataFrame:
    """Adds ``arrival_dt`` (arrival as wall time in ``zone``), ``event_id``
    (stable surrogate) and ``seq`` (arrival rank)."""
    d = raw.withColumn("arrival_dt", wall_time("arrival_ts", zone)).withColumn(
        "event_id", surrogate_event_id())
    return arrival_rank(d, bucket_seconds)


def telemetry_messages_decoded(raw: DataFrame, p: AdmissionParams = AdmissionParams()) -> DataFrame:
    """Every telemetry message with its decoding and admission outcome:
    ``decode_reason`` (null when it decodes), flattened Telemetry columns and,
    for decoded rows, ``reason``/``admitted``."""
    parsed = parse_events(raw)
    flat = parsed.select(
        *raw.columns, "decode_reason",
        F.col("wire.trackerId").alias("tracker_id"), F.col("wire.sourceType").alias("source_type"),
        F.col("wire.eventDt").alias("event_dt"),
        F.get(F.col("wire.coordinates"), 0).alias("latitude"),
        F.get(F.col("wire.coordinates"), 1).alias("longitude"),
        F.col("wire.speed").alias("speed"), F.col("wire.fuelLevel").alias("fuel"),
        F.col("wire.powerLevel").alias("power"), F.col("wire.gsmSignal").alias("gsm_signal"),
        F.col("wire.sattelites").alias("gps_satellites"))
    admitted = admit_events(flat, p)
    return (admitted
            .withColumn("reason", F.when(F.col("decode_reason").isNull(), F.col("reason")))
            .withColumn("admitted", F.col("decode_reason").isNull() & F.col("admitted")))


def telemetry_from_messages(raw: DataFrame, p: AdmissionParams = AdmissionParams()) -> DataFrame:
    """The kept telemetry messages as Telemetry: ``seq = message_id``,
    ``arrival_dt`` the UTC wall time of ``arrival_ts``, ``event_date`` the
    day of ``event_dt``; the arrival-order columns are kept."""
    return kept_telemetry_rows(telemetry_messages_decoded(raw, p))


def kept_telemetry_rows(decoded: DataFrame) -> DataFrame:
    """The admitted rows of :func:`telemetry_messages_decoded` as Telemetry."""
    return decoded.filter(F.col("admitted")).select(
        "message_id", F.col("message_id").alias("seq"), "tracker_id", "source_type", "event_dt",
        utc_wall_time("arrival_ts").alias("arrival_dt"), "latitude", "longitude", "speed", "fuel",
        "power", "gsm_signal", "gps_satellites", *ARRIVAL_ORDER,
        F.to_date("event_dt").alias("event_date"))

