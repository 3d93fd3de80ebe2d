"""Fixed schemas of the wire formats and stored tables.

Nothing is inferred: every reader passes one of these, so a malformed input
fails decoding instead of changing the schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: Wire time layout of events and alerts: whole seconds, no zone.
WIRE_TIME_FORMAT = "dd.MM.yyyy-HH:mm:ss"

#: One tracker event as JSON on the telemetry topic. ``sattelites`` (sic) is
#: part of the wire format.
WIRE_EVENT = T.StructType([
    T.StructField("trackerId", T.StringType()),
    T.StructField("sourceType", T.StringType()),
    T.StructField("eventDt", T.TimestampNTZType()),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    T.StructField("speed", T.IntegerType()),
    T.StructField("fuelLevel", T.IntegerType()),
    T.StructField("powerLevel", T.IntegerType()),
    T.StructField("gsmSignal", T.ShortType()),
    T.StructField("sattelites", T.ShortType()),
])

#: One alert as JSON on the alert topic, carrying the events behind it.
WIRE_ALERT = T.StructType([
    T.StructField("trackerId", T.StringType()),
    T.StructField("triggerId", T.StringType()),
    T.StructField("triggerType", T.StringType()),
    T.StructField("triggerInfo", T.StringType()),
    T.StructField("triggerEvents", T.ArrayType(WIRE_EVENT)),
    T.StructField("triggerDt", T.TimestampNTZType()),
    T.StructField("eventDt", T.TimestampNTZType()),
])

#: A message as landed from a topic.
RAW_MESSAGE = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("message_key", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

#: Stored tracker events.
TRACKER_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("tracker_id", T.StringType()),
    T.StructField("source_type", T.StringType()),
    T.StructField("event_dt", T.TimestampNTZType()),
    T.StructField("fuel", T.IntegerType()),
    T.StructField("power", T.IntegerType()),
    T.StructField("speed", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("gsm_signal", T.ShortType()),
    T.StructField("gps_satellites", T.ShortType()),
    T.StructField("kafka_timestamp", T.TimestampNTZType()),
    T.StructField("ins_dt", T.TimestampNTZType()),
])

#: Per-tracker snapshot.
TRACKER_STATE = T.StructType([
    T.StructField("tracker_id", T.StringType()),
    T.StructField("fuel", T.IntegerType()),
    T.StructField("power", T.IntegerType()),
    T.StructField("speed", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("gsm_signal", T.ShortType()),
    T.StructField("gps_satellites", T.ShortType()),
    T.StructField("online", T.BooleanType()),
    T.StructField("last_event_dt", T.TimestampNTZType()),
    T.StructField("last_event_id", T.LongType()),
    T.StructField("ins_dt", T.TimestampNTZType()),
    T.StructField("upd_dt", T.TimestampNTZType()),
])

#: Stored alert log.
TRIGGER_LOG = T.StructType([
    T.StructField("trigger_id", T.LongType()),
    T.StructField("tracker_id", T.StringType()),
    T.StructField("trigger_type", T.StringType()),
    T.StructField("trigger_dt", T.TimestampNTZType()),
    T.StructField("event_dt", T.TimestampNTZType()),
    T.StructField("trigger_info", T.StringType()),
])

#: Requested tracks.
TRACK_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("tracker_id", T.StringType()),
    T.StructField("as_of", T.TimestampNTZType()),
    T.StructField("since", T.TimestampNTZType()),
])

#: Which fleet and vehicle a tracker belongs to, from ``assigned_dt`` on.
FLEET_ASSIGNMENTS = T.StructType([
    T.StructField("assignment_id", T.LongType()),
    T.StructField("tracker_id", T.StringType()),
    T.StructField("fleet_id", T.LongType()),
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("assigned_dt", T.TimestampNTZType()),
])

TABLES = {
    "tracker_events": TRACKER_EVENTS,
    "telemetry_messages": RAW_MESSAGE,
    "alert_messages": RAW_MESSAGE,
    "trigger_log": TRIGGER_LOG,
    "tracker_state": TRACKER_STATE,
    "track_requests": TRACK_REQUESTS,
    "fleet_assignments": FLEET_ASSIGNMENTS,
}

#: Measures a telemetry row carries besides its key, order and times.
MEASURES = ("fuel", "power", "speed", "latitude", "longitude", "gsm_signal", "gps_satellites")
