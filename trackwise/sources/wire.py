"""Wire JSON of events and alerts: decoding, failure reasons, flattening and
encoding.

Decoding uses ``from_json`` with a fixed schema in permissive mode with a
corrupt-record column, so bad payloads are caught per row on the JVM, not in
Python: a number in quotes, a fraction in an integer field, an integer that
does not fit, another date layout or a non-object payload marks the row as
malformed. Unknown fields are ignored; missing ones are null.

``from_json`` reads the first value of a text and ignores what follows it. The
payload is therefore parsed as the only element of an array in a surrounding
document, so that text after the object, or a second object, is noticed. A
payload that could close that array early is also parsed as the field of an
object: only a single value fits into both.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from trackwise.functions.timefmt import iso_local, wire_time
from trackwise.params import ALERT_TYPES
from trackwise.schemas import WIRE_ALERT, WIRE_EVENT, WIRE_TIME_FORMAT

_CORRUPT = "_corrupt_record"
_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "timestampNTZFormat": WIRE_TIME_FORMAT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

#: Snake-case names of decoded wire-event fields.
EVENT_COLUMNS = {
    "trackerId": "tracker_id", "sourceType": "source_type", "eventDt": "event_dt",
    "coordinates": "coordinates", "speed": "speed", "fuelLevel": "fuel_level",
    "powerLevel": "power_level", "gsmSignal": "gsm_signal", "sattelites": "sattelites",
}


#: Wire fields that must be JSON strings (or null). ``from_json`` would
#: silently turn a number, boolean, array or object in a string field into
#: text, so the payloads in which one may hold such a value are parsed again
#: with their types kept.
EVENT_TEXT_FIELDS = ("trackerId", "sourceType")
ALERT_TEXT_FIELDS = ("trackerId", "triggerId", "triggerType", "triggerInfo")
_MAYBE_NON_TEXT = r'"(' + "|".join(dict.fromkeys(EVENT_TEXT_FIELDS + ALERT_TEXT_FIELDS)) + r')"\s*:\s*[-0-9tf\[{]'


def _non_text(value: Column, fields: tuple[str, ...]) -> Column:
    """True when one of the fields of a parsed JSON object is not a string."""
    def other(field: str) -> Column:
        kind = F.schema_of_variant(F.try_variant_get(value, f"$.{field}", "variant"))
        return ~F.coalesce(kind, F.lit("VOID")).isin("STRING", "VOID")
    return reduce(Column.__or__, map(other, fields))


def _non_text_event(payload: Column) -> Column:
    return F.when(payload.rlike(_MAYBE_NON_TEXT),
                  _non_text(F.try_parse_json(payload), EVENT_TEXT_FIELDS)).otherwise(False)


def _non_text_alert(payload: Column) -> Column:
    """As for events, with the events that the alert carries."""
    value = F.try_parse_json(payload)
    carried = F.try_variant_get(value, "$.triggerEvents", "array<variant>")
    return F.when(payload.rlike(_MAYBE_NON_TEXT), _non_text(value, ALERT_TEXT_FIELDS) | F.coalesce(
        F.exists(carried, lambda e: _non_text(e, EVENT_TEXT_FIELDS)), F.lit(False))).otherwise(False)


def _parse(raw: DataFrame, payload: str, schema: T.StructType, bad: Callable[[Column, Column], Column]) -> DataFrame:
    """Adds ``wire``, the parsed payload, and ``decode_reason``: ``'null'``,
    ``'empty'`` (empty or white space only), ``'malformed'`` or null when the
    payload decodes. ``bad(text, wire)`` tells what else is malformed.

    The one-element ``explode`` keeps the optimizer from copying the parser
    into every later filter and field reference."""
    text = F.col(payload)
    document = T.StructType([
        T.StructField("messages", T.ArrayType(schema)), T.StructField("closed", T.BooleanType()),
        T.StructField(_CORRUPT, T.StringType())])
    parsed = F.from_json(F.concat(F.lit('{"messages":['), text, F.lit('],"closed":true}')), document, _OPTIONS)
    field = F.from_json(F.concat(F.lit('{"message":'), text, F.lit(',"closed":true}')), T.StructType(document[1:]), _OPTIONS)
    single = F.when(text.rlike(r"\}\s*\]"), field[_CORRUPT].isNull() & field["closed"]).otherwise(True)
    wire = F.get(F.col("_p.messages"), 0)
    decodes = (F.col(f"_p.{_CORRUPT}").isNull() & F.col("_p.closed") & (F.size("_p.messages") == 1)
               & wire.isNotNull() & single & ~bad(text, wire))
    reason = (F.when(text.isNull(), F.lit("null"))
              .when(F.trim(text, F.lit(" \t\n\r\f\u000b")) == "", F.lit("empty"))
              .when(~F.coalesce(decodes, F.lit(False)), F.lit("malformed")))
    return (raw.select("*", F.explode(F.array(parsed)).alias("_p"))
            .select(*raw.columns, wire.alias("wire"), reason.alias("decode_reason")))


def parse_events(raw: DataFrame, payload: str = "payload") -> DataFrame:
    """Adds ``wire`` (the parsed event struct) and ``decode_reason``."""
    return _parse(raw, payload, WIRE_EVENT, lambda text, wire: _non_text_event(text))


def decode_events(raw: DataFrame, payload: str = "payload") -> DataFrame:
    """Messages whose payload decodes, with wire fields in snake case and
    ``coordinates`` kept as sent. Other columns of ``raw`` are kept."""
    p = parse_events(raw, payload)
    keep = [c for c in raw.columns if c != payload]
    return (p.filter(F.col("decode_reason").isNull())
            .select(*keep, *[F.col(f"wire.{k}").alias(v) for k, v in EVENT_COLUMNS.items()]))


def parse_alerts(raw: DataFrame, payload: str = "payload") -> DataFrame:
    """Adds ``wire`` (the parsed alert struct) and ``decode_reason``. An alert
    type other than the four known ones, in exact case, fails decoding."""
    def bad(text: Column, wire: Column) -> Column:
        unknown = wire["triggerType"].isNotNull() & ~wire["triggerType"].isin(*ALERT_TYPES)
        return unknown | _non_text_alert(text)
    return _parse(raw, payload, WIRE_ALERT, bad)


def decode_alerts(raw: DataFrame, payload: str = "payload") -> DataFrame:
    """Messages whose alert payload decodes, with the wire struct flattened:
    ``tracker_id, trigger_id, trigger_type, trigger_info, trigger_events,
    trigger_dt, event_dt``."""
    p = parse_alerts(raw, payload)
    keep = [c for c in raw.columns if c != payload]
    return (p.filter(F.col("decode_reason").isNull())
            .select(*keep,
                    F.col("wire.trackerId").alias("tracker_id"),
                    F.col("wire.triggerId").alias("trigger_id"),
                    F.col("wire.triggerType").alias("trigger_type"),
                    F.col("wire.triggerInfo").alias("trigger_info"),
                    F.col("wire.triggerEvents").alias("trigger_events"),
                    F.col("wire.triggerDt").alias("trigger_dt"),
                    F.col("wire.eventDt").alias("event_dt")))


def flatten_event(e: Column) -> list[Column]:
    """Telemetry columns of one wire-event struct (camel-case fields)."""
    return [
        e["trackerId"].alias("tracker_id"), e["sourceType"].alias("source_type"),
        e["eventDt"].alias("event_dt"),
        F.get(e["coordinates"], 0).alias("latitude"), F.get(e["coordinates"], 1).alias("longitude"),
        e["speed"].alias("speed"), e["fuelLevel"].alias("fuel"), e["powerLevel"].alias("power"),
        e["gsmSignal"].alias("gsm_signal"), e["sattelites"].alias("gps_satellites"),
    ]


def flatten_events(decoded: DataFrame) -> DataFrame:
    """Decoded events renamed to Telemetry columns; ``coordinates`` split into
    latitude and longitude (null when missing; extra values ignored)."""
    keep = [c for c in decoded.columns if c not in EVENT_COLUMNS.values()]
    return decoded.select(
        *keep, "tracker_id", "source_type", "event_dt",
        F.get(F.col("coordinates"), 0).alias("latitude"),
        F.get(F.col("coordinates"), 1).alias("longitude"),
        "speed", F.col("fuel_level").alias("fuel"), F.col("power_level").alias("power"),
        "gsm_signal", F.col("sattelites").alias("gps_satellites"))


# --- rendering ------------------------------------------------------------

def _txt(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def render_event_text(e: Column) -> Column:
    """One wire event as the alert log prints it:
    ``TrackerEvent(trackerId=..., sourceType=..., eventDt=..., ...)``."""
    coords = F.when(e["coordinates"].isNull(), F.lit("null")).otherwise(
        F.concat(F.lit("["), F.array_join(F.transform(e["coordinates"], lambda x: x.cast("string")),
                                          ", ", "null"), F.lit("]")))
    return F.concat(
        F.lit("TrackerEvent(trackerId="), _txt(e["trackerId"]),
        F.lit(", sourceType="), _txt(e["sourceType"]),
        F.lit(", eventDt="), F.coalesce(iso_local(e["eventDt"]), F.lit("null")),
        F.lit(", coordinates="), coords,
        F.lit(", speed="), _txt(e["speed"]),
        F.lit(", fuelLevel="), _txt(e["fuelLevel"]),
        F.lit(", powerLevel="), _txt(e["powerLevel"]),
        F.lit(", gsmSignal="), _txt(e["gsmSignal"]),
        F.lit(", sattelites="), _txt(e["sattelites"]),
        F.lit(")"))


def alert_log_text(info: Column, events: Column) -> Column:
    """``info: {info} events: [{event}, ...]`` with every event rendered."""
    rendered = F.array_join(F.transform(events, render_event_text), ", ")
    return F.concat(F.lit("info: "), _txt(info), F.lit(" events: ["),
                    F.coalesce(rendered, F.lit("")), F.lit("]"))


def alert_log_rows(alerts: DataFrame, include_events: bool = True) -> DataFrame:
    """Decoded alerts as alert-log rows: the alert id is dropped; with
    ``include_events`` the events are appended to ``trigger_info``."""
    info = (alert_log_text(F.col("trigger_info"), F.col("trigger_events")) if include_events
            else F.col("trigger_info"))
    keep = [c for c in alerts.columns if c not in
            ("tracker_id", "trigger_id", "trigger_type", "trigger_info", "trigger_events",
             "trigger_dt", "event_dt")]
    return alerts.select(*keep, "tracker_id", "trigger_type", "trigger_dt", "event_dt",
                         info.alias("trigger_info"))


def wire_event(tracker_id, source_type, event_dt, latitude, longitude, speed, fuel, power,
               gsm_signal, gps_satellites) -> Column:
    """A wire-event struct from Telemetry columns; coordinates are null when
    either is null."""
    def c(x):
        return F.col(x) if isinstance(x, str) else x
    la, lo = c(latitude), c(longitude)
    return F.struct(
        c(tracker_id).alias("trackerId"), c(source_type).alias("sourceType"),
        wire_time(c(event_dt)).alias("eventDt"),
        F.when(la.isNull() | lo.isNull(), F.lit(None)).otherwise(F.array(la, lo)).alias("coordinates"),
        c(speed).alias("speed"), c(fuel).alias("fuelLevel"), c(power).alias("powerLevel"),
        c(gsm_signal).alias("gsmSignal"), c(gps_satellites).alias("sattelites"))


def wire_event_from_decoded(e: Column) -> Column:
    """A decoded wire-event struct with its time back in wire text."""
    return F.struct(e["trackerId"].alias("trackerId"), e["sourceType"].alias("sourceType"),
                    wire_time(e["eventDt"]).alias("eventDt"), e["coordinates"].alias("coordinates"),
                    e["speed"].alias("speed"), e["fuelLevel"].alias("fuelLevel"),
                    e["powerLevel"].alias("powerLevel"), e["gsmSignal"].alias("gsmSignal"),
                    e["sattelites"].alias("sattelites"))


def encode_alert(tracker_id: Column, trigger_id: Column, trigger_type: Column, trigger_info: Column,
                 events: Column, trigger_dt: Column, event_dt: Column) -> Column:
    """An alert as wire JSON; every key is written, nulls included."""
    s = F.struct(tracker_id.alias("trackerId"), trigger_id.alias("triggerId"),
                 trigger_type.alias("triggerType"), trigger_info.alias("triggerInfo"),
                 events.alias("triggerEvents"), wire_time(trigger_dt).alias("triggerDt"),
                 wire_time(event_dt).alias("eventDt"))
    return F.to_json(s, {"ignoreNullFields": "false"})


def encode_decoded_alerts(alerts: DataFrame) -> DataFrame:
    """Adds ``value``: decoded alerts rendered back to wire JSON."""
    events = F.transform(F.col("trigger_events"), wire_event_from_decoded)
    return alerts.withColumn("value", encode_alert(
        F.col("tracker_id"), F.col("trigger_id"), F.col("trigger_type"), F.col("trigger_info"),
        events, F.col("trigger_dt"), F.col("event_dt")))


def encode_events(events: DataFrame) -> DataFrame:
    """Adds ``value``: stored events as unkeyed wire JSON, nulls written."""
    s = wire_event("tracker_id", "source_type", "event_dt", "latitude", "longitude", "speed",
                   "fuel", "power", "gsm_signal", "gps_satellites")
    return events.withColumn("value", F.to_json(s, {"ignoreNullFields": "false"}))
