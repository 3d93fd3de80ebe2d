"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, functions as F

from trackwise.schemas import WIRE_TIME_FORMAT

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_time(ts) -> Column:
    """An instant (``timestamp``) as its UTC wall time (``timestamp_ntz``),
    to the microsecond, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.expr(_EPOCH_NTZ))


def wall_time(ts, zone: str = "UTC") -> Column:
    """An instant as wall time in ``zone``."""
    utc = utc_wall_time(ts)
    if zone == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def epoch_micros(ts) -> Column:
    """A zoneless time as microseconds since 1970."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), _col(ts))


def floor_to(ts, seconds: int) -> Column:
    """A zoneless time cut to a whole number of ``seconds`` since 1970."""
    micros = epoch_micros(ts)
    return F.timestamp_add("MICROSECOND", micros - F.pmod(micros, F.lit(seconds * 1_000_000)), F.expr(_EPOCH_NTZ))


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall_time(ts))


def wire_time(ts) -> Column:
    """A zoneless time as wire text ``dd.MM.yyyy-HH:mm:ss``."""
    return F.date_format(_col(ts), WIRE_TIME_FORMAT)


def iso_local(ts) -> Column:
    """ISO-8601 local form as the JVM prints a local date-time: seconds are
    omitted when seconds and fraction are zero; a fraction prints as
    milliseconds when it has no finer digits, else as microseconds."""
    t = _col(ts)
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), t)
    frac = micros % 1_000_000
    return (F.when(t.isNull(), F.lit(None))
            .when((F.second(t) == 0) & (frac == 0), F.date_format(t, "yyyy-MM-dd'T'HH:mm"))
            .when(frac == 0, F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss"))
            .when(frac % 1000 == 0, F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss.SSS"))
            .otherwise(F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")))


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, signed, rounded toward minus
    infinity."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def add_seconds(ts, seconds) -> Column:
    s = F.lit(seconds) if isinstance(seconds, int) else seconds
    return F.timestamp_add("SECOND", s, _col(ts))


def ntz(v) -> Column:
    """A zoneless timestamp literal from a ``datetime``, ``date`` or text,
    built from text so that the session time zone never shifts it."""
    if isinstance(v, Column):
        return v
    if isinstance(v, datetime):
        text = v.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(v, date):
        text = v.isoformat() + " 00:00:00"
    else:
        text = str(v)
    return F.lit(text).cast("timestamp_ntz")
