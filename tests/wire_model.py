"""A plain-Python model of wire decoding, row by row, to test the Spark
decoders against."""

from __future__ import annotations

import datetime as dt
import json
import re

TIME_RE = re.compile(r"^\d{2}\.\d{2}\.\d{4}-\d{2}:\d{2}:\d{2}$")
INT32 = (-(2 ** 31), 2 ** 31 - 1)
INT16 = (-(2 ** 15), 2 ** 15 - 1)
EVENT_INTS = {"speed": INT32, "fuelLevel": INT32, "powerLevel": INT32, "gsmSignal": INT16,
              "sattelites": INT16}
ALERT_TYPES = {"SIGNAL_LOST", "TRACKER_DATA_GAP", "FUEL_LEVEL_JUMP", "POWER_LOST"}


class Bad(Exception):
    pass


def _text(v):
    if v is None or isinstance(v, str):
        return v
    raise Bad


def _time(v):
    if v is None:
        return None
    if not isinstance(v, str) or not TIME_RE.match(v):
        raise Bad
    try:
        return dt.datetime.strptime(v, "%d.%m.%Y-%H:%M:%S")
    except ValueError as e:
        raise Bad from e


def _int(v, rng):
    if v is None:
        return None
    if isinstance(v, bool) or not isinstance(v, int) or not rng[0] <= v <= rng[1]:
        raise Bad
    return v


def _coords(v):
    if v is None:
        return None
    if not isinstance(v, list):
        raise Bad
    out = []
    for x in v:
        if x is None:
            out.append(None)
        elif isinstance(x, bool) or not isinstance(x, (int, float)):
            raise Bad
        else:
            out.append(float(x))
    return out


def event(obj) -> dict:
    if not isinstance(obj, dict):
        raise Bad
    d = {"trackerId": _text(obj.get("trackerId")), "sourceType": _text(obj.get("sourceType")),
         "eventDt": _time(obj.get("eventDt")), "coordinates": _coords(obj.get("coordinates"))}
    for k, rng in EVENT_INTS.items():
        d[k] = _int(obj.get(k), rng)
    return d


def alert(obj) -> dict:
    if not isinstance(obj, dict):
        raise Bad
    t = _text(obj.get("triggerType"))
    if t is not None and t not in ALERT_TYPES:
        raise Bad
    evs = obj.get("triggerEvents")
    if evs is not None:
        if not isinstance(evs, list):
            raise Bad
        evs = [None if e is None else event(e) for e in evs]
    return {"trackerId": _text(obj.get("trackerId")), "triggerId": _text(obj.get("triggerId")),
            "triggerType": t, "triggerInfo": _text(obj.get("triggerInfo")), "triggerEvents": evs,
            "triggerDt": _time(obj.get("triggerDt")), "eventDt": _time(obj.get("eventDt"))}


def decode(payload, kind: str):
    """``(reason, value)``: reason is None when the payload decodes."""
    if payload is None:
        return "null", None
    if payload.strip(" \t\n\r\f\v") == "":
        return "empty", None
    try:
        obj = json.loads(payload)
        return None, (event(obj) if kind == "event" else alert(obj))
    except (ValueError, Bad, RecursionError):
        return "malformed", None


def java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h
