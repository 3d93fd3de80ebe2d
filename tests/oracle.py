"""Compare a Spark result with plain SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("tracker_events", "telemetry_messages", "alert_messages", "trigger_log", "tracker_state",
          "track_requests", "fleet_assignments")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(v):
    """The row with floats blanked, to pair rows before comparing floats."""
    if isinstance(v, float):
        return 0.0
    if isinstance(v, tuple):
        return tuple(_key(x) for x in v)
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows(records, columns):
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: (repr(_key(t)), repr(t)))


def compare(df, sql: str, root: str, skip: tuple[str, ...] = (), rel: float = 1e-6,
            abs_: float = 1e-3):
    """Assert the Spark DataFrame and the SQL give the same bag of rows on
    the columns they share, minus ``skip``; floats agree within tolerance.
    Returns the row count."""
    con = duck(root)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    drows = [dict(zip(names, r)) for r in res.fetchall()]
    srows = [r.asDict(recursive=True) for r in df.collect()]
    cols = [c for c in df.columns if c in names and c not in skip]
    assert cols, "no shared columns"
    a, b = rows(srows, cols), rows(drows, cols)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel, abs_)]
    if len(a) != len(b) or bad:
        sa, sb = set(map(_key, a)), set(map(_key, b))
        raise AssertionError(f"{len(a)} vs {len(b)} rows on {cols}; first differing pairs: "
                             f"{bad[:2]}; keys only in spark: {list(sa - sb)[:3]}; "
                             f"only in sql: {list(sb - sa)[:3]}")
    return len(a)
