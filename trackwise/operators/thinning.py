"""Fewer points for a track that keep its shape.

Of a stretch between two kept points, the point farthest from the straight line
between them is kept too if it is too far away, and then both halves are looked
at in the same way. A task does this for whole tracks, one after the other. Very
long tracks are first halved like that by Spark, until each stretch fits into a
task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from trackwise.functions.geo import KM_PER_MILE, MILES_PER_DEGREE
from trackwise.functions.timefmt import epoch_micros
from trackwise.operators.graph import stored

KM_PER_DEGREE = MILES_PER_DEGREE * KM_PER_MILE
TRACK = ["tracker_id", "day"]
STRETCH = [*TRACK, "start"]


def off_line(x, y, ax, ay, bx, by, along):
    """Squared distance of points from the segment between a and b. ``along``
    limits a share of the way to 0 to 1; works on columns and on arrays."""
    dx, dy = bx - ax, by - ay
    share = along((x - ax) * dx + (y - ay) * dy, dx * dx + dy * dy)
    ex, ey = x - ax - share * dx, y - ay - share * dy
    return ex * ex + ey * ey


def shape(x: np.ndarray, y: np.ndarray, keep_km: float) -> np.ndarray:
    """Which points of a track, given in order, to keep."""
    kept = np.zeros(len(x), bool)
    kept[[0, -1]] = True
    open_stretches = [(0, len(x) - 1)]
    while open_stretches:
        a, b = open_stretches.pop()
        if b - a < 2:
            continue
        inner = slice(a + 1, b)
        far = off_line(x[inner], y[inner], x[a], y[a], x[b], y[b],
                       lambda way, whole: np.clip(way / whole, 0, 1) if whole > 0 else 0.0)
        k = int(far.argmax())
        if far[k] > keep_km * keep_km:
            kept[a + 1 + k] = True
            open_stretches += [(a, a + 1 + k), (a + 1 + k, b)]
    return kept


def shapes(points: DataFrame, track: Sequence[str], keep_km: float) -> DataFrame:
    """``tracker_id, day, event_id`` of the ``points`` to keep of every track;
    points with the same values in ``track`` belong to one."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def kept(rows: pa.Table, starts: list[int]) -> list[pa.RecordBatch]:
            x, y = rows["x"].to_numpy(), rows["y"].to_numpy()
            chosen = [shape(x[a:b], y[a:b], keep_km) for a, b in zip(starts, [*starts[1:], len(rows)], strict=True)]
            return rows.select([*TRACK, "event_id"]).filter(pa.array(np.concatenate(chosen))).to_batches()

        rest = None  # the last track, which may go on in the next batch
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows]).combine_chunks()
            begins = reduce(pc.or_, [pc.not_equal(rows[c].slice(1), rows[c].slice(0, len(rows) - 1)) for c in track])
            starts = [0, *(np.flatnonzero(begins.to_numpy()) + 1).tolist()]
            if len(starts) > 1:
                yield from kept(rows.slice(0, starts[-1]), starts[:-1])
            rest = rows.slice(starts[-1])
        if rest is not None and len(rest):
            yield from kept(rest, [0])

    ordered = points.repartition(*track).sortWithinPartitions(*track, "us", "event_id")
    return ordered.mapInArrow(keep, "tracker_id string, day date, event_id long")


def halved(points: DataFrame, ends: DataFrame, keep_km: float, task_points: int) -> DataFrame:
    """``points`` of long tracks with ``start``, the first event of their
    stretch. Both ends of a stretch are among its points; stretches that are
    straight enough have no others."""
    def share(way: Column, whole: Column) -> Column:
        return F.when(whole > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), way / whole))).otherwise(0.0)

    far = off_line(*[F.col(c) for c in ("x", "y", "a.x", "a.y", "b.x", "b.y")], share)
    farthest = F.max(F.struct(far.alias("far"), (-F.col("us")).alias("us"), (-F.col("event_id")).alias("event_id"), "x", "y"))
    stretches = ends.withColumn("start", F.col("a.event_id"))
    points = points.join(stretches.select(*STRETCH), TRACK)
    while True:
        found = points.join(stretches, STRETCH).groupBy(*STRETCH).agg(farthest.alias("p"), F.count("*").alias("n"))
        p = F.struct((-F.col("p.us")).alias("us"), (-F.col("p.event_id")).alias("event_id"), "p.x", "p.y")
        bent = F.col("p.far") > keep_km * keep_km
        found = stored(stretches.join(found, STRETCH).select(
            *STRETCH, "a", "b", p.alias("mid"), bent.alias("bent"), (bent & (F.col("n") > task_points)).alias("cut")), "stretches")
        cuts = found.where("cut").select(*STRETCH, "mid")
        if cuts.isEmpty():
            inner = points.join(found.where("bent").select(*STRETCH), STRETCH)
            edges = found.select(*STRETCH, F.explode(F.array("a", "b")).alias("e")).select(*STRETCH, "e.*")
            return inner.unionByName(edges).distinct()
        second = F.col("mid").isNotNull() & (F.struct("us", "event_id") >= F.struct("mid.us", "mid.event_id"))
        start = F.when(second, F.col("mid.event_id")).otherwise(F.col("start"))
        points = stored(points.join(cuts, STRETCH, "left").withColumn("start", start).drop("mid"), "points")
        halves = F.when(F.col("cut"), F.array(F.struct("a", F.col("mid").alias("b")), F.struct(F.col("mid").alias("a"), "b"))).otherwise(
            F.array(F.struct("a", "b")))
        stretches = found.select(*TRACK, F.explode(halves).alias("h")).select(*TRACK, "h.*", F.col("h.a.event_id").alias("start"))


def thinned(events: DataFrame, keep_m: float = 50, task_points: int = 100_000) -> DataFrame:
    """``tracker_id, day, points, event_id``: the events to keep of every
    tracker's day (the date of ``event_dt``), and how many ``points`` it had.

    The first and last event are kept, and of the others as many as needed for
    every dropped one to lie within ``keep_m`` of the line between its kept
    neighbours. Events without a position, or at exactly 0, 0, are left out.
    """
    keep_km = keep_m / 1000
    fixed = events.where("latitude is not null and longitude is not null and not (latitude = 0 and longitude = 0)")
    spots = fixed.select("tracker_id", F.to_date("event_dt").alias("day"), epoch_micros("event_dt").alias("us"), "event_id", "latitude", "longitude")
    spot = F.struct("us", "event_id", "latitude", "longitude")
    days = stored(spots.groupBy(*TRACK).agg(F.min(spot).alias("first"), F.max(spot).alias("last"), F.count("*").alias("points")), "track_days")

    def plane(at: str = "") -> list[Column]:
        east = F.col(f"{at}longitude") * KM_PER_DEGREE * F.cos(F.radians("first.latitude"))
        return [F.col(f"{at}us"), F.col(f"{at}event_id"), east.alias("x"), (F.col(f"{at}latitude") * KM_PER_DEGREE).alias("y")]

    long = days.where(F.col("points") > task_points)
    if long.isEmpty():
        kept = shapes(spots.join(days, TRACK).select(*TRACK, *plane()), TRACK, keep_km)
    else:
        usual = spots.join(long, TRACK, "left_anti").join(days, TRACK).select(*TRACK, *plane())
        ends = long.select(*TRACK, F.struct(*plane("first.")).alias("a"), F.struct(*plane("last.")).alias("b"))
        parts = halved(spots.join(long, TRACK).select(*TRACK, *plane()), ends, keep_km, task_points)
        kept = shapes(usual, TRACK, keep_km).unionByName(shapes(parts, STRETCH, keep_km).distinct())
    return kept.join(days.select(*TRACK, "points"), TRACK).select(*TRACK, "points", "event_id")
