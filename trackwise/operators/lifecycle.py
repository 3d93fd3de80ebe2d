"""Day buckets and retention of the events table.

Events are stored in daily range buckets ``[d, d + step)`` named
``events_YYYYMMDD``; days before the installation date share one historical
bucket that never expires. Retention expires every bucket that *starts*
before ``as_of - keep_days``.

Counting is done per event date first (a map-side combined aggregate with
one row per day), so the bucket tables the jobs build are tiny whatever the
data size.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

DEFAULT_BUCKET = "events_default"


def _d(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v).cast("date")


def bucket_name(d: Column) -> Column:
    return F.concat(F.lit("events_"), F.date_format(d, "yyyyMMdd"))


def rows_per_day(events: DataFrame, ts: str = "event_dt") -> DataFrame:
    """``(day, rows)`` for every day that holds events."""
    return events.groupBy(F.to_date(ts).alias("day")).agg(F.count(F.lit(1)).alias("rows"))


def bucket_ranges(spark: SparkSession, start: date, end: date, step_days: int = 1) -> DataFrame:
    """One row per bucket ``[d, d + step_days)`` for ``d`` from ``start`` to
    ``end`` inclusive."""
    days = F.sequence(_d(start), _d(end), F.expr(f"INTERVAL {int(step_days)} DAY"))
    return (spark.range(1).select(F.explode(days).alias("bucket_start"))
            .select(bucket_name(F.col("bucket_start")).alias("bucket"), "bucket_start",
                    F.date_add("bucket_start", step_days).alias("bucket_end")))


def bucket_events(events: DataFrame, start: date, end: date, step_days: int = 1) -> DataFrame:
    """Adds ``bucket``: the ``events_YYYYMMDD`` bucket of each event, or null
    when its day falls in none."""
    day = F.to_date("event_dt")
    k = F.floor(F.datediff(day, _d(start)) / F.lit(step_days))
    bstart = F.date_add(_d(start), (k * step_days).cast("int"))
    inside = (day >= _d(start)) & (bstart <= _d(end))
    return events.withColumn("bucket", F.when(inside, bucket_name(bstart)))


def bucket_counts(spark: SparkSession, events: DataFrame, start: date, end: date,
                  step_days: int = 1) -> DataFrame:
    """Every bucket with its row count (0 when empty), plus a ``none`` row
    counting events in no bucket."""
    per_day = rows_per_day(events)
    ranges = bucket_ranges(spark, start, end, step_days)
    k = F.floor(F.datediff("day", _d(start)) / F.lit(step_days))
    labelled = per_day.withColumn("_bstart", F.date_add(_d(start), (k * step_days).cast("int")))
    labelled = labelled.withColumn(
        "bucket", F.when((F.col("day") >= _d(start)) & (F.col("_bstart") <= _d(end)),
                         bucket_name(F.col("_bstart"))).otherwise(F.lit("none")))
    sums = labelled.groupBy("bucket").agg(F.sum("rows").alias("rows"))
    listed = ranges.join(sums, "bucket", "left").select(
        "bucket", "bucket_start", "bucket_end", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
    none = labelled.agg(
        F.coalesce(F.sum(F.when(F.col("bucket") == "none", F.col("rows"))), F.lit(0))
        .cast("bigint").alias("rows")).select(
        F.lit("none").alias("bucket"), F.lit(None).cast("date").alias("bucket_start"),
        F.lit(None).cast("date").alias("bucket_end"), "rows")
    return listed.unionByName(none)


def retention_cutoff(as_of: date, keep_days: int) -> date:
    return as_of - timedelta(days=keep_days)


def expire_flags(events: DataFrame, as_of: date, keep_days: int = 30,
                 exempt_before: date | None = None) -> DataFrame:
    """Adds ``event_date`` and ``expired``: the event's day starts before
    ``as_of - keep_days``; days before ``exempt_before`` (the historical
    bucket) never expire."""
    day = F.to_date("event_dt")
    cutoff = _d(retention_cutoff(as_of, keep_days))
    exempt = F.lit(False) if exempt_before is None else day < _d(exempt_before)
    return events.withColumn("event_date", day).withColumn("expired", ~exempt & (day < cutoff))


def partition_plan(spark: SparkSession, events: DataFrame, as_of: date, keep_days: int = 30,
                   ahead_days: int = 30, exempt_before: date | None = None) -> DataFrame:
    """The day partitions the events table should have: every day from
    ``as_of - keep_days`` to ``as_of + ahead_days``, every other day holding
    events, and the historical bucket for days before ``exempt_before``;
    with ``rows`` and ``expired`` per bucket."""
    per_day = rows_per_day(events)
    lo, hi = as_of - timedelta(days=keep_days), as_of + timedelta(days=ahead_days)
    window_days = spark.range(1).select(
        F.explode(F.sequence(_d(lo), _d(hi), F.expr("INTERVAL 1 DAY"))).alias("day"))
    is_default = F.lit(False) if exempt_before is None else F.col("day") < _d(exempt_before)
    days = (window_days.join(per_day, "day", "full_outer")
            .select("day", F.coalesce("rows", F.lit(0)).alias("rows"))
            .withColumn("_default", is_default))
    daily = (days.filter(~F.col("_default"))
             .select(bucket_name(F.col("day")).alias("bucket"), F.col("day").alias("bucket_start"),
                     F.col("rows").cast("bigint").alias("rows")))
    default = (days.filter(F.col("_default")).agg(F.sum("rows").cast("bigint").alias("rows"))
               .select(F.lit(DEFAULT_BUCKET).alias("bucket"),
                       F.lit(None).cast("date").alias("bucket_start"),
                       F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
    if exempt_before is None:
        default = default.limit(0)
    cutoff = _d(retention_cutoff(as_of, keep_days))
    out = daily.unionByName(default)
    return out.withColumn("expired", F.coalesce(F.col("bucket_start") < cutoff, F.lit(False)))
