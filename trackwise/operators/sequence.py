"""Per-key sequence frames that stay balanced when one key is huge.

A tracker's events are read in arrival order. The rules look at the last few
events (a trailing window), the greatest earlier value (a running maximum)
or the next event. Spark's window functions put every row of a key in one
task, and one tracker id (a factory default shared by many devices) can
hold a large share of all rows. So a key with more than ``hot_rows`` rows is
cut into pieces ("chunks") of about ``chunk_rows`` rows along its order, and
each chunk gets the few rows it needs from the chunks before or after it:

1. A count, min and max per key (a map-side combined aggregate over two
   columns) finds the hot keys and gives each a chunk span. At most
   ``rows / hot_rows`` keys can be hot; Spark joins their statistics by size.
2. The frames are computed per ``(key, chunk)``.
3. The last ``n - 1`` rows of every hot chunk (a per-group top-k that Spark
   limits before the shuffle) are chained per key into a small "halo" table
   that completes the first rows of the following chunk.

When no key is hot, the frames are plain window functions over the key.
``position`` must be a bigint that never decreases along ``order``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F


@dataclass(frozen=True)
class SkewSplit:
    """When and how finely a key's sequence is split across tasks."""

    hot_rows: int = 20_000_000
    chunk_rows: int = 5_000_000


DEFAULT_SPLIT = SkewSplit()

_CHUNK = "_chunk"
_HOT = "_hot"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _pos(position: str | Column) -> Column:
    return F.col(position) if isinstance(position, str) else position


def _stats(df: DataFrame, key: str, pos: Column, split: SkewSplit) -> DataFrame:
    return (df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("_n"), F.min(pos).alias("_lo"), F.max(pos).alias("_hi"))
            .filter(F.col("_n") > F.lit(split.hot_rows))
            .select(key, "_lo",
                    F.greatest(F.lit(1).cast("bigint"),
                               F.ceil((F.col("_hi") - F.col("_lo") + 1)
                                      * (F.lit(float(split.chunk_rows)) / F.col("_n"))).cast("bigint")).alias("_span")))


@dataclass
class _Plan:
    stats: DataFrame  # hot keys with their chunk origin and span


def plan_split(df: DataFrame, key: str, position: str | Column,
               split: SkewSplit | None) -> _Plan | None:
    """Finds the hot keys; None when there are none (or no split asked)."""
    if split is None:
        return None
    stats = _stats(df, key, _pos(position), split)
    return None if stats.isEmpty() else _Plan(stats)


def assign_chunks(df: DataFrame, key: str, position: str | Column, plan: _Plan,
                  only_hot: bool = False) -> DataFrame:
    """Adds ``_chunk`` (0 for ordinary keys) and ``_hot``; with ``only_hot``,
    keeps the hot keys' rows only."""
    pos = _pos(position)
    out = (df.join(plan.stats, key, "inner" if only_hot else "left")
           .withColumn(_HOT, F.col("_span").isNotNull())
           .withColumn(_CHUNK, F.when(F.col(_HOT), F.floor((pos - F.col("_lo")) / F.col("_span")))
                       .otherwise(F.lit(0)).cast("bigint"))
           .drop("_lo", "_span"))
    return out


def trailing(df: DataFrame, key: str, order: Sequence[str], position: str | Column, n: int,
             item: Column, out: str, split: SkewSplit | None = DEFAULT_SPLIT) -> DataFrame:
    """Adds ``out``: the ``item`` of the last ``min(n, k)`` rows of the key up
    to and including this one (``k`` its 1-based position), oldest first."""
    if n < 1:
        raise ValueError("n must be at least 1")
    plan = plan_split(df, key, position, split)
    if plan is None:
        w = Window.partitionBy(key).orderBy(*_cols(order)).rowsBetween(-(n - 1), 0)
        return df.withColumn(out, F.collect_list(item).over(w))

    c = assign_chunks(df, key, position, plan)
    pk = [key, _CHUNK]
    w = Window.partitionBy(*pk).orderBy(*_cols(order))
    d = (c.withColumn(out, F.collect_list(item).over(w.rowsBetween(-(n - 1), 0)))
         .withColumn("_rn", F.row_number().over(w)))
    if n == 1:
        return d.drop("_rn", _CHUNK, _HOT)

    desc = [F.col(o).desc() for o in order]
    tails = (assign_chunks(df, key, position, plan, only_hot=True)
             .withColumn("_rd", F.row_number().over(Window.partitionBy(*pk).orderBy(*desc)))
             .filter(F.col("_rd") <= n - 1)
             .select(key, _CHUNK, *order, "_rd", item.alias("_item")))
    wt = Window.partitionBy(key).orderBy(F.col(_CHUNK), *_cols(order))
    halo = (tails
            .withColumn("_halo", F.collect_list("_item").over(wt.rowsBetween(-(n - 2), 0)))
            .withColumn("_next", F.lead(_CHUNK).over(wt))
            .filter((F.col("_rd") == 1) & F.col("_next").isNotNull())
            .select(key, F.col("_next").alias(_CHUNK), "_halo"))

    joined = d.join(halo, pk, "left")
    merged = F.concat(F.col("_halo"), F.col(out))
    size = F.size(merged)
    fixed = F.slice(merged, F.greatest(size - n + 1, F.lit(1)), n)
    return (joined
            .withColumn(out, F.when(F.col("_halo").isNotNull() & (F.col("_rn") < n), fixed)
                        .otherwise(F.col(out)))
            .drop("_halo", "_rn", _CHUNK, _HOT))


def prior_max(df: DataFrame, key: str, order: Sequence[str], position: str | Column,
              value: str, out: str, split: SkewSplit | None = DEFAULT_SPLIT) -> DataFrame:
    """Adds ``out``: the greatest ``value`` of the key's strictly earlier rows
    (nulls skipped; null when there is none)."""
    plan = plan_split(df, key, position, split)
    if plan is None:
        w = Window.partitionBy(key).orderBy(*_cols(order)).rowsBetween(
            Window.unboundedPreceding, -1)
        return df.withColumn(out, F.max(value).over(w))

    c = assign_chunks(df, key, position, plan)
    pk = [key, _CHUNK]
    w = Window.partitionBy(*pk).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, -1)
    d = c.withColumn(out, F.max(value).over(w))
    before = (assign_chunks(df, key, position, plan, only_hot=True).groupBy(*pk).agg(F.max(value).alias("_cmax"))
              .withColumn("_before", F.max("_cmax").over(
                  Window.partitionBy(key).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)))
              .select(*pk, "_before"))
    return (d.join(before, pk, "left")
            .withColumn(out, F.greatest(F.col(out), F.col("_before")))
            .drop("_before", _CHUNK, _HOT))


def following(df: DataFrame, key: str, order: Sequence[str], position: str | Column,
              item: Column, out: str, split: SkewSplit | None = DEFAULT_SPLIT) -> DataFrame:
    """Adds ``out``: the ``item`` of the key's next row, null for the last."""
    plan = plan_split(df, key, position, split)
    if plan is None:
        return df.withColumn(out, F.lead(item).over(Window.partitionBy(key).orderBy(*_cols(order))))

    c = assign_chunks(df, key, position, plan)
    pk = [key, _CHUNK]
    d = c.withColumn(out, F.lead(item).over(Window.partitionBy(*pk).orderBy(*_cols(order))))
    heads = (assign_chunks(df, key, position, plan, only_hot=True)
             .withColumn("_ra", F.row_number().over(Window.partitionBy(*pk).orderBy(*_cols(order))))
             .filter(F.col("_ra") == 1)
             .select(key, _CHUNK, item.alias("_head"))
             .withColumn("_prev", F.lag(_CHUNK).over(Window.partitionBy(key).orderBy(_CHUNK)))
             .filter(F.col("_prev").isNotNull())
             .select(key, F.col("_prev").alias(_CHUNK), "_head"))
    return (d.join(heads, pk, "left")
            .withColumn(out, F.coalesce(F.col(out), F.col("_head")))
            .drop("_head", _CHUNK, _HOT))


def running_sum(df: DataFrame, key: str, order: Sequence[str], position: str | Column,
                value: Column, out: str, split: SkewSplit | None = DEFAULT_SPLIT) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the key's rows up to and
    including this one in ``order`` (nulls count as 0). A hot key is summed
    per chunk and each chunk adds the total of the key's earlier chunks."""
    v = F.coalesce(value, F.lit(0))
    plan = plan_split(df, key, position, split)
    if plan is None:
        w = Window.partitionBy(key).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumn(out, F.sum(v).over(w))
    c = assign_chunks(df, key, position, plan)
    pk = [key, _CHUNK]
    w = Window.partitionBy(*pk).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
    d = c.withColumn(out, F.sum(v).over(w))
    offsets = (assign_chunks(df, key, position, plan, only_hot=True).groupBy(*pk)
               .agg(F.sum(v).alias("_cs"))
               .withColumn("_off", F.sum("_cs").over(
                   Window.partitionBy(key).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)))
               .select(*pk, F.coalesce("_off", F.lit(0)).alias("_off")))
    return (d.join(offsets, pk, "left")
            .withColumn(out, F.col(out) + F.coalesce(F.col("_off"), F.lit(0)))
            .drop("_off", _CHUNK, _HOT))


def ranked(df: DataFrame, key: str, order: Sequence[str], position: str | Column, out: str,
           split: SkewSplit | None = DEFAULT_SPLIT) -> DataFrame:
    """Adds ``out``: the 1-based rank of each row within its key by
    ``order``. A hot key is ranked per chunk and each chunk adds the number
    of rows of the key's earlier chunks (a running sum over one small row
    per chunk)."""
    plan = plan_split(df, key, position, split)
    if plan is None:
        return df.withColumn(out, F.row_number().over(Window.partitionBy(key).orderBy(*_cols(order))))
    c = assign_chunks(df, key, position, plan)
    pk = [key, _CHUNK]
    d = c.withColumn(out, F.row_number().over(Window.partitionBy(*pk).orderBy(*_cols(order))))
    offsets = (assign_chunks(df, key, position, plan, only_hot=True).groupBy(*pk)
               .agg(F.count(F.lit(1)).alias("_cn"))
               .withColumn("_off", F.sum("_cn").over(
                   Window.partitionBy(key).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)))
               .select(*pk, F.coalesce("_off", F.lit(0)).alias("_off")))
    return (d.join(offsets, pk, "left")
            .withColumn(out, F.col(out) + F.coalesce(F.col("_off"), F.lit(0)))
            .drop("_off", _CHUNK, _HOT))
