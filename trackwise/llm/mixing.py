"""Mixing sources to target weights by capped water-filling.

Every source's share of the mix follows its weight, but no source is repeated
more than ``max_epochs`` times. What a capped source cannot give is shared out
again by weight until no target exceeds its cap. A source's documents are then
taken whole as often as its target allows; the rest of the target goes to
documents in a seeded random order, the last of them in part.

Sizes are summed per slice of the random order, so the cut in that order is
found from small tables and no task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Slices of the random order per source, as bits of the order key.
SLICE_BITS = 12
KEY_BITS = 63
#: Parts that a source's documents are spread over where they meet its plan.
SPREAD_BITS = 8


def order_key(*columns: str | Column, seed: int = 0) -> Column:
    """Seeded random order that depends on the row's content only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 64 - KEY_BITS)


def targets(sources: DataFrame, share: float = 1.0, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to a table of ``source, source_size, weight``.

    Sources fill up in order of the level (target per weight) at which they
    reach their cap. The level of the others is what the full ones leave,
    divided by the remaining weight. One row per source, so one window over
    all of them is small. A source of weight 0 gets nothing.
    """
    every = Window.partitionBy()
    before = Window.orderBy("full_at", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    cap = F.when(F.col("weight") > 0, F.col("source_size") * F.lit(float(max_epochs))).otherwise(0.0)
    levels = (sources.withColumn("cap", cap)
              .withColumn("full_at", F.coalesce(F.try_divide("cap", "weight"), F.lit(0.0)))
              .withColumn("level", F.try_divide(
                  F.sum("source_size").over(every) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0)),
                  F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0)))))
    # the first source that does not fill up sets the level; if all do, none does
    first_open = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(every)
    return (levels.withColumn("level", first_open["level"])
            .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")))
            .select(*sources.columns, "target"))


def plan_mix(sized: DataFrame, weight: Column, share: float = 1.0, max_epochs: float = 3.0) -> DataFrame:
    """How to take each source's documents.

    ``sized`` has ``source, size, order_key``; ``weight`` is an expression on
    ``source`` and ``source_rank`` (0 for the smallest source name, null
    last). ``share`` is the size of the mix as a part of all sizes. Returns
    one row per source: ``source, source_size, target, whole`` (times every
    document is taken), ``cut`` and ``cut_words``: documents before ``cut`` in
    the random order are taken once more, those at ``cut`` with ``cut_words``
    of their words.
    """
    slice_of = F.shiftright("order_key", KEY_BITS - SLICE_BITS)
    slices = sized.groupBy("source", slice_of.alias("slice")).agg(F.sum("size").alias("slice_size"))
    ranked = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")).withColumn(
        "source_rank", F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1)
    aims = targets(ranked.select("source", "source_size", weight.alias("weight")), share, max_epochs)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    aims = aims.withColumn("whole", whole).withColumn(
        "rest", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long"))

    def reaches_rest(df: DataFrame, size: str, order: str, start: Column) -> DataFrame:
        """The row of each source at which the running size reaches the rest."""
        running = Window.partitionBy("source").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        end = df.withColumn("start", start + F.sum(size).over(running) - F.col(size))
        return end.where((F.col("start") < F.col("rest")) & (F.col("rest") <= F.col("start") + F.col(size)))

    rests = aims.select(F.col("source").alias("of"), "rest")
    cut_slices = reaches_rest(slices.join(rests, F.col("source").eqNullSafe(F.col("of"))),
                              "slice_size", "slice", F.lit(0)).select("of", "rest", "slice", "start")
    keys = (sized.join(cut_slices, F.col("source").eqNullSafe(F.col("of")) & (slice_of == F.col("slice")))
            .groupBy("source", "order_key", "rest", F.col("start").alias("slice_start"))
            .agg(F.sum("size").alias("key_size"), F.count("*").alias("rows")))
    cuts = reaches_rest(keys, "key_size", "order_key", F.col("slice_start")).select(
        F.col("source").alias("of"), F.col("order_key").alias("cut"),
        F.floor((F.col("rest") - F.col("start")) / F.col("rows")).alias("cut_words"))
    return (aims.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "source_size", "target", "whole", "cut", "cut_words"))


def with_plan(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add to every document its source's plan, and ``taken``: the words that
    the mix takes of it, repeats counted. The plan stands once per part of
    the random order, so that a large source is not joined in one task."""
    part = F.shiftright("order_key", KEY_BITS - SPREAD_BITS)
    plan = plan.withColumnRenamed("source", "of").withColumn(
        "of_part", F.explode(F.sequence(F.lit(0), F.lit(2 ** SPREAD_BITS - 1)).cast("array<bigint>")))
    extra = (F.when(F.col("order_key") < F.col("cut"), F.col("size"))
             .when(F.col("order_key") == F.col("cut"), F.least("size", "cut_words")).otherwise(0))
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("of")) & (part == F.col("of_part"))).drop("of", "of_part")
            .withColumn("taken", F.col("whole") * F.col("size") + extra))


def repeated(documents: DataFrame) -> DataFrame:
    """Documents of :func:`with_plan` as often as the mix takes them, to the
    nearest whole copy."""
    copies = F.coalesce(F.round(F.try_divide("taken", "size")), F.lit(0)).cast("int")
    return documents.withColumn("copy", F.explode(F.array_repeat(F.lit(1), copies))).drop("copy")
