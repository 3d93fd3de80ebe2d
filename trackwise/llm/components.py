"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from trackwise.llm.text import written


def _with_least(links: DataFrame) -> DataFrame:
    """Links ``u, v`` with ``m``: the least of ``u`` and all its neighbours.
    The minimum is taken before the join, so a node with very many links is
    split between tasks."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(least, "u")


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``u, v``), where ``root``
    is the least node of its component.

    Alternately hangs every node's larger neighbours, then its smaller ones,
    on the least node it knows of, until only stars around the roots are left.
    Each step is written to the shared folder.
    """
    def forward(df: DataFrame) -> DataFrame:
        return df.where(F.col("u") != F.col("v")).select(
            F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()

    now = written(forward(links), "components")
    before = None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _with_least(both).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        smaller = _with_least(forward(larger))
        now = written(forward(smaller.select(F.col("v").alias("u"), F.col("m").alias("v"))
                              .unionByName(smaller.select("u", F.col("m").alias("v")))), "components")
        state = tuple(now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if state == before:
            break
        before = state
    return now.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        now.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
