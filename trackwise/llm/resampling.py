"""Draws documents that resemble a target collection.

Every text is a bag of word runs, hashed into a fixed number of buckets. A
bucket's gain tells how much more often the target uses it than the documents
do. A text's weight is the sum of its gains, looked up in one array; with a
seeded Gumbel number added, the highest scores are a draw without replacement
in proportion to the texts' likelihood ratios.

The cutoff of the draw is found without sorting all scores: a quantile sketch
proposes a bracket of scores around it, exact counts outside the bracket
confirm or widen it, and only the rows within it are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from trackwise.llm.text import written

BUCKETS = 10_000
#: Longest run of words that counts as a feature.
RUN_WORDS = 3
#: How far the first bracket reaches to both sides, as a share of the rows.
SLACK = 0.005
#: Lower case for A-Z; every other ASCII character but digits separates words.
WORD_BYTES = bytes(c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else c + 32 if 0x41 <= c <= 0x5A else 0x20
                   for c in range(256))
MEASURES = "struct<n_words:bigint,n_features:bigint,weight:bigint>"


def feature_buckets(text: bytes | None) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of one to three words."""
    words = (text or b"").translate(WORD_BYTES).split()
    runs = [map(b" ".join, zip(*(words[k:] for k in range(n)))) for n in range(2, RUN_WORDS + 1)]
    size = sum(max(len(words) - n, 0) for n in range(RUN_WORDS))
    return len(words), np.fromiter(map(zlib.crc32, chain(words, *runs)), np.uint32, size) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of a ``text`` column fall into each bucket. Every
    task adds up its own texts, so only its sums are shuffled."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(feature_buckets(text.as_py())[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    sums = texts.select(F.col("text").cast("binary")).mapInArrow(counted, "bucket long, n long")
    for row in sums.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most BUCKETS rows
        out[row.bucket] = row.n
    return out


def bucket_gains(documents: DataFrame, target: DataFrame) -> np.ndarray:
    """Thousandfold log ratio of each bucket's share in the target to that in
    the documents, smoothed by one, rounded down."""
    own, wanted = bucket_counts(documents).astype(float), bucket_counts(target).astype(float)
    own_total, wanted_total = float(own.sum()), float(wanted.sum())
    return np.array([math.floor(1000 * math.log(
        (t + 1) * (own_total + BUCKETS) / ((s + 1) * (wanted_total + BUCKETS))))
        for s, t in zip(own.tolist(), wanted.tolist(), strict=True)], np.int64)


def measure(text: Column | str, gains: np.ndarray) -> Column:
    """Words, features and weight of a text; all 0 for a null or empty one."""
    lookup = (F.col(text) if isinstance(text, str) else text).cast("binary")

    @F.arrow_udf(MEASURES)
    def measures(texts: pa.Array) -> pa.Array:
        found = [(n, len(b), int(gains[b].sum())) for n, b in (feature_buckets(t.as_py()) for t in texts)]
        columns = zip(*found) if found else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n_words", "n_features", "weight"])
    return measures(lookup)


def gumbel(key: Column | str, seed: int) -> Column:
    """A thousandfold standard Gumbel number, rounded down, fixed by the seed
    and the key; null keys share one."""
    name = (F.col(key) if isinstance(key, str) else key).cast("string")
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(name, F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(2.0 ** 32))))


def ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Adds ``rank`` (from 1) by ``order``. Rows are dealt into ranges and
    numbered there; a range begins after the number of rows before it, one
    small row per range."""
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = written(rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
                       .withColumn("_place", F.monotonically_increasing_id()), "ranked_scores")
    numbered = numbered.withColumn("_range", F.shiftright("_place", 33))
    before = numbered.groupBy("_range").agg(F.count("*").alias("_n")).select("_range", F.coalesce(
        F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    within = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (numbered.join(F.broadcast(before), "_range")
            .withColumn("rank", within + F.col("_before") + 1).drop("_place", "_range", "_before"))


def highest(scored: DataFrame, wanted: int) -> Column:
    """Condition that holds for the ``wanted`` highest rows of a stored table
    ``score, doc_id, row``; ties go to the smaller id, then the smaller row.

    The sketch only proposes the bracket. Whether the cutoff lies within it is
    counted exactly, and the bracket is widened until it does.
    """
    if not wanted:
        return F.lit(False)
    rows, slack = scored.count(), SLACK
    while True:
        share = 1 - wanted / rows
        ends = F.percentile_approx("score", [max(share - slack, 0.0), min(share + slack, 1.0)], 10_000)
        low, high = scored.agg(ends).first()[0]
        above, inside = scored.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < wanted <= above + inside:
            break
        slack *= 4
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")]
    bracket = scored.where(F.col("score").between(low, high)).select("score", "doc_id", "row")
    last = ranked(bracket, order).where(F.col("rank") == wanted - above).first()
    before = F.col("doc_id") < last.doc_id if last.doc_id is not None else F.col("doc_id").isNotNull()
    tied = F.coalesce(before, F.lit(False)) | (F.col("doc_id").eqNullSafe(F.lit(last.doc_id)) & (F.col("row") <= last.row))
    return (F.col("score") > last.score) | ((F.col("score") == last.score) & tied)


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Draws ``percent`` of the documents that have ``min_words`` words.

    ``documents`` has ``doc_id, text``, ``target`` has ``text``; other columns
    are ignored. Returns ``doc_id, n_words, n_features, weight, score, rank``
    for every document; ``rank`` counts the drawn ones from 1 by score, ties by
    id, and is null for the others. A null or empty text has no features and
    weight 0. Repeated rows have equal scores and are drawn one by one; rows
    without an id come last among equal scores. Without target texts, what is
    rare in the documents weighs most.
    """
    gains = bucket_gains(documents, target)
    scored = written(
        documents.select("doc_id", measure("text", gains).alias("m")).select(
            "doc_id", "m.*", (F.col("m.weight") + gumbel("doc_id", seed)).alias("score"),
            F.monotonically_increasing_id().alias("row")), "resampling_scores")
    able = scored.where(F.col("n_words") >= min_words)
    drawn = (F.col("n_words") >= min_words) & highest(able, percent * able.count() // 100)
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")]
    return (ranked(scored.where(drawn), order)
            .unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long"))).drop("row"))
