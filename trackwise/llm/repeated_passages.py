"""Passages that stand in more than one place of a corpus, word for word.

A window of ``width`` words is a repeat if the same words start anywhere else.
Windows are found as the deep internal nodes of suffix trees:

1. Every window names its *seed*, the run of a few words in it with the least
   hash. Equal windows have equal seeds, and neighbouring windows mostly share
   one, so a few seeds per hundred words are counted to rule out nearly all
   text that repeats nothing.
2. The suffixes that remain are dealt by a prefix into groups that fit into
   memory. The prefix has ``SEED_WORDS`` words; one that begins too many
   suffixes is lengthened to the whole window. A window that alone is too
   common for a group is a repeat for certain and needs no tree.
3. Each group's suffixes are sorted, which lays out the leaves of its trees.
   Leaves next to each other with ``width`` words in common lie under one
   internal node of that depth.

Equal texts are one text from the start, and repeats within a text are found
there, so no group gathers the copies of anything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from trackwise.llm.text import written

SEED_WORDS = 8
#: Suffixes per group, about.
GROUP_SUFFIXES = 200_000
#: Share of the texts that shows which prefixes are too common. It decides how
#: suffixes are dealt, never what is found.
PLAN_SHARE = 0.02
#: Longest table of common prefixes that is sent to every task.
BROADCAST_ROWS = 1_000_000
SUFFIX = "text_no long, at int, head long, tail long"
SPANS = "array<struct<start:int,stop:int>>"
#: An odd number and its inverse, modulo 2 to the power of 64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def split_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space."""
    return (text or b"").split()


def run_hashes(words: np.ndarray, first: int, width: int, runs: int) -> np.ndarray:
    """Hashes of ``runs`` runs of ``width`` words, the first of which begins at
    word ``first``."""
    own = words[first:first + runs + width - 1]
    powers = lambda base: np.concatenate([np.ones(1, np.uint64), np.full(max(len(own) - 1, 0), base, np.uint64)]).cumprod()
    sums = np.concatenate([np.zeros(1, np.uint64), (own * powers(BASE)[:len(own)]).cumsum()])
    out = (sums[width:] - sums[:-width]) * powers(INVERSE)[:runs]
    out = (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))


def hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def extremes(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values, from
    running extremes to both ends of blocks of that size."""
    blocks = np.concatenate([values, np.repeat(values[-1:], -len(values) % width)]).reshape(-1, width)
    onward = pick.accumulate(blocks, axis=1).ravel()
    back = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return pick(back[:count], onward[width - 1:width - 1 + count])


def seeds(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's seeds, one for each place, and the one that every
    window names. The text has at least ``width`` words."""
    short = min(SEED_WORDS, width)
    runs = run_hashes(words, 0, short, len(words) - short + 1)
    choices = width - short + 1
    named = extremes(runs, choices, np.minimum)
    around = np.concatenate([np.zeros(choices - 1, np.uint64), named, np.zeros(choices - 1, np.uint64)])
    return runs[runs == extremes(around, choices, np.maximum)], named


def labels(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Every window as two hashes: of its prefix and of the words after it."""
    short, count = min(SEED_WORDS, width), len(words) - width + 1
    rest = run_hashes(words, short, width - short, count) if width > short else np.zeros(count, np.uint64)
    return run_hashes(words, 0, short, count), rest


def first_places(head: np.ndarray, tail: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of every distinct window, and whether each window stands more
    than once in the text."""
    _, first, of, seen = np.unique(head * np.uint64(BASE) + tail, return_index=True, return_inverse=True, return_counts=True)
    return np.sort(first), seen[of] > 1


def seed_hashes(text: Column, width: int) -> Column:
    """Word count and seeds of a text; a text below ``width`` words has none."""
    @F.arrow_udf("struct<n_words:bigint,seeds:array<bigint>>")
    def found(texts: pa.Array) -> pa.Array:
        sizes, own = [], []
        for text in texts:
            words = split_words(text.as_py())
            sizes.append(len(words))
            own.append(seeds(hashed(words), width)[0].view(np.int64) if len(words) >= width else [])
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(own, pa.list_(pa.int64()))],
                                          ["n_words", "seeds"])
    return found(text.cast("binary"))


def suffixes(texts: DataFrame, width: int) -> DataFrame:
    """``text_no, at, head, tail``: one suffix for every distinct window that
    names one of the text's seeds in ``common``."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for no, text, common in zip(*batch.columns, strict=True):
                words = hashed(split_words(text.as_py()))
                head, tail = labels(words, width)
                at, _ = first_places(head, tail)
                at = at[np.isin(seeds(words, width)[1][at], common.values.to_numpy().view(np.uint64))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), no.as_py())), pa.array(at.astype(np.int32)),
                     pa.array(head[at].view(np.int64)), pa.array(tail[at].view(np.int64))],
                    ["text_no", "at", "head", "tail"])
    return texts.select("text_no", F.col("text").cast("binary"), "common").mapInArrow(found, SUFFIX)


def deep_nodes(group: pa.Table) -> pa.Table:
    """``text_no, at``: places of a group's suffixes that share all words of
    their window with another one, or are known to."""
    text_no, at, head, tail = (group.column(c).to_numpy() for c in ("text_no", "at", "head", "tail"))
    leaves = np.lexsort((tail, head))
    same = (head[leaves[1:]] == head[leaves[:-1]]) & (tail[leaves[1:]] == tail[leaves[:-1]])
    inner = group.column("known").to_numpy()[leaves].astype(bool)
    inner[1:] |= same
    inner[:-1] |= same
    return group.select(["text_no", "at"]).take(pa.array(leaves[inner]))


def joined_small(rows: DataFrame, common: DataFrame, keys: list[str]) -> DataFrame:
    """Left join with a stored table, sent to every task while it is short."""
    return rows.join(F.broadcast(common) if common.count() <= BROADCAST_ROWS else common, keys, "left")


def repeated_places(texts: DataFrame, width: int) -> DataFrame:
    """``text_no, at`` of every repeated window, for ``text_no, text, n_words,
    common``. A text may come in several rows."""
    most = max(GROUP_SUFFIXES * PLAN_SHARE, 2)
    sample = suffixes(texts.sample(PLAN_SHARE, seed=1), width)
    windows = written(sample.groupBy("head", "tail").agg(F.count("*").alias("n")), "window_sample")
    heads = written(windows.groupBy("head").agg(F.sum("n").alias("n")).where(F.col("n") > most)
                    .select("head", F.lit(True).alias("long_prefix")), "common_prefixes")
    sure = written(windows.where(F.col("n") > most).select("head", "tail", F.lit(True).alias("sure")), "common_windows")
    groups = 1 + (texts.agg(F.sum("n_words")).first()[0] or 0) // GROUP_SUFFIXES
    prefix = (F.when(F.col("sure"), F.xxhash64("text_no", "at"))
              .when(F.col("long_prefix"), F.xxhash64("head", "tail")).otherwise(F.xxhash64("head")))
    dealt = joined_small(joined_small(suffixes(texts, width), heads, ["head"]), sure, ["head", "tail"])
    return (dealt.select("text_no", "at", "head", "tail", F.coalesce("sure", F.lit(False)).alias("known"),
                         F.pmod(prefix, F.lit(groups)).alias("group"))
            .groupBy("group").applyInArrow(deep_nodes, "text_no long, at int"))


def covered(text: Column, repeats: Column, width: int) -> Column:
    """Spans of words that repeated windows cover: those whose places are
    given, wherever in the text they stand again, and those that stand twice
    in the text itself."""
    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, places, strict=True):
            words = hashed(split_words(text.as_py()))
            _, starts = first_places(*labels(words, width))
            starts[own.values.to_numpy() if own.is_valid else []] = True
            change = np.zeros(len(words) + 1, np.int64)
            change[:len(starts)] += starts
            change[width:width + len(starts)] -= starts
            edge = np.diff(np.concatenate([[0], change.cumsum() > 0]).astype(np.int8))
            out.append([{"start": a, "stop": b} for a, b in zip(
                np.flatnonzero(edge > 0).tolist(), np.flatnonzero(edge < 0).tolist(), strict=True)])
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))
    return spans(text.cast("binary"), repeats)


def find_repeats(documents: DataFrame, width: int = 35) -> DataFrame:
    """``doc_id, text, repeats`` for every document.

    ``repeats`` are the spans of words (``start`` up to ``stop``, from 0) that
    lie in a window of ``width`` words which also starts elsewhere, in the same
    document or another; empty if there are none. A null, empty or short text
    repeats nothing. Repeated rows and equal texts repeat each other entirely.
    Other columns are ignored.
    """
    documents = documents.select("doc_id", "text", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_key"))
    scanned = documents.select("doc_id", "text_key", seed_hashes(F.col("text"), width).alias("s")).select(
        "doc_id", "text_key", "s.*").where(F.col("n_words") >= width)
    classes = written(scanned.groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.any_value("n_words").alias("n_words"),
        F.any_value("seeds").alias("seeds")).withColumn("text_no", F.monotonically_increasing_id()), "texts")
    seed = classes.select("text_no", F.explode("seeds").alias("seed"))
    common = written(seed.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed"), "common_seeds")
    open_seeds = seed.join(common, "seed").groupBy("text_no").agg(F.collect_set("seed").alias("common"))
    wanted = written(classes.join(open_seeds, "text_no").select(
        "text_no", "n_words", "common", F.col("doc_id").alias("of"), F.col("text_key").alias("of_key")), "open_texts")
    texts = written(
        documents.join(wanted, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("of_key")))
        .select("text_no", "text", "n_words", "common"), "open_contents")

    places = repeated_places(texts, width).groupBy("text_no").agg(F.collect_list("at").alias("places"))
    spans = texts.join(places, "text_no", "left").select(
        "text_no", covered(F.col("text"), F.col("places"), width).alias("spans"))
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("n_words").cast("int").alias("stop")))
    changed = written(
        classes.select("text_key", "text_no", "copies", "n_words").join(spans, "text_no", "left")
        .select("text_key", F.when(F.col("copies") > 1, whole).otherwise(F.col("spans")).alias("repeats"))
        .where(F.size("repeats") > 0).dropDuplicates(["text_key"]), "repeats")
    return documents.join(changed, "text_key", "left").select(
        "doc_id", "text", F.coalesce("repeats", F.array().cast(SPANS)).alias("repeats"))


def without(text: Column | str, spans: Column | str) -> Column:
    """The words of a text outside ``spans``, joined by one space."""
    @F.arrow_udf("string")
    def kept(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, spans, strict=True):
            words = split_words(text.as_py())
            for span in reversed(own.as_py() or []):
                del words[span["start"]:span["stop"]]
            out.append(b" ".join(words))
        return pa.array(out, pa.binary()).cast(pa.string())
    return kept((F.col(text) if isinstance(text, str) else text).cast("binary"), spans)
