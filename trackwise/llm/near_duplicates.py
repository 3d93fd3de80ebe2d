"""Near-duplicate documents by the overlap of their word shingles.

Documents with equal shingle sets are one class from the start. Each class has
a HyperMinHash sketch: its shingle hashes fall into buckets, and a register
holds the leading zeros and a few more bits of each bucket's smallest. Classes
that agree on a band of registers are candidates. Two classes are linked when
their sketches allow it and their full sets confirm it.

Candidates are not compared all with all. Each band's class that shares bands
with the most others, mostly the original of its copies, is compared with the
others first, which joins most near copies. Of classes
that still share a band across components, only those are compared that also
share one of their rarest shingles: sets as similar as asked for must agree
within that part of them. Hence many texts around one common passage are not
compared with each other, and no link that joins two components is missed.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from trackwise.llm.components import components
from trackwise.llm.text import written

#: Bands and registers per band: at a similarity of 0.8, three pairs in a
#: million share no band.
BANDS = 42
BAND_ROWS = 6
REGISTERS = BANDS * BAND_ROWS
MANTISSA_BITS = 10
#: How often registers of different values agree: leading zeros are equal in a
#: third of the cases.
COLLISIONS = 2.0 ** -MANTISSA_BITS / 3
#: Five standard errors of a sketch's estimate.
MARGIN = 0.13
SKETCH = "struct<n_shingles:bigint,set_key:binary,registers:array<smallint>>"


@lru_cache(maxsize=1)
def lenders() -> np.ndarray:
    """For every register, its own random order of the others: an empty
    register borrows from the first one that is filled."""
    return np.random.default_rng(7).permuted(np.tile(np.arange(REGISTERS, dtype=np.int16), (REGISTERS, 1)), axis=1)


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; of a shorter
    text, one for all its words."""
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):  # an order-dependent mix of the words' hashes
        runs = (runs ^ hashes[k:len(words) - width + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    runs *= np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(runs ^ (runs >> np.uint64(32)))


def registers(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty sorted set of hashes."""
    bucket = ((hashes >> np.uint64(32)) * np.uint64(REGISTERS)) >> np.uint64(32)
    filled, first = np.unique(bucket, return_index=True)
    rest = hashes[first] * np.uint64(REGISTERS)  # where in its bucket a hash lies
    part, exponent = np.frexp(rest.astype(float))
    values = ((64 - exponent) << MANTISSA_BITS) | ((2 * part - 1) * 2 ** MANTISSA_BITS).clip(0).astype(np.int64)
    out = np.zeros(REGISTERS, np.int64)
    own = filled.astype(np.int64)
    out[own] = values
    if len(own) < REGISTERS:
        empty = np.setdiff1d(np.arange(REGISTERS), own, assume_unique=True)
        out[empty] = values[lenders()[np.ix_(empty, own)].argmin(axis=1)]
    return out.astype(np.uint16).view(np.int16)


def sketch(text: Column | str, width: int) -> Column:
    """Size, key and registers of a text's shingle set; a text without words
    has size 0 and null registers."""
    @F.arrow_udf(SKETCH)
    def sketches(texts: pa.Array) -> pa.Array:
        sizes, keys, values = [], [], []
        for text in texts:
            hashes = shingle_hashes(split_words(text.as_py()), width)
            sizes.append(len(hashes))
            keys.append(xxhash.xxh3_128_digest(hashes.tobytes()))
            values.append(registers(hashes) if len(hashes) else None)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(values, pa.list_(pa.int16()))],
            names=["n_shingles", "set_key", "registers"])
    return sketches(text)


@lru_cache(maxsize=64)
def shingle_set(text: str, width: int) -> np.ndarray:
    """The whole set of a text, kept for the pairs that follow."""
    return shingle_hashes(split_words(text), width)


def linked(width: int, percent: int) -> Column:
    """Whether texts ``a`` and ``b`` share ``percent`` of their shingles. The
    sketches' estimate, less chance agreement, rules most others out."""
    @F.arrow_udf("boolean")
    def similar(text_a: pa.Array, text_b: pa.Array, registers_a: pa.Array, registers_b: pa.Array) -> pa.Array:
        agree = (registers_a.flatten().to_numpy() == registers_b.flatten().to_numpy()).reshape(-1, REGISTERS).mean(1)
        estimate = (agree - COLLISIONS) / (1 - COLLISIONS)
        out = np.zeros(len(agree), bool)
        for k in np.flatnonzero(estimate >= percent / 100 - MARGIN).tolist():
            a, b = shingle_set(text_a[k].as_py(), width), shingle_set(text_b[k].as_py(), width)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            out[k] = 100 * shared >= percent * (len(a) + len(b) - shared)
        return pa.array(out)
    return similar("text_a", "text_b", "registers_a", "registers_b")


def hashed_shingles(text: Column | str, width: int) -> Column:
    """The distinct shingles of a text as ``array<bigint>``."""
    @F.arrow_udf("array<bigint>")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_hashes(split_words(t.as_py()), width).view(np.int64) for t in texts],
                        pa.list_(pa.int64()))
    return shingles(text)


def rare_pairs(sets: DataFrame, width: int, percent: int) -> DataFrame:
    """``u, n_u, v, n_v``: sets of different roots that share one of their
    rarest shingles. ``sets`` has ``set_key, root, text``.

    Two sets of which ``percent`` is shared have a shingle in common among the
    ``n - ceil(percent * n) + 1`` rarest of either, and of the first they have
    in common, enough must be left in both. Most sets of a shingle may have
    one root; they are not paired with each other.
    """
    shingles = written(sets.select("set_key", "root", hashed_shingles("text", width).alias("shingles")), "open_sets")
    seen = shingles.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("seen"))
    n = F.size("by_rarity")
    rare = (shingles.select("set_key", "root", F.explode("shingles").alias("shingle")).join(seen, "shingle")
            .groupBy("set_key", "root").agg(F.sort_array(F.collect_list(F.struct("seen", "shingle"))).alias("by_rarity"))
            .select("set_key", "root", n.cast("long").alias("n"), F.posexplode(F.slice(
                "by_rarity", F.lit(1), n - F.ceil(n * percent / F.lit(100)).cast("int") + 1)).alias("before", "s"))
            .where("s.seen > 1").select("set_key", "root", "n", (F.col("n") - F.col("before")).alias("left"), "s.shingle"))
    rare = written(rare, "rare_shingles")
    main = (rare.groupBy("shingle", "root").agg(F.count("*").alias("sets"))
            .groupBy("shingle").agg(F.max(F.struct("sets", "root"))["root"].alias("main"), F.count("*").alias("roots"))
            .where("roots > 1").drop("roots"))
    shared = rare.join(main, "shingle")
    u = shared.where("root != main").select("shingle", F.col("set_key").alias("u"), F.col("n").alias("n_u"),
                                            F.col("root").alias("root_u"), F.col("left").alias("left_u"))
    v = shared.select("shingle", F.col("set_key").alias("v"), F.col("n").alias("n_v"), F.col("root").alias("root_v"),
                      F.col("left").alias("left_v"), (F.col("root") == F.col("main")).alias("v_main"))
    enough = (100 + percent) * F.least("left_u", "left_v") >= percent * (F.col("n_u") + F.col("n_v"))
    return (u.join(v, "shingle").where((F.col("root_u") != F.col("root_v")) & enough
                                       & (F.col("v_main") | (F.col("root_u") < F.col("root_v"))))
            .select("u", "n_u", "v", "n_v"))


def group(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, text_key, n_shingles, root, component_id`` for every document.

    ``component_id`` is the smallest id among all documents that links lead to
    from this one. ``n_shingles`` is the number of distinct runs of ``width``
    words; a text with fewer words has one shingle, one without words has none
    and is linked with nothing. Null ids are never the smallest; repeated rows
    are copies of each other. ``text_key`` is a hash of the text and ``root``
    names the group.
    """
    text_key = F.xxhash64("text")
    sketches = written(documents.select("doc_id", text_key.alias("text_key"), sketch("text", width).alias("s"))
                       .select("doc_id", "text_key", "s.*"), "sketches")
    classes = written(sketches.where("n_shingles > 0").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "text_key", "n_shingles", "registers")).alias("first")
    ).select("set_key", "first.*"), "shingle_sets")
    band = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(
        k, F.slice("registers", k * BAND_ROWS + 1, BAND_ROWS)))
    bands = classes.select("set_key", "n_shingles", F.explode(band).alias("band"))
    crowded = bands.groupBy("band").agg(F.count("*").alias("crowd")).where("crowd > 1")
    members = written(bands.join(crowded, "band"), "band_members")
    contents = written(
        documents.select("doc_id", "text", text_key.alias("text_key")).join(
            classes.join(members.select("set_key").distinct(), "set_key", "left_semi")
            .withColumnRenamed("doc_id", "of").withColumnRenamed("text_key", "of_text"),
            F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("of_text")))
        .select("set_key", "text", "registers").dropDuplicates(["set_key"]), "candidate_texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        near = (100 * F.least("n_u", "n_v") >= percent * F.greatest("n_u", "n_v"))
        side = lambda key, end: contents.select(F.col("set_key").alias(key), F.col("text").alias(f"text_{end}"),
                                                F.col("registers").alias(f"registers_{end}"))
        return (pairs.where(near).select("u", "v").distinct().join(side("u", "a"), "u").join(side("v", "b"), "v")
                .where(linked(width, percent)).select("u", "v"))

    weights = members.groupBy("set_key").agg(F.sum("crowd").alias("weight"))
    weighted = members.join(weights, "set_key")
    hubs = weighted.groupBy("band").agg(F.max(F.struct("weight", "set_key", "n_shingles")).alias("hub"))
    to_hub = weighted.join(hubs, "band").where(F.col("set_key") != F.col("hub.set_key")).select(
        F.col("hub.set_key").alias("u"), F.col("hub.n_shingles").alias("n_u"),
        F.col("set_key").alias("v"), F.col("n_shingles").alias("n_v"))
    links = written(confirmed(to_hub), "links")
    rooted = members.select("band", "set_key").join(
        components(links).withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "band", "set_key", F.coalesce("root", "set_key").alias("root"))
    apart = (rooted.groupBy("band").agg(F.min("root").alias("least"), F.max("root").alias("most"))
             .where("least < most").select("band"))
    open_sets = rooted.join(apart, "band").select("set_key", "root").distinct()
    across = rare_pairs(contents.join(open_sets, "set_key"), width, percent)
    roots = components(links.unionByName(written(confirmed(across), "links")))

    classed = sketches.select("doc_id", "text_key", "n_shingles", "set_key").join(
        roots.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "root", F.coalesce("root", "set_key"))
    least = classed.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return classed.join(least, "root", "left").select(
        "doc_id", "text_key", "n_shingles", "root",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest
    id; one without an id only if no other has one. Documents without words
    are linked with nothing and stay. A row that repeats another stays once.
    """
    groups = group(documents, width, percent)
    keys = ["doc_id", "text_key"]
    chosen = (groups.where("n_shingles > 0").groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), *keys)).alias("first")).select("first.*"))
    blank = groups.where("n_shingles = 0").select(F.lit(True).alias("unnamed"), *keys).distinct()
    kept = chosen.unionByName(blank).select(F.col("doc_id").alias("of"), F.col("text_key").alias("of_text"))
    keyed = documents.withColumn("text_key", F.xxhash64("text"))
    return keyed.join(kept, keyed["doc_id"].eqNullSafe(kept["of"]) & (keyed["text_key"] == kept["of_text"]),
                      "left_semi").dropDuplicates(keys).select(*documents.columns)
