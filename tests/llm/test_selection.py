"""Resampling, repeated passages and hard negatives against brute-force
versions, on stored and made-up rows."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest

from trackwise.llm import hard_negatives, jobs, repeated_passages, resampling


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def stored(spark, tables, name):
    return spark.read.parquet(f"{tables}/{name}.parquet").collect()


def same(rows, expected):
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, expected))


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def drawn(documents, target, percent, min_words):
    own = collections.Counter(b for _, text in documents for b in features(text)[1])
    wanted = collections.Counter(b for text in target for b in features(text)[1])
    total, goal = own.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (total + 10_000) / ((own[b] + 1) * (goal + 10_000))))
    rows = []
    for doc_id, text in documents:
        n, found = features(text)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        rows.append((doc_id, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    best = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    best = best[:percent * len(best) // 100]
    left = collections.Counter(best)
    ranks = collections.defaultdict(list)
    for k, r in enumerate(best, 1):
        ranks[r].append(k)
    out = []
    for r in rows:
        out.append((*r, ranks[r].pop(0) if left[r] > 0 else None))
        left[r] -= 1
    return out


def test_draw_equals_full_sort(spark, tables):
    documents = [(d.doc_id, d.text) for d in stored(spark, tables, "documents")]
    expected = drawn(documents, [b.text for b in stored(spark, tables, "benchmark")], 5, 20)
    same(jobs.benchmark_like_documents(spark, tables).collect(), [(r[0], *r[2:]) for r in expected])


@pytest.mark.parametrize("percent", [0, 1, 50, 100])
def test_draw_with_ties_and_odd_rows(spark, percent):
    texts = ["same words again and again", None, "", "Ein Wort", "x" * 5000, "same words again and again"]
    rows = [(k % 40 if k % 11 else None, texts[k % 6]) for k in range(200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as score", "2 as row", "3 as rank")
    target = spark.createDataFrame([("words again",)], "text string")
    got = resampling.resample(documents, target, percent, min_words=2).collect()
    same(got, drawn(rows, ["words again"], percent, 2))


def test_resampling_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(documents, documents).collect() == []


def without_repeats(documents, width):
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in documents]
    seen = collections.Counter(tuple(w[i:i + width]) for w in split for i in range(len(w) - width + 1))
    out = []
    for (doc_id, _), words in zip(documents, split):
        gone = {j for i in range(len(words) - width + 1) if seen[tuple(words[i:i + width])] > 1 for j in range(i, i + width)}
        out.append((doc_id, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return out


def test_repeats_removed_from_stored_texts(spark, tables):
    expected = without_repeats([(d.doc_id, d.text) for d in stored(spark, tables, "documents")], 35)
    assert any(r[2] for r in expected)
    same(jobs.texts_without_repeats(spark, tables).collect(),
         [(*r[:3], hashlib.sha256(r[3].encode()).hexdigest()) for r in expected])


@pytest.mark.parametrize("width, group_suffixes", [(12, 200_000), (12, 5), (3, 40)])
def test_repeats_in_random_texts(spark, monkeypatch, width, group_suffixes):
    """Groups of very few suffixes need long prefixes and meet windows that
    are too common for a group."""
    rng = random.Random(width)
    passages = [" ".join(rng.choice("abc") for _ in range(30)) for _ in range(4)]
    texts = ["\n".join(rng.choice([*passages, " ".join(rng.choice("abcdefghijkl") for _ in range(20))])
                       for _ in range(rng.randrange(5))) for _ in range(300)]
    rows = [*enumerate(texts), (7, texts[7]), (None, texts[8]), (1000, None), (1001, " \t"), (1002, "a " * 3000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 as text_key", "1 as repeats")
    monkeypatch.setattr(repeated_passages, "GROUP_SUFFIXES", group_suffixes)
    monkeypatch.setattr(repeated_passages, "PLAN_SHARE", 0.5)
    found = repeated_passages.find_repeats(documents, width)
    got = found.select("doc_id", "text", repeated_passages.without("text", "repeats").alias("kept")).collect()
    same([(r.doc_id, r.kept) for r in got], [(r[0], r[3]) for r in without_repeats(rows, width)])


def test_repeats_of_empty_table(spark):
    assert repeated_passages.find_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def mined(rows, is_anchor, positives=5, negatives=3):
    out = set()
    for a, label, v in [r for r in rows if is_anchor(r[0])]:
        scored = sorted((-int(np.dot(v, w)), i, other) for i, other, w in rows if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [(n, j) for n, j, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p]
            out |= {(a, i, k, j, -p, -n) for k, (n, j) in enumerate(fit[:negatives], 1)}
    return out


def test_hard_negatives_of_stored_vectors(spark, tables):
    rows = []
    for e in stored(spark, tables, "embeddings"):
        if e.label is not None and e.embedding and all(x is not None and math.isfinite(x) for x in e.embedding):
            rows.append((e.vec_id, (e.label + 1) % 10 if e.vec_id % 7 == 0 else e.label,
                         [math.floor(256 * x) for x in e.embedding]))
    got = jobs.hard_negative_pairs(spark, tables).collect()
    assert got and set(map(tuple, got)) == mined(rows, lambda i: i % 50 == 0)


def test_hard_negatives_with_clusters_ties_and_equal_vectors(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 700)
    rng = np.random.default_rng(3)
    centers = rng.integers(-40, 40, (6, 5))
    rows = [(i, int(rng.integers(3)), (centers[i % 6] + rng.integers(-3, 4, 5) * (i % 4 > 0)).tolist()) for i in range(1500)]
    rows += [(2000, 1, [0] * 5), (2001, 2, [0] * 5)]
    vectors = spark.createDataFrame([*rows, (None, 1, [1] * 5), (5000, None, [1] * 5), (5001, 1, None)],
                                    "id long, label int, vector array<long>").selectExpr("*", "1 as search")
    got = hard_negatives.mine(vectors, vectors["id"] % 50 == 0).collect()
    assert set(map(tuple, got)) == mined(rows, lambda i: i % 50 == 0)
    assert len(got) == len(set(got))


def test_cover_tree_bounds_hold_every_row():
    rng = np.random.default_rng(5)
    points = rng.normal(size=(900, 6)) * 100 * rng.random((900, 1)) + rng.choice([0, 300], (900, 1))
    tree = hard_negatives.CoverTree(points)
    queries = rng.normal(size=(20, 6))
    low, high = np.full(20, 50.0), np.full(20, 400.0)
    bounds, leaves = tree.open_leaves(queries, low, high)
    assert sorted(np.concatenate(leaves)) == list(range(900))
    for k, rows in enumerate(leaves):
        scores = queries @ points[rows].T
        fits = (scores >= 50) & (scores <= 400)
        assert (np.where(fits, scores, -np.inf).max(axis=1) <= bounds[:, k]).all()
    assert np.isinf(bounds).any()


def test_hard_negatives_of_empty_table(spark):
    vectors = spark.createDataFrame([], "id long, label int, vector array<long>")
    assert hard_negatives.mine(vectors, vectors["id"] > 0).collect() == []


def test_empty_shard():
    rows = pd.DataFrame({"id": [], "label": [], "vector": []})
    assert hard_negatives.search(rows, rows, 3, True).empty
