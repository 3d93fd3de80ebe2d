"""Exact search for the vectors with the largest inner product, by KD-trees.

Vectors are dealt into shards of bounded size. Each shard is one KD-tree:
median cuts of the widest component down to leaves with tight bounding boxes.
Queries are packed into blocks, and each block meets each shard once. A query
takes a shard's leaves best first, by the largest product its box allows, and
stops when that falls below its k-th best score so far. That score carries
over from shard to shard within a task.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

SHARD_ROWS = 8192
LEAF_ROWS = 256
BLOCK_QUERIES = 256
#: Whole numbers up to this size are exact as doubles.
EXACT = 2.0 ** 53
LONG = np.iinfo(np.int64)


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component as ``array<long>``; null for a
    vector that is null or empty or holds a null or non-finite component."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite & (F.size(vector) > 0), F.transform(
        vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of exact numbers; shorter ones are filled with zeros."""
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)), np.int64)
    for k, v in enumerate(vectors):
        out[k, :len(v)] = v
    return out


def cut(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Leaves of the KD-tree over ``rows`` of ``points``."""
    if len(rows) <= LEAF_ROWS:
        return [rows]
    own = points[rows]
    widest = (own.max(0).astype(float) - own.min(0)).argmax()
    order = np.argpartition(own[:, widest], len(rows) // 2)
    return cut(points, rows[order[:len(rows) // 2]]) + cut(points, rows[order[len(rows) // 2:]])


def build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    points, ids = matrix(rows["vector"]), rows["id"].to_numpy()
    leaves = cut(points, np.arange(len(ids)))
    tree = {
        "low": np.array([points[r].min(0) for r in leaves]), "high": np.array([points[r].max(0) for r in leaves]),
        "leaves": [(ids[r], points[r]) for r in leaves],
    }
    return pd.DataFrame({"shard": rows["shard"].iloc[:1], "tree": [pickle.dumps(tree)]})


def pack_queries(rows: pd.DataFrame) -> pd.DataFrame:
    block = (rows["query"].to_numpy(), rows["id"].to_numpy(), matrix(rows["vector"]))
    return pd.DataFrame({"block": rows["block"].iloc[:1], "queries": [pickle.dumps(block)]})


def search_shard(tree: dict, ids: np.ndarray, queries: np.ndarray, k: int,
                 floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best of one shard as arrays of scores and ids, and
    whether each place is filled. ``floor`` holds the scores below which a
    query needs no more candidates."""
    width = max(queries.shape[1], tree["low"].shape[1])
    size = lambda a: float(np.abs(a.astype(float)).max(initial=0))
    exact = width * size(queries) * max(size(tree["low"]), size(tree["high"])) < EXACT
    fit = lambda a: np.pad(a, ((0, 0), (0, width - a.shape[1]))).astype(float if exact else object)
    q, low, high = fit(queries), fit(tree["low"]), fit(tree["high"])
    most = np.where(q > 0, q, 0) @ high.T + np.where(q < 0, q, 0) @ low.T
    order = np.argsort(-most, axis=1, kind="stable")
    scores = np.full((len(q), k), -np.inf, q.dtype)
    found = np.zeros((len(q), k), np.int64)
    filled = np.zeros((len(q), k), bool)
    points = [fit(p) for _, p in tree["leaves"]]
    floor = floor.astype(q.dtype)
    for step in range(order.shape[1]):
        leaf = order[:, step]
        wanted = most[np.arange(len(q)), leaf] >= np.maximum(floor, scores[:, -1])
        if not wanted.any():
            break
        for n in np.unique(leaf[wanted]):
            own = np.flatnonzero(wanted & (leaf == n))
            leaf_ids = tree["leaves"][n][0]
            there = leaf_ids[None, :] != ids[own, None]
            new = np.where(there, q[own] @ points[n].T, -np.inf)
            all_scores = np.concatenate([scores[own], new], axis=1)
            all_ids = np.concatenate([found[own], np.broadcast_to(leaf_ids, new.shape)], axis=1)
            all_filled = np.concatenate([filled[own], there], axis=1)
            best = np.lexsort((all_ids, -all_scores), axis=-1)[:, :k]
            scores[own], found[own], filled[own] = (
                np.take_along_axis(a, best, axis=1) for a in (all_scores, all_ids, all_filled))
    return scores, found, filled


def search(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` best candidates, ties to the smaller id.

    Both frames have ``id long, vector array<long>``. Rows with a null id or
    vector take no part, nor do candidates with the query's own id; repeated
    candidates count each, repeated queries once. Returns ``query_id, rank,
    id, score``; fewer than ``k`` rows if there are fewer candidates. Scores
    beyond a 64-bit number are cut to its limits.
    """
    usable = F.col("id").isNotNull() & F.col("vector").isNotNull()
    vectors, queries = vectors.select("id", "vector").where(usable), queries.select("id", "vector").where(usable)
    shards = -(-vectors.count() // SHARD_ROWS) or 1
    queries = queries.distinct()
    blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    trees = (vectors.withColumn("shard", F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).cast("int"))
             .groupBy("shard").applyInPandas(build_shard, "shard int, tree binary"))
    packed = (queries.withColumn("query", F.xxhash64("id", "vector"))
              .withColumn("block", F.pmod("query", F.lit(blocks)).cast("int"))
              .groupBy("block").applyInPandas(pack_queries, "block int, queries binary"))
    pairs = (trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .join(packed, "block").repartition("block", "shard"))

    def best_of_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        floors: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, tree, queries in zip(batch["block"], batch["tree"], batch["queries"], strict=True):
                query, ids, points = pickle.loads(queries)
                floor = floors.get(block, np.full(len(ids), -np.inf))
                scores, found, filled = search_shard(pickle.loads(tree), ids, points, k, floor)
                floors[block] = np.maximum(floor, scores[:, -1].astype(float))
                row, place = np.nonzero(filled)
                own = [int(min(max(s, LONG.min), LONG.max)) for s in scores[row, place]]
                yield pd.DataFrame({"query": query[row], "query_id": ids[row], "id": found[row, place], "score": own})

    best = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "id")
    return (pairs.mapInPandas(best_of_shards, "query long, query_id long, id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
