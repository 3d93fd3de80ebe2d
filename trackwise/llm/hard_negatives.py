"""Hard negatives for contrastive training, by exact search in cover trees.

An anchor's positives are the rows of its own label that score highest with
it. Its hard negatives score high too, but have another label and stay within
a window below the positive's score.

Candidates are dealt into shards of bounded size. Every shard is one cover
tree: each level covers its rows by balls of a smaller radius. All vectors get
one more component that brings them to the same norm, so a ball is a cap on a
sphere and its radius bounds the inner products of all rows in it, from above
and from below. A search leaves out nodes whose bounds lie outside the window,
takes the remaining leaves best first and scores their rows exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from trackwise.llm.text import written
from trackwise.llm.top_k import EXACT, LONG, matrix

SHARD_ROWS = 2048
LEAF_ROWS = 64
#: Searches that meet a shard at once.
BLOCK_ROWS = 4096
#: How much a level's balls are smaller than those above.
SHRINK = 0.7


@dataclass
class Level:
    """Nodes of one depth: centre row and covering angle of each, and the node
    above it. Leaves have their rows."""
    centers: np.ndarray
    angles: np.ndarray
    parents: np.ndarray
    leaves: list[np.ndarray | None]


class CoverTree:
    """The tree over the rows of ``points``."""

    def __init__(self, points: np.ndarray):
        self.points = points.astype(float)
        square = (self.points ** 2).sum(1)
        self.norm = float(np.sqrt(square.max(initial=0)))
        lifted = np.column_stack([self.points, np.sqrt(np.maximum(self.norm ** 2 - square, 0))])
        cosines = lifted @ lifted.T / (self.norm ** 2 or 1)
        self.apart = np.arccos(np.clip(cosines, -1, 1), out=cosines)
        self.levels: list[Level] = []
        nodes = [(np.arange(len(points)), np.pi, -1)]
        while nodes:
            nodes = self.add_level(nodes)
        del self.apart

    def add_level(self, nodes: list[tuple[np.ndarray, float, int]]) -> list[tuple[np.ndarray, float, int]]:
        """Stores the nodes (rows, allowed angle, parent) and returns the next
        level's. Balls of few rows are kept together in common leaves."""
        centers, angles, leaves, below = [], [], [], []
        for k, (rows, allowed, _) in enumerate(nodes):
            center = rows[0]
            angle = float(self.apart[center, rows].max())
            centers.append(center)
            angles.append(angle)
            if len(rows) <= LEAF_ROWS:
                leaves.append(rows)
                continue
            leaves.append(None)
            radius = min(allowed, angle) * SHRINK
            left, few = rows, []
            while len(left):
                near = self.apart[left[0], left] <= radius
                near[0] = True
                own, left = left[near], left[~near]
                if len(own) < LEAF_ROWS // 2:
                    few.append(own)
                elif len(own) == len(rows):  # equal vectors: no radius parts them
                    few = [own]
                else:
                    below.append((own, radius, k))
            rest = np.concatenate(few) if few else rows[:0]
            below += [(rest[i:i + LEAF_ROWS], radius, k) for i in range(0, len(rest), LEAF_ROWS)]
        self.levels.append(Level(np.array(centers), np.array(angles), np.array([n[2] for n in nodes]), leaves))
        return below

    def open_leaves(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """For every query and leaf the largest possible score, ``-inf`` where
        no row of the leaf can score from ``low`` to ``high``."""
        length = np.sqrt((queries ** 2).sum(1))
        scale = np.maximum(length * self.norm, 1e-300)[:, None]
        spare = 1e-6 * scale + 1e-6  # rounding of the angles
        alive, bounds, leaves = np.ones((len(queries), 1), bool), [], []
        for depth, level in enumerate(self.levels):
            angle = np.arccos(np.clip(queries @ self.points[level.centers].T / scale, -1, 1))
            most = scale * np.cos(np.maximum(angle - level.angles, 0)) + spare
            least = scale * np.cos(np.minimum(angle + level.angles, np.pi)) - spare
            above = alive[:, level.parents] if depth else alive
            alive = above & (most >= low[:, None]) & (least <= high[:, None])
            ends = [k for k, rows in enumerate(level.leaves) if rows is not None]
            bounds.append(np.where(alive[:, ends], most[:, ends], -np.inf))
            leaves += [level.leaves[k] for k in ends]
        return np.concatenate(bounds, axis=1), leaves


def search(shard: pd.DataFrame, asked: pd.DataFrame, k: int, same_label: bool) -> pd.DataFrame:
    """The ``k`` best rows of one shard for every search in ``asked``."""
    if shard.empty or asked.empty:
        return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("search", "id", "score")})
    width = max(map(len, (*shard["vector"], *asked["vector"])))
    fit = lambda column: np.pad(m := matrix(column), ((0, 0), (0, width - m.shape[1])))
    points, queries = fit(shard["vector"]), fit(asked["vector"])
    size = lambda a: float(np.abs(a.astype(float)).max(initial=0))
    exact = width * size(points) * size(queries) < EXACT
    numbers = (lambda a: a.astype(float)) if exact else (lambda a: a.astype(object))
    tree = CoverTree(points)
    low, high = (asked[c].to_numpy(float) for c in ("low", "high"))
    bounds, leaves = tree.open_leaves(queries.astype(float), low, high)
    own, exactly = numbers(points), numbers(queries)
    ids, labels = shard["id"].to_numpy(), shard["label"].to_numpy()
    wanted_label, self_id = asked["label"].to_numpy(), asked["query_id"].to_numpy()
    scores = np.full((len(asked), k), -np.inf, own.dtype)
    found = np.zeros((len(asked), k), np.int64)
    order = np.argsort(-bounds, axis=1, kind="stable")
    each = np.arange(len(asked))
    for step in range(order.shape[1]):
        leaf = order[:, step]
        bound = bounds[each, leaf]
        going = (bound > -np.inf) & (bound >= scores[:, -1])
        if not going.any():
            break
        for n in np.unique(leaf[going]):
            q, rows = np.flatnonzero(going & (leaf == n)), leaves[n]
            new = exactly[q] @ own[rows].T
            fits = (labels[rows] == wanted_label[q, None]) == same_label
            fits &= (ids[rows] != self_id[q, None]) & (new >= low[q, None]) & (new <= high[q, None])
            new = np.where(fits, new, -np.inf)
            all_scores = np.concatenate([scores[q], new], axis=1)
            all_ids = np.concatenate([found[q], np.broadcast_to(ids[rows], new.shape)], axis=1)
            best = np.lexsort((all_ids, -all_scores), axis=-1)[:, :k]
            scores[q], found[q] = (np.take_along_axis(a, best, axis=1) for a in (all_scores, all_ids))
    row, place = np.nonzero(scores > -np.inf)
    return pd.DataFrame({"search": asked["search"].to_numpy()[row], "id": found[row, place],
                         "score": [int(min(max(s, LONG.min), LONG.max)) for s in scores[row, place]]})


def best_rows(vectors: DataFrame, searches: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``search, id, score, rank``: the ``k`` best of all ``vectors`` (``id,
    label, vector``) for each of ``searches`` (``search, query_id, label,
    vector, low, high``), ties to the smaller id. Every block of searches
    meets every shard once."""
    shards = -(-vectors.count() // SHARD_ROWS) or 1
    blocks = -(-searches.count() // BLOCK_ROWS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = (vectors.withColumn("shard", F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).cast("int"))
             .withColumn("block", every(blocks)).groupBy("shard", "block"))
    asked = (searches.withColumn("block", F.pmod(F.xxhash64("search"), F.lit(blocks)).cast("int"))
             .withColumn("shard", every(shards)).groupBy("shard", "block"))
    found = dealt.cogroup(asked).applyInPandas(
        lambda rows, queries: search(rows, queries, k, same_label), "search long, id long, score long")
    best = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
         window: tuple[int, int] = (50, 95)) -> DataFrame:
    """Hard negatives of every anchor and positive.

    ``vectors`` has ``id long, label, vector array<long>``; rows with a null in
    one of them take no part. An anchor's positives are its ``positives`` best
    other rows of the same label, by inner product. Its negatives for one are
    the ``negatives`` best rows of other labels whose score is ``window``
    percent of the positive's. Ties go to the smaller id. Rows that repeat an
    anchor are one anchor; repeated candidates count each. Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; no row where nothing lies within the window, as for
    every positive with a negative score.
    """
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
    vectors = vectors.where(usable).select("id", "label", "vector")
    anchors = written(vectors.where(is_anchor).distinct()
                      .withColumn("anchor", F.monotonically_increasing_id()), "anchors")
    whole = [F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")]
    near = best_rows(vectors, anchors.select(F.col("anchor").alias("search"), F.col("id").alias("query_id"),
                                             "label", "vector", *whole), positives, True)
    pairs = written(near.withColumnRenamed("search", "anchor").select(
        "anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        .join(anchors, "anchor").withColumn("search", F.monotonically_increasing_id()), "positives")
    ends = [(F.col("positive_score") * percent / F.lit(100.0)).alias(name)
            for name, percent in zip(("low", "high"), window, strict=True)]
    hard = best_rows(vectors, pairs.select("search", F.col("id").alias("query_id"), "label", "vector", *ends),
                     negatives, False)
    return (hard.withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
            .join(pairs.select("search", F.col("id").alias("anchor_id"), "positive_id", "positive_score"), "search")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
