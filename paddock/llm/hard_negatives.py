"""Hard negatives for contrastive training: near vectors of another label, but not as near as a positive.

Anchors are cut into blocks, and every block meets every band of candidates. The anchors of a block
hang in a spanning tree whose edges are short. When an anchor's inner product with a candidate is
known, that with the next anchor down the tree differs from it by at most the length of the edge
times the length of the candidate. Only candidates whose bounds overlap the window of scores that an
anchor still looks for are scored anew; the others pass their bounds on down the tree.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.sharding import number_rows

BLOCK, BAND, RUN = 1024, 32_768, 1024  # anchors of a block; candidates of a band, and of these taken at once
SPARSE = 0.1  # share of pairs below which they are scored one by one


@dataclass(frozen=True)
class Tree:
    """A spanning tree by levels from the root, with each node's parent and the length of the edge to it."""

    levels: list[np.ndarray]
    parent: np.ndarray
    edge: np.ndarray


def spanning_tree(vectors: np.ndarray) -> Tree:
    """The shortest spanning tree of some vectors, grown from the first one (Prim's algorithm)."""
    count = len(vectors)
    parent, depth = np.zeros(count, dtype=np.int64), np.zeros(count, dtype=np.int64)
    edge = np.linalg.norm(vectors - vectors[0], axis=1)
    outside = np.ones(count, dtype=bool)
    outside[0] = False
    for _ in range(count - 1):
        node = np.argmin(np.where(outside, edge, np.inf))
        outside[node] = False
        depth[node] = depth[parent[node]] + 1
        away = np.linalg.norm(vectors - vectors[node], axis=1)
        nearer = outside & (away < edge)
        parent[nearer], edge[nearer] = node, away[nearer]
    return Tree([np.flatnonzero(depth == d) for d in range(depth.max() + 1)], parent, edge)


def scores_in_windows(tree: Tree, anchors: np.ndarray, candidates: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
    """Inner products of anchors and candidates; those outside an anchor's window may be missing (NaN).

    ``anchors`` and ``candidates`` hold whole numbers, as floats where all products are exact.
    """
    lengths = np.linalg.norm(candidates.astype(float), axis=1)
    slack = 1e-9 * (1 + lengths.max() * np.linalg.norm(anchors.astype(float), axis=1).max())
    low = np.empty((len(anchors), len(candidates)))
    high = np.empty_like(low)
    scores = np.full_like(low, np.nan)
    for depth, nodes in enumerate(tree.levels):
        columns = np.arange(len(candidates))
        if depth:
            reach = tree.edge[nodes, None] * lengths + slack
            low[nodes], high[nodes] = low[tree.parent[nodes]] - reach, high[tree.parent[nodes]] + reach
            open_pairs = (high[nodes] >= lowest[nodes, None]) & (low[nodes] <= highest[nodes, None])
            columns = np.flatnonzero(open_pairs.any(axis=0))
        if not depth or open_pairs[:, columns].sum() > SPARSE * len(nodes) * len(columns):
            at = np.ix_(nodes, columns)
            scores[at] = low[at] = high[at] = anchors[nodes] @ candidates[columns].T
        else:
            a, b = np.nonzero(open_pairs)
            found = np.einsum("ij,ij->i", anchors[nodes[a]], candidates[b])
            scores[nodes[a], b] = low[nodes[a], b] = high[nodes[a], b] = found
    return scores


def best_in_rows(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and column of the k largest finite values of each row, ties to the first, and each row's k-th value."""
    kth = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(scores), -np.inf)
    above = scores > kth[:, None]
    ties = (scores == kth[:, None]) & np.isfinite(scores)
    kept = above | (ties & (np.cumsum(ties, axis=1) <= k - above.sum(axis=1)[:, None]))
    return *np.nonzero(kept), kth


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    filled = np.zeros((len(vectors), size), dtype=np.int64)
    for i, vector in enumerate(vectors):
        filled[i, : len(vector)] = vector
    return filled


def search(anchors: pd.DataFrame, candidates: pd.DataFrame, size: int, k: int, same_label: bool) -> pd.DataFrame:
    """For each window of each anchor the k best candidates of the same label, or of other labels.

    ``anchors`` has vec_id, label, vector, lowest and highest, the last two with one entry for each window;
    ``candidates`` has near_vec_id, near_label and near_vector.
    """
    own, other = _matrix(anchors.vector, size), _matrix(candidates.near_vector, size)
    lengths = np.linalg.norm(other.astype(float), axis=1)
    if lengths.max() * np.linalg.norm(own.astype(float), axis=1).max() < 2.0**52:
        own, other = own.astype(float), other.astype(float)
    tree = spanning_tree(own.astype(float))
    windows = anchors.lowest.map(len).to_numpy()
    shape = len(anchors), max(1, windows.max())
    lowest, highest = np.full(shape, np.inf), np.full(shape, -np.inf)
    for i, (low, high) in enumerate(zip(anchors.lowest, anchors.highest, strict=True)):
        lowest[i, : len(low)], highest[i, : len(high)] = low, high
    ids, labels = candidates.near_vec_id.to_numpy(), candidates.near_label.to_numpy()
    by_length = np.argsort(-lengths, kind="stable")
    found = []
    for first in range(0, len(ids), RUN):
        run = by_length[first : first + RUN]
        run = run[np.argsort(ids[run])]
        scores = scores_in_windows(tree, own, other[run], lowest.min(axis=1), highest.max(axis=1))
        alike = anchors.label.to_numpy()[:, None] == labels[run]
        usable = (alike == same_label) & (anchors.vec_id.to_numpy()[:, None] != ids[run])
        for window in range(shape[1]):
            inside = usable & (scores >= lowest[:, window, None]) & (scores <= highest[:, window, None])
            active = np.flatnonzero(inside.any(axis=1))
            if len(active):
                a, b, kth = best_in_rows(np.where(inside[active], scores[active], -np.inf), k)
                lowest[active, window] = np.maximum(lowest[active, window], kth)
                found.append((active[a], np.full(len(a), window), ids[run[b]], scores[active[a], b].astype(np.int64)))
    if not found:
        return pd.DataFrame({"anchor_id": [], "window": [], "vec_id": [], "score": []})
    of, window, near, score = (np.concatenate(part) for part in zip(*found, strict=True))
    order = np.lexsort((near, -score, window, of))
    group = (of * shape[1] + window)[order]
    best = order[np.arange(len(group)) - np.searchsorted(group, group) < k]
    return pd.DataFrame({"anchor_id": anchors.vec_id.to_numpy()[of[best]], "window": window[best], "vec_id": near[best], "score": score[best]})


def _best(anchors: DataFrame, candidates: DataFrame, bands: int, size: int, k: int, same_label: bool) -> DataFrame:
    """``search`` over all blocks of anchors and all candidates sent to them; ``rank`` counts from 1."""
    # New names keep apart columns that both sides took from the same rows.
    candidates = candidates.select(F.col("block").alias("to_block"), F.col("band").alias("of_band"), *[F.col(c).alias(f"near_{c}") for c in ("vec_id", "label", "vector")])
    every_band = F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band")
    met = anchors.select("*", every_band).groupBy("block", "band").cogroup(candidates.groupBy("to_block", "of_band"))

    def run(own: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        if own.empty or other.empty:
            return pd.DataFrame({"anchor_id": [], "window": [], "vec_id": [], "score": []})
        return search(own, other, size, k, same_label)

    found = met.applyInPandas(run, "anchor_id long, window int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95
) -> DataFrame:
    """Negatives for the best positives of each anchor, by inner product; ties go to the smaller vec_id.

    ``vectors`` holds vec_id, label and vector (array of long); ``is_anchor`` is a condition on vec_id. An
    anchor's positives are its ``positives`` best other vectors of the same label. The negatives of a
    positive are the ``negatives`` best vectors of other labels that score ``lowest`` to ``highest`` percent of it.
    Rows with a null id, label, vector or component take no part; of repeated ids the largest
    row counts. Shorter vectors are filled up with zeros. Scores beyond 2**45 may be off.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    """
    valid = vectors.where("vec_id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    valid = valid.groupBy("vec_id").agg(F.max(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*").checkpoint()
    counts = valid.agg(F.count("*").alias("rows"), F.count_if(F.expr(is_anchor)).alias("anchors"), F.max(F.size("vector")).alias("size")).first()
    size, bands, blocks = max(1, counts["size"] or 0), max(1, math.ceil(counts["rows"] / BAND)), max(1, math.ceil(counts["anchors"] / BLOCK))
    numbered = number_rows(valid.where(is_anchor), "label", "vec_id")
    anchors = numbered.select((F.col("row") / BLOCK).cast("int").alias("block"), "vec_id", "label", "vector").checkpoint()
    dealt = valid.withColumn("band", F.pmod(F.xxhash64("vec_id"), F.lit(bands)).cast("int"))

    everything = [F.array(F.lit(bound).cast("double")).alias(name) for name, bound in (("lowest", "-inf"), ("highest", "inf"))]
    alike = dealt.join(anchors.select("block", "label").distinct(), "label")
    nearest = _best(anchors.select("*", *everything), alike, bands, size, positives, same_label=True)
    chosen = nearest.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives")).checkpoint()

    percent = F.transform("positives", lambda p: p["score"])
    windows = [
        F.transform(percent, lambda p: F.ceil(p * lowest / 100).cast("double")).alias("lowest"),
        F.transform(percent, lambda p: F.floor(p * highest / 100).cast("double")).alias("highest"),
    ]
    searched = anchors.join(chosen.withColumnRenamed("anchor_id", "vec_id"), "vec_id").select("block", "vec_id", "label", "vector", *windows)
    everywhere = dealt.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    found = _best(searched, everywhere, bands, size, negatives, same_label=False)
    return found.join(chosen, "anchor_id").select(
        "anchor_id", F.col("positives")[F.col("window")]["vec_id"].alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("positives")[F.col("window")]["score"].alias("positive_score"), F.col("score").alias("negative_score"),
    )
