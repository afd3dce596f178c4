"""Exact search for the largest inner products of integer vectors.

Candidates are sorted by falling length and cut into bands, and queries are dealt into blocks, so memory
is bounded however many vectors there are. Every block meets the band of the longest vectors first. Each
query's k-th best score there is a floor: a block then meets only the bands whose length lets one of its
queries reach its floor, and starts there from its floors. Within a band the vectors are taken in
runs from long to short. A rotation along the singular vectors of all candidates gathers most of a
vector's weight in its first components. The inner product over these, plus the product of the
remaining lengths (the Cauchy-Schwarz inequality), bounds the score from above, and only pairs
whose bound reaches a query's best scores so far are worked out in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.sharding import number_rows

BAND, RUN, QUERIES = 4096, 512, 1024
_PACKED = "ids binary, vectors binary"


def _packed(rows: DataFrame, key: str, size: int) -> DataFrame:
    """One row for each value of ``key``, with its ids and vectors as arrays of 64-bit integers."""

    def run(group: tuple[int], frame: pd.DataFrame) -> pd.DataFrame:
        vectors = np.zeros((len(frame), size), dtype=np.int64)
        for i, v in enumerate(frame.vector):
            vectors[i, : len(v)] = v
        return pd.DataFrame({key: [group[0]], "ids": [frame.vec_id.to_numpy(np.int64).tobytes()], "vectors": [vectors.tobytes()]})

    return rows.select(key, "vec_id", "vector").groupBy(key).applyInPandas(run, f"{key} long, {_PACKED}")


def _unpack(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, dtype=np.int64)
    return numbers, np.frombuffer(vectors, dtype=np.int64).reshape(len(numbers), -1)


def rotation(bands: DataFrame, size: int) -> np.ndarray:
    """The right singular vectors of all candidates, strongest first, from their summed outer products."""

    def outer(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size * size)
        for frame in frames:
            for ids, vectors in zip(frame.ids, frame.vectors, strict=True):
                x = _unpack(ids, vectors)[1].astype(float)
                total += (x.T @ x).ravel()
        yield pd.DataFrame({"cell": np.arange(size * size), "value": total})

    cells = bands.select("ids", "vectors").mapInPandas(outer, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    moments = np.zeros(size * size)
    moments[cells.cell] = cells.value
    return np.linalg.eigh(moments.reshape(size, size))[1][:, ::-1]


def search_band(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, turn: np.ndarray, k: int, floors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query index, candidate id and score of each query's k best candidates in a band sorted by falling length.

    Scores below a query's floor are left out.
    """
    head = max(1, len(turn) // 2)
    q, x = queries @ turn, vectors @ turn
    q_length, x_length = np.linalg.norm(q, axis=1), np.linalg.norm(x, axis=1)
    q_rest, x_rest = np.linalg.norm(q[:, head:], axis=1), np.linalg.norm(x[:, head:], axis=1)
    exact = float if q_length.max() * x_length.max() < 2.0**52 else np.int64
    slack = 1e-9 * (1 + q_length.max() * x_length.max())
    best = floors.copy()
    found = [(np.zeros(0, dtype=np.int64),) * 3]
    for first in range(0, len(ids), RUN):
        run = first + np.argsort(ids[first : first + RUN], kind="stable")
        active = np.flatnonzero(q_length * x_length[run].max() + slack >= best)
        if not len(active):
            break
        bound = q[active, :head] @ x[run, :head].T + np.outer(q_rest[active], x_rest[run]) + slack
        open_pairs = (bound >= best[active, None]) & (query_ids[active, None] != ids[run])
        if open_pairs.mean() > 0.1:
            scores = np.where(open_pairs, queries[active].astype(exact) @ vectors[run].astype(exact).T, -np.inf)
        else:
            scores = np.full(open_pairs.shape, -np.inf)
            a, b = np.nonzero(open_pairs)
            scores[a, b] = np.einsum("ij,ij->i", queries[active[a]], vectors[run[b]])
        kth = np.partition(scores, -k, axis=1)[:, -k] if len(run) >= k else np.full(len(active), -np.inf)
        best[active] = np.maximum(best[active], kth)
        above = scores > kth[:, None]
        ties = (scores == kth[:, None]) & np.isfinite(scores)
        kept = above | (ties & (np.cumsum(ties, axis=1) <= k - above.sum(axis=1)[:, None]))
        a, b = np.nonzero(kept & (scores >= best[active, None]))
        found.append((active[a], ids[run[b]], scores[a, b].astype(np.int64)))
    of, candidates, scores = (np.concatenate(c) for c in zip(*found, strict=True))
    order = np.lexsort((candidates, -scores, of))
    grouped = of[order]
    top = order[np.arange(len(grouped)) - np.searchsorted(grouped, grouped) < k]
    return of[top], candidates[top], scores[top]


def _with_floors(blocks: DataFrame, candidates: DataFrame, turn: np.ndarray, k: int) -> DataFrame:
    """Adds each query's k-th best score among the longest vectors, and ``reach``: shorter vectors can't matter to the block."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                query_ids, queries = _unpack(row.query_ids, row.queries)
                floors = np.full(len(queries), -np.inf)
                of, _, scores = search_band(query_ids, queries, *_unpack(*longest), turn, k, floors)
                full = np.bincount(of, minlength=len(queries)) == k
                least = np.full(len(queries), np.inf)
                np.minimum.at(least, of, scores)
                floors[full] = least[full]
                lengths = np.linalg.norm(queries.astype(float), axis=1)
                reach = np.where(lengths > 0, floors / np.maximum(lengths, 1.0), -np.inf).min()
                yield pd.DataFrame({"block": [row.block], "query_ids": [row.query_ids], "queries": [row.queries],
                                    "floors": [floors.tobytes()], "reach": [reach - 1e-9 * abs(reach) if np.isfinite(reach) else reach]})

    longest = candidates.where("band = 0").select("ids", "vectors").first()  # one band, however many there are
    return blocks.mapInPandas(run, "block long, query_ids binary, queries binary, floors binary, reach double")


def meetings(blocks: DataFrame, bands: DataFrame, count: int) -> DataFrame:
    """The pairs of a block (block, reach) and a band (band, longest) in which a query can reach its floor."""
    every = blocks.select("block", "reach", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))).alias("band"))
    return every.join(bands, "band").where("longest >= reach").select("block", "band")


def largest_inner_products(vectors: DataFrame, is_query: str, k: int, band_rows: int = BAND) -> DataFrame:
    """For each query the k candidates with the largest inner product; ties go to the smaller vec_id.

    ``vectors`` holds vec_id and vector (array of long); ``is_query`` is a condition on vec_id.
    Every vector is a candidate, except for queries with its own vec_id. Rows with a null id or
    vector, or a null component, take no part. Of repeated ids one row counts, the largest vector.
    Shorter vectors are filled up with zeros. ``band_rows`` vectors meet a block of queries in one step;
    it changes memory and speed only. Returns query_id, rank (from 1), vec_id and score.
    """
    valid = vectors.where("vec_id is not null and vector is not null and not exists(vector, x -> x is null)")
    valid = valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    numbered = number_rows(valid.withColumn("shortness", -length), "shortness", "vec_id")
    counts = numbered.agg(
        F.count("*").alias("rows"), F.count_if(F.expr(is_query)).alias("queries"), F.max(F.size("vector")).alias("size")
    ).first()
    size, count = max(1, counts["size"] or 0), max(1, -(-counts["rows"] // band_rows))
    numbered = numbered.withColumn("band", F.floor(F.col("row") / band_rows))
    candidates = _packed(numbered, "band", size).checkpoint()
    turn = rotation(candidates, size)
    dealt = numbered.where(is_query).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(-(-counts["queries"] // QUERIES) or 1)))
    blocks = _packed(dealt, "block", size).select("block", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    blocks = _with_floors(blocks, candidates, turn, k).checkpoint()
    longest = numbered.groupBy("band").agg(F.sqrt(-F.min("shortness")).alias("longest"))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                query_ids, queries = _unpack(row.query_ids, row.queries)
                ids, found = _unpack(row.ids, row.vectors)
                of, near, scores = search_band(query_ids, queries, ids, found, turn, k, np.frombuffer(row.floors))
                yield pd.DataFrame({"query_id": query_ids[of], "vec_id": near, "score": scores})

    met = meetings(blocks, longest, count).join(blocks.drop("reach"), "block").join(candidates, "band")
    found = met.mapInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
