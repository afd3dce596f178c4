"""Hard negatives against brute force, and the bounds that the spanning tree gives."""

from __future__ import annotations

import numpy as np
import pytest

from paddock.llm import hard_negatives as module
from paddock.llm.hard_negatives import hard_negatives, scores_in_windows, spanning_tree

SCHEMA = "vec_id long, label int, vector array<long>, row string"


def _clusters(count: int, size: int = 6, spread: float = 0.2) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(4)
    labels = rng.choice([1, 1, 1, 2, 3], count)
    centres = rng.normal(size=(4, size)) + 1
    return labels, np.floor(64 * (centres[rng.integers(0, 4, count)] + spread * rng.normal(size=(count, size)))).astype(int)


def _expected(rows: dict[int, tuple[int, list[int]]], step: int) -> set[tuple[int, ...]]:
    found = set()
    for anchor in (i for i in rows if i % step == 0):
        label, vector = rows[anchor]
        scores = {i: sum(a * b for a, b in zip(vector, v, strict=False)) for i, (_, v) in rows.items() if i != anchor}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in order if rows[i][0] == label][:5]:
            inside = [i for i in order if rows[i][0] != label and 50 * scores[positive] <= 100 * scores[i] <= 95 * scores[positive]]
            found |= {(anchor, positive, rank, i, scores[positive], scores[i]) for rank, i in enumerate(inside[:3], 1)}
    return found


def test_tree_spans_and_bounds_hold():
    _, vectors = _clusters(300, spread=0.02)
    vectors = vectors.astype(float)
    tree = spanning_tree(vectors)
    assert sorted(np.concatenate(tree.levels)) == list(range(300))
    exact = vectors @ vectors.T
    lowest, highest = np.quantile(exact, 0.97, axis=1), np.quantile(exact, 0.98, axis=1)
    scores = scores_in_windows(tree, vectors, vectors, lowest, highest)
    inside = (exact >= lowest[:, None]) & (exact <= highest[:, None])
    assert (scores[inside] == exact[inside]).all() and np.isin(scores[~np.isnan(scores)], exact).all()
    assert np.isnan(scores).mean() > 0.3  # many candidates were never scored


@pytest.mark.parametrize("block", [1024, 7])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK", block)
    monkeypatch.setattr(module, "BAND", 4 * block)
    labels, vectors = _clusters(260)
    rows = {i: (int(label), v.tolist()) for i, (label, v) in enumerate(zip(labels, vectors, strict=True))}
    rows |= {300: rows[10], 301: (2, rows[10][1]), 302: (1, [5]), 303: (9, [0] * 6), 310: (9, [-3] * 6)}  # ties, a short vector, a rare label
    odd = [(None, 1, [1] * 6, ""), (400, None, [1] * 6, ""), (410, 1, None, ""), (420, 1, [1, None], ""), (0, *rows[0], "again")]
    table = spark.createDataFrame([(i, *row, "") for i, row in rows.items()] + odd, SCHEMA)
    found = [tuple(r) for r in hard_negatives(table, "vec_id % 10 = 0").collect()]
    assert len(found) == len(set(found)) > 100
    assert set(found) == _expected(rows, 10)


def test_no_rows(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id % 10 = 0").collect() == []
    alone = spark.createDataFrame([(1, 1, [1, 2], "")], SCHEMA)
    assert hard_negatives(alone, "true").collect() == []
