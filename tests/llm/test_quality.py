"""The quality discriminant: its statistics, its densities and its accuracy on documents kept from training."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm.quality import STATISTICS, QualityModel, fit_quality, quality, statistics, text_statistics
from paddock.llm.queries import document_quality


def test_statistics_do_not_depend_on_pieces_or_neighbours():
    texts = ["", "?!", "One two two.", "a b c " * 40_000, "x" * 200_000, "Ünïcode text", "One two two."]
    together = statistics(texts)
    assert together.shape == (len(texts), len(STATISTICS)) and np.isfinite(together).all()
    for text, row in zip(texts, together, strict=True):
        assert np.allclose(statistics([text])[0], row)
    assert together[2][-1] == pytest.approx(np.arcsin(np.sqrt(1 / 13)))  # one of three words repeats the one before
    assert statistics([]).shape == (0, len(STATISTICS))


def _rows(count: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(5)
    labels = np.arange(count) % 3 > 0
    rows = rng.normal(size=(count, len(STATISTICS))) @ rng.normal(size=(len(STATISTICS),) * 2) + labels[:, None]
    return rows, labels.astype(int)


def test_scores_equal_normal_densities(spark):
    rows, labels = _rows(300)
    table = spark.createDataFrame([(r.tolist(), int(q)) for r, q in zip(rows, labels, strict=True)] + [(None, 1), (rows[0].tolist(), None)],
                                  "statistics array<double>, quality int")
    model = fit_quality(table, pooled=0.2, diagonal=0.1)
    common = sum(np.cov(rows[labels == c].T, bias=True) * np.mean(labels == c) for c in (0, 1))
    expected = []
    for c in (0, 1):
        of = rows[labels == c]
        shrunk = 0.8 * np.cov(of.T, bias=True) + 0.2 * common
        shrunk = 0.9 * shrunk + 0.1 * np.diag(np.diag(shrunk)) + 1e-6 * np.eye(len(STATISTICS))
        away = rows - of.mean(axis=0)
        distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(shrunk), away)
        expected.append(np.log(np.mean(labels == c)) - np.linalg.slogdet(shrunk)[1] / 2 - distance / 2)
    assert np.allclose(model.score(rows), 1 / (1 + np.exp(expected[0] - expected[1])), atol=1e-9)


def test_missing_classes(spark):
    rows, _ = _rows(6)
    schema = "statistics array<double>, quality int"
    assert set(fit_quality(spark.createDataFrame([], schema)).score(rows)) == {0.5}
    only_good = spark.createDataFrame([(rows[0].tolist(), 1)], schema)
    assert set(fit_quality(only_good).score(rows)) == {1.0}
    assert len(QualityModel(None, None).score(rows[:0])) == 0


def test_odd_texts_get_a_score(spark, tmp_path):
    texts = [None, "", "word", "*** &&& $$$", "good words here. " * 100_000]
    documents = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)] + [(None, None, None)], "doc_id long, text string, score string")
    rows, labels = _rows(30)
    model = fit_quality(spark.createDataFrame([(r.tolist(), int(q)) for r, q in zip(rows, labels, strict=True)], "statistics array<double>, quality int"))
    scored = documents.select("*", quality(model)(text_statistics("text")).alias("found")).toPandas()
    assert len(scored) == 6 and scored.found.between(0, 1).all()
    assert scored.found[0] == scored.found[1]
    documents.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert document_quality(spark, str(tmp_path)).collect() == []


def test_documents_kept_from_training_are_told_apart(spark, sf001):
    found = document_quality(spark, sf001)
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    assert found.columns == ["doc_id", "held_out", "score", "predicted"] and found.count() == documents.count()
    assert found.where("held_out != (crc32(cast(doc_id as string)) % 3 = 1) or predicted != cast(score >= 0.5 as int)").count() == 0
    judged = found.where("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    right = judged.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("share")).collect()
    assert {r.quality for r in right} == {0, 1} and all(r.share > 0.95 for r in right)
