"""Operators over whole tables against brute force, on small made-up rows that include odd ones."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import near_duplicates
from paddock.llm.bag_minhash import agreement, shingles, signatures, weighted_jaccard
from paddock.llm.components import components
from paddock.llm.edit_fingerprints import compare_with_next, edited, near_texts
from paddock.llm.inner_products import largest_inner_products, meetings
from paddock.llm.near_duplicates import drop_near_duplicates, duplicate_classes
from paddock.llm.sharding import number_rows, permute, shard

SCHEMA = "doc_id long, text string"


def _words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(count)]


def _similarity(left: str, right: str) -> float:
    bags = [Counter(zip(*[t.split()[i:] for i in range(5)], strict=False)) for t in (left, right)]
    shared = (bags[0] & bags[1]).total()
    return shared / (bags[0].total() + bags[1].total() - shared)


def test_signatures_estimate_weighted_similarity():
    rng = random.Random(3)
    errors = []
    for _ in range(40):
        base = _words(rng, rng.randint(5, 60))
        texts = [" ".join(base * rng.choice([1, 3, 9])), " ".join((base + _words(rng, rng.randint(0, 30))) * rng.choice([1, 2, 40]))]
        bags = [shingles([t])[1:] for t in texts]
        errors.append(agreement(*signatures(texts, slots=1024)) - weighted_jaccard(*bags))
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.03


def _near_table() -> list[tuple[int | None, str | None]]:
    rng = random.Random(8)
    texts = []
    for size in (1, 1, 2, 5, 40):
        base = _words(rng, 120)
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(120)] = "changed"
            texts.append(" ".join(copy))
    return [*enumerate([*texts, texts[0], "two words", "Two words!", "", None, "", "?!"], start=10), (None, texts[-1])]


def test_near_duplicates_equal_brute_force(spark):
    rows = _near_table()
    classes = {r.doc_id: r.class_id for r in duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    long = [(i, t) for i, t in rows if i is not None and t and len(t) > 100]
    parent = {i: i for i, _ in long}

    def root(i: int) -> int:
        return i if parent[i] == i else root(parent[i])

    for (a, s), (b, t) in itertools.combinations(long, 2):
        if _similarity(s, t) >= 0.8:
            parent[max(root(a), root(b))] = min(root(a), root(b))
    assert {i: classes[i] for i, _ in long} == {i: root(i) for i, _ in long}
    short = [i for i, t in rows if i is not None and (not t or len(t) < 100)]
    assert [classes[i] for i in short] == [short[0], short[0], *short[2:]]


@pytest.mark.parametrize("part", [256, 16])
def test_links_in_crowded_buckets_are_all_found(spark, monkeypatch, part):
    """Copies of one text in many pairs: only the two of a pair are similar, but all meet in the same buckets."""
    monkeypatch.setattr(near_duplicates, "PART_TEXTS", part)
    rng = random.Random(12)
    base, texts = _words(rng, 400), []
    for _ in range(350):
        own = list(base)
        for place in rng.sample(range(400), 10):
            own[place] = _words(rng, 1)[0]
        for _ in range(2):
            copy = list(own)
            for place in rng.sample(range(400), 4):
                copy[place] = _words(rng, 1)[0]
            texts.append(" ".join(copy))
    bags = [shingles([t])[1:] for t in texts]
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if weighted_jaccard(bags[a], bags[b]) >= 0.8]
    classes = {r.doc_id: r.class_id for r in duplicate_classes(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()}
    assert len(links) > 300 and len(set(classes.values())) > 300
    assert [(a, b) for a, b in links if classes[a] != classes[b]] == []


def test_one_document_of_each_class_stays(spark):
    rows = _near_table()
    table = spark.createDataFrame([*rows, rows[0], rows[0]], SCHEMA).withColumns({"class_key": F.lit(1), "id": F.lit("x")})
    kept = drop_near_duplicates(table)
    assert kept.columns == table.columns
    classes = duplicate_classes(spark.createDataFrame(rows, SCHEMA)).select("class_id").distinct().count()
    assert kept.where("doc_id is not null").count() in (classes, classes - 1)
    assert kept.where("text is null or text in ('', '?!')").count() == 4
    assert drop_near_duplicates(table.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 30)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 130)}


def test_components_of_random_graphs(spark):
    rng = random.Random(1)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)]
    expected = {i: i for link in links if link[0] != link[1] for i in link}
    for _ in range(200):
        for a, b in links:
            if a != b:
                expected[a] = expected[b] = min(expected[a], expected[b])
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == expected


def test_fingerprints_follow_the_next_document(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(_words(rng, rng.randint(0, 150)))) for i in range(60)] + [(60, None), (61, "é"), (62, ""), (63, "same"), (64, "same")]
    found = {r.doc_id: r for r in compare_with_next(spark.createDataFrame(rows, SCHEMA)).collect()}
    falling = [(i, t or "") for i, t in sorted(rows, reverse=True)]
    assert len(found) == len(rows)
    for (i, text), (_, following) in zip(falling, falling[1:] + falling[:1], strict=True):
        assert found[i].edited_text == edited(text, following) and found[i].n_chars == len(text)
    assert found[63].fingerprint == found[64].fingerprint and found[64].near_next == 1
    long = [r for r in found.values() if r.n_chars > 300]
    assert np.mean([r.near_edited > r.near_next for r in long]) > 0.95
    assert compare_with_next(spark.createDataFrame([(None, "alone")], SCHEMA)).first().edited_text == "aloal"
    assert compare_with_next(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_texts_by_edit_distance(spark):
    rng = random.Random(6)
    bases = [" ".join(_words(rng, 60)) for _ in range(4)]
    rows = [(1, b[:k] + "#" + b[k + 1 :]) for b in bases for k in (10, 150, 300)] + [(1, None), (1, ""), (1, bases[0])]
    found = near_texts(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert len(found) == 13 and sorted(found.groupby("class_id").size()) == [3, 3, 3, 4]


def test_near_texts_in_crowded_buckets(spark):
    """Copies of one text in pairs: only the two of a pair are near enough, but all meet in the same buckets."""
    rng = random.Random(7)
    base, rows = " ".join(_words(rng, 60)), []
    for i in range(30):
        own = list(base)
        for place in rng.sample(range(len(base)), 12):
            own[place] = rng.choice("KLMNOPQR")
        rows += [(i, "".join(own)), (i, "".join(own[:-1]) + "#")]
    found = {r.text: r.class_id for r in near_texts(spark.createDataFrame(rows, SCHEMA), share=0.02).collect()}
    assert len(set(found.values())) == 30 and all(found[a] == found[b] for (_, a), (_, b) in zip(rows[::2], rows[1::2], strict=True))


def test_inner_products_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-60, 60, (700, 6)) * rng.integers(0, 4, (700, 1))
    vectors[300:500] = vectors[300]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(700, None), (701, [1, None]), (None, [1, 2]), (5, rows[5][1])]
    found = largest_inner_products(spark.createDataFrame([*rows, *odd], "vec_id long, vector array<long>"), "vec_id % 50 = 0", k=7).collect()
    _equal_brute_force(found, vectors, 50)


def _equal_brute_force(found, vectors, step):
    for query in range(0, len(vectors), step):
        scores = vectors @ vectors[query]
        best = sorted((-scores[i], i) for i in range(len(vectors)) if i != query)[:7]
        assert [(-r.score, r.vec_id) for r in sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])] == best
    assert len(found) == len(range(0, len(vectors), step)) * 7


def test_inner_products_over_many_bands(spark):
    """Lengths fall fast, so all but the first bands are out of reach, and ties run across bands."""
    rng = np.random.default_rng(8)
    vectors = rng.integers(-9, 10, (600, 5)) * np.repeat([400, 40, 4], [100, 100, 400])[:, None]
    vectors[90:210], vectors[550] = vectors[90], 0
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    _equal_brute_force(largest_inner_products(table, "vec_id % 50 = 0", k=7, band_rows=32).collect(), vectors, 50)
    assert largest_inner_products(table.limit(0), "vec_id % 50 = 0", k=7).count() == 0
    assert largest_inner_products(table.limit(5), "vec_id % 50 = 0", k=7).count() <= 4


def test_bands_out_of_reach_are_skipped(spark):
    blocks = spark.createDataFrame([(0, 5.0), (1, float("-inf"))], "block long, reach double")
    bands = spark.createDataFrame([(0, 9.0), (1, 5.0), (2, 4.9)], "band long, longest double")
    assert sorted(map(tuple, meetings(blocks, bands, 3).collect())) == [(0, 0), (0, 1), (1, 0), (1, 1), (1, 2)]


def test_permutation_is_exact_and_invertible():
    for rows in (1, 2, 3, 100, 1025):
        moved = permute(np.arange(rows), rows, seed=3)
        assert sorted(moved) == list(range(rows))
        assert (permute(moved, rows, seed=3, backwards=True) == np.arange(rows)).all()


def test_shards_are_even_and_slots_gapless(spark):
    rows = spark.createDataFrame([(i % 90,) for i in range(101)] + [(None,)], "doc_id long").repartition(5)
    placed = shard(number_rows(rows, "doc_id"), shards=8).toPandas()
    assert sorted(placed.row) == list(range(102))
    sizes = placed.groupby("shard").slot.agg(["count", "max", "nunique"])
    assert set(sizes["count"]) == {12, 13} and (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    assert shard(number_rows(rows.limit(0), "doc_id"), shards=8).count() == 0
