"""Near words and spelling variants against brute force."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paddock.llm import spelling
from paddock.llm.spelling import letter_runs, near_words, spelling_variants
from paddock.llm.suffix_ranks import SuffixRanks


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _some_words(rng: random.Random, count: int, letters: str = "abcé", longest: int = 7) -> set[str]:
    return {"".join(rng.choices(letters, k=rng.randint(1, longest))) for _ in range(count)}


def test_search_finds_every_word_one_letter_off():
    rng = random.Random(1)
    for _ in range(30):
        words = _some_words(rng, rng.randint(1, 120))
        index = SuffixRanks(words)
        asked = [*sorted(words)[:40], "zzz", "abx", ""]
        of, near = index.one_letter_off(asked, [0] * len(asked))
        assert {(asked[i], index.words[j]) for i, j in zip(of, near, strict=True)} == {(a, b) for a in asked for b in words if _near(a, b)}


def test_long_repetitive_words():
    index = SuffixRanks({"a" * 5000, "a" * 5001, "b" * 3000})
    of, near = index.one_letter_off(index.words, [len(w) // 2 for w in index.words])
    assert list(zip(of, near, strict=True)) == [(0, 1), (1, 0)]


@pytest.mark.parametrize("crowd", [20_000, 5])
def test_near_words_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(spelling, "CROWD", crowd)  # 5: most halves are cut into parts
    monkeypatch.setattr(spelling, "SHARD", 200)
    words = _some_words(random.Random(2), 300) | {"same" + w for w in _some_words(random.Random(3), 60, "ab", 5)}
    table = spark.createDataFrame([(w, len(w), "extra") for w in words] + [(None, 3, ""), ("gone", None, "")], "word string, n long, half string")
    found = [(r.word, r.near, r.near_n) for r in near_words(table).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b, len(b)) for a in words for b in words if _near(a, b)}


def test_variants_follow_forms_to_their_root(spark):
    counts = {"harbour": 400, "harbor": 40, "harbr": 2, "harbours": 41, "hxrbour": 3, "hyrbour": 300, "single": 1, "ab": 9, "lonely": 5}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)]
    found = {r.word: r for r in spelling_variants(spark.createDataFrame(rows, "word string"), shortest=3, fewest=2).collect()}
    assert set(found) == set(counts) - {"single", "ab"}
    assert (found["harbr"].form, found["harbr"].root, found["harbr"].form_n) == ("harbor", "harbour", 40)
    assert (found["harbor"].form, found["harbor"].n_near) == ("harbour", 2)
    assert (found["harbours"].form, found["harbours"].root, found["harbours"].n_near) == (None, "harbours", 1)  # 400 is less than 10 * 41
    assert found["hxrbour"].form == "harbour" and found["hyrbour"].form is None
    assert found["lonely"].n_near == 0 and found["lonely"].root == "lonely"
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []


def test_letter_runs(spark):
    texts = [None, "", "12 §", "ABC Éa-b Ünï1xY", "long " * 50_000]
    frame = spark.createDataFrame([(t,) for t in texts], "text string").select(letter_runs("text", 2).alias("runs"))
    found = [r.runs for r in frame.collect()]
    assert found[:4] == [[], [], [], ["abc", "Éa", "Ünï", "xy"]]
    assert Counter(found[4]) == {"long": 50_000}
    assert frame.select(F.explode("runs")).count() == 50_004
