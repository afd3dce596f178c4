"""Groups the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter turns one into the other. That one
letter lies in the first or in the second half of a word, so the other half is the same in both.
Words are dealt by their halves, and each shard searches an index of suffix ranks
(``suffix_ranks``): the half it was dealt by has to match, the rest may hold the change. Words that
begin alike are searched in reverse.

A half that very many words share is dealt into a grid: its words are cut into parts, and each part
is searched in the index of every part, so no shard outgrows its memory and no pair is lost.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.suffix_ranks import SuffixRanks

SHARD = 60_000  # rows of a shard, about
CROWD = 20_000  # rows of one half from which it is cut into parts
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column | str, shortest: int = 1) -> Column:
    """The runs of Latin letters in a text that are at least so long, with A to Z in lower case. Null gives none."""
    text = F.col(text) if isinstance(text, str) else text
    runs = F.regexp_extract_all(text, F.lit(f"[A-Za-zÀ-ÿ]{{{shortest},}}"), F.lit(0))
    return F.coalesce(F.transform(runs, _lower), F.array().cast("array<string>"))


def _lower(run: Column) -> Column:
    return F.when(F.octet_length(run) == F.char_length(run), F.lower(run)).otherwise(F.translate(run, UPPER, LOWER))


def count_words(words: DataFrame, shortest: int, fewest: int) -> DataFrame:
    """(word, n) for the distinct values of ``word`` with at least ``shortest`` letters that occur ``fewest`` times."""
    return words.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= fewest)


def _dealt(vocabulary: DataFrame) -> DataFrame:
    """Every word in each shard that indexes it or searches for it.

    Columns: backward, shard, word, n, indexed, exact (letters that must match; null where the word
    is only indexed).
    """
    size = F.char_length("word")

    def halves(backward: bool) -> Column:
        """The ends of a word that a word with one letter less, as many or one more would search by."""
        read = F.reverse("word") if backward else F.col("word")
        half = [F.floor((size + more + (0 if backward else 1)) / 2).cast("int") for more in (-1, 0, 1)]
        return F.transform(F.array_distinct(F.array(*half)), lambda exact: F.struct(
            F.lit(backward).alias("backward"), F.right(read, exact).alias("half"), F.when(exact == half[1], exact).alias("exact")))

    rows = vocabulary.select("word", "n", F.inline(F.concat(halves(False), halves(True))))
    sizes = rows.groupBy("backward", "half").agg(F.count("*").alias("rows"))
    crowded = sizes.where(F.col("rows") > CROWD).withColumn("parts", F.ceil(F.col("rows") / CROWD).cast("int"))
    rows = rows.join(crowded.drop("rows"), ["backward", "half"], "left").fillna({"parts": 1})
    rows = rows.withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    parts = F.sequence(F.lit(0), F.col("parts") - 1)
    indexed = F.transform(parts, lambda t: F.struct(
        F.col("part").alias("of"), t.alias("by"), F.lit(True).alias("indexed"), F.when(t == F.col("part"), F.col("exact")).alias("exact")))
    searched = F.transform(F.filter(parts, lambda t: (t != F.col("part")) & F.col("exact").isNotNull()), lambda t: F.struct(
        t.alias("of"), F.col("part").alias("by"), F.lit(False).alias("indexed"), F.col("exact").alias("exact")))
    rows = rows.select("backward", "half", "word", "n", F.inline(F.concat(indexed, searched)))
    shards = max(1, math.ceil(4 * vocabulary.count() / SHARD))
    return rows.select("backward", F.pmod(F.xxhash64("half", "of", "by"), F.lit(shards)).alias("shard"), "word", "n", "indexed", "exact")


def _search(frame: pd.DataFrame) -> pd.DataFrame:
    """The near pairs of one shard."""
    backward = bool(frame.backward.iloc[0])
    read = [word[::-1] for word in frame.word] if backward else list(frame.word)
    counts = dict(zip(read, frame.n, strict=True))
    index = SuffixRanks({word for word, indexed in zip(read, frame.indexed, strict=True) if indexed})
    asked = {word: int(exact) for word, exact in zip(read, frame.exact, strict=True) if exact == exact and exact is not None}
    words = list(asked)
    of, near = index.one_letter_off(words, list(asked.values()))
    turn = slice(None, None, -1 if backward else 1)
    return pd.DataFrame({
        "word": [words[i][turn] for i in of], "near": [index.words[i][turn] for i in near],
        "near_n": [counts[index.words[i]] for i in near],
    })


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs (word, near, near_n) of near words of ``vocabulary`` (word, n), in both directions.

    Rows with a null word or count take no part; ``word`` must not repeat.
    """
    rows = _dealt(vocabulary.where("word is not null and n is not null"))
    found = rows.groupBy("backward", "shard").applyInPandas(_search, "word string, near string, near_n long")
    return found.repartition("word").dropDuplicates(["word", "near"])


def _roots(forms: DataFrame, longest: int) -> DataFrame:
    """Follows (word, form) links to their end; no chain has more than ``longest`` links."""
    reached = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(longest)) if longest > 1 else 0):
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return reached


def spelling_variants(words: DataFrame, shortest: int = 7, fewest: int = 2, times: int = 10) -> DataFrame:
    """The usual form of every word that looks like a misspelling.

    ``words`` holds one row for each occurrence of a ``word``; nulls, words with fewer than ``shortest``
    letters and those that occur less than ``fewest`` times are left out. A word's form is its most
    frequent near word (the first in code-point order among equals), if that occurs at least
    ``times`` as often. Returns word, form (or null), root (the end of the chain of forms), n, n_near
    (how many near words there are) and form_n.
    """
    vocabulary = count_words(words, shortest, fewest).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    nearest = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.n") >= times * F.col("n")
    grouped = vocabulary.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n"),
    ).checkpoint()
    most = vocabulary.agg(F.max("n")).first()[0] or 1
    roots = _roots(grouped.where("form is not null"), longest=max(1, math.ceil(math.log(most, times))))
    return grouped.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
