"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1 bits. For each bit a binary classifier over character
n-grams tells the languages with +1 from those with -1, so one wrong classifier is outvoted by the
others. Decoding chooses the language whose codeword loses least against the classifiers' margins.
Each bit's loss is weighted by how reliable that classifier is for that language, and a text is
flagged as ambiguous when a second language loses hardly more.

The classifiers compare n-gram frequencies. They are counted over a bounded sample of labelled
texts (``max_per_language``), in which all languages weigh the same.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.hashing import blocks, mix, ngram_hashes

UNKNOWN = "und"
BUCKETS = 1 << 15
SIZES = (3, 5)
BLOCK = 1 << 17
RESULT = "lang string, score double, ambiguous boolean"
#: A letter, or one of a few number signs (², Ⅷ) that the pattern takes for one.
_LETTER = re.compile(r"[^\W\d_]")


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 bits for each language; no column is constant or another's complement.

    Up to six languages get every possible split into two sides. More get random splits, about
    fifteen times the bits needed to number them.
    """
    if languages < 3:
        return np.array([[1], [-1]])[:languages]
    if languages <= 6:
        splits = np.arange(1 << (languages - 1), (1 << languages) - 1)
        return np.where(splits >> np.arange(languages)[:, None] & 1, 1, -1)
    bits = 15 * int(np.ceil(np.log2(languages)))
    order = np.argsort(mix(np.arange(bits * languages)).reshape(bits, languages), axis=1)
    return np.unique(np.where(order < languages // 2, 1, -1), axis=0).T


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords, a weight for each (n-gram bucket, bit), and each bit's reliability by language."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray
    ambiguous_below: float = 0.2

    def margins(self, texts: list[str]) -> np.ndarray:
        """What the classifiers say, one column for each bit: the mean evidence of an n-gram, times the root of their number."""
        found = np.zeros((len(texts), self.code.shape[1]))
        for first, part in blocks(texts, BLOCK):
            total, count = 0.0, 0
            for hashes, owner in ngram_hashes(part, SIZES):
                inside = np.flatnonzero(np.diff(owner, prepend=-1))
                sums = np.zeros((len(part), found.shape[1]))
                if len(inside):
                    sums[owner[inside]] = np.add.reduceat(self.weights[hashes & np.uint64(BUCKETS - 1)], inside, axis=0)
                total, count = total + sums, count + np.bincount(owner, minlength=len(part))
            found[first : first + len(part)] = total / np.sqrt(np.maximum(count, 1))[:, None]
        return found

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Weighted logistic loss of every language's codeword."""
        agreement = self.code[None] * margins[:, None]
        return (self.reliability * np.logaddexp(0, -agreement)).sum(axis=2)

    def predict(self, texts: list[str]) -> pd.DataFrame:
        """Language, its share of the belief over all languages, and whether a second one is about as likely."""
        if not self.languages:
            return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0, "ambiguous": True})
        belief = np.exp(-self.losses(self.margins(texts)) * self.code.shape[1])
        belief /= belief.sum(axis=1, keepdims=True)
        ranked = np.sort(belief, axis=1)[:, ::-1]
        known = np.array([any(m[0].isalpha() for m in _LETTER.finditer(t)) for t in texts], dtype=bool)
        return pd.DataFrame({
            "lang": np.where(known, np.array(self.languages, dtype=object)[belief.argmax(axis=1)], UNKNOWN),
            "score": np.where(known, ranked[:, 0], 0.0),
            "ambiguous": ~known | (ranked[:, 0] - (ranked[:, 1] if ranked.shape[1] > 1 else 0.0) < self.ambiguous_below),
        })


def fit_language(labelled: DataFrame, max_per_language: int = 2_000) -> LanguageModel:
    """Trains on ``labelled`` (doc_id, text, lang); rows without text or lang are left out.

    Of each language at most about ``max_per_language`` texts are used, chosen by a hash of doc_id.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    rows = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(rows)
    code = codewords(len(languages))
    if not languages:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((BUCKETS, 1)), np.zeros((0, 1)))
    share = reduce(
        lambda rest, name: F.when(F.col("lang") == name, int(min(1.0, max_per_language / rows[name]) * (1 << 30))).otherwise(rest),
        languages, F.lit(0),
    )
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share).checkpoint()

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((len(languages), BUCKETS), dtype=np.int64)
        for frame in frames:
            at = frame.lang.map(languages.index).to_numpy(np.int64)
            for first, part in blocks(list(frame.text), BLOCK):
                for hashes, owner in ngram_hashes(part, SIZES):
                    cells = at[first + owner] * BUCKETS + (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)
                    seen += np.bincount(cells, minlength=seen.size).reshape(seen.shape)
        cells = np.flatnonzero(seen)
        yield pd.DataFrame({"cell": cells, "n": seen.ravel()[cells]})

    counted = sample.mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    seen = np.full(len(languages) * BUCKETS, 0.5)
    seen[counted.cell] += counted.n
    frequency = seen.reshape(len(languages), BUCKETS)
    frequency /= frequency.sum(axis=1, keepdims=True)
    sides = [np.stack([frequency[code[:, b] == side].mean(axis=0) if (code[:, b] == side).any() else frequency.mean(axis=0)
                       for b in range(code.shape[1])], axis=1) for side in (1, -1)]
    weights = np.log(sides[0] / sides[1]).astype(np.float32)
    model = LanguageModel(languages, code, weights, np.ones(code.shape))

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            at = frame.lang.map(languages.index).to_numpy(np.int64)
            right = model.margins(list(frame.text)) * code[at] > 0
            yield pd.DataFrame({"language": np.repeat(at, right.shape[1]), "bit": np.tile(np.arange(right.shape[1]), len(at)), "right": right.ravel()})

    judged = (
        sample.mapInPandas(judge, "language int, bit int, right boolean")
        .groupBy("language", "bit").agg(F.avg(F.col("right").cast("double")).alias("share")).toPandas()
    )
    reliability = np.full(code.shape, 0.5)
    reliability[judged.language, judged.bit] = judged.share
    return LanguageModel(languages, code, weights, reliability / reliability.sum(axis=1, keepdims=True))


def language(model: LanguageModel) -> Callable[[Column | str], Column]:
    """A column function: text to a struct of lang, score (0 to 1) and ambiguous.

    A text that is null or has no letter gets lang ``und`` and score 0.
    """

    @F.pandas_udf(RESULT)
    def predict(texts: pd.Series) -> pd.DataFrame:
        return model.predict(["" if t is None else t for t in texts])

    return predict
