"""Document quality from a regularised quadratic discriminant over text statistics.

A text is described by a few statistics of its characters and words (``statistics``), transformed so
that each class of documents forms a roughly normal cloud. Every class gets a mean and a covariance
that is shrunk towards the pooled one and towards its own diagonal, so it can always be inverted. A
text's score compares its log-density in both classes; the Mahalanobis distances in it come from
Cholesky factors that are worked out once and travel with the scoring function.

Training needs only the count, the sums and the summed products of the statistics for each class.
Tasks add these up, so all labelled documents take part, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.hashing import blocks, word_hashes

BLOCK, PIECE = 1 << 18, 1 << 16  # characters worked on at once, and the longest run of one text among them
STATISTICS = [
    "length", "upper", "symbols", "punctuation", "digits", "breaks", "word length", "distinct words", "repeated words",
]

# Classes of UTF-8 bytes. The bytes that continue a character count nowhere.
_UPPER, _LETTER, _DIGIT, _BREAK, _PUNCTUATION, _SYMBOL, _OTHER = range(7)


def _byte_class(byte: int) -> int:
    char = chr(byte)
    if byte >= 128:
        return _LETTER if byte >= 192 else _OTHER
    if char.isalpha():
        return _UPPER if char.isupper() else _LETTER
    if char.isdigit():
        return _DIGIT
    if char in ".,;:?'\"()-":
        return _PUNCTUATION
    return _BREAK if char == "\n" else _OTHER if char.isspace() else _SYMBOL


BYTE_CLASSES = np.array([_byte_class(b) for b in range(256)], dtype=np.uint8)


def _pieces(text: str) -> Iterator[str]:
    """The text in pieces of bounded length, cut at spaces where it has any."""
    first = 0
    while len(text) - first > PIECE:
        cut = text.rfind(" ", first, first + PIECE) + 1 or first + PIECE
        yield text[first:cut]
        first = cut
    yield text[first:]


def _counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of each class by text, and the hash and the text of every word in order."""
    classes = np.zeros((len(texts), 7))
    hashes, owners = [], []
    split = [(i, piece) for i, text in enumerate(texts) for piece in _pieces(text)]
    for first, part in blocks([piece for _, piece in split], BLOCK):
        of = np.array([i for i, _ in split[first : first + len(part)]])
        for i, piece in zip(of, part, strict=True):
            data = np.frombuffer(piece.encode(), dtype=np.uint8)
            classes[i] += np.bincount(BYTE_CLASSES[data], minlength=7)
        words, offsets = word_hashes(part)
        hashes.append(words)
        owners.append(np.repeat(of, np.diff(offsets)))
    return classes, np.concatenate(hashes), np.concatenate(owners)


def statistics(texts: list[str]) -> np.ndarray:
    """One row of transformed statistics for each text, in the order of ``STATISTICS``."""
    rows = [np.zeros((0, len(STATISTICS)))]
    for _, part in blocks(texts, BLOCK):
        classes, hashes, owners = _counts(part)
        words = np.bincount(owners, minlength=len(part))
        keys = np.sort((owners.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
        new = np.diff(keys, prepend=np.uint64(0)) > 0
        distinct = np.bincount((keys[new] >> np.uint64(44)).astype(np.int64), minlength=len(part))
        again = (hashes[1:] == hashes[:-1]) & (owners[1:] == owners[:-1])
        repeated = np.bincount(owners[1:][again], minlength=len(part))
        letters = classes[:, _UPPER] + classes[:, _LETTER]
        signs = letters + classes[:, [_DIGIT, _PUNCTUATION, _SYMBOL]].sum(axis=1)

        def share(count: np.ndarray, whole: np.ndarray) -> np.ndarray:
            return np.arcsin(np.sqrt(count / (whole + 10.0)))

        rows.append(np.column_stack([
            np.log1p(letters), share(classes[:, _UPPER], letters), share(classes[:, _SYMBOL], signs),
            share(classes[:, _PUNCTUATION], signs), share(classes[:, _DIGIT], signs), share(classes[:, _BREAK], signs),
            np.log((letters + 5.0) / (words + 1.0)), np.log(distinct + 1.0) / np.log(np.maximum(words, 1) + 1.0), share(repeated, words),
        ]))
    return np.concatenate(rows)


def text_statistics(text: Column | str) -> Column:
    """The statistics of a text. A null text counts as empty."""

    def describe(texts: pd.Series) -> pd.Series:
        return pd.Series(list(statistics(["" if t is None else t for t in texts])))

    return F.pandas_udf(describe, "array<double>")(text)


@dataclass(frozen=True)
class NormalClass:
    """A class of documents: log share of all documents, mean, and the inverse of its covariance's Cholesky factor."""

    log_share: float
    mean: np.ndarray
    whitening: np.ndarray

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        distance = np.square((rows - self.mean) @ self.whitening.T).sum(axis=1)
        return self.log_share + np.log(np.diag(self.whitening)).sum() - distance / 2


@dataclass(frozen=True)
class QualityModel:
    """Both classes; one is None where training saw no document of it."""

    low: NormalClass | None
    high: NormalClass | None

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability that each row of statistics belongs to a document of high quality."""
        if self.low is None or self.high is None:
            return np.full(len(rows), 0.5 if self.low is self.high else float(self.low is None))
        margin = self.high.log_density(rows) - self.low.log_density(rows)
        return 1.0 / (1.0 + np.exp(-np.clip(margin, -35, 35)))


def _moments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Summed products of (1, statistics) with itself for each class over all rows of a task."""
    size = len(STATISTICS) + 1
    total = np.zeros((2, size, size))
    for frame in frames:
        rows = np.column_stack([np.ones(len(frame)), np.array(frame.statistics.tolist()).reshape(len(frame), -1)])
        for label in (0, 1):
            of = rows[frame.quality.to_numpy() == label]
            total[label] += of.T @ of
    yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})


def fit_quality(labelled: DataFrame, pooled: float = 0.3, diagonal: float = 0.05) -> QualityModel:
    """Trains on ``labelled`` (statistics, quality), where quality is 1 for good documents and 0 for poor ones.

    ``pooled`` is the share of the covariance common to both classes in that of each, ``diagonal`` how far
    correlations then shrink. Rows without statistics or with another quality take no part. If one
    class has no row, every document gets the other one; without any row every score is 0.5.
    """
    used = labelled.where("statistics is not null and quality in (0, 1)").select("statistics", "quality")
    cells = used.mapInPandas(_moments, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    size = len(STATISTICS) + 1
    moments = np.zeros(2 * size * size)
    moments[cells.cell] = cells.value
    moments = moments.reshape(2, size, size)
    rows = moments[:, 0, 0]
    means = moments[:, 0, 1:] / np.maximum(rows, 1)[:, None]
    scatter = moments[:, 1:, 1:] - rows[:, None, None] * means[:, :, None] * means[:, None, :]
    common = scatter.sum(axis=0) / max(rows.sum(), 1)

    def fitted(label: int) -> NormalClass | None:
        if not rows[label]:
            return None
        covariance = (1 - pooled) * scatter[label] / rows[label] + pooled * common
        covariance = (1 - diagonal) * covariance + np.diag(diagonal * np.diag(covariance) + 1e-6)
        return NormalClass(np.log(rows[label] / rows.sum()), means[label], np.linalg.inv(np.linalg.cholesky(covariance)))

    return QualityModel(fitted(0), fitted(1))


def quality(model: QualityModel) -> Callable[[Column | str], Column]:
    """A column function: statistics to the probability that the document is of high quality."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array(rows.tolist()).reshape(len(rows), len(STATISTICS))))

    return score
