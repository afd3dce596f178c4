"""Toxicity scores from a sparse logistic regression trained with FTRL-proximal.

A text is described by the hashed words, word pairs and skip-grams (word pairs with one word left
out between them) that occur in it. FTRL-proximal gives every weight its own learning rate and
sets all weights without enough evidence to exactly zero, so the trained model is a short list of
weights that travels with the scoring function.

Training reads a bounded sample of labelled texts (``max_examples``), deals it into shards of
``SHARD`` examples and averages the weights that the shards learn.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.hashing import blocks, mix, word_hashes

BUCKETS = 1 << 20
SHARD = 5_000


@dataclass(frozen=True)
class Ftrl:
    """Settings of the FTRL-proximal learner."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.1
    epochs: int = 3
    toxic_weight: float = 3.0  # how much more a missed toxic example counts than a false alarm


@dataclass(frozen=True)
class ToxicityModel:
    """Nonzero weights by bucket, and the weight of the constant feature."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic."""
        table = np.zeros(BUCKETS)
        table[self.buckets] = self.weights
        margins = np.full(len(texts), self.bias)
        for first, part in blocks(texts):
            found = features(part, among=table != 0)
            margins[first : first + len(part)] += np.bincount(found // BUCKETS, table[found % BUCKETS], len(part))
        return 1.0 / (1.0 + np.exp(-np.clip(margins, -35, 35)))


def features(texts: list[str], among: np.ndarray | None = None) -> np.ndarray:
    """The distinct words, word pairs and skip-grams of each text, as sorted (text index, bucket) keys.

    ``among`` marks the buckets to return; by default all of them.
    """
    words, offsets = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    found = [(owner, words)]
    for gap in (1, 2):
        same = np.flatnonzero(owner[:-gap] == owner[gap:])
        found.append((owner[same], mix(words[same] + (words[same + gap] << np.uint64(1)), seed=gap)))
    keys = []
    for texts_of, hashes in found:
        at = (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)
        wanted = slice(None) if among is None else np.flatnonzero(among[at])
        keys.append(texts_of[wanted] * BUCKETS + at[wanted])
    return np.unique(np.concatenate(keys))


def train_shard(texts: list[str], labels: np.ndarray, ftrl: Ftrl) -> tuple[np.ndarray, float]:
    """Weights and bias after FTRL-proximal passes over the examples in the given order."""
    examples = []
    for _, part in blocks(texts):
        found = features(part)
        examples += np.split(found % BUCKETS, np.searchsorted(found, np.arange(1, len(part)) * BUCKETS))
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at < BUCKETS, ftrl.l1, 0.0), 0.0)
        return -shrunk / ((ftrl.beta + np.sqrt(n[at])) / ftrl.alpha + ftrl.l2)

    for _ in range(ftrl.epochs):
        for at, label in zip(examples, labels, strict=True):
            at = np.append(at, BUCKETS)
            w = weights(at)
            gradient = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            gradient *= ftrl.toxic_weight if label else 1.0
            rate = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ftrl.alpha
            z[at] += gradient - rate * w
            n[at] += gradient**2
    learned = weights(np.arange(BUCKETS + 1))
    return learned[:-1], float(learned[-1])


def fit_toxicity(labelled: DataFrame, max_examples: int = 20_000, ftrl: Ftrl = Ftrl()) -> ToxicityModel:
    """Trains on ``labelled`` (doc_id, text, toxic).

    Rows whose toxic is null are left out; a null text counts as empty. At most about
    ``max_examples`` rows are used, chosen by a hash of doc_id. Without any labelled row the
    model scores every text 0.5.
    """
    labelled = labelled.where("toxic is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "toxic")
    rows = labelled.select("doc_id").count()
    if rows == 0:
        return ToxicityModel(np.zeros(0, dtype=np.int64), np.zeros(0), 0.0)
    if rows > max_examples:
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(max_examples / rows * (1 << 30)))
    shards = -(-min(rows, max_examples) // SHARD)

    def train(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.iloc[np.argsort(mix(pd.util.hash_array(frame.text.to_numpy(object))), kind="stable")]
        learned, bias = train_shard(list(frame.text), frame.toxic.to_numpy(float), ftrl)
        at = np.flatnonzero(learned)
        return pd.DataFrame({"bucket": np.append(at, BUCKETS), "weight": np.append(learned[at], bias)})

    learned = (
        labelled.withColumn("shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)))
        .groupBy("shard").applyInPandas(train, "bucket long, weight double")
        .groupBy("bucket").agg((F.sum("weight") / shards).alias("weight"))
        .toPandas()
    )
    bias = learned.weight[learned.bucket == BUCKETS].sum()
    learned = learned[learned.bucket < BUCKETS]
    return ToxicityModel(learned.bucket.to_numpy(), learned.weight.to_numpy(), float(bias))


def toxicity(model: ToxicityModel) -> Callable[[Column | str], Column]:
    """A column function: text to the probability that it is toxic. A null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(["" if t is None else t for t in texts]))

    return score
