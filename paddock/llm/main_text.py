"""Finds the main text of web pages with a linear-chain conditional random field.

A page is a chain of leaf blocks, each of which belongs to the article or not. The field weighs the
names on a block's ancestors (tags, classes, ids and roles) and traits of its text, and how likely
article blocks follow each other. It is trained on pages whose elements are labelled with the
attribute ``data-main`` ("1" for article text) and decoded with the Viterbi algorithm.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from paddock.llm.html_blocks import Block, read_blocks


def traits(block: Block) -> tuple[str, ...]:
    """What the text itself says about a block."""
    text = block.text
    words = text.count(" ") + 1
    share = block.linked / len(text)
    return (
        f"words {min(words.bit_length(), 6)}",
        "all linked" if share > 0.8 else "some links" if share > 0.2 else "few links",
        "sentence" if text[-1] in ".!?…:;\"'”»。" else "no sentence",
        "copyright" if "©" in text[:40] else "plain",
    )


@dataclass
class MainTextModel:
    """Weights of features and transitions; a positive sum speaks for article text."""

    weights: dict[str, float]
    start: float
    stay: np.ndarray  # stay[a, b]: weight of a block of kind b after one of kind a
    known: dict[tuple[str, ...], float] = field(default_factory=dict, compare=False)

    def evidence(self, names: tuple[str, ...]) -> float:
        if names not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[names] = sum(self.weights.get(n, 0.0) for n in names)
        return self.known[names]

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The most probable labels of the whole chain."""
        (oo, om), (mo, mm) = self.stay.tolist()
        other, main, back = 0.0, self.start, []
        for i, block in enumerate(blocks):
            if i:
                back.append((mo + main > oo + other, mm + main >= om + other))
                other, main = max(oo + other, mo + main), max(om + other, mm + main)
            main += self.evidence(block.ancestors) + self.evidence(traits(block))
        labels = [main > other] if blocks else []
        for from_main in reversed(back):
            labels.append(from_main[labels[-1]])
        return labels[::-1]

    def extract(self, html: str) -> str:
        blocks = read_blocks(html)
        return "\n\n".join([b.text for b, main in zip(blocks, self.decode(blocks), strict=True) if main])


def fit_main_text(pages: list[str], steps: int = 300, rate: float = 0.3, l2: float = 0.002) -> MainTextModel:
    """Trains on labelled pages by gradient ascent on the chains' likelihood."""
    chains = [c for c in map(read_blocks, pages) if c]
    named = [[(*b.ancestors, *traits(b)) for b in c] for c in chains]
    names = {n: i for i, n in enumerate(sorted({n for c in named for b in c for n in b}))}
    longest = max(map(len, chains))
    x = np.zeros((len(chains), longest, len(names)), dtype=np.float32)
    y = np.zeros((len(chains), longest), dtype=int)
    there = np.zeros((len(chains), longest), dtype=bool)
    for c, chain in enumerate(named):
        for t, block in enumerate(chain):
            x[c, t, [names[n] for n in block]] = 1
            y[c, t], there[c, t] = chains[c][t].label, True
    pairs = there[:, 1:]
    seen = np.array([[(pairs & (y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    w, start, stay = np.zeros(len(names)), 0.0, np.zeros((2, 2))
    squares = [np.full(len(names), 1e-6), 1e-6, np.full((2, 2), 1e-6)]
    for _ in range(steps):
        scores = np.stack([np.zeros(y.shape), x @ w], axis=2)
        scores[:, 0, 1] += start
        ahead, behind = scores.copy(), np.zeros(scores.shape)
        for t in range(1, longest):
            ahead[:, t] += np.logaddexp(*np.moveaxis(ahead[:, t - 1, :, None] + stay, 1, 0))
        for t in range(longest - 2, -1, -1):
            after = np.logaddexp(*np.moveaxis(stay.T + (scores + behind)[:, t + 1, :, None], 1, 0))
            behind[:, t] = np.where(there[:, t + 1, None], after, 0.0)
        total = np.logaddexp(*np.moveaxis((ahead + behind)[:, 0], 1, 0))
        main = np.exp((ahead + behind)[:, :, 1] - total[:, None]) * there
        joint = ahead[:, :-1, :, None] + stay + (scores + behind)[:, 1:, None, :] - total[:, None, None, None]
        both = (np.exp(np.minimum(joint, 0)) * pairs[:, :, None, None]).sum(axis=(0, 1))
        missed = np.where(there, y, 0) - main
        slopes = [np.einsum("ct,ctn->n", missed, x) / len(chains) - l2 * w, missed[:, 0].mean() - l2 * start, (seen - both) / len(chains) - l2 * stay]
        squares = [q + g**2 for q, g in zip(squares, slopes, strict=True)]
        w, start, stay = (p + rate * g / np.sqrt(q) for p, g, q in zip((w, start, stay), slopes, squares, strict=True))
    return MainTextModel({n: float(w[i]) for n, i in names.items()}, float(start), stay)


def main_text(model: MainTextModel) -> Callable[[Column | str], Column]:
    """A column function: html to its main text, blocks joined by an empty line. Null or empty html gives an empty text."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([model.extract(p) if p else "" for p in pages], dtype=object)

    return extract
