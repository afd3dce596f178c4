"""Search for words with one wrong letter in an FM-index.

The index holds the suffixes of all words in sorted order, each word closed by a delimiter. A run of
letters corresponds to the interval of ranks of the suffixes that begin with it, and putting one more
letter in front of the run takes two look-ups, whatever the number of words. So a search reads a word
from its end to its start. An index of the reversed words reads the same words from start to end.
"""

from __future__ import annotations

import numpy as np

CHUNK = 2048  # words searched at once
MERGE = 32  # steps after which equal states are merged


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points (from 1) of all words with a 0 after each, and the places of these zeros."""
    ends = np.cumsum([len(word) + 1 for word in words], dtype=np.int64) - 1
    text = np.ones(len(words) + sum(map(len, words)), dtype=np.int64)
    text[ends] = 0
    text[text > 0] = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64) + 1
    return text, ends


def _suffix_order(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rank of the suffix at each place. Delimiters count as distinct and rank in the order of their words."""
    start = text + len(ends)
    start[ends] = np.arange(len(ends))
    rank = np.unique(start, return_inverse=True)[1]
    step = 1
    while len(text) and rank.max() < len(text) - 1:
        after = np.zeros_like(rank)
        after[:-step] = rank[step:] + 1
        rank = np.unique(rank * (len(text) + 1) + after, return_inverse=True)[1]
        step *= 2
    return rank


class SuffixRanks:
    """The index of some distinct words; ``words`` holds them in code-point order."""

    def __init__(self, words: set[str]):
        self.words = sorted(words)
        text, ends = _letters(self.words)
        self.alphabet, text = np.unique(text, return_inverse=True)
        before = np.zeros_like(text)
        before[1:] = text[:-1]
        self.size = len(text)
        in_order = np.empty(self.size, dtype=np.int64)
        in_order[_suffix_order(text, ends)] = before
        self.places = np.sort(in_order * self.size + np.arange(self.size))

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the runs with a letter put in front; letter 0 gives the words that are the whole run."""
        return np.searchsorted(self.places, letter * self.size + low), np.searchsorted(self.places, letter * self.size + high)

    def one_letter_off(self, words: list[str], exact: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """All indexed words that one inserted, deleted or replaced letter makes out of a given word.

        The last ``exact`` letters of each given word must stay; the others may hold the change.
        Returns pairs (index of the given word, index in ``self.words``), sorted and distinct.
        """
        found = [np.zeros((2, 0), dtype=np.int64)]
        for first in range(0, len(words), CHUNK):
            pairs = self._search(words[first : first + CHUNK], np.array(exact[first : first + CHUNK]))
            found.append(pairs + np.array([[first], [0]]))
        return tuple(np.unique(np.concatenate(found, axis=1), axis=1))

    def _search(self, words: list[str], exact: np.ndarray) -> np.ndarray:
        text, ends = _letters(words)
        sizes = np.diff(ends, prepend=-1) - 1
        known = np.searchsorted(self.alphabet, text)
        known = np.where(self.alphabet[np.minimum(known, len(self.alphabet) - 1)] == text, known, len(self.alphabet))
        indexed = set(self.words)
        alone = np.array([word in indexed for word in words])
        choices = np.arange(1, len(self.alphabet))[:, None]

        def next_letter(states: np.ndarray) -> np.ndarray:
            return known[ends[states[0]] - 1 - states[3]]

        def matched(states: np.ndarray) -> np.ndarray:
            """The states that go on with the word's own next letter."""
            low, high = self.extend(states[1], states[2], next_letter(states))
            return np.stack([states[0], low, high, states[3] + 1])[:, high > low]

        # A state: word, lowest rank, highest rank + 1, letters read.
        right = np.stack([np.arange(len(words)), np.zeros(len(words), int), np.full(len(words), len(self.words)), np.zeros(len(words), int)])
        wrong, found, steps = right[:, :0], [], 0
        while right.size or wrong.size:
            done = wrong[3] == sizes[wrong[0]]
            low, high = self.extend(wrong[1, done], wrong[2, done], 0)
            found.append(np.stack([wrong[0, done], low])[:, high > low])
            grown = [matched(wrong[:, ~done])]
            # A run that only the word itself ends with leads to no other word.
            right = right[:, (right[2] - right[1] > 1) | ~alone[right[0]]]
            free = right[:, right[3] >= exact[right[0]]]
            if free.size:
                low, high = self.extend(free[1], free[2], choices)
                letter, state = np.nonzero(high > low)
                inserted = np.stack([free[0, state], low[letter, state], high[letter, state], free[3, state]])
                left = free[3] < sizes[free[0]]
                other = left[state]
                other[other] = next_letter(inserted[:, other]) != letter[other] + 1
                one = np.array([[0], [0], [0], [1]])
                grown += [inserted, inserted[:, other] + one, free[:, left] + one]
            right = matched(right[:, right[3] < sizes[right[0]]])
            wrong = np.concatenate(grown, axis=1)
            steps += 1
            if steps % MERGE == 0:
                wrong = np.unique(wrong, axis=1)
        return np.concatenate(found, axis=1) if found else right[:2]
