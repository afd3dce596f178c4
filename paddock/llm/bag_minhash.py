"""BagMinHash signatures: weighted-Jaccard sketches of multisets of word shingles.

Every shingle owns one unit of weight for each time it occurs. Random points fall on each unit over
time, as Poisson processes, and each point belongs to one of the signature's slots. A slot keeps
the first point that falls on a document. Two documents agree in a slot with exactly the
probability of their weighted Jaccard similarity, as they see the same points on the weight that
they share.

The units above the first are grouped into intervals that double in size. An interval draws the
first point for all its units at once and is halved only if that point comes early enough to
matter, so a shingle that occurs a million times costs little more than a rare one.
"""

from __future__ import annotations

import numpy as np

from paddock.llm.hashing import blocks, mix, unit, word_hashes

WORDS = 5
SLOTS = 144
SLOT_BYTES = 2
_HASH_BITS = 42
_LOW = np.uint64(0xFFFF)


def shingles(texts: list[str], words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of all texts: index of the text, hash and number of occurrences, sorted.

    A shingle is a run of ``words`` words, without regard to case and punctuation. A text with
    fewer words has one shingle, all its words; a text without words has none.
    """
    hashes, offsets = word_hashes(texts)
    counts = np.diff(offsets)
    length = np.minimum(counts, words)
    starts = np.arange(len(hashes))
    owner = np.repeat(np.arange(len(texts)), counts)
    starts = starts[starts + length[owner] <= offsets[owner + 1]]
    owner = owner[starts]
    total = np.zeros(len(starts), dtype=np.uint64)
    for i in range(words):
        inside = np.minimum(starts + i, max(len(hashes) - 1, 0))
        total += np.where(i < length[owner], mix(hashes[inside], seed=i), np.uint64(0))
    keys = (owner.astype(np.uint64) << np.uint64(_HASH_BITS)) | (mix(total) >> np.uint64(64 - _HASH_BITS))
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1)))
    occurrences = np.diff(first, append=len(keys))
    keys = keys[first]
    return (keys >> np.uint64(_HASH_BITS)).astype(np.int64), keys & np.uint64((1 << _HASH_BITS) - 1), occurrences


def _signatures(owner: np.ndarray, hashes: np.ndarray, weights: np.ndarray, texts: int, slots: int) -> np.ndarray:
    result = np.full(texts * slots, ~np.uint64(0))
    weight = np.bincount(owner, weights, minlength=texts)
    until = slots * (np.log(slots) + 3) / np.maximum(weight, 1)
    empty = weight == 0

    def fall(of: np.ndarray, points: np.ndarray, times: np.ndarray) -> None:
        """Keeps the points that are the first in their slot. The low bits of a time make room for the point's value."""
        value = (times.view(np.uint64) & ~_LOW) | (mix(points, 3) & _LOW)
        np.minimum.at(result, of * slots + (mix(points, 4) % np.uint64(slots)).astype(np.int64), value)

    while True:
        # Intervals of units [low, low + size) that the weight reaches into, with the time from which points count.
        parts = [(owner, mix(hashes), np.zeros(len(owner), np.int64), np.ones(len(owner), np.int64), weights, np.zeros(len(owner)))]
        low = 1
        while (more := np.flatnonzero(weights > low)).size:
            parts.append((owner[more], mix(hashes[more], low + 8), np.full(len(more), low), np.full(len(more), low), weights[more], np.zeros(len(more))))
            low *= 2
        of, keys, lows, sizes, limits, since = (np.concatenate(p) for p in zip(*parts, strict=True))
        while len(of):
            times = since - np.log(unit(mix(keys, 1))) / sizes
            early = np.flatnonzero(times <= until[of])
            of, keys, lows, sizes, limits, since = of[early], keys[early], lows[early], sizes[early], limits[early], times[early]
            at = lows + (unit(mix(keys, 2)) * sizes * (1 - 2.0**-52)).astype(np.int64)
            seen = np.flatnonzero(at < limits)
            fall(of[seen], keys[seen], since[seen])
            whole = np.flatnonzero(sizes > 1)
            half = sizes[whole] // 2
            single = np.flatnonzero(sizes == 1)
            if not len(whole) and len(single) < 4096:
                _single_units(of, keys, since, until, fall)
                break
            of = np.concatenate([of[single], of[whole], of[whole]])
            limits = np.concatenate([limits[single], limits[whole], limits[whole]])
            since = np.concatenate([since[single], since[whole], since[whole]])
            lows = np.concatenate([lows[single], lows[whole], lows[whole] + half])
            sizes = np.concatenate([sizes[single], half, half])
            keys = np.concatenate([mix(keys[single], 5), mix(keys[whole], 6), mix(keys[whole], 7)])
            inside = np.flatnonzero(lows < limits)
            of, keys, lows, sizes, limits, since = of[inside], keys[inside], lows[inside], sizes[inside], limits[inside], since[inside]
        missing = (result.reshape(texts, slots) == ~np.uint64(0)).any(axis=1) & ~empty
        if not missing.any():
            return result.reshape(texts, slots)
        again = missing[owner]
        owner, hashes, weights = owner[again], hashes[again], weights[again]
        until = until * 2


def _single_units(of: np.ndarray, keys: np.ndarray, since: np.ndarray, until: np.ndarray, fall) -> None:
    """All further points of single units, 32 at a time."""
    while len(of):
        chain = np.empty((len(of), 32), dtype=np.uint64)
        for i in range(32):
            keys = chain[:, i] = mix(keys, 5)
        times = since[:, None] + np.cumsum(-np.log(unit(mix(chain, 1))), axis=1)
        row, column = np.nonzero(times <= until[of, None])
        fall(of[row], chain[row, column], times[row, column])
        open_units = np.flatnonzero(times[:, -1] <= until[of])
        of, keys, since = of[open_units], keys[open_units], times[open_units, -1]


def signatures(texts: list[str], slots: int = SLOTS) -> list[bytes | None]:
    """The signature of each text, two bytes for each slot; none for a text without words."""
    found: list[bytes | None] = []
    for _, part in blocks(texts):
        owner, hashes, counts = shingles(part)
        values = (_signatures(owner, hashes, counts, len(part), slots) & _LOW).astype("<u2")
        has_words = np.bincount(owner, minlength=len(part)) > 0
        found += [v.tobytes() if there else None for v, there in zip(values, has_words, strict=True)]
    return found


def agreement(left: bytes, right: bytes) -> float:
    """The share of equal slots, an unbiased estimate of the weighted Jaccard similarity."""
    return float((np.frombuffer(left, "<u2") == np.frombuffer(right, "<u2")).mean())


def weighted_jaccard(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact similarity of two multisets, each given as sorted distinct hashes and their counts."""
    at = np.searchsorted(right[0], left[0])
    at[at == len(right[0])] = 0
    shared = np.minimum(left[1], np.where(right[0][at] == left[0], right[1][at], 0)).sum()
    return float(shared / (left[1].sum() + right[1].sum() - shared))
