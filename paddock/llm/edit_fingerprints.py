"""Fingerprints that tell how far apart two texts are in edits.

A pointer walks over the characters of a text. At each step it stays or moves on, which depends on
the step and the character under it and is the same for all texts. Written down step by step, the
characters under the pointer form a longer string. After an edit the walks over two texts mostly
meet again soon, so the number of edits becomes a number of differing places (the random-walk embedding
of edit distance into Hamming distance).

A fingerprint samples bits of that string. Each bit belongs to one place, drawn uniformly from the
whole string in a way that rarely changes when the string gets a little longer. To find near texts,
groups of sampled bits from several walks serve as bucket keys, and the pairs that meet are verified with the true
edit distance.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.hashing import blocks, mix
from paddock.llm.near_duplicates import candidate_pairs, joined, meeting_texts

BITS = 512
BLOCK = 1 << 22
KINDS = 256
#: For the search of near texts: independent walks, bands of each walk, and sampled bits of a band.
WALKS, BANDS, BAND_BITS = 4, 32, 24

#: Which bit a character of each kind gives, for each place of the fingerprint.
_BIT = (mix(np.arange(BITS * KINDS), 11) & np.uint64(1)).astype(np.uint8).reshape(BITS, KINDS)
_PICKS = np.argsort(mix(np.arange(BANDS * BITS), 12).reshape(BANDS, BITS), axis=1)[:, :BAND_BITS]


def _sampled_steps(steps: int) -> dict[int, list[int]]:
    """The bits that are taken anew at each step. A bit keeps the last step before the walk's end."""
    taken: dict[int, list[int]] = {}
    for bit in range(BITS):
        rng, step = random.Random(bit), 0
        while step < steps:
            taken.setdefault(step, []).append(bit)
            step = int((step + 1) / (1.0 - rng.random()))
    return taken


def _kinds(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number from 1 to 255 for every character, a 0 after each text; where each text starts and ends."""
    codes = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    kinds = (codes * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)
    kinds[kinds == 0] = 1
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    kinds[ends] = 0
    return kinds, np.concatenate([[0], ends[:-1] + 1]), ends


def fingerprints(texts: list[str], walk: int = 0) -> np.ndarray:
    """One row of ``BITS`` bits for each text; all zero for an empty one. Each ``walk`` gives other, independent bits."""
    result = np.zeros((len(texts), BITS), dtype=np.uint8)
    if not texts:
        return result
    kinds, place, ends = _kinds(texts)
    taken = _sampled_steps(8 * int((ends - place).max()) + 64)
    walking = np.flatnonzero(place < ends)
    place, ends, step = place[walking], ends[walking], 0
    while len(walking):
        moves = (mix(np.arange(step * KINDS, (step + 256) * KINDS), 13 + walk) & np.uint64(1)).astype(np.int64).reshape(256, KINDS)
        moves[:, 0] = 0
        for move in moves:
            under = kinds[place]
            if step in taken:
                on = np.flatnonzero(under)
                result[walking[on, None], taken[step]] = _BIT[taken[step]][:, under[on]].T
            place += move[under]
            step += 1
        on = place < ends
        walking, place, ends = walking[on], place[on], ends[on]
    return result


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """From 0 for unrelated to 1 for equal texts: how much more often than by chance two fingerprints agree."""
    return np.maximum(0.0, 2.0 * (left == right).mean(axis=1) - 1.0)


def _as_hex(bits: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in np.packbits(bits, axis=1)]


def _in_runs(documents: DataFrame) -> DataFrame:
    """Deals texts out so that each partition holds a run of documents by falling doc_id, and then the one after it.

    ``beyond`` is true for that last row. After the last document comes the first. The texts are
    shuffled once: a sort of the ids alone tells where the runs start.
    """
    rows = documents.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(-F.col("doc_id"), F.lit(2**63 - 1)).cast("long").alias("falling")
    ).withColumn("tie", F.xxhash64("text"))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    firsts = (
        rows.select("falling", "tie").repartitionByRange(parts, "falling")
        .groupBy(F.spark_partition_id()).agg(F.min(F.struct("falling", "tie")).alias("first")).select("first.*").orderBy("falling").toPandas()
    )
    starts, ties = firsts.falling.to_numpy(np.int64), firsts.tie.to_numpy(np.int64)
    runs = max(1, len(starts))

    @F.pandas_udf("array<int>")
    def placed(falling: pd.Series, tie: pd.Series) -> pd.Series:
        run = np.searchsorted(starts, falling.to_numpy(), side="right") - 1
        opens = (starts[run] == falling) & (ties[run] == tie)
        return pd.Series([[r, (r - 1) % runs] if o else [r] for r, o in zip(run.tolist(), opens, strict=True)])

    dealt = rows.select("*", F.posexplode(placed("falling", "tie")).alias("beyond", "run"))
    return dealt.repartitionById(runs, "run").sortWithinPartitions("beyond", "falling", "tie").select("doc_id", "text", F.col("beyond") == 1)


def edited(text: str, following: str) -> str:
    """The text with its last half, rounded down, replaced by as many characters from the start of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Fingerprints every text and a version of it whose last half comes from the next document by falling doc_id.

    Returns doc_id, n_chars, edited_text, fingerprint and edited_fingerprint (hexadecimal), and the
    likeness of the text's fingerprint to the edited text's (near_edited) and to the next
    document's (near_next). A null text counts as empty. Rows with one doc_id are ordered by a hash
    of their text; a null doc_id comes last. doc_id must be an integer.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[int | None, str]] = []
        size = 0

        def compare() -> pa.RecordBatch:
            ids, texts = zip(*waiting, strict=True)
            changed = [edited(a, b) for a, b in zip(texts[:-1], texts[1:], strict=True)]
            bits = fingerprints([*texts, *changed])
            own, other, following = bits[: len(changed)], bits[len(texts) :], bits[1 : len(texts)]
            return pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids[:-1], pa.int64()), "n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()), "edited_text": changed,
                "fingerprint": _as_hex(own), "edited_fingerprint": _as_hex(other),
                "near_edited": likeness(own, other), "near_next": likeness(own, following),
            })

        ended = False
        for batch in batches:
            for doc_id, text, beyond in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if ended:
                    break
                waiting.append((doc_id, text))
                size += len(text)
                ended = beyond
                if size > BLOCK and len(waiting) > 1:
                    yield compare()
                    waiting, size = waiting[-1:], len(text)
        if len(waiting) > 1:
            yield compare()

    return _in_runs(documents).mapInArrow(
        run, "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )


def _pairs_between_classes(texts: DataFrame) -> DataFrame:
    """All distinct pairs (a, b) of texts that share a bucket but no class, from ``texts`` (id, class, buckets)."""
    rows = texts.select("id", "class", F.explode("buckets").alias("bucket"))
    mixed = rows.groupBy("bucket").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least < most").select("bucket")
    rows = rows.join(mixed, "bucket")
    others = rows.select("bucket", F.col("id").alias("other"), F.col("class").alias("other_class"))
    pairs = rows.join(others, "bucket").where("id < other and class <> other_class")
    return pairs.select(F.col("id").alias("a"), F.col("other").alias("b")).distinct()


def near_texts(documents: DataFrame, share: float = 0.05) -> DataFrame:
    """Classes of texts that few edits turn into each other.

    Two texts are linked if their edit distance is at most ``share`` of the longer one's length. Each
    bucket's most central text is compared with the others first, then all pairs that this left in different classes.
    Returns text and class_id for every different text that is neither null nor empty.
    """

    @F.pandas_udf("array<long>")
    def buckets(texts: pd.Series) -> pd.Series:
        found = []
        for _, part in blocks(list(texts), BLOCK):
            bits = np.stack([fingerprints(part, walk) for walk in range(WALKS)], axis=1)
            values = np.packbits(bits[:, :, _PICKS], axis=3).astype(np.int64) @ (256 ** np.arange(BAND_BITS // 8))
            found += list(values.reshape(len(part), -1) + (np.arange(WALKS * BANDS) << BAND_BITS))
        return pd.Series(found, dtype=object)

    texts = documents.select("text").where("text <> ''").distinct().checkpoint().withColumn("id", F.monotonically_increasing_id())

    def near(pairs: DataFrame) -> DataFrame:
        for end in ("a", "b"):
            pairs = pairs.join(texts.select(F.col("id").alias(end), F.col("text").alias(f"{end}_text")), end)
        most = F.floor(F.greatest(F.char_length("a_text"), F.char_length("b_text")) * share)
        alike = pairs.where(F.abs(F.char_length("a_text") - F.char_length("b_text")) <= most)
        # With a limit the distance takes time in proportion to it, and is -1 beyond.
        return alike.where(F.call_function("levenshtein", "a_text", "b_text", most.cast("int")) >= 0).select("a", "b").checkpoint()

    meeting = meeting_texts(texts.select("id", buckets("text").alias("buckets")).checkpoint()).checkpoint()
    classes = meeting.select("id", F.col("id").alias("class"))
    classes = joined(classes, near(candidate_pairs(meeting))).checkpoint()
    classes = joined(classes, near(_pairs_between_classes(meeting.join(classes, "id")))).checkpoint()
    return texts.join(classes, "id", "left").select("text", F.coalesce("class", "id").alias("class_id"))
