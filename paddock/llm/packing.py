"""Packs tokenized documents into as few sequences of a fixed length as possible.

Documents longer than a sequence are cut into full pieces and a rest. Pieces are dealt into groups
of about ``GROUP`` and each group is packed on its own: best fit in order of falling length, then a
local search over the sequences that still have room. It moves a piece, or exchanges one piece for
one or two others, whenever this raises the sum of the squared fills. Full sequences get fuller,
nearly empty ones drain, and emptied ones disappear. A group wastes less than one sequence on
average, so the number of groups hardly matters.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.hashing import blocks
from paddock.llm.word_bpe import BLOCK, read_tokenizer, word_table

GROUP = 20_000
#: So many sequences are searched before the search starts again at the emptiest, or goes on if they allowed no exchange.
RUN = 200
_PIECE = "piece int, start long, length long, ids_crc32 long"


def cut_pieces(documents: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Encodes every text, ends it with ``end_id`` and cuts it into pieces of at most ``length`` ids.

    Returns doc_id, piece (from 0), start (ids of the document before it), length and ids_crc32, the
    checksum of its ids as little-endian unsigned 32-bit integers. A null text counts as empty and
    still gives one piece, with the end id only.
    """
    tokenizer_json, end = read_tokenizer(tokenizer_path), np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(tokenizer_json)
        for batch in batches:
            found: list[tuple[int, int, int, int, int]] = []
            texts, row = ["" if t is None else t for t in batch["text"].to_pylist()], 0
            for _, part in blocks(texts, BLOCK):
                for ids in table.encode(part):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * length)):
                        cut = ids[at : at + 4 * length]
                        found.append((row, piece, at // 4, len(cut) // 4, zlib.crc32(cut)))
                    row += 1
            rows, *columns = (np.array(c) for c in zip(*found, strict=True)) if found else [np.zeros(0, int)] * 5
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows)), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {_PIECE}")


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of indices: each item, longest first, goes where the least room is left."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms: list[int] = []  # sorted; those with a bin
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        at = bisect_left(rooms, size)
        if at == len(rooms):
            bins.append([item])
            target, room = len(bins) - 1, capacity
        else:
            room = rooms[at]
            target = by_room[room].pop()
            bins[target].append(item)
            if not by_room[room]:
                rooms.pop(at)
        left = room - size
        if left:
            if not by_room[left]:
                insort(rooms, left)
            by_room[left].append(target)
    return bins


def improve(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Local search over the bins with room, emptiest first, until no exchange raises the squared fill
    or no fewer bins could hold the pieces.

    A bin gives a piece away where it fits. Otherwise it takes a shorter piece in return, or gives
    two pieces for one that is shorter than both together.
    """
    fill = np.array([int(lengths[b].sum()) for b in bins])
    open_bins = np.flatnonzero(fill < capacity)
    items = np.concatenate([bins[b] for b in open_bins]).astype(int) if len(open_bins) else np.zeros(0, int)
    home = np.repeat(open_bins, [len(bins[b]) for b in open_bins])
    size = lengths[items].astype(np.int64)

    def exchange(given: list[int], source: int) -> bool:
        """Gives these items to the fuller bin that they fill best, for nothing or for one shorter item."""
        amount = int(size[given].sum())
        room = capacity - fill[home]
        left = room - amount
        fuller = (home != source) & (fill[home] >= fill[source])
        moves = np.where(fuller & (left >= 0), left, capacity + 1)
        swaps = np.where(fuller & (size < amount) & (left + size >= 0), left + size, capacity + 1)
        if len(given) > 1:
            moves[:] = capacity + 1
        best = min((moves.min(), 0), (swaps.min(), 1))
        if best[0] > capacity:
            return False
        at = int((swaps if best[1] else moves).argmin())
        target = home[at]
        returned = int(size[at]) if best[1] else 0
        if best[1]:
            home[at] = source
        home[given] = target
        fill[target] += amount - returned
        fill[source] -= amount - returned
        return True

    fewest = -(-int(size.sum()) // capacity)
    order, at = open_bins[np.argsort(fill[open_bins], kind="stable")], 0
    while at < len(order) and (fill[open_bins] > 0).sum() > fewest:
        improved = False
        for source in order[at : at + RUN]:
            own = np.flatnonzero(home == source)
            for item in own[np.argsort(-size[own])]:
                if home[item] == source:
                    improved |= exchange([int(item)], source)
            own = np.flatnonzero(home == source)
            own = own[np.argsort(-size[own], kind="stable")]
            # Pieces of one length are alike, so two of each give all pairs.
            alike = np.concatenate([[False, False], size[own[2:]] == size[own[:-2]]])[: len(own)]
            for a, b in combinations(own[~alike].tolist(), 2):
                if home[a] == source == home[b]:
                    improved |= exchange([a, b], source)
        at += RUN
        if improved:
            order, at = open_bins[np.argsort(fill[open_bins], kind="stable")], 0
    opened = set(open_bins.tolist())
    kept = [b for i, b in enumerate(bins) if i not in opened]
    order = np.argsort(home, kind="stable")
    return kept + [list(g) for g in np.split(items[order], np.flatnonzero(np.diff(home[order])) + 1) if len(g)]


def pack(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Adds sequence_id and offset, the place of each piece in its sequence, to the result of ``cut_pieces``.

    Offsets leave no gap. Pieces that fill a sequence alone are not shuffled. The pieces are
    written to the checkpoint folder first, so that each has a fixed number to deal it by: copies
    of one document spread over all groups.
    """
    pieces = pieces.checkpoint()
    pieces = pieces.withColumn("number", F.monotonically_increasing_id())
    full, rest = pieces.where(F.col("length") >= length), pieces.where(F.col("length") < length)
    groups = max(1, -(-rest.count() // GROUP))
    columns = [*pieces.columns, "sequence_id", "offset"]
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id long, offset long"

    def run(key: tuple[int], frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("number", ignore_index=True)
        sizes = frame["length"].to_numpy(np.int64)
        bins = improve(best_fit(sizes, length), sizes, length)
        order = np.concatenate(bins).astype(int)
        sequence = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        ends = np.cumsum(sizes[order])
        starts = ends - sizes[order]
        packed = frame.iloc[order].drop(columns="dealt")
        packed["sequence_id"] = -1 - (key[0] + sequence * groups)
        packed["offset"] = starts - starts[np.flatnonzero(np.diff(sequence, prepend=-1))][sequence]
        return packed[columns]

    dealt = rest.withColumn("dealt", F.pmod(F.xxhash64("number"), F.lit(groups)))
    packed = dealt.groupBy("dealt").applyInPandas(run, schema)
    alone = full.withColumn("sequence_id", F.col("number")).withColumn("offset", F.lit(0).cast("long"))
    return packed.unionByName(alone).drop("number")
