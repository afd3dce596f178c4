"""Finds documents that are nearly equal: weighted Jaccard similarity of their word shingles of 0.8 or more.

1. Exact copies are merged, so that a text counts once however often it occurs.
2. Each text gets a BagMinHash signature, which is cut into ``BANDS`` bands. Texts with an equal
   band meet in a bucket.
3. In each bucket the most central text, the one that meets most others over all its buckets, is
   compared with all others. In a group of edited copies this is a text near the original, and the
   same for nearly all buckets, so one comparison for each copy links most of the group.
4. Pairs whose signatures agree well enough are verified on the texts' whole shingle multisets.
   Linked texts form a class, through any number of links.
5. In buckets that still hold several classes, all pairs of texts of different classes are compared,
   on the whole multisets. Large buckets are cut into parts, and each two parts meet in a tile of
   their own, so that the pairs of one bucket spread over many tasks. A tile returns no more links
   than it has texts, however many of its pairs are similar.

So a link can be missed only if two similar texts have no band in common. For a similarity of exactly
0.8 the chance is below 1 in 1,000, and it falls fast above.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from paddock.llm.bag_minhash import SLOT_BYTES, SLOTS, shingles, signatures, weighted_jaccard
from paddock.llm.components import components
from paddock.llm.hashing import blocks

BANDS = 24
BAND_BYTES = SLOTS * SLOT_BYTES // BANDS
#: A pair is left unverified if its signatures agree by this much less than asked, over four standard deviations.
MARGIN = 0.15
#: A part of a large bucket holds about so many texts, or so many bytes of text if that is less.
PART_TEXTS, PART_BYTES = 256, 1 << 23
#: Up to this many text keys (16 bytes each) are sent to all executors instead of shuffling the texts.
BROADCAST_KEYS = 1_000_000


def _text_key() -> Column:
    return F.unhex(F.md5(F.encode("text", "UTF-8")))


@F.pandas_udf(BinaryType())
def _signature(texts: pd.Series) -> pd.Series:
    return pd.Series(signatures(["" if t is None else t for t in texts]), dtype=object)


@F.pandas_udf(DoubleType())
def _agreement(left: pd.Series, right: pd.Series) -> pd.Series:
    slots = [np.frombuffer(b"".join(side), "<u2").reshape(len(side), -1) for side in (left, right)]
    return pd.Series((slots[0] == slots[1]).mean(axis=1))


@F.pandas_udf(BinaryType())
def _bag(texts: pd.Series) -> pd.Series:
    """The shingles of a text: their hashes in order, then their counts, as 32-bit integers."""
    found = []
    for _, part in blocks(list(texts)):
        owner, hashes, counts = shingles(part)
        cuts = np.searchsorted(owner, np.arange(len(part) + 1))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            found.append((hashes[a:b] >> np.uint64(10)).astype("<u4").tobytes() + counts[a:b].astype("<u4").tobytes())
    return pd.Series(found, dtype=object)


@F.pandas_udf(DoubleType())
def _similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    bags = [[np.split(np.frombuffer(b, "<u4"), 2) for b in side] for side in (left, right)]
    return pd.Series([weighted_jaccard(a, b) for a, b in zip(*bags, strict=True)], dtype=float)


def _buckets() -> Column:
    """The bucket keys of a signature: a hash of each band with its number."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda band: F.xxhash64(band, F.substring(F.col("signature"), band * BAND_BYTES + 1, F.lit(BAND_BYTES))),
    )


def meeting_texts(texts: DataFrame) -> DataFrame:
    """Those of ``texts`` (id, buckets, ...) that meet others, with ``crowd``: how many, over all buckets."""
    rows = texts.select("id", F.explode("buckets").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("rows")).where("rows > 1")
    return texts.join(rows.join(shared, "bucket").groupBy("id").agg(F.sum("rows").alias("crowd")), "id")


def candidate_pairs(texts: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of each bucket's most central text with its others, from ``texts`` (id, crowd, buckets)."""
    rows = texts.select("id", "crowd", F.explode("buckets").alias("bucket"))
    central = rows.groupBy("bucket").agg(F.min_by("id", F.struct(-F.col("crowd"), "id")).alias("other"), F.count("*").alias("rows")).where("rows > 1")
    compared = rows.join(central, "bucket").where("id <> other")
    return compared.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _bags(documents: DataFrame, texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The shingles (id, bag) of the texts that ``ids`` names. ``texts`` has id and text_key."""
    wanted = ids.join(texts.select("id", "text_key"), "id").checkpoint()
    keys = F.broadcast(wanted) if wanted.count() <= BROADCAST_KEYS else wanted
    bags = documents.where("text is not null").select(_text_key().alias("text_key"), "text").join(keys, "text_key").select("id", _bag("text").alias("bag"))
    return bags.groupBy("id").agg(F.first("bag").alias("bag"))


def _links(documents: DataFrame, texts: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` whose whole texts are similar. ``texts`` has id, text_key and signature."""
    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("id").alias(end), F.col("signature").alias(f"{end}_signature")), end)
    likely = pairs.where(_agreement("a_signature", "b_signature") >= similarity - MARGIN).select("a", "b").checkpoint()
    bags = _bags(documents, texts, likely.select(F.col("a").alias("id")).union(likely.select("b")).distinct())
    verified = likely
    for end in ("a", "b"):
        verified = verified.join(bags.select(F.col("id").alias(end), F.col("bag").alias(f"{end}_bag")), end)
    return verified.where(_similarity("a_bag", "b_bag") >= similarity).select("a", "b").checkpoint()


def _tiles(texts: DataFrame) -> DataFrame:
    """Where texts of different classes meet: id, class and an array of tiles, from ``texts`` (id, class, size, buckets).

    A tile (bucket, low, high, side) compares part ``low`` of a bucket with part ``high``; ``side`` tells
    in which of them the text is: 1, 2, or 3 for both. The largest class of a large bucket has parts of its own,
    which don't meet each other.
    """
    rows = texts.select("id", "class", "size", F.explode("buckets").alias("bucket"))
    sizes = rows.groupBy("bucket", "class").agg(F.count("*").alias("rows"), F.sum("size").alias("size"))
    sizes = sizes.groupBy("bucket").agg(
        F.max(F.struct("rows", "size", "class")).alias("main"), F.sum("rows").alias("rows"), F.sum("size").alias("size"), F.count("*").alias("classes")
    ).where("classes > 1")

    def parts(count: Column, size: Column) -> Column:
        return F.ceil(F.greatest(count / PART_TEXTS, size / PART_BYTES)).cast("int")

    whole = parts(F.col("rows"), F.col("size")) <= 1
    sizes = sizes.select(
        "bucket", F.when(~whole, F.col("main.class")).alias("main"),
        F.when(whole, 0).otherwise(parts(F.col("main.rows"), F.col("main.size"))).alias("own"),
        F.when(whole, 1).otherwise(F.greatest(F.lit(1), parts(F.col("rows") - F.col("main.rows"), F.col("size") - F.col("main.size")))).alias("others"),
    )
    dealt = F.xxhash64("id", "bucket")
    in_main = F.col("class").eqNullSafe(F.col("main"))
    placed = rows.join(sizes, "bucket").select(
        "id", "class", "bucket", (F.col("own") + F.col("others") - 1).alias("last"), F.when(in_main, F.col("own")).otherwise(0).alias("first"),
        F.when(in_main, F.pmod(dealt, "own")).otherwise(F.col("own") + F.pmod(dealt, "others")).cast("int").alias("part"),
    )
    tiles = F.transform(F.sequence("first", "last"), lambda other: F.struct(
        "bucket", F.least("part", other).alias("low"), F.greatest("part", other).alias("high"),
        F.when(other == F.col("part"), 3).when(other > F.col("part"), 1).otherwise(2).alias("side"),
    ))
    return placed.groupBy("id", "class").agg(F.flatten(F.collect_list(tiles)).alias("tiles"))


def joining_pairs(bags: list[bytes], classes: list[int], sides: list[int], similarity: float) -> list[tuple[int, int]]:
    """Compares all texts of side 1 with all of side 2 and returns similar ones (their places) that join all classes with a link."""
    side, label = np.array(sides), np.array(classes)
    hashes, counts = (np.concatenate(part) for part in zip(*(np.split(np.frombuffer(b, "<u4"), 2) for b in bags), strict=True))
    counts = counts.astype(np.int64)
    # The second, third, ... occurrence of a shingle in a text is an element of its own, so multisets become sets.
    occurrence = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    elements = np.repeat(hashes.astype(np.uint64) << np.uint64(32), counts) | occurrence.astype(np.uint64)
    owner = np.repeat(np.repeat(np.arange(len(bags)), [len(b) // 8 for b in bags]), counts)
    weight = np.bincount(owner, minlength=len(bags))
    starts = np.cumsum(weight) - weight
    facing = np.flatnonzero(side[owner] & 2)
    facing = facing[np.argsort(elements[facing], kind="stable")]
    values, whose = elements[facing], owner[facing]
    found = []
    for i in np.flatnonzero(side & 1):
        open_ones = (side & 2 > 0) & (label != label[i])
        if not open_ones.any():
            continue
        own = elements[starts[i] : starts[i] + weight[i]]
        first = np.searchsorted(values, own)
        times = np.searchsorted(values, own, side="right") - first
        shared = np.bincount(whose[np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)], minlength=len(bags))
        near = open_ones & (shared / (weight + weight[i] - shared) >= similarity)
        while near.any():
            j = int(near.argmax())
            found.append((int(i), j))
            label[label == label[j]] = label[i]
            near &= label != label[i]
    return found


def _links_between(documents: DataFrame, texts: DataFrame, classed: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that join all classes with similar texts in a common bucket. ``classed`` has id, class, size and buckets."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for _, tile in groupby(rows, key=lambda row: row[:3]):
            _, _, _, sides, ids, classes, bags = zip(*tile, strict=True)
            if found := joining_pairs(bags, classes, sides, similarity):
                yield pa.RecordBatch.from_pydict({end: pa.array([ids[pair[k]] for pair in found], pa.int64()) for k, end in enumerate("ab")})

    tiles = _tiles(classed).checkpoint()
    rows = tiles.join(_bags(documents, texts, tiles.select("id")), "id").select(F.explode("tiles").alias("tile"), "id", "class", "bag")
    rows = rows.select("tile.*", "id", "class", "bag").repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    return rows.mapInArrow(run, "a long, b long").distinct().checkpoint()


def joined(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (id, class) after joining those that ``links`` (a, b) connect."""
    for end in ("a", "b"):
        links = links.join(classes.select(F.col("id").alias(end), F.col("class").alias(f"{end}_class")), end)
    whole = components(links.select(F.col("a_class").alias("a"), F.col("b_class").alias("b")).distinct())
    return classes.join(whole.withColumnRenamed("node", "class"), "class", "left").select("id", F.coalesce("component", "class").alias("class"))


def near_duplicates(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Returns text_key, the digest of a text, and class_key, which texts of one class share.

    One row for each different text with at least one word. Texts with fewer than five words are
    similar only if all their words are equal. Null texts and texts without words have no row: they
    are nobody's duplicate.
    """
    texts = documents.where("text is not null").select(_text_key().alias("text_key"), _signature("text").alias("signature"), F.octet_length("text").alias("size"))
    texts = texts.groupBy("text_key").agg(F.first("signature").alias("signature"), F.first("size").cast("long").alias("size"))
    texts = texts.where("signature is not null").checkpoint().withColumn("id", F.monotonically_increasing_id())
    meeting = meeting_texts(texts.select("id", "size", _buckets().alias("buckets"))).checkpoint()
    classes = meeting.select("id", F.col("id").alias("class"))
    classes = joined(classes, _links(documents, texts, candidate_pairs(meeting), similarity)).checkpoint()
    classes = joined(classes, _links_between(documents, texts, meeting.join(classes, "id"), similarity)).checkpoint()
    return texts.join(classes, "id", "left").select("text_key", F.coalesce("class", "id").alias("class_key"))


def duplicate_classes(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Returns doc_id and class_id, the smallest doc_id among the documents that are nearly equal, for every document.

    A document without words is alone in its class.
    """
    keyed = documents.select("doc_id", _text_key().alias("text_key")).join(near_duplicates(documents, similarity), "text_key", "left").checkpoint()
    classes = keyed.groupBy("class_key").agg(F.min("doc_id").alias("class_id")).where("class_key is not null").checkpoint()
    alone = keyed.where("class_key is null").select("doc_id", F.col("doc_id").alias("class_id"))
    return keyed.join(classes, "class_key").select("doc_id", "class_id").unionByName(alone)


def drop_near_duplicates(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Keeps one document of each class, that with the smallest doc_id, and all documents without words.

    Of repeated rows with this doc_id and text, one stays. All columns are kept as they are.
    """
    keyed = documents.select("doc_id", _text_key().alias("text_key")).join(near_duplicates(documents, similarity), "text_key").checkpoint()
    kept = keyed.groupBy("class_key").agg(F.min(F.struct("doc_id", "text_key")).alias("kept"), F.count("*").alias("rows")).where("rows > 1")
    others = keyed.join(kept, "class_key").groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text")).agg(
        F.count("*").alias("_rows"), F.bool_or((F.struct("doc_id", "text_key") == F.col("kept"))).alias("_stays")
    )
    others = others.where("not _stays or _rows > 1").checkpoint()
    removed = F.broadcast(others) if others.count() <= BROADCAST_KEYS else others
    matches = documents["doc_id"].eqNullSafe(F.col("_id")) & (_text_key() == F.col("_text"))
    result = documents.join(removed.select("_id", "_text"), matches, "left_anti")
    repeated = removed.where("_stays")
    if repeated.isEmpty():
        return result
    return result.unionByName(documents.join(repeated.select("_id", "_text"), matches, "left_semi").dropDuplicates(["doc_id", "text"]))
