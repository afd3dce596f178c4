"""BPE encoding and decoding through tables of distinct words.

Texts are split at white space. Each distinct run of characters between is encoded once, by the words
that the tokenizer's pattern finds in it, and its ids are kept in a table; the ids of a text are then
joined run by run, in order of position. Runs repeat so often that most of them never reach the
tokenizer.

Each task builds its own table as it reads, which needs no shuffle. A table is emptied when it
holds ``MAX_WORDS`` runs and words, so its memory is bounded and no result depends on it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from paddock.llm.hashing import blocks

MAX_WORDS = 300_000
BLOCK = 1 << 19
WORD_END = "</w>"
#: Lower-case letters of the texts that are split here: ASCII and the accented letters of Latin-1.
_LETTERS = "a-zß-öø-ÿ"
#: Texts with any of these are split at white space only, and the tokenizer does the rest.
_UNUSUAL = re.compile(r"<\||[^\t\n\r -~À-ÖØ-öø-ÿ«»¡¿]")
_SPACES = re.compile("[ \t\n\r]+")
#: Byte-level tokenizers write the bytes that aren't visible characters as the characters from 256 on.
_HIDDEN_BYTES = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
_VISIBLE = {byte: 256 + i for i, byte in enumerate(_HIDDEN_BYTES) if byte != 32}


class WordTable:
    """Ids and decoded pieces of words, filled on demand."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        steps = json.loads(tokenizer_json)["pre_tokenizer"]["pretokenizers"]
        pattern = next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split")
        self.word = re.compile(pattern.replace(r"\p{L}", _LETTERS).replace(r"\p{N}", "0-9"))
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.pieces = np.empty(max(vocabulary.values()) + 1, dtype=object)
        self.pieces[list(vocabulary.values())] = list(vocabulary)
        self.ends = np.array([p is not None and p.endswith(WORD_END) for p in self.pieces])
        self.ids: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Encodes words that the pattern found, a thousand at a time; their last pieces tell them apart."""
        words.sort(key=str.isascii)
        groups = [words[i : i + 1000] for i in range(0, len(words), 1000)]
        lines = [" ".join(g) for g in groups]
        lines = [line if line.isascii() else line.encode().decode("latin-1").translate(_VISIBLE) for line in lines]
        for group, found in zip(groups, self.plain.encode_batch_fast(lines, add_special_tokens=False), strict=True):
            ids = np.array(found.ids, dtype="<u4")
            ends = ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()
            raw = ids.tobytes()
            self.ids.update(zip(group, [raw[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)], strict=True))

    def _learn_runs(self, runs: list[str]) -> None:
        """Encodes lower-case runs of characters by their words; letters only are one word."""
        mixed = {run: self.word.findall(run) for run in runs if not run.isalpha()}
        words = {run for run in runs if run not in mixed}.union(*mixed.values())
        self._learn([word for word in words if word not in self.ids])
        ids_of = self.ids.__getitem__
        self.ids.update([(run, b"".join(map(ids_of, words))) for run, words in mixed.items()])

    def _learn_unusual(self, runs: list[str]) -> None:
        """Encodes runs of characters with the whole tokenizer."""
        for run, found in zip(runs, self.tokenizer.encode_batch_fast(runs, add_special_tokens=False), strict=True):
            self.ids[run] = np.array(found.ids, dtype="<u4").tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        unusual = [_UNUSUAL.search(t) is not None for t in texts]
        split = [_SPACES.split(t) if u else t.lower().split() for t, u in zip(texts, unusual, strict=True)]
        usual, other = (set().union(*(runs for runs, u in zip(split, unusual, strict=True) if u == kind)) for kind in (False, True))
        new = [run for run in usual if run not in self.ids]
        if len(self.ids) + len(new) + len(other) > MAX_WORDS:
            self.ids.clear()
            new = list(usual)
        self._learn_runs(new)
        self._learn_unusual([run for run in other if run not in self.ids])
        for runs in split:
            yield b"".join(map(self.ids.__getitem__, runs))

    def decode(self, ids: bytes) -> str:
        """The text that the tokenizer gives for these ids: their pieces with spaces between."""
        return " ".join(self.pieces[np.frombuffer(ids, dtype="<u4")].tolist())


@lru_cache(maxsize=1)
def word_table(tokenizer_json: str) -> WordTable:
    """The table of this Python worker; it lives on for the worker's next tasks.

    Tasks already fill the cores, so the tokenizer starts no threads of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTable(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The tokenizer's definition, read once by the caller and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encodes and decodes every text.

    Returns doc_id, ids (binary: little-endian unsigned 32-bit integers) and decoded, the text that
    the tokenizer's decode gives for these ids. A null text counts as empty. The tokenizer must be a
    byte-level BPE with word ends that lower-cases, drops white space and has no decoder.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(tokenizer_json)
        for batch in batches:
            texts = ["" if t is None else t for t in batch["text"].to_pylist()]
            for first, part in blocks(texts, BLOCK):
                ids = list(table.encode(part))
                decoded = [table.decode(i) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(part)), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary, decoded string")
