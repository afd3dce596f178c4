"""Replaces personal data in texts by made-up values of the same kind.

E-mail addresses, IP addresses, phone, card and social security numbers, long hexadecimal keys and
names after a form of address are found by their patterns. Initials and particles of names stay. Where a document names such a person again
without the form of address, that is found too. Each value gets a surrogate derived from
it with a secret key: digits become digits and letters become letters of the same script and case,
so the format and length stay. Surrogates of given names end as names of that gender often do.

The same value gets the same surrogate everywhere, however it is written, so references between
documents survive. Different values never share a surrogate: all values of the corpus are checked
against each other, and where two collide, or a surrogate is a value that really occurs, one of them
draws again. Later draws have more room, in the end by getting longer, so that every value finds one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to this many texts with redrawn surrogates are sent to all executors; more are joined by a shuffle.
BROADCAST_TEXTS = 100_000

_PATTERNS = {
    "email": r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "key": r"\b(?=[a-fA-F]*\d)[0-9a-fA-F]{32,}\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<!\w)(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<!\w)\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)"
             r"|(?<![\d.-])\d{3}[ .-]\d{3}[ .-]\d{4}(?![\d-])",
    "card": r"(?<!\d)(?:\d{4}[ -]){3}\d{4}(?!\d)|(?<!\d)\d{13,}",
}
_VALUE = re.compile("|".join(f"(?P<{kind}>{p})" for kind, p in _PATTERNS.items()))
#: What every value but a name holds.
_MARK = re.compile(r"[\d@]")
_SPACE = re.compile(r"\s")
#: Forms of address in English, German, French and Spanish, by gender. Those in the first list can end in a full stop.
_SHORT = {"female": "Mrs Ms Mme Mlle Sra Srta Dra", "male": "Mr Sr", "family": "Dr Prof"}
_LONG = {
    "female": "Miss Madam Frau Madame Mademoiselle Señora Señorita Doña",
    "male": "Mister Sir Herr Herrn Monsieur Señor Don",
    "family": "Doctor Professor Doktor Professeur",
}
#: These are also words of their own, so in lower case they address nobody.
_WORDS = frozenset("miss madam sir don doctor professor".split())
_GENDER = {word.lower(): gender for words in (_SHORT, _LONG) for gender, names in words.items() for word in names.split()}


def _addresses(words: dict[str, str]) -> str:
    found = {form for names in words.values() for word in names.split() for form in (word, word.upper(), word.lower())}
    return "|".join(sorted(found - _WORDS, key=len, reverse=True))


#: Words within a name that stay as they are.
_PARTICLES = "van von der den de del della di da dos du la le las los zu zur af al el bin ibn ter ten y e"
_CAPITAL = r"[^\W\d_a-zß-ÿ]"
_PART = rf"{_CAPITAL}[^\W\d_]+(?:-[^\W\d_]+|['’]{_CAPITAL}[^\W\d_]+)*|{_CAPITAL}['’]{_CAPITAL}[^\W\d_]+"
_GAP = r"(?:[^\S\n]+(?:\n[^\S\n]*)?|\n[^\S\n]*)"
_TITLE = rf"(?:(?:{_addresses(_SHORT)})\b\.?|(?:{_addresses(_LONG)})\b)"
_BETWEEN = rf"(?:(?:{_TITLE}|(?:{_PARTICLES.replace(' ', '|')})\b|{_CAPITAL}\.){_GAP})*"
_NAME = re.compile(rf"(?<!\w)(?=[{''.join(sorted({w[0] for w in _GENDER} | {w[0].upper() for w in _GENDER}))}])({_TITLE}){_GAP}({_BETWEEN}(?:{_PART})(?:{_GAP}{_BETWEEN}(?:{_PART}))*)")
_NAME_PART = re.compile(rf"{_TITLE}|{_CAPITAL}\.|({_PART})")
_WORD = re.compile(r"\b[^\W\d_]+(?:-[^\W\d_]+|['’][^\W\d_a-zß-ÿ][^\W\d_]+)*\b")
#: After so many draws a surrogate no longer has to end or count like its value; after as many again it gets longer.
TRIES = 4
#: Vowels and consonants by script; a letter becomes another of its own row.
_ROWS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоу", "бвгдзклмнпрст", "αειου", "βγδζκλμνπρστ")
_ROW = {c: row for row in _ROWS for c in row} | dict.fromkeys("àáâãäåèéêëìíîïòóôõöùúûüæœø", _ROWS[0]) | dict.fromkeys("çñßýÿ", _ROWS[1])
_ENDINGS = {"female": {_ROWS[0]: "a", _ROWS[1]: "a", _ROWS[2]: "а", _ROWS[3]: "а"}, "male": {_ROWS[0]: "o", _ROWS[1]: "n", _ROWS[2]: "й", _ROWS[3]: "н"}}


def _marked(text: str) -> Iterator[tuple[int, int]]:
    """Runs of neighbouring words that hold a digit or an @ each."""
    start = end = -1
    mark = _MARK.search(text)
    while mark:
        first = mark.start()
        while first > 0 and not text[first - 1].isspace():
            first -= 1
        if first > end + 1 or end < 0:
            if end > 0:
                yield start, end
            start = first
        space = _SPACE.search(text, mark.end())
        end = space.start() if space else len(text)
        mark = _MARK.search(text, end)
    if end > 0:
        yield start, end


def _mentions(text: str, names: dict[str, str]) -> Iterator[tuple[int, int, str]]:
    """Capitalised words that are one of ``names`` (lower case, with their kinds), whole or as a part of a hyphenated word."""
    for m in _WORD.finditer(text):
        at = m.start()
        for word in [m[0]] if m[0].lower() in names else m[0].split("-"):
            if not word[0].islower() and word.lower() in names:
                yield at, at + len(word), names[word.lower()]
            at += len(word) + 1


def find(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and kind of each value in the text, in order and without overlaps."""
    found = [(*m.span(), m.lastgroup or "") for start, end in _marked(text) for m in _VALUE.finditer(text, start, end)]
    names: dict[str, str] = {}
    for m in _NAME.finditer(text):
        parts = [p for p in _NAME_PART.finditer(text, *m.span(2)) if p[1]]
        shouted = m[2].isupper()
        for i, part in enumerate(parts):
            kind = _GENDER[m[1].rstrip(".").lower()] if i == 0 and len(parts) > 1 else "family"
            found.append((*part.span(), kind))
            # What follows a line break or stands in a shouted sentence may be no name: it isn't looked for elsewhere.
            if i == 0 or not (shouted or "\n" in text[parts[0].end() : part.start()]):
                names.setdefault(part[0].lower(), kind)
    if names:
        found += _mentions(text, names)
    end = 0
    for start, stop, kind in sorted(found, key=lambda f: (f[0], -f[1])):
        if start >= end:
            yield start, stop, kind
            end = stop


def canonical(value: str, kind: str) -> str:
    """A value without its way of writing: digits only for numbers, lower case for the rest."""
    return re.sub(r"\D", "", value) if kind in ("ssn", "phone", "card") else value.lower()


def _draws(secret: bytes, kind: str, value: str, attempt: int) -> Iterator[int]:
    block = 0
    while True:
        yield from hashlib.blake2b(f"{kind}\0{value}\0{attempt}\0{block}".encode(), key=secret).digest()
        block += 1


def _letter(char: str, draw: int) -> str:
    row = _ROW.get(char)
    if row is None:  # another script: a letter from the same part of its alphabet
        first = ord(char) & ~31
        row = "".join(c for c in map(chr, range(first, first + 32)) if c.isalpha() and c.lower() == c) or char
    return row[draw % len(row)]


def surrogate(secret: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The made-up canonical value for a canonical value; each attempt gives another."""
    draws = _draws(secret, kind, value, attempt)
    wider = attempt // TRIES
    if kind == "ip":
        ranges = dict.fromkeys((1, 2, 3), (1, 254)) if wider else {1: (1, 9), 2: (10, 99), 3: (100, 254)}
        return ".".join(str(low + next(draws) * 251 % (high - low + 1)) for low, high in (ranges[len(part)] for part in value.split(".")))
    more = max(0, wider - 1)
    if kind == "email":
        value = "a" * more + value
    else:
        value += (value * more)[:more] if kind in ("family", *_ENDINGS) else "0" * more
    kept = value.rfind(".") if kind == "email" else len(value)
    made = []
    for i, char in enumerate(value):
        draw = next(draws) * 256 + next(draws)
        if i >= kept or (i == 0 and kind == "phone") or not char.isalnum():
            made.append(char)
        elif kind == "key":
            made.append("0123456789"[draw % 10] if char.isdigit() else "abcdef"[draw % 6])
        else:
            made.append(str(draw % 10) if char.isdigit() else _letter(char, draw))
    if kind in _ENDINGS and made and not wider:
        made[-1] = _ENDINGS[kind].get(_ROW.get(value[-1], ""), made[-1])
    return "".join(made)


def written_like(made: str, value: str, kind: str) -> str:
    """A surrogate in the writing of the value that it replaces: its separators and capitals."""
    if kind in ("ssn", "phone", "card"):
        digits = iter(made)
        return "".join([*(next(digits) if c.isdigit() else c for c in value), *digits])
    if len(made) != len(value):
        return made.upper() if value.isupper() else made[:1].upper() + made[1:] if value[:1].isupper() else made
    return "".join(m.upper() if c.isupper() else m for m, c in zip(made, value, strict=True))


def replace(text: str, secret: bytes, attempts: dict[str, int]) -> tuple[str, int]:
    """The text with all values replaced, and their number. ``attempts`` tells which draw a value takes, 0 if it isn't there."""
    parts, end, count = [], 0, 0
    for start, stop, kind in find(text):
        value = text[start:stop]
        plain = canonical(value, kind)
        made = surrogate(secret, kind, plain, attempts.get(f"{kind}:{plain}", 0))
        parts += [text[end:start], written_like(made, value, kind)]
        end, count = stop, count + 1
    return "".join([*parts, text[end:]]), count


def redrawn(documents: DataFrame, secret: bytes) -> DataFrame:
    """The values (kind, value, attempt) that can't keep their first surrogate."""

    @F.pandas_udf("array<struct<kind: string, value: string>>")
    def values(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted({(kind, canonical(t[a:b], kind)) for a, b, kind in find(t)}) for t in texts], dtype=object)

    @F.pandas_udf("string")
    def drawn(kinds: pd.Series, found: pd.Series, attempts: pd.Series) -> pd.Series:
        return pd.Series([surrogate(secret, *v) for v in zip(kinds, found, attempts, strict=True)], dtype=object)

    # Names of all kinds are told apart from each other.
    group = F.when(F.col("kind").isin("family", *_ENDINGS), "name").otherwise(F.col("kind")).alias("group")
    known = documents.where("text is not null").select(F.explode(values("text")).alias("found")).select("found.*").distinct().checkpoint()
    real = known.select(group, F.col("value").alias("made"), F.lit(True).alias("real")).distinct()
    current = known.withColumn("attempt", F.lit(0))
    while True:
        made = current.select("*", group, drawn("kind", "value", "attempt").alias("made")).checkpoint()
        claims = made.groupBy("group", "made").agg(F.min(F.struct("attempt", "value", "kind")).alias("first"), F.count("*").alias("claims"))
        clashes = claims.join(real, ["group", "made"], "left").where("claims > 1 or real").select("group", "made", "first", "real").checkpoint()
        if clashes.isEmpty():
            return current.where("attempt > 0")
        loses = F.col("first").isNotNull() & (F.coalesce("real", F.lit(False)) | (F.col("first.value") != F.col("value")) | (F.col("first.kind") != F.col("kind")))
        current = made.join(clashes, ["group", "made"], "left").select("kind", "value", (F.col("attempt") + F.coalesce(loses, F.lit(False)).cast("int")).alias("attempt"))


def replace_personal_data(documents: DataFrame, secret: str) -> DataFrame:
    """Replaces the values in column ``text`` and adds ``_replaced``, their number; other columns stay as they are.

    A null text stays null, with 0 replaced. Input columns named ``_replaced``, ``_attempts`` or ``_made`` are lost.
    """
    key = hashlib.blake2b(secret.encode(), digest_size=32).digest()
    again = redrawn(documents, key)

    @F.pandas_udf("text string, replaced int")
    def replaced(texts: pd.Series, attempts: pd.Series) -> pd.DataFrame:
        rows = [(None, 0) if t is None else replace(t, key, dict(a) if a is not None else {}) for t, a in zip(texts, attempts, strict=True)]
        return pd.DataFrame(rows, columns=["text", "replaced"])

    result = documents.withColumn("_attempts", F.lit(None).cast("map<string,int>"))
    if not again.isEmpty():

        @F.pandas_udf("array<string>")
        def names(texts: pd.Series) -> pd.Series:
            return pd.Series([sorted({f"{kind}:{canonical(t[a:b], kind)}" for a, b, kind in find(t)}) for t in texts], dtype=object)

        text_key = F.md5(F.encode("text", "UTF-8"))
        named = documents.where("text is not null").select(text_key.alias("_text_key"), F.explode(names("text")).alias("name")).distinct()
        by_text = named.join(again.select(F.concat_ws(":", "kind", "value").alias("name"), "attempt"), "name")
        by_text = by_text.groupBy("_text_key").agg(F.map_from_entries(F.collect_list(F.struct("name", "attempt"))).alias("_attempts")).checkpoint()
        by_text = F.broadcast(by_text) if by_text.count() <= BROADCAST_TEXTS else by_text
        result = documents.join(by_text, text_key == F.col("_text_key"), "left").drop("_text_key")
    result = result.withColumn("_made", replaced("text", "_attempts"))
    return result.withColumns({"text": F.col("_made.text"), "_replaced": F.col("_made.replaced")}).drop("_made", "_attempts")
