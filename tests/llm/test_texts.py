"""Per-document operators against plain versions, on small made-up rows that include odd ones."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from paddock.llm.example_pages import example_pages
from paddock.llm.hashing import word_hashes
from paddock.llm.html_blocks import read_blocks
from paddock.llm.language import codewords, fit_language, language
from paddock.llm.main_text import fit_main_text, main_text
from paddock.llm.packing import cut_pieces, improve, pack
from paddock.llm.surrogates import find, redrawn, replace_personal_data, surrogate, written_like
from paddock.llm.toxicity import fit_toxicity, toxicity
from paddock.llm.word_bpe import WordTable, encode, read_tokenizer

ODD_TEXTS = [None, "", " \n", "a", "!!!", "x" * 5000, "İΣς é́ ﬁ 12²", "a\x1cb c", "don't <|endoftext|> stop", "same text", "same text"]
SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([*enumerate(ODD_TEXTS), (None, "no id")], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _sentences(words: str, count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choices(words.split(), k=12)) for _ in range(count)]


def test_word_hashes_ignore_case_and_punctuation():
    hashes, offsets = word_hashes(["Hello, World hello", "", "world!"])
    assert list(offsets) == [0, 3, 3, 4]
    assert hashes[0] == hashes[2] != hashes[1] == hashes[3]


def test_codewords_tell_all_languages_apart():
    for n in (2, 4, 6, 9, 40):
        code = codewords(n)
        assert len(np.unique(code, axis=0)) == n and (np.abs(code.sum(axis=0)) < n).all()


def test_language_of_held_out_and_odd_texts(spark, odd):
    words = {"en": "the house is under that green hill with some water", "de": "das haus steht unter einem hohen baum und schläft",
             "fr": "la maison est près de cette rivière où nous allons"}
    rows = [(i, t, name) for name, w in words.items() for i, t in enumerate(_sentences(w, 40, seed=1))]
    predict = language(fit_language(spark.createDataFrame([*rows, (1, None, "en"), (2, "text", None)], "doc_id long, text string, lang string")))
    test = spark.createDataFrame([(name, t) for name, w in words.items() for t in _sentences(w, 20, seed=2)], "lang string, text string")
    assert test.where(predict("text")["lang"] != test.lang).count() == 0
    found = {r.text: r.found for r in odd.select("text", predict("text").alias("found")).collect()}
    assert all(found[t].lang == "und" and found[t].ambiguous for t in (None, "", " \n", "!!!"))
    assert all(0 <= f.score <= 1 for f in found.values())
    signs = spark.createDataFrame([("² ½",), ("① Ⅷ 3",)], "text string").select(predict("text")["lang"]).collect()
    assert [r[0] for r in signs] == ["und", "und"]  # number signs are no letters


def test_language_without_training_rows(spark, odd):
    predict = language(fit_language(spark.createDataFrame([], "doc_id long, text string, lang string")))
    assert {r[0] for r in odd.select(predict("text")["lang"]).collect()} == {"und"}


def test_toxicity_learns_the_telling_words(spark, odd):
    clean, rude = "we met at the old market and talked about bread", "you utter numpty we met at the old market"
    rows = [(i, t, label) for label, w in enumerate((clean, rude)) for i, t in enumerate(_sentences(w, 200, seed=label))]
    rows = [(i, t, int("numpty" in t)) for i, t, _ in rows]
    score = toxicity(fit_toxicity(spark.createDataFrame([*rows, (9, None, 0), (8, "x", None)], "doc_id long, text string, toxic int")))
    test = spark.createDataFrame([(t,) for t in _sentences(rude, 100, seed=5)], "text string").select("text", score("text").alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == ("numpty" in r.text) for r in test]) > 0.97
    assert all(0 <= r[0] <= 1 for r in odd.select(score("text")).collect())


def test_main_text_on_held_out_pages(spark):
    model = fit_main_text(example_pages(150), steps=150)
    pages = example_pages(60, seed=99)
    right = [model.decode(blocks) == [b.label == 1 for b in blocks] for blocks in map(read_blocks, pages)]
    assert np.mean(right) > 0.8
    page = "<head><title>T</title></head><nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two <b>three.<p>Four five six.</article><footer>&copy; x"
    rows = spark.createDataFrame([(page,), (None,), ("",), ("<p",)], "html string").select(main_text(model)("html")).collect()
    assert [r[0] for r in rows] == ["A & B\n\nOne two three.\n\nFour five six.", "", "", ""]


@pytest.mark.parametrize("page, texts", [
    ("<head><title>T</title><p>Hello world.</p>", ["Hello world."]),
    ("<head><meta x><title>T</title>Bare text", ["Bare text"]),
    ("<head><title>T</title></head><p>a<svg><path/><text>x</text></svg>b", ["ab"]),
    ("<article><svg class=i /><p>Hello.</p></article>", ["Hello."]),
    ("<article><svg class=i/><p>Hello.</p></article>", ["Hello."]),
    ("<svg><foreignObject><p>label</p></foreignObject></svg><p>Hello.", ["Hello."]),
])
def test_open_elements_hide_no_text(page, texts):
    assert [b.text for b in read_blocks(page)] == texts


def test_many_open_elements_take_linear_time():
    blocks = read_blocks("<font class=f>x" * 20_000 + "<p>y" * 20_000)
    assert len(blocks) == 20_001 and blocks[-1].ancestors == ("font", ".f", "p")


def test_bpe_equals_the_tokenizer(odd, tokenizer_path):
    plain = Tokenizer.from_file(tokenizer_path)
    rows = encode(odd, tokenizer_path).collect()
    texts = dict(enumerate(ODD_TEXTS)) | {None: "no id"}
    assert len(rows) == len(texts)
    for row in rows:
        ids = plain.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == plain.decode(ids, skip_special_tokens=False)


def test_random_texts_get_the_tokenizers_ids(tokenizer_path, monkeypatch):
    monkeypatch.setattr("paddock.llm.word_bpe.MAX_WORDS", 3000)  # the table is emptied again and again
    table, rng = WordTable(read_tokenizer(tokenizer_path)), random.Random(3)
    texts = ["".join(rng.choices("abcDEé 1 2.,'-!<|>_\t\n#ß¿«»ñ日Σσς ²½", k=rng.randint(0, 40))) for _ in range(8000)]
    for first in range(0, len(texts), 500):
        part = texts[first : first + 500]
        expected = table.tokenizer.encode_batch(part, add_special_tokens=False)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in table.encode(part)] == [e.ids for e in expected]


def test_packing_is_whole_gapless_and_tight(spark, tokenizer_path):
    rng = random.Random(4)
    texts = [None, "", *(" ".join(["word"] * rng.randint(0, 90)) for _ in range(300))]
    documents = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    rows = pack(cut_pieces(documents, tokenizer_path, length=32), length=32).collect()
    lengths = {i: len((t or "").split()) + 1 for i, t in enumerate(texts)}
    assert sum(r.length for r in rows) == sum(lengths.values())
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append(r)
        assert r.start == r.piece * 32 and r.length == min(32, lengths[r.doc_id] - r.start)
    for pieces in sequences.values():
        end = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 32
    assert len(sequences) <= -(-sum(lengths.values()) // 32) + 1
    assert pack(cut_pieces(documents.limit(0), tokenizer_path)).count() == 0


def test_packing_searches_past_sequences_that_allow_no_exchange():
    lengths = np.array([1025] * 250 + [1100, 300, 1748])
    packed = improve([*([i] for i in range(250)), [250, 251], [252]], lengths, 2048)
    assert [251, 252] in [sorted(b) for b in packed] and sorted(i for b in packed for i in b) == list(range(253))


#: Made up for this test; none of these values belongs to anyone.
PRIVATE = (
    'Mrs Anna Miller and Mr Miller wrote to ann.m7@mail.example.com from 97.51.17.173, call +1 (017) 555-7713 or +1 017 555 7713, '
    'card 9807915762804490, again ANN.M7@MAIL.EXAMPLE.COM. Version 1.2.3 of 2024 stays.'
)


def test_surrogates_keep_format_and_coreference(spark):
    rows = spark.createDataFrame([(1, PRIVATE, 7), (2, None, 7), (3, "nothing here", 7)], "doc_id long, text string, replaced int")
    done = {r.doc_id: r for r in replace_personal_data(rows, "secret").collect()}
    text = done[1].text
    assert len(text) == len(PRIVATE) and text.endswith("Version 1.2.3 of 2024 stays.")
    assert not any(value in text.lower() for value in ("miller", "ann.m7", "97.51.17.173", "555-7713", "9807915762804490"))
    family = re.findall(r"Mrs \w+a (\w+) and Mr (\w+)", text)[0]
    assert family[0] == family[1]
    mails = re.findall(r"\S+@\S+\.\w+", text)
    assert mails[0] == mails[1].lower() and mails[1].isupper()
    assert re.sub(r"\D", "", text[text.index("call") : text.index(" or ")]) == re.sub(r"\D", "", text[text.index(" or ") : text.index(", card")])
    assert (done[2].text, done[2]._replaced, done[3].text, done[3].replaced) == (None, 0, "nothing here", 7)


def test_colliding_surrogates_are_drawn_again(spark):
    """Short addresses have few surrogates, so many collide at first."""
    secret = b"k"
    values = [f"{a}{b}@e.io" for a in "aeiou" for b in "aeiou"]
    assert len({surrogate(secret, "email", v) for v in values}) < len(values)
    rows = spark.createDataFrame([(v,) for v in values], "text string")
    attempts = {r.value: r.attempt for r in redrawn(rows, secret).collect()}
    made = [surrogate(secret, "email", v, attempts.get(v, 0)) for v in values]
    assert len(set(made)) == len(values) and not set(made) & set(values)


def test_every_short_name_finds_a_surrogate(spark):
    """Made-up people: there are fewer male names of a vowel and a consonant than given names here."""
    names = ["Al", "Ed", "Aj", "Oj", "Eb", "Ab", "Ik", "Um"]
    rows = spark.createDataFrame([(i, f"Mr {name} Miller came") for i, name in enumerate(names)], SCHEMA)
    made = [r.text.split()[1] for r in replace_personal_data(rows, "secret").collect()]
    assert len(set(made)) == len(names) and not set(made) & set(names) and all(m.istitle() for m in made)


def test_surrogates_get_room_to_differ():
    """Made-up values, each drawn often: the draws don't run out."""
    for kind, value in (("male", "al"), ("family", "ng"), ("email", "_@_.io"), ("ip", "1.1.1.1"), ("phone", "12345")):
        assert len({written_like(surrogate(b"k", kind, value, i), value, kind) for i in range(80)}) > 50


def test_names_are_replaced_wherever_the_document_repeats_them(spark):
    """A made-up person."""
    text = "Mr Miller called. Later Miller wrote, and MILLER's miller ground Smith-Miller flour. Yes Sir. The end. The rest."
    done = replace_personal_data(spark.createDataFrame([(1, text), (2, "Miller alone")], SCHEMA), "secret").orderBy("doc_id").collect()
    name = done[0].text.split()[1]
    first, rest = done[0].text.split("Yes Sir. ")
    assert name != "Miller" and first == f"Mr {name} called. Later {name} wrote, and {name.upper()}'s miller ground Smith-{name} flour. "
    assert rest == "The end. The rest." and done[0]._replaced == 4 and done[1].text == "Miller alone"


def test_very_long_runs_are_found_whole():
    assert [(a, b) for a, b, _ in find("7" * 40_000)] == [(0, 40_000)]


@pytest.mark.parametrize("text, names", [  # made-up names
    ("Dear Mr Miller", "Miller"), ("Hello Mr Miller", "Miller"), ("So Mr Miller left. Did Mrs Adams stay?", "Miller Adams"),
    ("Finally Mr Miller", "Miller"), ("Mr J. Miller", "Miller"), ("Mr O'Brien", "O'Brien"), ("Mr van der Berg", "Berg"),
    ("MR MILLER", "MILLER"), ("Mr\nMiller", "Miller"), ("mr Miller", "Miller"), ("Mr Juan Carlos Garcia Lopez", "Juan Carlos Garcia Lopez"),
    ("Dr. Maria Lopez and Prof. Dr. Weber", "Maria Lopez Weber"), ("Mr Miller's car. Later Miller came", "Miller Miller"),
    ("Yes Sir. Then we left", ""), ("We miss Paris", ""), ("Premier Smith", ""), ("a dr house", ""),
])
def test_names_after_a_form_of_address(text, names):
    assert [text[a:b] for a, b, _ in find(text)] == names.split()


def test_names_of_different_kinds_get_different_surrogates(spark):
    names = [a + b for a in "bcdf" for b in "aeiou"]
    rows = [(i, f"Mr {n.title()} Miller and Mr {m.title()}") for i, (n, m) in enumerate(zip(names, reversed(names), strict=True))]
    done = [r.text.split() for r in replace_personal_data(spark.createDataFrame(rows, SCHEMA), "secret").collect()]
    first, last = {r[1] for r in done}, {r[5] for r in done}
    assert len(first) == len(last) == len(names) and not first & last
