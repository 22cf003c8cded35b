import random

import pytest
import sentencepiece

from revlife.llm import pieces


@pytest.fixture(scope="module")
def model():
    return pieces.load_model(pieces.default_model_path())


def texts():
    rng = random.Random(12)
    syllables = "the ing tion é ça ß straße 漢字 ж на 12 3.5 -- __ != \t \r\n 😀 a aa aaa http:// () ñ".split(" ")
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randrange(1, 6)))
    made = ["".join(word() + rng.choice([" ", " ", "  ", "\n", "\n    ", " " * 37]) for _ in range(rng.randrange(40))) for _ in range(150)]
    odd = ["", " ", "  ", "\n", " \n ", "a", "▁x▁▁", "hello  world\n\n\tfoo", " " * 100, "a" * 5000, "ab" * 3000, "\x00\x01", "x" + " " * 17 + "漢", "�", "<s> </s> <0x0A>"]
    english = "It was the best of times, it was the worst of times; internationalization isn't unconstitutional."
    return made + odd + [english, english.upper(), english[::-1]]


def test_pieces_equal_those_of_merging(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model_path())
    rows = list(enumerate(texts()))
    df = spark.createDataFrame([(*r, "x") for r in rows] + [(None, "no id", None), (999, None, None)], "doc_id int, text string, id string").repartition(3)
    encoded = pieces.encode(df, model)
    found = {r.doc_id: r for r in pieces.decode(encoded, model).collect()}
    assert {r.doc_id: r for r in pieces.encode(df, model, decoded=True).collect()} == found
    assert found[999].pieces == [] and found[None].text == "no id" and len(found) == len(rows) + 2
    for i, text in rows:
        assert found[i].pieces == library.encode(text), text[:80]
        assert found[i].text == text.replace("▁", " ")


def test_suffix_index_finds_every_occurrence():
    import numpy as np

    text = "banana bandana ananas"
    points = np.array([ord(c) for c in text])
    index = pieces.SuffixIndex(points, 6)
    for part in ("a", "an", "ana", "anan", "banan", "ananas", "x", "nanb"):
        _, at = index.occurrences(np.array([[ord(c) for c in part]]))
        assert sorted(at) == [k for k in range(len(text)) if text.startswith(part, k)], part


def test_empty_table(spark, model):
    assert pieces.encode(spark.createDataFrame([], "doc_id int, text string"), model).collect() == []
