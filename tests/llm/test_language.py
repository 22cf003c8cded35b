import random

import numpy as np
import pytest

from revlife.llm import language

SAMPLES = {  # sentences made up for this test
    "en": "the river was wide and the weather turned cold before they reached the other shore with their boats",
    "de": "der fluss war breit und das wetter wurde kalt bevor sie mit ihren booten das andere ufer erreichten",
    "ru": "река была широкой и погода стала холодной прежде чем они достигли другого берега на своих лодках",
    "el": "το ποτάμι ήταν πλατύ και ο καιρός κρύωσε πριν φτάσουν στην άλλη όχθη με τις βάρκες τους",
}


def sentence(rng, lang, n):
    return " ".join(rng.choice(SAMPLES[lang].split()) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    rows = [(sentence(rng, lang, 30), lang) for lang in SAMPLES for _ in range(30)] + [(None, "en"), ("untold", None), ("", "de")]
    return language.train(spark.createDataFrame(rows, "text string, lang string"))


def test_held_out_texts_and_odd_rows(spark, model):
    rng = random.Random(9)
    rows = [(i, sentence(rng, lang, rng.randrange(6, 40)).upper(), lang) for i, lang in enumerate(list(SAMPLES) * 25)]
    odd = [(900, None, "und"), (901, "", "und"), (902, "12 + 7 = 19 — “…”", "und"), (903, "река " * 20_000, "ru"), (None, "the weather and the shore", "en"), (904, "漢字", None)]
    found = language.identify(spark.createDataFrame(rows + odd, "doc_id int, text string, lang string").repartition(3), model).collect()
    assert len(found) == len(rows + odd)
    wanted = {r[0]: r[2] for r in rows + odd}
    right = [r.lang_pred == wanted[r.doc_id] for r in found if r.doc_id is not None and r.doc_id < 900]
    assert np.mean(right) >= 0.97
    assert all(r.lang_pred == wanted[r.doc_id] for r in found if r.doc_id is None or r.doc_id in (900, 901, 902, 903))
    assert all(0 <= r.score <= 1 and (r.score > 0) == bool(r.spans) for r in found)
    assert all((r.score > 0) == (r.lang_pred != "und") for r in found if r.doc_id != 904)
    assert [(r.lang_pred in model.languages, r.score) for r in found if r.doc_id == 904] == [(True, 0)]


def test_spans_of_mixed_text(spark, model):
    text = f"{SAMPLES['en']}. {SAMPLES['de']}! {SAMPLES['ru']}"
    row = language.identify(spark.createDataFrame([(1, text)], "doc_id int, text string"), model).first()
    assert [s.lang for s in row.spans] == ["en", "de", "ru"]
    assert sum(s.words for s in row.spans) == len(text.split())
    assert abs(row.spans[1].start - len(SAMPLES["en"].split())) <= 1


def test_unlearned_scripts_are_in_no_language(spark, model):
    arabic, chinese = "كان النهر واسعا والطقس باردا", "河很宽天气变冷了"
    texts = [arabic, chinese, f"{SAMPLES['en']} {arabic}", f"the shore {arabic}", "the weather 😀😀😀😀😀😀😀 was ﬁne", "the 𠀀𠀀𠀀"]
    rows = language.identify(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1), model).orderBy("doc_id").collect()
    assert all(r.lang_pred in model.languages and r.score == 0 for r in rows[:2])
    assert [r.lang_pred for r in rows[2:]] == ["en", "en", "en", "en"]
    again = language.identify(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), model, with_row=True).orderBy("doc_id").collect()
    assert [(r.lang_pred, r.score, r.row.text) for r in again] == [(r.lang_pred, r.score, t) for r, t in zip(rows, texts, strict=True)]
    assert [s.lang for s in rows[2].spans] == ["en", "und"]
    share = lambda latin, text: latin / sum(c.isalpha() for c in text)
    wanted = [0, 0, *(share(sum(c.isascii() and c.isalpha() for c in t), t) for t in texts[2:4]), 1, 0.5]
    assert [r.score for r in rows] == pytest.approx(wanted)


def test_best_path_equals_every_path():
    from itertools import product

    rng = np.random.default_rng(1)
    scores, size, penalty = rng.normal(size=(14, 3)).astype(np.float32) * 3, np.array([5, 0, 6, 3]), 2.0
    first = np.cumsum(size) - size
    label = language._best_path(scores, first, size, penalty)
    value = lambda path, rows: sum(rows[i, x] for i, x in enumerate(path)) - penalty * sum(a != b for a, b in zip(path, path[1:]))
    for f, n in zip(first, size):
        rows = scores[f : f + n]
        assert value(label[f : f + n], rows) == pytest.approx(max(value(p, rows) for p in product(range(3), repeat=int(n))))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id int, text string, lang string")
    none = language.train(empty)
    assert language.identify(empty, none).collect() == []
    assert language.identify(spark.createDataFrame([(1, "text")], "doc_id int, text string"), none).first().lang_pred == "und"
