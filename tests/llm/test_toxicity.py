import random

import numpy as np

from revlife.llm import toxicity


def made_up(rng, toxic, size):
    """Made-up words; a toxic text holds one of three invented insults."""
    words = ["".join(rng.choice("abcdefghinorstuéñ") for _ in range(rng.randrange(2, 9))) for _ in range(size)]
    if toxic:
        words.insert(rng.randrange(len(words) + 1), rng.choice(["Blorkhead", "ZWEEBISH", "krumpét"]))
    return rng.choice([" ", "\n"]).join(words)


def test_held_out_documents(spark):
    rng = random.Random(8)
    rows = [(i, made_up(rng, i % 4 == 0, rng.choice([1, 20, 60, 400])), int(i % 4 == 0)) for i in range(900)]
    odd = [(1000, None), (1001, ""), (1002, "a" * 300_000), (None, "text"), (0, rows[0][1]), (1003, made_up(rng, True, 30_000))]
    documents = spark.createDataFrame([(*r[:2], 0.5, 1) for r in rows] + [(*r, 0.5, 1) for r in odd], "doc_id int, text string, score double, toxic int").repartition(3)
    labels = spark.createDataFrame([(r[0], r[2], "x") for r in rows if r[0] < 600] + [(1000, 0, "x"), (1001, None, "x"), (None, 1, "x")], "doc_id int, toxic int, text string")
    found = toxicity.score(documents, toxicity.train(documents, labels)).collect()
    assert len(found) == 906 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found)
    assert len({r.score for r in found if r.doc_id == 0}) == 1
    predicted = {r.doc_id: r.predicted for r in found}
    assert np.mean([predicted[i] == label for i, _, label in rows if i >= 600]) >= 0.97
    assert [predicted[i] for i in (1000, 1001, 1002)] == [0, 0, 0]


def test_places_stay_within_a_text():
    whole = [b"one text", b"", b"x", b"another one"]
    text, place = toxicity.places(whole)
    for k, one in enumerate(whole):
        assert set(place[text == k]) == set(toxicity.places([one])[1])


def test_without_both_labels_or_rows(spark):
    documents = spark.createDataFrame([(1, "A text.")], "doc_id int, text string")
    for label, expected in ((1, 1), (0, 0), (None, 0)):
        model = toxicity.train(documents, spark.createDataFrame([(1, label)], "doc_id int, toxic int"))
        assert [r.predicted for r in toxicity.score(documents, model).collect()] == [expected]
        assert toxicity.score(documents.limit(0), model).collect() == []
