import random

import numpy as np

from revlife.llm import quality


def made_up(rng, good):
    """A plain sentence, or one that shouts, repeats itself or is full of signs."""
    words = ["".join(rng.choice("abcdefghinorstu") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(5, 120))]
    if good:
        return " ".join(words).capitalize() + "."
    return rng.choice([" ".join(words).upper() + "!!!", " | ".join(words), "$$ ".join(words), f"{words[0]} " * 60])


def test_held_out_documents(spark):
    rng = random.Random(6)
    rows = [(i, made_up(rng, i % 4 > 0), int(i % 4 > 0)) for i in range(600)]
    documents = spark.createDataFrame([r[:2] for r in rows] + [(700, None), (701, ""), (702, "a" * 300_000), (None, "A text.")], "doc_id int, text string").repartition(3)
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 400] + [(700, 0), (701, None), (None, 1)], "doc_id int, quality int")
    found = {r.doc_id: r for r in quality.score(documents, quality.train(documents, labels)).collect()}
    assert len(found) == 604
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found.values())
    assert np.mean([found[i].predicted == label for i, _, label in rows if i >= 400]) >= 0.95


def test_without_labels_or_rows(spark):
    documents = spark.createDataFrame([(1, "A text.")], "doc_id int, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id int, quality int")
    for some in (labels, labels.limit(0)):
        model = quality.train(documents, some)
        assert [r.predicted for r in quality.score(documents, model).collect()] == [1]
        assert quality.score(documents.limit(0), model).collect() == []


def test_every_label_counts(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices("aeB1., !-", k=rng.randrange(30, 60))) for _ in range(24_000)]
    labels = [int(rng.random() < 0.7) for _ in texts]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(4)
    model = quality.train(documents, spark.createDataFrame(list(enumerate(labels)), "doc_id int, quality int"))
    # As many of the labelled texts are found poor as are marked poor.
    poor = quality.score(documents, model).where("predicted = 0").count()
    assert abs(poor - labels.count(0)) <= 3
