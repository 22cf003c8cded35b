import hashlib
import random

from revlife.llm import substrings


def by_hand(rows, window):
    """The rule read literally: remember where each window first starts."""
    words = {i: (t or "").encode().split() for i, t in rows}
    first = {}
    for i in sorted(words):
        for s in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][s : s + window]), (i, s))
    out = {}
    for i, w in words.items():
        gone = set()
        for s in range(len(w) - window + 1):
            if first[tuple(w[s : s + window])] != (i, s):
                gone.update(range(s, s + window))
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        out[i] = (len(w), len(gone), kept.decode(), hashlib.sha256(kept).hexdigest())
    return out


def made_up_texts():
    """Random words with shared passages, copies, long repeats and odd rows."""
    rng = random.Random(5)
    word = lambda: rng.choice("ab é of the-long ñandú x1 zz".split()) + str(rng.randrange(40))
    passages = [[word() for _ in range(rng.randrange(5, 60))] for _ in range(8)]
    rows = []
    for i in range(150):
        parts = []
        for _ in range(rng.randrange(0, 6)):
            parts += rng.choice(passages) if rng.random() < 0.5 else [word() for _ in range(rng.randrange(1, 50))]
        rows.append((i * 3 - 20, "".join(p + rng.choice([" ", "\n", "\t  ", "\r\n"]) for p in parts)))
    rows += [(1000, None), (1001, ""), (1002, " \n "), (1003, "one"), (1004, "spam " * 500), (1005, rows[7][1]), (1006, rows[7][1]), (1007, "no break space " * 12)]
    # Control characters inside words, made up for this test.
    rows += [(2000 + i, " ".join([*passages[i % 8], f"a{c}b", c, f"{c}{i}", *passages[(i + 1) % 8] * 2])) for i, c in enumerate("\x00\x01\x08\x0e\x1b\x1c\x1f\x7f" * 2)]
    return rows


def run(spark, rows, **kw):
    df = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'x' AS id", "1 AS kept", "2 AS spans").repartition(5)
    return {r.doc_id: (r.n_words, r.n_removed, r.kept, r.kept_sha256) for r in substrings.remove_repeated_windows(df, **kw).collect()}


def test_equals_literal_reading(spark):
    rows = made_up_texts()
    assert run(spark, rows) == by_hand(rows, 20)
    assert run(spark, rows, window=5) == by_hand(rows, 5)


def test_frequent_phrases_take_the_other_route(spark, monkeypatch):
    monkeypatch.setattr(substrings, "HOT_SAMPLE", 0.9)
    monkeypatch.setattr(substrings, "HOT_SHARE", 0.01)
    rows = made_up_texts()
    line = "this line stands at the top of very many texts here "
    rows = [(i, line + (t or "")) for i, t in rows]
    texts = spark.createDataFrame(rows, "id bigint, text string")
    assert len(substrings._hot_phrases(texts, 8)) > 0
    assert run(spark, rows, window=8) == by_hand(rows, 8)


def test_empty_table(spark):
    assert run(spark, []) == {}
    assert run(spark, [(None, "a b"), (1, None)]) == {1: (0, 0, "", hashlib.sha256(b"").hexdigest())}


def test_long_words_of_opposite_letters_differ(spark):
    pattern = "".join("ab"[bin(k).count("1") % 2] for k in range(4096))
    rows = [(k, " ".join([f"w{i}" for i in range(19)] + [last])) for k, last in enumerate([pattern, pattern.translate(str.maketrans("ab", "ba"))])]
    assert [run(spark, rows)[k][1] for k in (0, 1)] == [0, 0]


def test_repeated_rows_and_shared_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text), (1, text), (2, "short"), (3, text + " end"), (3, text + " end"), (5, text), (5, "x " + text + " y"), (5, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted((r.doc_id, r.n_words, r.n_removed) for r in substrings.remove_repeated_windows(df).collect())
    assert got == [(1, 30, 0), (1, 30, 0), (2, 1, 0), (3, 31, 30), (3, 31, 30), (5, 0, 0), (5, 30, 0), (5, 32, 0)]
