import hashlib
import random
import re

from revlife.llm import contamination, lines

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def by_hand(documents, items, window=13):
    out = {}
    for i, text in documents:
        w, hit, ids = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            size = min(window, len(p))
            for s in range(len(p) - size + 1) if p and item is not None else []:
                for at in range(len(w) - size + 1):
                    if w[at : at + size] == p[s : s + size]:
                        hit.update(range(at, at + size))
                        ids.add(str(item))
        sha = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        out[i] = (len(w), len(hit), len(ids), sha, bool(hit) and 20 * len(hit) >= len(w))
    return out


def test_equals_literal_reading(spark):
    rng = random.Random(2)
    word = lambda: rng.choice(["the", "Of", "é", "É", "x1", "ñu", "and"]) + rng.choice(["", "", str(rng.randrange(9))])
    text = lambda n: "".join(word() + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, text(rng.choice([3, 9, 13, 14, 40]))) for i in range(12)]
    items += [(20, None), (21, " ?! "), (22, "Lonely"), (23, items[4][1]), (4, text(20)), (None, text(15)), (24, "a a a"), (25, "spam " * 15)]
    documents = []
    for i in range(80):
        parts = [text(rng.randrange(0, 60))]
        for _ in range(rng.randrange(3)):
            whole = words(rng.choice(items)[1])
            cut = rng.randrange(len(whole)) if whole and rng.random() < 0.4 else 0
            parts += [" ".join(whole[cut:]).upper().replace("É", "é"), text(rng.randrange(0, 300))]
        documents.append((i, " ".join(parts)))
    documents += [(100, None), (101, ""), (102, "lonely"), (103, "a a a a a b a a"), (104, "Spam " * 40)]
    df = spark.createDataFrame([(*d, "x", 1) for d in documents], "doc_id bigint, text string, word string, n int").repartition(3)
    got = contamination.contaminated_documents(df, spark.createDataFrame(items, "item_id bigint, text string"))
    wanted = by_hand(documents, items)
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == wanted
    assert len({w[1] for w in wanted.values()}) > 5


def test_share_is_exact(spark):
    """7 of 140 words are one in twenty."""
    items = spark.createDataFrame([(1, "a b c d e f g")], "item_id int, text string")
    rows = [(1, "a b c d e f g " + "x " * 133), (2, "a b c d e f g " + "x " * 134)]
    found = contamination.contaminated_documents(spark.createDataFrame(rows, "doc_id int, text string"), items)
    assert {r.doc_id: r.contaminated for r in found.collect()} == {1: True, 2: False}


def test_repeated_rows_are_one_document(spark):
    """Five words of a passage are no match, however often their row is stored."""
    items = spark.createDataFrame([(1, "a b c d e f g h i j k l m")], "item_id int, text string")
    rows = [(1, "a b c d e and no more of it")] * 4 + [(2, "so a b c d e f g h i j k l m")] * 2 + [(i, "e f g h i j k l m") for i in range(3, 8)]
    found = contamination.contaminated_documents(spark.createDataFrame(rows, "doc_id int, text string"), items).collect()
    assert sorted((r.doc_id, r.n_hit, r.contaminated) for r in found) == [(1, 0, False)] * 4 + [(2, 13, True)] * 2 + [(i, 0, False) for i in range(3, 8)]


def test_proximity_matches(spark):
    items = spark.createDataFrame([(1, "one two three four five six seven eight")], "item_id int, text string")
    terms, _ = contamination.test_passages(items)
    rows = [(1, "zero one two three four five six seven eight"), (2, "one two three and four five six seven eight"), (3, "eight seven six five four three two one")]
    documents = spark.createDataFrame(rows, "doc_id int, text string")
    find = lambda **kw: {r.doc for r in contamination.find_passages(documents, terms, **kw).collect()}
    assert find() == {1}
    assert find(slack=2, share=0.8) == {1, 2}


def test_empty_tables(spark):
    documents, items = spark.createDataFrame([(1, "a b")], "doc_id int, text string"), spark.createDataFrame([], "item_id int, text string")
    assert [tuple(r)[:4] for r in contamination.contaminated_documents(documents, items).collect()] == [(1, 2, 0, 0)]
    assert contamination.contaminated_documents(documents.limit(0), items).count() == 0


def test_null_text_without_ansi_mode(spark):
    documents = spark.createDataFrame([(1, None)], "doc_id int, text string")
    items = spark.createDataFrame([("a", "one two three")], "item_id string, text string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            assert [(r.n_words, r.n_hit, r.contaminated) for r in contamination.contaminated_documents(documents, items).collect()] == [(0, 0, False)]
            assert [(r.n_lines, r.n_removed) for r in lines.remove_repeated_lines(documents).collect()] == [(0, 0)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
