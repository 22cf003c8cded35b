import random
import re
import time

import pytest

from revlife.llm import lines


def by_hand(rows, min_words):
    """Every run of lines with enough words, of any length, compared with all earlier ones."""
    seen, out = set(), {}
    for i, text in sorted(rows):
        whole = (text or "").split("\n")
        own = [(k, x.strip(" \t\r\f\v")) for k, x in enumerate(whole) if x.strip(" \t\r\f\v")]
        gone = set()
        for s in range(len(own)):
            for e in range(s, len(own)):
                run = tuple(x for _, x in own[s : e + 1])
                if sum(len(re.split(r"\s+", x)) for x in run) >= min_words:
                    if run in seen:
                        gone.update(range(own[s][0], own[e][0] + 1))
                    seen.add(run)
        out[i] = None if text is None else "\n".join(x for k, x in enumerate(whole) if k not in gone)
    return out


@pytest.mark.parametrize("min_words", [1, 5, 7])
def test_equals_every_run_compared(spark, min_words):
    rng = random.Random(min_words)
    line = lambda: " ".join(rng.choice(["a", "é", "the", "of"]) for _ in range(rng.choice([1, 1, 2, 3, 6])))
    blocks = [[line() for _ in range(rng.randrange(1, 7))] for _ in range(6)]
    rows = []
    for i in range(60):
        parts = []
        for _ in range(rng.randrange(5)):
            parts += rng.choice(blocks) if rng.random() < 0.6 else [line() + str(rng.randrange(50)), rng.choice(["", "  "])]
        rows.append((i, rng.choice(["\n", "\r\n", "\n"]).join(parts)))
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, "one long line " * 5000), (104, "one long line " * 5000 + "\nnew"), (-3, rows[9][1])]
    df = spark.createDataFrame([(*r, "x", 0) for r in rows] + [(None, "no id", "x", 0)], "doc_id bigint, text string, id string, first int").repartition(4)
    found = lines.remove_repeated_lines(df, min_words=min_words).collect()
    assert {r.doc_id: r.text for r in found} == by_hand(rows, min_words) and len(found) == len(rows)
    assert sum(r.n_removed for r in found) > 20


def test_lines_without_spaces_have_words(spark):
    long = ["河很宽，天气在他们到达对岸之前变冷了。", "川は広く、コンピューターは寒くなった。", "แม่น้ำกว้างและอากาศหนาวเย็นลง"]
    rows = [(1, "\n".join(["第一章", *long, "one 河 two"])), *((2 + k, f"{x}\nnew {k}") for k, x in enumerate(long)), (8, "第一章\nother"), (9, "one 河 two\nmore")]
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {r.doc_id: r.text for r in found} == dict(rows) | {2: "new 0", 3: "new 1", 4: "new 2"}


def test_repeated_rows_and_empty_table(spark):
    text = "the same row is stored twice\nyes\nand keeps all of its lines"
    df = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id int, text string")
    assert sorted((r.doc_id, r.text) for r in lines.remove_repeated_lines(df).collect()) == [(1, text), (1, text), (2, "")]
    assert lines.remove_repeated_lines(df.limit(0)).collect() == []


def test_many_lines(spark):
    """Time grows with the lines of a text, not with their square."""
    text = "\n".join(f"line {k} of a very long text" for k in range(100_000))
    df = spark.createDataFrame([(1, text), (2, text + "\nand one more line at its end")], "doc_id int, text string")
    started = time.monotonic()
    found = {r.doc_id: (r.text, r.n_removed) for r in lines.remove_repeated_lines(df).collect()}
    assert found == {1: (text, 0), 2: ("and one more line at its end", 100_000)}
    assert time.monotonic() - started < 60
