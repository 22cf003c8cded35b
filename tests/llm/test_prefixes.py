import hashlib
import random

import pytest

from revlife.llm import prefixes


def brute_force(told):
    """Every beginning of every conversation, in a plain dictionary."""
    members = {}
    for one, turns in told.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(one)
    rows = set()
    for node, ids in members.items():
        below = [x for x in members if x[: len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = [x for x in below if not any(y[: len(x)] == x and len(y) > len(x) for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        ends = sorted(i for i in ids if len(told[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("cells", [1, 40, 2_000_000])
def test_equals_brute_force(spark, cells):
    """Made-up chats with a hot opening, many copies, a long one, null fields and a conversation without turns."""
    rng = random.Random(cells)
    told = {7: [("user", "copy"), ("assistant", "é")], 900: [("user", f"turn {i % 7}") for i in range(300)]}
    for one in range(100, 160):
        told[one] = told[7]
    for one in range(200, 260):
        opening = [("user", "hello")] if rng.random() < 0.5 else []
        told[one] = opening + [(rng.choice(["user", ""]), rng.choice(["", "a", "b", "日本"])) for _ in range(rng.randrange(0 if opening else 1, 5))]
    rows = [(c, i or None, r or None, t or None, "x") for c, turns in told.items() for i, (r, t) in enumerate(turns)]
    rows += [(None, 0, "user", "no conversation", "x")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, path string").repartition(5)
    empty = spark.createDataFrame([(1,), (2,), (7,)], "conv_id int")
    found = [tuple(r) for r in prefixes.prefix_trie(turns, empty, block_cells=cells).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force({1: [], 2: []} | told)


def test_no_rows_and_equal_numbers(spark):
    turns = spark.createDataFrame([(1, 0, "user", "b"), (1, 0, "user", "a"), (2, 0, "user", "a"), (2, 0, "user", "b")], "conv_id long, turn long, role string, text string")
    assert prefixes.prefix_trie(turns.limit(0)).collect() == []
    assert sorted(r.n_convs for r in prefixes.prefix_trie(turns).collect()) == [2, 2, 2]
