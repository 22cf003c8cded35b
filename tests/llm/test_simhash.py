import random
from itertools import combinations

import xxhash

from revlife.llm import simhash
from revlife.llm.components import connected_components


def union(nodes, pairs):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def fingerprint_by_hand(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(3)
    rows = []
    for i in range(60):
        words = [rng.choice("ab É Of the long ñandú x1 zz".split()) + str(rng.randrange(90)) for _ in range(rng.choice([1, 2, 3, 80, 300]))]
        for copy in range(rng.randrange(1, 6)):
            if copy:
                words[rng.randrange(len(words))] = "changed"
            rows.append((i * 10 + copy, rng.choice([" ", "\n"]).join(words)))
    rows += [(-5, None), (9000, ""), (9001, " \t"), (9002, rows[0][1].upper())]
    prints = {i: fingerprint_by_hand(t) for i, t in rows}
    wanted = union(prints, [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2])
    df = spark.createDataFrame([(*r, None, 7) for r in rows] + [(None, "no id", None, 7)], "doc_id bigint, text string, id string, fingerprint int")
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(df.repartition(4)).collect()}
    assert got == {i: (prints[i], wanted[i]) for i in prints}
    assert len(set(wanted.values())) < len(prints) - 20


def test_dense_groups_of_fingerprints(spark):
    """Thousands of prints around few centres: deep nodes, dense links."""
    rng = random.Random(8)
    prints = set()
    for _ in range(4):
        centre = rng.getrandbits(64)
        for _ in range(700):
            p = centre
            for _ in range(rng.randrange(0, 6)):
                p ^= 1 << rng.randrange(64)
            prints.add(p - (1 << 64) if p >> 63 else p)
    prints |= {0, -1, 1, -(2**63)}
    close = [(a, b) for a, b in combinations(prints, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 2]
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")
    links = [(r.a, r.b) for r in simhash.near_fingerprints(df).collect()]
    assert union(prints, links) == union(prints, close)


def test_components(spark):
    rng = random.Random(1)
    pairs = [(k, k + 1) for k in range(100, 160)] + [(rng.randrange(90), rng.randrange(90)) for _ in range(50)] + [(500, k) for k in range(501, 560)] + [(7, 7)]
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    nodes = {n for a, b in pairs if a != b for n in (a, b)}
    got = connected_components(df).collect()
    assert len(got) == len(nodes) and {r.node: r.root for r in got} == union(nodes, [p for p in pairs if p[0] != p[1]])
    assert connected_components(df.limit(0)).count() == 0


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_single_close_pair(spark):
    df = spark.createDataFrame([(5,), (7,)], "fingerprint bigint").coalesce(1)
    assert {(r.a, r.b) for r in simhash.near_fingerprints(df).collect()} <= {(5, 7), (7, 5)} != set()
