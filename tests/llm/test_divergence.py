import random
import re
from collections import Counter

from revlife.llm import divergence


def brute_force(rows, min_docs, limit):
    """Every group against every other, term by term, in Python's whole numbers."""
    groups, seen = {}, {}
    for text, lang, source in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        groups.setdefault((lang or "", source or ""), Counter()).update(terms)
        seen.setdefault(lang or "", Counter()).update(set(terms))
    found = set()
    for lang, docs in seen.items():
        kept = [t for t, n in docs.items() if n >= min_docs]
        counts = {s: c for (g, s), c in groups.items() if g == lang}

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        whole = shares(sum(counts.values(), Counter()))
        share = {s: shares(c) for s, c in counts.items()}
        for s, p in share.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o.encode(), o) for o, q in share.items() if o != s]
            terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode(), t) for t in kept if counts[s][t] and p[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:limit])):
                found |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)}
    return found


def audit(spark, rows, **options):
    documents = spark.createDataFrame([(r[0], r[1], r[2], i, i) for i, r in enumerate(rows)], "text string, lang string, source string, n int, value int")
    found = divergence.audit_sources(documents.repartition(3), **options).collect()
    assert len(found) == len(set(found))
    return {tuple(r) for r in found}


def test_equals_brute_force(spark):
    rng = random.Random(3)
    words = ["Apple", "apple", "ÉTÉ", "été", "x", "ZZ", "naïve", "日本", "𝒳y", *[f"w{chr(97 + i)}" for i in range(26)]]
    rows = []
    for _ in range(150):
        some = rng.sample(words, 12)
        rows.append((rng.choice([" ", "1", "\n-", "_"]).join(rng.choice(some) for _ in range(rng.randrange(0, 60))), rng.choice(["en", "fr", None]), rng.choice(["a", "b", "é", "", None, "c"])))
    rows += [(None, "en", "only null"), ("", "xx", "a"), ("rare words", "xx", "b"), ("hot " * 50_000, "en", "a")] + [("same text here", "fr", "copies")] * 40
    for limit in (200, 3):
        assert audit(spark, rows, limit=limit) == brute_force(rows, 3, limit)
    assert audit(spark, rows, min_docs=1) == brute_force(rows, 1, 200)


def test_no_rows(spark):
    assert audit(spark, [("a b c", "en", "only")] * 2) == set()
    assert divergence.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
