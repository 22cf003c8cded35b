import numpy as np
from pyspark.sql import functions as F

from revlife.llm import neighbours


def by_hand(rows, k=10):
    good = {i: np.array(v, float) for i, v in rows if i is not None and v is not None and len(v) == 8 and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    out = {}
    for q in (i for i in good if i % 10 == 0):
        near = sorted((float(np.sqrt(((good[q] - v) ** 2).sum())), i) for i, v in good.items() if i != q)[:k]
        out.update({(q, rank): x for rank, x in enumerate(near, 1)})
    return out


def run(spark, rows, **kw):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").selectExpr("*", "1 AS id", "2 AS vector").repartition(3)
    return {(r.query_id, r.rank): (r.score, r.vec_id) for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 10 == 0, **kw).collect()}


def made_up(n):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).astype(np.float32).tolist()) for i in range(n)]
    odd = [[0.0] * 8, None, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [], [1.0, 2.0]]
    return rows + [(n * 10 + 10 * k, v) for k, v in enumerate(odd)] + [(10_000_000 + k, rows[10][1]) for k in range(40)] + [(None, rows[0][1])]


def test_exact_when_all_are_ranked(spark):
    rows = made_up(400)
    found, wanted = run(spark, rows, share=1.0), by_hand(rows)
    assert found.keys() == wanted.keys() and all(found[x][1] == wanted[x][1] and abs(found[x][0] - wanted[x][0]) < 1e-12 for x in wanted)


def test_recall(spark):
    rows = made_up(6000)
    found, wanted = run(spark, rows), by_hand(rows)
    near = lambda x: {(q, i) for (q, _), (_, i) in x.items()}
    assert found.keys() == wanted.keys()
    assert len(near(found) & near(wanted)) >= 0.9 * len(wanted)


def test_few_or_no_rows(spark):
    assert run(spark, []) == {}
    assert run(spark, [(10, [1.0] * 8)]) == {}
    assert run(spark, [(10, [1.0] * 8), (11, [2.0] * 8)]).keys() == {(10, 1)}
