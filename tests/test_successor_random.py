"""Randomised inputs: the skew-aware successor window equals a plain window."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from revlife.operators import successors

row = st.tuples(
    st.integers(1, 3),
    st.one_of(st.none(), st.integers(0, 6)),
    st.one_of(st.none(), st.integers(100, 104)),
    st.sampled_from(["a", "b", None]),
)
rows = st.lists(row, min_size=1, max_size=40).flatmap(
    lambda base: st.tuples(st.just(base), st.integers(0, len(base) - 1), st.integers(0, 60))
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, limit=st.integers(2, 12))
def test_matches_plain_window(spark, data, limit):
    base, hot_index, copies = data
    table = base + [base[hot_index]] * copies
    df = spark.createDataFrame(table, "page_id long, start_s long, revision_id long, username string")
    got = successors.match_successor(df, max_group_rows=limit, with_next_id=True)
    w = Window.partitionBy("page_id").orderBy(
        F.col("start_s").asc_nulls_first(), F.col("revision_id").asc_nulls_first()
    )
    want = df.withColumn("end_s", F.lead("start_s").over(w)).withColumn("next_id", F.lead("revision_id").over(w))
    # Rows tied on the whole order key may swap their other columns.
    cols = ["page_id", "start_s", "revision_id", "end_s", "next_id"]
    a, b = got.select(*cols), want.select(*cols)
    assert a.count() == len(table)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
