import os
import random
from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F

from revlife.operators import sketches
from revlife.plans import warehouse

RANKS = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def assert_close(row, values, error=0.005):
    """Each quantile's true ranks lie within ``error`` of the one asked for, and so does each share."""
    values = sorted(values)
    n = len(values)
    assert row["n"] == n
    for name, rank in RANKS.items():
        slack = error + 1 / n
        assert bisect_left(values, row[name]) / n - slack <= rank <= bisect_right(values, row[name]) / n + slack
    for name, limit in sketches.SECONDS.items():
        assert row[f"within_{name}"] == pytest.approx(bisect_right(values, limit) / n, abs=error)


def test_merged_sketches_keep_their_error_on_skewed_values(spark, workdir):
    rng = random.Random(5)
    rows = [(rng.choice("aaaaaabc"), rng.random() < 0.3, int(10 ** rng.uniform(0, 8))) for _ in range(60_000)]
    rows += [("a", True, 77)] * 30_000 + [("tiny", False, -5), ("tiny", True, None), ("none", True, None)]
    df = spark.createDataFrame(rows, "root string, is_registered boolean, live_seconds bigint").repartition(7)
    path = f"{workdir}/sketches"
    for root in ("a", "b", "c", "tiny", "none"):
        sketches.store_sketches(sketches.lifetime_sketches(df.where(F.col("root") == root), ["root", "is_registered"]), path)
    stored = sketches.stored_sketches(spark, path)
    whole = sketches.read_distribution(sketches.merge_sketches(stored, ["is_registered"])).collect()
    assert len(whole) == 2
    for row in whole:
        assert_close(row, [v for _, flag, v in rows if flag == row.is_registered and v is not None])
    for row in sketches.read_distribution(stored).collect():
        assert_close(row, [v for root, flag, v in rows if (root, flag) == (row.root, row.is_registered) and v is not None])


def test_dataset_stored_again_replaces_itself_only(spark, workdir):
    path = f"{workdir}/sketches"
    for rows in ([("a", 1), ("b", 2)], [("a", 7), ("a", 7)]):
        df = spark.createDataFrame(rows, "root string, live_seconds bigint")
        sketches.store_sketches(sketches.lifetime_sketches(df, ["root"]), path)
    found = sketches.read_distribution(sketches.stored_sketches(spark, path)).collect()
    assert sorted((r.root, r.n, r.p50) for r in found) == [("a", 2, 7), ("b", 1, 2)]


def test_no_lifetimes_give_no_rows(spark):
    df = spark.createDataFrame([(True, None)], "is_registered boolean, live_seconds bigint")
    made = sketches.lifetime_sketches(df)
    assert sketches.read_distribution(made).collect() == []
    assert sketches.read_distribution(sketches.merge_sketches(made)).collect() == []


def test_trailing_months(spark):
    rows = [(date(2019, 11, 1), 5), (date(2020, 1, 1), 9), (date(2020, 1, 1), 9), (date(2020, 6, 1), 1), (None, 3)]
    df = spark.createDataFrame([(*r, True) for r in rows], "month date, live_seconds bigint, is_registered boolean")
    monthly = sketches.lifetime_sketches(df, ["month", "is_registered"])
    found = sketches.read_distribution(sketches.trailing_sketches(monthly, 3)).orderBy("month").collect()
    expected = [(2019, 11, 1, 5), (2019, 12, 1, 5), (2020, 1, 3, 9), (2020, 2, 2, 9), (2020, 3, 2, 9), (2020, 6, 1, 1)]
    assert [(r.month.year, r.month.month, r.n, r.p50) for r in found] == expected


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_roots_and_all_roots(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    truth = {}
    for r in warehouse._lifetimes_by_root(spark, folder).where("live_seconds IS NOT NULL").collect():
        truth.setdefault((r.root, r.is_registered), []).append(r.live_seconds)
        truth.setdefault((None, r.is_registered), []).append(r.live_seconds)
    found = warehouse.lifetime_quantiles_by_root(spark, folder).collect()
    assert {(r.root, r.is_registered) for r in found} == set(truth) and len(found) == len(truth)
    for row in found:
        assert_close(row, truth[row.root, row.is_registered])


def test_trailing_year_counts_every_edit(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    found = warehouse.lifetime_quantiles_trailing_year(spark, folder).collect()
    assert len({(r.month, r.is_registered) for r in found}) == len(found) > 12
    last = max(r.month for r in found)
    since = last.replace(year=last.year - 1).strftime("%Y-%m-%d")
    recent = warehouse._lifetimes(spark, folder).where(f"start_s <= {warehouse.DEFAULT_SNAPSHOT_S} AND trunc(timestamp_seconds(start_s), 'MM') > '{since}' AND live_seconds IS NOT NULL")
    assert sum(r.n for r in found if r.month == last) == recent.count()
