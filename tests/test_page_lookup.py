"""Looking up a few pages reads few of the stored rows."""

import pytest
from pyspark.sql import functions as F

from revlife.schemas import page_schema
from revlife.sources.pages import find_pages, read_pages, write_datasets_by_key, write_pages


@pytest.fixture()
def plain_plans(spark):
    """Plans that keep small files apart and show what each scan returned."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def scanned_rows(df):
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


def test_lookup_skips_row_groups(spark, workdir, plain_plans):
    pages = spark.range(8000).selectExpr("id", "0 AS ns", "concat('Page ', id) AS title")
    pages = spark.createDataFrame(pages.selectExpr("*", "NULL AS revision").collect(), page_schema(True))
    write_pages(pages, f"{workdir}/pages")
    found = find_pages(spark, f"{workdir}/pages", [4321])
    assert [r.title for r in found.collect()] == ["Page 4321"]
    assert 1 <= scanned_rows(found) < 3000
    missing = find_pages(spark, f"{workdir}/pages", [-5, 9000])
    assert missing.collect() == []
    assert find_pages(spark, f"{workdir}/pages", [1, 2, 3]).count() == 3


def test_datasets_by_root_hold_many_pages_a_file(spark, workdir):
    pages = spark.range(300).selectExpr("id + 5000000000 AS id", "0 AS ns", "concat('Page ', id) AS title", "id % 2 AS root")
    pages = pages.withColumn("revision", F.lit(None).cast(page_schema(True)["revision"].dataType))
    roots = write_datasets_by_key(pages.union(pages.where("root = 0")), f"{workdir}/sets", "root")
    found = read_pages(spark, roots)
    assert len(roots) == 2 and found.columns == ["id", "ns", "title", "revision"]
    assert sorted(r.id for r in found.collect()) == sorted([*range(5_000_000_000, 5_000_000_300), *range(5_000_000_000, 5_000_000_300, 2)])
    assert len(found.inputFiles()) < 20
