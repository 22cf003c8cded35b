"""Every job with a plain SQL statement of its result returns the same rows as DuckDB does."""

import os

import pytest

from revlife.plans import warehouse
from tests.oracle import diff, duck

CHECKED = [
    name[: -len(".sql")]
    for name in sorted(os.listdir(os.path.dirname(warehouse.__file__)))
    if name.endswith(".sql")
]


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", CHECKED)
def test_matches_plain_sql(spark, folder, name):
    from revlife.plans import plain_sql

    job = getattr(warehouse, name)
    got = job(spark, folder).collect()
    con = duck(folder)
    want = con.execute(plain_sql(name)).fetchall()
    problem = diff(got, want)
    assert not problem, f"{name}: {problem}"
