"""Reverts, surviving words and predicted replacement, on small made-up histories and on the tables."""

import datetime as dt
import os

import numpy as np
import pytest

from revlife.operators import contributions, prediction
from revlife.plans import warehouse
from revlife.schemas import PAGE_SCHEMA

START = dt.datetime(2020, 1, 1)


def _page(page_id, edits):
    """A page of (minutes, name, text) edits; a NULL time stays NULL."""
    revisions = [
        (n, None, None if at is None else START + dt.timedelta(minutes=at), (None, name), text)
        for n, (at, name, text) in enumerate(edits, 1)
    ]
    return (page_id, 0, "Made up", revisions)


def _pages(spark, *pages):
    fields = PAGE_SCHEMA.fieldNames()
    return spark.createDataFrame([dict(zip(["id", "ns", "title", "revision"], p)) for p in pages], PAGE_SCHEMA).select(*fields)


def test_reverts_by_others_count_and_storing_twice_changes_nothing(spark):
    page = _page(1, [(0, "Ada", "good"), (1, "Bo", "bad"), (2, "Cy", None), (3, "Ada", "good"), (4, "Ada", "x"), (5, "Ada", "good")])
    once, twice = (sorted(map(tuple, contributions.revert_rates(_pages(spark, *p)).collect())) for p in ([page], [page, page]))
    assert once == twice == [("Ada", 4, 0, 0.0), ("Bo", 1, 1, 1.0), ("Cy", 1, 1, 1.0)]


def test_reverts_across_days_and_blocks(spark, monkeypatch, data_dir):
    pages = warehouse.stored_pages(spark, os.path.join(data_dir, "sf0.001"), with_text=True)
    whole = contributions.revert_rates(pages).collect()
    monkeypatch.setattr(contributions, "BLOCK_ROWS", 16)
    assert sorted(contributions.revert_rates(pages).collect(), key=repr) == sorted(whole, key=repr)


def solved_reputations(pages, within=15):
    """Edits judged one by one, and the reputations that satisfy all equations at once."""
    edits = {}
    for page in pages:
        for r in page.revision or [] if page.ns == 0 else []:
            who = r.contributor or (None, None)
            username, ip = (who.username, who.ip) if r.contributor else who
            edits.setdefault(page.id, set()).add((r.timestamp, r.id, r.text, username, ip))
    worth = {}  # name: (known worth, name whose reputation counts) of each judged edit
    for page in edits.values():
        page = sorted(page, key=lambda e: [(x is not None, x) if x is not None else (False,) for x in e])
        names = [e[3] or e[4] for e in page]
        undone = set()
        for b, edit in enumerate(page):
            same = [a for a in range(max(0, b - within), b) if edit[2] is not None and page[a][2] == edit[2]]
            undone.update(k for k in range(same[-1] + 1, b) if names[k] != names[b]) if same else None
        for k, name in enumerate(names):
            judged = worth.setdefault(name, [])
            if k in undone:
                judged.append((0.0, None))
            elif k + 1 < len(page) and names[k + 1] != name:
                judged.append((0.5, (names[k + 1],)))
    place = {name: i for i, name in enumerate(worth)}
    left, right = np.eye(len(worth)), np.full(len(worth), 0.5)
    for name, judged in worth.items():
        if judged:
            right[place[name]] = sum(known for known, _ in judged) / len(judged)
            for judge in (judge for _, judge in judged if judge):
                left[place[name], place[judge[0]]] -= 0.5 / len(judged)
    solved = np.linalg.solve(left, right)
    return {name: (len(judged), pytest.approx(solved[place[name]], abs=1e-9)) for name, judged in worth.items()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_reputations_solve_their_equations(spark, data_dir, name):
    pages = warehouse.stored_pages(spark, os.path.join(data_dir, name), with_text=True)
    found = warehouse.contributor_reputation(spark, os.path.join(data_dir, name)).collect()
    assert {r.contributor: (r.n_judged, r.reputation) for r in found} == solved_reputations(pages.collect())
    assert len({r.contributor for r in found}) == len(found)


def test_reputation_of_few(spark):
    page = _page(1, [(0, "Ada", "good"), (1, "Bo", "bad"), (2, "Ada", "good"), (3, None, "better"), (4, "Cy", "best")])
    once, twice = ({r.contributor: (r.n_judged, round(r.reputation, 6)) for r in contributions.reputations(_pages(spark, *p)).collect()} for p in ([page], [page, page]))
    # Bo is undone, the unknown name is built on by Cy, whom nobody judges; Ada is built on by both.
    assert once == twice == {"Ada": (2, 0.6875), "Bo": (1, 0.0), None: (1, 0.75), "Cy": (0, 0.5)}
    assert contributions.reputations(_pages(spark, page).limit(0)).collect() == []


def test_blanking_and_restoring_moves_no_credit(spark):
    edits = [(0, "Ada", "red  blue"), (1, "Bo", ""), (2, "Bo", "red blue\tgreen"), (3, "Cy", "red Green")]
    got = sorted(map(tuple, contributions.text_survival(_pages(spark, _page(1, edits))).collect()))
    assert got == [("Ada", 2, 1, 0.5), ("Bo", 1, 0, 0.0), ("Cy", 1, 1, 1.0)]


def test_words_of_edits_at_the_same_time(spark):
    page = _page(1, [(0, "Ada", "red"), (5, "Bo", "red blue"), (5, None, "blue green"), (5, "Cy", "green pink")])
    got = {r[0]: tuple(r[1:3]) for r in contributions.text_survival(_pages(spark, page, page)).collect()}
    # The last of the three by id is the latest text.
    assert got == {"Ada": (1, 0), "Bo": (1, 0), None: (1, 1), "Cy": (1, 1)}


def test_words_are_added_up_without_sorting_them(spark):
    plan = contributions.text_survival(_pages(spark, _page(1, [(0, "Ada", "red")])))._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "SortAggregate" in line and "word#" in line]


def test_prediction_beats_the_constant_rate(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    paces = prediction.edit_paces(warehouse.stored_pages(spark, folder))
    base = prediction.fit_replacement(paces, warehouse.PREDICT_SINCE_S).overall
    rows = warehouse.predict_short_lived_edits(spark, folder).where("short_lived IS NOT NULL").collect()
    error = sum((r.p - r.short_lived) ** 2 for r in rows) / len(rows)
    constant = sum((base - r.short_lived) ** 2 for r in rows) / len(rows)
    assert len(rows) > 500 and error < 0.9 * constant


def test_prediction_without_a_past(spark):
    rows = prediction.predict_short_lived(_pages(spark, _page(1, [(0, "Ada", "a"), (5, "Bo", "b"), (None, "Cy", "c")])), 0).collect()
    assert [(r.revision_id, r.short_lived, r.p) for r in sorted(rows)] == [(1, True, 0.5), (2, False, 0.5)]
