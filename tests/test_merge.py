"""The feed merge against a direct, row-by-row reading of its rules."""

import os

from revlife.plans import warehouse
from revlife.schemas import FEED_SCHEMA


def _key(rev):
    ts = rev["timestamp"]
    return (ts is not None, ts.timestamp() if ts is not None else 0, rev["id"] is not None, rev["id"] or 0)


def _nf(v):
    return (v is not None, v if v is not None else 0)


def _struct_order(r):
    c = r["contributor"] or {}
    return (_nf(r["parentid"]), _nf(r["timestamp"]), _nf(c.get("ip")), _nf(c.get("username")))


def _expected(pages, feed):
    out = {}
    for p in pages:
        e = out.setdefault(p["id"], {"ns": [], "title": [], "revs": {}, "noid": set(), "f_ns": [], "f_title": []})
        if p["ns"] is not None:
            e["ns"].append(p["ns"])
        if p["title"] is not None:
            e["title"].append(p["title"])
        for r in p["revision"] or []:
            r = r.asDict(recursive=True) if r is not None else None
            if r is None or r["id"] is None:
                frozen = repr(r)
                e["noid"].add(frozen)
                e.setdefault("noid_rows", {})[frozen] = r
                continue
            best = e["revs"].get(r["id"])
            cand = (0, None, repr(r), r)
            if best is None or cand[:3] < best[:3]:
                e["revs"][r["id"]] = cand
    for f in feed:
        e = out.setdefault(f["page_id"], {"ns": [], "title": [], "revs": {}, "noid": set(), "f_ns": [], "f_title": []})
        if f["ns"] is not None:
            e["f_ns"].append(f["ns"])
        if f["title"] is not None:
            e["f_title"].append(f["title"])
        r = {"id": f["revision_id"], "parentid": f["parent_id"], "timestamp": f["ts"],
             "contributor": {"ip": f["ip"], "username": f["username"]}, "text": None}
        best = e["revs"].get(r["id"])
        cand = (1, f["arrived_at"], repr(r), r)
        # Copies that arrived together tie; the smallest struct (NULL first) is kept.
        if best is None or (best[0] == 1 and (cand[1], _struct_order(r)) < (best[1], _struct_order(best[3]))):
            e["revs"][r["id"]] = cand
    result = {}
    for pid, e in out.items():
        revs = [c[3] for c in e["revs"].values()] + [e["noid_rows"][k] for k in e["noid"] if e["noid_rows"][k] is not None]
        ns = min(e["ns"]) if e["ns"] else (min(e["f_ns"]) if e["f_ns"] else None)
        title = min(e["title"]) if e["title"] else (min(e["f_title"]) if e["f_title"] else None)
        result[pid] = (ns, title, sorted((_key(r), r["id"]) for r in revs))
    return result


def test_merge_matches_rules(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    pages = [r.asDict() for r in warehouse.stored_pages(spark, folder, with_text=True).collect()]
    feed = [r.asDict() for r in spark.read.schema(FEED_SCHEMA).parquet(os.path.join(folder, "revision_feed.parquet")).collect()]
    want = _expected(pages, feed)
    got = {}
    for row in warehouse.merge_feed_into_pages(spark, folder).collect():
        revs = [r.asDict(recursive=True) for r in row.revision]
        got[row.id] = (row.ns, row.title, [(_key(r), r["id"]) for r in revs])
    assert set(got) == set(want)
    for pid in want:
        assert got[pid][:2] == want[pid][:2], pid
        assert got[pid][2] == want[pid][2], pid
