"""Feed-page jobs against a row-by-row Python version over the real archive."""

from __future__ import annotations

import math
import os
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import duckdb
import pytest

from carepulse.functions.grades import GRADE_TOKENS
from carepulse.operators import feed_pages as fp
from carepulse.tables import GRADE_COLUMNS, TOP5_SLOTS


def text_of(node) -> str:
    out = []
    for child in node.childNodes:
        if child.nodeType in (child.TEXT_NODE, child.CDATA_SECTION_NODE):
            out.append(child.data)
        elif child.nodeType == child.ELEMENT_NODE:
            out.append(text_of(child))
    return "".join(out)


def analyse(status, body):
    """(outcome, usable, items, result_code, total_count) of one response."""
    if body is None:
        return "no_response", False, [], None, None
    try:
        doc = minidom.parseString(body)
    except ExpatError:
        return ("http_error" if status != 200 else "malformed"), False, [], None, None
    root = doc.documentElement
    children = [c for c in root.childNodes if c.nodeType == c.ELEMENT_NODE]
    body_el = next((c for c in children if c.tagName == "body"), None)
    code = None
    for header in (c for c in children if c.tagName == "header"):
        found = [c for c in header.childNodes if c.nodeType == c.ELEMENT_NODE and c.tagName == "resultCode"]
        if found:
            code = text_of(found[0])
            break
    total = None
    if body_el is not None:
        t = [c for c in body_el.childNodes if c.nodeType == c.ELEMENT_NODE and c.tagName == "totalCount"]
        total = text_of(t[0]) if t else None
    items = []
    for item in doc.getElementsByTagName("item"):
        fields = {}
        for c in item.childNodes:
            if c.nodeType == c.ELEMENT_NODE and c.tagName not in fields:
                fields[c.tagName] = text_of(c)
        items.append(fields)
    if status != 200:
        outcome = "http_error"
    elif body_el is None:
        outcome = "error_document"
    elif not items:
        outcome = "empty"
    else:
        outcome = "items"
    usable = status == 200 and root.tagName == "response" and body_el is not None
    return outcome, usable, items, code, total


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def archive(request, data_root):
    d = os.path.join(data_root, request.param)
    rows = duckdb.connect().execute(f"SELECT * FROM '{d}/feed_pages.parquet' ORDER BY page_id").fetchall()
    cols = ["page_id", "request_id", "run_date", "feed", "request_key", "page_no", "num_of_rows",
            "attempt", "fetched_at", "http_status", "body"]
    pages = []
    for r in rows:
        p = dict(zip(cols, r))
        p["outcome"], p["usable"], p["items"], p["code"], p["total"] = analyse(p["http_status"], p["body"])
        pages.append(p)
    return d, pages


def counted(pages, feed):
    best = {}
    for p in pages:
        if p["feed"] == feed and p["usable"]:
            key = (p["request_id"], p["page_no"])
            if key not in best or (p["attempt"], p["page_id"]) < (best[key]["attempt"], best[key]["page_id"]):
                best[key] = p
    return list(best.values())


def test_classify(spark, archive):
    d, pages = archive
    got = {r.page_id: (r.outcome, r.n_items, r.result_code) for r in fp.classify_responses(spark, d).collect()}
    want = {p["page_id"]: (p["outcome"], len(p["items"]) if p["outcome"] == "items" else 0, p["code"]) for p in pages}
    assert got == want


def test_ingest_treatment_and_evaluation(spark, archive):
    d, pages = archive
    want_t, want_e = [], []
    for p in counted(pages, "treatment"):
        for i, f in enumerate(p["items"], 1):
            if all(k in f for k in ("ykiho", "yadmNm", "addr")):
                want_t.append((p["run_date"], p["request_id"], p["page_no"], i, p["request_key"],
                               f["ykiho"], f["yadmNm"], f["addr"]))
    for p in counted(pages, "evaluation"):
        for i, f in enumerate(p["items"], 1):
            grades = [0 if c not in f else GRADE_TOKENS.get(f[c]) for c in GRADE_COLUMNS]
            if "ykiho" in f and "yadmNm" in f and None not in grades:
                want_e.append((p["run_date"], p["request_id"], p["page_no"], i, f["yadmNm"], f["ykiho"], *grades))
    assert sorted(map(tuple, fp.ingest_treatment_feed(spark, d).collect())) == sorted(want_t)
    assert sorted(map(tuple, fp.ingest_evaluation_feed(spark, d).collect())) == sorted(want_e)


def test_ingest_top5(spark, archive):
    d, pages = archive
    want = []
    for p in counted(pages, "top5"):
        for i, f in enumerate(p["items"], 1):
            want.append((p["run_date"], p["request_id"], p["request_key"], i, f.get("crtrYm"),
                         tuple(f[c] for c in TOP5_SLOTS if c in f)))
    got = [(r.run_date, r.request_id, r.ykiho, r.item_no, r.crtrYm, tuple(r.top5))
           for r in fp.ingest_top5_feed(spark, d).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_missing_pages_and_retries(spark, archive):
    d, pages = archive
    by_request, by_page = {}, {}
    for p in pages:
        by_request.setdefault(p["request_id"], []).append(p)
        by_page.setdefault((p["request_id"], p["page_no"]), []).append(p)
    want_missing = []
    for rid, ps in by_request.items():
        good = [p for p in ps if p["outcome"] in ("items", "empty")]
        meta = ps[0]
        if good:
            def need(p):
                try:
                    t = int(p["total"]) if p["total"] is not None else None
                except ValueError:
                    t = None
                return max(math.ceil(t / p["num_of_rows"]), 1) if t is not None else 1
            expected = max(need(p) for p in good)
            have = {p["page_no"] for p in good}
            want_missing += [(rid, meta["feed"], meta["run_date"], meta["request_key"], n, expected)
                             for n in range(1, expected + 1) if n not in have]
        else:
            want_missing += [(rid, meta["feed"], meta["run_date"], meta["request_key"], n, None)
                             for n in sorted({p["page_no"] for p in ps})]
    got = sorted(map(tuple, fp.missing_pages_report(spark, d).collect()), key=repr)
    assert got == sorted(want_missing, key=repr)

    want_retry = {}
    for key, ps in by_page.items():
        ps = sorted(ps, key=lambda p: (p["attempt"], p["page_id"]))
        good = [p["outcome"] in ("items", "empty") for p in ps]
        want_retry[key] = (len(ps), ps[0]["outcome"], ps[-1]["outcome"], any(good), (not good[0]) and any(good))
    got_retry = {(r.request_id, r.page_no): (r.attempts, r.first_outcome, r.last_outcome, r.good, r.recovered)
                 for r in fp.fetch_retry_report(spark, d).collect()}
    assert got_retry == want_retry


def test_item_rejects(spark, archive):
    d, pages = archive
    want = []
    for feed in ("treatment", "evaluation"):
        for p in counted(pages, feed):
            for i, f in enumerate(p["items"], 1):
                reason, detail = None, None
                if "ykiho" not in f:
                    reason = "missing_ykiho"
                elif "yadmNm" not in f:
                    reason = "missing_name"
                elif feed == "treatment" and "addr" not in f:
                    reason = "missing_addr"
                elif feed == "evaluation":
                    bad = [c for c in GRADE_COLUMNS if c in f and f[c] not in GRADE_TOKENS]
                    if bad:
                        reason, detail = "invalid_grade", bad[0]
                if reason:
                    want.append((p["page_id"], feed, i, reason, detail))
    got = sorted(map(tuple, fp.feed_item_rejects(spark, d).collect()), key=repr)
    assert got == sorted(want, key=repr)


def test_daily_refresh(spark, archive):
    from carepulse.plans import refresh

    d, pages = archive
    run = max(p["run_date"] for p in pages)
    run_pages = [p for p in pages if p["run_date"] == run]
    listings = []
    for p in counted(run_pages, "treatment"):
        for i, f in enumerate(p["items"], 1):
            if all(k in f for k in ("ykiho", "yadmNm", "addr")):
                code = None if p["request_key"] is None else int(p["request_key"])
                listings.append(((p["request_id"], p["page_no"], i), f["ykiho"], f["yadmNm"], f["addr"], code))
    groups = {}
    for order, key, name, addr, code in sorted(listings, key=lambda x: x[0]):
        g = groups.setdefault(key, {"name": name, "addr": addr, "codes": []})
        g["codes"].append(code)
    want = []
    for p in counted(run_pages, "evaluation"):
        for f in p["items"]:
            grades = [0 if c not in f else GRADE_TOKENS.get(f[c]) for c in GRADE_COLUMNS]
            if "ykiho" in f and "yadmNm" in f and None not in grades and f["ykiho"] in groups:
                g = groups[f["ykiho"]]
                want.append((f["ykiho"], g["name"], g["addr"], tuple(g["codes"]), tuple(grades)))
    got = [(r.ykiho, r.name, r.addr, tuple(r.srch_list), tuple(r.asmGrdList))
           for r in refresh.daily_refresh(spark, d).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
