"""The distributed fetcher against recorded responses (all made up)."""

from __future__ import annotations

import datetime as dt
import os

from carepulse.operators import feed_pages as fp
from carepulse.sources import feeds
from tests import builders as B


def record(root, feed, key, page, body=None, status=None, fail=()):
    folder = os.path.join(root, feed, key or "_")
    os.makedirs(folder, exist_ok=True)
    if body is not None:
        with open(os.path.join(folder, f"{page}.xml"), "w", encoding="utf-8") as f:
            f.write(body)
    if status is not None:
        with open(os.path.join(folder, f"{page}.status"), "w") as f:
            f.write(str(status))
    for attempt in fail:
        open(os.path.join(folder, f"{page}.fail{attempt}"), "w").close()


def items(prefix, n):
    return "".join(B.item(addr=f"addr {prefix}{i}", yadmNm=f"name {prefix}{i}", ykiho=f"{prefix}{i}") for i in range(n))


def test_fetch_pages_with_paging_lanes_and_retries(spark, scratch_dir):
    root = os.path.join(scratch_dir, "recorded")
    record(root, "treatment", "03", 1, B.envelope(items("a", 2), total=5, rows=2))
    record(root, "treatment", "03", 2, B.envelope(items("b", 2), total=5, page=2, rows=2), fail=(1,))
    record(root, "treatment", "03", 3, B.envelope(items("c", 1), total=5, page=3, rows=2))
    record(root, "treatment", "04", 1, B.envelope("", total=0, rows=2))
    for p in range(1, 4):
        ev = "".join(B.item(yadmNm=f"e{p}{i}", ykiho=f"E{p}{i}", asmGrd01="1") for i in range(2))
        record(root, "evaluation", None, p, B.envelope(ev, total=6, page=p, rows=2))
    run = dt.date(2026, 12, 7)
    requests = feeds.feed_requests(
        spark, run, codes=["03", "04", "05"], treatment_rows=2, evaluation_rows=2, evaluation_lanes=2
    )
    fetched = feeds.fetch_pages(requests, feeds.DirectoryTransport(root), max_attempts=3)
    archived = feeds.archive(fetched, os.path.join(scratch_dir, "archive"))
    rows = archived.collect()
    assert sorted(r.page_id for r in rows) == list(range(len(rows)))
    by_page = {}
    for r in rows:
        by_page.setdefault((r.feed, r.request_key, r.page_no), []).append((r.attempt, r.http_status))
    assert sorted(by_page[("treatment", "03", 2)]) == [(1, 503), (2, 200)]
    assert by_page[("treatment", "04", 1)] == [(1, 200)]
    assert sorted(by_page[("treatment", "05", 1)]) == [(1, 404), (2, 404), (3, 404)]
    assert sorted(k[2] for k in by_page if k[0] == "evaluation") == [1, 2, 3]
    parsed = fp.parse_pages(archived)
    landed = fp.ingest_treatment(parsed).collect()
    assert sorted(r.ykiho for r in landed) == ["a0", "a1", "b0", "b1", "c0"]
    assert fp.ingest_evaluation(parsed).count() == 6
    report = {(r.request_key, r.page_no): r.recovered
              for r in fp.fetch_attempts(parsed).join(archived.select("request_id", "request_key").distinct(), "request_id").collect()}
    assert report[("03", 2)] is True


def test_lost_page_costs_only_itself(spark, scratch_dir):
    for page in (2, 3, 4, 5, 6):
        record(scratch_dir, "evaluation", None, page, B.envelope(items(f"p{page}", 1), total=6, page=page, rows=1))
    requests = feeds.feed_requests(spark, dt.date(2026, 12, 7), codes=[], evaluation_rows=1, evaluation_lanes=2)
    fetched = feeds.fetch_pages(requests, feeds.DirectoryTransport(scratch_dir)).collect()
    assert {r.page_no for r in fetched if r.http_status == 200} == {2, 3, 4, 5, 6}
    assert {r.page_no for r in fetched if r.http_status == 404} == {1}


def test_keys_that_look_like_paths(spark, scratch_dir):
    transport = feeds.DirectoryTransport(os.path.join(scratch_dir, "recorded"))
    keys = ["/etc/x+y==", "a/b", "..", "."]
    for key in keys:
        transport.record("top5", key, "1.xml", key)
    assert [transport.get("top5", key, 1, 100, 1) for key in keys] == [(200, key) for key in keys]
    assert os.listdir(scratch_dir) == ["recorded"]


def test_archive_keeps_earlier_fetches(spark, scratch_dir):
    root, target = os.path.join(scratch_dir, "recorded"), os.path.join(scratch_dir, "archive")
    for code in ("03", "04"):
        record(root, "treatment", code, 1, B.envelope(items(code, 2), total=2, rows=500))
    record(root, "evaluation", None, 1, B.envelope("", total=0, rows=500))

    def fetch(day, codes):
        requests = feeds.feed_requests(spark, day, codes=codes, evaluation_lanes=1)
        return feeds.archive(feeds.fetch_pages(requests, feeds.DirectoryTransport(root)), target)

    fetch(dt.date(2026, 12, 6), ["03"])
    fetch(dt.date(2026, 12, 7), ["03"])
    archived = fetch(dt.date(2026, 12, 7), ["03", "04"])
    ids = [r.page_id for r in archived.collect()]
    assert sorted(ids) == list(range(7))
    landed = fp.ingest_treatment(fp.parse_pages(archived)).collect()
    found = sorted((str(r.run_date), r.srch, r.ykiho) for r in landed)
    assert found == [
        ("2026-12-06", "03", "030"), ("2026-12-06", "03", "031"),
        ("2026-12-07", "03", "030"), ("2026-12-07", "03", "031"),
        ("2026-12-07", "04", "040"), ("2026-12-07", "04", "041"),
    ]


def test_ingest_reads_only_its_feed(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    for job in (fp.ingest_treatment_feed, fp.ingest_evaluation_feed, fp.ingest_top5_feed, fp.feed_item_rejects):
        plan = job(spark, base)._jdf.queryExecution().executedPlan().toString()
        pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
        assert pushed and all("feed" in line.split("PushedFilters")[1] for line in pushed)


def test_http_transport_builds_paged_requests(monkeypatch):
    import io
    import urllib.error
    import urllib.parse
    import urllib.request

    seen = []

    class Response(io.BytesIO):
        status = 200

        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

    def fake_urlopen(url, timeout):
        seen.append(url)
        if "pageNo=9" in url:
            raise urllib.error.URLError("no route")
        return Response("<response><body><items/></body></response>".encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # Made-up endpoint and key, for the test only.
    transport = feeds.HttpTransport({"treatment": "http://feed.invalid/list"}, params={"ServiceKey": "k"})
    status, body = transport.get("treatment", "03", 2, 500, 1)
    query = urllib.parse.parse_qs(urllib.parse.urlparse(seen[0]).query)
    assert status == 200 and body.startswith("<response>")
    assert query == {"ServiceKey": ["k"], "numOfRows": ["500"], "pageNo": ["2"], "srchCd": ["03"]}
    assert transport.get("treatment", "03", 9, 500, 1) == (None, None)


def test_lane_that_only_loses_pages_learns_the_count_from_another(spark, scratch_dir):
    for page in [1, 3, 5, 7, 9, 10, 11, 12]:
        record(scratch_dir, "evaluation", None, page, B.envelope(items(f"p{page}", 1), total=12, page=page, rows=1))
    requests = feeds.feed_requests(spark, dt.date(2026, 12, 7), codes=[], evaluation_rows=1, evaluation_lanes=2)
    fetched = feeds.fetch_pages(requests, feeds.DirectoryTransport(scratch_dir), lost_in_a_row=3).collect()
    assert {r.page_no for r in fetched if r.http_status == 200} == {1, 3, 5, 7, 9, 10, 11, 12}
    assert len({(r.page_no, r.attempt) for r in fetched}) == len(fetched)
