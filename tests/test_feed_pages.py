"""Archived responses: classification, item scan, ingest and reports.

All bodies below are made up for the test, including the truncated ones.
"""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carepulse.functions.xml import parse_document, parse_in_parts
from carepulse.operators import feed_pages as fp
from tests import builders as B

A = "KEY+a/1=="
BAD = "KEY+b/2=="

PAGE_1 = B.envelope(
    B.item(addr="서울특별시 중구 1", yadmNm="A &amp; B", ykiho=A, clCdNm="병원")
    + B.item(yadmNm=" spaced\n", ykiho=BAD),
    total=150,
)
PAGE_2 = B.envelope(B.item(addr="", yadmNm="Second", ykiho="KEY+c/3=="), total=150, page=2)
TRUNCATED = PAGE_2[:80]
ERROR_DOC = '<?xml version="1.0"?><response><header><resultCode>22</resultCode></header></response>'
HTML = "<html><body>Service Unavailable</body></html>"
EVAL = B.envelope(
    B.item(yadmNm="E1", ykiho="E+1", asmGrd01="1", asmGrd02="양호", asmGrd23="등급제외")
    + B.item(yadmNm="E2", ykiho="E+2", asmGrd05="9", asmGrd07=" 1")
    + B.item(yadmNm="E3", asmGrd01="2")
    + B.item(yadmNm="E4", ykiho="E+4", asmGrd02=""),
    total=4,
)
TOP5 = B.envelope(
    B.item(crtrYm="202611", mfrnIntrsIlnsCdNm1="감기", mfrnIntrsIlnsCdNm4="Flu, (A)", ykiho="T")
    + B.item(crtrYm="202610", ykiho="T")
    + B.item(mfrnIntrsIlnsCdNm2=""),
)
EMPTY = B.envelope("", total=0)
NESTED = '<response><body><items><item><a>1</a><a>2</a></item></items><x><item><b/></item></x></body></response>'

ROWS = [
    # page_id, request_id, run, feed, key, page_no, num, attempt, status, body
    (0, 1, B.RUN1, "treatment", "03", 1, 100, 1, 200, PAGE_1),
    (1, 1, B.RUN1, "treatment", "03", 1, 100, 2, 200, PAGE_1),
    (2, 1, B.RUN1, "treatment", "03", 2, 100, 1, 200, TRUNCATED),
    (3, 1, B.RUN1, "treatment", "03", 2, 100, 2, 200, PAGE_2),
    (4, 2, B.RUN1, "treatment", "04", 1, 100, 1, 200, ERROR_DOC),
    (5, 2, B.RUN1, "treatment", "04", 1, 100, 2, 503, HTML),
    (6, 3, B.RUN1, "treatment", "05", 1, 100, 1, None, None),
    (7, 4, B.RUN1, "evaluation", None, 1, 500, 1, 200, EVAL),
    (8, 5, B.RUN1, "top5", "T", 1, 100, 1, 200, TOP5),
    (9, 6, B.RUN1, "treatment", "08", 1, 100, 1, 200, EMPTY),
    (10, 7, B.RUN1, "top5", "U", 1, 100, 1, 200, NESTED),
    (11, 8, B.RUN1, "treatment", "12", 1, 100, 1, 200, B.envelope(B.item(ykiho="Z", yadmNm="z", addr="a"), total=250)),
]


def test_response_bodies_reach_the_parse_in_small_batches(spark):
    session = spark.newSession()
    pages = session.range(0, 24, 1, 1).select(F.repeat(F.lit("x"), F.lit(1 << 20)).alias("body"))
    fp.parse_pages(pages)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.nbytes]})

    assert max(r.n for r in pages.mapInArrow(sizes, "n long").collect()) < 12 << 20


@pytest.fixture(scope="module")
def parsed(spark):
    return fp.parse_pages(B.pages(spark, ROWS)).cache()


def test_a_large_batch_is_parsed_in_small_parts():
    bodies = [PAGE_1, None, TRUNCATED, PAGE_2] * 25
    parts = list(parse_in_parts(iter([pa.array(bodies)]), part_chars=2 * len(PAGE_1)))
    assert max(len(part) for part in parts) <= 8
    found = [row["well_formed"] for part in parts for row in part.to_pylist()]
    assert found == [True, None, False, True] * 25


def test_parse_document_text_rules():
    doc = parse_document(PAGE_1)
    assert doc["well_formed"] and doc["has_body"] and doc["root"] == "response"
    assert doc["result_code"] == "00" and doc["total_count"] == "150"
    assert doc["items"][0]["yadmNm"] == "A & B"
    assert doc["items"][1] == {"yadmNm": " spaced\n", "ykiho": BAD}
    assert parse_document(TRUNCATED)["well_formed"] is False
    assert parse_document(None)["well_formed"] is None
    nested = parse_document(NESTED)
    assert nested["items"] == [{"a": "1"}, {"b": ""}]


def test_classify(parsed):
    got = {r.page_id: (r.outcome, r.n_items, r.result_code)
           for r in fp.classify(parsed).collect()}
    assert got[0] == ("items", 2, "00")
    assert got[2] == ("malformed", 0, None)
    assert got[4] == ("error_document", 0, "22")
    assert got[5] == ("http_error", 0, None)
    assert got[6] == ("no_response", 0, None)
    assert got[9] == ("empty", 0, "00")
    assert got[10] == ("items", 2, None)


def test_ingest_treatment_counts_each_page_once(parsed):
    rows = sorted(tuple(r) for r in fp.ingest_treatment(parsed).collect())
    assert rows == [
        (B.RUN1, 1, 1, 1, "03", A, "A & B", "서울특별시 중구 1"),
        (B.RUN1, 1, 2, 1, "03", "KEY+c/3==", "Second", ""),
        (B.RUN1, 8, 1, 1, "12", "Z", "z", "a"),
    ]


def test_ingest_evaluation_and_rejects(parsed):
    rows = fp.ingest_evaluation(parsed).collect()
    assert [(r.ykiho, r.asmGrd01, r.asmGrd02, r.asmGrd23, r.asmGrd10) for r in rows] == [
        ("E+1", 1, 1, 0, 0)
    ]
    rejects = sorted(
        tuple(r) for r in fp.item_rejects(parsed).select("page_id", "feed", "item_no", "reason", "detail").collect()
    )
    assert rejects == [
        (0, "treatment", 2, "missing_addr", None),
        (7, "evaluation", 2, "invalid_grade", "asmGrd05"),
        (7, "evaluation", 3, "missing_ykiho", None),
        (7, "evaluation", 4, "invalid_grade", "asmGrd02"),
    ]


def test_ingest_top5(parsed):
    rows = sorted((r.ykiho, r.item_no, r.crtrYm, tuple(r.top5)) for r in fp.ingest_top5(parsed).collect())
    assert rows == [
        ("T", 1, "202611", ("감기", "Flu, (A)")),
        ("T", 2, "202610", ()),
        ("T", 3, None, ("",)),
        ("U", 1, None, ()),
        ("U", 2, None, ()),
    ]


def test_retry_report(parsed):
    got = {(r.request_id, r.page_no): (r.attempts, r.first_outcome, r.last_outcome, r.good, r.recovered)
           for r in fp.fetch_attempts(parsed).collect()}
    assert got[(1, 1)] == (2, "items", "items", True, False)
    assert got[(1, 2)] == (2, "malformed", "items", True, True)
    assert got[(2, 1)] == (2, "error_document", "http_error", False, False)


def test_missing_pages_and_completeness(spark, parsed):
    miss = sorted(tuple(r) for r in fp.missing_pages(parsed).collect())
    assert miss == [
        (2, "treatment", B.RUN1, "04", 1, None),
        (3, "treatment", B.RUN1, "05", 1, None),
        (8, "treatment", B.RUN1, "12", 2, 3),
        (8, "treatment", B.RUN1, "12", 3, 3),
    ]
    comp = fp.completeness(B.pages(spark, ROWS), fp.missing_pages(parsed)).collect()
    assert [(r.treatment_codes, r.codes_complete, r.evaluation_complete, r.missing_pages, r.complete)
            for r in comp] == [(5, 2, True, 4, False)]


def test_response_counts(parsed):
    got = {r.feed: (r.requests, r.pages, r.requests_without_items, r.failed_pages)
           for r in fp.response_counts(parsed).collect()}
    assert got["treatment"] == (5, 9, 3, 4)
    assert got["evaluation"] == (1, 1, 0, 0)


def test_never_good_requests(parsed):
    got = sorted((r.request_id, r.request_key, r.responses) for r in fp.never_good_requests(parsed).collect())
    assert got == [(2, "04", 2), (3, "05", 1)]


def test_absurd_page_count_is_no_page_list(spark):
    """A made-up response that claims a nonsensical number of items."""
    body = B.envelope(B.item(addr="a", yadmNm="n", ykiho="P"), total=999_999_999_999_999)
    rows = [(0, 1, B.RUN1, "treatment", "03", 1, 100, 1, 200, body)]
    assert fp.missing_pages(fp.parse_pages(B.pages(spark, rows))).collect() == []
