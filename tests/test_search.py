"""Name search and address splitting (all names and addresses made up)."""

from __future__ import annotations

import os
import unicodedata

from carepulse.operators import search
from tests import builders as B


def test_name_search_ignores_case_and_composition(spark, scratch_dir):
    decomposed = unicodedata.normalize("NFD", "누리병원")
    rows = [
        (0, B.RUN1, "03", "A", "Nuri Clinic", "x"),
        (1, B.RUN1, "03", "B", "SUNURISE", "x"),
        (2, B.RUN1, "03", "C", decomposed, "x"),
        (3, B.RUN1, "03", "D", None, "x"),
        (4, B.RUN1, "03", "E", "Other", "x"),
    ]
    base = B.write_tables(os.path.join(scratch_dir, "t"), treatment_rows=B.treatment(spark, rows),
                          evaluation_rows=B.evaluation(spark, []))
    assert sorted(r.ykiho for r in search.search_provider_name(spark, base, "nuri").collect()) == ["A", "B"]
    assert sorted(r.ykiho for r in search.search_provider_name(spark, base, "NURI").collect()) == ["A", "B"]
    assert [r.ykiho for r in search.search_provider_name(spark, base, "누리").collect()] == ["C"]
    composed_query = unicodedata.normalize("NFD", "누리")
    assert [r.ykiho for r in search.search_provider_name(spark, base, composed_query).collect()] == ["C"]


def test_address_parts(spark, scratch_dir):
    rows = [
        (0, B.RUN1, "03", "A", "n", "  서울특별시  종로구 세종대로 1,  3층 "),
        (1, B.RUN1, "03", "B", "n", "제주특별자치도"),
        (2, B.RUN1, "03", "C", "n", "   "),
        (3, B.RUN1, "03", "D", "n", None),
    ]
    base = B.write_tables(os.path.join(scratch_dir, "t"), treatment_rows=B.treatment(spark, rows),
                          evaluation_rows=B.evaluation(spark, []))
    got = {r.addr: (r.region, r.district, r.rest) for r in search.address_parts_latest(spark, base).collect()}
    assert got == {
        "  서울특별시  종로구 세종대로 1,  3층 ": ("서울특별시", "종로구", "세종대로 1, 3층"),
        "제주특별자치도": ("제주특별자치도", None, None),
        "   ": (None, None, None),
    }
