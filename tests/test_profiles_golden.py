"""Worked-by-hand cases for grouping, decoding and the profile join."""

from __future__ import annotations

import pytest

from carepulse.operators import analytics, evaluation, profiles, treatment as tr
from tests import builders as B

# Made-up providers: H1 listed three times under two codes, H2's name has a
# quote and a comma, H3 is never evaluated, H4 is never listed, one listing
# and one evaluation lack an id.
TREATMENT = [
    (0, B.RUN2, "03", "H1", "가람병원", "서울특별시 종로구 1"),
    (1, B.RUN2, "03", "H2", 'Nuri "East", Clinic', "부산광역시 중구 2"),
    (2, B.RUN2, "12", "H1", "가람병원 별관", "서울특별시 종로구 9"),
    (3, B.RUN2, "12", "H1", "가람병원", "서울특별시 종로구 1"),
    (4, B.RUN2, "99", "H3", "Treatment Only", "대구광역시 중구 3"),
    (5, B.RUN2, "99", None, "No Key", "서울특별시 중구 4"),
    (6, B.RUN1, "05", "H1", "Old Run", "서울특별시 종로구 1"),
]
EVALUATION = [
    (0, B.RUN2, "H1", "Eval One", {1: "1", 2: "양호", 3: "등급제외", 23: "5"}),
    (1, B.RUN2, "H2", "Eval Two", {1: "2"}),
    (2, B.RUN2, "H2", "Eval Two Again", {1: "4"}),
    (3, B.RUN2, "H4", "Eval Only", {1: "3"}),
    (4, B.RUN2, None, "No Key", {1: "1"}),
    (5, B.RUN2, "H3", "Bad Token", {1: " 1"}),
    (6, B.RUN1, "H1", "Old", {1: "9"}),
]


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("golden"))
    return B.write_tables(
        base,
        treatment_rows=B.treatment(spark, TREATMENT),
        evaluation_rows=B.evaluation(spark, EVALUATION),
        top5_rows=B.top5(spark, [
            (0, "H1", 1, "202611", ["감기", None, "", "Flu, (A)", None]),
            (1, "H1", 2, "202610", [None, None, None, None, None]),
        ]),
    )


def zeros(n):
    return [0] * n


def test_profile_golden_case(spark, golden_dir):
    got = sorted(
        (r.ykiho, r.name, r.addr, r.srch_list, r.asmGrdList)
        for r in profiles.build_profiles(spark, golden_dir).collect()
    )
    h1 = [1, 1, 0] + zeros(19) + [5]
    assert got == [
        ("H1", "가람병원", "서울특별시 종로구 1", [3, 12, 12], h1),
        ("H2", 'Nuri "East", Clinic', "부산광역시 중구 2", [3], [2] + zeros(22)),
        ("H2", 'Nuri "East", Clinic', "부산광역시 중구 2", [3], [4] + zeros(22)),
    ]


def test_group_keeps_first_row_even_when_null(spark):
    rows = B.treatment(spark, [
        (10, B.RUN1, "03", "K", None, "addr 1"),
        (11, B.RUN1, "04", "K", "Later Name", None),
        (12, B.RUN1, "04", "K ", "Padded", "x"),
    ])
    got = {r.ykiho: (r.name, r.addr, r.srch_list, r.n_rows) for r in tr.group_treatments(rows).collect()}
    assert got == {"K": (None, "addr 1", [3, 4], 2), "K ": ("Padded", "x", [4], 1)}


def test_group_is_independent_of_partitioning(spark):
    rows = B.treatment(spark, [(i, B.RUN1, "%02d" % (3 + i % 3), "P%d" % (i % 4), f"n{i}", "a") for i in range(200)])
    one = sorted(map(tuple, tr.group_treatments(rows.coalesce(1)).collect()))
    many = sorted(map(tuple, tr.group_treatments(rows.repartition(13)).collect()))
    assert one == many
    assert sum(r[4] for r in one) == 200


def test_decode_and_rejects(spark, golden_dir):
    rows = B.evaluation(spark, EVALUATION)
    decoded = {r.row_id: r.asmGrdList for r in evaluation.decode_evaluation(rows).collect()}
    assert 5 not in decoded and 6 not in decoded
    assert all(len(v) == 23 and all(0 <= g <= 5 for g in v) for v in decoded.values())
    rejects = sorted((r.row_id, r.item_no, r.token) for r in evaluation.evaluation_rejects(rows).collect())
    assert rejects == [(5, 1, " 1"), (6, 1, "9")]


def test_empty_token_is_invalid(spark):
    rows = B.evaluation(spark, [(0, B.RUN1, "A", "n", {4: ""}), (1, B.RUN1, "B", "n", {})])
    assert [r.row_id for r in evaluation.decode_evaluation(rows).collect()] == [1]
    long = evaluation.evaluation_long_format(rows).collect()
    assert [(r.row_id, r.item_no, r.token, r.grade) for r in long] == [(0, 4, "", None)]


def test_detail_and_search(spark, golden_dir):
    prof = profiles.build_profiles(spark, golden_dir)
    detail = sorted(
        (r.item_no, r.grade, r.score)
        for r in profiles.evaluation_detail(prof).where("ykiho = 'H1'").collect()
    )
    assert detail == [(1, 1, 5), (2, 1, 5), (23, 5, 1)]
    hits = profiles.search_region_code(prof, "서울특별시", "12").collect()
    assert [r.ykiho for r in hits] == ["H1"]
    assert profiles.search_region_code(prof, "서울", 12).count() == 0
    assert profiles.search_region_code(prof, "서울특별시 종로구", 3).count() == 1


def test_scores_law(spark, golden_dir):
    rows = profiles.latest_grade_scores(spark, golden_dir).collect()
    for r in rows:
        assert len(r.scoreList) == len(r.asmGrdList)
        for g, s in zip(r.asmGrdList, r.scoreList):
            assert (s == 0) if g == 0 else (s == 6 - g)


def test_extended_profiles_and_stage_counts(spark, golden_dir):
    ext = profiles.build_extended_profiles(spark, golden_dir).collect()
    assert sorted(tuple(r.top5) for r in ext) == [(), ("감기", "", "Flu, (A)")]
    counts = {r.stage: r.row_count for r in profiles.profile_stage_counts(spark, golden_dir).collect()}
    assert counts == {
        "treatment_rows": 6, "providers": 3, "evaluation_rows": 6,
        "evaluation_valid": 4, "profile": 3, "extended_profile": 2,
    }
    preview = profiles.profile_preview(spark, golden_dir).collect()
    assert [r.rank for r in preview] == [1, 2]
    assert preview[0].top5 == []


def test_rank_within_code_ties(spark, golden_dir):
    ranks = {(r.code, r.ykiho): (r.score, r.rank, r.peers)
             for r in analytics.rank_within_code(spark, golden_dir).collect()}
    # H1 grades 1,1,5 -> scores 5,5,1; H2 rows grades 2 and 4 -> 4,2.
    assert ranks[(3, "H1")] == (11 / 3, 1, 2)
    assert ranks[(3, "H2")] == (3.0, 2, 2)
    assert ranks[(12, "H1")] == (11 / 3, 1, 1)
