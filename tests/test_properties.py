"""Properties of decoding, scoring and grouping, over generated inputs."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from carepulse.functions import grades as G
from carepulse.operators import evaluation, treatment
from tests import builders as B

TOKENS = st.one_of(
    st.none(),
    st.sampled_from(list(G.GRADE_TOKENS) + ["", " 1", "2 ", "9", "-", "0", "양호 "]),
    st.text(max_size=3),
)


def expected_grade(token):
    if token is None:
        return 0
    return G.GRADE_TOKENS.get(token)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.dictionaries(st.integers(1, 23), TOKENS, max_size=23), min_size=1, max_size=12))
def test_decoding_matches_the_token_table(spark, rows):
    df = B.evaluation(spark, [(i, B.RUN1, f"K{i}", "n", toks) for i, toks in enumerate(rows)])
    got = {r.row_id: r.asmGrdList for r in evaluation.with_grades(df).collect()}
    for i, toks in enumerate(rows):
        want = [expected_grade(toks.get(k)) for k in range(1, 24)]
        assert got[i] == want
    valid = {r.row_id for r in evaluation.decode_evaluation(df).collect()}
    assert valid == {i for i, toks in enumerate(rows) if all(expected_grade(t) is not None for t in toks.values())}
    for r in evaluation.decode_evaluation(df).collect():
        assert len(r.asmGrdList) == 23 and all(0 <= g <= 5 for g in r.asmGrdList)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(0, 5), min_size=23, max_size=23))
def test_scoring_twice_gives_the_grades_back(spark, grades):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(grades,)], "g array<int>")
    twice = df.select(G.scores(G.scores(F.col("g"))).alias("x")).first().x
    assert twice == grades


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["A", "B", "B ", "", None]), st.sampled_from(["03", "12", "99"])),
        min_size=1,
        max_size=40,
    ),
    st.integers(1, 9),
)
def test_grouping_is_partition_independent_and_keeps_every_code(spark, rows, parts):
    df = B.treatment(spark, [(i, B.RUN1, code, key, f"n{i}", "a") for i, (key, code) in enumerate(rows)])
    one = sorted(map(tuple, treatment.group_treatments(df.coalesce(1)).collect()), key=repr)
    many = sorted(map(tuple, treatment.group_treatments(df.repartition(parts)).collect()), key=repr)
    assert one == many
    assert sum(len(r[3]) for r in one) == sum(1 for key, _ in rows if key is not None)
    for r in one:
        ids = [i for i, (key, _) in enumerate(rows) if key == r[0]]
        assert r[1] == f"n{min(ids)}"
        assert r[3] == [int(rows[i][1]) for i in ids]


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.none(),
            st.text(alphabet=st.characters(blacklist_characters="\x00", blacklist_categories=("Cs",)), max_size=40),
            st.sampled_from(['"', '""', ",", "\n", "\r\n", " lead", "trail ", "a,\"b\"\nc", "가가"]),
        ),
        min_size=1,
        max_size=25,
    )
)
def test_csv_round_trip_is_lossless_for_any_text(spark, tmp_path_factory, values):
    import os

    from carepulse.sources import csv as csv_io
    from carepulse.tables import TREATMENT_ROWS

    rows = [(i, B.RUN1, B.ts(B.RUN1, 2, i % 60), "03", f"K{i}", v, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, TREATMENT_ROWS)
    path = os.path.join(str(tmp_path_factory.mktemp("csvprop")), "t")
    csv_io.write_csv(df.repartition(2), path)
    back = sorted(tuple(r) for r in csv_io.read_csv(spark, path, TREATMENT_ROWS).collect())
    assert back == sorted(tuple(r) for r in df.collect())


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet=["a", "가", " ", ",", "\t", "1"], max_size=14), min_size=1, max_size=20))
def test_address_parts_match_plain_splitting(spark, addrs):
    from pyspark.sql import functions as F

    from carepulse.functions.text import address_parts

    df = spark.createDataFrame([(a,) for a in addrs], "addr string")
    got = {r.addr: (r.p.region, r.p.district, r.p.rest)
           for r in df.select("addr", address_parts(F.col("addr")).alias("p")).collect()}
    for a in addrs:
        words = [w for w in a.split(" ") if w]
        want = (
            words[0] if words else None,
            words[1] if len(words) > 1 else None,
            " ".join(words[2:]) if len(words) > 2 else None,
        )
        assert got[a] == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(st.one_of(st.none(), st.just(""), st.text(max_size=5)), min_size=5, max_size=5),
                min_size=1, max_size=15))
def test_top5_compaction_keeps_slot_order(spark, slot_rows):
    from carepulse.operators.profiles import compact_top5
    from carepulse.tables import TOP5_SLOTS

    df = B.top5(spark, [(i, "Y", 1, "202612", slots) for i, slots in enumerate(slot_rows)])
    got = {r.row_id: r.t for r in df.select("row_id", compact_top5(TOP5_SLOTS).alias("t")).collect()}
    for i, slots in enumerate(slot_rows):
        assert got[i] == [s for s in slots if s is not None]
