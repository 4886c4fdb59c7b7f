"""History merges, publishing guards, connectors and the daily job."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from carepulse.operators import history
from carepulse.plans import history_merge, refresh
from carepulse.sources import csv as csv_io
from carepulse.sources import files
from carepulse.tables import TREATMENT_ROWS, read_table
from tests import builders as B
from tests.helpers import as_multiset


def sf(data_root, name="sf0.01"):
    return os.path.join(data_root, name)


def test_history_merge_equals_one_query(spark, data_root, scratch_dir):
    d = sf(data_root)
    merged = history_merge.run_history_merges(spark, d, os.path.join(scratch_dir, "h"))
    want = history.profile_history_scd2(spark, d)
    assert as_multiset(merged.select(*want.columns).collect()) == as_multiset(want.collect())
    again = history_merge.run_history_merges(spark, d, os.path.join(scratch_dir, "h"))
    assert again.count() == merged.count()


def test_upsert_merges_equal_one_query_and_resume(spark, data_root, scratch_dir):
    d = sf(data_root, "sf0.001")
    root = os.path.join(scratch_dir, "u")
    first = refresh.run_upserts(spark, d, root)
    want = refresh.upsert_profiles_by_run(spark, d)
    assert as_multiset(first.select(*want.columns).collect()) == as_multiset(want.collect())
    # Running again merges nothing new and leaves the same rows.
    assert as_multiset(refresh.run_upserts(spark, d, root).select(*want.columns).collect()) == as_multiset(
        want.collect()
    )


def test_merges_take_rows_that_land_late(spark, scratch_dir):
    listed = [(1, B.RUN1, "03", "P", "p", "a"), (2, B.RUN2, "03", "P", "p", "a")]
    graded = [(i, run, k, "n", {1: "1"}) for i, (run, k) in enumerate([(B.RUN1, "P"), (B.RUN1, "Q"), (B.RUN2, "P")])]
    base, upserts, merges = (os.path.join(scratch_dir, n) for n in ("t", "u", "h"))
    for late in ([], [(3, B.RUN1, "04", "Q", "q", "b")]):
        B.write_tables(base, treatment_rows=B.treatment(spark, listed + late), evaluation_rows=B.evaluation(spark, graded))
        for got, want in (
            (refresh.run_upserts(spark, base, upserts), refresh.upsert_profiles_by_run(spark, base)),
            (history_merge.run_history_merges(spark, base, merges), history.profile_history_scd2(spark, base)),
        ):
            assert as_multiset(got.select(*want.columns).collect()) == as_multiset(want.collect())
            assert got.select("ykiho").distinct().count() == 1 + len(late)


def test_merge_replaces_all_rows_of_a_provider(spark, scratch_dir):
    root = os.path.join(scratch_dir, "m")
    cols = "ykiho string, name string, addr string, srch_list array<int>, asmGrdList array<int>"
    r1 = spark.createDataFrame([("A", "a1", "x", [3], [1]), ("A", "a1", "x", [3], [2]), ("B", "b", "y", [4], [0])], cols)
    r2 = spark.createDataFrame([("A", "a2", "x", [3, 4], [5])], cols)
    import datetime as dt

    assert refresh.merge_run(spark, root, r1, dt.date(2026, 12, 1))
    assert refresh.merge_run(spark, root, r2, dt.date(2026, 12, 2))
    assert not refresh.merge_run(spark, root, r2, dt.date(2026, 12, 2))
    got = sorted((r.ykiho, r.name, str(r.run_date)) for r in refresh.merged_table(spark, root).collect())
    assert got == [("A", "a2", "2026-12-02"), ("B", "b", "2026-12-01")]


def test_profile_history_forgets_profiles_that_a_run_lost(spark, scratch_dir):
    rows = [(1, B.RUN1, "03", "A", "a", "x"), (2, B.RUN2, "03", "A", "a", "x")]
    target = os.path.join(scratch_dir, "history")
    for n, graded in enumerate([(B.RUN1, B.RUN2), (B.RUN1,)]):
        grades = [(i, run, "A", "e", {1: "2"}) for i, run in enumerate(graded)]
        base = os.path.join(scratch_dir, f"t{n}")
        B.write_tables(base, treatment_rows=B.treatment(spark, rows), evaluation_rows=B.evaluation(spark, grades))
        found = refresh.profile_history(spark, base, target)
        assert sorted(r.run_date for r in found.collect()) == list(graded)


def test_daily_refresh_orders_by_feed_position_and_is_rerunnable(spark, scratch_dir):
    # Made-up feed responses: provider P is listed under code 12 before 03.
    pages = [
        (0, 1, B.RUN1, "treatment", "12", 1, 100, 1, 200,
         B.envelope(B.item(addr="a-12", yadmNm="First 12", ykiho="P") + B.item(addr="q", yadmNm="Q", ykiho="Q"), total=2)),
        (1, 2, B.RUN1, "treatment", "03", 1, 100, 1, 200,
         B.envelope(B.item(addr="a-03", yadmNm="First 03", ykiho="P"), total=1)),
        (2, 3, B.RUN1, "evaluation", None, 1, 500, 1, 200,
         B.envelope(B.item(yadmNm="E", ykiho="P", asmGrd01="2") + B.item(yadmNm="E", ykiho="P", asmGrd01="3")
                    + B.item(yadmNm="bad", ykiho="Q", asmGrd01="9"), total=3)),
    ]
    base = B.write_tables(os.path.join(scratch_dir, "archive"), feed_pages=B.pages(spark, pages))
    out = os.path.join(scratch_dir, "out")
    got = refresh.run_daily_refresh(spark, base, out, require_complete=False, retries=0).collect()
    rows = sorted((r.ykiho, r.name, r.addr, r.srch_list, r.asmGrdList[0]) for r in got)
    assert rows == [("P", "First 12", "a-12", [12, 3], 2), ("P", "First 12", "a-12", [12, 3], 3)]
    again = refresh.run_daily_refresh(spark, base, out, require_complete=False, retries=0)
    assert as_multiset(again.collect()) == as_multiset(got)
    rejects = spark.read.parquet(os.path.join(out, "rejects")).collect()
    assert [(r.reason, r.detail) for r in rejects] == [("invalid_grade", "asmGrd01")]


def test_csv_round_trip_of_awkward_text(spark, scratch_dir):
    # Made-up values that stress the CSV layout.
    awkward = ['say "hi", ok', "two\nlines", "  padded  ", "", None, "가 (NFD)", "x" * 5000, "back\\slash"]
    rows = [(i, B.RUN1, B.ts(B.RUN1, 3, i), "03", f"K{i}", v, v) for i, v in enumerate(awkward)]
    df = spark.createDataFrame(rows, TREATMENT_ROWS)
    path = os.path.join(scratch_dir, "csv")
    csv_io.write_csv(df.repartition(3), path)
    back = csv_io.read_csv(spark, path, TREATMENT_ROWS)
    assert as_multiset(back.collect()) == as_multiset(df.collect())
    csv_io.write_csv(df, path)
    assert csv_io.read_csv(spark, path, TREATMENT_ROWS).count() == len(awkward)


def test_row_index_is_gap_free_over_partitions(spark):
    df = spark.range(0, 5000, 3).withColumnRenamed("id", "row_id").repartition(7)
    idx = csv_io.with_row_index(df, "row_id").collect()
    pairs = sorted((r.row_id, r.row_index) for r in idx)
    assert [p[1] for p in pairs] == list(range(len(pairs)))


def test_partitioned_landing_rewrites_only_its_run(spark, data_root, scratch_dir):
    d = sf(data_root, "sf0.001")
    target = os.path.join(scratch_dir, "landing")
    rows = read_table(spark, d, "treatment_rows")
    files.land_partitioned(rows, target)
    last = rows.agg(F.max("run_date")).first()[0]
    rerun = rows.where(F.col("run_date") == last).withColumn("name", F.lit("rewritten"))
    files.land_partitioned(rerun, target)
    back = files.read_partitioned(spark, target, TREATMENT_ROWS)
    assert as_multiset(back.where(F.col("run_date") == last).collect()) == as_multiset(rerun.collect())
    others = F.col("run_date") != last
    assert as_multiset(back.where(others).collect()) == as_multiset(rows.where(others).collect())
    sliced = files.read_slice(spark, target, TREATMENT_ROWS, run_date=last, srch="99")
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "srch" in plan


def test_ingest_archive_lands_every_feed_and_reruns_cleanly(spark, data_root, scratch_dir):
    from carepulse.operators import feed_pages as fp

    d = sf(data_root, "sf0.001")
    out = os.path.join(scratch_dir, "landed")
    paths = refresh.ingest_archive(spark, d, out)
    first = {n: spark.read.parquet(p).count() for n, p in paths.items()}
    refresh.ingest_archive(spark, d, out)
    second = {n: spark.read.parquet(p).count() for n, p in paths.items()}
    assert first == second
    assert first["treatment_rows"] == fp.ingest_treatment_feed(spark, d).count()
    assert first["evaluation_rows"] == fp.ingest_evaluation_feed(spark, d).count()
    assert first["top5_rows"] == fp.ingest_top5_feed(spark, d).count()
    top5 = spark.read.parquet(paths["top5_rows"])
    assert dict(top5.dtypes)["top5"] == "array<string>"


def test_build_and_extended_profile_jobs(spark, data_root, scratch_dir):
    from carepulse.operators import profiles

    d = sf(data_root, "sf0.001")
    out = os.path.join(scratch_dir, "jobs")
    published = refresh.run_build_profiles(spark, d, out).collect()
    again = refresh.run_build_profiles(spark, d, out).collect()
    want = as_multiset(profiles.build_profiles(spark, d).collect())
    assert as_multiset(published) == want and as_multiset(again) == want
    assert spark.read.parquet(os.path.join(out, "rejects")).count() >= 0
    extended, counts = refresh.run_extended_profiles(spark, d, out)
    assert counts == {"profile": len(want), "extended_profile": extended.count()}


def test_dependent_requests_keep_repeated_ids(spark):
    from carepulse.sources import feeds

    rows = B.evaluation(spark, [(5, B.RUN1, "A", "n", {}), (6, B.RUN1, "A", "n", {}), (7, B.RUN1, None, "n", {})])
    req = feeds.dependent_requests(rows, B.RUN1, first_request_id=1000).collect()
    assert sorted((r.request_id, r.request_key, r.feed) for r in req) == [(1005, "A", "top5"), (1006, "A", "top5")]


def test_inferred_csv_reads_codes_as_numbers(spark, scratch_dir):
    df = spark.createDataFrame([("03", "a")], "srch string, name string")
    path = os.path.join(scratch_dir, "inferred")
    csv_io.write_csv(df, path)
    row = csv_io.read_csv_inferred(spark, path).first()
    assert row.srch == 3 and row.name == "a"


def test_daily_refresh_lands_late_pages_on_rerun(spark, scratch_dir):
    # Made-up responses; the second archive adds a late page for the run.
    first = [
        (0, 1, B.RUN1, "treatment", "03", 1, 100, 1, 200, B.envelope(B.item(addr="a", yadmNm="n", ykiho="P"), total=1)),
        (1, 2, B.RUN1, "evaluation", None, 1, 500, 1, 200,
         B.envelope(B.item(yadmNm="E", ykiho="P") + B.item(yadmNm="E", ykiho="Q"), total=2)),
    ]
    late = first + [
        (2, 3, B.RUN1, "treatment", "12", 1, 100, 1, 200, B.envelope(B.item(addr="b", yadmNm="q", ykiho="Q"), total=1)),
    ]
    out = os.path.join(scratch_dir, "out")
    base1 = B.write_tables(os.path.join(scratch_dir, "a1"), feed_pages=B.pages(spark, first))
    got1 = refresh.run_daily_refresh(spark, base1, out, require_complete=False, retries=0).collect()
    assert sorted(r.ykiho for r in got1) == ["P"]
    base2 = B.write_tables(os.path.join(scratch_dir, "a2"), feed_pages=B.pages(spark, late))
    got2 = refresh.run_daily_refresh(spark, base2, out, require_complete=False, retries=0).collect()
    assert sorted(r.ykiho for r in got2) == ["P", "Q"]


def test_landing_a_run_again_drops_codes_it_lost(spark, scratch_dir):
    first = [(1, B.RUN1, "03", "P", "p", "a"), (2, B.RUN1, "04", "P", "p", "a"), (3, B.RUN2, "04", "P", "p", "a")]
    files.land_partitioned(B.treatment(spark, first), scratch_dir)
    files.land_partitioned(B.treatment(spark, first[:1]), scratch_dir)
    back = files.read_partitioned(spark, scratch_dir, TREATMENT_ROWS).collect()
    assert sorted(r.row_id for r in back) == [1, 3]


def test_landing_keeps_rows_without_a_key(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "03"), (2, None)], "row_id long, srch string")
    files.land_partitioned(rows, scratch_dir, by=["srch"])
    assert as_multiset(files.read_partitioned(spark, scratch_dir, rows.schema).collect()) == as_multiset(rows.collect())


def test_large_partitions_are_written_by_several_tasks(spark, scratch_dir):
    rows = [(i, B.RUN1, "99" if i < 40 else "03", f"K{i}", "n", "a") for i in range(45)]
    df = B.treatment(spark, rows)
    target = os.path.join(scratch_dir, "landing")
    files.land_partitioned(df, target, rows_per_file=10)

    def parquet_files(code):
        folder = os.path.join(target, f"run_date={B.RUN1}", f"srch={code}")
        return [f for f in os.listdir(folder) if f.endswith(".parquet")]

    assert len(parquet_files("99")) >= 4
    assert len(parquet_files("03")) == 1
    back = files.read_partitioned(spark, target, TREATMENT_ROWS)
    assert as_multiset(back.collect()) == as_multiset(df.collect())


def test_latest_run_date_from_partition_paths(spark, data_root, scratch_dir):
    from carepulse.tables import latest_run_date, latest_run_date_in, table_path

    d = sf(data_root, "sf0.001")
    rows = read_table(spark, d, "treatment_rows")
    base = os.path.join(scratch_dir, "by_run")
    rows.write.partitionBy("run_date").parquet(table_path(base, "treatment_rows"))
    want = rows.agg(F.max("run_date")).first()[0]
    assert latest_run_date_in(spark, base, "treatment_rows") == want
    assert latest_run_date_in(spark, d, "treatment_rows") == want
    early = rows.where(F.col("run_date") < F.lit(want))
    assert latest_run_date(early) < want
