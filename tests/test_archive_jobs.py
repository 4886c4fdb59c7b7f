"""Archive replay, the top-5 branch and profiles from CSV files, on made-up feeds."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from carepulse.operators import feed_pages as fp
from carepulse.plans import archive_jobs, csv_profiles, refresh
from carepulse.sources.csv import write_csv
from carepulse.sources.feeds import DirectoryTransport, archive
from carepulse.tables import GRADE_COLUMNS, table_path
from tests import builders as B
from tests.helpers import as_multiset


def feed_rows(run, first):
    """A run in which P is listed twice and graded twice, and Q is only listed."""
    listed = B.envelope(B.item(addr="a", yadmNm="P", ykiho="P") + B.item(addr="q", yadmNm="Q", ykiho="Q"), total=2)
    again = B.envelope(B.item(addr="b", yadmNm="P2", ykiho="P"), total=1)
    graded = B.envelope(B.item(yadmNm="E", ykiho="P", asmGrd01="2") + B.item(yadmNm="E", ykiho="P"), total=2)
    return [
        (first, first, run, "treatment", "12", 1, 100, 1, 200, listed),
        (first + 1, first + 1, run, "treatment", None, 1, 100, 1, 200, again),
        (first + 2, first + 2, run, "evaluation", None, 1, 500, 1, 200, graded),
    ]


def test_replay_builds_every_run_and_repeats(spark, scratch_dir):
    rows = feed_rows(B.RUN1, 0) + feed_rows(B.RUN2, 10)[:2]
    base = B.write_tables(os.path.join(scratch_dir, "a"), feed_pages=B.pages(spark, rows))
    out = os.path.join(scratch_dir, "out")
    for _ in range(2):
        got = archive_jobs.rebuild_from_archive(spark, base, out).collect()
        # The second run has no evaluation; a listing without a code adds none.
        assert sorted((r.run_date, r.ykiho, r.name, r.srch_list, r.asmGrdList[0]) for r in got) == [
            (B.RUN1, "P", "P", [12], 0), (B.RUN1, "P", "P", [12], 2),
        ]
    # A replay in which the run lost its listings leaves no profile of it.
    base = B.write_tables(os.path.join(scratch_dir, "b"), feed_pages=B.pages(spark, feed_rows(B.RUN1, 0)[2:]))
    assert archive_jobs.rebuild_from_archive(spark, base, out).count() == 0


def test_top5_branch_fetches_archives_and_extends(spark, scratch_dir):
    base = os.path.join(scratch_dir, "a")
    archive(B.pages(spark, feed_rows(B.RUN1, 0)).drop("page_id"), table_path(base, "feed_pages"))
    transport = DirectoryTransport(os.path.join(scratch_dir, "recorded"))
    transport.record("top5", "P", "1.xml", B.envelope(
        B.item(crtrYm="202611", mfrnIntrsIlnsCdNm1="flu", mfrnIntrsIlnsCdNm3="") + B.item(crtrYm="202610"), total=2))
    out = os.path.join(scratch_dir, "out")
    first = archive_jobs.refresh_extended_profiles(spark, base, out, transport=transport).collect()
    # Two profile rows, two requests for P, two items each.
    assert sorted(r.top5 for r in first) == [[]] * 4 + [["flu", ""]] * 4
    again = archive_jobs.refresh_extended_profiles(spark, base, out, transport=transport)
    assert as_multiset(again.collect()) == as_multiset(first)
    counts = spark.read.parquet(os.path.join(out, "row_counts")).collect()
    assert {r.stage: r.rows for r in counts} == {"profile": 2, "extended_profile": 8}


def test_profiles_from_csv_set_bad_lines_aside(spark, scratch_dir):
    treatment, evaluation = (os.path.join(scratch_dir, n) for n in ("t", "e"))
    listed = [("0", "P", 'a "b", c', " x\ny ", "12"), ("1", "P", None, "", "03"), ("2", "Q", "q", None, "03")]
    write_csv(spark.createDataFrame(listed, "i string, ykiho string, name string, addr string, srch string"), treatment)
    grades = [("0", "E", "P"), ("no index", "E", "P"), ("2", None, "Q")]
    rows = spark.createDataFrame(grades, "i string, name string, ykiho string")
    write_csv(rows.select("*", *(F.lit("3").alias(c) for c in GRADE_COLUMNS)), evaluation)
    out = os.path.join(scratch_dir, "out")
    got = csv_profiles.publish_profiles_from_csv(spark, treatment, evaluation, out).collect()
    assert sorted((r.ykiho, r.name, r.addr, r.srch_list, r.asmGrdList) for r in got) == [
        ("P", 'a "b", c', " x\ny ", [12, 3], [3] * 23), ("Q", "q", None, [3], [3] * 23),
    ]
    bad = spark.read.parquet(os.path.join(out, "rejected_lines")).collect()
    assert [r.file for r in bad] == ["evaluation"] and "no index" in bad[0].line


def test_ingest_lands_one_file_per_small_run(spark, data_root, scratch_dir):
    paths = refresh.ingest_archive(spark, os.path.join(data_root, "sf0.001"), scratch_dir)
    for folder in os.listdir(paths["treatment_rows"]):
        if folder.startswith("run_date="):
            files = os.listdir(os.path.join(paths["treatment_rows"], folder))
            assert len([f for f in files if f.endswith(".parquet")]) == 1


def test_landing_reads_only_its_feed(spark, scratch_dir):
    rows = feed_rows(B.RUN1, 0)
    parsed = refresh.parsed_by_feed(B.pages(spark, rows))
    assert parsed.count() == len(rows)
    for ingest, feed in ((fp.ingest_treatment, "treatment"), (fp.ingest_evaluation, "evaluation")):
        plan = ingest(parsed)._jdf.queryExecution().executedPlan().toString()
        (filters,) = {line for line in re.findall(r"PartitionFilters: \[(.*?)\]", plan)}
        assert feed in filters
