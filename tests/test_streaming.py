"""Streams over chunked copies of the tables: restarts and replayed batches."""

from __future__ import annotations

import os
from functools import reduce

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carepulse.operators.evaluation import EVALUATION_REJECTS_SQL
from carepulse.operators.profiles import BUILD_PROFILES_SQL
from carepulse.streaming import (
    common,
    fetch_health,
    ingest_pages,
    latest_evaluation,
    listing_dedup,
    profile_refresh,
)
from carepulse.tables import EVALUATION_ROWS, FEED_PAGES, TREATMENT_ROWS
from tests import builders as B
from tests.helpers import as_multiset, duckdb_rows


def write_chunks(src_table: str, order: str, folder: str, chunks: int, start: int, stop: int) -> None:
    """Write chunks [start, stop) of ``src_table`` (split by ``order``) as files."""
    os.makedirs(folder, exist_ok=True)
    con = duckdb.connect()
    n = con.execute(f"SELECT count(*) FROM '{src_table}'").fetchall()[0][0]
    size = -(-n // chunks)
    for i in range(start, stop):
        t = con.execute(
            f"SELECT * FROM '{src_table}' ORDER BY {order} LIMIT {size} OFFSET {i * size}"
        ).to_arrow_table()
        path = os.path.join(folder, f"chunk-{i:03d}.parquet")
        pq.write_table(t, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def drop_last_commit(root: str) -> None:
    """Forget the last committed batch, as a crash before its commit would."""
    commits = os.path.join(root, "_checkpoint", "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        path = os.path.join(commits, name)
        if os.path.exists(path):
            os.remove(path)


def test_listing_dedup_survives_restarts(spark, data_root, scratch_dir):
    d = os.path.join(data_root, "sf0.01")
    src, root = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "job")
    table = os.path.join(d, "treatment_rows.parquet")
    write_chunks(table, "row_id", src, 4, 0, 2)
    stream = lambda: common.stream_source(spark, src, TREATMENT_ROWS, files_per_batch=1)
    listing_dedup.run_listing_dedup(spark, stream(), root)
    write_chunks(table, "row_id", src, 4, 2, 4)
    listing_dedup.run_listing_dedup(spark, stream(), root)
    drop_last_commit(root)
    out = listing_dedup.run_listing_dedup(spark, stream(), root)
    want = duckdb_rows(d, listing_dedup.STREAM_LISTING_DEDUP_SQL)
    assert as_multiset(out.collect()) == as_multiset(want)


def test_latest_evaluation_ignores_late_older_rows(spark, data_root, scratch_dir):
    d = os.path.join(data_root, "sf0.01")
    src, root = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "job")
    table = os.path.join(d, "evaluation_rows.parquet")
    # Newest runs first, so older rows arrive late.
    write_chunks(table, "run_date DESC, row_id", src, 3, 0, 3)
    stream = common.stream_source(spark, src, EVALUATION_ROWS, files_per_batch=1)
    out = latest_evaluation.run_latest_evaluation(spark, stream, root)
    want = duckdb_rows(d, latest_evaluation.STREAM_LATEST_EVALUATION_SQL)
    assert as_multiset(out.collect()) == as_multiset(want)


def test_ingest_pages_restart_equals_batch(spark, data_root, scratch_dir):
    from carepulse.operators import feed_pages as fp

    d = os.path.join(data_root, "sf0.001")
    src, root = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "job")
    table = os.path.join(d, "feed_pages.parquet")
    write_chunks(table, "page_id", src, 5, 0, 3)
    stream = lambda: common.stream_source(spark, src, FEED_PAGES, files_per_batch=2)
    ingest_pages.run_ingest_pages(spark, stream(), root)
    write_chunks(table, "page_id", src, 5, 3, 5)
    out = ingest_pages.run_ingest_pages(spark, stream(), root)
    want = fp.ingest_treatment_feed(spark, d)
    assert as_multiset(out.collect()) == as_multiset(want.collect())


def test_fetch_health_counts_every_page(spark, data_root, scratch_dir):
    d = os.path.join(data_root, "sf0.001")
    out = fetch_health.stream_fetch_health(spark, d, os.path.join(scratch_dir, "job"))
    total = sum(r.pages for r in out.collect())
    assert total == duckdb_rows(d, "SELECT count(*) FROM feed_pages")[0][0]
    starts = {r.window_start for r in out.collect()}
    assert all(s.minute == 0 and s.second == 0 for s in starts)


def test_fetch_health_equals_hourly_outcome_counts(spark, data_root, scratch_dir):
    from pyspark.sql import functions as F

    from carepulse.operators import feed_pages as fp
    from carepulse.tables import read_table

    d = os.path.join(data_root, "odd")
    out = fetch_health.stream_fetch_health(spark, d, os.path.join(scratch_dir, "job"))
    pages = read_table(spark, d, "feed_pages")
    classified = fp.classify(fp.parse_pages(pages))
    want = classified.groupBy(
        "feed", F.date_trunc("hour", "fetched_at").alias("window_start"), "outcome"
    ).count()
    assert as_multiset(out.select("feed", "window_start", "outcome", "pages").collect()) == as_multiset(
        want.collect()
    )


def test_fetch_health_with_watermark_upserts_changed_windows(spark, data_root, scratch_dir):
    d = os.path.join(data_root, "sf0.01")
    src, root = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "job")
    write_chunks(os.path.join(d, "feed_pages.parquet"), "page_id", src, 3, 0, 3)
    stream = common.stream_source(spark, src, FEED_PAGES, files_per_batch=1)
    bounded = fetch_health.run_fetch_health(spark, stream, root, allowed_lateness="30 days")
    unbounded = fetch_health.stream_fetch_health(spark, d, os.path.join(scratch_dir, "all"))
    # Nothing here is later than the allowed lateness, so both agree.
    assert as_multiset(bounded.collect()) == as_multiset(unbounded.collect())


def write_batches(folder, frames) -> None:
    """One file per frame, in the order in which the stream shall take them."""
    os.makedirs(folder, exist_ok=True)
    for i, df in enumerate(frames):
        path = os.path.join(folder, f"batch-{i}.parquet")
        pq.write_table(df.toArrow(), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_smaller_row_id_wins_when_it_arrives_later(spark, scratch_dir):
    src, root = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "job")
    write_batches(src, [
        B.treatment(spark, [(9, B.RUN1, "03", "P", "late", "a"), (5, B.RUN1, "03", "Q", "q", "a")]),
        B.treatment(spark, [(1, B.RUN1, "03", "P", "first", "a"), (7, B.RUN1, "03", "Q", "copy", "a")]),
    ])
    stream = common.stream_source(spark, src, TREATMENT_ROWS, files_per_batch=1)
    out = listing_dedup.run_listing_dedup(spark, stream, root).collect()
    assert sorted((r.row_id, r.name) for r in out) == [(1, "first"), (5, "q")]


def test_later_copy_of_an_empty_page_adds_nothing(spark, scratch_dir):
    # Made-up responses: page 1 comes back empty, then once more with an item.
    src, root = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "job")
    full = B.envelope(B.item(addr="a", yadmNm="n", ykiho="P"), total=1)
    other = B.envelope(B.item(addr="a", yadmNm="n", ykiho="Q"), total=1)
    write_batches(src, [
        B.pages(spark, [(0, 1, B.RUN1, "treatment", "03", 1, 100, 1, 200, B.envelope("", total=0))]),
        B.pages(spark, [(1, 1, B.RUN1, "treatment", "03", 1, 100, 2, 200, full),
                        (2, 2, B.RUN1, "treatment", "04", 1, 100, 1, 200, other)]),
    ])
    stream = common.stream_source(spark, src, FEED_PAGES, files_per_batch=1)
    assert [r.ykiho for r in ingest_pages.run_ingest_pages(spark, stream, root).collect()] == ["Q"]


def test_latest_evaluation_survives_a_replayed_batch(spark, scratch_dir):
    src, root = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "job")
    write_batches(src, [
        B.evaluation(spark, [(5, B.RUN2, "P", "new", {1: "1"}), (6, B.RUN2, "Q", "q", {1: "2"})]),
        B.evaluation(spark, [(7, B.RUN1, "P", "old", {1: "3"})]),
    ])
    stream = lambda: common.stream_source(spark, src, EVALUATION_ROWS, files_per_batch=1)
    latest_evaluation.run_latest_evaluation(spark, stream(), root)
    drop_last_commit(root)
    out = latest_evaluation.run_latest_evaluation(spark, stream(), root).collect()
    assert sorted((r.ykiho, r.name) for r in out) == [("P", "new"), ("Q", "q")]


@pytest.mark.parametrize("treatment_first", [True, False])
def test_profiles_follow_both_streams(spark, data_root, scratch_dir, treatment_first):
    """Whichever stream runs ahead, and over restarts, the table ends as the batch job's."""
    d = os.path.join(data_root, "sf0.001")
    root = os.path.join(scratch_dir, "job")
    feeds = [("treatment_rows", TREATMENT_ROWS), ("evaluation_rows", EVALUATION_ROWS)]
    folders = [os.path.join(scratch_dir, name) for name, _ in feeds]
    streams = lambda: [
        common.stream_source(spark, folder, schema, files_per_batch=2)
        for folder, (_, schema) in zip(folders, feeds, strict=True)
    ]
    ahead, behind = (0, 1) if treatment_first else (1, 0)
    os.makedirs(folders[behind])
    write_chunks(os.path.join(d, f"{feeds[ahead][0]}.parquet"), "row_id", folders[ahead], 5, 0, 5)
    assert profile_refresh.run_profile_refresh(spark, *streams(), root, buckets=3).count() == 0
    write_chunks(os.path.join(d, f"{feeds[behind][0]}.parquet"), "row_id", folders[behind], 5, 0, 3)
    profile_refresh.run_profile_refresh(spark, *streams(), root, buckets=3)
    drop_last_commit(root)
    write_chunks(os.path.join(d, f"{feeds[behind][0]}.parquet"), "row_id", folders[behind], 5, 3, 5)
    out = profile_refresh.run_profile_refresh(spark, *streams(), root, buckets=3)
    assert as_multiset(out.collect()) == as_multiset(duckdb_rows(d, BUILD_PROFILES_SQL))
    rejects = spark.read.parquet(os.path.join(root, "rejects")).drop("batch_id")
    assert as_multiset(rejects.collect()) == as_multiset(duckdb_rows(d, EVALUATION_REJECTS_SQL))


def test_readers_keep_the_table_while_a_batch_fails(spark, scratch_dir, monkeypatch):
    t = lambda row, run, who: B.treatment(spark, [(row, run, "03", who, who.lower(), "x")]).withColumn("feed", F.lit("treatment"))
    e = lambda row, run, who: B.evaluation(spark, [(row, run, who, "e", {1: "2"})]).withColumn("feed", F.lit("evaluation"))
    both = lambda *frames: reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    _, target = common.paths(scratch_dir)
    names = lambda: sorted(r.ykiho for r in profile_refresh.published_profiles(spark, target).collect())
    profile_refresh.refresh_batch(spark, both(t(1, B.RUN1, "A"), e(1, B.RUN1, "A"), e(2, B.RUN2, "B")), scratch_dir, 0)
    assert names() == ["A"]
    second = both(t(2, B.RUN2, "B"), t(3, B.RUN2, "C"), e(3, B.RUN1, "C"))
    monkeypatch.setattr(profile_refresh.markers, "touch", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        profile_refresh.refresh_batch(spark, second, scratch_dir, 1)
    assert names() == ["A"]
    monkeypatch.undo()
    profile_refresh.refresh_batch(spark, second, scratch_dir, 1)
    assert names() == ["B"]
    # A late row of the older run changes nothing.
    profile_refresh.refresh_batch(spark, both(t(4, B.RUN1, "C"), e(4, B.RUN1, "C")), scratch_dir, 2)
    assert names() == ["B"]
