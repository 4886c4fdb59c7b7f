"""Shapes of physical plans that the jobs rely on at scale."""

from __future__ import annotations

import os
import time

from carepulse.operators import feed_pages, profiles


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_build_stays_in_the_jvm_and_pushes_the_run_filter(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    df = profiles.build_profiles(spark, d)
    plan = executed(df)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    formatted = df._jdf.queryExecution().executedPlan().toString()
    assert formatted.count("FileScan parquet") == 2
    text = df._jdf.queryExecution().toString()
    assert "EqualTo(run_date" in text
    assert "asmGrd01" in text and "fetched_at" not in text.split("== Physical Plan ==")[1]


def test_each_body_is_parsed_once(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for fn in (feed_pages.xml_item_scan, feed_pages.ingest_treatment_feed, feed_pages.run_completeness,
               feed_pages.feed_item_rejects):
        plan = executed(fn(spark, d))
        assert plan.count("ArrowEvalPython") == 1, fn.__name__


def test_detail_plans_quickly(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    start = time.time()
    profiles.evaluation_detail(profiles.build_profiles(spark, d)).explain("formatted")
    assert time.time() - start < 60
