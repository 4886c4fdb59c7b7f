"""The whole pipeline over the smallest tables."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, left, base)
        assert after.columns == docs.columns
        assert 0 < after.count() <= left.count()
        assert set(after.collect()) <= set(left.collect())
        left = after
    packed = corpus_pipeline.run(spark, base)
    assert packed.select("doc_id").distinct().count() == left.count()
