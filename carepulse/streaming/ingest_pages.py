"""Continuous ingest of archived treatment feed pages.

Pages arrive in archive order.  For each (request_id, page_no) the first
usable response to arrive counts; its items become listing rows, and later
copies add nothing.  Within a batch the first copy is chosen by an
aggregate on ``page_id``; across batches the pages already counted, those
without items too, are remembered in a small table of their own.
Items lacking a required child go to a quarantine table, as in the batch
job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.operators import feed_pages as fp
from carepulse.streaming.common import committed_rows, paths, run_available, table_stream, write_batch_partition
from carepulse.tables import FEED_PAGES
from carepulse.workspace import checkpoint_root, job_dir, ship_package

LANDED = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("item_no", T.IntegerType()),
        T.StructField("srch", T.StringType()),
        T.StructField("ykiho", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("addr", T.StringType()),
        T.StructField("page_id", T.LongType()),
    ]
)

COUNTED = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("page_id", T.LongType()),
    ]
)


def ingest_batch(
    spark: SparkSession, batch: DataFrame, target: str, rejects: str, counted_pages: str, batch_id: int
) -> None:
    """Land the items of one batch's first usable copies of new pages."""
    # Parse the batch once; the stored copy feeds every step below.
    parsed = (
        fp.parse_pages(batch.where(F.col("feed") == "treatment"))
        .where(fp.is_usable())
        .checkpoint(eager=True)
    )
    firsts = parsed.groupBy("run_date", "request_id", "page_no").agg(F.min("page_id").alias("page_id"))
    seen = committed_rows(spark, counted_pages, COUNTED, batch_id)
    if seen is not None:
        runs = [r[0] for r in parsed.select("run_date").distinct().collect()]
        done = seen.where(F.col("run_date").isin(runs)).select("request_id", "page_no")
        firsts = firsts.join(done, ["request_id", "page_no"], "left_anti")
    write_batch_partition(firsts, counted_pages, batch_id, by=("run_date",))
    counted = parsed.join(firsts.select("page_id"), "page_id", "left_semi")
    items = fp.page_items(counted).select(
        "page_id", "run_date", "request_id", "page_no", "item_no",
        F.col("request_key").alias("srch"),
        fp.field("ykiho").alias("ykiho"), fp.field("yadmNm").alias("name"), fp.field("addr").alias("addr"),
    )
    reason = fp.treatment_reject_reason()
    write_batch_partition(
        items.where(reason.isNull()).select(*[f.name for f in LANDED.fields]), target, batch_id, by=("run_date",)
    )
    write_batch_partition(
        items.where(reason.isNotNull()).select("page_id", "item_no", reason.alias("reason"), "run_date"),
        rejects, batch_id, by=("run_date",),
    )


def run_ingest_pages(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Run the page ingest stream over ``source`` until it is drained."""
    ship_package(spark)
    checkpoint_root(spark)
    checkpoint, target = paths(root)
    rejects, counted_pages = os.path.join(root, "rejects"), os.path.join(root, "counted_pages")
    writer = source.writeStream.foreachBatch(
        lambda df, bid: ingest_batch(spark, df, target, rejects, counted_pages, bid)
    )
    run_available(writer, checkpoint)
    return spark.read.parquet(target).select(*fp.TREATMENT_LANDED)


def stream_ingest_pages(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Ingest the archived treatment pages as a stream."""
    root = root or job_dir(spark, "stream-ingest-pages")
    return run_ingest_pages(spark, table_stream(spark, base_dir, "feed_pages", FEED_PAGES), root)
