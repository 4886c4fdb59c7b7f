"""Fetch monitoring: archived responses per feed, hour and outcome.

The counts are a streaming aggregate over hourly windows of ``fetched_at``.
By default no watermark is set, so a late response still counts in the
window of its own fetch time; the state is one counter per (feed, hour,
outcome), small at any volume, and each batch writes the complete table as
a new snapshot.

With ``allowed_lateness`` (for example ``"2 days"``) the stream sets a
watermark on ``fetched_at``: windows older than the watermark leave the
state, each batch emits only the counters it changed (update mode), and
those are upserted into the table by (feed, window_start, outcome).
Responses arriving later than the allowed lateness are then not counted,
which trades completeness for bounded state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators import feed_pages as fp
from carepulse.streaming.common import paths, run_available, table_stream
from carepulse.plans import markers
from carepulse.tables import FEED_PAGES
from carepulse.workspace import job_dir, ship_package


def health_counts(pages: DataFrame, event_time: str = "fetched_at") -> DataFrame:
    """Pages per (feed, hour window, outcome); ``window_start`` as wall-clock time."""
    classified = fp.classify(fp.parse_pages(pages))
    return (
        classified.groupBy("feed", F.window(event_time, "1 hour").alias("w"), "outcome")
        .agg(F.count(F.lit(1)).alias("pages"))
        .select(
            "feed", F.col("w.start").cast("timestamp_ntz").alias("window_start"), "outcome", "pages"
        )
    )


KEYS = ["feed", "window_start", "outcome"]


def upsert_counts(spark: SparkSession, updates: DataFrame, target: str, batch_id: int) -> None:
    """Replace the changed counters in a new snapshot ``batch_id=N``."""
    snapshots = sorted(
        (int(n.split("=")[1]) for n in markers.list_names(spark, target) if n.startswith("batch_id=")),
        reverse=True,
    )
    earlier = [b for b in snapshots if b < batch_id]
    merged = updates
    if earlier:
        previous = spark.read.parquet(f"{target}/batch_id={earlier[0]}")
        merged = previous.join(updates.select(*KEYS), KEYS, "left_anti").unionByName(updates)
    merged.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")


def run_fetch_health(
    spark: SparkSession, source: DataFrame, root: str, allowed_lateness: str | None = None
) -> DataFrame:
    ship_package(spark)
    checkpoint, target = paths(root)
    if allowed_lateness is None:
        writer = (
            health_counts(source)
            .writeStream.outputMode("complete")
            .foreachBatch(lambda df, bid: df.write.mode("overwrite").parquet(f"{target}/batch_id={bid}"))
        )
    else:
        # Watermarks need a zoned timestamp; the wall-clock fetch time is
        # read in the session time zone and windows are turned back into
        # wall-clock hours.
        timed = source.withColumn("_event_time", F.col("fetched_at").cast("timestamp"))
        counts = health_counts(timed.withWatermark("_event_time", allowed_lateness), "_event_time")
        writer = counts.writeStream.outputMode("update").foreachBatch(
            lambda df, bid: upsert_counts(spark, df, target, bid)
        )
    run_available(writer, checkpoint)
    snapshots = [n for n in markers.list_names(spark, target) if n.startswith("batch_id=")]
    latest = max(int(n.split("=")[1]) for n in snapshots)
    return spark.read.parquet(f"{target}/batch_id={latest}")


def stream_fetch_health(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Hourly fetch outcomes per feed, from the archive as a stream."""
    root = root or job_dir(spark, "stream-fetch-health")
    return run_fetch_health(spark, table_stream(spark, base_dir, "feed_pages", FEED_PAGES), root)
