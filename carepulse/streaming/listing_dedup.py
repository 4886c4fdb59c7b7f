"""Continuous de-duplication of treatment listings.

Of all rows with equal (run_date, srch, ykiho) only the first landed copy
(smallest ``row_id``) is kept, whenever it arrives.  A micro-batch writes
its smallest copy of each key unless an earlier batch wrote a smaller one;
reading the output keeps the smallest copy written.  The lookup is limited
to the batch's run dates, by which the output is partitioned.  The
de-duplication state is therefore the output table itself and survives
restarts.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators.treatment import first_landed_listing
from carepulse.streaming.common import (
    committed_rows,
    paths,
    run_available,
    table_stream,
    write_batch_partition,
)
from carepulse.tables import TREATMENT_ROWS
from carepulse.workspace import job_dir

KEYS = ["run_date", "srch", "ykiho"]


def dedup_batch(spark: SparkSession, batch: DataFrame, target: str, batch_id: int) -> None:
    """Write one micro-batch's first copies that no earlier batch undercuts."""
    firsts = first_landed_listing(batch).persist()
    try:
        seen = committed_rows(spark, target, TREATMENT_ROWS, batch_id)
        new = firsts
        if seen is not None:
            runs = [r[0] for r in firsts.select("run_date").distinct().collect()]
            seen = seen.where(F.col("run_date").isin(runs)).alias("seen")
            same = reduce(and_, (F.col(f"new.{k}") == F.col(f"seen.{k}") for k in KEYS))
            smaller = F.col("seen.row_id") <= F.col("new.row_id")
            new = firsts.alias("new").join(seen, same & smaller, "left_anti")
        write_batch_partition(new, target, batch_id, by=("run_date",))
    finally:
        firsts.unpersist()


def run_listing_dedup(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Run the de-duplication stream over ``source`` until it is drained."""
    checkpoint, target = paths(root)
    writer = source.writeStream.foreachBatch(lambda df, bid: dedup_batch(spark, df, target, bid))
    run_available(writer, checkpoint)
    return read_output(spark, target)


def read_output(spark: SparkSession, target: str) -> DataFrame:
    """The smallest copy of each key over all batches."""
    written = spark.read.parquet(target).select(*[f.name for f in TREATMENT_ROWS.fields])
    return first_landed_listing(written)


def stream_listing_dedup(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """De-duplicate the landed treatment listings as a stream."""
    root = root or job_dir(spark, "stream-listing-dedup")
    return run_listing_dedup(spark, table_stream(spark, base_dir, "treatment_rows", TREATMENT_ROWS), root)


# Expected-result SQL (DuckDB) for the drained stream's output.
STREAM_LISTING_DEDUP_SQL = """
SELECT row_id, run_date, fetched_at, srch, ykiho, name, addr FROM (
  SELECT *, row_number() OVER (PARTITION BY run_date, srch, ykiho ORDER BY row_id) AS k
  FROM treatment_rows WHERE ykiho IS NOT NULL) WHERE k = 1
"""
