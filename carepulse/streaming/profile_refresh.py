"""The published profile table, kept current as its rows arrive.

Treatment and evaluation rows come as two streams, either of which may run
ahead.  Each micro-batch adds its rows to the job's own copy of the landed
rows, which is split by run and by hash buckets of the provider id.  Then it
rebuilds the profiles of the current run in the buckets that it touched;
the other buckets' files stay as they are.

Which files make up the table is listed with every version, and a marker
makes a version the current one.  Readers therefore see all buckets of one
batch and of one run.  A batch that is repeated after a crash writes the same
rows to the same places, or does nothing if its version is already current.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.operators.evaluation import evaluation_rejects
from carepulse.operators.profiles import PROFILE_COLUMNS, join_profiles
from carepulse.plans import markers
from carepulse.streaming.common import paths, run_available, table_stream, write_batch_partition
from carepulse.tables import EVALUATION_ROWS, TREATMENT_ROWS
from carepulse.workspace import job_dir

#: A bucket is the least that a batch rewrites; each should hold some 100,000 providers at most.
BUCKETS = 16

_FEEDS = {"treatment": TREATMENT_ROWS, "evaluation": EVALUATION_ROWS}
_PROFILES = T.StructType(
    [
        T.StructField("ykiho", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("addr", T.StringType()),
        T.StructField("srch_list", T.ArrayType(T.IntegerType())),
        T.StructField("asmGrdList", T.ArrayType(T.IntegerType())),
    ]
)


def _current(spark: SparkSession, target: str) -> tuple[int, object, dict[int, str]]:
    """(last batch, its run date, folder of each bucket); (-1, None, {}) before the first."""
    published = markers.list_names(spark, os.path.join(target, "_published"))
    if not published:
        return -1, None, {}
    listed = spark.read.parquet(os.path.join(target, "_buckets", published[-1])).collect()
    return int(published[-1]), listed[0].run_date, {r.bucket: r.folder for r in listed if r.folder}


def published_profiles(spark: SparkSession, target: str) -> DataFrame:
    """The current profile table; empty before the first run has profiles."""
    _, _, folders = _current(spark, target)
    if not folders:
        return spark.createDataFrame([], _PROFILES)
    return spark.read.schema(_PROFILES).parquet(*sorted(folders.values()))


def _landed(spark: SparkSession, rows_dir: str, feed: str, run, buckets: list[int]) -> DataFrame:
    """The run's rows of one feed in some buckets, from all batches so far."""
    schema = T.StructType([*_FEEDS[feed].fields, T.StructField("bucket", T.IntegerType())])
    folder = os.path.join(rows_dir, feed)
    if not markers.exists(spark, folder):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(folder)
    return rows.filter((F.col("run_date") == F.lit(run)) & F.col("bucket").isin(buckets))


def refresh_batch(spark: SparkSession, batch: DataFrame, root: str, batch_id: int, buckets: int = BUCKETS) -> None:
    """Land one micro-batch and publish the buckets of the current run that it changes."""
    _, target = paths(root)
    rows_dir = os.path.join(root, "rows")
    last, run, folders = _current(spark, target)
    if batch_id <= last:
        return
    batch = batch.withColumn("bucket", F.pmod(F.xxhash64("ykiho"), F.lit(buckets)).cast("int")).persist()
    try:
        for feed, schema in _FEEDS.items():
            rows = batch.filter((F.col("feed") == feed) & F.col("ykiho").isNotNull())
            rows = rows.select(*schema.names, "bucket")
            write_batch_partition(rows, os.path.join(rows_dir, feed), batch_id, by=("run_date", "bucket"))
        rejects = evaluation_rejects(batch.filter("feed = 'evaluation'").select(*EVALUATION_ROWS.names))
        write_batch_partition(rejects, os.path.join(root, "rejects"), batch_id)
        newest = batch.filter("feed = 'treatment'").agg(F.max("run_date")).first()[0]
        if newest is not None and (run is None or newest > run):
            # Rows of the new run may have arrived before, in any bucket.
            run, folders, touched = newest, {}, list(range(buckets))
        else:
            changed = batch.filter((F.col("run_date") == F.lit(run)) & F.col("ykiho").isNotNull())
            touched = [r.bucket for r in changed.select("bucket").distinct().collect()]
    finally:
        batch.unpersist()
    if not touched:
        return
    treatment, evaluation = (_landed(spark, rows_dir, feed, run, touched) for feed in _FEEDS)
    profiles = join_profiles(treatment, evaluation, keys=("bucket", "ykiho"))
    version = os.path.join(target, f"batch={batch_id:010d}")
    profiles.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(version)
    written = {int(n.split("=")[1]) for n in markers.list_names(spark, version) if n.startswith("bucket=")}
    folders |= {b: f"{version}/bucket={b}" if b in written else None for b in touched}
    name = f"{batch_id:010d}"
    listed = [(run, b, folder) for b, folder in folders.items()]
    buckets_now = spark.createDataFrame(listed, "run_date date, bucket int, folder string").coalesce(1)
    buckets_now.write.mode("overwrite").parquet(os.path.join(target, "_buckets", name))
    markers.touch(spark, os.path.join(target, "_published", name))


def run_profile_refresh(
    spark: SparkSession, treatment: DataFrame, evaluation: DataFrame, root: str, buckets: int = BUCKETS
) -> DataFrame:
    """Take in everything that both streams have now, and return the published table."""
    both = treatment.withColumn("feed", F.lit("treatment")).unionByName(
        evaluation.withColumn("feed", F.lit("evaluation")), allowMissingColumns=True
    )
    checkpoint, target = paths(root)
    writer = both.writeStream.foreachBatch(lambda df, n: refresh_batch(spark, df, root, n, buckets))
    run_available(writer, checkpoint)
    return published_profiles(spark, target).select(*PROFILE_COLUMNS)


def stream_profile_refresh(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The latest run's profiles, from the treatment and evaluation rows as streams."""
    streams = (
        table_stream(spark, base_dir, f"{feed}_rows", schema) for feed, schema in _FEEDS.items()
    )
    return run_profile_refresh(spark, *streams, root or job_dir(spark, "stream-profile-refresh"))
