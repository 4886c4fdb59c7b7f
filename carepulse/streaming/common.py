"""Shared plumbing for the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.plans import markers
from carepulse.tables import table_path


def stream_source(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema.

    Files are taken oldest first; ``files_per_batch`` bounds each batch.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(_as_glob(spark, path))


def _as_glob(spark: SparkSession, path: str) -> str:
    """A glob matching exactly ``path`` when it names a single file.

    The file stream source takes a folder or a glob; a plain file path is
    turned into a one-file glob (last character as a character class).
    """
    if any(ch in path for ch in "*?[]{}"):
        return path
    fs, p = markers._fs_path(spark, path)
    if fs.exists(p) and fs.isFile(p):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def table_stream(spark: SparkSession, base_dir: str, name: str, schema: T.StructType, files_per_batch=None) -> DataFrame:
    """A stream over a landed table's files."""
    return stream_source(spark, table_path(base_dir, name), schema, files_per_batch)


def write_batch_partition(df: DataFrame, target: str, batch_id: int, by: tuple = ()) -> None:
    """Replace the output of one micro-batch (idempotent on replay)."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by, "batch_id")
        .parquet(target)
    )


def committed_rows(spark: SparkSession, target: str, schema: T.StructType, before_batch: int) -> DataFrame | None:
    """Rows written by earlier batches, or None when nothing is written yet."""
    if not markers.exists(spark, target):
        return None
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(target).where(F.col("batch_id") < before_batch)


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, in as many batches as needed, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def paths(root: str) -> tuple[str, str]:
    """(checkpoint folder, output folder) of a streaming job under ``root``."""
    return os.path.join(root, "_checkpoint"), os.path.join(root, "output")
