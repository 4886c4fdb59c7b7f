"""Staging and partitioned landing of tables in shared storage."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.plans import markers


def stage_table(df: DataFrame, target: str, fmt: str = "parquet") -> DataFrame:
    """Copy ``df`` into ``target`` by overwrite and read the staged copy back.

    Overwrite (never append) makes staging idempotent: staging twice leaves
    one copy.  The folder is created when missing.
    """
    df.write.mode("overwrite").format(fmt).save(target)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(target)


def land_partitioned(
    df: DataFrame,
    target: str,
    by=("run_date", "srch"),
    rows_per_file: int = 1_000_000,
) -> None:
    """Write ``df`` partitioned by ``by``; rewriting a run replaces that run only.

    Dynamic partition overwrite touches only the partitions present in
    ``df``.  Those of the same run (first column of ``by``) that ``df`` no
    longer has are emptied afterwards.  Each partition is written by as many tasks as its size needs
    (one per ``rows_per_file`` rows): a small count per partition, one row
    per output partition and so safe to broadcast, gives each row a salt in
    that range.  A popular code (a tenth of a run) is then written by
    several tasks, while a small partition stays one file.
    """
    keys = [F.col(c) for c in by]
    splits = df.groupBy(*(F.col(c).alias(f"_{c}") for c in by)).agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file))).cast("long").alias("_splits")
    )
    # Null-safe, so that rows without a key stay.
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by))
    salted = df.join(F.broadcast(splits), same).withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col("_splits"))
    )
    runs = [r[0] for r in splits.select(f"_{by[0]}").distinct().collect()] if len(by) > 1 else []
    before = _files_by_partition(df.sparkSession, target, by[0], runs)
    (
        salted.repartition(*keys, F.col("_salt"))
        .select(*df.columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", str(rows_per_file))
        .partitionBy(*by)
        .parquet(target)
    )
    nothing = df.sparkSession.createDataFrame([], df.drop(*by).schema)
    after = _files_by_partition(df.sparkSession, target, by[0], runs)
    for folder, names in before.items():
        # Written files have new names.
        if after.get(folder) == names:
            nothing.write.mode("overwrite").parquet(folder)


def _files_by_partition(spark: SparkSession, target: str, column: str, runs: list) -> dict:
    """File names in every partition folder of the given runs."""
    folders = [f"{target}/{column}={'__HIVE_DEFAULT_PARTITION__' if r is None else r}" for r in runs]
    inner = [f"{folder}/{name}" for folder in folders for name in markers.list_names(spark, folder)]
    return {folder: markers.list_names(spark, folder) for folder in inner}


def read_partitioned(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned landing with its declared schema.

    Declaring the schema keeps partition values as declared (a code ``"03"``
    stays text) and lets filters on partition columns prune directories.
    """
    return spark.read.schema(schema).parquet(target).select(*[f.name for f in schema.fields])


def read_slice(spark: SparkSession, target: str, schema: T.StructType, **values) -> DataFrame:
    """Rows of one partition slice, e.g. ``run_date=..., srch="99"``."""
    df = read_partitioned(spark, target, schema)
    for col, value in values.items():
        df = df.where(F.col(col) == F.lit(value))
    return df
