"""Intermediate tables in shared storage, and column names that clash with none."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from carepulse.workspace import job_dir


def stored(df: DataFrame, label: str, level: int = 3) -> DataFrame:
    """``df`` written as Parquet to the session's shared folder and read back.

    The work before it is done once, and a lost executor later costs only a
    new read.  The true size of the result is then known to the optimizer,
    which broadcasts it only if it is small.  ``level`` is that of the
    compression.
    """
    path = os.path.join(job_dir(df.sparkSession, label), "rows")
    options = {"compression": "zstd", "parquet.compression.codec.zstd.level": level}
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")
