"""Commit markers in shared storage, through Hadoop's FileSystem API.

A job step writes its marker only after its output is complete, so a
restarted job can tell finished steps from interrupted ones on any storage
Spark can write to.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))
