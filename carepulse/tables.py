"""Declared schemas of the landed tables and readers that use them.

Reading with a declared schema skips footer-based inference across files and
fixes the types that downstream jobs rely on (codes stay two-digit text,
grade tokens stay raw text).
"""

from __future__ import annotations

import datetime as dt
import os
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GRADE_COLUMNS = [f"asmGrd{i:02d}" for i in range(1, 24)]
TOP5_SLOTS = [f"mfrnIntrsIlnsCdNm{i}" for i in range(1, 6)]

TREATMENT_ROWS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("srch", T.StringType()),
        T.StructField("ykiho", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("addr", T.StringType()),
    ]
)

EVALUATION_ROWS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("name", T.StringType()),
        T.StructField("ykiho", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in GRADE_COLUMNS]
)

TOP5_ROWS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("ykiho", T.StringType()),
        T.StructField("item_no", T.IntegerType()),
        T.StructField("crtrYm", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in TOP5_SLOTS]
    + [T.StructField("fetched_at", T.TimestampNTZType())]
)

FEED_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("feed", T.StringType()),
        T.StructField("request_key", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("num_of_rows", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

SCHEMAS = {
    "treatment_rows": TREATMENT_ROWS,
    "evaluation_rows": EVALUATION_ROWS,
    "top5_rows": TOP5_ROWS,
    "feed_pages": FEED_PAGES,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a landed table: ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def latest_run_date(df: DataFrame, column: str = "run_date"):
    """The greatest run date of a DataFrame, as a Python ``date`` (or None).

    One scalar comes back to the driver; using it as a literal lets the
    run filter reach the Parquet scan as a pushed filter, and prune whole
    partitions when the table is laid out by run date.
    """
    return df.agg(F.max(column)).first()[0]


def latest_run_date_in(spark: SparkSession, base_dir: str, name: str, column: str = "run_date"):
    """The greatest run date of a whole landed table.

    When the table is laid out by run date (``.../run_date=2026-12-07/...``)
    the answer comes from the file listing alone, so no data is read;
    otherwise it falls back to ``latest_run_date`` over the table.
    """
    df = read_table(spark, base_dir, name)
    files = df.inputFiles()
    pattern = re.compile(rf"/{re.escape(column)}=(\d{{4}}-\d{{2}}-\d{{2}})/")
    found = [pattern.search(f) for f in files]
    if files and all(found):
        return max(dt.date.fromisoformat(m.group(1)) for m in found)
    return latest_run_date(df, column)


def runs_of(df: DataFrame, run_date) -> DataFrame:
    """Rows of one run, as a filter on a literal date."""
    return df.where(F.col("run_date") == F.lit(run_date))


def landed_states(*tables: DataFrame) -> list[tuple]:
    """(run date, state) of every run in order, for jobs that merge run by run.

    The state counts all rows landed up to and including the run.  Rows are
    only ever added, so a late row changes the state of its run and of every
    later one: exactly those that have to be merged again.
    """
    dates = reduce(DataFrame.union, (t.select("run_date") for t in tables))
    runs, total = [], 0
    for run, n in dates.groupBy("run_date").count().orderBy("run_date").collect():
        total += n
        runs.append((run, f"{run}-{total:015d}"))
    return runs
