"""CSV exchange files: lossless round trips, an indexed export, list columns.

The exchange layout is RFC 4180 CSV in UTF-8 with a header: fields that
need it are quoted and quotes inside them are doubled.  NULL is written as
an empty unquoted field and '' as a quoted empty field ("").  Leading and
trailing spaces, newlines inside fields and timestamps to the microsecond
survive.

Reading declares the schema (no inference pass).  ``multiLine`` is on
because fields may hold newlines; each part file is then read by one task,
so writers keep many parts for parallel reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.workspace import checkpoint_root

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# On read, a field equal to this marker is NULL.  The writer never produces
# it for a NULL (NULL is an empty unquoted field, which the parser turns into
# the marker), so a quoted empty field stays ''.
_NULL_MARKER = "\u0000"

_COMMON = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a folder of CSV parts in the exchange layout."""
    (
        df.write.mode(mode)
        .options(**_COMMON)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    multi_line: bool = True,
    bad_record: str | None = None,
) -> DataFrame:
    """Read exchange-layout CSV with a declared schema; fail on a bad record.

    The schema binds by position, so it must list every column of the file.
    With ``bad_record``, a record that does not fit is returned instead: its
    text is in the added column of that name, which is null for all others.
    Only the columns that a query reads are checked.
    """
    if bad_record:
        schema = T.StructType([*schema.fields, T.StructField(bad_record, T.StringType())])
    return (
        spark.read.schema(schema)
        .options(**_COMMON)
        .option("nullValue", _NULL_MARKER)
        .option("emptyValue", "")
        .option("multiLine", str(multi_line).lower())
        .option("mode", "PERMISSIVE" if bad_record else "FAILFAST")
        .option("columnNameOfCorruptRecord", bad_record or "_corrupt_record")
        .csv(path)
    )


def with_row_index(df: DataFrame, order: str, name: str = "row_index") -> DataFrame:
    """Add a gap-free 0-based index in ``order`` without a single-task sort.

    The rows are range-partitioned and sorted on ``order``; each row gets
    its partition number and position in it.  A table of per-partition
    counts (one row per partition, so its size is known) gives each
    partition its offset.  The numbered rows are checkpointed to the shared
    checkpoint folder first, so recomputation after a lost executor cannot
    renumber them.
    """
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright("_mid", 33)
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        tagged.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, (F.col("_off") + local).cast("bigint"))
        .drop("_mid", "_part", "_off")
    )


def write_indexed_csv(df: DataFrame, path: str, order: str, columns: list[str]) -> None:
    """Export ``columns`` with a leading gap-free index whose header is empty."""
    indexed = with_row_index(df, order, "_index")
    write_csv(indexed.select(F.col("_index").alias(""), *columns), path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read exchange-layout CSV inferring column types from the data.

    Inference costs an extra pass over the files and turns a code such as
    ``03`` into the integer 3; prefer ``read_csv`` with a declared schema.
    """
    return (
        spark.read.options(**_COMMON)
        .option("inferSchema", "true")
        .option("nullValue", _NULL_MARKER)
        .option("emptyValue", "")
        .option("multiLine", "true")
        .csv(path)
    )


def to_json_text(c: Column) -> Column:
    """A list column as JSON array text, for formats without lists."""
    return F.to_json(c)


def from_json_text(c: Column, element: T.DataType) -> Column:
    """JSON array text back to a real list."""
    return F.from_json(c, T.ArrayType(element))
