"""Data-quality reports over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators.treatment import is_blank, is_padded, treatment_rejects
from carepulse.tables import read_table


def key_counts(rows: DataFrame, table_name: str) -> DataFrame:
    """Per run: rows, null, blank and padded ids, distinct non-null ids.

    Every flag depends on the id alone, so rows are first counted per
    (run, id) with a map-side partial aggregate, and the per-run figures are
    sums over those groups; the distinct count is the number of non-null
    groups.  This avoids the row expansion Spark uses to mix a distinct
    count with plain counts.
    """
    key = F.col("ykiho")
    per_key = rows.groupBy("run_date", "ykiho").agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    return per_key.groupBy("run_date").agg(
        F.sum(n).alias("rows"),
        F.coalesce(F.sum(F.when(key.isNull(), n)), F.lit(0)).alias("null_keys"),
        F.coalesce(F.sum(F.when(is_blank(key), n)), F.lit(0)).alias("blank_keys"),
        F.coalesce(F.sum(F.when(is_padded(key), n)), F.lit(0)).alias("padded_keys"),
        F.count(key).alias("distinct_keys"),
    ).select(
        F.lit(table_name).alias("table_name"), "run_date",
        *[F.col(c).cast("bigint").alias(c) for c in ("rows", "null_keys", "blank_keys", "padded_keys", "distinct_keys")],
    )


def key_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key quality of both landed tables, one row per (table, run)."""
    return key_counts(read_table(spark, base_dir, "treatment_rows"), "treatment_rows").unionByName(
        key_counts(read_table(spark, base_dir, "evaluation_rows"), "evaluation_rows")
    )


def late_counts(rows: DataFrame, table_name: str) -> DataFrame:
    """Rows fetched on a later calendar day than their run, by days late."""
    days_late = F.date_diff(F.to_date("fetched_at"), F.col("run_date")).cast("int")
    return (
        rows.select("run_date", "row_id", days_late.alias("days_late"))
        .where(F.col("days_late") > 0)
        .groupBy("run_date", "days_late")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("row_id").alias("first_row_id"))
        .select(F.lit(table_name).alias("table_name"), "run_date", "days_late", "rows", "first_row_id")
    )


def late_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late-landed rows of both tables by run and days late."""
    return late_counts(read_table(spark, base_dir, "treatment_rows"), "treatment_rows").unionByName(
        late_counts(read_table(spark, base_dir, "evaluation_rows"), "evaluation_rows")
    )


def treatment_rejects_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Treatment rows of every run that fail a key or field check."""
    return treatment_rejects(read_table(spark, base_dir, "treatment_rows"))


# Expected-result SQL (DuckDB).  DuckDB's regexp has no Unicode white-space class,
# so the listed code points stand for Unicode White_Space.
WHITE_SPACE_SQL = "[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"

KEY_QUALITY_REPORT_SQL = f"""
WITH k AS (
  SELECT 'treatment_rows' AS table_name, run_date, ykiho FROM treatment_rows
  UNION ALL SELECT 'evaluation_rows', run_date, ykiho FROM evaluation_rows),
f AS (SELECT *, regexp_full_match(ykiho, '{WHITE_SPACE_SQL}*') AS blank FROM k)
SELECT table_name, run_date, count(*) AS rows,
       count(*) FILTER (WHERE ykiho IS NULL) AS null_keys,
       count(*) FILTER (WHERE blank) AS blank_keys,
       count(*) FILTER (WHERE NOT blank AND regexp_matches(ykiho, '^{WHITE_SPACE_SQL}|{WHITE_SPACE_SQL}$')) AS padded_keys,
       count(DISTINCT ykiho) AS distinct_keys
FROM f GROUP BY 1, 2
"""

TREATMENT_REJECTS_SQL = f"""
SELECT row_id, run_date, reason FROM (
  SELECT row_id, run_date,
    CASE WHEN ykiho IS NULL THEN 'null_key'
         WHEN regexp_full_match(ykiho, '{WHITE_SPACE_SQL}*') THEN 'blank_key'
         WHEN regexp_matches(ykiho, '^{WHITE_SPACE_SQL}|{WHITE_SPACE_SQL}$') THEN 'padded_key'
         WHEN name IS NULL THEN 'null_name'
         WHEN addr IS NULL THEN 'null_addr' END AS reason
  FROM treatment_rows) WHERE reason IS NOT NULL
"""

LATE_ROWS_REPORT_SQL = """
WITH k AS (
  SELECT 'treatment_rows' AS table_name, run_date, row_id, fetched_at FROM treatment_rows
  UNION ALL SELECT 'evaluation_rows', run_date, row_id, fetched_at FROM evaluation_rows)
SELECT table_name, run_date, CAST(CAST(fetched_at AS DATE) - run_date AS INTEGER) AS days_late,
       count(*) AS rows, min(row_id) AS first_row_id
FROM k WHERE CAST(fetched_at AS DATE) > run_date GROUP BY 1, 2, 3
"""
