"""Each provider's latest valid evaluation, maintained continuously.

A streaming aggregate keeps, per provider, the greatest (run_date, row_id)
row with its decoded grades; its state lives in the checkpoint.  Each
micro-batch emits the providers it changed (update mode) and adds them to
the output as a partition of its own.  Nothing written before is touched,
so a crash or a replayed batch loses no provider.  Reading the table takes
each provider's greatest row, so a late row of an older run never replaces
a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.grades import GRADE_LIST_SQL
from carepulse.operators.evaluation import with_grades
from carepulse.streaming.common import paths, run_available, table_stream, write_batch_partition
from carepulse.tables import EVALUATION_ROWS
from carepulse.workspace import checkpoint_root, job_dir


def latest_per_provider(rows: DataFrame) -> DataFrame:
    """Greatest (run_date, row_id) valid row per provider, as an aggregate."""
    valid = with_grades(rows.where(F.col("ykiho").isNotNull())).where("grades_valid")
    best = F.max(F.struct("run_date", "row_id", "name", "asmGrdList")).alias("b")
    return valid.groupBy("ykiho").agg(best).select("ykiho", "b.run_date", "b.row_id", "b.name", "b.asmGrdList")


def current_table(spark: SparkSession, target: str) -> DataFrame:
    """Each provider's greatest row over all batches."""
    best = F.max(F.struct("run_date", "row_id", "name", "asmGrdList")).alias("b")
    return spark.read.parquet(target).groupBy("ykiho").agg(best).select("ykiho", "b.*")


def run_latest_evaluation(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    checkpoint_root(spark)
    checkpoint, target = paths(root)
    writer = (
        latest_per_provider(source)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: write_batch_partition(df, target, bid))
    )
    run_available(writer, checkpoint)
    return current_table(spark, target)


def stream_latest_evaluation(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Latest valid evaluation per provider, from the evaluation rows as a stream."""
    root = root or job_dir(spark, "stream-latest-evaluation")
    return run_latest_evaluation(spark, table_stream(spark, base_dir, "evaluation_rows", EVALUATION_ROWS), root)


def _latest_sql() -> str:
    return f"""
SELECT ykiho, run_date, row_id, name, g AS asmGrdList FROM (
  SELECT *, row_number() OVER (PARTITION BY ykiho ORDER BY run_date DESC, row_id DESC) AS k FROM (
    SELECT ykiho, run_date, row_id, name, {GRADE_LIST_SQL} AS g FROM evaluation_rows WHERE ykiho IS NOT NULL)
  WHERE len(list_filter(g, lambda x: x IS NULL)) = 0) WHERE k = 1
"""


# Expected-result SQL (DuckDB) for the drained stream's final table.
STREAM_LATEST_EVALUATION_SQL = _latest_sql()
