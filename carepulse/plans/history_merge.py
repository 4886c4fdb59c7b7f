"""Maintaining the provider history run by run, as a merge.

``merge_states`` folds one new run's provider states into a slowly
changing history: a stretch that reached the previous run and keeps the
same state is extended; a changed or returning provider opens a new
stretch; everything else is closed.  ``run_history_merges`` applies it run
after run into versioned snapshots with commit markers, so a restart
resumes after the last merged run; its result equals the one-query
``scd2_history`` over the same runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators.treatment import provider_states
from carepulse.plans import markers
from carepulse.tables import landed_states, read_table

HISTORY_COLUMNS = ["ykiho", "valid_from", "valid_to", "name", "addr", "codes", "is_current"]
_STATE = ["name", "addr", "codes"]


def merge_states(history: DataFrame | None, states: DataFrame, run_date, prev_run) -> DataFrame:
    """History after merging the states of ``run_date`` (``prev_run`` before it)."""
    run = F.lit(run_date).cast("date")
    fresh = states.select(
        "ykiho", run.alias("valid_from"), run.alias("valid_to"), *_STATE, F.lit(True).alias("is_current")
    )
    if history is None:
        return fresh
    reached = F.col("valid_to") == F.lit(prev_run).cast("date") if prev_run is not None else F.lit(False)
    closed = history.where(~reached).withColumn("is_current", F.lit(False))
    open_ = history.where(reached)
    new = states.select("ykiho", F.struct(*_STATE).alias("new"))
    paired = open_.join(new, "ykiho", "full_outer")
    same = F.struct(*_STATE).eqNullSafe(F.col("new"))
    carried = paired.where(F.col("valid_from").isNotNull()).select(
        "ykiho",
        "valid_from",
        F.when(F.col("new").isNotNull() & same, run).otherwise(F.col("valid_to")).alias("valid_to"),
        *_STATE,
        (F.col("new").isNotNull() & same).alias("is_current"),
    )
    opened = paired.where(F.col("new").isNotNull() & (F.col("valid_from").isNull() | ~same)).select(
        "ykiho", run.alias("valid_from"), run.alias("valid_to"), "new.name", "new.addr", "new.codes",
        F.lit(True).alias("is_current"),
    )
    return closed.select(*HISTORY_COLUMNS).unionByName(carried).unionByName(opened)


def run_history_merges(spark: SparkSession, base_dir: str, target_root: str) -> DataFrame:
    """Merge every run's states into the history under ``target_root``, in order.

    A run that got late rows is merged again, and so are those after it.
    """
    rows = read_table(spark, base_dir, "treatment_rows")
    commits = os.path.join(target_root, "_merged")
    done = set(markers.list_names(spark, commits))
    history = None
    prev = None
    for run, tag in landed_states(rows):
        snapshot = os.path.join(target_root, f"version={tag}")
        if tag not in done:
            states = provider_states(rows.where(F.col("run_date") == F.lit(run)))
            merged = merge_states(history, states, run, prev)
            merged.write.mode("overwrite").parquet(snapshot)
            markers.touch(spark, os.path.join(commits, tag))
        history = spark.read.parquet(snapshot)
        prev = run
    return history
