"""The daily refresh and the per-run profile jobs.

``run_daily_refresh`` is the whole daily job for one run date: parse the
run's archived feed pages, land the treatment and evaluation tables (and
their rejects) for that run, build the profiles and publish them by
overwrite.  Every write replaces exactly the run's own output, so a rerun
for the same day, or a restart after a failure, leaves the same rows; a
commit marker per step lets a restart skip the steps already done.
"""

from __future__ import annotations

import os
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.grades import GRADE_LIST_SQL
from carepulse.operators import feed_pages as fp
from carepulse.operators.evaluation import evaluation_rejects
from carepulse.operators.profiles import (
    PROFILE_COLUMNS,
    build_profiles,
    extend_profiles,
    join_profiles,
    latest_inputs,
)
from carepulse.operators.treatment import group_treatments
from carepulse.plans import markers
from carepulse.plans.publish import EmptyResultError, IncompleteRunError, publish_by_overwrite
from carepulse.tables import GRADE_COLUMNS, landed_states, latest_run_date_in, read_table, runs_of
from carepulse.workspace import checkpoint_root, job_dir


def with_retries(step, retries: int = 1, wait_seconds: float = 3600.0):
    """Run ``step()``; after a failure, wait and retry up to ``retries`` times.

    A refusal by a guard (incomplete run, empty result) is not a transient
    failure and is raised at once.
    """
    for attempt in range(retries + 1):
        try:
            return step()
        except (IncompleteRunError, EmptyResultError, AnalysisException):
            # These fail again however long one waits.
            raise
        except Exception:
            if attempt == retries:
                raise
            time.sleep(wait_seconds)
    return None


def land_runs(df: DataFrame, target: str, runs: list) -> None:
    """Replace the partitions of ``runs``; a run without rows gets an empty one.

    So a rerun leaves no earlier row of its runs, and a table that has no
    rows at all can still be read with its columns.
    """
    spark = df.sparkSession
    folders = [os.path.join(target, f"run_date={run}") for run in runs]
    before = [markers.list_names(spark, folder) for folder in folders]
    publish_by_overwrite(df, target, partition_by=["run_date"])
    nothing = spark.createDataFrame([], df.drop("run_date").schema)
    for folder, files in zip(folders, before, strict=True):
        # Written files have new names, so these are the runs without rows.
        if markers.list_names(spark, folder) == files:
            nothing.write.mode("overwrite").parquet(folder)


def _has_rows(spark: SparkSession, target: str, runs: list) -> bool:
    if not markers.exists(spark, target):
        return False
    return spark.read.parquet(target).where(F.col("run_date").isin(runs)).limit(1).count() > 0


def land_archive(
    spark: SparkSession, parsed: DataFrame, out_root: str, allow_empty_evaluation: bool = False
) -> dict:
    """Land every feed of the parsed archive rows, replacing only their runs.

    Writes, each partitioned by run date: ``treatment_rows``,
    ``evaluation_rows`` (grades decoded), ``top5_rows`` (lists as arrays),
    ``rejects`` (items set aside, with page and reason), ``unusable_pages``
    (error documents, truncated bodies, non-200 and missing responses),
    ``never_good_requests`` (requests none of whose responses is usable) and
    ``response_counts`` (requests made, without items and failed, per feed).
    A run whose evaluation feed gave no rows never replaces landed
    evaluation rows of that run unless ``allow_empty_evaluation``.
    Returns the written folders by name.
    """
    runs = [r[0] for r in parsed.select("run_date").distinct().collect()]
    paths = {n: os.path.join(out_root, n) for n in (
        "treatment_rows", "evaluation_rows", "top5_rows", "rejects", "unusable_pages", "never_good_requests",
        "response_counts")}
    evaluation = fp.ingest_evaluation(parsed).checkpoint(eager=True)
    if not allow_empty_evaluation:
        have = {r[0] for r in evaluation.select("run_date").distinct().collect()}
        empty = [r for r in runs if r not in have]
        if empty and _has_rows(spark, paths["evaluation_rows"], empty):
            raise EmptyResultError(f"evaluation feed of runs {empty} gave no rows; landed rows kept")
    land_runs(fp.ingest_treatment(parsed), paths["treatment_rows"], runs)
    land_runs(evaluation, paths["evaluation_rows"], runs)
    land_runs(fp.ingest_top5(parsed), paths["top5_rows"], runs)
    land_runs(fp.item_rejects(parsed), paths["rejects"], runs)
    land_runs(fp.unusable_pages(parsed), paths["unusable_pages"], runs)
    land_runs(fp.never_good_requests(parsed), paths["never_good_requests"], runs)
    land_runs(fp.response_counts(parsed), paths["response_counts"], runs)
    return paths


def parsed_by_feed(pages: DataFrame) -> DataFrame:
    """The pages parsed once and stored by feed, so that each landing reads only its own."""
    parsed = fp.parse_pages(pages)
    path = os.path.join(job_dir(pages.sparkSession, "parsed-pages"), "pages")
    parsed.write.partitionBy("feed").parquet(path)
    return pages.sparkSession.read.schema(parsed.schema).parquet(path).select(*parsed.columns)


def ingest_archive(spark: SparkSession, archive_dir: str, out_root: str, runs=None, **kw) -> dict:
    """Land the archived feeds of ``runs`` (default: every run in the archive).

    The archive is parsed once and every landed
    table replaces only the partitions of the runs it covers, so rerunning
    after a stop gives the same tables without duplicates.
    """
    checkpoint_root(spark)
    pages = read_table(spark, archive_dir, "feed_pages")
    if runs is not None:
        pages = pages.where(F.col("run_date").isin(list(runs)))
    parsed = parsed_by_feed(pages)
    return land_archive(spark, parsed, out_root, **kw)


def refresh_profiles(
    treatment: DataFrame,
    evaluation: DataFrame,
    keys: tuple = ("ykiho",),
    order: tuple = ("request_id", "page_no", "item_no"),
) -> DataFrame:
    """Profiles from treatment rows and evaluation rows with decoded grades.

    First name and address, and the order of codes, follow ``order``: by
    default the feed order (request, page, item).  ``keys`` is
    ``("run_date", "ykiho")`` to build every run at once.
    """
    grouped = group_treatments(treatment, keys, F.struct(*order)).drop("n_rows")
    grades = evaluation.select(*keys, F.array(*GRADE_COLUMNS).alias("asmGrdList"))
    extra = [k for k in keys if k != "ykiho"]
    return grouped.join(grades, list(keys), "inner").select(*extra, *PROFILE_COLUMNS)


def run_daily_refresh(
    spark: SparkSession,
    archive_dir: str,
    out_root: str,
    run_date=None,
    require_complete: bool = True,
    allow_empty: bool = False,
    retries: int = 1,
    retry_wait_seconds: float = 3600.0,
) -> DataFrame:
    """Run the daily job for ``run_date`` (default: the archive's latest run).

    Layout under ``out_root``: the landed tables of ``land_archive``
    (partitioned by run date), ``profiles/`` (the published table) and
    ``_commits/`` (step markers).  Returns the published table.
    """
    pages = read_table(spark, archive_dir, "feed_pages")
    run = run_date or latest_run_date_in(spark, archive_dir, "feed_pages")
    tag = str(run)
    # The landing marker names the archive state it landed, so a restart
    # skips the step while late pages arriving for the run are landed.
    state = runs_of(pages, run).agg(F.count(F.lit(1)), F.max("page_id")).first()
    commits = os.path.join(out_root, "_commits")
    landed_marker = os.path.join(commits, f"landed-{tag}-{state[0]}-{state[1]}")
    complete_marker = os.path.join(commits, f"complete-{tag}-{state[0]}-{state[1]}")
    landed_t = os.path.join(out_root, "treatment_rows")
    landed_e = os.path.join(out_root, "evaluation_rows")

    def refuse_incomplete():
        if require_complete and not markers.exists(spark, complete_marker):
            raise IncompleteRunError(f"feeds of run {tag} are incomplete; pass require_complete=False")

    def land():
        parsed = parsed_by_feed(runs_of(pages, run))
        status = fp.completeness(parsed, fp.missing_pages(parsed)).first()
        if status is not None and status["complete"]:
            markers.touch(spark, complete_marker)
        refuse_incomplete()
        land_archive(spark, parsed, out_root, allow_empty_evaluation=allow_empty)
        markers.touch(spark, landed_marker)

    def publish():
        treatment = runs_of(spark.read.parquet(landed_t), run)
        evaluation = runs_of(spark.read.parquet(landed_e), run)
        profiles = refresh_profiles(treatment, evaluation)
        out = publish_by_overwrite(
            profiles,
            os.path.join(out_root, "profiles"),
            allow_empty=allow_empty,
        )
        markers.touch(spark, os.path.join(commits, f"published-{tag}"))
        return out

    checkpoint_root(spark)
    if not markers.exists(spark, landed_marker):
        with_retries(land, retries, retry_wait_seconds)
    # An earlier attempt may have been allowed to land an incomplete run.
    refuse_incomplete()
    return with_retries(publish, retries, retry_wait_seconds)


def daily_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily job for the archive's latest run, into a fresh folder.

    Publishes even when some page of the run never came back usable; the
    job itself refuses that unless told otherwise.
    """
    return run_daily_refresh(
        spark, base_dir, job_dir(spark, "daily-refresh"), require_complete=False, retries=0
    )


def profiles_by_run(treatment: DataFrame, evaluation: DataFrame) -> DataFrame:
    """Profiles of every run at once, each run on its own rows only."""
    return join_profiles(treatment, evaluation, keys=("run_date", "ykiho"))


def profile_history(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Backfill every run's profiles into one table partitioned by run date."""
    target = target or os.path.join(job_dir(spark, "profile-history"), "profiles")
    treatment, evaluation = (read_table(spark, base_dir, t) for t in ("treatment_rows", "evaluation_rows"))
    history = profiles_by_run(treatment, evaluation)
    # A run that has lost its last profile is emptied, too.
    land_runs(history, target, [run for run, _ in landed_states(treatment, evaluation)])
    return spark.read.schema(history.schema).parquet(target).select(*history.columns)


def latest_rows_per_provider(history: DataFrame) -> DataFrame:
    """Each provider's profile rows from the latest run that has it.

    This is the table left after merging every run's profile in run order
    by provider id, stated as one query: a window over each provider's rows
    keeps those of its greatest run date.  It costs one exchange beyond
    building the history; measured on a 20x copy it beat both an
    aggregate-plus-semi-join (which builds the history twice) and a
    key-first variant.  A provider with very many rows is processed by one
    task, and the window spills to disk rather than holding them in memory.
    """
    w = Window.partitionBy("ykiho")
    return (
        history.withColumn("_last", F.max("run_date").over(w))
        .where(F.col("run_date") == F.col("_last"))
        .drop("_last")
    )


def upsert_profiles_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile table after merging every run's profiles by provider id."""
    history = profiles_by_run(
        read_table(spark, base_dir, "treatment_rows"), read_table(spark, base_dir, "evaluation_rows")
    )
    return latest_rows_per_provider(history).select(
        "ykiho", "name", "addr", "srch_list", "asmGrdList", "run_date"
    )


def merge_run(
    spark: SparkSession, target_root: str, run_profiles: DataFrame, run_date, state: str | None = None
) -> bool:
    """Merge one run's profiles into the versioned table under ``target_root``.

    Every provider in the run replaces all its rows; other providers keep
    theirs.  Each merge writes a full snapshot ``version=<state>`` and then a
    marker, so a run is merged once per ``state`` (of ``landed_states``; by
    default its date) and a restart resumes after the last marker.  Returns
    False when the run was already merged.
    """
    tag = state or str(run_date)
    commits = os.path.join(target_root, "_merged")
    if markers.exists(spark, os.path.join(commits, tag)):
        return False
    merged = [n for n in markers.list_names(spark, commits) if n < str(run_date)]
    incoming = run_profiles.withColumn("run_date", F.lit(run_date))
    if merged:
        previous = spark.read.parquet(os.path.join(target_root, f"version={merged[-1]}"))
        kept = previous.join(incoming.select("ykiho").distinct(), "ykiho", "left_anti")
        snapshot = kept.unionByName(incoming)
    else:
        snapshot = incoming
    snapshot.write.mode("overwrite").parquet(os.path.join(target_root, f"version={tag}"))
    markers.touch(spark, os.path.join(commits, tag))
    return True


def merged_table(spark: SparkSession, target_root: str) -> DataFrame | None:
    """The newest merged snapshot, or None before the first merge."""
    merged = markers.list_names(spark, os.path.join(target_root, "_merged"))
    if not merged:
        return None
    return spark.read.parquet(os.path.join(target_root, f"version={merged[-1]}"))


def run_upserts(spark: SparkSession, base_dir: str, target_root: str) -> DataFrame:
    """Merge each run's profiles into ``target_root`` in run order.

    Runs already merged are skipped, so rerunning after a stop resumes.  A
    run that got late rows is merged again, and so are those after it.  The
    loop is over run dates (one per day); each merge is a Spark job.
    """
    treatment = read_table(spark, base_dir, "treatment_rows")
    evaluation = read_table(spark, base_dir, "evaluation_rows")
    for run, state in landed_states(treatment, evaluation):
        profiles = join_profiles(runs_of(treatment, run), runs_of(evaluation, run))
        merge_run(spark, target_root, profiles, run, state)
    return merged_table(spark, target_root)


# Expected-result SQL (DuckDB): every run's profiles, and the merged table.
PROFILE_HISTORY_SQL_TEMPLATE = """
WITH t AS (
  SELECT run_date, ykiho, arg_min(struct_pack(n := name, a := addr), row_id) AS f,
         list(CAST(srch AS INTEGER) ORDER BY row_id) AS srch_list
  FROM treatment_rows WHERE ykiho IS NOT NULL GROUP BY 1, 2),
e AS (SELECT run_date, ykiho, {grades} AS asmGrdList FROM evaluation_rows WHERE ykiho IS NOT NULL)
SELECT t.run_date, t.ykiho, t.f.n AS name, t.f.a AS addr, t.srch_list, e.asmGrdList
FROM t JOIN e ON t.run_date = e.run_date AND t.ykiho = e.ykiho
WHERE len(list_filter(e.asmGrdList, lambda x: x IS NULL)) = 0
"""

UPSERT_PROFILES_BY_RUN_SQL = """
WITH h AS ({history})
SELECT ykiho, name, addr, srch_list, asmGrdList, run_date FROM (
  SELECT *, max(run_date) OVER (PARTITION BY ykiho) AS last FROM h) WHERE run_date = last
"""

PROFILE_HISTORY_SQL = PROFILE_HISTORY_SQL_TEMPLATE.format(grades=GRADE_LIST_SQL)
UPSERT_PROFILES_BY_RUN_SQL = UPSERT_PROFILES_BY_RUN_SQL.format(history=PROFILE_HISTORY_SQL)


def run_build_profiles(
    spark: SparkSession, base_dir: str, out_root: str, allow_empty: bool = False
) -> DataFrame:
    """The profile job over landed tables: quarantine, then publish by overwrite.

    Evaluation rows of the latest run with an invalid token go to
    ``rejects/`` (one row per bad token); the profiles are staged in full
    and only then replace ``profiles/``.  Returns the published table.
    """
    _, evaluation = latest_inputs(spark, base_dir)
    evaluation_rejects(evaluation).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("run_date").parquet(os.path.join(out_root, "rejects"))
    return publish_by_overwrite(
        build_profiles(spark, base_dir), os.path.join(out_root, "profiles"), allow_empty=allow_empty
    )


def run_extended_profiles(spark: SparkSession, base_dir: str, out_root: str) -> tuple[DataFrame, dict]:
    """Publish the extended profiles by overwrite, counting rows around the join.

    The counts before (profiles) and after (extended profiles) the top-5
    join are observed while the result is written, in the same pass.
    """
    before, after = Observation("profiles"), Observation("extended_profiles")
    profiles = build_profiles(spark, base_dir).observe(before, F.count(F.lit(1)).alias("rows"))
    extended = extend_profiles(profiles, read_table(spark, base_dir, "top5_rows")).observe(
        after, F.count(F.lit(1)).alias("rows")
    )
    target = os.path.join(out_root, "extended_profiles")
    published = publish_by_overwrite(extended, target)
    counts = {"profile": before.get["rows"], "extended_profile": after.get["rows"]}
    return published, counts
