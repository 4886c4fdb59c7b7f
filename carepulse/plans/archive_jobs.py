"""Jobs that start from the response archive: a full replay and the top-5 branch.

Both land what they parse and build from the landed tables only.  Every
write replaces its runs completely, so an interrupted job is simply run
again and leaves the same rows.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators import feed_pages as fp
from carepulse.operators.profiles import PROFILE_COLUMNS
from carepulse.plans.publish import publish_by_overwrite
from carepulse.plans.refresh import ingest_archive, land_runs, refresh_profiles
from carepulse.sources import feeds
from carepulse.sources.csv import with_row_index
from carepulse.tables import latest_run_date_in, read_table, runs_of, table_path
from carepulse.workspace import job_dir


def rebuild_from_archive(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Land both feeds of every archived run again, then build each run's profiles.

    Returns the profiles of all runs, partitioned by run date in
    ``profiles/``.  A listing without a code adds none to ``srch_list``.
    """
    out_root = out_root or job_dir(spark, "rebuild")
    runs = [r[0] for r in read_table(spark, base_dir, "feed_pages").select("run_date").distinct().collect()]
    # The replayed archive counts, even where it has fewer rows than before.
    paths = ingest_archive(spark, base_dir, out_root, allow_empty_evaluation=True)
    profiles = refresh_profiles(
        spark.read.parquet(paths["treatment_rows"]),
        spark.read.parquet(paths["evaluation_rows"]),
        keys=("run_date", "ykiho"),
    ).withColumn("srch_list", F.array_compact("srch_list"))
    target = os.path.join(out_root, "profiles")
    land_runs(profiles, target, runs)
    return spark.read.schema(profiles.schema).parquet(target).select("run_date", *PROFILE_COLUMNS)


def top5_requests_due(evaluation: DataFrame, run_date) -> DataFrame:
    """One top-5 request per landed evaluation row of the run, repeats kept.

    Request ids follow from the run date and the row's place in the feed, so
    asking again adds attempts to the same requests.
    """
    day = dt.date.fromisoformat(str(run_date)) - dt.date(1970, 1, 1)
    placed = evaluation.withColumn("place", F.struct("request_id", "page_no", "item_no"))
    first = feeds.FIRST_DEPENDENT_REQUEST + (day.days << 32)
    return feeds.dependent_requests(with_row_index(placed, "place", "row_id"), run_date, first)


def refresh_extended_profiles(
    spark: SparkSession, archive_dir: str, out_root: str | None = None, run_date=None, transport=None
) -> DataFrame:
    """Extend one run's profiles with its archived top-5 lists and publish them.

    With a ``transport``, the top-5 requests due are fetched into the archive
    (one that ``feeds.archive`` writes) first.  Besides the landed tables and reports, ``out_root`` gets
    ``row_counts`` (before and after the join) and ``extended_profiles``,
    which is returned.
    """
    out_root = out_root or job_dir(spark, "extended-profiles")
    run = run_date or latest_run_date_in(spark, archive_dir, "feed_pages")
    if transport is not None:
        pages = runs_of(read_table(spark, archive_dir, "feed_pages"), run)
        evaluation = fp.ingest_evaluation(fp.parse_pages(pages.where("feed = 'evaluation'")))
        fetched = feeds.fetch_pages(top5_requests_due(evaluation, run), transport, max_pages=1)
        feeds.archive(fetched, table_path(archive_dir, "feed_pages"))
    paths = ingest_archive(spark, archive_dir, out_root, runs=[run])
    treatment, evaluation, top5 = (
        runs_of(spark.read.parquet(paths[name]), run)
        for name in ("treatment_rows", "evaluation_rows", "top5_rows")
    )
    profiles = refresh_profiles(treatment, evaluation).withColumn("srch_list", F.array_compact("srch_list"))
    extended = publish_by_overwrite(
        profiles.join(top5.select("ykiho", "top5"), "ykiho").select(*PROFILE_COLUMNS, "top5"),
        os.path.join(out_root, "extended_profiles"),
    )
    before, after = (
        df.agg(F.lit(stage).alias("stage"), F.count("*").alias("rows"))
        for stage, df in (("profile", profiles), ("extended_profile", extended))
    )
    before.union(after).write.mode("overwrite").parquet(os.path.join(out_root, "row_counts"))
    return extended
