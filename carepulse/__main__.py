"""Command line: run a job with spark-submit or ``python -m carepulse``.

    python -m carepulse daily-refresh --archive /data/archive --out /data/out --run-date 2026-12-07
    python -m carepulse ingest --archive /data/archive --out /data/landed
    python -m carepulse rebuild --archive /data/archive --out /data/rebuilt
    python -m carepulse extend --archive /data/archive --out /data/extended
    python -m carepulse from-csv --treatment /data/treatment.csv --evaluation /data/evaluation.csv --out /data/published
    python -m carepulse build-profiles --tables /data/landed --out /data/published

The session comes from ``SparkSession.builder.getOrCreate()``, so the
master, resources and ``spark.checkpoint.dir`` come from spark-submit.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="carepulse")
    sub = parser.add_subparsers(dest="job", required=True)

    daily = sub.add_parser("daily-refresh", help="parse one run's archive, land tables, publish profiles")
    daily.add_argument("--archive", required=True, help="folder holding feed_pages.parquet")
    daily.add_argument("--out", required=True, help="output root (landed tables, profiles, markers)")
    daily.add_argument("--run-date", type=dt.date.fromisoformat, default=None)
    daily.add_argument("--allow-incomplete", action="store_true", help="publish even with missing pages")
    daily.add_argument("--allow-empty", action="store_true", help="let an empty result replace the table")
    daily.add_argument("--retries", type=int, default=1)
    daily.add_argument("--retry-wait-seconds", type=float, default=3600.0)

    ingest = sub.add_parser("ingest", help="land every feed of the archive")
    ingest.add_argument("--archive", required=True)
    ingest.add_argument("--out", required=True)
    ingest.add_argument("--run-date", type=dt.date.fromisoformat, action="append", default=None)

    for name, text in (
        ("rebuild", "land every feed of the archive and build every run's profiles from it"),
        ("extend", "extend the latest archived run's profiles with its top-5 lists"),
    ):
        job = sub.add_parser(name, help=text)
        job.add_argument("--archive", required=True)
        job.add_argument("--out", required=True)

    exchanged = sub.add_parser("from-csv", help="publish the profiles of two exchanged CSV files")
    exchanged.add_argument("--treatment", required=True)
    exchanged.add_argument("--evaluation", required=True)
    exchanged.add_argument("--out", required=True)

    build = sub.add_parser("build-profiles", help="quarantine bad rows and publish the latest profiles")
    build.add_argument("--tables", required=True, help="folder holding the landed tables")
    build.add_argument("--out", required=True)

    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from carepulse.plans import archive_jobs, csv_profiles, refresh

    spark = SparkSession.builder.appName(f"carepulse-{args.job}").getOrCreate()
    if args.job == "daily-refresh":
        out = refresh.run_daily_refresh(
            spark, args.archive, args.out, run_date=args.run_date,
            require_complete=not args.allow_incomplete, allow_empty=args.allow_empty,
            retries=args.retries, retry_wait_seconds=args.retry_wait_seconds,
        )
        print(f"published {out.count()} profile rows")
    elif args.job == "ingest":
        paths = refresh.ingest_archive(spark, args.archive, args.out, runs=args.run_date)
        print("landed: " + ", ".join(sorted(paths)))
    else:
        if args.job == "rebuild":
            out = archive_jobs.rebuild_from_archive(spark, args.archive, args.out)
        elif args.job == "extend":
            out = archive_jobs.refresh_extended_profiles(spark, args.archive, args.out)
        elif args.job == "from-csv":
            out = csv_profiles.publish_profiles_from_csv(spark, args.treatment, args.evaluation, args.out)
        else:
            out = refresh.run_build_profiles(spark, args.tables, args.out)
        print(f"published {out.count()} profile rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
