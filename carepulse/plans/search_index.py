"""An index that answers searches by region and treatment code from few rows.

A search over profiles has to look into every provider's list of codes.  The
index has a profile once for each of its codes, ordered by code and address,
so that the rows of one answer lie together and Parquet's statistics let a
search skip all others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators.profiles import build_profiles
from carepulse.plans.publish import publish_by_overwrite
from carepulse.workspace import job_dir


def index_rows(profiles: DataFrame) -> DataFrame:
    """Each profile row once per distinct ``code`` of its list, ordered by code and address.

    Rows are dealt out by ranges of both, so that a code that most providers
    offer is spread over many files.  Without an address or a code a profile
    is found by no search and has no row.
    """
    per_code = profiles.where("addr IS NOT NULL").select(
        F.explode(F.array_distinct("srch_list")).alias("code"), *profiles.columns
    )
    found = per_code.where("code IS NOT NULL")
    return found.repartitionByRange("code", "addr").sortWithinPartitions("code", "addr")


def search(index: DataFrame, region: str, code: int | str) -> DataFrame:
    """Profiles in a region (whole leading words of the address) that offer a code."""
    whole_words = F.concat("addr", F.lit(" ")).startswith(region + " ")
    # The plain prefix is what the files' statistics can answer.
    return index.where((F.col("code") == int(code)) & F.col("addr").startswith(region) & whole_words).drop("code")


def publish_search_index(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Publish the search index of the latest run's profiles at ``target``."""
    target = target or os.path.join(job_dir(spark, "search-index"), "profiles_by_code")
    return publish_by_overwrite(index_rows(build_profiles(spark, base_dir)), target)


# Expected rows of the index (DuckDB); {profiles} is the profile query.
SEARCH_INDEX_SQL = """
WITH p AS ({profiles})
SELECT c.code, p.* FROM p, LATERAL (SELECT unnest(list_distinct(p.srch_list)) AS code) c
WHERE p.addr IS NOT NULL AND c.code IS NOT NULL
"""
