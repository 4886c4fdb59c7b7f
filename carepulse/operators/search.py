"""Provider name search and address splitting over the latest run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.text import address_parts, fold_text, folded
from carepulse.operators.profiles import latest_inputs
from carepulse.operators.treatment import group_treatments
from carepulse.workspace import ship_package


def search_provider_name(spark: SparkSession, base_dir: str, query: str = "nuri") -> DataFrame:
    """Listed providers whose name contains ``query``.

    Matching ignores case and Unicode composition: both sides are NFC
    normalised and case folded.  The provider table is grouped first, so
    each provider's name is folded once.
    """
    ship_package(spark)
    treatment, _ = latest_inputs(spark, base_dir)
    providers = group_treatments(treatment).drop("n_rows")
    needle = fold_text(query)
    return providers.where(F.col("name").isNotNull()).where(
        F.instr(folded(F.col("name")), needle) > 0
    )


def address_parts_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct addresses of the latest run split into region, district, rest."""
    treatment, _ = latest_inputs(spark, base_dir)
    addrs = treatment.where(F.col("addr").isNotNull()).select("addr").distinct()
    return addrs.select("addr", address_parts(F.col("addr")).alias("p")).select(
        "addr", "p.region", "p.district", "p.rest"
    )


# Expected-result SQL (DuckDB).
ADDRESS_PARTS_SQL = """
WITH r AS (SELECT max(run_date) AS d FROM treatment_rows),
a AS (SELECT DISTINCT addr FROM treatment_rows WHERE run_date = (SELECT d FROM r) AND addr IS NOT NULL),
w AS (SELECT addr, list_filter(string_split_regex(addr, ' +'), lambda x: x <> '') AS words FROM a)
SELECT addr, words[1] AS region, words[2] AS district,
       CASE WHEN len(words) > 2 THEN array_to_string(words[3:], ' ') END AS rest
FROM w
"""
