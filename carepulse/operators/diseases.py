"""Reports over the diseases that providers treat most often."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.text import address_parts
from carepulse.operators.profiles import BUILD_PROFILES_SQL, build_profiles, group_latest_treatments
from carepulse.operators.treatment import GROUP_TREATMENTS_SQL
from carepulse.tables import TOP5_SLOTS, read_table

BEST = 10


def named_diseases(top5_rows: DataFrame) -> DataFrame:
    """Distinct (``ykiho``, ``crtrYm``, ``disease``): what each provider names in each month.

    Repeated items add nothing; null and empty names and null months don't count.
    The rows are brought together by provider once, before their names are
    unfolded; what is then counted or joined by provider needs no other shuffle.
    """
    items = top5_rows.select("ykiho", "crtrYm", *TOP5_SLOTS).dropna(subset=["ykiho", "crtrYm"])
    named = items.repartition("ykiho").select("ykiho", "crtrYm", F.explode(F.array(*TOP5_SLOTS)).alias("disease"))
    return named.filter("disease != ''").distinct()


def case_mixes(top5_rows: DataFrame) -> DataFrame:
    """(``ykiho``, ``disease``, ``months``): in how many months a provider names a disease."""
    return named_diseases(top5_rows).groupBy("ykiho", "disease").agg(F.count("*").alias("months"))


def _region() -> Column:
    return address_parts(F.col("addr"))["region"].alias("region")


def disease_trends(top5_rows: DataFrame, regions: DataFrame) -> DataFrame:
    """Providers that name a disease, per region and month, with rank and change.

    ``regions`` has one row per provider (``ykiho``, ``region``).  The change
    is that since the previous month of the whole table, null in its first.
    """
    counts = (
        named_diseases(top5_rows)
        .join(regions.dropna(), "ykiho")
        .groupBy("region", "crtrYm", "disease")
        .agg(F.count("*").alias("providers"))
    )
    # One row per month, so that a single task can number them.
    months = top5_rows.select("crtrYm").dropna().distinct()
    months = months.withColumn("month", F.row_number().over(Window.orderBy("crtrYm")))
    history = Window.partitionBy("region", "disease").orderBy("month")
    before = F.when(F.lag("month").over(history) == F.col("month") - 1, F.lag("providers").over(history))
    most_first = Window.partitionBy("region", "crtrYm").orderBy(F.desc("providers"))
    return (
        counts.join(months, "crtrYm")
        .withColumn("change", F.when(F.col("month") > 1, F.col("providers") - F.coalesce(before, F.lit(0))))
        .select(
            "region", "crtrYm", "disease", "providers",
            F.rank().over(most_first).cast("long").alias("rank"), "change",
        )
    )


def region_disease_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly disease trends in the regions of the latest run's listed providers."""
    regions = group_latest_treatments(spark, base_dir).select("ykiho", _region())
    return disease_trends(read_table(spark, base_dir, "top5_rows"), regions)


def best_providers(profiles: DataFrame, mixes: DataFrame, n: int = BEST) -> DataFrame:
    """The ``n`` best-graded providers of each region that often treat a disease.

    ``mixes`` is what ``case_mixes`` returns.  A provider's score is the mean
    over the grades of all its profile rows, better grades scoring higher.
    """
    grades = F.filter("asmGrdList", lambda g: g.between(1, 5))
    total = F.aggregate(grades, F.lit(0), lambda sum_, g: sum_ + 6 - g)
    scores = (
        profiles.groupBy("ykiho", "name", _region())
        .agg(F.try_divide(F.sum(total), F.sum(F.size(grades))).alias("score"))
        .filter("score IS NOT NULL AND region IS NOT NULL")
    )
    best_first = Window.partitionBy("region", "disease").orderBy(F.desc("score"), F.desc("months"), "ykiho")
    return (
        scores.join(mixes, "ykiho")
        .withColumn("rank", F.row_number().over(best_first))
        .filter(F.col("rank") <= n)
        .select("region", "disease", "rank", "ykiho", "name", "score", "months")
    )


def best_providers_by_disease(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recommended providers per region and disease, from the latest run's profiles."""
    mixes = case_mixes(read_table(spark, base_dir, "top5_rows"))
    return best_providers(build_profiles(spark, base_dir), mixes)


# Expected-result SQL (DuckDB).
_NAMED_SQL = f"""
SELECT DISTINCT ykiho, crtrYm, disease
FROM (SELECT ykiho, crtrYm, unnest([{", ".join(TOP5_SLOTS)}]) AS disease FROM top5_rows WHERE crtrYm IS NOT NULL)
WHERE disease <> ''
"""
_REGION_SQL = "nullif(split_part(ltrim(addr, ' '), ' ', 1), '')"

REGION_DISEASE_TRENDS_SQL = f"""
WITH r AS (SELECT ykiho, {_REGION_SQL} AS region FROM ({GROUP_TREATMENTS_SQL})),
c AS (SELECT region, crtrYm, disease, count(*) AS providers
      FROM ({_NAMED_SQL}) JOIN r USING (ykiho) WHERE region IS NOT NULL GROUP BY ALL),
m AS (SELECT crtrYm, lag(crtrYm) OVER (ORDER BY crtrYm) AS before
      FROM (SELECT DISTINCT crtrYm FROM top5_rows WHERE crtrYm IS NOT NULL))
SELECT c.region, c.crtrYm, c.disease, c.providers,
       rank() OVER (PARTITION BY c.region, c.crtrYm ORDER BY c.providers DESC) AS rank,
       CASE WHEN before IS NOT NULL THEN c.providers - coalesce(p.providers, 0) END AS change
FROM c JOIN m USING (crtrYm)
LEFT JOIN c p ON p.region = c.region AND p.disease = c.disease AND p.crtrYm = before
"""

BEST_PROVIDERS_BY_DISEASE_SQL = f"""
WITH g AS (SELECT ykiho, name, {_REGION_SQL} AS region, unnest(asmGrdList) AS g FROM ({BUILD_PROFILES_SQL})),
s AS (SELECT ykiho, any_value(name) AS name, any_value(region) AS region, sum(6 - g) / count(*) AS score
      FROM g WHERE g BETWEEN 1 AND 5 AND region IS NOT NULL GROUP BY ykiho),
d AS (SELECT ykiho, disease, count(*) AS months FROM ({_NAMED_SQL}) GROUP BY ALL)
SELECT region, disease, rank, ykiho, name, score, months FROM (
  SELECT *, row_number() OVER (PARTITION BY region, disease ORDER BY score DESC, months DESC, ykiho) AS rank
  FROM s JOIN d USING (ykiho)) WHERE rank <= 10
"""
