"""Dashboard reports over the latest run's profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions import grades as G
from carepulse.operators.profiles import (
    build_profiles,
    evaluation_detail,
    latest_inputs,
    search_region_code,
    valid_evaluations,
)
from carepulse.workspace import checkpoint_root


def region_of(addr) -> Column:
    """Text of the address before its first space (all of it if none)."""
    return F.substring_index(addr, " ", 1)


def code_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per treatment code: providers listed in the latest run and profiled.

    A provider has a profile exactly when it is listed and has a valid
    evaluation row in the run, and its code list holds a code exactly when
    it is listed under it.  So the job reads each table once: distinct
    (code, provider) pairs of the listings, flagged by a join with the
    distinct evaluated providers, counted per code.
    """
    treatment, evaluation = latest_inputs(spark, base_dir)
    pairs = treatment.select(F.col("srch").cast("int").alias("code"), "ykiho").distinct()
    evaluated = valid_evaluations(evaluation).select("ykiho").distinct().withColumn("_eval", F.lit(True))
    flagged = pairs.join(evaluated, "ykiho", "left")
    return (
        flagged.groupBy("code")
        .agg(
            F.count("ykiho").alias("listed"),
            F.count_if(F.col("_eval").isNotNull()).alias("profiled"),
        )
        .withColumn(
            "share", F.try_divide(F.col("profiled").cast("double"), F.col("listed").cast("double"))
        )
    )


def grade_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile rows per (item, grade 1-5)."""
    detail = evaluation_detail(build_profiles(spark, base_dir))
    return detail.groupBy("item_no", "grade").agg(F.count(F.lit(1)).alias("rows"))


def provider_scores(profiles: DataFrame) -> DataFrame:
    """Per provider: mean score over all grades 1-5 of all its profile rows."""
    graded = profiles.select(
        "ykiho", "srch_list", F.explode(G.graded_items(F.col("asmGrdList"))).alias("g")
    )
    # Integer sum and count, so the score is an exact function of them and
    # equal scores compare equal however the partial sums were merged.
    return (
        graded.groupBy("ykiho")
        .agg(
            F.first("srch_list").alias("srch_list"),
            F.sum(F.lit(6) - F.col("g.grade")).alias("points"),
            F.count(F.lit(1)).alias("graded"),
        )
        .withColumn("score", F.col("points") / F.col("graded"))
    )


def rank_within_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank providers offering the same code by mean evaluation score.

    rank = 1 + number of providers of that code with a strictly higher score.
    Rather than sorting every provider of a code in one task (a window per
    code would put all providers of a popular code into one partition), the
    providers are first counted per (code, score); the running count over
    that small table gives each score its rank, and it is joined back on
    (code, score).
    """
    checkpoint_root(spark)
    scored = provider_scores(build_profiles(spark, base_dir))
    # One row per (code, provider); both the score levels and the join back
    # read this stored copy instead of building the profiles twice.
    per_code = scored.select(
        F.explode(F.array_distinct("srch_list")).alias("code"), "ykiho", "score"
    ).checkpoint(eager=True)
    levels = per_code.groupBy("code", "score").agg(F.count(F.lit(1)).alias("n"))
    higher = Window.partitionBy("code").orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy("code")
    ranks = levels.select(
        "code",
        "score",
        (F.lit(1) + F.coalesce(F.sum("n").over(higher), F.lit(0))).cast("bigint").alias("rank"),
        F.sum("n").over(whole).cast("bigint").alias("peers"),
    )
    return per_code.join(ranks, ["code", "score"], "inner").select(
        "code", "ykiho", "score", "rank", "peers"
    )


def region_item_mean_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Graded profile rows and mean score per (region, item)."""
    profiles = build_profiles(spark, base_dir).where(F.col("addr").isNotNull())
    graded = profiles.select(
        region_of(F.col("addr")).alias("region"), F.inline(G.graded_items(F.col("asmGrdList")))
    )
    return graded.groupBy("region", "item_no").agg(
        F.count(F.lit(1)).alias("graded"),
        F.avg(F.lit(6) - F.col("grade")).alias("mean_score"),
    )


def evaluation_detail_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detail rows (item, grade, score) of every latest-run profile."""
    return evaluation_detail(build_profiles(spark, base_dir))


def search_region_code_latest(
    spark: SparkSession, base_dir: str, region: str = "서울특별시", code=99
) -> DataFrame:
    """Latest-run profiles in ``region`` offering ``code`` (dashboard search)."""
    return search_region_code(build_profiles(spark, base_dir), region, code)


_PROFILES = "WITH p AS ({profiles})"

# Expected-result SQL (DuckDB) for the reports; {profiles} is the profile query.
CODE_SUMMARY_SQL = """
WITH p AS ({profiles}),
r AS (SELECT max(run_date) AS d FROM treatment_rows),
l AS (SELECT CAST(srch AS INTEGER) AS code, count(DISTINCT ykiho) AS listed
      FROM treatment_rows WHERE run_date = (SELECT d FROM r) GROUP BY 1),
q AS (SELECT c AS code, count(DISTINCT ykiho) AS profiled
      FROM (SELECT ykiho, unnest(list_distinct(srch_list)) AS c FROM p) GROUP BY 1)
SELECT l.code, l.listed, coalesce(q.profiled, 0) AS profiled,
       CASE WHEN l.listed > 0 THEN coalesce(q.profiled, 0) / l.listed END AS share
FROM l LEFT JOIN q ON l.code = q.code
"""

GRADE_DISTRIBUTION_SQL = """
WITH p AS ({profiles}),
g AS (SELECT generate_subscripts(asmGrdList, 1) AS item_no, unnest(asmGrdList) AS grade FROM p)
SELECT item_no, grade, count(*) AS rows FROM g WHERE grade BETWEEN 1 AND 5 GROUP BY 1, 2
"""

EVALUATION_DETAIL_SQL = """
WITH p AS ({profiles}),
g AS (SELECT ykiho, generate_subscripts(asmGrdList, 1) AS item_no, unnest(asmGrdList) AS grade FROM p)
SELECT ykiho, item_no, grade, 6 - grade AS score FROM g WHERE grade BETWEEN 1 AND 5
"""

RANK_WITHIN_CODE_SQL = """
WITH p AS ({profiles}),
g AS (SELECT ykiho, unnest(asmGrdList) AS grade FROM p),
s AS (SELECT ykiho, avg(6 - grade) AS score FROM g WHERE grade BETWEEN 1 AND 5 GROUP BY 1),
c AS (SELECT DISTINCT ykiho, unnest(srch_list) AS code FROM p),
j AS (SELECT c.code, s.ykiho, s.score FROM s JOIN c ON s.ykiho = c.ykiho)
SELECT code, ykiho, score,
       rank() OVER (PARTITION BY code ORDER BY score DESC) AS rank,
       count(*) OVER (PARTITION BY code) AS peers
FROM j
"""

REGION_ITEM_MEAN_SCORE_SQL = """
WITH p AS ({profiles}),
g AS (SELECT split_part(addr, ' ', 1) AS region, generate_subscripts(asmGrdList, 1) AS item_no,
             unnest(asmGrdList) AS grade FROM p WHERE addr IS NOT NULL)
SELECT region, item_no, count(*) AS graded, avg(6 - grade) AS mean_score
FROM g WHERE grade BETWEEN 1 AND 5 GROUP BY 1, 2
"""

SEARCH_REGION_CODE_SQL = """
WITH p AS ({profiles})
SELECT * FROM p
WHERE starts_with(addr || ' ', '서울특별시 ') AND list_contains(srch_list, 99)
"""


def provider_scores_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per profiled provider of the latest run: graded items and mean score.

    The dashboard's provider card: how many evaluation items carry a grade
    (over all the provider's profile rows) and the mean score, higher being
    better.  Providers with no grade at all are listed with a NULL score.
    """
    profiles = build_profiles(spark, base_dir)
    graded = profiles.select(
        "ykiho", "name", F.transform(G.graded_items(F.col("asmGrdList")), lambda x: F.lit(6) - x["grade"]).alias("s")
    )
    return graded.groupBy("ykiho").agg(
        F.first("name").alias("name"),
        F.count(F.lit(1)).alias("profile_rows"),
        F.sum(F.size("s")).alias("graded"),
        F.try_divide(
            F.sum(F.aggregate("s", F.lit(0).cast("bigint"), lambda acc, x: acc + x)).cast("double"),
            F.sum(F.size("s")).cast("double"),
        ).alias("mean_score"),
    )


def region_code_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiled providers per region and treatment code, for the map view.

    region = the address text before its first space; each provider counts
    once per code it offers, however many profile rows it has.
    """
    profiles = build_profiles(spark, base_dir).where(F.col("addr").isNotNull())
    pairs = profiles.select(
        region_of(F.col("addr")).alias("region"), "ykiho", F.explode(F.array_distinct("srch_list")).alias("code")
    ).distinct()
    return pairs.groupBy("region", "code").agg(F.count(F.lit(1)).alias("providers"))


PROVIDER_SCORES_SQL = """
WITH p AS ({profiles}),
g AS (SELECT ykiho, name, list_transform(list_filter(asmGrdList, lambda x: x BETWEEN 1 AND 5), lambda x: 6 - x) AS s FROM p)
SELECT ykiho, first(name) AS name, count(*) AS profile_rows, sum(len(s)) AS graded,
       CASE WHEN sum(len(s)) > 0 THEN sum(list_sum(s)) / sum(len(s)) END AS mean_score
FROM g GROUP BY ykiho
"""

REGION_CODE_COUNTS_SQL = """
WITH p AS ({profiles}),
c AS (SELECT DISTINCT split_part(addr, ' ', 1) AS region, ykiho, unnest(list_distinct(srch_list)) AS code
      FROM p WHERE addr IS NOT NULL)
SELECT region, code, count(*) AS providers FROM c GROUP BY 1, 2
"""
