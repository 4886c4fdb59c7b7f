"""Provider profiles: listed treatments joined with decoded evaluations.

A profile row pairs one provider's grouped treatment listing with one of
its evaluation rows (inner join on the exact id), so a provider evaluated
twice has two profile rows and one-sided ids drop out.

Scale notes: the treatment side is aggregated per provider before the
join (partial aggregation on the map side), the evaluation side is a pure
projection, and the join is an equi-join that adaptive execution turns into
a broadcast only when the runtime size of one side is below the threshold.
Adaptive skew handling splits a provider id that holds an outsized share of
evaluation rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions import grades as G
from carepulse.operators.evaluation import with_grades
from carepulse.operators.treatment import group_treatments
from carepulse.tables import TOP5_SLOTS, latest_run_date_in, read_table, runs_of
from carepulse.workspace import checkpoint_root

PROFILE_COLUMNS = ["ykiho", "name", "addr", "srch_list", "asmGrdList"]


def valid_evaluations(evaluation_rows: DataFrame, keys=("ykiho",)) -> DataFrame:
    """Keyed evaluation rows whose tokens all decode, with ``asmGrdList``."""
    return (
        with_grades(evaluation_rows.where(F.col("ykiho").isNotNull()))
        .where("grades_valid")
        .select(*keys, "asmGrdList")
    )


def join_profiles(
    treatment_rows: DataFrame, evaluation_rows: DataFrame, keys=("ykiho",), order=None
) -> DataFrame:
    """Profiles from treatment and evaluation rows, joined on ``keys``.

    ``keys`` is ``("ykiho",)`` for one run, or ``("run_date", "ykiho")`` to
    build every run at once.
    """
    grouped = group_treatments(treatment_rows, keys, order).drop("n_rows")
    evals = valid_evaluations(evaluation_rows, keys)
    joined = grouped.join(evals, list(keys), "inner")
    extra = [k for k in keys if k != "ykiho"]
    return joined.select(*extra, *PROFILE_COLUMNS)


def latest_inputs(spark: SparkSession, base_dir: str):
    """Treatment and evaluation rows of the latest treatment run."""
    treatment = read_table(spark, base_dir, "treatment_rows")
    evaluation = read_table(spark, base_dir, "evaluation_rows")
    run = latest_run_date_in(spark, base_dir, "treatment_rows")
    return runs_of(treatment, run), runs_of(evaluation, run)


def build_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles of the latest run (late rows of that run included)."""
    treatment, evaluation = latest_inputs(spark, base_dir)
    return join_profiles(treatment, evaluation)


def group_latest_treatments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listed provider's first name, address and codes in the latest run."""
    treatment, _ = latest_inputs(spark, base_dir)
    return group_treatments(treatment)


def decode_latest_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded grade lists of the latest run's evaluation rows."""
    _, evaluation = latest_inputs(spark, base_dir)
    return (
        with_grades(evaluation).where("grades_valid").select("row_id", "ykiho", "name", "asmGrdList")
    )


def latest_grade_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grades and scores (higher is better) of the latest run's valid rows."""
    return decode_latest_evaluation(spark, base_dir).select(
        "row_id", "ykiho", "asmGrdList", G.scores(F.col("asmGrdList")).alias("scoreList")
    )


def compact_top5(columns) -> Column:
    """The present disease slots in slot order; NULL slots skipped, '' kept."""
    return F.array_compact(F.array(*[F.col(c) for c in columns]))


def extend_profiles(profiles: DataFrame, top5_rows: DataFrame) -> DataFrame:
    """Profiles paired with every top-5 item of the same provider."""
    top5 = top5_rows.select("ykiho", compact_top5(TOP5_SLOTS).alias("top5"))
    return profiles.join(top5, "ykiho", "inner").select(*PROFILE_COLUMNS, "top5")


def build_extended_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest-run profiles extended with top-5 disease lists."""
    return extend_profiles(build_profiles(spark, base_dir), read_table(spark, base_dir, "top5_rows"))


def evaluation_detail(profiles: DataFrame) -> DataFrame:
    """One row per profile row and graded item: item number, grade, score."""
    return profiles.select("ykiho", F.inline(G.graded_items(F.col("asmGrdList")))).select(
        "ykiho", "item_no", "grade", (F.lit(6) - F.col("grade")).alias("score")
    )


def search_region_code(profiles: DataFrame, region: str, code) -> DataFrame:
    """Profiles in a region (whole leading words of addr) offering a code."""
    code = int(code)
    in_region = F.concat(F.col("addr"), F.lit(" ")).startswith(region + " ")
    return profiles.where(in_region & F.array_contains("srch_list", F.lit(code)))


def profile_stage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts at each stage of the profile and extended-profile build.

    Listing and evaluation counts come from one aggregate per table; the
    profiles are built once and stored (checkpoint), and both the profile
    and extended-profile counts read that copy.
    """
    checkpoint_root(spark)
    treatment, evaluation = latest_inputs(spark, base_dir)
    t = treatment.agg(
        F.count(F.lit(1)).alias("treatment_rows"), F.count_distinct("ykiho").alias("providers")
    )
    graded = with_grades(evaluation)
    e = graded.agg(
        F.count(F.lit(1)).alias("evaluation_rows"),
        F.count_if(F.col("ykiho").isNotNull() & F.col("grades_valid")).alias("evaluation_valid"),
    )
    profiles = join_profiles(treatment, evaluation).checkpoint(eager=True)
    p = profiles.agg(F.count(F.lit(1)).alias("profile"))
    x = extend_profiles(profiles, read_table(spark, base_dir, "top5_rows")).agg(
        F.count(F.lit(1)).alias("extended_profile")
    )

    def unpivot(df, names):
        stack = ", ".join(f"'{n}', {n}" for n in names)
        return df.selectExpr(f"stack({len(names)}, {stack}) AS (stage, row_count)")

    return (
        unpivot(t, ["treatment_rows", "providers"])
        .unionByName(unpivot(e, ["evaluation_rows", "evaluation_valid"]))
        .unionByName(unpivot(p, ["profile"]))
        .unionByName(unpivot(x, ["extended_profile"]))
    )


def profile_preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` extended profiles by (ykiho, asmGrdList, top5).

    A top-k: each task keeps its own best ``n`` rows and only those reach
    the final merge, so no full sort of the table takes place.
    """
    from pyspark.sql import Window

    extended = build_extended_profiles(spark, base_dir)
    top = extended.orderBy("ykiho", "asmGrdList", "top5").limit(n)
    w = Window.orderBy("ykiho", "asmGrdList", "top5")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *extended.columns)


# Expected-result SQL (DuckDB) for the latest run's profiles.
BUILD_PROFILES_SQL = f"""
WITH r AS (SELECT max(run_date) AS d FROM treatment_rows),
t AS (
  SELECT ykiho,
         arg_min(struct_pack(n := name, a := addr), row_id) AS f,
         list(CAST(srch AS INTEGER) ORDER BY row_id) AS srch_list
  FROM treatment_rows
  WHERE run_date = (SELECT d FROM r) AND ykiho IS NOT NULL
  GROUP BY ykiho),
e AS (
  SELECT ykiho, {G.GRADE_LIST_SQL} AS asmGrdList
  FROM evaluation_rows
  WHERE run_date = (SELECT d FROM r) AND ykiho IS NOT NULL)
SELECT t.ykiho, t.f.n AS name, t.f.a AS addr, t.srch_list, e.asmGrdList
FROM t JOIN e ON t.ykiho = e.ykiho
WHERE len(list_filter(e.asmGrdList, lambda x: x IS NULL)) = 0
"""

BUILD_EXTENDED_PROFILES_SQL = f"""
WITH p AS ({BUILD_PROFILES_SQL})
SELECT p.*, list_filter([t.mfrnIntrsIlnsCdNm1, t.mfrnIntrsIlnsCdNm2, t.mfrnIntrsIlnsCdNm3,
                         t.mfrnIntrsIlnsCdNm4, t.mfrnIntrsIlnsCdNm5], lambda x: x IS NOT NULL) AS top5
FROM p JOIN top5_rows t ON p.ykiho = t.ykiho
"""

PROFILE_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ykiho, asmGrdList, top5) AS INTEGER) AS rank, * FROM (
  SELECT * FROM ({BUILD_EXTENDED_PROFILES_SQL}) ORDER BY ykiho, asmGrdList, top5 LIMIT 5)
"""

PROFILE_STAGE_COUNTS_SQL = f"""
WITH r AS (SELECT max(run_date) AS d FROM treatment_rows)
SELECT 'treatment_rows' AS stage, count(*) AS row_count FROM treatment_rows WHERE run_date = (SELECT d FROM r)
UNION ALL SELECT 'providers', count(DISTINCT ykiho) FROM treatment_rows WHERE run_date = (SELECT d FROM r)
UNION ALL SELECT 'evaluation_rows', count(*) FROM evaluation_rows WHERE run_date = (SELECT d FROM r)
UNION ALL SELECT 'evaluation_valid', count(*) FROM (
  SELECT {G.GRADE_LIST_SQL} AS g FROM evaluation_rows WHERE run_date = (SELECT d FROM r) AND ykiho IS NOT NULL)
  WHERE len(list_filter(g, lambda x: x IS NULL)) = 0
UNION ALL SELECT 'profile', count(*) FROM ({BUILD_PROFILES_SQL})
UNION ALL SELECT 'extended_profile', count(*) FROM ({BUILD_EXTENDED_PROFILES_SQL})
"""
