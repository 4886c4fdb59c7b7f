"""Provider identity: repairing damaged ids, and one master record per provider."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions import grades as G
from carepulse.functions.text import stripped, tidied
from carepulse.operators.evaluation import with_grades
from carepulse.operators.profiles import BUILD_PROFILES_SQL, compact_top5
from carepulse.operators.quality import WHITE_SPACE_SQL
from carepulse.operators.treatment import code_as_int, is_blank
from carepulse.tables import TOP5_SLOTS, latest_run_date_in, read_table
from carepulse.workspace import ship_package


def _present(text: str) -> Column:
    """Neither null nor only white space."""
    return F.coalesce(~is_blank(F.col(text)), F.lit(False))


def repair_ids(rows: DataFrame) -> DataFrame:
    """Listings with their provider id mended where that is safe, and how (``repair``).

    ``kept`` ids were fine; ``trimmed`` ones lost outer white space.  A
    missing id is taken from rows with the same name and address, if those
    agree on one (``matched``); otherwise it is null (``unresolved``).

    Only the rows without an id and one row per known name and address meet
    in a join; all others pass through.
    """
    ship_package(rows.sparkSession)
    bare = stripped(F.col("ykiho"))
    repair = F.when(bare == F.col("ykiho"), "kept").otherwise("trimmed")
    known = rows.filter(_present("ykiho")).withColumns({"repair": repair, "ykiho": bare})
    lost = rows.filter(~_present("ykiho")).drop("ykiho")
    key = {"name_key": tidied(F.col("name")), "addr_key": tidied(F.col("addr"))}
    has_key = "name_key != '' AND addr_key != ''"
    # Names are tidied once for each distinct spelling.
    owners = (
        known.select("name", "addr", "ykiho")
        .distinct()
        .withColumns(key)
        .filter(has_key)
        .groupBy("name_key", "addr_key")
        .agg(F.min("ykiho").alias("ykiho"), F.max("ykiho").alias("other"))
        .filter("ykiho = other")
        .drop("other")
    )
    matched = lost.withColumns(key).join(owners, ["name_key", "addr_key"], "left")
    outcome = F.when(F.col("ykiho").isNotNull(), "matched").otherwise("unresolved")
    return known.unionByName(matched.withColumn("repair", outcome).drop("name_key", "addr_key"))


def _newest(value: str, condition: Column) -> Column:
    """The value of the row with the greatest run date and row id among those that fit."""
    return F.max(F.when(condition, F.struct("run_date", "row_id", value)))


def master_records(treatment: DataFrame, evaluation: DataFrame, top5: DataFrame) -> DataFrame:
    """One row per provider with the newest usable value of each field.

    Listings are first reduced to one row per provider and code, whatever the
    number of runs.  Then all three tables meet in a single aggregation by
    provider, so that one missing from some of them needs no outer join.
    What no table knows is null.
    """
    ship_package(treatment.sparkSession)

    def keyed(rows: DataFrame) -> DataFrame:
        return rows.filter(_present("ykiho")).withColumn("ykiho", stripped(F.col("ykiho")))

    listings = (
        keyed(treatment)
        .groupBy("ykiho", code_as_int(F.col("srch")).alias("code"))
        .agg(
            _newest("name", _present("name")).alias("listed_name"),
            _newest("addr", _present("addr")).alias("listed_addr"),
            F.min("run_date").alias("first_run"),
            F.max("run_date").alias("last_run"),
        )
        .withColumn("listed", F.struct("last_run", "code"))
    )
    graded = with_grades(keyed(evaluation))
    evaluations = graded.select(
        "ykiho",
        F.col("run_date").alias("first_run"),
        F.col("run_date").alias("last_run"),
        F.when(_present("name"), F.struct("run_date", "row_id", "name")).alias("graded_name"),
        F.when(F.col("grades_valid"), F.struct("run_date", "row_id", "asmGrdList")).alias("grades"),
    )
    diseases = keyed(top5).filter("crtrYm IS NOT NULL").select(
        "ykiho", F.struct("crtrYm", (-F.col("row_id")).alias("first"), compact_top5(TOP5_SLOTS).alias("top5")).alias("month")
    )
    # A provider whose months are all null has a record, too.
    others = keyed(top5).select("ykiho").distinct()
    everything = listings.unionByName(evaluations, allowMissingColumns=True)
    everything = everything.unionByName(diseases, allowMissingColumns=True).unionByName(others, allowMissingColumns=True)
    newest = ["listed_name", "listed_addr", "graded_name", "grades", "month"]
    merged = everything.groupBy("ykiho").agg(
        F.min("first_run").alias("first_run"),
        F.max("last_run").alias("last_run"),
        # At most one entry per code.
        F.collect_list("listed").alias("listed"),
        *(F.max(c).alias(c) for c in newest),
    )
    latest = F.array_max("listed.last_run")
    codes = F.transform(F.filter("listed", lambda x: x["last_run"] == latest), lambda x: x["code"])
    return merged.select(
        "ykiho",
        tidied(F.coalesce("listed_name.name", "graded_name.name")).alias("name"),
        tidied(F.col("listed_addr.addr")).alias("addr"),
        "first_run",
        "last_run",
        F.array_sort(F.array_compact(codes)).alias("codes"),
        "grades.asmGrdList",
        "month.crtrYm",
        "month.top5",
    )



def unmatched(treatment: DataFrame, evaluation: DataFrame, run_date) -> DataFrame:
    """Ids of one run that have no profile, with the reason (``missing_in``, ``reason``, ``last_seen``).

    ``missing_in`` is the table that lacks the id in the run, null if none
    does.  ``last_seen`` is the latest run in which that table had it.
    """
    valid = with_grades(evaluation).select("ykiho", "run_date", "grades_valid", F.lit(False).alias("listed"))
    rows = treatment.select("ykiho", "run_date", F.lit(None).cast("boolean").alias("grades_valid"), F.lit(True).alias("listed"))
    now, listed = F.col("run_date") == F.lit(run_date), F.col("listed")
    ids = (
        rows.unionByName(valid)
        .filter(_present("ykiho"))
        .groupBy("ykiho")
        .agg(
            F.bool_or(now & listed).alias("in_treatment"),
            F.bool_or(now & ~listed).alias("in_evaluation"),
            F.bool_or(now & ~listed & F.col("grades_valid")).alias("graded"),
            F.max(F.when(listed, F.col("run_date"))).alias("last_listed"),
            F.max(F.when(~listed, F.col("run_date"))).alias("last_graded"),
        )
        .filter("in_treatment OR in_evaluation")
    )
    # The few ids that differ only in outer white space.
    alike = Window.partitionBy(stripped(F.col("ykiho")))
    padded = F.when(F.col("in_treatment"), F.bool_or("in_evaluation").over(alike)).otherwise(
        F.bool_or("in_treatment").over(alike)
    )
    both = F.col("in_treatment") & F.col("in_evaluation")
    missing_in = F.when(both, None).when(F.col("in_treatment"), "evaluation_rows").otherwise("treatment_rows")
    last_seen = F.when(both, None).when(F.col("in_treatment"), F.col("last_graded")).otherwise(F.col("last_listed"))
    reason = (
        F.when(both, "invalid_grades")
        .when(F.col("padded"), "padded_id")
        .when(last_seen.isNotNull(), "other_run")
        .otherwise("one_sided")
    )
    return (
        ids.withColumn("padded", padded)
        .filter(~(F.col("in_treatment") & F.coalesce("graded", F.lit(False))))
        .select("ykiho", missing_in.alias("missing_in"), reason.alias("reason"), last_seen.alias("last_seen"))
    )


def unmatched_providers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest run's providers without a profile, and why."""
    tables = (read_table(spark, base_dir, name) for name in ("treatment_rows", "evaluation_rows"))
    return unmatched(*tables, latest_run_date_in(spark, base_dir, "treatment_rows"))


def _tidied_sql(column: str) -> str:
    return f"trim(regexp_replace(nfc_normalize({column}), '{WHITE_SPACE_SQL}+', ' ', 'g'))"


_STRIPPED = f"regexp_replace(ykiho, '^{WHITE_SPACE_SQL}+|{WHITE_SPACE_SQL}+$', '', 'g')"

# Expected-result SQL (DuckDB).
REPAIR_PROVIDER_IDS_SQL = f"""
WITH r AS (
  SELECT *, {_STRIPPED} AS bare, {_tidied_sql("name")} AS n, {_tidied_sql("addr")} AS a FROM treatment_rows),
o AS (SELECT n, a, min(bare) AS id FROM r WHERE bare <> '' AND n <> '' AND a <> ''
      GROUP BY n, a HAVING count(DISTINCT bare) = 1)
SELECT row_id, run_date, fetched_at, srch, CASE WHEN bare <> '' THEN bare ELSE id END AS ykiho, name, addr,
       CASE WHEN bare <> '' AND bare = ykiho THEN 'kept' WHEN bare <> '' THEN 'trimmed'
            WHEN id IS NULL THEN 'unresolved' ELSE 'matched' END AS repair
FROM r LEFT JOIN o USING (n, a)
"""

PROVIDER_MASTER_SQL = f"""
WITH t AS (SELECT * REPLACE ({_STRIPPED} AS ykiho), {_tidied_sql("name")} AS n, {_tidied_sql("addr")} AS a
           FROM treatment_rows WHERE {_STRIPPED} <> ''),
e AS (SELECT *, {G.GRADE_LIST_SQL} AS g FROM (
        SELECT * REPLACE ({_STRIPPED} AS ykiho), {_tidied_sql("name")} AS n FROM evaluation_rows WHERE {_STRIPPED} <> '')),
f AS (SELECT * REPLACE ({_STRIPPED} AS ykiho) FROM top5_rows WHERE {_STRIPPED} <> ''),
ids AS (SELECT ykiho FROM t UNION SELECT ykiho FROM e UNION SELECT ykiho FROM f),
runs AS (SELECT ykiho, min(run_date) AS first_run, max(run_date) AS last_run
         FROM (SELECT ykiho, run_date FROM t UNION ALL SELECT ykiho, run_date FROM e) GROUP BY 1),
tn AS (SELECT ykiho, arg_max(n, (run_date, row_id)) AS n FROM t WHERE n <> '' GROUP BY 1),
ta AS (SELECT ykiho, arg_max(a, (run_date, row_id)) AS a FROM t WHERE a <> '' GROUP BY 1),
en AS (SELECT ykiho, arg_max(n, (run_date, row_id)) AS n FROM e WHERE n <> '' GROUP BY 1),
eg AS (SELECT ykiho, arg_max(g, (run_date, row_id)) AS g FROM e
       WHERE len(list_filter(g, lambda x: x IS NULL)) = 0 GROUP BY 1),
c AS (SELECT ykiho, list_sort(list_distinct(list(CAST(srch AS INTEGER)))) AS codes FROM t
      JOIN (SELECT ykiho, max(run_date) AS run_date FROM t GROUP BY 1) USING (ykiho, run_date) GROUP BY 1),
m AS (SELECT * FROM (
        SELECT ykiho, crtrYm, list_filter([{", ".join(TOP5_SLOTS)}], lambda x: x IS NOT NULL) AS top5,
               row_number() OVER (PARTITION BY ykiho ORDER BY crtrYm DESC, row_id) AS k
        FROM f WHERE crtrYm IS NOT NULL) WHERE k = 1)
SELECT ykiho, coalesce(tn.n, en.n) AS name, ta.a AS addr, first_run, last_run, coalesce(codes, []) AS codes,
       eg.g AS asmGrdList, crtrYm, top5
FROM ids LEFT JOIN runs USING (ykiho) LEFT JOIN tn USING (ykiho) LEFT JOIN ta USING (ykiho) LEFT JOIN en USING (ykiho)
LEFT JOIN eg USING (ykiho) LEFT JOIN c USING (ykiho) LEFT JOIN m USING (ykiho)
"""

UNMATCHED_PROVIDERS_SQL = f"""
WITH r AS (SELECT max(run_date) AS d FROM treatment_rows),
t AS (SELECT DISTINCT ykiho, run_date, {_STRIPPED} AS bare FROM treatment_rows WHERE {_STRIPPED} <> ''),
e AS (SELECT DISTINCT ykiho, run_date, {_STRIPPED} AS bare FROM evaluation_rows WHERE {_STRIPPED} <> ''),
tn AS (SELECT * FROM t WHERE run_date = (SELECT d FROM r)),
en AS (SELECT * FROM e WHERE run_date = (SELECT d FROM r)),
m AS (SELECT ykiho, bare, 'evaluation_rows' AS missing_in, bare IN (SELECT bare FROM en) AS padded,
             (SELECT max(run_date) FROM e WHERE e.ykiho = tn.ykiho) AS last_seen
      FROM tn WHERE ykiho NOT IN (SELECT ykiho FROM en)
      UNION ALL
      SELECT ykiho, bare, 'treatment_rows', bare IN (SELECT bare FROM tn),
             (SELECT max(run_date) FROM t WHERE t.ykiho = en.ykiho)
      FROM en WHERE ykiho NOT IN (SELECT ykiho FROM tn)
      UNION ALL
      SELECT ykiho, bare, NULL, false, NULL FROM tn
      WHERE ykiho IN (SELECT ykiho FROM en) AND ykiho NOT IN (SELECT ykiho FROM ({BUILD_PROFILES_SQL})))
SELECT ykiho, missing_in,
       CASE WHEN missing_in IS NULL THEN 'invalid_grades' WHEN padded THEN 'padded_id'
            WHEN last_seen IS NOT NULL THEN 'other_run' ELSE 'one_sided' END AS reason, last_seen
FROM m
"""
