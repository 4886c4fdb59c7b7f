"""Run-to-run comparisons and history of providers.

Every job here compares each run with the previous run present in the
data.  A provider's rows are first reduced to one state per run (a
map-side partial aggregate), then one window per provider, ordered by run,
pairs each state with the provider's state in the previous run.  The input
is read once, and each window partition holds at most one row per run.
The runs table (one row per run date) is tiny at any volume, so it is
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions import grades as G
from carepulse.operators.evaluation import with_grades
from carepulse.operators.treatment import provider_states, run_sequence
from carepulse.tables import read_table

_STATE = ["name", "addr", "codes"]


def run_numbers(runs: DataFrame) -> DataFrame:
    """Runs with their number and the next run date (NULL for the last)."""
    w = Window.orderBy("run_no")
    return runs.select("run_date", "run_no", F.lead("run_date").over(w).alias("next_run"))


def paired_states(states: DataFrame, runs: DataFrame, value: str = "state") -> DataFrame:
    """Each provider's state in every run next to its state in the previous run.

    Output keys (run_date, ykiho) for every run but the first; ``cur`` and
    ``prev`` are the ``value`` structs, NULL where the provider is absent
    from that run.  One window per provider, ordered by run, finds the
    neighbouring runs it appears in: a provider present in run k gives the
    row of run k (with run k-1's state when it was there), and a provider
    missing from run k+1 gives a "removed" row for run k+1.  The states are
    already one row per (run, provider), so each window partition holds at
    most one row per run, and no self-join re-reads the input.
    """
    numbered = states.join(F.broadcast(run_numbers(runs)), "run_date")
    w = Window.partitionBy("ykiho").orderBy("run_no")
    v = F.col(value)
    marked = numbered.select(
        "run_date", "ykiho", "run_no", "next_run", v.alias("v"),
        F.lag(v).over(w).alias("lag_v"),
        F.lag("run_no").over(w).alias("lag_no"),
        F.lead("run_no").over(w).alias("lead_no"),
    )
    null_v = F.lit(None).cast(states.schema[value].dataType)
    present = F.struct(
        F.col("run_date").alias("run_date"),
        F.col("v").alias("cur"),
        F.when(F.col("lag_no") == F.col("run_no") - 1, F.col("lag_v")).otherwise(null_v).alias("prev"),
    )
    removed = F.struct(
        F.col("next_run").alias("run_date"), null_v.alias("cur"), F.col("v").alias("prev")
    )
    gone = F.col("next_run").isNotNull() & (
        F.col("lead_no").isNull() | (F.col("lead_no") != F.col("run_no") + 1)
    )
    rows = F.filter(
        F.array(F.when(F.col("run_no") > 1, present), F.when(gone, removed)),
        lambda x: x.isNotNull(),
    )
    return marked.select("ykiho", F.inline(rows)).select("run_date", "ykiho", "cur", "prev")


def state_runs(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Provider states with a ``state`` struct, and the run sequence."""
    states = provider_states(rows).select("run_date", "ykiho", F.struct(*_STATE).alias("state"))
    return states, run_sequence(rows)


def profile_changes_between_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings that appeared, disappeared or changed between runs."""
    rows = read_table(spark, base_dir, "treatment_rows")
    pairs = paired_states(*state_runs(rows))
    changed_fields = F.filter(
        F.array(
            *[
                F.when(~F.col(f"cur.{f}").eqNullSafe(F.col(f"prev.{f}")), F.lit(f))
                for f in _STATE
            ]
        ),
        lambda x: x.isNotNull(),
    )
    change = (
        F.when(F.col("prev").isNull(), "added")
        .when(F.col("cur").isNull(), "removed")
        .when(F.size(changed_fields) > 0, "changed")
    )
    return (
        pairs.select(
            "run_date",
            "ykiho",
            change.alias("change"),
            F.when(change == "changed", changed_fields)
            .otherwise(F.array().cast("array<string>"))
            .alias("changed_fields"),
        )
        .where(F.col("change").isNotNull())
    )


def treatment_code_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes each provider started or stopped offering between runs."""
    rows = read_table(spark, base_dir, "treatment_rows")
    pairs = paired_states(*state_runs(rows)).where(
        F.col("cur").isNotNull() & F.col("prev").isNotNull()
    )
    moves = F.concat(
        F.transform(
            F.array_except("cur.codes", "prev.codes"),
            lambda c: F.struct(c.alias("code"), F.lit("added").alias("change")),
        ),
        F.transform(
            F.array_except("prev.codes", "cur.codes"),
            lambda c: F.struct(c.alias("code"), F.lit("dropped").alias("change")),
        ),
    )
    return pairs.select("run_date", "ykiho", F.inline(moves))


def code_listing_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and treatment code: providers listed, joined and left.

    ``joined`` counts providers listed under the code in the run but not in
    the previous run (including providers new to the feed); ``left`` counts
    those listed in the previous run but not in this one.  Built from the
    same per-provider run pairing as the change reports, then reduced to
    one row per (run, code); the first run has NULL joined and left.
    """
    rows = read_table(spark, base_dir, "treatment_rows")
    pairs = paired_states(*state_runs(rows))
    empty = F.array().cast("array<int>")
    cur_codes = F.coalesce(F.col("cur.codes"), empty)
    prev_codes = F.coalesce(F.col("prev.codes"), empty)
    def tagged(codes, joined: int):
        return F.transform(
            codes,
            lambda c: F.struct(c.alias("code"), F.lit(joined).alias("j"), F.lit(1 - joined).alias("l")),
        )

    moves = F.concat(
        tagged(F.array_except(cur_codes, prev_codes), 1),
        tagged(F.array_except(prev_codes, cur_codes), 0),
    )
    changes = (
        pairs.select("run_date", F.inline(moves))
        .groupBy("run_date", "code")
        .agg(F.sum("j").alias("joined"), F.sum("l").alias("left"))
    )
    listed = (
        rows.where(F.col("ykiho").isNotNull())
        .select("run_date", F.col("srch").cast("int").alias("code"), "ykiho")
        .distinct()
        .groupBy("run_date", "code")
        .agg(F.count(F.lit(1)).alias("listed"))
    )
    runs = run_sequence(rows).select("run_date", F.col("prev_run").isNotNull().alias("has_prev"))
    both = listed.join(changes, ["run_date", "code"], "full_outer").join(F.broadcast(runs), "run_date")
    def count(c):
        return F.when(F.col("has_prev"), F.coalesce(F.col(c), F.lit(0))).cast("bigint")

    return both.select(
        "run_date", "code",
        F.coalesce("listed", F.lit(0)).cast("bigint").alias("listed"),
        count("joined").alias("joined"),
        count("left").alias("left"),
    )


def single_evaluations(rows: DataFrame) -> DataFrame:
    """Per run, providers with exactly one evaluation row, that row valid."""
    graded = with_grades(rows.where(F.col("ykiho").isNotNull()))
    return (
        graded.groupBy("run_date", "ykiho")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.first("asmGrdList").alias("grades"),
            F.bool_and("grades_valid").alias("valid"),
        )
        .where((F.col("n") == 1) & F.col("valid"))
        .select("run_date", "ykiho", "grades")
    )


def grade_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evaluation items whose decoded grade changed between runs."""
    rows = read_table(spark, base_dir, "evaluation_rows")
    singles = single_evaluations(rows)
    pairs = paired_states(singles, run_sequence(rows), value="grades").where(
        F.col("cur").isNotNull() & F.col("prev").isNotNull()
    )
    indexed = F.filter(
        F.zip_with(
            F.sequence(F.lit(1), F.lit(G.N_ITEMS)),
            F.zip_with("prev", "cur", lambda o, n: F.struct(o.alias("o"), n.alias("n"))),
            lambda i, x: F.struct(
                i.cast("int").alias("item_no"),
                x["o"].alias("old_grade"),
                x["n"].alias("new_grade"),
            ),
        ),
        lambda x: x["old_grade"] != x["new_grade"],
    )
    return pairs.select("run_date", "ykiho", F.inline(indexed))


def scd2_history(states: DataFrame, runs: DataFrame) -> DataFrame:
    """Stretches of consecutive runs with an identical provider state.

    Gaps and islands: a stretch starts where the provider was absent from
    the previous run, or its state differs from that run's.  The window is
    per provider and holds one row per run it appears in, so it stays small.
    """
    flagged = runs.select(
        "run_date", "run_no", (F.col("run_no") == F.max("run_no").over(Window.partitionBy())).alias("is_last")
    )
    s = states.join(F.broadcast(flagged), "run_date")
    w = Window.partitionBy("ykiho").orderBy("run_no")
    state = F.struct(*_STATE)
    starts = s.select(
        "ykiho",
        "run_date",
        "run_no",
        "is_last",
        *_STATE,
        (
            F.coalesce(F.lag("run_no").over(w), F.lit(-1)) != F.col("run_no") - 1
        ).alias("gap"),
        (~state.eqNullSafe(F.lag(state).over(w))).alias("differs"),
    )
    numbered = starts.withColumn(
        "stretch",
        F.sum(F.when(F.col("gap") | F.col("differs"), 1).otherwise(0)).over(
            w.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    stretches = numbered.groupBy("ykiho", "stretch").agg(
        F.min("run_date").alias("valid_from"),
        F.max("run_date").alias("valid_to"),
        F.bool_or("is_last").alias("is_current"),
        F.min_by(F.struct(*_STATE), "run_no").alias("s"),
    )
    return stretches.select(
        "ykiho",
        "valid_from",
        "valid_to",
        "s.name",
        "s.addr",
        "s.codes",
        "is_current",
    )


def profile_history_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slowly changing history of every listed provider's state."""
    rows = read_table(spark, base_dir, "treatment_rows")
    return scd2_history(provider_states(rows), run_sequence(rows))


# Expected-result SQL (DuckDB).  A provider's state per run, and the run sequence.
_STATES_SQL = """
s AS (
  SELECT run_date, ykiho, arg_min(struct_pack(n := name, a := addr), row_id) AS f,
         list_sort(list_distinct(list(CAST(srch AS INTEGER)))) AS codes
  FROM treatment_rows WHERE ykiho IS NOT NULL GROUP BY 1, 2),
runs AS (
  SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev_run,
         row_number() OVER (ORDER BY run_date) AS run_no, max(run_date) OVER () AS last_run
  FROM (SELECT DISTINCT run_date FROM treatment_rows))"""

_PAIRS_SQL = _STATES_SQL + """,
cur AS (SELECT s.* FROM s JOIN runs USING (run_date) WHERE runs.prev_run IS NOT NULL),
prv AS (SELECT runs.run_date, s.ykiho, s.f, s.codes FROM s JOIN runs ON s.run_date = runs.prev_run),
pairs AS (
  SELECT coalesce(c.run_date, p.run_date) AS run_date, coalesce(c.ykiho, p.ykiho) AS ykiho,
         c.ykiho IS NOT NULL AS in_cur, p.ykiho IS NOT NULL AS in_prev,
         c.f AS cf, p.f AS pf, c.codes AS cc, p.codes AS pc
  FROM cur c FULL OUTER JOIN prv p ON c.run_date = p.run_date AND c.ykiho = p.ykiho)"""

PROFILE_CHANGES_BETWEEN_RUNS_SQL = "WITH" + _PAIRS_SQL + """,
d AS (
  SELECT *, list_filter([
      CASE WHEN cf.n IS DISTINCT FROM pf.n THEN 'name' END,
      CASE WHEN cf.a IS DISTINCT FROM pf.a THEN 'addr' END,
      CASE WHEN cc IS DISTINCT FROM pc THEN 'codes' END], lambda x: x IS NOT NULL) AS fields
  FROM pairs)
SELECT run_date, ykiho,
       CASE WHEN NOT in_prev THEN 'added' WHEN NOT in_cur THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN in_prev AND in_cur THEN fields ELSE []::VARCHAR[] END AS changed_fields
FROM d WHERE NOT in_prev OR NOT in_cur OR len(fields) > 0
"""

TREATMENT_CODE_CHANGES_SQL = "WITH" + _PAIRS_SQL + """,
both_runs AS (SELECT * FROM pairs WHERE in_cur AND in_prev)
SELECT run_date, ykiho, unnest(list_filter(cc, lambda x: NOT list_contains(pc, x))) AS code, 'added' AS change
FROM both_runs
UNION ALL
SELECT run_date, ykiho, unnest(list_filter(pc, lambda x: NOT list_contains(cc, x))), 'dropped'
FROM both_runs
"""

GRADE_CHANGES_SQL = f"""
WITH g AS (SELECT run_date, ykiho, {G.GRADE_LIST_SQL} AS grades FROM evaluation_rows WHERE ykiho IS NOT NULL),
s AS (SELECT run_date, ykiho, first(grades) AS grades FROM g GROUP BY 1, 2
      HAVING count(*) = 1 AND bool_and(len(list_filter(grades, lambda x: x IS NULL)) = 0)),
runs AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev_run
         FROM (SELECT DISTINCT run_date FROM evaluation_rows)),
j AS (SELECT c.run_date, c.ykiho, p.grades AS old, c.grades AS new
      FROM s c JOIN runs r ON c.run_date = r.run_date JOIN s p ON p.run_date = r.prev_run AND p.ykiho = c.ykiho),
e AS (SELECT run_date, ykiho, generate_subscripts(old, 1) AS item_no, unnest(old) AS old_grade,
             unnest(new) AS new_grade FROM j)
SELECT run_date, ykiho, CAST(item_no AS INTEGER) AS item_no, old_grade, new_grade FROM e
WHERE old_grade <> new_grade
"""

PROFILE_HISTORY_SCD2_SQL = "WITH" + _STATES_SQL + """,
x AS (SELECT s.*, runs.run_no, runs.last_run,
             lag(runs.run_no) OVER w AS prev_no, lag(s.f) OVER w AS prev_f, lag(s.codes) OVER w AS prev_codes
      FROM s JOIN runs USING (run_date) WINDOW w AS (PARTITION BY s.ykiho ORDER BY runs.run_no)),
y AS (SELECT *, sum(CASE WHEN prev_no IS NULL OR prev_no <> run_no - 1 OR f IS DISTINCT FROM prev_f
                          OR codes IS DISTINCT FROM prev_codes THEN 1 ELSE 0 END)
                OVER (PARTITION BY ykiho ORDER BY run_no) AS stretch FROM x)
SELECT ykiho, min(run_date) AS valid_from, max(run_date) AS valid_to,
       arg_min(f, run_no).n AS name, arg_min(f, run_no).a AS addr, arg_min(codes, run_no) AS codes,
       max(run_date) = max(last_run) AS is_current
FROM y GROUP BY ykiho, stretch
"""

CODE_LISTING_TREND_SQL = """
WITH p AS (SELECT DISTINCT run_date, CAST(srch AS INTEGER) AS code, ykiho FROM treatment_rows WHERE ykiho IS NOT NULL),
runs AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev_run
         FROM (SELECT DISTINCT run_date FROM treatment_rows)),
cur AS (SELECT p.*, runs.prev_run FROM p JOIN runs USING (run_date)),
j AS (SELECT c.run_date, c.code, count(*) AS joined FROM cur c
      WHERE c.prev_run IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM p q WHERE q.run_date = c.prev_run AND q.code = c.code AND q.ykiho = c.ykiho)
      GROUP BY 1, 2),
l AS (SELECT r.run_date, q.code, count(*) AS "left" FROM p q JOIN runs r ON q.run_date = r.prev_run
      WHERE NOT EXISTS (SELECT 1 FROM p c WHERE c.run_date = r.run_date AND c.code = q.code AND c.ykiho = q.ykiho)
      GROUP BY 1, 2),
keys AS (SELECT run_date, code FROM p UNION SELECT run_date, code FROM l)
SELECT k.run_date, k.code,
       (SELECT count(*) FROM p WHERE p.run_date = k.run_date AND p.code = k.code) AS listed,
       CASE WHEN r.prev_run IS NOT NULL THEN coalesce(j.joined, 0) END AS joined,
       CASE WHEN r.prev_run IS NOT NULL THEN coalesce(l."left", 0) END AS "left"
FROM keys k JOIN runs r ON k.run_date = r.run_date
LEFT JOIN j ON j.run_date = k.run_date AND j.code = k.code
LEFT JOIN l ON l.run_date = k.run_date AND l.code = k.code
"""
