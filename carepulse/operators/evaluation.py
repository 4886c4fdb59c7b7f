"""Evaluation rows: grade decoding, rejects, long format and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions import grades as G
from carepulse.tables import GRADE_COLUMNS, latest_run_date_in, read_table, runs_of


def with_grades(rows: DataFrame) -> DataFrame:
    """Add ``asmGrdList`` (23 decoded grades) and ``grades_valid``.

    ``asmGrdList`` holds NULL at an invalid token; ``grades_valid`` is false
    for such rows.
    """
    decoded = G.decode_tokens(G.token_array())
    return rows.withColumn("asmGrdList", decoded).withColumn(
        "grades_valid", F.forall("asmGrdList", lambda g: g.isNotNull())
    )


def decode_evaluation(rows: DataFrame) -> DataFrame:
    """Rows whose 23 tokens all decode, with their grades packed in a list."""
    return (
        with_grades(rows)
        .where("grades_valid")
        .select("row_id", "ykiho", "name", "asmGrdList")
    )


def token_cells(rows: DataFrame, keep=("row_id", "run_date", "ykiho")) -> DataFrame:
    """Unpivot to one row per (evaluation row, item) with the raw token.

    The 23 cells are zipped into an array of structs and inlined, so the
    unpivot is one generator over one expression.
    """
    cells = F.transform(
        G.token_array(),
        lambda t, i: F.struct((i + 1).cast("int").alias("item_no"), t.alias("token")),
    )
    return rows.select(*keep, F.inline(cells))


def evaluation_rejects(rows: DataFrame) -> DataFrame:
    """One row per (evaluation row, item) whose token cannot be decoded."""
    invalid = F.filter(
        F.transform(
            G.token_array(),
            lambda t, i: F.struct((i + 1).cast("int").alias("item_no"), t.alias("token")),
        ),
        lambda c: ~G.is_valid_token(c["token"]),
    )
    return rows.select("row_id", "run_date", "ykiho", F.inline(invalid))


def evaluation_long_format(rows: DataFrame) -> DataFrame:
    """One row per present token, with its decoded grade (NULL if invalid)."""
    present = F.filter(
        F.transform(
            G.token_array(),
            lambda t, i: F.struct(
                (i + 1).cast("int").alias("item_no"),
                t.alias("token"),
                G.decode_token(t).alias("grade"),
            ),
        ),
        lambda c: c["token"].isNotNull(),
    )
    return rows.select("row_id", "run_date", "ykiho", F.inline(present))


def grade_token_census(rows: DataFrame) -> DataFrame:
    """Count each distinct non-null token per item, flagging invalid ones.

    The unpivoted cells are counted by a partial aggregate in the same task
    that generates them, so only (item, token, count) triples shuffle.
    """
    cells = token_cells(rows, keep=()).where(F.col("token").isNotNull())
    return (
        cells.groupBy("item_no", "token")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("valid", G.is_valid_token(F.col("token")))
    )


def evaluation_coverage_by_item(rows: DataFrame) -> DataFrame:
    """Per item: graded, good, excluded, absent and invalid token counts."""
    t = F.col("token")
    graded = t.isin(G.NUMERIC_TOKENS)
    good = t == F.lit(G.GOOD_TOKEN)
    excluded = t == F.lit(G.EXCLUDED_TOKEN)
    return (
        token_cells(rows, keep=())
        .groupBy("item_no")
        .agg(
            F.count_if(graded).alias("graded"),
            F.count_if(good).alias("good"),
            F.count_if(excluded).alias("excluded"),
            F.count_if(t.isNull()).alias("absent"),
            F.count_if(t.isNotNull() & ~graded & ~good & ~excluded).alias("invalid"),
        )
    )


def repeated_evaluation_keys(rows: DataFrame) -> DataFrame:
    """Per run, providers evaluated more than once, with their row ids."""
    return (
        rows.where(F.col("ykiho").isNotNull())
        .groupBy("run_date", "ykiho")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sort_array(F.collect_list("row_id")).alias("row_ids"),
        )
        .where(F.col("n_rows") >= 2)
    )


def _evaluation(spark, base_dir):
    return read_table(spark, base_dir, "evaluation_rows")


def rejects_all_runs(spark, base_dir: str) -> DataFrame:
    """Undecodable grade tokens of every run."""
    return evaluation_rejects(_evaluation(spark, base_dir))


def long_format_all_runs(spark, base_dir: str) -> DataFrame:
    """Every present grade token of every run, with its decoded grade."""
    return evaluation_long_format(_evaluation(spark, base_dir))


def token_census_all_runs(spark, base_dir: str) -> DataFrame:
    """Distinct raw tokens per item over every run."""
    return grade_token_census(_evaluation(spark, base_dir))


def coverage_latest_run(spark, base_dir: str) -> DataFrame:
    """Token categories per item over the latest evaluation run."""
    rows = _evaluation(spark, base_dir)
    run = latest_run_date_in(spark, base_dir, "evaluation_rows")
    return evaluation_coverage_by_item(runs_of(rows, run))


def repeated_keys_all_runs(spark, base_dir: str) -> DataFrame:
    """Providers evaluated more than once in a run, every run."""
    return repeated_evaluation_keys(_evaluation(spark, base_dir))


# Expected-result SQL (DuckDB): one row per (evaluation row, item) with the token.
EVALUATION_CELLS_SQL = (
    "SELECT row_id, run_date, ykiho, "
    "CAST(unnest(generate_series(1, 23)) AS INTEGER) AS item_no, "
    "unnest([" + ", ".join(GRADE_COLUMNS) + "]) AS token FROM evaluation_rows"
)

_DECODE_TOKEN_SQL = (
    "CASE WHEN token IS NULL THEN 0 WHEN token IN ('1','2','3','4','5') THEN CAST(token AS INTEGER) "
    f"WHEN token = '{G.GOOD_TOKEN}' THEN 1 WHEN token = '{G.EXCLUDED_TOKEN}' THEN 0 END"
)
_VALID_TOKEN_SQL = (
    f"(token IS NULL OR token IN ('1','2','3','4','5','{G.GOOD_TOKEN}','{G.EXCLUDED_TOKEN}'))"
)

EVALUATION_REJECTS_SQL = f"""
SELECT row_id, run_date, ykiho, item_no, token FROM ({EVALUATION_CELLS_SQL})
WHERE NOT {_VALID_TOKEN_SQL}
"""

EVALUATION_LONG_FORMAT_SQL = f"""
SELECT row_id, run_date, ykiho, item_no, token, {_DECODE_TOKEN_SQL} AS grade
FROM ({EVALUATION_CELLS_SQL}) WHERE token IS NOT NULL
"""

GRADE_TOKEN_CENSUS_SQL = f"""
SELECT item_no, token, count(*) AS rows, {_VALID_TOKEN_SQL} AS valid
FROM ({EVALUATION_CELLS_SQL}) WHERE token IS NOT NULL GROUP BY item_no, token
"""

EVALUATION_COVERAGE_BY_ITEM_SQL = f"""
SELECT item_no,
  count(*) FILTER (WHERE token IN ('1','2','3','4','5')) AS graded,
  count(*) FILTER (WHERE token = '{G.GOOD_TOKEN}') AS good,
  count(*) FILTER (WHERE token = '{G.EXCLUDED_TOKEN}') AS excluded,
  count(*) FILTER (WHERE token IS NULL) AS absent,
  count(*) FILTER (WHERE NOT {_VALID_TOKEN_SQL}) AS invalid
FROM ({EVALUATION_CELLS_SQL})
WHERE run_date = (SELECT max(run_date) FROM evaluation_rows)
GROUP BY item_no
"""

REPEATED_EVALUATION_KEYS_SQL = """
SELECT run_date, ykiho, count(*) AS n_rows, list(row_id ORDER BY row_id) AS row_ids
FROM evaluation_rows WHERE ykiho IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
"""

DECODE_EVALUATION_SQL = f"""
SELECT row_id, ykiho, name, asmGrdList FROM (
  SELECT row_id, ykiho, name, {G.GRADE_LIST_SQL} AS asmGrdList FROM evaluation_rows
  WHERE run_date = (SELECT max(run_date) FROM treatment_rows))
WHERE len(list_filter(asmGrdList, lambda x: x IS NULL)) = 0
"""

GRADE_SCORES_SQL = f"""
SELECT row_id, ykiho, asmGrdList,
       list_transform(asmGrdList, lambda g: CASE WHEN g BETWEEN 1 AND 5 THEN 6 - g ELSE 0 END) AS scoreList
FROM ({DECODE_EVALUATION_SQL})
"""
