"""Treatment listings: grouping per provider, de-duplication and checks.

A listing row says that provider ``ykiho`` was returned by the treatment
feed for code ``srch`` in one daily run.  ``ykiho`` is compared exactly:
case and white space matter, and a NULL id never groups or joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.tables import read_table

# Unicode white space, as Java regular expressions define it with (?U).
_BLANK = r"(?U)^\s*$"
_PADDED = r"(?U)^\s|\s$"


def code_as_int(code: Column) -> Column:
    """Two-digit treatment code text ("03") -> integer (3)."""
    return code.cast("int")


def group_treatments(
    rows: DataFrame, keys=("ykiho",), order: Column | None = None
) -> DataFrame:
    """One row per provider key: first name and address, and every code.

    ``name`` and ``addr`` come from the provider's first row in ``order``
    (``row_id`` by default), even when NULL there.  ``srch_list`` holds the
    integer code of every row in that order, repeats kept.  Both are taken
    from ordered structs, so the result does not depend on how the rows are
    partitioned.  The aggregate is partial on the map side: each task ships
    one small list per provider, not its rows.
    """
    order = F.col("row_id") if order is None else order
    ordered_code = F.struct(order.alias("o"), code_as_int(F.col("srch")).alias("code"))
    grouped = (
        rows.where(F.col("ykiho").isNotNull())
        .groupBy(*keys)
        .agg(
            F.min_by(F.struct("name", "addr"), order).alias("_first"),
            F.sort_array(F.collect_list(ordered_code)).alias("_codes"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )
    return grouped.select(
        *keys,
        F.col("_first.name").alias("name"),
        F.col("_first.addr").alias("addr"),
        F.transform("_codes", lambda x: x["code"]).alias("srch_list"),
        "n_rows",
    )


def latest_listing_dedup(rows: DataFrame) -> DataFrame:
    """One row per (run_date, srch, ykiho): the most recently fetched copy.

    Ties on ``fetched_at`` go to the greatest ``row_id``.  Implemented as a
    ``max_by`` aggregate, so each task pre-reduces its copies before the
    shuffle instead of sorting whole groups as a window would.
    """
    cols = rows.columns
    winner = F.max_by(F.struct(*cols), F.struct("fetched_at", "row_id")).alias("w")
    return (
        rows.where(F.col("ykiho").isNotNull())
        .groupBy("run_date", "srch", "ykiho")
        .agg(winner)
        .select(*[F.col("w")[c].alias(c) for c in cols])
    )


def first_landed_listing(rows: DataFrame) -> DataFrame:
    """One row per (run_date, srch, ykiho): the copy with the smallest row_id."""
    cols = rows.columns
    return (
        rows.where(F.col("ykiho").isNotNull())
        .groupBy("run_date", "srch", "ykiho")
        .agg(F.min_by(F.struct(*cols), "row_id").alias("w"))
        .select(*[F.col("w")[c].alias(c) for c in cols])
    )


def is_blank(text: Column) -> Column:
    """Empty or only Unicode white space (NULL for NULL)."""
    return text.rlike(_BLANK)


def is_padded(text: Column) -> Column:
    """Not blank, with leading or trailing Unicode white space."""
    return ~is_blank(text) & text.rlike(_PADDED)


def treatment_rejects(rows: DataFrame) -> DataFrame:
    """Rows that cannot be keyed or lack a required field, with the reason.

    The reason is the first failing check of: null_key, blank_key,
    padded_key, null_name, null_addr.  Rows passing every check give no row.
    """
    key = F.col("ykiho")
    reason = (
        F.when(key.isNull(), "null_key")
        .when(is_blank(key), "blank_key")
        .when(is_padded(key), "padded_key")
        .when(F.col("name").isNull(), "null_name")
        .when(F.col("addr").isNull(), "null_addr")
    )
    return (
        rows.select("row_id", "run_date", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def name_conflicts(rows: DataFrame) -> DataFrame:
    """Providers whose rows in one run disagree on (name, addr).

    ``variants`` counts distinct (name, addr) pairs with NULL equal to NULL;
    ``names`` lists the distinct non-null names in binary order.  Distinct
    pairs are reduced per task first, so a provider's many identical rows
    never travel.
    """
    pairs = (
        rows.where(F.col("ykiho").isNotNull())
        .select("run_date", "ykiho", "name", "addr")
        .distinct()
    )
    return (
        pairs.groupBy("run_date", "ykiho")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.array_sort(F.collect_set("name")).alias("names"),
        )
        .where(F.col("variants") > 1)
    )


def provider_states(rows: DataFrame) -> DataFrame:
    """A provider's state in each run: first name and address, set of codes.

    One row per (run_date, exact non-null ykiho) with ``name`` and ``addr``
    from the smallest ``row_id`` and ``codes`` the distinct integer codes in
    ascending order.
    """
    return (
        rows.where(F.col("ykiho").isNotNull())
        .groupBy("run_date", "ykiho")
        .agg(
            F.min_by(F.struct("name", "addr"), "row_id").alias("_first"),
            F.array_sort(F.collect_set(code_as_int(F.col("srch")))).alias("codes"),
        )
        .select("run_date", "ykiho", "_first.name", "_first.addr", "codes")
    )


def run_sequence(rows: DataFrame) -> DataFrame:
    """Distinct run dates with the previous run date and a 1-based run number.

    One row per run: its size grows by one row per day, so it is a small
    table at any data volume, and the window over it runs on a single task
    by design.
    """
    runs = rows.select("run_date").distinct()
    w = Window.orderBy("run_date")
    return runs.select(
        "run_date",
        F.lag("run_date").over(w).alias("prev_run"),
        F.row_number().over(w).alias("run_no"),
    )


def _treatment(spark, base_dir):
    return read_table(spark, base_dir, "treatment_rows")


def latest_copies_all_runs(spark, base_dir: str) -> DataFrame:
    """Most recently fetched copy of each listing, every run."""
    return latest_listing_dedup(_treatment(spark, base_dir))


def name_conflicts_all_runs(spark, base_dir: str) -> DataFrame:
    """Providers with disagreeing name or address within a run, every run."""
    return name_conflicts(_treatment(spark, base_dir))


# Expected-result SQL (DuckDB).
GROUP_TREATMENTS_SQL = """
SELECT ykiho, f.n AS name, f.a AS addr, srch_list, n_rows FROM (
  SELECT ykiho, arg_min(struct_pack(n := name, a := addr), row_id) AS f,
         list(CAST(srch AS INTEGER) ORDER BY row_id) AS srch_list, count(*) AS n_rows
  FROM treatment_rows
  WHERE run_date = (SELECT max(run_date) FROM treatment_rows) AND ykiho IS NOT NULL
  GROUP BY ykiho)
"""

LATEST_LISTING_DEDUP_SQL = """
SELECT row_id, run_date, fetched_at, srch, ykiho, name, addr FROM (
  SELECT *, row_number() OVER (PARTITION BY run_date, srch, ykiho
                               ORDER BY fetched_at DESC, row_id DESC) AS k
  FROM treatment_rows WHERE ykiho IS NOT NULL) WHERE k = 1
"""

NAME_CONFLICTS_SQL = """
SELECT run_date, ykiho, count(*) AS variants,
       list_sort(list_distinct(list(name))) AS names
FROM (SELECT DISTINCT run_date, ykiho, name, addr FROM treatment_rows WHERE ykiho IS NOT NULL)
GROUP BY 1, 2 HAVING count(*) > 1
"""
