"""Top-5 disease lists per provider.

A top-5 item names up to five diseases in ranked slots for one reference
month (``crtrYm``).  Slots keep their numbers: a missing slot is skipped in
``top5`` but the slot number of a disease is its original position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.operators.profiles import compact_top5
from carepulse.tables import TOP5_SLOTS, latest_run_date_in, read_table, runs_of


def slots() -> Column:
    return F.array(*[F.col(c) for c in TOP5_SLOTS])


def latest_items(top5_rows: DataFrame) -> DataFrame:
    """Each provider's most recent item: greatest crtrYm, then smallest row_id.

    A ``max_by`` aggregate: each task reduces its rows per provider before
    the shuffle, so a provider with many items never gathers them in one
    place.
    """
    order = F.struct(F.col("crtrYm"), (-F.col("row_id")).alias("neg_row"))
    item = F.struct("crtrYm", "row_id", slots().alias("slots"))
    return (
        top5_rows.where(F.col("crtrYm").isNotNull())
        .groupBy("ykiho")
        .agg(F.max_by(item, order).alias("i"))
        .select("ykiho", "i.crtrYm", "i.row_id", "i.slots")
    )


def top5_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each provider's latest top-5 list."""
    latest = latest_items(read_table(spark, base_dir, "top5_rows"))
    return latest.select(
        "ykiho", "crtrYm", "row_id", F.array_compact("slots").alias("top5")
    )


def first_slot1_disease(top5_rows: DataFrame):
    """Slot-1 disease of the row with the smallest row_id having one."""
    row = (
        top5_rows.where(F.col(TOP5_SLOTS[0]).isNotNull())
        .agg(F.min_by(TOP5_SLOTS[0], "row_id"))
        .first()
    )
    return row[0]


def search_by_disease(spark: SparkSession, base_dir: str, disease: str | None = None) -> DataFrame:
    """Providers whose latest top-5 list holds ``disease`` (exact match).

    Without a disease, the slot-1 disease of the first stored item is used.
    """
    top5_rows = read_table(spark, base_dir, "top5_rows")
    if disease is None:
        disease = first_slot1_disease(top5_rows)
    latest = latest_items(top5_rows)
    slot = F.array_position("slots", F.lit(disease)).cast("int")
    return latest.select("ykiho", "crtrYm", slot.alias("slot")).where(F.col("slot") > 0)


def top5_rank_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each provider's diseases moved between its two latest months."""
    rows = read_table(spark, base_dir, "top5_rows").where(F.col("crtrYm").isNotNull())
    monthly = rows.groupBy("ykiho", "crtrYm").agg(
        F.min_by(slots(), "row_id").alias("slots")
    )
    w = Window.partitionBy("ykiho").orderBy(F.desc("crtrYm"))
    ranked = monthly.select(
        "ykiho", "crtrYm", "slots", F.row_number().over(w).alias("k")
    ).where(F.col("k") <= 2)
    # The two months of each provider, from the same window partitioning.
    whole = Window.partitionBy("ykiho")
    labelled = ranked.select(
        "ykiho", "k", "slots",
        F.max(F.when(F.col("k") == 2, F.col("crtrYm"))).over(whole).alias("old_ym"),
        F.max(F.when(F.col("k") == 1, F.col("crtrYm"))).over(whole).alias("new_ym"),
    ).where(F.col("old_ym").isNotNull())
    entries = F.filter(
        F.transform("slots", lambda d, i: F.struct(d.alias("disease"), (i + 1).cast("int").alias("slot"))),
        lambda e: e["disease"].isNotNull() & (e["disease"] != F.lit("")),
    )
    cells = labelled.select("ykiho", "k", "old_ym", "new_ym", F.inline(entries))
    return cells.groupBy("ykiho", "disease").agg(
        F.first("old_ym").alias("old_ym"),
        F.first("new_ym").alias("new_ym"),
        F.min(F.when(F.col("k") == 2, F.col("slot"))).alias("old_slot"),
        F.min(F.when(F.col("k") == 1, F.col("slot"))).alias("new_slot"),
    )


def top5_with_first_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every top-5 item with the provider name of its first evaluation row.

    The name comes from the latest evaluation run, smallest row_id; the
    lookup is reduced to one row per provider before a left join, so it
    never multiplies top-5 rows.
    """
    top5_rows = read_table(spark, base_dir, "top5_rows")
    evaluation = read_table(spark, base_dir, "evaluation_rows")
    run = latest_run_date_in(spark, base_dir, "evaluation_rows")
    names = (
        runs_of(evaluation, run)
        .where(F.col("ykiho").isNotNull())
        .groupBy("ykiho")
        .agg(F.min_by("name", "row_id").alias("name"))
    )
    return top5_rows.join(names, "ykiho", "left").select(
        "row_id", "ykiho", "item_no", "name", compact_top5(TOP5_SLOTS).alias("top5")
    )


# Expected-result SQL (DuckDB).
_SLOTS_SQL = "[" + ", ".join(TOP5_SLOTS) + "]"

TOP5_LATEST_SQL = f"""
SELECT ykiho, crtrYm, row_id, list_filter({_SLOTS_SQL}, lambda x: x IS NOT NULL) AS top5 FROM (
  SELECT *, row_number() OVER (PARTITION BY ykiho ORDER BY crtrYm DESC, row_id) AS k
  FROM top5_rows WHERE crtrYm IS NOT NULL) WHERE k = 1
"""

TOP5_WITH_FIRST_NAME_SQL = f"""
WITH r AS (SELECT max(run_date) AS d FROM evaluation_rows),
n AS (SELECT ykiho, arg_min(struct_pack(n := name), row_id).n AS name FROM evaluation_rows
      WHERE run_date = (SELECT d FROM r) AND ykiho IS NOT NULL GROUP BY ykiho)
SELECT t.row_id, t.ykiho, t.item_no, n.name,
       list_filter({_SLOTS_SQL}, lambda x: x IS NOT NULL) AS top5
FROM top5_rows t LEFT JOIN n ON t.ykiho = n.ykiho
"""

SEARCH_BY_DISEASE_SQL = f"""
WITH d AS (SELECT mfrnIntrsIlnsCdNm1 AS d FROM top5_rows WHERE mfrnIntrsIlnsCdNm1 IS NOT NULL
           ORDER BY row_id LIMIT 1),
l AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY ykiho ORDER BY crtrYm DESC, row_id) AS k
  FROM top5_rows WHERE crtrYm IS NOT NULL) WHERE k = 1)
SELECT ykiho, crtrYm, CAST(list_position({_SLOTS_SQL}, (SELECT d FROM d)) AS INTEGER) AS slot
FROM l WHERE list_position({_SLOTS_SQL}, (SELECT d FROM d)) > 0
"""

TOP5_RANK_CHANGES_SQL = f"""
WITH m AS (
  SELECT ykiho, crtrYm, arg_min(struct_pack(s := {_SLOTS_SQL}), row_id).s AS slots
  FROM top5_rows WHERE crtrYm IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY ykiho ORDER BY crtrYm DESC) AS k,
             count(*) OVER (PARTITION BY ykiho) AS months FROM m),
t AS (SELECT * FROM k WHERE k <= 2 AND months >= 2),
c AS (SELECT ykiho, k, unnest(slots) AS disease, generate_subscripts(slots, 1) AS slot FROM t),
y AS (SELECT ykiho, max(crtrYm) FILTER (WHERE k = 2) AS old_ym, max(crtrYm) FILTER (WHERE k = 1) AS new_ym
      FROM t GROUP BY 1)
SELECT c.ykiho, c.disease, y.old_ym, y.new_ym,
       CAST(min(slot) FILTER (WHERE k = 2) AS INTEGER) AS old_slot,
       CAST(min(slot) FILTER (WHERE k = 1) AS INTEGER) AS new_slot
FROM c JOIN y ON c.ykiho = y.ykiho
WHERE c.disease IS NOT NULL AND c.disease <> ''
GROUP BY c.ykiho, c.disease, y.old_ym, y.new_ym
"""
