"""Benchmark passages in documents, found by winnowed fingerprints.

A text's words are cut into overlapping 5-word grams, and of every six
neighbouring grams, which span ten words, the one with the smallest hash is
kept.  A passage of ten words has the same smallest gram wherever it stands,
so documents and benchmark items that share one share a fingerprint.  Runs
of ten-word windows with the same fingerprint are sent to the join as one
row.  Each hit is then extended to the windows of its run, whose words must
equal a benchmark window.

Items of fewer than ten words are looked up as a whole.  Only built-in
Spark functions run here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.stored import free_name, stored, table

WINDOW_WORDS = 10
GRAM_WORDS = 5
# The sliding minimum below combines 4 and 2 grams: as many as span a window.
_GRAMS_PER_WINDOW = WINDOW_WORDS - GRAM_WORDS + 1

_SEPARATORS = r"[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# A-Z lower-cased: lower() does that alone in a text without other letters.
_LOWERED = f"""
    if(octet_length(text) = char_length(text), lower(text),
       translate(text, '{_CAPITALS}', '{_CAPITALS.lower()}'))
"""
_GRAM_HASHES = f"""
    if(size(words) < {WINDOW_WORDS}, array(), transform(
        sequence(1, size(words) - {GRAM_WORDS - 1}),
        i -> xxhash64({', '.join(f'words[i + {n - 1}]' for n in range(GRAM_WORDS))})))
"""
# Smallest hash of 2, then 4, then 6 neighbouring grams; least() skips the
# nulls that stand beyond the end.
_LEAST_OF_2 = "zip_with(grams, slice(grams, 2, size(grams)), (a, b) -> least(a, b))"
_LEAST_OF_4 = "zip_with(least2, slice(least2, 3, size(grams)), (a, b) -> least(a, b))"
_LEAST_OF_6 = f"""
    slice(zip_with(least4, slice(least2, 5, size(grams)), (a, b) -> least(a, b)),
          1, greatest(0, size(words) - {WINDOW_WORDS - 1}))
"""
# Runs of windows (numbered from 1) that have the same fingerprint.
_RUN_STARTS = """
    filter(transform(prints, (x, i) -> if(i > 0 and x = prints[i - 1], 0, i + 1)), i -> i > 0)
"""
_RUNS = f"""
    transform(run_starts, (s, j) -> struct(
        prints[s - 1] as print, s as first,
        coalesce(get(run_starts, j + 1) - 1, size(prints)) as last, {WINDOW_WORDS} as n))
"""


def _words(df: DataFrame) -> DataFrame:
    """Replace ``text`` by ``words``: runs of letters, digits and non-ASCII characters."""
    return (
        df.withColumn("text", F.expr(_LOWERED))
        .withColumn("words", F.expr(f"array_remove(split(text, '{_SEPARATORS}'), '')"))
        .drop("text")
    )


def _prints(df: DataFrame) -> DataFrame:
    """Add ``prints``: the smallest gram hash of each ten-word window of ``words``."""
    for name, sql in (
        ("grams", _GRAM_HASHES), ("least2", _LEAST_OF_2), ("least4", _LEAST_OF_4), ("prints", _LEAST_OF_6),
    ):
        df = df.withColumn(name, F.expr(sql))
    return df.drop("grams", "least2", "least4")


def _short_runs(n: int) -> str:
    """Every ``n``-word sequence as a run of its own, hashed as a whole."""
    return f"""
        if(size(words) < {n}, array(), transform(sequence(1, size(words) - {n - 1}),
           i -> struct(xxhash64({n}, slice(words, i, {n})) as print, i as first, i as last, {n} as n)))
    """


def benchmark_windows(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct windows of the items: ``window``, ``n`` words, ``print``, ``items``.

    An item of fewer than ten words is one window; one without words has none.
    """
    words = _words(items.select(F.col(f"`{item_id}`").alias("item"), F.col(f"`{text}`").alias("text")))
    whole = words.filter(f"size(words) between 1 and {WINDOW_WORDS - 1}").select(
        "item",
        F.concat_ws(" ", "words").alias("window"),
        F.size("words").alias("n"),
        F.xxhash64(F.size("words"), "words").alias("print"),
    )
    windows = _prints(words).select(
        "item", "words", F.posexplode("prints").alias("at", "print")
    ).select(
        "item",
        F.concat_ws(" ", F.slice("words", F.col("at") + 1, WINDOW_WORDS)).alias("window"),
        F.lit(WINDOW_WORDS).alias("n"),
        "print",
    )
    return (
        windows.union(whole)
        .groupBy("window", "n", "print")
        .agg(F.collect_set("item").alias("items"))
    )


def benchmark_hits(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The documents that hold a benchmark window.

    Columns: ``id``, ``text_hash``, ``spans`` (first and last word of every
    window found, counted from 1), ``n_hit`` (words under them) and
    ``items`` (ids of the items found).  Rows that repeat an id and text
    give one row; the same id with another text is a document of its own.
    """
    windows = stored(benchmark_windows(items, item_id, item_text), "benchmark-windows")
    # At most nine lengths.
    short = [r.n for r in windows.filter(f"n < {WINDOW_WORDS}").select("n").distinct().collect()]
    source = docs.select(
        F.col(f"`{doc_id}`").alias("id"),
        F.xxhash64(F.col(f"`{text}`")).alias("text_hash"),
        F.col(f"`{text}`").alias("text"),
    )
    runs = _prints(_words(source)).withColumn("run_starts", F.expr(_RUN_STARTS))
    sent = F.concat(F.expr(_RUNS), *(F.expr(_short_runs(n)) for n in sorted(short)))
    found = stored(
        runs.select("id", "text_hash", F.explode(sent).alias("run"))
        .select("id", "text_hash", "run.*")
        .join(windows.select("print").distinct(), "print", "left_semi")
        .groupBy("id", "text_hash")
        .agg(F.collect_set(F.struct("first", "last", "n")).alias("runs")),
        "fingerprint-hits",
    )
    of_runs = found.select(F.col("id").alias("found_id"), F.col("text_hash").alias("found_hash"), "runs")
    same = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    candidates = _words(
        source.join(of_runs, same).dropDuplicates(["id", "text_hash"])
    ).select(
        "id",
        "text_hash",
        F.explode(
            F.expr("""
                flatten(transform(runs, r -> transform(sequence(r.first, r.last), i -> struct(
                    i as first, i + r.n - 1 as last, concat_ws(' ', slice(words, i, r.n)) as window))))
            """)
        ).alias("at"),
    )
    covered = """
        aggregate(spans, struct(0L as n, 0 as reached), (a, s) -> struct(
            a.n + greatest(0, s.last - greatest(s.first - 1, a.reached)) as n,
            greatest(a.reached, s.last) as reached), a -> a.n)
    """
    return (
        candidates.select("id", "text_hash", "at.*")
        .join(windows.select("window", "items"), "window")
        .groupBy("id", "text_hash")
        .agg(
            F.sort_array(F.collect_set(F.struct("first", "last"))).alias("spans"),
            F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        )
        .select("id", "text_hash", "spans", F.expr(covered).alias("n_hit"), "items")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold no benchmark window, with their own columns."""
    hits = benchmark_hits(docs, items, doc_id, text)
    found, hashed = free_name(docs, "hit_id"), free_name(docs, "hit_hash")
    hits = hits.select(F.col("id").alias(found), F.col("text_hash").alias(hashed))
    same = F.col(f"`{doc_id}`").eqNullSafe(F.col(found)) & (
        F.xxhash64(F.col(f"`{text}`")) == F.col(hashed)
    )
    return docs.join(hits, same, "left_anti")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document: its words, those in benchmark passages, and the items found."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    hits = benchmark_hits(docs, table(spark, base_dir, "benchmark"))
    counted = docs.select(
        "doc_id",
        F.xxhash64("text").alias("hashed"),
        # One letter case is enough to count words.
        F.expr(r"coalesce(regexp_count(text, '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+'), 0)")
        .cast("long")
        .alias("n_words"),
    )
    listed = F.coalesce(F.array_sort(F.transform("items", lambda i: i.cast("string"))), F.array())
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("hashed") == F.col("text_hash"))
    return counted.join(hits, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", listed).cast("binary"), 256).alias("items_sha256"),
        F.col("id").isNotNull().alias("contaminated"),
    )
