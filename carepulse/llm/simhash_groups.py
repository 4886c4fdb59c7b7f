"""Near-duplicate documents: SimHash fingerprints a few bits apart, grouped.

Two 64-bit fingerprints at most ``2 r`` bits apart have a fingerprint within
``r`` bits of both.  So each distinct fingerprint emits every variant within
``r`` bits (65 for ``r`` = 1), and fingerprints that meet at a variant are
linked after their distance is checked.  No pair is missed, and a variant
can only be reached by the 65 fingerprints around it, however many documents
there are.  Copies share a fingerprint and are one node of the graph.

Groups are the connected components of the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.stored import free_name, stored, table
from carepulse.workspace import prepare_workers

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's fingerprint, as a signed 64-bit integer.

    Words are runs without ASCII white space, A-Z lower-cased.  A bit is set
    if it is set in more than half of the shingles' hashes.  A text shorter
    than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    else:
        shingles = [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), np.uint64)
    votes = np.zeros(64, np.int64)
    # In blocks, so that a very long text needs no more memory.
    for start in range(0, len(hashes), 1 << 14):
        block = hashes[start : start + (1 << 14)]
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += np.add.reduce(bits, axis=0, dtype=np.uint16)
    fingerprint = np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)
    return int(fingerprint[0])


def with_fingerprints(docs: DataFrame, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """Add each text's SimHash as the long column ``into``."""
    prepare_workers(docs.sparkSession)

    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t) for t in texts], dtype="int64")

    return docs.withColumn(into, of_texts(F.col(f"`{text}`")))


def variant_masks(radius: int) -> list[int]:
    """Signed 64-bit masks with at most ``radius`` bits set."""
    masks = [
        reduce(lambda mask, bit: mask | 1 << bit, bits, 0)
        for n in range(radius + 1)
        for bits in combinations(range(64), n)
    ]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (``a`` > ``b``) that connect all fingerprints within ``max_distance`` bits.

    ``fingerprints`` has one distinct, non-null long column.  For an even
    distance all fingerprints that meet at a variant are within it of each
    other, and a link from each to the smallest connects them.  For an odd
    one the pairs at a variant are checked one by one.
    """
    (name,) = fingerprints.columns
    # Each one becomes many rows, so that even a small table is spread over all cores.
    cores = fingerprints.sparkSession.sparkContext.defaultParallelism
    fingerprints = fingerprints.repartition(max(2 * cores, fingerprints.count() // 100_000))
    masks = F.array(*(F.lit(m).cast("long") for m in variant_masks((max_distance + 1) // 2)))
    met = (
        fingerprints.select(F.col(name).alias("a"), F.explode(masks).alias("mask"))
        .groupBy(F.col("a").bitwiseXOR(F.col("mask")).alias("variant"))
        .agg(F.min("a").alias("least"), F.max("a").alias("most"), F.collect_list("a").alias("all"))
        .filter("least < most")
    )
    if max_distance % 2 == 0:
        pairs = met.select(F.explode("all").alias("a"), F.col("least").alias("b"))
    else:
        pairs = met.select(F.explode("all").alias("a"), "all").select("a", F.explode("all").alias("b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return pairs.filter((F.col("a") > F.col("b")) & close).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of the links (``a``, ``b``).

    Each round links every node's larger neighbours to its smallest, then
    each node and its smaller neighbours to the smallest of those, until
    every node is linked to its root alone.  The number of rounds grows
    with the logarithm of the longest chain.  Only minima are gathered per
    node, never its neighbours, and the links stay in shared storage.
    """
    edges, before = stored(edges.select("a", "b"), "links"), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _linked_to_least(both, F.least("node", F.min("b"))).filter("b > m")
        larger = stored(larger.select(F.col("b").alias("a"), F.col("m").alias("b")), "links")
        smaller = _linked_to_least(larger, F.min("b"))
        edges = stored(
            smaller.select(F.explode(F.array("node", "b")).alias("a"), F.col("m").alias("b"))
            .filter("a > b")
            .distinct(),
            "links",
        )
        # Two equal states in a row mean that every link leads to a root.
        state = edges.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def _linked_to_least(edges: DataFrame, least: Column) -> DataFrame:
    """(``node``, ``b``, ``m``): each neighbour ``b`` with its node's minimum ``m``.

    The minima are stored first.  The join then shuffles both sides itself,
    and adaptive execution can split a node that has very many neighbours.
    """
    nodes = edges.withColumnRenamed("a", "node")
    minima = stored(nodes.groupBy("node").agg(least.alias("m")), "minima")
    return nodes.join(minima, "node")


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Per row of ``docs``: its id, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id in the group.  Null and empty texts
    have fingerprint 0 and are linked like any other.  Rows with a null id
    get their group's id too, or null if no row of the group has one.
    """
    prints = stored(
        with_fingerprints(
            docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
        ).drop("text"),
        "fingerprints",
    )
    return prints.join(_first_of_groups(prints, F.col("id"), max_distance), "fingerprint").select(
        F.col("id").alias(doc_id), "fingerprint", F.col("first").alias("component_id")
    )


def _first_of_groups(prints: DataFrame, order: Column, max_distance: int) -> DataFrame:
    """(``fingerprint``, ``first``): the least value of ``order`` in the fingerprint's group."""
    distinct = stored(
        prints.groupBy("fingerprint").agg(F.min(order).alias("first")), "distinct-fingerprints"
    )
    roots = components(links(distinct.select("fingerprint"), max_distance))
    grouped = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    first = grouped.groupBy("root").agg(F.min("first").alias("first"))
    return grouped.select("fingerprint", "root").join(first, "root").select("fingerprint", "first")


def keep_one_per_group(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row of each group, with its own columns: that with the smallest id.

    Of rows that share this id, any one stays.  A row with a null id stays
    only if all ids of its group are null.
    """
    row, into = free_name(docs, "row_number"), free_name(docs, "fingerprint")
    rows = with_fingerprints(docs, text, into).withColumn(row, F.monotonically_increasing_id())
    # Stored, a row keeps its number.
    rows = stored(rows, "numbered-documents")
    order = F.struct(F.col(f"`{doc_id}`").isNull().alias("no_id"), F.col(f"`{doc_id}`").alias("id"), row)
    prints = rows.select(F.col(into).alias("fingerprint"), order.alias("order"))
    kept = _first_of_groups(prints, F.col("order"), max_distance).select(f"first.{row}").distinct()
    return rows.join(kept, row, "left_semi").select(*(f"`{c}`" for c in docs.columns))


def simhash_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint (hexadecimal) and group of every document."""
    groups = near_duplicate_groups(table(spark, base_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")
