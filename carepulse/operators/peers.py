"""Peer groups: for each provider, those that treat the most similar diseases.

A provider's case mix says in how many months each disease was among its
most frequent ones.  Peers have the most similar mix, by cosine.

Comparing all pairs would grow with the square of the providers, and an
index by disease would too, as some diseases are treated nearly everywhere.
So providers are put in line by their main diseases, and each one is compared
with its neighbours in line.  That is done several times, each time with
another order of the diseases.  The few that meet less than ten peers there
are compared with every provider that shares a disease with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.operators.diseases import case_mixes
from carepulse.sources.csv import with_row_index
from carepulse.tables import read_table
from carepulse.workspace import job_dir, ship_package

PEERS = 10
#: Places in line per provider, each by another order of its diseases.
PLACES = 16
#: A provider is compared with its own block of the line and those beside it.
BLOCK = 1024
_LINE_DISEASES = 6


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def _vectors(mixes: DataFrame) -> DataFrame:
    """(``no``, ``ykiho``, ``mix``): numbered providers, each with its diseases and their months."""
    mix = F.collect_list(F.struct("disease", "months")).alias("mix")
    return mixes.groupBy("ykiho").agg(mix).select(F.monotonically_increasing_id().alias("no"), "ykiho", "mix")


def _coded(vectors: DataFrame, names: DataFrame) -> DataFrame:
    """The vectors with each disease's ``code`` from ``names`` beside its name."""
    mix = F.collect_list(F.struct("disease", *(F.col(c).cast("int").alias(c) for c in ("code", "months")))).alias("mix")
    return vectors.select("no", F.inline("mix")).join(names, "disease").groupBy("no").agg(mix)


def _in_line(vectors: DataFrame, places: int, block: int) -> DataFrame:
    """Every provider at each of its places, in line within large partitions.

    A place is given by the provider's first diseases in an order drawn for
    the place, in which those of many months tend to come first.  The draw
    is the same for all providers, so similar mixes get similar places.
    As each provider goes to many places, only codes of its diseases do.
    """

    def drawn(entry: Column) -> Column:
        chance = (F.pmod(F.xxhash64(entry["disease"], "draw"), F.lit(1 << 30)) + 1) / (1 << 30)
        return F.struct((-F.log(chance) / entry["months"]).alias("late"), entry["code"].alias("code"))

    first = F.slice(F.array_sort(F.transform("mix", drawn)), 1, _LINE_DISEASES)["code"]
    placed = vectors.select("*", F.explode(F.sequence(F.lit(1), F.lit(places))).alias("draw")).select(
        "draw",
        first.alias("first"),
        "no",
        F.col("mix.code").alias("diseases"),
        F.col("mix.months").alias("months"),
    )
    partitions = vectors.count() * places // (32 * block) + 1
    # The number parts equal places, so that no partition outgrows the others.
    line = ["draw", "first", "no"]
    return placed.repartitionByRange(partitions, *line).sortWithinPartitions(*line).drop("draw", "first")


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The partition's rows, ``size`` at a time."""
    rows = None
    for batch in batches:
        new = pa.Table.from_batches([batch])
        rows = new if rows is None else pa.concat_tables([rows, new])
        while len(rows) > size:
            yield rows.slice(0, size)
            rows = rows.slice(size)
    if rows is not None:
        yield rows


def _similarities(rows: pa.Table, n: int) -> np.ndarray:
    """Cosine of the first ``n`` mixes with all of them, computed from whole numbers."""
    names = rows["diseases"].combine_chunks()
    columns = names.flatten().dictionary_encode()
    months = np.zeros((len(rows), len(columns.dictionary)))
    lines = np.repeat(np.arange(len(rows)), names.value_lengths())
    months[lines, columns.indices] = rows["months"].combine_chunks().flatten()
    squares = (months**2).sum(axis=1)
    return (months[:n] @ months.T) / np.sqrt(squares[:n, None] * squares)


def _neighbours(line: DataFrame, peers: int, block: int) -> DataFrame:
    """(``no``, ``peer``, ``similarity``): each place's best in its block and the two beside it."""

    def best(here: pa.Table, beside: list[pa.Table]) -> pa.RecordBatch:
        own = len(np.unique(here["no"]))
        rows = pa.concat_tables([here, *beside])
        # A provider can have several places here; its first one is enough.
        _, first = np.unique(rows["no"], return_index=True)
        rows = rows.take(np.sort(first))
        found = _similarities(rows, own)
        np.fill_diagonal(found, 0)
        k = min(peers, len(rows))
        at = np.argpartition(-found, k - 1, axis=1)[:, :k].ravel()
        lines = np.repeat(np.arange(own), k)
        shared = found[lines, at] > 0
        lines, at = lines[shared], at[shared]
        no = rows["no"].to_numpy()
        return pa.RecordBatch.from_arrays([no[lines], no[at], found[lines, at]], ["no", "peer", "similarity"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, here = [], None
        for after in _blocks(batches, block):
            if here is not None:
                yield best(here, [*before, after])
                before = [here]
            here = after
        if here is not None:
            yield best(here, before)

    return line.mapInArrow(compare, "no long, peer long, similarity double")


def _all_sharing(vectors: DataFrame, of: DataFrame) -> DataFrame:
    """The same for every provider that shares a disease with one in ``of``, by its number."""
    entries = vectors.select("no", F.inline("mix"))
    squares = entries.groupBy("no").agg(F.sum(F.col("months") * F.col("months")).alias("squares"))
    own = entries.join(of.select("no"), "no").select("no", "disease", F.col("months").alias("own"))
    others = entries.withColumnRenamed("no", "peer")
    products = (
        own.join(others, "disease")
        .filter("no != peer")
        .groupBy("no", "peer")
        .agg(F.sum(F.col("own") * F.col("months")).alias("product"))
    )
    return (
        products.join(squares, "no")
        .join(squares.select(F.col("no").alias("peer"), F.col("squares").alias("others")), "peer")
        .select("no", "peer", (F.col("product") / F.sqrt(F.col("squares") * F.col("others"))).alias("similarity"))
    )


def peer_groups(
    mixes: DataFrame, peers: int = PEERS, places: int = PLACES, block: int = BLOCK
) -> DataFrame:
    """(``ykiho``, ``rank``, ``peer``, ``similarity``): each provider's ``peers`` most similar ones.

    ``mixes`` is what ``diseases.case_mixes`` returns.  The similarity is exact; now
    and then a slightly better peer is missed.  Only providers that share a
    disease are peers, so that a provider can have fewer, or none.
    """
    spark = mixes.sparkSession
    ship_package(spark)
    folder = job_dir(spark, "peer-groups")
    vectors = _stored(_vectors(mixes), folder, "vectors")
    # Codes in the order of the names.
    names = with_row_index(vectors.select(F.explode("mix.disease").alias("disease")).distinct(), "disease", "code")
    coded = _stored(_coded(vectors, _stored(names, folder, "names")), folder, "coded")
    near = _neighbours(_in_line(coded, places, block), peers, block)
    near = near.groupBy("no", "peer").agg(F.max("similarity").alias("similarity"))
    by_similarity = Window.partitionBy("no").orderBy(F.desc("similarity"), "peer")

    def ranked(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(by_similarity)).filter(F.col("rank") <= peers)

    near = _stored(ranked(near), folder, "near")
    full = near.filter(F.col("rank") == peers).select("no")
    few = _stored(vectors.select("no").join(full, "no", "left_anti"), folder, "few")
    found = near.join(full, "no", "left_semi").unionByName(ranked(_all_sharing(vectors, few)))
    ids = vectors.select("no", "ykiho")
    return (
        found.join(ids, "no")
        .join(ids.select(F.col("no").alias("peer"), F.col("ykiho").alias("peer_id")), "peer")
        .select("ykiho", "rank", F.col("peer_id").alias("peer"), "similarity")
    )


def case_mix_peers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten providers with the most similar frequent diseases, for every provider."""
    return peer_groups(case_mixes(read_table(spark, base_dir, "top5_rows")))
