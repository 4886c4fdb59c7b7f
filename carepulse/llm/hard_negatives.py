"""Hard negatives: rows of another label that score nearly as high as a positive.

Scores are inner products of whole-number vectors.  They are computed by
matrix products in single precision, which are exact only for small numbers.
So the vectors are taken modulo several small primes, one product is made
for each, and the Chinese remainder theorem gives the exact signed score.

Anchors are taken in blocks of bounded size, each of which meets all rows:
once to find the anchors' positives, once to find the negatives in the
window that each positive's score opens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.stored import stored, table
from carepulse.workspace import job_dir, ship_package

POSITIVES = 5
NEGATIVES = 3
#: A negative's score lies between these shares of the positive's, in percent.
WINDOW_PERCENT = (50, 95)
#: Anchors that meet all rows at a time.  Their vectors and positives pass through the driver.
ANCHOR_BLOCK = 8192

_SCORES_AT_ONCE = 1 << 21
_NEGATIVE_COLUMNS = ["anchor", "positive", "positive_score", "id", "score"]
_NO_SCORE = np.iinfo(np.int64).min


def moduli(dimensions: int, largest_score: int) -> list[int]:
    """Odd primes, so small that single precision adds the products exactly.

    Remainders lie within half a prime of 0, and whole numbers are exact up
    to 2^24.  Together the primes tell apart all scores up to the largest.
    """
    if largest_score > 2**62:
        raise ValueError("the vectors are so long that their scores may exceed 64 bits")
    limit = int(2 * (2**24 / max(dimensions, 1)) ** 0.5)
    found, product = [], 1
    for n in range(limit, 2, -1):
        if all(n % k for k in range(2, int(n**0.5) + 1)):
            found.append(n)
            product *= n
            if product > 2 * largest_score + 1:
                return found
    raise ValueError(f"{dimensions} dimensions are too many for exact products")


class ResidueMatrix:
    """Whole-number vectors as one single-precision matrix per prime."""

    def __init__(self, vectors: np.ndarray, primes: list[int]):
        self.primes = primes
        self.parts = [(vectors - p * np.rint(vectors / p)).astype(np.float32) for p in primes]

    def __getitem__(self, rows: slice | np.ndarray) -> ResidueMatrix:
        part = object.__new__(ResidueMatrix)
        part.primes, part.parts = self.primes, [m[rows] for m in self.parts]
        return part

    def scores(self, other: ResidueMatrix) -> np.ndarray:
        """Exact inner products of all rows of both, by mixed-radix digits around 0."""
        total, digits = None, []
        for k, p in enumerate(self.primes):
            digit = (self.parts[k] @ other.parts[k].T).astype(np.int64)
            weight = 1
            for q, earlier in zip(self.primes, digits, strict=False):
                digit -= earlier * (weight % p)
                weight *= q
            digit = (digit % p) * pow(weight, -1, p) % p
            digit[digit > p // 2] -= p
            digits.append(digit)
            total = digit.copy() if total is None else total + digit * np.int64(weight)
        return total


def best(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, n: int) -> Iterator[tuple]:
    """(line, id, score) of the ``n`` highest allowed scores per line; equal ones by smaller id.

    ``ids`` ascend along the columns.
    """
    left = np.where(allowed, scores, _NO_SCORE)
    lines = np.arange(len(left))
    for _ in range(min(n, left.shape[1])):
        at = left.argmax(axis=1)
        top = left[lines, at]
        found = top > _NO_SCORE
        if not found.any():
            return
        yield lines[found], ids[at[found]], top[found]
        left[lines, at] = _NO_SCORE


def _matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """One line per vector; short ones end with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    filled = np.zeros((len(vectors), dimensions))
    filled[np.arange(dimensions) < lengths[:, None]] = vectors.flatten().to_numpy()
    return filled


class Block:
    """Anchors with their ids and labels, compared with batches of rows."""

    def __init__(self, anchors: pa.Table, dimensions: int, primes: list[int]):
        anchors = anchors.combine_chunks()
        self.ids, self.labels = (anchors[c].to_numpy() for c in ("id", "label"))
        self.dimensions, self.primes = dimensions, primes
        vectors = pa.concat_arrays(anchors["vector"].chunks) if len(anchors) else pa.array([], pa.list_(pa.int64()))
        self.vectors = ResidueMatrix(_matrix(vectors, dimensions), primes)

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """(anchors, scores, whether labels are equal, row ids), tile by tile; row ids ascend."""
        for batch in batches:
            batch = batch.take(np.argsort(batch["id"].to_numpy(), kind="stable"))
            ids, labels = batch["id"].to_numpy(), batch["label"].to_numpy()
            rows = ResidueMatrix(_matrix(batch["vector"], self.dimensions), self.primes)
            tile = max(1, _SCORES_AT_ONCE // max(len(ids), 1))
            for start in range(0, len(self.ids), tile):
                part = slice(start, start + tile)
                same = self.labels[part, None] == labels
                yield part, self.vectors[part].scores(rows), same, ids


def _highest(scored: DataFrame, keys: list[str], n: int) -> DataFrame:
    """The first ``n`` rows per key by score, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def _positives(rows: DataFrame, block: Block, n: int) -> DataFrame:
    """(``anchor``, ``id``, ``score``, ``rank``): each anchor's best rows of its label."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores, same, ids in block.compare(batches):
            anchors = block.ids[part]
            for lines, found, score in best(scores, same & (anchors[:, None] != ids), ids, n):
                yield pa.RecordBatch.from_arrays([anchors[lines], found, score], ["anchor", "id", "score"])

    return _highest(rows.mapInArrow(search, "anchor long, id long, score long"), ["anchor"], n)


def _negatives(
    rows: DataFrame, block: Block, positives: pa.Table, n: int, window: tuple[int, int]
) -> DataFrame:
    """Each positive's best rows of another label whose score lies in its window."""
    line, slot = np.searchsorted(block.ids, positives["anchor"].to_numpy()), positives["rank"].to_numpy() - 1
    shape = slot.max(initial=-1) + 1, len(block.ids)
    # Without a positive the window is empty.
    positive, at, low, high = (np.full(shape, x) for x in (0, 0, 1, 0))
    score = positives["score"].to_numpy()
    positive[slot, line], at[slot, line] = positives["id"].to_numpy(), score
    # Shares of whole hundreds and of the rest, so that no product overflows.
    hundreds, rest = np.divmod(score, 100)
    low[slot, line] = window[0] * hundreds - (-window[0] * rest // 100)
    high[slot, line] = window[1] * hundreds + window[1] * rest // 100

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores, same, ids in block.compare(batches):
            for k in range(shape[0]):
                inside = (scores >= low[k, part, None]) & (scores <= high[k, part, None]) & ~same
                for lines, found, score in best(scores, inside, ids, n):
                    own = (x[part][lines] for x in (block.ids, positive[k], at[k]))
                    yield pa.RecordBatch.from_arrays([*own, found, score], _NEGATIVE_COLUMNS)

    found = rows.mapInArrow(search, ", ".join(f"{c} long" for c in _NEGATIVE_COLUMNS))
    return _highest(found, ["anchor", "positive"], n)


def hard_negatives(
    rows: DataFrame,
    anchor: Column,
    vec_id: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    scale: int = 256,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW_PERCENT,
) -> DataFrame:
    """For each anchor and positive, the best-scoring rows of another label in the window.

    ``anchor`` tells which rows are anchors.  A component counts as
    ``scale`` times its value, rounded down.  Rows with a null id, label or
    vector and those with a null or non-finite component take no part.  Of
    rows that repeat an id, the one with the smallest label and vector does.
    Short vectors end with zeros.  Squared lengths beyond 2^62, whose scores
    are no longs, are an error.
    """
    spark = rows.sparkSession
    ship_package(spark)
    values = F.col(f"`{vector}`")
    finite = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform(values, lambda x: F.floor(scale * x.cast("double")))
    usable = (
        rows.filter(F.col(f"`{vec_id}`").isNotNull() & F.col(f"`{label}`").isNotNull() & finite)
        .select(
            F.col(f"`{vec_id}`").cast("long").alias("id"),
            F.struct(F.col(f"`{label}`").alias("label"), whole.alias("vector"), anchor.alias("anchor")).alias("row"),
        )
        .groupBy("id")
        .agg(F.min("row").alias("row"))
        .select("id", "row.*")
    )
    # Every row costs as much as there are anchors, so even a small table is spread over all cores.
    n_rows, cores = rows.count(), spark.sparkContext.defaultParallelism
    tasks = min(n_rows // 1024, max(n_rows // 65536, 3 * cores)) + 1
    usable = stored(usable.repartition(tasks), "vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    dimensions, longest, n_anchors = usable.agg(
        F.max(F.size("vector")), F.max(squares), F.count_if("anchor")
    ).first()
    primes = moduli(dimensions or 0, int(longest or 0))

    folder = os.path.join(job_dir(spark, "hard-negatives"), "block")
    blocks = n_anchors // ANCHOR_BLOCK + 1
    for n in range(blocks):
        anchors = usable.filter(F.col("anchor") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == n))
        block = Block(anchors.select("id", "label", "vector").orderBy("id").toArrow(), dimensions or 0, primes)
        found = _positives(usable, block, positives).toArrow()
        _negatives(usable, block, found, negatives, window).write.parquet(f"{folder}={n}")
    schema = ", ".join(f"{c} long" for c in _NEGATIVE_COLUMNS) + ", rank int"
    return spark.read.schema(schema).parquet(*(f"{folder}={n}" for n in range(blocks))).select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def embedding_hard_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding, among all embeddings.

    Every seventh row gets the next of the ten labels first, so that labels
    and vectors disagree in places, as they do in practice.
    """
    relabelled = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = table(spark, base_dir, "embeddings").withColumn("label", relabelled)
    return hard_negatives(rows, anchor=F.col("vec_id") % 50 == 0)
