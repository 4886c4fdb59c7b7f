"""Documents as token sequences of a fixed length, with as few gaps as possible.

Lengths are whole numbers up to the sequence length, so the plan depends only
on how many pieces there are of each length.  Combinations that fill a
sequence exactly are found first: for every length its complement is looked
up among single lengths, pair sums and triple sums, and used as often as the
counts allow.  What no combination completes is packed best-fit.  The counts
have one row per length whatever the number of documents, so the plan is
made on the driver; pieces get their places in Spark.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from carepulse.llm.stored import free_name, stored, table
from carepulse.llm.token_ids import ByteLevelEncoder, read_tokenizer
from carepulse.workspace import prepare_workers

SEQUENCE_LENGTH = 1024
END_OF_TEXT = 2


def tokenized_pieces(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    tokenizer: str | None = None,
    end_id: int = END_OF_TEXT,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """(``doc_id``, ``piece``, ``start``, ``length``, ``ids``): tokenised documents.

    A document is its text's ids (none for a null text) and ``end_id``.  One
    longer than ``length`` is cut so that all pieces but the first are full.
    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    prepare_workers(docs.sparkSession)
    spec = read_tokenizer(tokenizer)
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = ByteLevelEncoder(spec)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                pieces = []
                part = batch.iloc[at : at + 1000]
                for key, value in zip(part["doc_id"], part["text"], strict=True):
                    ids = np.append(encode(value or ""), np.uint32(end_id)).astype("<u4")
                    first = len(ids) % length or length
                    starts = [0, *range(first, len(ids), length)]
                    for n, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                        pieces.append((key, n, a, b - a, ids[a:b].tobytes()))
                yield pd.DataFrame(pieces, columns=["doc_id", "piece", "start", "length", "ids"])

    return rows.mapInPandas(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids binary"
    )


Plan = list[tuple[tuple[int, ...], int]]


def packing_plan(counts: dict[int, int], capacity: int) -> Plan:
    """How to fill sequences: (lengths in one sequence, number of such sequences).

    ``counts`` has the number of pieces per length from 1 to ``capacity``.
    Every piece is used once.  The work depends on ``capacity`` alone.

    The longest pieces come first.  What a sequence still lacks is looked up
    among the sums of one, two and three lengths, and an exact match is used
    as often as its pieces last.  Best-fit places what is left in the end.
    """
    left = np.zeros(capacity + 1, np.int64)
    left[[*counts]] = [*counts.values()]
    plan: Plan = []

    def take(lengths: tuple[int, ...]) -> None:
        need = Counter(lengths)
        times = int(min(left[n] // k for n, k in need.items()))
        if times:
            plan.append((lengths, times))
            for n, k in need.items():
                left[n] -= k * times

    take((capacity,))
    for n in range(capacity - 1, (capacity - 1) // 2, -1):
        take((n, capacity - n))
    before = -1
    while before < len(plan):
        before = len(plan)
        pairs, first_of_pair = _sums(left, left)
        triples, first_of_triple = _sums(left, pairs)
        for n in range(capacity - 1, 0, -1):
            gap = capacity - n
            if left[n] and pairs[gap]:
                a = int(first_of_pair[gap])
                take((n, a, gap - a))
            if left[n] and triples[gap]:
                a = int(first_of_triple[gap])
                b = int(first_of_pair[gap - a])
                take((n, a, b, gap - a - b))
    return plan + _best_fit({n: int(c) for n, c in enumerate(left) if c}, capacity)


def _sums(left: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the sums of a length and another length or sum.

    Both arguments say how often each is there.  For every sum, the index has
    the combination that is there most often, so that rare lengths are left
    to fill other gaps: how often, and its first length.
    """
    times, first = np.zeros_like(left), np.zeros_like(left)
    for total in range(2, len(left)):
        both = np.minimum(left[total - 1 : 0 : -1], others[1:total])
        best = int(both.argmax())
        times[total], first[total] = both[best], total - 1 - best
    return times, first


def _best_fit(left: dict[int, int], capacity: int) -> Plan:
    """Longest pieces first, each into the fullest sequence that has room.

    Equal sequences are handled together, split when only some get a piece.
    """
    open_by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    gaps: list[int] = []

    def put(lengths: tuple[int, ...], times: int) -> None:
        gap = capacity - sum(lengths)
        if gap not in open_by_gap:
            open_by_gap[gap] = []
            insort(gaps, gap)
        open_by_gap[gap].append((lengths, times))

    for n in sorted(left, reverse=True):
        count = left[n]
        while count:
            at = bisect_left(gaps, n)
            if at == len(gaps):
                # New sequences, each with as many of these pieces as it holds.
                each = min(capacity // n, count)
                put((n,) * each, count // each)
                count %= each
                continue
            gap = gaps[at]
            lengths, times = open_by_gap[gap].pop()
            if not open_by_gap[gap]:
                del open_by_gap[gap], gaps[at]
            used = min(times, count)
            if times > used:
                put(lengths, times - used)
            put((*lengths, n), used)
            count -= used
    return [filled for group in open_by_gap.values() for filled in group]


def _places(plan: Plan) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, last rank, first sequence, offset) of the plan's pieces.

    The pieces of one length are numbered from 0 and dealt to the plan's
    sequences in order.
    """
    places, dealt, sequence = [], {}, 0
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            rank = dealt.get(n, 0)
            places.append((n, rank, rank + times - 1, sequence, offset))
            dealt[n] = rank + times
            offset += n
        sequence += times
    return places


def pack(pieces: DataFrame, length: str = "length", capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Sequences are numbered from 0 and filled from offset 0 without gaps
    between pieces.  All other columns are carried along; columns that
    already have these two names are replaced.  Repeated rows are pieces of
    their own.
    """
    pieces = pieces.drop("sequence_id", "offset")
    task, rank = free_name(pieces, "task"), free_name(pieces, "rank")
    schema = StructType([*pieces.schema, StructField(task, LongType()), StructField(rank, LongType())])

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Number the pieces of each length within the task."""
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = batch[length].to_numpy()
            ranks = seen[lengths] + batch.groupby(length).cumcount().to_numpy()
            seen += np.bincount(lengths, minlength=capacity + 1)
            yield batch.assign(**{task: TaskContext.get().partitionId(), rank: ranks})

    numbered = stored(pieces.mapInPandas(number, schema), "pieces")
    per_task = stored(
        numbered.groupBy(F.col(length).cast("long").alias("of_length"), F.col(task).alias("of_task"))
        .agg(F.count("*").alias("n")),
        "piece-counts",
    )
    counts = {r[0]: r[1] for r in per_task.groupBy("of_length").agg(F.sum("n")).collect()}
    earlier = Window.partitionBy("of_length").orderBy("of_task").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bases = per_task.withColumn("base", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    # One row per length and task, with the places that its pieces reach.
    # The plan's places are bounded by the capacity, not by the data.
    places = pieces.sparkSession.createDataFrame(
        _places(packing_plan(counts, capacity)),
        "of_length long, first long, last long, sequence long, offset long",
    )
    dealt = bases.join(F.broadcast(places), "of_length").filter(
        "first < base + n and last >= base"
    )
    at = F.col("base") + F.col(f"rows.{rank}")
    return (
        numbered.select(F.struct("*").alias("rows"))
        .join(
            dealt,
            (F.col("of_length") == F.col(f"rows.{length}"))
            & (F.col("of_task") == F.col(f"rows.{task}"))
            & at.between(F.col("first"), F.col("last")),
        )
        .select(
            *(F.col(f"rows.`{c}`") for c in pieces.columns),
            (F.col("sequence") + at - F.col("first")).alias("sequence_id"),
            "offset",
        )
    )


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces with their places, and a checksum of their ids."""
    pieces = tokenized_pieces(table(spark, base_dir, "documents"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
