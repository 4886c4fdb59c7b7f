"""Token files in training order: shuffled over the whole corpus, read in sequence.

Documents are tokenised, joined and cut into sequences of one length.  A
keyed Feistel permutation gives every sequence its slot in the training
order: it maps 0 .. N-1 onto itself one to one, with nothing to store or
sort globally; values that fall outside are permuted again until they fall
inside.  Each range of slots is one partition and one file of records of
fixed size, so a training run reads files from start to end, and can go on
after any slot by a seek.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.stored import stored, table
from carepulse.llm.token_ids import ByteLevelEncoder, read_tokenizer
from carepulse.workspace import job_dir, ship_package

SEQUENCE_LENGTH = 1024
SEQUENCES_PER_SHARD = 1 << 14
ORDER_KEY = 20_240_101
END_OF_TEXT = 50_256
#: Of sequences in the shuffle.
COMPRESSION_LEVEL = 9
_ROUNDS = 4


def training_slots(numbers: np.ndarray, total: int, key: int = ORDER_KEY) -> np.ndarray:
    """The slots of sequences ``numbers`` (0 to ``total`` - 1) in the order of ``key``."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    slots = np.asarray(numbers, np.uint64).copy()
    outside = np.arange(len(slots))
    while len(outside):
        left, right = slots[outside] >> half, slots[outside] & mask
        for turn in range(_ROUNDS):
            mixed = right + np.uint64((key * _ROUNDS + turn) % (1 << 63))
            for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
                mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(factor)
            left, right = right, left ^ ((mixed >> np.uint64(31)) & mask)
        slots[outside] = left << half | right
        outside = outside[slots[outside] >= total]
    return slots.astype(np.int64)


def token_sequences(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    tokenizer: str | None = None,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """(``task``, ``number``, ``doc_ids``, ``n_tokens``, ``tokens``) per sequence.

    Every text is followed by the end-of-text id; a null text is only that.
    Each task's last sequence is filled up with end-of-text ids, which
    ``n_tokens`` does not count.  ``tokens`` has unsigned 16-bit integers.
    """
    ship_package(docs.sparkSession)
    spec = read_tokenizer(tokenizer)
    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = ByteLevelEncoder(spec)
        task, number = TaskContext.get().partitionId(), 0
        rest, ids = np.zeros(0, "<u2"), []

        def frame(done: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(done, columns=["task", "number", "doc_ids", "n_tokens", "tokens"])

        for batch in batches:
            done = []
            for key, value in zip(batch["id"], batch["text"], strict=True):
                rest = np.concatenate([rest, encode(value or ""), [END_OF_TEXT]]).astype("<u2")
                ids.append(key)
                whole = len(rest) // length
                for i in range(whole):
                    part = rest[i * length : (i + 1) * length]
                    done.append((task, number, ids, length, part.tobytes()))
                    number, ids = number + 1, [key]
                rest = rest[whole * length :]
                if not len(rest):
                    ids = []
                if len(done) >= 1000:
                    yield frame(done)
                    done = []
            yield frame(done)
        if len(rest):
            full = np.pad(rest, (0, length - len(rest)), constant_values=END_OF_TEXT)
            yield frame([(task, number, ids, len(rest), full.astype("<u2").tobytes())])

    return rows.mapInPandas(
        cut, f"task int, number long, doc_ids array<{id_type}>, n_tokens int, tokens binary"
    )


def write_shards(
    sequences: DataFrame,
    folder: str,
    key: int = ORDER_KEY,
    per_shard: int = SEQUENCES_PER_SHARD,
) -> DataFrame:
    """Write ``token_sequences`` to ``folder`` in training order; return their places.

    Columns: ``slot``, ``shard``, ``record`` (place in the shard),
    ``doc_ids`` and ``n_tokens``.  Shard ``s`` is the file ``s.tokens``.  A
    file appears under its name only when it is complete, and a task that
    runs again writes the same bytes.
    """
    sequences = stored(sequences, "token-sequences", level=COMPRESSION_LEVEL)
    # One row per task, which the driver knows anyway.
    counts = sorted(map(tuple, sequences.groupBy("task").count().collect()))
    firsts = accumulate((n for _, n in counts), initial=0)
    bases = {task: first for (task, _), first in zip(counts, firsts, strict=False)}
    total = sum(n for _, n in counts)

    @F.pandas_udf("long")
    def slot(tasks: pd.Series, numbers: pd.Series) -> pd.Series:
        numbers = tasks.map(bases).to_numpy(np.int64) + numbers.to_numpy()
        return pd.Series(training_slots(numbers, total, key))

    @F.pandas_udf("binary")
    def squeezed(tokens: pd.Series) -> pd.Series:
        return tokens.map(zstandard.ZstdCompressor(level=COMPRESSION_LEVEL).compress)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Write the partition's shards one after the other."""
        system, root = fs.FileSystem.from_uri(folder)
        expand = zstandard.ZstdDecompressor().decompress
        shard, out, part = None, None, ""

        def finish() -> None:
            if out is not None:
                out.close()
                system.move(part, f"{root}/{shard}.tokens")

        for batch in batches:
            for number, rows in batch.groupby(batch["slot"] // per_shard):
                if number != shard:
                    finish()
                    shard, part = number, f"{root}/{number}.{uuid.uuid4().hex}"
                    out = system.open_output_stream(part)
                for tokens in rows["tokens"]:
                    out.write(expand(tokens))
        finish()
        yield pd.DataFrame({"slot": pd.Series(dtype="int64")})

    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    placed = sequences.withColumn("slot", slot("task", "number"))
    shard = F.floor(F.col("slot") / per_shard)
    (
        placed.select("slot", squeezed("tokens").alias("tokens"))
        .repartitionById(max(1, -(-total // per_shard)), shard.cast("int"))
        .sortWithinPartitions("slot")
        .mapInPandas(write, "slot long")
        .write.format("noop")
        .mode("overwrite")
        .save()
    )
    record = F.pmod("slot", F.lit(per_shard))
    return placed.select("slot", shard.alias("shard"), record.alias("record"), "doc_ids", "n_tokens")


def read_sequences(
    folder: str,
    first_slot: int = 0,
    length: int = SEQUENCE_LENGTH,
    per_shard: int = SEQUENCES_PER_SHARD,
) -> Iterator[np.ndarray]:
    """The sequences from ``first_slot`` on, in training order."""
    system, root = fs.FileSystem.from_uri(folder)
    shard, record = divmod(first_slot, per_shard)
    while system.get_file_info(f"{root}/{shard}.tokens").type == fs.FileType.File:
        with system.open_input_file(f"{root}/{shard}.tokens") as file:
            file.seek(record * length * 2)
            while data := file.read(length * 2):
                yield np.frombuffer(data, "<u2")
        shard, record = shard + 1, 0


def document_token_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token shards; return each sequence's place and documents."""
    folder = os.path.join(job_dir(spark, "token-shards"), "shards")
    places = write_shards(token_sequences(table(spark, base_dir, "documents")), folder)
    return places.withColumn("path", F.concat(F.lit(folder + "/"), "shard", F.lit(".tokens")))
