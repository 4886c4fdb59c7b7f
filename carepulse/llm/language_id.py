"""Language identification with string kernels.

Two texts are compared by the character n-grams of length 2 to 4 that both
contain, however often, relative to how many each has.  Some texts of every
language serve as landmarks (Nystroem's method): a text is described by its
kernel values with them, and one ridge regression per language separates
that language from the rest.  Both steps are matrix products over a batch.

N-grams are hashed to a fixed number of buckets, so a text of any length is
read whole into a bit vector of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.stored import table
from carepulse.workspace import ship_package

#: About so many texts of each language are learned from, whatever the corpus.
TEXTS_PER_LANGUAGE = 400
LANDMARKS = 128
UNDETERMINED = "und"

_BUCKETS = 1 << 15
_LENGTHS = (2, 3, 4)
_RIDGE = 1e-3
_BLOCK = 1 << 18


def ngrams(text: str) -> np.ndarray:
    """Which buckets the text's n-grams fall into, as booleans.

    Letters are lower-cased; other ASCII characters count as a space.
    """
    present = np.zeros(_BUCKETS, bool)
    codes = np.frombuffer((" " + text.lower() + " ").encode("utf-32-le", "surrogatepass"), "<u4")
    letter = (codes > 127) | ((codes >= ord("a")) & (codes <= ord("z")))
    codes = np.where(letter, codes, ord(" ")).astype(np.uint32)
    # In overlapping blocks, so that a very long text needs no more memory.
    for start in range(0, len(codes), _BLOCK):
        block = codes[start : start + _BLOCK + max(_LENGTHS) - 1]
        hashed = block
        for n in range(2, max(_LENGTHS) + 1):
            hashed = hashed[:-1] * np.uint32(0x01000193) + block[n - 1 :]
            if n in _LENGTHS:
                present[(hashed * np.uint32(0x9E3779B1)) >> np.uint32(17)] = True
    return present


@dataclass
class LanguageModel:
    """Landmarks (packed bits) and the regressions' coefficients on the kernel values."""

    languages: list[str]
    landmarks: np.ndarray
    coefficients: np.ndarray
    intercepts: np.ndarray

    def __post_init__(self) -> None:
        self._landmarks = np.unpackbits(self.landmarks, axis=1).astype(np.float32)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_landmarks"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.__post_init__()

    def scores(self, texts: list[str]) -> np.ndarray:
        """One row per text, one column per language; about 1 for the right one."""
        kernel = _kernel(np.array([ngrams(t) for t in texts], np.float32), self._landmarks)
        return kernel @ self.coefficients + self.intercepts


def _kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Shared n-grams over the geometric mean of both texts' n-grams."""
    norms = np.sqrt(np.outer(a.sum(axis=1), b.sum(axis=1)))
    return (a @ b.T) / np.maximum(norms, 1)


def fit(packed: np.ndarray, languages: list[str]) -> LanguageModel:
    """Learn from packed n-gram bits.  Landmarks are dealt evenly to the languages."""
    names = sorted(set(languages))
    labels = np.array([names.index(x) for x in languages])
    turn = pd.Series(labels).groupby(labels).cumcount().to_numpy()
    landmarks = packed[np.argsort(turn, kind="stable")[:LANDMARKS]]
    model = LanguageModel(names, landmarks, np.zeros(0), np.zeros(0))
    bits = (np.unpackbits(packed[i : i + 256], axis=1) for i in range(0, len(packed), 256))
    kernel = np.vstack([_kernel(x.astype(np.float32), model._landmarks) for x in bits]).astype(float)
    values, vectors = np.linalg.eigh(_kernel(model._landmarks, model._landmarks).astype(float))
    useful = values > 1e-6
    to_features = vectors[:, useful] / np.sqrt(values[useful])
    features = kernel @ to_features
    # Languages weigh the same, however many texts they have.
    weight = (1 / np.bincount(labels))[labels][:, None] / len(names)
    targets = np.eye(len(names))[labels]
    feature_mean, target_mean = (weight * features).sum(0), (weight * targets).sum(0)
    centred = features - feature_mean
    gram = centred.T @ (weight * centred) + _RIDGE * np.eye(centred.shape[1])
    solution = np.linalg.solve(gram, centred.T @ (weight * (targets - target_mean)))
    model.coefficients = (to_features @ solution).astype(np.float32)
    model.intercepts = (target_mean - feature_mean @ solution).astype(np.float32)
    return model


def learn(
    docs: DataFrame, lang: str = "lang", text: str = "text", per_language: int = TEXTS_PER_LANGUAGE
) -> LanguageModel | None:
    """Learn from about ``per_language`` random texts of each non-null language.

    Returns None if no text with a language has a letter.
    """
    ship_package(docs.sparkSession)
    named = docs.select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text"))
    named = named.filter("lang is not null and text is not null")
    counts = named.groupBy("lang").count()

    @F.pandas_udf("binary")
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([np.packbits(ngrams(t)).tobytes() for t in texts])

    # A text's hash, not its place in the table, decides whether it is drawn.
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) * F.col("count") < per_language * 1_000_000
    rows = (
        named.join(F.broadcast(counts), "lang")
        .filter(draw & F.col("text").rlike(r"\p{L}"))
        .select("lang", packed("text").alias("bits"), F.xxhash64("text").alias("order"))
        # Copies are drawn together; one of them is enough.
        .groupBy("lang", "order")
        .agg(F.min("bits").alias("bits"))
        .collect()
    )
    rows.sort(key=lambda r: (r.order, r.lang))
    if not rows:
        return None
    bits = np.vstack([np.frombuffer(r.bits, np.uint8) for r in rows])
    return fit(bits, [r.lang for r in rows])


def with_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1); columns of these names are replaced.

    A text that is null or has no letter gets ``und`` and 0, as does every
    text without a model.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0}, index=range(len(texts)))
            known = [i for i, t in enumerate(texts) if model and t and any(map(str.isalpha, t))]
            for at in range(0, len(known), 128):
                rows = known[at : at + 128]
                scores = model.scores([texts.iloc[i] for i in rows])
                out.loc[rows, "lang_pred"] = [model.languages[i] for i in scores.argmax(axis=1)]
                out.loc[rows, "score"] = scores.max(axis=1).clip(0, 1)
            yield out

    into = F.col("lang_pred")
    found = docs.drop("score").withColumn("lang_pred", predicted(F.col(f"`{text}`")))
    return found.withColumns({"score": into.score, "lang_pred": into.lang_pred})


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    ``held_out`` marks the other quarter, chosen by a checksum of the id.
    """
    docs = table(spark, base_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    )
    model = learn(docs.filter(~F.col("held_out")))
    return with_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")
