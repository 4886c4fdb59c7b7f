"""Text quality on an ordered scale, learned from ratings.

Ratings give three grades: 0 for poor text, 1 for sound but toxic text, 2
for good text.  One weight per hashed text feature and two ordered
thresholds are learned together (a cumulative-link model), so that every
label above a grade teaches the same scale.  A document gets its expected
grade and the probability of the best grade, by which it is selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.stored import free_name, table
from carepulse.workspace import prepare_workers

#: At most so many rated documents are learned from, whatever the corpus.
MAX_RATED = 12_000
GRADES = 3
MIN_TAIL_PROBABILITY = 0.5

_BITS = 18
_ROUNDS = 100
_RATE = 0.1
_PENALTY = 5e-3
_MIN_TEXTS = 3
_EDGES = "".join(map(chr, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]))


def features(text: str | None) -> np.ndarray:
    """Hashed features present in the whole text, each once.

    They are its words without outer punctuation, the words' first four
    letters, that punctuation, capitals inside words, and whether the text
    repeats most of its words.
    """
    tokens = (text or "").split()
    distinct = set(tokens)
    found: set[int] = set()
    if tokens:
        found.add(_hashed("repeats" if len(tokens) > 2 * len(distinct) else "varied"))
    found.update(*map(_of_token, distinct))
    return np.fromiter(found, np.int32, len(found))


@lru_cache(1 << 15)
def _of_token(token: str) -> tuple[int, ...]:
    word = token.strip(_EDGES)
    lower = word.lower()
    found = [_hashed("w" + lower), _hashed("p" + lower[:4])]
    if len(word) < len(token):
        found.append(_hashed("e" + (token.replace(word, " ", 1) if word else token[:4])))
    if word[1:] != lower[1:]:
        found.append(_hashed("capitals"))
    return tuple(found)


def _hashed(feature: str) -> int:
    return xxhash.xxh32_intdigest(feature) >> (32 - _BITS)


@dataclass
class OrdinalModel:
    """Feature weights and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, text: str | None) -> np.ndarray:
        """Probability that the text's grade is above 0, above 1, and so on."""
        return _logistic(self.weights[features(text)].sum() - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(found: list[np.ndarray], grades: np.ndarray, n_grades: int = GRADES) -> OrdinalModel:
    """Maximum likelihood with a quadratic penalty, by Adam over all texts.

    Features seen in fewer than three texts get no weight.  The others are
    scaled by how much their frequency differs between grades, so that one
    telling word counts in a long text full of ordinary ones.
    """
    n, size = len(found), 1 << _BITS
    index = np.concatenate(found)
    text = np.repeat(np.arange(n, dtype=np.int32), [len(f) for f in found])
    common = np.bincount(index, minlength=size)[index] >= _MIN_TEXTS
    index, text = index[common], text[common]
    rows = np.arange(n)
    scale = _contrast(index, grades[text], grades, size, n_grades)
    # Weights first, thresholds after them, in one vector.
    values = np.concatenate([np.zeros(size), np.linspace(-2, -1, n_grades - 1)])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, _ROUNDS + 1):
        scores = np.bincount(text, (values[:size] * scale)[index], minlength=n)
        above = _logistic(scores[:, None] - values[size:])
        bounds = np.hstack([np.ones((n, 1)), above, np.zeros((n, 1))])
        likely = np.maximum(bounds[rows, grades] - bounds[rows, grades + 1], 1e-9)
        slope = bounds * (1 - bounds)
        # How the text's likelihood falls with its lower and its upper threshold.
        lower, upper = slope[rows, grades] / likely, slope[rows, grades + 1] / likely
        gradient = scale * np.bincount(index, (upper - lower)[text], minlength=size) / n
        at_thresholds = np.bincount(grades, lower, minlength=n_grades)[1:] - np.bincount(
            grades, upper, minlength=n_grades
        )[:-1]
        gradient = np.concatenate([gradient + _PENALTY * values[:size], at_thresholds / n])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        values -= _RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        values[size:].sort()
    return OrdinalModel((values[:size] * scale).astype(np.float32), values[size:])


def _contrast(
    index: np.ndarray, grade_of: np.ndarray, grades: np.ndarray, size: int, n_grades: int
) -> np.ndarray:
    """Per feature, the largest log ratio of its frequencies above and below a grade."""
    scale = np.zeros(size)
    for grade in range(1, n_grades):
        above, below = (
            (np.bincount(index[part], minlength=size) + 1) / (texts.sum() + 2)
            for part, texts in (
                (grade_of >= grade, grades >= grade), (grade_of < grade, grades < grade),
            )
        )
        scale = np.maximum(scale, np.abs(np.log(above / below)))
    return scale


def learn(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    max_rated: int = MAX_RATED,
) -> OrdinalModel | None:
    """Learn from the rated documents, or a random ``max_rated`` of them.

    ``labels`` has the document's id, ``quality`` and ``toxic`` (0 or 1);
    rows with nulls are not used.  Returns None if fewer than two grades
    are left.
    """
    prepare_workers(docs.sparkSession)
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)
    rated = (
        labels.dropna(subset=[doc_id, "quality", "toxic"])
        .select(F.col(doc_id).alias("id"), grade.alias("grade"))
        .orderBy(F.xxhash64("id"), "grade")
        .limit(max_rated)
    )

    @F.pandas_udf("binary")
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([features(t).tobytes() for t in texts])
        _of_token.cache_clear()

    texts = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    # max_rated bounds the broadcast rows and what reaches the driver.
    rows = texts.join(F.broadcast(rated), "id").select("grade", packed("text").alias("found")).collect()
    grades = np.array([r.grade for r in rows], dtype=np.int64)
    if len(set(grades)) < 2:
        return None
    return fit([np.frombuffer(r.found, np.int32) for r in rows], grades)


def with_grades(
    docs: DataFrame, model: OrdinalModel | None, text: str = "text", into: str = "quality"
) -> DataFrame:
    """Add the struct ``into``: ``expected_grade``, ``p_best`` and ``kept``.

    A null text counts as empty.  Without a model the two figures are null
    and every document is kept.
    """
    prepare_workers(docs.sparkSession)
    kind = "expected_grade double, p_best double"
    if model is None:
        scored = F.from_json(F.lit("{}"), kind)
    else:

        @F.pandas_udf(kind)
        def grades(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                above = np.array([model.above(t) for t in texts]).reshape(-1, len(model.thresholds))
                yield pd.DataFrame({"expected_grade": above.sum(axis=1), "p_best": above[:, -1]})
            # Spark goes on using the worker for other work.
            _of_token.cache_clear()

        scored = grades(F.col(f"`{text}`"))
    kept = F.coalesce(F.col(f"{into}.p_best") >= MIN_TAIL_PROBABILITY, F.lit(True))
    return docs.withColumn(into, scored).withColumn(into, F.col(into).withField("kept", kept))


def keep_good_documents(docs: DataFrame, rated: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents likely to have the best grade, with their own columns.

    The model is learned from the texts of ``rated``.
    """
    into = free_name(docs, "quality")
    graded = with_grades(docs, learn(rated, labels), into=into)
    return graded.filter(F.col(f"{into}.kept")).drop(into)


def document_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected grade, probability of the best grade and selection of every document."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    model = learn(docs, table(spark, base_dir, "labels"))
    return with_grades(docs, model).select("doc_id", "quality.*")
