"""Collocations, SentencePiece tokens and hard negatives against plain versions."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carepulse.llm import collocations, hard_negatives, piece_tokens

ENCODER = piece_tokens.PieceEncoder(piece_tokens.read_model())


def plain_collocations(docs, min_count, per_language=2000):
    """Count every phrase of every text in dictionaries."""
    counts, words_of = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    rows = []
    for lang, f in counts.items():
        found = []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        for phrase, a in candidates.items():
            inside = (
                any(longer[i : i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))
                and 100 * b >= 80 * a
                for longer, b in candidates.items()
                if len(longer) > len(phrase)
            )
            if any(inside):
                continue
            cuts = [(f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:per_language], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, words_of[lang], -score))
    return sorted(rows)


def random_docs(seed, n=120):
    """Made-up texts of few words, so that phrases repeat; with odd characters between them."""
    random = np.random.default_rng(seed)
    words = ["New", "york", "City", "É", "é", "x\xa0y", "of", "of", "the", "the", "the"]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", " ?"]
    docs = [
        ("".join(random.choice(words) + random.choice(gaps) for _ in range(random.integers(0, 60))), lang)
        for lang in random.choice(["en", "fr", None, "und"], n)
    ]
    return [*docs, (None, "en"), ("", "de"), *[("New York City of the", "en")] * 40]


@pytest.mark.parametrize("min_count, per_language", [(5, 2000), (30, 7)])
def test_collocations_equal_plain_counting(spark, monkeypatch, min_count, per_language):
    monkeypatch.setattr(collocations, "SCREEN_BITS", 1 << 20)
    docs = random_docs(min_count)
    frame = spark.createDataFrame([(t, x, 1) for t, x in docs], "text string, lang string, phrase int")
    frame = frame.repartition(5)
    found = collocations.collocations(frame, min_count=min_count, per_language=per_language)
    assert sorted(map(tuple, found.collect())) == plain_collocations(docs, min_count, per_language)


def test_phrases_around_a_rare_triple_stay_in_their_shard():
    """Both pairs of "a b c" are frequent, the triple is not; the texts are made up."""
    n_bits = 1 << 20
    texts = pa.array(["a b"] * 5 + ["b c"] * 5 + ["a b c"] + ["x a b c"])
    ((_, numbers, words),) = collocations._shards(pa.RecordBatch.from_pydict({"text": texts, "lang": ["en"] * 12}))
    hits = np.concatenate(list(collocations._shard_hits("en", numbers, words, n_bits)))
    bits = np.zeros(n_bits // 64, np.uint64)
    for bit in (hits >> 32)[hits & 0xFFFFFFFF >= 5]:
        bits[bit >> 6] |= np.uint64(1) << np.uint64(bit & 63)
    screen = collocations.Screen(collocations._word_hashes("en", words), n_bits, bits)
    found = {
        " ".join(words[int(numbers[at + k]) - 1].as_py() for k in range(n_words)): int(count)
        for n_words, first, counts in collocations.frequent_phrases(numbers, screen)
        for at, count in zip(first, counts, strict=True)
    }
    assert found == {"a": 7, "b": 12, "c": 7, "a b": 7, "b c": 7}


def test_collocations_of_nothing(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert collocations.collocations(docs).collect() == []


def test_collocation_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    rows = [("en", "", 10**18), ("en", "a", 9 * 10**17 + 1), ("en", "b", 8 * 10**17), ("en", "a b", 7 * 10**17)]
    counts = spark.createDataFrame(rows, "lang string, phrase string, n long")
    monkeypatch.setattr(collocations, "phrase_counts", lambda *args: counts)
    (row,) = collocations.collocations(spark.range(0)).collect()
    assert row.score == 2_000_000 * 7 * 10**17 // (17 * 10**17 + 1)


ODD_TEXTS = [
    "", " ", "  a  b ", "a ", "▁x", "▁▁ ▁", "a\tb\nc", "a\x00b", "ＡＢ ﬁ 　", "日本語 ‎", "x \U0001f600y",
    "<s> </s> <0x41> <unk>", "a" * 400, " " * 5000, "ab" * 3000, "it's " * 2000, None,
]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.characters(codec="utf-8"), st.sampled_from(" ▁.abcdeinrst"))), max_size=5))
def test_tokens_equal_the_sentencepiece_library(texts):
    assert ENCODER.encode(pa.array(texts, pa.string())).to_pylist() == ENCODER.library.encode(texts)


def test_tokens_come_back_as_text(spark):
    docs = spark.createDataFrame([(t, [1]) for t in ODD_TEXTS], "text string, tokens array<int>")
    rows = piece_tokens.with_tokens(docs, decoded="decoded").collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        assert row.tokens == ENCODER.library.encode(row.text or "", add_eos=True)
        assert row.decoded == ENCODER.library.decode(row.tokens)


def test_document_tokens_digests(spark, scratch_dir):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    for row in piece_tokens.document_tokens(spark, scratch_dir).collect():
        ids = ENCODER.library.encode(ODD_TEXTS[row.doc_id] or "", add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(ENCODER.library.decode(ids).encode()).hexdigest()


def plain_hard_negatives(rows):
    """Sort all rows for every anchor, with Python's whole numbers."""
    usable = {}
    for vec_id, vector, label in rows:
        if label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        label = (label + 1) % 10 if vec_id % 7 == 0 else label
        usable[vec_id] = label, [math.floor(256 * x) for x in vector]
    found = []
    for anchor in (v for v in usable if v % 50 == 0):
        label, vector = usable[anchor]
        scored = sorted(
            (-sum(map(int.__mul__, vector, other)), v, other_label)
            for v, (other_label, other) in usable.items()
            if v != anchor
        )
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score]
            found += [(anchor, positive, k, s[1], -score, -s[0]) for k, s in enumerate(near[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("stretch", [1, 1e6])
def test_hard_negatives_equal_sorting_all_rows(spark, scratch_dir, monkeypatch, stretch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 5)
    random = np.random.default_rng(1)
    centres = random.normal(size=(10, 8))
    rows = []
    for v in range(1000):
        label = int(random.integers(0, 10))
        vector = (stretch * (centres[label] + random.normal(size=8))).astype(np.float32).tolist()
        # A third of all rows are copies of one vector.
        rows.append((v, [0.5 * stretch] * 8 if v % 3 == 1 else vector, label))
    rows[50], rows[100], rows[150] = (50, None, 1), (100, [1.0] * 7 + [None], 2), (150, rows[2][1], None)
    rows[3], rows[4] = (3, [float("nan")] * 8, 3), (4, [float("inf")] * 8, 3)
    frame = spark.createDataFrame(rows + rows[:20], "vec_id long, embedding array<float>, label int")
    frame.write.parquet(f"{scratch_dir}/embeddings.parquet")
    found = hard_negatives.embedding_hard_negatives(spark, scratch_dir)
    assert sorted(map(tuple, found.collect())) == plain_hard_negatives(rows)


def test_hard_negatives_of_nothing(spark):
    rows = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(rows, anchor=rows.vec_id == 1).collect() == []
