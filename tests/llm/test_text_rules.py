"""Text measures, host verdicts, graded quality and language, on made-up rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from carepulse.llm import host_rules, language_id, ordinal_quality

SCHEMA = "doc_id long, text string, source string, measures string"
GOOD = " ".join(f"word{i}" for i in range(60))


def measured_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)), len(covered),
    )


def test_measures_equal_a_plain_count(spark):
    texts = [
        None, "", " \n\t ", "a", "a b c a b c", "a b c d a b c", "x x x x x", "é|ü <b>\n\né|ü <b>\nz",
        "one two three four", "a b c\n" * 2000, "#" * 50_000, GOOD, GOOD,
    ]
    rows = [(i, t, None, "kept as it is") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = host_rules.measure_texts(docs, into="found").collect()
    assert [tuple(r.found)[:5] for r in found] == [measured_by_hand(t) for t in texts]
    assert {r.measures for r in found} == {"kept as it is"}


def test_bad_host_loses_its_good_documents(spark):
    rows = [(i, "short", "bad", "") for i in range(200)] + [(900, GOOD, "bad", "")]
    rows += [(1000 + i, GOOD, f"host{i % 5}", "") for i in range(200)]
    rows += [(2000, GOOD, None, ""), (2001, None, None, ""), (2002, GOOD, "one document", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = host_rules.keep_sound_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(1000, 1200), 2000, 2002}
    assert host_rules.keep_sound_documents(docs.limit(0)).count() == 0


def test_ordinal_model_grades_held_out_texts(spark):
    rng = np.random.default_rng(0)
    words = [f"plain{i}" for i in range(300)]
    rows, labels = [], []
    for i in range(1500):
        text = list(rng.choice(words, 40))
        if i % 3 == 0:
            text = [w + "***" for w in text]
        if i % 3 == 1:
            # An invented insult, for the test.
            text[5] = "blockhead"
        rows.append((i, " ".join(text), "s", "clash"))
        labels.append((i, int(i % 3 > 0), int(i % 3 == 1)))
    docs = spark.createDataFrame([*rows, (9999, None, "s", "")], SCHEMA)
    rated = spark.createDataFrame(
        [*(x for x in labels if x[0] < 1200), (None, 1, 0), (3, None, 1)],
        "doc_id long, quality int, toxic int",
    )
    model = ordinal_quality.learn(docs, rated)
    assert list(model.thresholds) == sorted(model.thresholds)
    graded = ordinal_quality.with_grades(docs.filter("doc_id >= 1200"), model, into="measures").collect()
    held_out = [r for r in graded if r.doc_id < 1500]
    right = [r.measures.kept == (r.doc_id % 3 == 2) for r in held_out]
    assert np.mean(right) > 0.95
    assert all(0 <= r.measures.expected_grade <= 2 for r in graded)


def test_without_ratings_every_document_is_kept(spark):
    docs = spark.createDataFrame([(1, GOOD, "s", ""), (2, None, "s", "")], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert ordinal_quality.keep_good_documents(docs, docs, none).count() == 2


def test_languages_of_held_out_texts(spark):
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ber", "ein"], "cc": ["eau", "tion", "é", "ou"]}
    rng = np.random.default_rng(1)
    rows = []
    for i in range(300):
        lang = ["aa", "bb", "cc"][i % 3]
        text = " ".join("".join(rng.choice(syllables[lang], 3)) for _ in range(2 + i % 30))
        rows.append((i, text, lang))
    odd = [(900, None, "aa"), (901, "12 + 3!", "bb"), (902, "", None), (903, rows[0][1] * 3000, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language_id.learn(docs.filter("doc_id % 4 > 0"))
    found = {r.doc_id: r for r in language_id.with_languages(docs, model).collect()}
    assert np.mean([found[i].lang_pred == rows[i][2] for i in range(0, 300, 4)]) > 0.97
    assert [found[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language_id.learn(docs.limit(0)) is None
    assert language_id.with_languages(docs, None).filter("lang_pred <> 'und'").count() == 0


@given(st.text(max_size=300))
@pytest.mark.filterwarnings("ignore")
def test_any_text_has_features(text):
    assert ordinal_quality.features(text).dtype == np.int32
    assert language_id.ngrams(text).any() or not text.strip()
