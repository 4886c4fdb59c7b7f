"""Licence notices in documents, on one line or wrapped over several.

A logistic regression over word n-grams tells the licence families from
each other and from all other text.  It is trained on varied copies of known
notices and on paragraphs of the corpus, and its probabilities are
calibrated on copies kept aside.  A notice counts only if the words of a
known notice of the same family are found in it.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.stored import table
from carepulse.workspace import ship_package

UNKNOWN = "unknown"
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.6
#: About so many paragraphs of the corpus are learned from as other text.
OTHER_PARAGRAPHS = 2_000

# How the families are named in short notices.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
        "except in compliance with the License.",
        "You may obtain a copy of the License at",
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "See the License for the specific language governing permissions and limitations under the License.",
        "This project is released under the Apache 2.0 license.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This software is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files, to deal in the Software without restriction.",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
        "The software is provided \"as is\", without warranty of any kind, express or implied, including but "
        "not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of "
        "the GNU General Public License as published by the Free Software Foundation.",
        "Distributed under the GPL version 2 or later.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even "
        "the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ],
    "BSD": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and "
        "the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
        "the following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
        "This software is provided by the copyright holders and contributors \"as is\" and any express or implied "
        "warranties, including, but not limited to, the implied warranties of merchantability and fitness for "
        "a particular purpose are disclaimed.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Available under the Mozilla Public License 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 License.",
        "Licensed under CC BY-NC-SA 4.0.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Copyright 2020 the author. All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ],
}
# Notices of licences outside the families, to learn what any licence sounds like.
_OTHER_NOTICES = [
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "The software is provided \"as is\" and the author disclaims all warranties with regard to this software.",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public "
    "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0.",
    "This is free and unencumbered software released into the public domain.",
    "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, for any purpose, "
    "commercial or non-commercial, and by any means.",
    "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
    "to this work.",
    "This work is dedicated to the public domain under CC0 1.0 Universal.",
    "This software is provided 'as-is', without any express or implied warranty.",
    "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
    "and to alter it and redistribute it freely, subject to the following restrictions.",
    "Distributed under the Boost Software License, Version 1.0.",
    "Licensed under the European Union Public Licence, version 1.2 or later.",
    "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
    "You may redistribute and modify this package under the terms of the Artistic License 2.0.",
    "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
    "Documentation License, Version 1.3.",
    "Everyone is permitted to copy and distribute verbatim or modified copies of this license document.",
    "Use of this source code is governed by a license that can be found in the LICENSE file.",
]
# Such notices with any name in place of the braces.
_NAMED_NOTICES = [
    "Licensed under the {} License.",
    "Released under the {} License, version 1.0.",
    "This work is licensed under the {} Public License.",
    "This software is distributed under the terms of the {} license.",
]
# Text about licences and rights that grants none.
_NOT_NOTICES = [
    "He renewed his fishing license before the season began.",
    "The city revoked the license of the restaurant after two inspections.",
    "You need a license to drive a truck of this size.",
    "Her license plate was found near the river.",
    "The bank holds a license in three countries and hopes to open more branches.",
    "The court ruled that the company had infringed the copyright of the author.",
    "Copyright law protects books, songs and films for many years.",
    "She asked for permission to leave early and it was granted.",
    "Smoking is not permitted in this building.",
    "The builder needs a permit for any work on the public road.",
    "The police searched the house with a warrant.",
    "The car comes with a warranty of five years.",
    "The phone is still under warranty, so the repair was free.",
    "The government wants to redistribute income from the rich to the poor.",
    "The song has been in the public domain since last year.",
    "The ministry will license new pharmacies under the revised rules.",
    "Which license should I choose for my software?",
    "They talked about software licenses and the terms of use for an hour.",
    "The driver lost his license after the accident.",
    "All members of the public have equal rights under the law.",
    "The table was reserved for all of us.",
    "The software has a general version and a source for free work.",
    "The license fee rose under the new law.",
    "Students at MIT released the results of this work.",
]

_WORDS = re.compile(r"\w+")
# How a line ends within a sentence.
_UNFINISHED = re.compile(r"(?:\w|[^\W_][\"')\]]*[,;]?|[,;/-])\s*$")
# How it ends if a capital letter may follow within the sentence: a name, or a word that ends none.
_CAPITAL_FOLLOWS = re.compile(
    r"(?:[,;/-]|\b(?:[A-Z][^\s.]*|the|an?|of|under|by|to|for|with|and|or|in|is|are|at|from|this|that|as|on))\s*$"
)
_CAPITAL = re.compile(r"\W*[A-Z]")
# No notice does without one of these.
_LICENSING = re.compile(
    r"licen[cs]|copyright|copyleft|permi(?:t|ssion)|redistribut|warrant|public\s+domain|free\s+to\s+(?:copy|use)"
    r"|rights\s+reserved|neighbou?ring\s+rights",
    re.I,
)
_SENTENCES = re.compile(r"(?<=[.!?])\s+")
_COPIES = 60


def _words(text: str) -> list[str]:
    return _WORDS.findall(text.lower())


def _ngrams(paragraph: str) -> list[str]:
    """Distinct words and word pairs, lower-cased."""
    words = _words(paragraph)
    return list({*words, *map(" ".join, zip(words, words[1:], strict=False))})


@dataclass
class LicenceModel:
    """Weights of known n-grams per class; the last class is other text."""

    families: list[str]
    vocabulary: dict[str, int]
    weights: np.ndarray
    intercepts: np.ndarray
    temperature: float = 1.0

    def __post_init__(self) -> None:
        # Sets of n-grams are numbers with one bit per known n-gram.
        self.bits = {tuple(g.split()): 1 << i for g, i in self.vocabulary.items()}
        self.words = {g[0] for g in self.bits if len(g) == 1}
        self.pairs = {g for g in self.bits if len(g) == 2}
        self.known = {f: [self._set(_words(n)) for n in NOTICES[f]] for f in self.families if f in NOTICES}
        self.least = [(n, MIN_SIMILARITY * n.bit_count()) for f in self.known.values() for n in f]
        self.reach = 2 * max(len(_words(n)) for notices in NOTICES.values() for n in notices)

    def _set(self, words: list[str]) -> int:
        found = 0
        for word in self.words.intersection(words):
            found |= self.bits[(word,)]
        for pair in self.pairs.intersection(zip(words, words[1:], strict=False)):
            found |= self.bits[pair]
        return found

    def probabilities(self, ngrams: int) -> np.ndarray:
        known = [i for i, bit in enumerate(reversed(f"{ngrams:b}")) if bit == "1"]
        return _softmax((self.weights[known].sum(axis=0) + self.intercepts) / self.temperature)

    def similarity(self, ngrams: int, family: str) -> float:
        """The largest share of a known notice of the family that is found."""
        return max((ngrams & n).bit_count() / n.bit_count() for n in self.known[family])

    def confirmed(self, ngrams: int) -> tuple[str, float, float] | None:
        """(family, probability, similarity to its nearest notice), or None."""
        for notice, least in self.least:
            if (ngrams & notice).bit_count() >= least:
                break
        else:
            return None
        probabilities = self.probabilities(ngrams)
        best = int(probabilities.argmax())
        if best >= len(self.known) or probabilities[best] < MIN_PROBABILITY:
            return None
        family = self.families[best]
        similarity = self.similarity(ngrams, family)
        return (family, float(probabilities[best]), similarity) if similarity >= MIN_SIMILARITY else None

    def unknown(self, paragraph: str) -> tuple[str, float, float] | None:
        """The same for a licence notice that no known one confirms.

        The probability is that of its clearest sentence to be any notice.
        """
        best = 0.0, 0.0
        for sentence in set(_SENTENCES.split(paragraph)):
            if _LICENSING.search(sentence):
                ngrams = self._set(_words(sentence))
                probability = 1 - float(self.probabilities(ngrams)[-1])
                best = max(best, (probability, max(self.similarity(ngrams, f) for f in self.known)))
        return (UNKNOWN, *best) if best[0] >= MIN_PROBABILITY else None

    def notices(self, text: str) -> list[tuple[int, str, float, float, str]]:
        """(first line, family, probability, similarity, text) of each notice.

        A notice is one line or, where it is wrapped, several neighbouring
        ones: the fewest that confirm it, and the rest of their sentences.
        Other paragraphs that read like a licence have the family "unknown".
        """
        lines = text.split("\n")
        words = [_words(line) for line in lines]
        sets = [self._set(w) for w in words]
        hits = []
        for start in range(len(lines)):
            ngrams = length = 0
            for end in range(start, len(lines)):
                # A blank line ends a notice, and so does more text than any has.
                if not words[end] or length > self.reach:
                    break
                joint = self.bits.get((words[end - 1][-1], words[end][0]), 0) if end > start else 0
                length += len(words[end])
                if ngrams | sets[end] | joint != ngrams:
                    ngrams |= sets[end] | joint
                    if hit := self.confirmed(ngrams):
                        hits.append((end - start, -hit[2], start, hit))
                        break
        taken: dict[int, int] = {}
        found = []
        for more, _, start, hit in sorted(hits):
            if taken.keys().isdisjoint(range(start, start + more + 1)):
                taken |= dict.fromkeys(range(start, start + more + 1), start)
                found.append((start, start + more, hit))
        notices = []
        for start, end, hit in sorted(found):
            while start - 1 not in taken and _continues(lines, start):
                start -= 1
                taken[start] = start
            while end + 1 not in taken and _continues(lines, end + 1):
                end += 1
                taken[end] = start
            notices.append((start, *hit, "\n".join(lines[start : end + 1])))
        if not _LICENSING.search(text):
            return notices
        end = -1
        while (start := end + 1) < len(lines):
            end = start
            if start in taken:
                continue
            while end + 1 not in taken and _continues(lines, end + 1):
                end += 1
            paragraph = "\n".join(lines[start : end + 1])
            if _LICENSING.search(paragraph) and (hit := self.unknown(paragraph)):
                notices.append((start, *hit, paragraph))
        return sorted(notices)


def _continues(lines: list[str], i: int) -> bool:
    """Whether line ``i`` goes on with a sentence that the line before it began."""
    if not 0 < i < len(lines) or not _UNFINISHED.search(lines[i - 1]):
        return False
    if _CAPITAL.match(lines[i]) and not _CAPITAL_FOLLOWS.search(lines[i - 1]):
        return False
    return bool(_WORDS.search(lines[i - 1]) and _WORDS.search(lines[i]))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(other: list[str]) -> LicenceModel:
    """Learn the families from the notices, and other text from ``other``."""
    draw = random.Random(0)
    families = [*NOTICES, UNKNOWN]
    # Corpus paragraphs with a word of licensing may be notices.
    plain = [p for p in other if not _LICENSING.search(p)]
    filler = [w for p in plain for w in p.split()[:20]] or ["text"]
    texts, labels = [], []
    for label, family in enumerate(families):
        for notice in NOTICES.get(family, _OTHER_NOTICES + _NAMED_NOTICES):
            for _ in range(_COPIES):
                # Copies lose some words and stand among other ones.
                named = notice.format(" ".join(draw.choices(filler, k=draw.randrange(1, 4))))
                words = [w for w in named.split() if draw.random() > 0.1]
                before, after = (draw.choices(filler, k=draw.randrange(6)) for _ in range(2))
                texts.append(" ".join([*before, *words, *after]))
                labels.append(label)
    learned = [*_OTHER_NOTICES, *(n.format("") for n in _NAMED_NOTICES), *(n for f in NOTICES.values() for n in f)]
    known = {g for n in learned for g in _ngrams(n)}
    plain += _NOT_NOTICES * _COPIES
    texts, labels = texts + plain, np.array(labels + [len(families)] * len(plain))
    vocabulary = {g: i for i, g in enumerate(sorted(known.union(*map(_ngrams, _NOT_NOTICES))))}
    x = np.zeros((len(texts), len(vocabulary)), np.float32)
    for row, text in enumerate(texts):
        x[row, [vocabulary[g] for g in _ngrams(text) if g in vocabulary]] = 1
    aside = np.arange(len(texts)) % 5 == 0
    y = np.eye(len(families) + 1, dtype=np.float32)[labels]
    weights, intercepts = np.zeros((x.shape[1], y.shape[1]), np.float32), np.zeros(y.shape[1], np.float32)
    train, target = x[~aside], y[~aside]
    for _ in range(300):
        error = (_softmax(train @ weights + intercepts) - target) / len(train)
        weights -= 2 * (train.T @ error + 1e-4 * weights)
        intercepts -= 2 * error.sum(axis=0)
    # The temperature that makes the texts kept aside most likely.
    logits = x[aside] @ weights + intercepts
    right = np.arange(len(logits)), labels[aside]
    fits = {t: np.log(_softmax(logits / t)[right] + 1e-12).mean() for t in np.geomspace(0.2, 5, 40)}
    return LicenceModel(families, vocabulary, weights, intercepts, max(fits, key=fits.get))


def learn(docs: DataFrame, text: str = "text", paragraphs: int = OTHER_PARAGRAPHS) -> LicenceModel:
    """Learn with about ``paragraphs`` random paragraphs of the corpus as other text."""
    texts = docs.select(F.xxhash64(F.col(f"`{text}`")).alias("hash"), F.col(f"`{text}`").alias("text"))
    total = max(1, texts.count())
    # One paragraph of each text drawn; copies are drawn together and count once.
    drawn = texts.filter(F.pmod("hash", F.lit(1_000_000)) * total < paragraphs * 1_000_000)
    lines = F.split("text", "\n")
    one = F.get(lines, F.pmod(F.col("hash"), F.size(lines)).cast("int"))
    rows = drawn.select(one.alias("paragraph")).filter("paragraph is not null").distinct().collect()
    return fit(sorted(r.paragraph for r in rows))


def with_licences(
    docs: DataFrame, model: LicenceModel, text: str = "text", into: str = "notices"
) -> DataFrame:
    """Add the list ``into`` of licence notices found, in the order of the text.

    Each has the number of its first line, from 0, as ``paragraph``, and its
    ``family``, ``probability``, ``similarity`` and ``text``.  A null or empty
    text has none.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf(
        "array<struct<paragraph int, family string, probability double, similarity double, text string>>"
    )
    def notices(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("paragraph", "family", "probability", "similarity", "text")
        for texts in batches:
            yield pd.Series([[dict(zip(names, n, strict=True)) for n in model.notices(t or "")] for t in texts])

    return docs.withColumn(into, notices(F.col(f"`{text}`")))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence families named in every document, and the notices that name them."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    found = with_licences(docs, learn(docs)).drop("text")
    families = F.array_sort(F.array_distinct(F.col("notices.family")))
    return found.select("doc_id", families.alias("families"), "notices")
