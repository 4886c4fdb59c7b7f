"""Packing, token files, page text, URL rules and licence notices."""

from __future__ import annotations

import os
import time
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carepulse.llm import licenses, main_text, packing, token_shards, url_rules
from carepulse.llm.token_ids import ByteLevelEncoder, default_tokenizer, read_tokenizer

REAL = Tokenizer.from_file(default_tokenizer())
FAST = ByteLevelEncoder(read_tokenizer())
TEXTS = ["", None, "Hello  world\n\n it's 2024!", "é" * 900 + " <|endoftext|> 　x", "word " * 3000, "a", "a"]


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=200))
def test_ids_equal_the_tokenizers_library(text):
    assert list(FAST(text)) == REAL.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["a" + " " * 2_000_000 + "b", "\n" * 2_000_000])
def test_long_runs_of_white_space_get_the_same_ids(text):
    assert list(FAST(text)) == REAL.encode(text, add_special_tokens=False).ids


@given(st.dictionaries(st.integers(1, 50), st.integers(0, 10**9), max_size=50))
def test_plan_uses_every_piece_once(counts):
    used: dict = {}
    for lengths, times in packing.packing_plan(counts, 50):
        assert sum(lengths) <= 50
        for n in lengths:
            used[n] = used.get(n, 0) + times
    assert used == {n: c for n, c in counts.items() if c}


def _fewest(lengths: tuple[int, ...], gaps: tuple[int, ...], capacity: int) -> int:
    """Fewest sequences that hold the lengths, by trying every place for each."""
    if not lengths:
        return len(gaps)
    n, rest = lengths[0], lengths[1:]
    tries = [tuple(sorted((*gaps[:i], g - n, *gaps[i + 1 :]))) for i, g in enumerate(gaps) if g >= n]
    return min(_fewest(rest, t, capacity) for t in {*tries, (*gaps, capacity - n)})


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=7))
def test_plan_needs_hardly_more_sequences_than_the_best(lengths):
    plan = packing.packing_plan(dict(Counter(lengths)), 12)
    best = _fewest(tuple(lengths), (), 12)
    assert best <= sum(times for _, times in plan) <= best + 1


def test_plan_fills_gaps_with_pairs_and_triples():
    counts = {70: 5, 20: 5, 10: 5, 60: 3, 25: 3, 8: 3, 7: 3}
    assert sum(times for _, times in packing.packing_plan(counts, 100)) == 8


def test_packed_documents_read_back(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    pieces = packing.pack(packing.tokenized_pieces(docs, length=64).repartition(3), capacity=64).collect()
    for doc, text in enumerate(TEXTS):
        mine = sorted((r for r in pieces if r.doc_id == doc), key=lambda r: r.piece)
        assert [r.piece for r in mine] == list(range(len(mine)))
        ids = np.frombuffer(b"".join(r.ids for r in mine), "<u4")
        assert list(ids) == [*REAL.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(r.length == 64 for r in mine[1:])
    ends: dict = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    assert len(ends) == -(-sum(r.length for r in pieces) // 64)
    assert packing.pack(packing.tokenized_pieces(docs.limit(0))).count() == 0


@pytest.mark.parametrize("total", [1, 2, 3, 100, 4097])
def test_slots_are_a_permutation(total):
    assert sorted(token_shards.training_slots(np.arange(total), total)) == list(range(total))


def test_shards_hold_all_tokens_and_resume(spark, scratch_dir):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    sequences = token_shards.token_sequences(docs, length=32)
    folder = os.path.join(scratch_dir, "shards")
    places = token_shards.write_shards(sequences, folder, per_shard=10).orderBy("slot").collect()
    read = list(token_shards.read_sequences(folder, 0, 32, 10))
    assert [r.slot for r in places] == list(range(len(read)))
    found = np.concatenate([x[: r.n_tokens] for x, r in zip(read, places, strict=True)])
    expected = [i for t in TEXTS for i in [*REAL.encode(t or "", add_special_tokens=False).ids, 50256]]
    assert sorted(found) == sorted(expected)
    resumed = list(token_shards.read_sequences(folder, 13, 32, 10))
    assert np.array_equal(resumed, read[13:])
    empty = token_shards.write_shards(token_shards.token_sequences(docs.limit(0)), folder + "-empty")
    assert empty.count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var x = "</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href=/a>Menu</a></ul></nav><!-- <p>gone</p> -->
{article}
<div id="cookie-notice">We use cookies, as everybody does.</div><form>Your name? <input></form>
<section class="comments"><p>First! A long reader comment, with words, and more words.</p></section>
<aside>Also read this.</aside><footer>&copy; us"""


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_page_text_is_the_article(tag):
    body = f"""<{tag}><h1>A  title</h1><p>Some <b>bold</b>&nbsp;text &amp; more, with a
        <a href="x">link</a>.<p>Second&#33; &lt;b&gt;<div class="ad">Buy now.</div><p>Third, the last.</{tag}>"""
    expected = "A title Some bold text & more, with a link. Second! <b> Third, the last."
    assert main_text.main_text(PAGE.format(article=body)) == expected


PARAGRAPH = "A long sentence, with words, and more words, that goes on and on until it ends. " * 4


@pytest.mark.parametrize(
    "around",
    [
        '<div class="content-sidebar-wrap"><main>{}</main></div>',
        '<article class="post comments-open">{}</article>',
        '<main><article class="post comments-open">{}</article></main>',
        '<div class="search-page">{}</div>',
    ],
)
def test_names_do_not_drop_the_article(around):
    text = main_text.main_text(PAGE.format(article=around.format(f"<p>{PARAGRAPH}</p>" * 3)))
    assert text == " ".join([PARAGRAPH.strip()] * 3)


def test_teasers_in_article_elements_do_not_replace_the_text():
    teasers = "<article><h3>Other news</h3></article>" * 3
    text = main_text.main_text(f"<body><div><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div>{teasers}")
    assert text.startswith(" ".join([PARAGRAPH.strip()] * 2))


@pytest.mark.parametrize("tag", ["article", "div"])
def test_short_cells_and_items_of_the_article_stay(tag):
    table = "<table><tbody><tr><td>Ten</td><td>Eleven</td></tr></tbody></table><ul><li>One<ul><li>Two</li></ul></li></ul>"
    page = f"<body><{tag}><p>{PARAGRAPH}</p>{table}<p>{PARAGRAPH}</p></{tag}></body>"
    assert main_text.main_text(page) == f"{PARAGRAPH}Ten Eleven One Two {PARAGRAPH.strip()}"


def test_only_line_breaks_part_words():
    assert main_text.main_text("<p>Donau<wbr>dampf<img src=x>schiff<br>fahrt.") == "Donaudampfschiff fahrt."


@pytest.mark.parametrize("tag", ["form", "aside", "dialog"])
def test_parts_that_wrap_the_page_do_not_hide_it(tag):
    inner = f"<article><p>{PARAGRAPH}</p><form>Your name?</form><aside>See also.</aside></article>"
    assert main_text.main_text(f"<body><{tag}><div class=menu>Menu</div>{inner}</{tag}>") == PARAGRAPH.strip()


def test_names_of_paragraphs_and_words_do_not_count_in_an_article():
    body = '<p class="legal">A legal text.</p><p>A <span class="search-hit">hit</span>, with words.</p>'
    assert main_text.main_text(PAGE.format(article=f"<article>{body}</article>")) == "A legal text. A hit, with words."


def test_path_scores_equal_their_definition():
    page = main_text.read_page(f"<div><p>One, two.<ul><li>A<li>B.</ul></div><section><p>{PARAGRAPH}<h2>C</h2></section>")
    tags, ratios = {0: ()}, {}
    for e in page.elements[1:]:
        tags[e.path] = (*tags[page.elements[e.parent].path], e.tag)
    for path, name in tags.items():
        texts = [b.text for b in page.blocks if page.elements[b.element].path == path]
        if texts:
            marks = sum(t.count(".") + t.count(",") for t in texts)
            ratios[name] = sum(map(len, texts)) / len(texts) * (1 + marks / len(texts))
    for path, score in enumerate(main_text.path_scores(page, page.blocks)):
        alike = {p: len(os.path.commonprefix([p, tags[path]])) for p in ratios}
        expected = sum(r * 0.5 ** (len(p) + len(tags[path]) - 2 * alike[p]) for p, r in ratios.items())
        assert score == pytest.approx(expected)


@pytest.mark.parametrize("part", ["<a ", "<!", "<div>x", "<div></i2>", "<a '>'", '<p title="x>', "<span hidden>"])
def test_broken_pages_take_linear_time(part):
    started = time.process_time()
    main_text.main_text(part * (1_000_000 // len(part)) + '"')
    assert time.process_time() - started < 10


def test_odd_pages(spark):
    pages = [None, "", "plain words", "<p", "<p>x</b></p></p>", "<" * 5000, "<article></article>", "<div>" * 3000 + "deep"]
    rows = spark.createDataFrame([(i, p, "old") for i, p in enumerate(pages)], "page_id int, html string, text string")
    found = [r.text for r in main_text.with_main_text(rows).orderBy("page_id").collect()]
    assert found[:3] == ["", "", "plain words"] and found[4] == "x" and found[6:] == ["", "deep"]


def test_url_verdicts(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "HTTP://Www.Example.NET/en/x?q#f": ("www.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "ftp://a.example.com/de/1": ("a.example.com", "/de/1", "example.com/de/", "block"),
        "http://x.net?u=http://y.org/fr/": ("x.net", "", None, "allow"),
        "http://É.org/fr/": ("É.org", "/fr/", "org/fr/", "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in cases], "url string, rule string")
    found = url_rules.with_url_verdicts(pages, url_rules.PAGE_RULES).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == cases
    assert url_rules.with_url_verdicts(pages, {}).filter("verdict = 'block'").count() == 0


def test_equal_digests_are_told_apart(scratch_dir, monkeypatch):
    monkeypatch.setattr(url_rules.xxhash, "xxh64_intdigest", lambda text: 7)
    path = os.path.join(scratch_dir, "rules")
    with open(path, "wb") as file:
        file.write(url_rules.rule_file({"a.org/": "block", "b.org/": "allow", "org/x": "block"}))
    found = url_rules.RuleIndex(path).verdicts(["a.org", "b.org", "c.org", ""], ["/x", "/", "/", "/"])
    assert found == (["a.org/", "b.org/", None, None], ["block", "allow", None, None])


def test_licence_notices(spark):
    plain = "The general public gathered, and the work went on under the old version of the law."
    texts = {
        1: f"{plain}\nReleased under the MIT License.\n{plain}",
        2: "Copyright 2021 Example Authors. Licensed under the Apache License, Version 2.0.\nAll rights reserved.",
        3: plain, 4: None, 5: "", 6: "My driving license expired. " * 500,
        7: "This work is licensed under the GNU General Public License, version 3.",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.notices for r in licenses.with_licences(docs, licenses.learn(docs)).collect()}
    families = {i: [n.family for n in notices] for i, notices in found.items()}
    assert families == {
        1: ["MIT"], 2: ["Apache-2.0", "proprietary"], 3: [], 4: [], 5: [], 6: [], 7: ["GPL"]
    }
    assert found[1][0].paragraph == 1 and found[1][0].text == "Released under the MIT License."


WRAPPED = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:""",
    "GPL": """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.""",
    "BSD": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
}


@pytest.mark.parametrize("family", WRAPPED)
def test_wrapped_notices_are_found_whole(family):
    model = licenses.fit(["The work went on under the old version of the law.", "Nothing else was said."])
    text = f"The public gathered.\n\n{WRAPPED[family]}\n\nThe work went on."
    found = model.notices(text)
    assert [(n[0], n[1], n[4]) for n in found] == [(2, family, WRAPPED[family])]


def test_notices_of_other_licences_are_unknown():
    model = licenses.fit(["The work went on under the old version of the law.", "Nothing else was said."])
    notices = [
        """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
        "This program and the accompanying materials are made available under the Eclipse Public License 2.0.",
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright to this work.",
        "Licensed under the Academic Free License version 3.0.",
    ]
    found = model.notices("\n\n".join(notices))
    assert [(n[1], n[4]) for n in found] == [("unknown", n) for n in notices]
    assert all(0.5 <= n[2] <= 1 for n in found)
    assert model.notices("They lost the license to operate the mine.\nThe author holds the copyright to the book.") == []


@pytest.mark.parametrize(
    ("before", "after", "expected"),
    [
        ("this file may be used under the", "Apache License", True),
        ("a long line " * 40 + "that goes on", "with more words.", True),
        ("It ends here.", "more words", False),
        ("A heading in small letters", "Licensed under the MIT License.", False),
    ],
)
def test_lines_go_on_by_how_they_end(before, after, expected):
    assert licenses._continues([before, after], 1) is expected
