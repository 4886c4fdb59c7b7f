"""Near-duplicate groups and benchmark passages against brute force."""

from __future__ import annotations

import random
import re

import pytest

from carepulse.llm import simhash_groups, winnowing


def groups_by_hand(prints, max_distance):
    """Smallest id per connected group of (id, fingerprint) pairs."""
    root = {i: i for i, _ in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in prints:
        for j, b in prints:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= max_distance:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i, _ in prints}


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_links_connect_all_close_fingerprints(spark, max_distance):
    draw = random.Random(max_distance)
    prints = {0, -1, 1 << 62, -(1 << 63)}
    for _ in range(12):
        # A chain, each fingerprint one to four bits from the one before.
        value = draw.getrandbits(64)
        for _ in range(12):
            for bit in draw.sample(range(64), draw.randint(1, 4)):
                value ^= 1 << bit
            prints.add(value - (1 << 64) if value >> 63 else value)
    distinct = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    edges = simhash_groups.links(distinct, max_distance)
    found = {r.node: r.root for r in simhash_groups.components(edges).collect()}
    pairs = [(p, p) for p in sorted(prints)]
    assert {p: found.get(p, p) for p in prints} == groups_by_hand(pairs, max_distance)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(5, text), (3, text.upper()), (9, text + " end"), (7, "other words here"), (7, "other words here")]
    rows += [(1, None), (2, ""), (None, text), (None, text)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    found = simhash_groups.near_duplicate_groups(docs).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {
        (5, 3), (3, 3), (9, 3), (7, 7), (1, 1), (2, 1), (None, 3)
    }
    kept = simhash_groups.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [1, 3, 7]
    assert simhash_groups.keep_one_per_group(docs.limit(0)).count() == 0


def test_every_group_keeps_one_row_when_ids_repeat(spark):
    a, b = "one text about rivers and lakes " * 3, "quite another one on trains at night " * 3
    rows = [(3, b), (5, b), (5, a), (9, a), (None, "alone without an id"), (None, "alone without an id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash_groups.keep_one_per_group(docs).collect()]
    assert sorted(kept, key=str) == [(3, b), (5, a), (None, "alone without an id")]


def hits_by_hand(text, items):
    """(words hit, items found)."""
    def words(value):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), value or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    mine, hit, found = words(text), set(), set()
    for item, value in items:
        theirs = words(value)
        n = min(10, len(theirs))
        windows = {tuple(theirs[i : i + n]) for i in range(len(theirs) - n + 1)} if n else set()
        for i in range(len(mine) - n + 1):
            if n and tuple(mine[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(item)
    return len(hit), found


def test_passages_equal_brute_force(spark):
    draw = random.Random(4)
    # Few different words, so that grams repeat and tie.
    def text(n):
        return " ".join(draw.choices(["a", "B", "é", "É", "4", "x-y"], [9, 5, 1, 1, 2, 1], k=n))

    items = [(i, text(draw.choice([1, 4, 9, 10, 11, 30]))) for i in range(25)]
    items += [(90, None), (91, "--"), (92, items[3][1]), (93, "A, a! A? a a a a a a a a")]
    docs = [(i, text(draw.choice([3, 10, 40, 200]))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "a " * 5000), (103, docs[5][1]), (103, docs[5][1])]
    hits = winnowing.benchmark_hits(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    found = {r.id: (r.n_hit, set(r["items"])) for r in hits.collect()}
    for doc, value in docs:
        assert found.get(doc, (0, set())) == hits_by_hand(value, items)


def test_contaminated_documents_go(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame(
        [(1, f"x {passage.upper()} y", 0), (2, passage[:20], 0), (None, passage, 0), (4, None, 0)],
        "doc_id long, text string, hit_id int",
    )
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = winnowing.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 4}
    assert winnowing.drop_contaminated(docs, items.limit(0)).count() == 4
