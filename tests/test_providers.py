"""Provider ids, master records and peer groups."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from carepulse.operators import diseases, peers, providers
from carepulse.plans import provider_tables
from carepulse.tables import read_table
from tests.builders import RUN1, RUN2, evaluation, treatment, write_tables
from tests.helpers import as_multiset, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", ["repair_provider_ids", "provider_master"])
def test_provider_tables_match_expected_sql(spark, data_root, name, scale):
    sf_dir = os.path.join(data_root, scale)
    got = as_multiset(getattr(provider_tables, name)(spark, sf_dir).collect())
    assert got == as_multiset(duckdb_rows(sf_dir, getattr(providers, f"{name.upper()}_SQL")))


QUERIES = {
    "region_disease_trends": (diseases.region_disease_trends, diseases.REGION_DISEASE_TRENDS_SQL),
    "best_providers_by_disease": (diseases.best_providers_by_disease, diseases.BEST_PROVIDERS_BY_DISEASE_SQL),
    "unmatched_providers": (providers.unmatched_providers, providers.UNMATCHED_PROVIDERS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_provider_reports_match_expected_sql(spark, data_root, name, scale):
    sf_dir = os.path.join(data_root, scale)
    query, sql = QUERIES[name]
    assert as_multiset(query(spark, sf_dir).collect()) == as_multiset(duckdb_rows(sf_dir, sql))


def test_reasons_for_missing_profiles(spark, scratch_dir):
    listed = [(1, RUN2, "03", "ok", "n", "x"), (2, RUN2, "03", "bad", "n", "x"), (3, RUN2, "03", "pad", "n", "x"),
              (4, RUN2, "03", "past", "n", "x"), (5, RUN2, "03", "only", "n", "x"), (6, RUN1, "03", "old", "n", "x")]
    graded = [(1, RUN2, "ok", "n", {1: "2"}), (2, RUN2, "bad", "n", {1: "9"}), (3, RUN2, "pad ", "n", {1: "2"}),
              (4, RUN1, "past", "n", {1: "2"}), (5, RUN2, "old", "n", {1: "2"}), (6, RUN2, " ", "n", {1: "2"})]
    write_tables(scratch_dir, treatment_rows=treatment(spark, listed), evaluation_rows=evaluation(spark, graded))
    assert sorted(map(tuple, providers.unmatched_providers(spark, scratch_dir).collect())) == [
        ("bad", None, "invalid_grades", None),
        ("old", "treatment_rows", "other_run", RUN1),
        ("only", "evaluation_rows", "one_sided", None),
        ("pad", "evaluation_rows", "padded_id", None),
        ("pad ", "treatment_rows", "padded_id", None),
        ("past", "evaluation_rows", "other_run", RUN1),
    ]


def test_ids_return_only_where_name_and_address_agree(spark):
    rows = [
        (1, RUN1, "03", "A", "Caf\u00e9  Clinic", "Seoul 1"),
        (2, RUN2, "04", None, " Cafe\u0301\u3000Clinic", "Seoul 1\n"),
        (3, RUN1, "03", "\u00a0A ", "Other", None),
        (4, RUN1, "03", "\u3000", "Other", None),
        (5, RUN1, "03", "B", "Shared", "Seoul 2"),
        (6, RUN1, "03", "C", "Shared", "Seoul 2"),
        (7, RUN1, "03", "", "Shared", "Seoul 2"),
        (8, RUN1, "03", None, "caf\u00e9 clinic", "Seoul 1"),
    ]
    repaired = providers.repair_ids(treatment(spark, rows))
    found = {r.row_id: (r.ykiho, r.repair) for r in repaired.collect()}
    assert found == {
        1: ("A", "kept"), 2: ("A", "matched"), 3: ("A", "trimmed"), 4: (None, "unresolved"),
        5: ("B", "kept"), 6: ("C", "kept"), 7: (None, "unresolved"), 8: (None, "unresolved"),
    }
    again = providers.repair_ids(repaired.drop("repair"))
    assert {r.row_id: r.ykiho for r in again.collect()} == {k: v[0] for k, v in found.items()}


def peers_by_hand(mixes):
    """Sorted similarities above 0 per provider, and every pair's similarity."""
    vectors = defaultdict(dict)
    for ykiho, disease, months in mixes:
        vectors[ykiho][disease] = months
    pairs = defaultdict(dict)
    for a, x in vectors.items():
        for b, y in vectors.items():
            product = sum(n * y.get(d, 0) for d, n in x.items())
            if a != b and product:
                norms = sum(n * n for n in x.values()) * sum(n * n for n in y.values())
                pairs[a][b] = product / norms**0.5
    return vectors, pairs


def check_peers(mixes, found):
    vectors, pairs = peers_by_hand(mixes)
    by_provider = defaultdict(list)
    for row in found:
        assert row.similarity == pytest.approx(pairs[row.ykiho][row.peer])
        by_provider[row.ykiho].append(row)
    for ykiho in vectors:
        best = sorted(pairs[ykiho].values(), reverse=True)[:10]
        rows = sorted(by_provider[ykiho], key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(best) + 1))
        assert len({r.peer for r in rows}) == len(rows)
        assert all(r.similarity >= 0.9 * b - 1e-9 for r, b in zip(rows, best, strict=True))


def test_peers_are_nearly_the_best(spark):
    """Made-up providers: one disease named by nearly all, many equal mixes, some with few or no peers."""
    random = np.random.default_rng(3)
    mixes = []
    for p in range(500):
        kinds = {int(d) for d in random.zipf(1.3, 12) if d < 60} if p % 3 else {1, 2, 3}
        mixes += [(f"p{p}", f"d{d}", int(random.integers(1, 25)) if p % 3 else d) for d in kinds]
        mixes += [(f"p{p}", "everywhere", 24)] if p % 20 else []
    mixes += [("few1", "rare", 3), ("few2", "rare", 1), ("few2", "rarer", 2), ("alone", "unique", 5)]
    frame = spark.createDataFrame(mixes, "ykiho string, disease string, months long")
    check_peers(mixes, peers.peer_groups(frame, block=64).collect())
    assert peers.peer_groups(frame.limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_peers_of_the_landed_lists(spark, data_root, scale):
    sf_dir = os.path.join(data_root, scale)
    mixes = diseases.case_mixes(read_table(spark, sf_dir, "top5_rows"))
    check_peers([tuple(r) for r in mixes.collect()], peers.case_mix_peers(spark, sf_dir).collect())
