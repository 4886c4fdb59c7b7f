"""The index for searches by region and treatment code."""

from __future__ import annotations

import os

import pytest

from carepulse.operators.profiles import BUILD_PROFILES_SQL, build_profiles, search_region_code
from carepulse.plans import search_index
from tests.helpers import as_multiset, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_index_matches_expected_sql(spark, data_root, scale):
    sf_dir = os.path.join(data_root, scale)
    got = as_multiset(search_index.publish_search_index(spark, sf_dir).collect())
    assert got == as_multiset(duckdb_rows(sf_dir, search_index.SEARCH_INDEX_SQL.format(profiles=BUILD_PROFILES_SQL)))
