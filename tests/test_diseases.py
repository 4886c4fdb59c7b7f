"""Disease reports: how their rows travel."""

from __future__ import annotations

from carepulse.operators import diseases
from tests import builders as B


def test_case_mixes_are_counted_with_one_shuffle_by_provider(spark):
    """Made-up lists: repeats, an empty name and a null month add nothing."""
    rows = [
        (1, "A", 1, "202610", ["flu", "gout", None, "", None]),
        (2, "A", 1, "202611", ["flu", None, None, None, "flu"]),
        (3, "A", 2, "202611", ["flu", None, None, None, None]),
        (4, "B", 1, None, ["flu", None, None, None, None]),
    ]
    mixes = diseases.case_mixes(B.top5(spark, rows))
    plan = mixes._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, mixes.collect())) == [("A", "flu", 2), ("A", "gout", 1)]
