"""Approximate monitoring jobs stay within their stated error bounds (checked against exact counts)."""

from __future__ import annotations

import duckdb
import pytest

from jobtide.plans import trends

from .conftest import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return tables(request.param)


def test_skill_reach_within_five_percent(spark, folder):
    from jobtide.operators import stats
    from jobtide.plans import daily

    flagged = daily.curate_all_runs(spark, folder).where("url <> ''")
    pieces = stats.skill_pieces(flagged, ["url"]).distinct().collect()
    exact = {}
    for r in pieces:
        exact[r.skill] = exact.get(r.skill, 0) + 1
    got = {r.skill: r.postings for r in trends.approx_skill_reach(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[s] - exact[s]) <= 0.05 * exact[s] for s in exact)
