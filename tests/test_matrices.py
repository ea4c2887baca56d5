"""Pivot tables hold the values of the long tables that DuckDB works out."""

from __future__ import annotations

import pytest

from jobtide.plans import market
from jobtide.plans.statements import all_statements

from .compare import duck, norm
from .conftest import tables


@pytest.mark.parametrize(
    "job,statement,row,value",
    [(market.skill_matrix, "skill_penetration", "term", "ratio"), (market.competency_matrix, "keyword_group_intensity", "competency", "per_posting")],
)
def test_matrix_values(spark, job, statement, row, value):
    folder = tables("sf0.01")
    long = duck(folder).sql(f"SELECT {row}, industry, {value} FROM ({all_statements()[statement]})").fetchall()
    matrix = {r[row]: r.asDict() for r in job(spark, folder).collect()}
    assert long and len(matrix) == len({r for r, _, _ in long})
    assert {(r, i): norm(matrix[r][i]) for r, i, _ in long} == {(r, i): norm(v) for r, i, v in long}
    assert any(v for _, _, v in long)
