"""Matching of reworded postings against a comparison of all pairs."""

from __future__ import annotations

from pyspark.sql import functions as F

from jobtide.plans.matching import match_postings_across_boards

from .compare import duck
from .conftest import tables
from .tables import CASE_PRIOR, export_row, write_tables

# Every pair of listings, compared in full.
ALL_PAIRS = """
WITH listings AS (
    SELECT DISTINCT file_source, coalesce(company, '') AS company, coalesce(title, '') AS title,
        CASE file_source WHEN 'wanted' THEN 1 WHEN 'saramin' THEN 2 WHEN 'jobkorea' THEN 3 ELSE 4 END AS rank
    FROM source_exports
),
plain AS (
    SELECT *, regexp_replace(replace(replace(replace(lower(company), '(주)', ''), '㈜', ''), '주식회사', ''), '[\\s 　]+', '', 'g') AS c,
        regexp_replace(lower(title), '[\\s 　]+', '', 'g') AS t FROM listings
)
SELECT a.rank, a.company, a.title, b.rank, b.company, b.title, a.t, b.t
FROM plain a JOIN plain b ON a.c = b.c AND a.rank < b.rank
WHERE a.c <> '' AND a.t <> '' AND b.t <> '' AND (a.company <> b.company OR a.title <> b.title)
"""
RANKS = {"원티드": 1, "사람인": 2, "잡코리아": 3, "리멤버": 4}


def distance(a, b):
    """Characters to insert, delete or replace."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def all_matches(folder):
    pairs = [(*r[:6], distance(r[6], r[7]), max(len(r[6]), len(r[7]))) for r in duck(folder).sql(ALL_PAIRS).fetchall()]
    return {p[:7] for p in pairs if 5 * p[6] <= p[7]}


def found(spark, folder):
    return [(RANKS[r.source_a], r.company_a, r.title_a, RANKS[r.source_b], r.company_b, r.title_b, r.distance) for r in match_postings_across_boards(spark, folder).collect()]


def test_finds_nearly_all_pairs(spark):
    for scale in ("sf0.001", "odd", "sf0.01"):
        got, want = found(spark, tables(scale)), all_matches(tables(scale))
        assert len(got) == len(set(got)) and set(got) <= want
        assert len(got) >= 0.9 * len(want), (scale, len(got), len(want))
    assert want


def test_spelling_that_does_not_matter(spark, scratch):
    lines = [
        export_row(1, "2026-06-12", "wanted", 1, "(주)한빛", "데이터 분석가 (신입)", "u1"),
        export_row(2, "2026-06-12", "saramin", 1, "한빛 주식회사", "데이터 분석가(신입)", "u2"),
        export_row(3, "2026-06-12", "jobkorea", 1, "㈜ 한빛", "데이터 분석가(경력)", "u3"),
        export_row(4, "2026-06-12", "jobkorea", 2, "한빛", "회계 담당자", "u4"),
        export_row(5, "2026-06-12", "remember", 1, "다른 회사", "데이터 분석가 (신입)", "u5"),
        export_row(6, "2026-06-12", "remember", 2, "(주)", "데이터 분석가 (신입)", "u6"),
    ]
    got = found(spark, write_tables(spark, scratch + "/in", lines, CASE_PRIOR))
    assert sorted((a, b, n) for a, _, _, b, _, _, n in got) == [(1, 2, 0), (1, 3, 2), (2, 3, 2)]
