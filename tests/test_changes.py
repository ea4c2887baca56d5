"""Durations, salaries and overlaps against plain Python over the curated and conformed rows."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations
from statistics import mean, median

import pytest

from jobtide.plans import daily, trends

from .conftest import tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return tables(request.param)


def test_durations_and_salaries(spark, folder):
    runs = defaultdict(list)
    for r in daily.curate_all_runs(spark, folder).where("url <> ''").select("url", "run_date", "industry", "salary").collect():
        runs[r.url].append((r.run_date, r.industry, r.salary))
    latest = spark.read.parquet(folder + "/source_exports.parquet").agg({"run_date": "max"}).first()[0]
    spans, floors = defaultdict(list), defaultdict(list)
    for rows in runs.values():
        rows.sort()
        spans[rows[0][1]].append(((rows[-1][0] - rows[0][0]).days, rows[-1][0] == latest))
        digits = "".join(c if c in "0123456789" else " " for c in rows[-1][2].replace(",", "")).split()
        floors[rows[-1][1]].append(float(digits[0]) if digits and "만원" in rows[-1][2].replace(",", "") else None)
    got = {r.industry: tuple(r)[1:] for r in trends.posting_duration_by_industry(spark, folder).collect()}
    assert got == {k: (len(v), sum(o for _, o in v), pytest.approx(mean(d for d, _ in v)), median(d for d, _ in v), max(d for d, _ in v)) for k, v in spans.items()}
    got = {r.industry: tuple(r)[1:] for r in trends.salary_by_industry(spark, folder).collect()}
    known = {k: [x for x in v if x is not None] for k, v in floors.items()}
    assert got == {k: (len(v), len(known[k]), *((min(known[k]), median(known[k]), max(known[k])) if known[k] else (None,) * 3)) for k, v in floors.items()}


def test_board_overlap(spark, folder):
    listed = defaultdict(set)
    for r in daily.conform_exports(spark, folder).select("run_date", "source", "source_rank", "company", "title").collect():
        listed[r.run_date, r.source_rank, r.source].add((r.company, r.title))
    got = {(r.run_date, r.board_a, r.board_b): r.shared for r in trends.board_overlap_matrix(spark, folder).collect()}
    names = {rank: source for _, rank, source in listed}
    want = {(d, names[a], names[b]): len(listed.get((d, a, names[a]), set()) & listed.get((d, b, names[b]), set())) for d in {k[0] for k in listed} for a, b in combinations(sorted(names), 2)}
    assert got == want


def test_run_log_keeps_earlier_rows(spark, folder):
    log = daily.complete_run_log(spark, folder)
    earlier = spark.read.parquet(folder + "/run_log.parquet")
    assert log.count() == earlier.count() + daily.run_stats_log(spark, folder).count()
    assert earlier.exceptAll(log).isEmpty()
