"""Stored daily summaries against exact counts."""

from __future__ import annotations

from pathlib import Path

from jobtide.plans import demand

from .compare import duck
from .conftest import tables

EXACT = """
WITH runs AS (SELECT DISTINCT run_date AS d FROM source_exports)
SELECT d, file_source, days, count(DISTINCT run_date), count(DISTINCT company), count(DISTINCT nullif(url, ''))
FROM runs, (VALUES (7), (30)) p(days), source_exports WHERE run_date BETWEEN d - days + 1 AND d GROUP BY 1, 2, 3
"""


def test_reach_is_close_to_exact_counts(spark):
    for scale in ("sf0.01", "odd"):
        got = {(r.run_date, r.file_source, r.days): r for r in demand.hiring_reach_by_period(spark, tables(scale)).collect()}
        want = duck(tables(scale)).sql(EXACT).fetchall()
        assert len(got) == len(want)
        for day, board, days, runs, companies, postings in want:
            r = got[day, board, days]
            assert r.runs == runs
            assert abs(r.companies - companies) <= 0.05 * companies and abs(r.postings - postings) <= 0.05 * postings


def test_new_run_leaves_earlier_summaries_untouched(spark, scratch):
    folder = f"{scratch}/reach"
    demand.publish_daily_reach(spark, tables("sf0.001"), folder, "2026-06-11")
    before = {p: p.read_bytes() for p in Path(folder).rglob("*.parquet")}
    demand.publish_daily_reach(spark, tables("sf0.001"), folder, "2026-06-12")
    demand.publish_daily_reach(spark, tables("sf0.001"), folder, "2026-06-12")
    assert before and all(p.read_bytes() == data for p, data in before.items())
    rows = demand.reach_by_period(spark.read.parquet(folder), (1, 2)).collect()
    whole = {(r.run_date, r.file_source, r.days): r.postings for r in rows}
    assert all(r.runs <= r.days for r in rows) and len(whole) == len(rows)
