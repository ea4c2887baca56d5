"""Physical plans: no cartesian products, no row-at-a-time Python, filters and pruning at the scan."""

from __future__ import annotations

import inspect

import pytest

from jobtide.plans import collect, daily, trends

from .conftest import tables

PAYLOAD_JOBS = {name for name, _ in inspect.getmembers(collect, inspect.isfunction)}


def test_daily_snapshot_reads_one_run_and_needed_columns(spark):
    df = daily.curate_daily_snapshot(spark, tables("sf0.001"), "2026-06-12")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(run_date,2026-06-12)" in plan
    assert "keyword" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("job", [daily.new_postings, daily.closed_postings, daily.daily_history, daily.notification_outbox, trends.industry_trend, trends.returning_postings, trends.skill_trend])
def test_cached_snapshots_hold_no_posting_texts(spark, job):
    spark.catalog.clearCache()
    plan = job(spark, tables("sf0.001"))._jdf.queryExecution().withCachedData().toString()
    cached = [line for line in plan.splitlines() if "InMemoryRelation" in line]
    assert cached and not any("description" in line for line in cached)


def test_page_bounds_parse_each_page_once(spark):
    plan = collect.bound_pages(spark, tables("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInPandas") == 1
