"""Published tables: run replay, reload quarantine and payload quarantine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from jobtide.plans import collect, daily
from jobtide.sources.warehouse import Warehouse

from .conftest import tables
from .pages import write_pages
from .tables import CASE_LINES, CASE_PRIOR, export_row, write_tables


def test_publish_all_runs_matches_jobs(spark, scratch):
    lines = [export_row(11, "2026-06-11", "wanted", 1, "A", "SQL 분석가", "u1")] + CASE_LINES
    folder = write_tables(spark, scratch + "/in", lines, CASE_PRIOR)
    out = scratch + "/out"
    daily.publish_all_runs(spark, folder, out)
    daily.publish_all_runs(spark, folder, out)
    wh = Warehouse(spark, out)
    snaps = wh.read_runs("snapshots")
    assert snaps.count() == daily.curate_all_runs(spark, folder).count() == 4
    assert sorted(r.url for r in wh.read_runs("closed_postings").collect()) == ["u9"]
    new = wh.read_runs("new_postings").where(F.col("run_date") == dt.date(2026, 6, 12))
    assert sorted(r.url for r in new.collect()) == ["u4", "u6"]


def test_payload_quarantine_splits_pages(spark, scratch):
    folder = write_pages(spark, scratch + "/in")
    collect.publish_quarantine(spark, folder, scratch + "/out")
    wh = Warehouse(spark, scratch + "/out")
    bad = wh.read_runs("quarantine")
    good = wh.read_runs("pages")
    assert sorted(r.page_id for r in bad.collect()) == [4, 8, 12]
    assert 4 not in {r.page_id for r in good.collect()}


def test_warehouse_versions_supersede_without_deleting(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    day1, day2 = dt.date(2026, 6, 11), dt.date(2026, 6, 12)
    first = spark.createDataFrame([(day1, "a"), (day2, "b")], "run_date date, x string")
    wh.write_runs("t", first)
    wh.write_runs("t", spark.createDataFrame([(day2, "c")], "run_date date, x string"))
    wh.write_runs("t", spark.createDataFrame([], "run_date date, x string"), keys=[day1])
    assert sorted(tuple(r) for r in wh.read_runs("t").collect()) == [(day2, "c")]
    # every version is still on disk
    assert spark.read.parquet(scratch + "/wh/t").count() == 3


def test_warehouse_reads_back_empty_versions(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    empty = spark.createDataFrame([], "run_date date, url string")
    wh.write_runs("closed", empty, keys=[dt.date(2026, 6, 12)])
    assert wh.read_runs("closed").count() == 0
    assert wh.read_runs("closed").columns == ["run_date", "url"]
    wh.write_table("serving", spark.createDataFrame([], "url string"))
    assert wh.read_table("serving").count() == 0
