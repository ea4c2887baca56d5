"""Incremental curation over landing files: late files, restarts, equality with batch."""

from __future__ import annotations

import datetime as dt

from jobtide.functions.rules import RuleBook
from jobtide.plans import curate as cur
from jobtide.sources.warehouse import Warehouse
from jobtide.streaming import exports as st

from .tables import CASE_LINES, CASE_PRIOR, EXPORT_SCHEMA, export_row, write_tables

LATE = dt.datetime(2026, 6, 13, 8, 0)


def day_lines():
    day1 = [
        export_row(11, "2026-06-11", "wanted", 1, "A", "SQL 분석가", "u1"),
        export_row(12, "2026-06-11", "wanted", 2, "B", "Python 분석가", "u2"),
    ]
    # A board file of the first day that lands after the second day's files.
    late = [export_row(13, "2026-06-11", "remember", 1, "E", "SQL 매니저", "u7", loaded_at=LATE)]
    return day1, CASE_LINES, late


def land(spark, folder, rows, name):
    spark.createDataFrame(rows, EXPORT_SCHEMA).coalesce(1).write.parquet(f"{folder}/landing/{name}")


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_late_file_and_restart_give_batch_result(spark, scratch):
    day1, day2, late = day_lines()
    tables = write_tables(spark, scratch + "/tables", day1 + day2 + late, CASE_PRIOR)
    book = RuleBook.load(spark, tables)
    prior = cur.prior_snapshot(spark, tables)
    schema = spark.read.parquet(tables + "/source_exports.parquet").schema

    def run():
        lines = st.export_stream(spark, scratch + "/landing/*", schema, files_per_trigger=1)
        st.start_incremental_curation(lines, scratch + "/wh", scratch + "/ckpt", prior, book).awaitTermination()

    land(spark, scratch, day1, "a")
    land(spark, scratch, day2, "b")
    run()
    land(spark, scratch, late, "c")
    run()  # restarted from the checkpoint: only the late file is new
    flagged = Warehouse(spark, scratch + "/wh").read_runs("flagged")
    expected = cur.flagged_snapshots(spark, tables)
    assert rows_of(flagged.select(*expected.columns)) == rows_of(expected)
    late_new = {r.url for r in flagged.where("is_new").collect() if r.run_date == dt.date(2026, 6, 11)}
    assert "u7" in late_new
    closed_day2 = {r.url for r in cur.flagged_snapshots(spark, tables).collect() if r.run_date == dt.date(2026, 6, 12)}
    assert "u7" not in closed_day2


def test_clean_landing_and_run_counts_survive_a_restart(spark, scratch):
    day1, day2, late = day_lines()
    reloaded = [day2[1]]  # the same line landed again in a later file
    tables = write_tables(spark, scratch + "/tables", day1 + day2 + late, CASE_PRIOR)
    schema = spark.read.parquet(tables + "/source_exports.parquet").schema

    def run():
        lines = st.export_stream(spark, scratch + "/landing/*", schema, files_per_trigger=1)
        st.start_dedup_exports(lines, scratch + "/clean", scratch + "/ckpt-clean").awaitTermination()
        lines = st.export_stream(spark, scratch + "/landing/*", schema, files_per_trigger=1)
        st.start_run_counts(lines, scratch + "/wh", scratch + "/ckpt-counts").awaitTermination()

    land(spark, scratch, day1, "a")
    land(spark, scratch, day2, "b")
    run()
    land(spark, scratch, reloaded + late, "c")
    run()
    clean = spark.read.parquet(scratch + "/clean")
    assert clean.count() == clean.select("export_row").distinct().count() == 9
    counts = {(r.run_date.isoformat(), r.file_source): r.rows for r in Warehouse(spark, scratch + "/wh").read_runs("run_counts").collect()}
    assert counts == {
        ("2026-06-11", "wanted"): 2,
        ("2026-06-11", "remember"): 1,
        ("2026-06-12", "wanted"): 2,
        ("2026-06-12", "saramin"): 2,
        ("2026-06-12", "jobkorea"): 1,
        ("2026-06-12", "remember"): 1,
    }
