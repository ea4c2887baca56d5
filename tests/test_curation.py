"""Daily curation on a hand-made run: dedup order, diffs, history, reruns and layout independence."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from jobtide.operators import dedup
from jobtide.plans import curate as cur
from jobtide.plans import daily
from jobtide.sources.warehouse import Warehouse

from .tables import CASE_LINES, CASE_PRIOR, export_row, write_tables

DAY = dt.date(2026, 6, 12)


def urls(df, where=None):
    if where is not None:
        df = df.where(where)
    return sorted(r.url for r in df.select("url").collect())


def test_curation_case(spark, scratch):
    folder = write_tables(spark, scratch, CASE_LINES, CASE_PRIOR)
    assert daily.conform_exports(spark, folder).count() == 6
    assert sorted(r.export_row for r in daily.dedup_cascade(spark, folder).collect()) == [1, 2, 4, 6]
    snap = daily.curate_daily_snapshot(spark, folder, "2026-06-12")
    assert urls(snap) == ["u1", "u4", "u6"]
    assert snap.where("url = 'u4'").first().skills == "미확인"
    assert urls(daily.new_postings(spark, folder)) == ["u4", "u6"]
    assert urls(daily.closed_postings(spark, folder)) == ["u9"]
    assert urls(daily.active_postings(spark, folder)) == ["u1", "u6"]
    hist = daily.daily_history(spark, folder).first()
    assert (hist.total_jobs, hist.new_jobs, hist.closed_jobs) == (3, 2, 1)
    assert (hist.wanted_count, hist.saramin_count, hist.jobkorea_count, hist.remember_count) == (1, 1, 0, 1)
    assert [(s.skill, s["count"]) for s in hist.top_skills] == [("Python", 1), ("SQL", 1), ("미확인", 1)]
    funnel = daily.stage_funnel(spark, folder).first()
    assert (funnel.loaded, funnel.after_url, funnel.after_company_title, funnel.after_skills, funnel.active, funnel.expired) == (
        6, 5, 4, 3, 2, 1)


def test_first_run_without_prior(spark, scratch):
    folder = write_tables(spark, scratch, CASE_LINES, [])
    assert urls(daily.new_postings(spark, folder)) == ["u1", "u4", "u6"]
    assert daily.closed_postings(spark, folder).count() == 0


def test_reloaded_lines_blank_urls_and_layout(spark, scratch):
    lines = CASE_LINES + [
        CASE_LINES[0],  # the same line loaded twice
        export_row(7, "2026-06-12", "jobkorea", 2, "E", "SQL 엔지니어", ""),
        export_row(8, "2026-06-12", "remember", 2, "F", "SQL 매니저", ""),
        export_row(9, "2026-06-12", "remember", 3, "G", "SQL 매니저", None),
    ]
    folder = write_tables(spark, scratch, lines, CASE_PRIOR)
    snap = daily.curate_daily_snapshot(spark, folder, "2026-06-12")
    rows = {r.url: r for r in snap.collect()}
    assert sorted(rows) == ["", "u1", "u4", "u6"]
    assert rows[""].company == "E"
    conformed = cur.conformed_exports(spark, folder, distinct=False)
    once = dedup.dedup_cascade(conformed)
    shuffled = dedup.dedup_cascade(conformed.repartition(7, "title"))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, shuffled.collect()))
    twice = dedup.dedup_cascade(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def two_day_lines():
    day1 = [
        export_row(11, "2026-06-11", "wanted", 1, "A", "SQL 분석가", "u1"),
        export_row(12, "2026-06-11", "wanted", 2, "B", "Python 분석가", "u2"),
    ]
    return day1 + CASE_LINES


def test_all_runs_flags_and_diff_identity(spark, scratch):
    folder = write_tables(spark, scratch, two_day_lines(), CASE_PRIOR)
    flagged = daily.curate_all_runs(spark, folder)
    by_day = {d: sorted((r.url, r.is_new) for r in flagged.where(F.col("run_date") == d).collect()) for d in
              (dt.date(2026, 6, 11), DAY)}
    assert by_day[dt.date(2026, 6, 11)] == [("u1", False), ("u2", True)]
    assert by_day[DAY] == [("u1", False), ("u4", True), ("u6", True)]
    closed = {(r.run_date, r.url) for r in daily.closed_postings(spark, folder).collect()}
    assert closed == {(dt.date(2026, 6, 11), "u9"), (DAY, "u2")}
    # previous + new - closed = current, per run date
    prev = {"u1", "u9"}
    for day in (dt.date(2026, 6, 11), DAY):
        cur_urls = {r.url for r in flagged.where(F.col("run_date") == day).collect()}
        new = {r.url for r in flagged.where((F.col("run_date") == day) & F.col("is_new")).collect()}
        gone = {u for d, u in closed if d == day}
        assert (prev | new) - gone == cur_urls
        prev = cur_urls


def test_history_upsert_replaces_recomputed_dates(spark, scratch):
    history = [
        ("2026-04-01", 5, 1, 0, 1, 1, 1, 2, 0, "{'SQL': 3}", 1.0, 2.0),
        ("2026-06-12", 99, 9, 9, 9, 9, 9, 9, 9, "{}", None, None),
    ]
    folder = write_tables(spark, scratch, CASE_LINES, CASE_PRIOR, history=history)
    merged = {r.date: r for r in daily.upsert_history(spark, folder).collect()}
    assert sorted(merged) == ["2026-04-01", "2026-06-12"]
    assert merged["2026-04-01"].finance_jobs == 2.0
    assert merged["2026-06-12"].total_jobs == 3
    assert merged["2026-06-12"].top_skills == "{'Python': 1, 'SQL': 1, '미확인': 1}"


def test_publish_daily_run_is_idempotent(spark, scratch):
    folder = write_tables(spark, scratch + "/in", two_day_lines(), CASE_PRIOR,
                          run_log=[("2026-06-10", "09:44", 1, 2, 3, 4, 10)])
    out = scratch + "/out"
    daily.publish_daily_run(spark, folder, out, "2026-06-11")
    first = daily.publish_daily_run(spark, folder, out, "2026-06-12")
    again = daily.publish_daily_run(spark, folder, out, "2026-06-12")
    assert first == again == {"snapshot": 3, "active": 2, "expired": 1}
    wh = Warehouse(spark, out)
    snaps = wh.read_runs("snapshots")
    assert snaps.where(F.col("run_date") == DAY).count() == 3
    assert snaps.count() == 5
    assert urls(wh.read_runs("new_postings").where(F.col("run_date") == DAY)) == ["u4", "u6"]
    assert urls(wh.read_table("active_postings")) == ["u1", "u6"]
    assert wh.read_table("active_postings_csv", fmt="csv").count() == 2
    runs = daily.published_run_log(spark, folder, out)
    assert runs.count() == 3 and runs.where("date = '2026-06-12'").first().total == 6
    hist = wh.read_table("job_history")
    assert hist.count() == 2 and hist.where("date = '2026-06-12'").first().closed_jobs == 1


def test_notification_outbox_counts_new_postings(spark, scratch):
    folder = write_tables(spark, scratch, CASE_LINES, CASE_PRIOR)
    rows = daily.notification_outbox(spark, folder).collect()
    assert len(rows) == 1
    assert rows[0].new_postings == 2
    assert rows[0].message == "[2026-06-12] 새 채용 공고 2건 (원티드 0, 사람인 1, 잡코리아 0, 리멤버 1)"


def test_publishing_in_any_order_gives_the_same_tables(spark, scratch):
    folder = write_tables(spark, scratch + "/in", two_day_lines(), CASE_PRIOR)
    for order in (["2026-06-12"], ["2026-06-12", "2026-06-11"], ["2026-06-11", "2026-06-12", "2026-06-11"]):
        out = f"{scratch}/{len(order)}"
        for day in order:
            daily.publish_daily_run(spark, folder, out, day)
        wh = Warehouse(spark, out)
        assert urls(wh.read_table("active_postings")) == ["u1", "u6"]
        want = {r.run_date.isoformat(): (r.total_jobs, r.new_jobs, r.closed_jobs) for r in daily.daily_history(spark, folder).collect()}
        got = {r.date: (r.total_jobs, r.new_jobs, r.closed_jobs) for r in wh.read_table("job_history").collect()}
        assert got == {day: want[day] for day in set(order)}
        new = {(r.run_date, r.url) for r in wh.read_runs("new_postings").collect()}
        assert new == {(r.run_date, r.url) for r in daily.new_postings(spark, folder).collect() if r.run_date.isoformat() in order}


def test_publishing_adds_to_the_run_log(spark, scratch):
    folder = write_tables(spark, scratch + "/in", two_day_lines(), CASE_PRIOR)
    files = lambda: {p: p.read_bytes() for p in Path(scratch, "out", "run_log").rglob("*.parquet")}
    daily.publish_daily_run(spark, folder, scratch + "/out", "2026-06-11")
    before = files()
    daily.publish_daily_run(spark, folder, scratch + "/out", "2026-06-12")
    assert before and before.items() < files().items()
