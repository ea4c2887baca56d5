"""Builds small landed-table folders for tests (rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from .rules import RULE_SCHEMA, rule_rows

EXPORT_SCHEMA = (
    "export_row long, run_date date, file_source string, line_no int, source string, keyword string, job_label string, "
    "company string, title string, industry string, location string, experience string, employment_type string, "
    "salary string, skills string, deadline string, url string, description string, crawled_at string, loaded_at timestamp_ntz"
)
PRIOR_SCHEMA = (
    "url string, snapshot_date date, source string, company string, title string, industry string, location string, "
    "experience string, employment_type string, salary string, skills string, deadline string, description string, "
    "crawled_at string"
)
HISTORY_SCHEMA = (
    "date string, total_jobs long, new_jobs long, closed_jobs long, wanted_count long, saramin_count long, "
    "jobkorea_count long, remember_count long, insurance_jobs long, top_skills string, it_jobs double, finance_jobs double"
)
RUN_LOG_SCHEMA = "date string, time string, wanted long, saramin long, jobkorea long, remember long, total long"


def export_row(export_row, run_date, file_source, line_no, company, title, url, deadline="상시채용", skills="",
               description="", experience="", employment_type="", loaded_at=None):
    day = dt.date.fromisoformat(run_date)
    landed = loaded_at or dt.datetime.combine(day, dt.time(9, 45))
    return (export_row, day, file_source, line_no, None, None, None, company, title, "", "서울 강남구", experience,
            employment_type, "", skills, deadline, url, description, f"{run_date} 09:40", landed)


def prior_row(url, company="P", title="이전 공고"):
    return (url, dt.date(2026, 4, 13), "원티드", company, title, "기타", "", "", "정규직", "", "SQL", "상시채용", "", "2026-04-13 09:40")


def write_tables(spark, folder, exports, prior, history=(), run_log=()):
    spark.createDataFrame(list(exports), EXPORT_SCHEMA).write.parquet(f"{folder}/source_exports.parquet")
    spark.createDataFrame(list(prior), PRIOR_SCHEMA).write.parquet(f"{folder}/prior_snapshot.parquet")
    spark.createDataFrame(rule_rows(), RULE_SCHEMA).write.parquet(f"{folder}/rule_terms.parquet")
    spark.createDataFrame(list(history), HISTORY_SCHEMA).write.parquet(f"{folder}/job_history.parquet")
    spark.createDataFrame(list(run_log), RUN_LOG_SCHEMA).write.parquet(f"{folder}/run_log.parquet")
    return folder


# The six-line curation case: two URL collisions, one company-title collision,
# one skill-less survivor and one expired posting.
CASE_LINES = [
    export_row(1, "2026-06-12", "wanted", 1, "A", "SQL 분석가", "u1"),
    export_row(2, "2026-06-12", "wanted", 2, "B", "분석가", "u2"),
    export_row(3, "2026-06-12", "saramin", 1, "B", "분석가", "u3"),
    export_row(4, "2026-06-12", "saramin", 2, "C", "분석가", "u4", deadline="2026-06-11"),
    export_row(5, "2026-06-12", "jobkorea", 1, "D", "Python 분석가", "u1"),
    export_row(6, "2026-06-12", "remember", 1, "D", "Python 분석가", "u6", deadline="2026-06-12"),
]
CASE_PRIOR = [prior_row("u1"), prior_row("u9")]
