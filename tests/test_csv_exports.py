"""Reading board export CSV files by column name."""

from __future__ import annotations

import os

from jobtide.sources.exports import conform, read_export_csv

# Made-up export lines: a BOM before the first header, a repeated column, a
# missing column, an extra column and a quoted description over two lines.
CSV_TEXT = (
    "﻿source,company,title,title,skills,salary,url,description,deadline,crawled_at,extra\n"
    '원티드,가나,Data Analyst,ignored,SQL,,u1,"first line\nsecond line",상시채용,2026-06-12 09:40,x\n'
    "원티드,다라,BI 분석가,ignored,,4000만원,u2,,2026-07-01,2026-06-12 09:41,y\n"
)


def test_csv_is_read_by_name(spark, scratch):
    path = os.path.join(scratch, "wanted.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(CSV_TEXT)
    lines = read_export_csv(spark, path, "wanted", "2026-06-12")
    rows = sorted(lines.collect(), key=lambda r: r.line_no)
    assert [r.line_no for r in rows] == [1, 2]
    assert rows[0].title == "Data Analyst" and rows[0].description == "first line\nsecond line"
    assert rows[0].location is None and rows[1].salary == "4000만원"
    posting = sorted(conform(lines.withColumn("export_row", lines.line_no.cast("long"))).collect(), key=lambda r: r.line_no)
    assert posting[0].source == "원티드" and posting[0].source_rank == 1
    assert posting[0].salary == "미공개" and posting[0].employment_type == "미공개" and posting[0].location == ""


def test_missing_and_header_only_exports_give_no_rows(spark, scratch):
    assert read_export_csv(spark, os.path.join(scratch, "absent.csv"), "saramin", "2026-06-12").count() == 0
    path = os.path.join(scratch, "empty.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("source,company,title,industry,location,experience,employment_type,skills,salary,deadline,url,description,crawled_at\n")
    assert read_export_csv(spark, path, "saramin", "2026-06-12").count() == 0


def test_run_exports_feed_the_curation(spark, scratch):
    from jobtide.functions.rules import RuleBook
    from jobtide.plans.curate import curate
    from jobtide.sources.exports import read_run_exports

    from .rules import book

    header = "source,company,title,industry,location,experience,employment_type,salary,skills,deadline,url,description,crawled_at\n"
    with open(os.path.join(scratch, "wanted.csv"), "w", encoding="utf-8") as f:
        f.write(header + "원티드,가나,SQL 분석가,,서울,,,,,상시채용,u1,,2026-06-12 09:40\n")
    with open(os.path.join(scratch, "saramin.csv"), "w", encoding="utf-8") as f:
        f.write("﻿" + header + "사람인,가나,SQL 분석가,,서울,,,,,상시채용,u2,,2026-06-12 09:41\n사람인,다라,분석가,,부산,,,,,상시채용,u3,,2026-06-12 09:42\n")
    lines = read_run_exports(spark, scratch, "2026-06-12")
    assert lines.count() == 3 and lines.select("export_row").distinct().count() == 3
    snap = curate(conform(lines, distinct=False), book())
    rows = {r.url: r for r in snap.collect()}
    assert sorted(rows) == ["u1", "u3"]
    assert rows["u1"].skills == "SQL" and rows["u3"].skills == "미확인"
    assert isinstance(book(), RuleBook)
