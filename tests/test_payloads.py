"""Payload jobs on hand-made pages of every board, including broken fetches."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from jobtide.plans import collect
from jobtide.sources import html, payloads

from .pages import JOBKOREA_LIST, PAGE_SCHEMA, SARAMIN_HTML, page, write_pages
from .rules import RULE_SCHEMA, rule_rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_pages(spark, str(tmp_path_factory.mktemp("pages")))


def by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r.asDict() for r in df.collect()}


def test_html_extractors_decode_entities_and_nesting():
    cards = html.saramin_cards(SARAMIN_HTML)
    assert [c["value"] for c in cards] == ["101", "102", "103", "104", "", "105"]
    assert cards[0]["title_attr"] == "데이터 분석가 & BI" and cards[0]["company"] == "가나"
    assert cards[0]["conditions"][0] == {"has_link": True, "link_text": "서울 마포구", "text": "서울 마포구"}
    assert cards[5]["has_link"] is False
    links = html.jobkorea_links(JOBKOREA_LIST)
    assert [l["raw_id"] for l in links] == ["201", "201", "abc", "202", "203"]
    assert links[3]["title"] == "데이터 분석가" and links[3]["company"] == "다라 & 마"
    assert html.parse("<div><p>a<br>b</div>c").text() == "abc"


def test_quarantine_reasons(spark, folder):
    bad = by(collect.quarantine_bad_payloads(spark, folder), "page_id")
    assert {k: v["reason"] for k, v in bad.items()} == {4: "invalid_json", 8: "status", 12: "status"}


def test_unpack_pages(spark, folder):
    pages = by(collect.unpack_pages(spark, folder), "page_id")
    assert sorted(pages) == [1, 2, 4, 5, 6, 7, 8, 9]
    assert (pages[1]["items"], pages[1]["has_next"], pages[2]["has_next"]) == (3, True, False)
    assert (pages[4]["valid"], pages[4]["items"], pages[4]["has_next"]) == (False, 0, None)
    assert (pages[5]["items"], pages[5]["total_count"]) == (3, 3)
    assert (pages[6]["items"], pages[6]["total_count"], pages[6]["has_next"]) == (6, 1234, None)
    assert pages[9]["items"] == 3


def test_wanted_export(spark, folder):
    rows = by(collect.wanted_export(spark, folder), "url")
    assert sorted(rows) == ["https://www.wdjobs.example/wd/1", "https://www.wdjobs.example/wd/3"]
    one = rows["https://www.wdjobs.example/wd/1"]
    assert (one["location"], one["skills"], one["experience"], one["employment_type"]) == ("경기", "SQL, Airflow", "2", "계약직")
    assert (one["industry"], one["deadline"], one["description"], one["job_label"]) == ("IT, 플랫폼", "상시채용", "지표 관리 SQL, Airflow 경험", "데이터")
    three = rows["https://www.wdjobs.example/wd/3"]
    assert (three["location"], three["skills"], three["employment_type"], three["deadline"]) == ("부산", "", "미공개", "2026-07-01")


def test_remember_export(spark, folder):
    rows = by(collect.remember_export(spark, folder), "url")
    assert list(rows) == ["https://career.rmbapp.example/job/postings/7"]
    r = rows["https://career.rmbapp.example/job/postings/7"]
    assert (r["skills"], r["industry"], r["location"], r["job_label"]) == ("SQL, MySQL, Python", "금융, IT", "서울 중구", "데이터")
    assert (r["experience"], r["salary"], r["deadline"]) == ("신입", "4000~6000만원", "2026-06-30")
    fmt = by(collect.format_salary(spark, folder), "position")
    assert [fmt[i]["salary"] for i in (1, 2, 3)] == ["4000~6000만원", "", ""]


def test_saramin_export(spark, folder):
    rows = by(collect.saramin_export(spark, folder), "url")
    prefix = "https://www.srmrecruit.example/zf_user/jobs/relay/view?rec_idx="
    assert sorted(rows) == ["", prefix + "101", prefix + "102"]
    first = rows[prefix + "101"]
    assert (first["title"], first["location"], first["experience"], first["employment_type"]) == (
        "데이터 분석가 & BI", "서울 마포구", "경력 2년↑", "정규직")
    assert first["deadline"] == "2026-06-20"
    second = rows[prefix + "102"]
    assert (second["title"], second["skills"], second["experience"], second["deadline"]) == ("SQL analyst", "SQL", "신입", "상시채용")


def test_jobkorea_export(spark, folder):
    rows = by(collect.jobkorea_export(spark, folder), "url")
    assert list(rows) == ["https://www.jkcareer.example/Recruit/GI_Read/202"]
    r = rows["https://www.jkcareer.example/Recruit/GI_Read/202"]
    assert (r["title"], r["company"], r["employment_type"], r["experience"], r["location"]) == (
        "데이터 분석가", "다라 & 마", "정규직", "3", "서울 강남구")
    assert (r["deadline"], r["skills"]) == ("2026-07-01", "SQL, Python, Looker Studio, Looker")
    assert r["description"] == "업무: SQL 과 Python & Looker Studio 활용"


def test_page_level_reports(spark, folder):
    frames = by(collect.extract_iframe_links(spark, folder), "position")
    assert frames[1]["link"] == "https://www.jkcareer.example/Recruit/Frame?Gno=202&a=1"
    assert frames[2]["link"] == "https://other.example/x"
    audit = collect.card_extraction_audit(spark, folder).first()
    assert (audit.linked_ids, audit.companies, audit.gap) == (3, 5, -2)
    companies = [r.company for r in collect.drop_boilerplate_company(spark, folder).orderBy("position").collect()]
    assert companies == ["가나", "가나", "다라 & 마", "바사"]
    refs = by(collect.canonical_url(spark, folder), "page_id", "position")
    assert refs[(9, 3)]["url"] == "" and refs[(9, 2)]["url"].endswith("/201")
    assert refs[(6, 5)]["url"] == ""


def test_attach_details_keeps_missing(spark, folder):
    rows = by(collect.attach_details(spark, folder), "list_page_id", "position")
    assert rows[(1, 1)]["detail_page_id"] == 3 and rows[(1, 3)]["detail_page_id"] is None
    assert rows[(9, 4)]["detail_page_id"] == 10
    assert (9, 1) not in rows and (9, 2) not in rows


def test_bound_pages(spark, folder):
    rows = by(collect.bound_pages(spark, folder), "source", "keyword")
    assert (rows[("wanted", "데이터")]["pages_read"], rows[("wanted", "데이터")]["items_read"]) == (2, 4)
    assert rows[("wanted", "BI")]["pages_read"] == 0
    assert (rows[("saramin", "데이터")]["pages_read"], rows[("saramin", "데이터")]["items_read"]) == (1, 6)
    assert rows[("jobkorea", "데이터")]["pages_read"] == 1


def test_a_search_word_with_more_pages_than_any_collector_reads(spark, scratch):
    """600 result pages of one search word, made up for the test, with two items on every page."""
    body = json.dumps({"links": {"next": "/next"}, "data": [{"id": 1}, {"id": 2}]})
    ending = json.dumps({"links": {"next": None}, "data": [{"id": 1}]})
    rows = [page(n, "wanted", "list", body, page_no=n) for n in range(1, 601)]
    rows += [page(1000 + n, "wanted", "list", ending if n == 7 else body, keyword="BI", page_no=n) for n in range(1, 601)]
    spark.createDataFrame(rows, PAGE_SCHEMA).write.parquet(f"{scratch}/landed_pages.parquet")
    spark.createDataFrame(rule_rows(), RULE_SCHEMA).write.parquet(f"{scratch}/rule_terms.parquet")
    found = by(collect.bound_pages(spark, scratch), "keyword")
    assert (found["데이터"]["pages_read"], found["데이터"]["items_read"]) == (250, 500)
    assert (found["BI"]["pages_read"], found["BI"]["items_read"]) == (7, 13)


def test_curate_from_payloads(spark, folder):
    rows = by(collect.curate_from_payloads(spark, folder), "url")
    assert "https://www.wdjobs.example/wd/3" not in rows  # no skills on a board with descriptions
    assert rows["https://www.wdjobs.example/wd/1"]["source"] == "원티드"
    assert rows["https://career.rmbapp.example/job/postings/7"]["experience"] == "0"
    assert rows[""]["source"] == "사람인"


def test_only_one_whole_json_value_is_valid(spark):
    cases = {'{"a":1}\n': True, '{"a":1,"a":2}': True, " [1] ": True, "3": True, '{"a":1}{"b":2}': False, '{"a":1} x}': False, '{"a":[1,': False, '1,2': False, "{": False}
    rows = spark.createDataFrame([(b, ok) for b, ok in cases.items()], "body string, ok boolean")
    reason = payloads.bad_reason(F.lit("wanted"), F.lit(200), F.col("body"))
    assert {r.body: r.good for r in rows.select("body", reason.isNull().alias("good")).collect()} == cases
