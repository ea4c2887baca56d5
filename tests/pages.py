"""Landed payloads made up for the tests: one run of four boards, with broken fetches."""

from __future__ import annotations

import datetime as dt
import json

from .rules import RULE_SCHEMA, rule_rows

PAGE_SCHEMA = (
    "page_id long, run_date date, source string, kind string, keyword string, keyword_rank int, page int, "
    "posting_id string, status int, body string, fetched_at timestamp_ntz"
)
DAY = dt.date(2026, 6, 12)
AT = dt.datetime(2026, 6, 12, 9, 31)


def page(pid, source, kind, body, keyword="데이터", rank=1, page_no=1, posting_id=None, status=200):
    return (pid, DAY, source, kind, keyword, rank, page_no, posting_id, status, body, AT)


WANTED_LIST_1 = {
    "links": {"next": "/next"},
    "data": [
        {"id": 1, "position": "Data Analyst", "company": {"name": "가나"}, "address": {"location": "서울", "district": "강남구"}, "due_time": None},
        {"id": 2, "position": "Frontend Developer", "company": {"name": "다라"}, "address": {"location": "서울", "district": ""}, "due_time": None},
        {"id": 3, "position": "BI 분석가", "company": {"name": "마바"}, "address": {"location": "부산", "district": ""}, "due_time": "2026-07-01"},
    ],
}
WANTED_LIST_2 = {"links": {"next": None}, "data": [{"id": 1, "position": "Data Analyst", "company": {"name": "가나"}, "address": None, "due_time": None}]}
WANTED_DETAIL_1 = {"data": {"job": {
    "detail": {"main_tasks": "지표 관리", "requirements": "SQL, Airflow 경험", "preferred_points": ""},
    "skill_tags": [], "annual_from": 2, "annual_to": 5, "address": {"location": "경기", "district": ""},
    "employment_type": "contract", "company": {"industry_name": "IT, 플랫폼"}}}}
REMEMBER_LIST = {
    "meta": {"page": 1, "total_count": 3},
    "data": [
        {"id": 7, "title": "데이터 분석가", "organization": {"name": "사아"}, "industries": [{"name": "금융"}, {"name": "IT"}],
         "addresses": [{"address_level1": "서울", "address_level2": "중구"}], "min_experience": 0, "max_experience": 3,
         "min_salary": 4000, "max_salary": 6000, "ends_at": "2026-06-30T14:59:59.000Z", "job_description": "Python 모델링",
         "qualifications": "", "preferred_qualifications": "mysql", "job_categories": [{"level1": "데이터", "level2": ""}]},
        {"id": 8, "title": "분석가", "organization": {"name": "자차"}, "industries": [], "addresses": [],
         "min_experience": None, "max_experience": 5, "min_salary": 0, "max_salary": 5000, "ends_at": None,
         "job_description": "스킬 없음", "qualifications": None, "preferred_qualifications": None, "job_categories": []},
        {"id": 9, "title": "Frontend 분석가", "organization": {"name": "카타"}, "industries": [], "addresses": [],
         "min_experience": 2, "max_experience": None, "min_salary": None, "max_salary": None, "ends_at": None,
         "job_description": "SQL", "qualifications": None, "preferred_qualifications": None, "job_categories": []},
    ],
}
SARAMIN_HTML = "".join([
    '<div class="item_recruit" value="101"><h2 class="job_tit"><a href="/v?rec_idx=101" title=" 데이터 분석가 &amp; BI "><span>x</span></a></h2>'
    '<div class="job_condition"><span><a href="#">서울</a> <a href="#">마포구</a></span><span>경력 2년↑</span><span>학력무관</span><span>정규직</span></div>'
    '<div class="job_date"><span class="date">~06.20(토)</span></div><strong class="corp_name"><a> 가나 </a></strong></div>',
    '<div class="item_recruit" value="102"><h2 class="job_tit"><a href="/v" title="">SQL analyst</a></h2>'
    '<div class="job_condition"><span>신입</span></div><strong class="corp_name">다라</strong></div>',
    '<div class="item_recruit" value="103"><h2 class="job_tit"><a href="/v" title="Frontend 분석가"></a></h2></div>',
    '<div class="item_recruit" value="104"><h2 class="job_tit"><a href="/v" title="마케터"></a></h2></div>',
    '<div class="item_recruit" value=""><h2 class="job_tit"><a href="/v" title="데이터 분석가 (신입)"></a></h2></div>',
    '<div class="item_recruit" value="105"><h2 class="job_tit"></h2></div>',
])
JOBKOREA_LIST = (
    '<html><body><section>'
    '<div class="list-item"><div><a href="/Recruit/GI_Read/201?Oem=1"><span class="text-typo-b1-18"></span></a>'
    '<span class="text-gray700 text-typo-b2-16">가나</span></div></div>'
    '<div class="list-item"><div><a href="/Recruit/GI_Read/201?x=2"><span class="text-typo-b1-18">숨은 공고</span></a>'
    '<span class="text-gray700 text-typo-b2-16">가나</span></div></div>'
    '<div class="list-item"><div><a href="/Recruit/GI_Read/abc"><span class="text-typo-b1-18">잘못된 id</span></a></div></div>'
    '<div class="list-item"><div><a href="/Recruit/GI_Read/202?y=1"><span class="font-semibold text-typo-b1-18"> 데이터 분석가 </span></a>'
    '<span class="truncate text-gray700 text-typo-b2-16">다라 &amp; 마</span></div></div>'
    '<div class="list-item"><div><a href="/Recruit/GI_Read/203"><span class="text-typo-b1-18">Frontend 개발자</span></a>'
    '<span class="text-gray700 text-typo-b2-16">바사</span></div></div>'
    '<span class="text-gray700 text-typo-b2-16">연관검색어</span>'
    '</section></body></html>'
)
JOBKOREA_DETAIL = (
    '<html><body><span class="whitespace-pre-wrap">모집요강</span><span class="whitespace-pre-wrap">정규직</span>'
    '<span class="whitespace-pre-wrap">경력 3~5년</span><span class="whitespace-pre-wrap">서울 강남구</span>'
    '<span class="whitespace-pre-wrap">~07/01</span><iframe src="/Recruit/Frame?Gno=202&amp;a=1"></iframe>'
    '<iframe src="https://other.example/x"></iframe></body></html>'
)
JOBKOREA_FRAME = "<html><body> 업무: SQL 과 Python &amp; Looker Studio 활용 </body></html>"


def landed_rows():
    return [
        page(1, "wanted", "list", json.dumps(WANTED_LIST_1)),
        page(2, "wanted", "list", json.dumps(WANTED_LIST_2), page_no=2),
        page(3, "wanted", "detail", json.dumps(WANTED_DETAIL_1), posting_id="1"),
        page(3, "wanted", "detail", json.dumps(WANTED_DETAIL_1), posting_id="1"),  # fetched twice
        page(4, "wanted", "list", '{"links": {"next": null}, "data": [', keyword="BI", rank=2),  # cut in half
        page(5, "remember", "list", json.dumps(REMEMBER_LIST)),
        page(6, "saramin", "list", json.dumps({"count": "1,234", "innerHTML": SARAMIN_HTML})),
        page(7, "saramin", "list", json.dumps({"count": "0", "innerHTML": ""}), page_no=2),
        page(8, "saramin", "list", "", page_no=3, status=500),
        page(9, "jobkorea", "list", JOBKOREA_LIST),
        page(10, "jobkorea", "detail", JOBKOREA_DETAIL, posting_id="202"),
        page(11, "jobkorea", "iframe", JOBKOREA_FRAME, posting_id="202"),
        page(12, "jobkorea", "detail", "", posting_id="201", status=500),
    ]


def write_pages(spark, folder):
    spark.createDataFrame(landed_rows(), PAGE_SCHEMA).write.parquet(f"{folder}/landed_pages.parquet")
    spark.createDataFrame(rule_rows(), RULE_SCHEMA).write.parquet(f"{folder}/rule_terms.parquet")
    return folder
