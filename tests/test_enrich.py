"""Posting enrichment rules on hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobtide.functions import enrich
from jobtide.functions.rules import RuleBook
from jobtide.functions.text import adjacent_pairs, matched_terms, occurrences, split_skills, strip_separators, tokens

from .rules import RULE_SCHEMA, book, rule_rows

AS_OF = dt.date(2026, 6, 12)


def evaluate(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("out")).collect()]


def test_rule_book_reads_table_in_term_order(spark):
    table = spark.createDataFrame(list(reversed(rule_rows())), RULE_SCHEMA)
    loaded = RuleBook.from_table(table)
    assert loaded.skills == ["SQL", "MySQL", "Python", "Looker Studio", "Looker", "Node.js"]
    assert loaded.groups("industry_keyword")[0] == ("헬스케어·바이오", ["병원"])


def test_rule_book_takes_a_large_dictionary(spark):
    terms = [(n, "skill", n, f"skill {n}", None) for n in range(1, 25_001)]
    assert RuleBook.from_table(spark.createDataFrame(terms, RULE_SCHEMA)).skills == [t[3] for t in terms]


def test_matched_terms_are_substrings_in_dictionary_order(spark):
    out = evaluate(spark, [("MySQL, Looker Studio",), ("",), (None,), ("python3 and NODE.JS",)], "t string",
                   F.array_join(matched_terms(F.col("t"), book().skills), ", "))
    assert out == ["SQL, MySQL, Looker Studio, Looker", "", "", "Python, Node.js"]


@pytest.mark.parametrize(
    "skills,description,title,source,expected",
    [
        ("Excel", "SQL", "x", "원티드", "Excel"),
        ("", "", "분석가", "사람인", "미확인"),
        ("", "", "분석가", "원티드", ""),
        ("", " ", "\t", "사람인", ""),
        ("", "we use mysql", "분석가", "잡코리아", "SQL, MySQL"),
    ],
)
def test_backfill_skills(spark, skills, description, title, source, expected):
    c = F.col
    out = evaluate(spark, [(skills, description, title, source)], "s string, d string, t string, src string",
                   enrich.backfill_skills(c("s"), c("d"), c("t"), c("src"), book()))
    assert out == [expected]


@pytest.mark.parametrize(
    "company,label,title,expected",
    [
        ("쿠팡", "금융", "분석가", "이커머스·유통"),
        ("가나컨설팅", "", "분석가", "헤드헌팅"),
        ("X", "금융 서비스", "분석가", "금융·보험"),
        ("X", "", "Business Analyst", "제조·모빌리티"),
        ("X", "", "분석가", "기타"),
        ("쿠팡 ", "", "분석가", "기타"),
        ("은행", "", "병원 분석가", "헬스케어·바이오"),
    ],
)
def test_industry_tiers(spark, company, label, title, expected):
    c = F.col
    df = spark.createDataFrame([(company, label, "", title)], "c string, l string, d string, t string")
    df = df.withColumn("x", enrich.industry_text(c("c"), c("d"), c("t")))
    assert [r[0] for r in df.select(enrich.industry_class("c", "l", "x", book())).collect()] == [expected]


def test_rule_terms_with_quotes_and_backslashes(spark):
    from jobtide.functions.rules import RuleBook

    odd = RuleBook({"skill": (("O'Reilly", None), ("C\\+", None), ("a%b", None))})
    df = spark.createDataFrame([("read o'reilly and c\\+ with A%B",)], "t string")
    out = df.select(F.array_join(matched_terms("t", odd.skills), "|")).first()[0]
    assert out == "O'Reilly|C\\+|a%b"


@pytest.mark.parametrize(
    "experience,text,expected",
    [
        ("", "신입 또는 경력 3년 이상", 3),
        ("", "경력 2~5년", 2),
        ("", "과장급 채용", 5),
        ("", "아무 조건 없음", None),
        ("신입", "", 0),
        ("경력무관", "", 0),
        ("3.0", "", 3),
        ("3~5년", "", 3),
        ("신입·경력", "경력 7년 이상", None),
        ("nan", "경력 4년", 4),
        ("  ", "", None),
    ],
)
def test_experience_years(spark, experience, text, expected):
    c = F.col
    out = evaluate(spark, [(experience, text, "")], "e string, d string, t string",
                   enrich.experience_years(c("e"), c("d"), c("t")))
    assert out == [expected]


def test_experience_bounds_styles(spark):
    rows = [(0, 3), (2, 5), (2, None), (None, 5), (None, None)]
    c = F.col
    out = evaluate(spark, rows, "lo long, hi long", enrich.experience_remember_style(c("lo"), c("hi")))
    assert out == ["신입", "2~5년", "2년 이상", "", ""]
    assert evaluate(spark, [(0,), (None,), (7,)], "lo long", enrich.experience_wanted_style(c("lo"))) == ["0", "", "7"]


def test_employment_type(spark):
    long_prefix = "가" * 200
    rows = [
        ("", "International Analyst", ""),
        ("", "분석가", long_prefix + " contract"),
        ("", "분석가", "contract 포지션"),
        ("미공개", "분석가", "정규 직 채용"),
        ("정규직", "Intern", ""),
        ("nan", "Freelance analyst", ""),
    ]
    c = F.col
    out = evaluate(spark, rows, "e string, t string, d string", enrich.employment_type(c("e"), c("t"), c("d")))
    assert out == ["인턴", "미공개", "계약직", "정규직", "정규직", "프리랜서"]


def test_saramin_and_jobkorea_deadlines(spark):
    rows = [
        ("saramin", "오늘마감"),
        ("saramin", "내일마감"),
        ("saramin", "D-3"),
        ("saramin", "~06.01(월)"),
        ("saramin", "~ 01/05(화)"),
        ("saramin", "채용시"),
        ("saramin", None),
        ("saramin", " 수시채용 "),
        ("jobkorea", "~07/01"),
        ("jobkorea", "~ 07/01"),
        ("jobkorea", "상시"),
        ("wanted", " 2026-07-01 "),
        ("remember", None),
    ]
    c = F.col
    df = spark.createDataFrame([(s, d, AS_OF) for s, d in rows], "f string, d string, a date")
    out = [r[0] for r in df.select(enrich.normalize_deadline(c("d"), c("f"), c("a"))).collect()]
    assert out == [
        "2026-06-12", "2026-06-13", "2026-06-15", "2026-06-01", "2027-01-05", "상시채용", "상시채용", "수시채용",
        "2026-07-01", "~ 07/01", "상시채용", " 2026-07-01 ", None,
    ]


def test_active_is_a_text_comparison(spark):
    rows = [("2026-06-12",), ("2026-06-11",), ("",), ("~ 01/01",), ("06/14",), ("상시채용",), ("2026-06-12 18:00",)]
    df = spark.createDataFrame([(d, AS_OF) for (d,) in rows], "d string, a date")
    out = [r[0] for r in df.select(enrich.is_active(F.col("d"), F.col("a"))).collect()]
    assert out == [True, False, True, True, False, True, True]


def test_format_salary(spark):
    rows = [(4000, 6000), (4000, 0), (None, 6000), (0, 0), (None, None), (3500, None)]
    out = evaluate(spark, rows, "a long, b long", enrich.format_salary(F.col("a"), F.col("b")))
    assert out == ["4000~6000만원", "4000만원 이상", "", "", "", "3500만원 이상"]


def test_employment_codes(spark):
    out = evaluate(spark, [("regular",), ("Regular",), (None,), ("intern",)], "c string", enrich.map_code(F.col("c"), book()))
    assert out == ["정규직", "미공개", "미공개", "인턴"]


def test_text_helpers(spark):
    df = spark.createDataFrame([("SQL and Python, Node.js",), ("단어",), (None,)], "d string")
    words = F.filter(tokens(strip_separators(F.col("d"))), lambda t: ~t.isin("and"))
    out = [r[0] for r in df.select(adjacent_pairs(words)).collect()]
    assert out == [["SQL Python", "Python Node", "Node js"], [], []]
    skills = [r[0] for r in spark.createDataFrame([(" SQL , ,미확인, Python ,",)], "s string").select(split_skills(F.col("s"), ("미확인",))).collect()]
    assert skills == [["SQL", "Python"]]


def test_competency_occurrences_count_nested_terms(spark):
    df = spark.createDataFrame([("power bi",), ("rrr",), ("",)], "t string")
    total = occurrences(F.col("t"), "power bi") + occurrences(F.col("t"), "bi") + occurrences(F.col("t"), "r")
    assert [r[0] for r in df.select(total).collect()] == [3, 3, 0]
