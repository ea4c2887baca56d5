"""Posting enrichment rules as Column expressions.

Each function maps conformed posting columns (texts with '' for missing) to one
derived column: industry class, skills, required years, employment type,
normalised deadline, salary text and experience text from structured bounds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import schema
from .rules import RuleBook, agency_label
from .text import column_sql, contains_any, is_blank, matched_terms, sql_string, utrim

# Ordered rules reading required years from free text. A value of None means
# "the first captured number"; rule order beats position in the text.
EXPERIENCE_RULES = (
    (r"경력\s*(\d+)년\s*이상", None),
    (r"경력\s*(\d+)\s*~\s*(\d+)년", None),
    (r"(\d+)년\s*이상\s*경력", None),
    (r"경력\s*(\d+)년", None),
    (r"신입\s*[·/]\s*경력", "0"),
    (r"경력\s*무관", "0"),
    (r"신입행원", "0"),
    (r"신입", "0"),
    (r"대리급", "3"),
    (r"과장급", "5"),
    (r"차장급", "7"),
    (r"부장급", "10"),
)

# Employment types inferred from text, in test order, with their trigger words.
INTERN_WORDS = ("인턴", "intern")
CONTRACT_WORDS = ("계약직", "계약 직", "contract")
FREELANCE_WORDS = ("프리랜서", "freelance")
PERMANENT_WORDS = ("정규직", "정규 직")
EMPLOYMENT_LABELS = ("인턴", "계약직", "프리랜서", "정규직")
# Description characters searched for employment words.
EMPLOYMENT_PREFIX_CHARS = 200

# Deadline texts meaning "open-ended".
OPEN_ENDED_ALIASES = ("상시채용", "채용시", "상시")


def _u(pattern: str) -> str:
    """Unicode-aware \\s and \\d, as in Python's re."""
    return "(?U)" + pattern


# ---------------------------------------------------------------- industry
def industry_text(company: Column, description: Column, title: Column) -> Column:
    """Lower-cased text searched by the keyword tier of the industry rule."""
    return F.lower(F.concat_ws(" ", description, title, company, F.lit("")))


def industry_class(company: str, raw_label: str, text: str, book: RuleBook) -> Column:
    """Five-tier first match: exact company, agency word, raw label, text keyword, other.

    Arguments name columns: the company, the board's raw industry label and
    ``industry_text`` computed once per row. The rule is written as one SQL
    expression, so even long dictionaries plan quickly.
    """
    overrides = book.first_labels("company_override")
    company_sql, label_sql, text_sql = column_sql(company), column_sql(raw_label), column_sql(text)
    tiers = []
    if overrides:
        pairs = ", ".join(f"{sql_string(k)}, {sql_string(v)}" for k, v in overrides.items())
        tiers.append(f"try_element_at(map({pairs}), {company_sql})")
    agency_terms = book.terms("agency")
    if agency_terms:
        cond = " OR ".join(f"contains(lower({company_sql}), lower({sql_string(t)}))" for t in agency_terms)
        tiers.append(f"CASE WHEN {cond} THEN {sql_string(agency_label(book))} END")
    label_pairs = book.labelled("label_map")
    if label_pairs:
        tiers.append("CASE " + " ".join(f"WHEN contains({label_sql}, {sql_string(t)}) THEN {sql_string(lab)}" for t, lab in label_pairs) + " END")
    classes = book.groups("industry_keyword")
    if classes:
        branches = []
        for cls, terms in classes:
            cond = " OR ".join(f"contains({text_sql}, lower({sql_string(t)}))" for t in terms)
            branches.append(f"WHEN {cond} THEN {sql_string(cls)}")
        tiers.append("CASE " + " ".join(branches) + " END")
    tiers.append(sql_string(schema.OTHER_CLASS))
    return F.expr("coalesce(" + ", ".join(tiers) + ")")


# ---------------------------------------------------------------- skills
def skill_text(description: Column, title: Column) -> Column:
    return F.concat_ws(" ", description, title)


def backfill_skills(
    skills: Column, description: Column, title: Column, source: Column, book: RuleBook, lowered: str | None = None
) -> Column:
    """Listed skills, else dictionary skills in description and title, else a marker.

    ``lowered`` names a column holding the lower-cased ``skill_text`` when it
    is already computed.
    """
    text = skill_text(description, title)
    hits = matched_terms(lowered, book.skills, lowered=True) if lowered is not None else matched_terms(text, book.skills)
    found = F.array_join(hits, ", ")
    return (
        F.when(skills != F.lit(""), skills)
        .when(is_blank(text), F.lit(""))
        .when(found != F.lit(""), found)
        .when(source == F.lit(schema.BOARD_LABELS[schema.SARAMIN]), F.lit(schema.UNVERIFIED))
        .otherwise(F.lit(""))
    )


# ---------------------------------------------------------------- experience
def experience_from_text(text: Column) -> Column:
    """Years stated in free text by the first matching rule, as text; '' when none."""
    out = None
    for pattern, value in EXPERIENCE_RULES:
        cond = text.rlike(_u(pattern))
        val = F.regexp_extract(text, _u(pattern), 1) if value is None else F.lit(value)
        out = F.when(cond, val) if out is None else out.when(cond, val)
    return out.otherwise(F.lit(""))


def normalize_experience(text: Column) -> Column:
    """Whole years from experience text; entry level and 'no requirement' are 0."""
    x = utrim(F.coalesce(text, F.lit("")))
    digits = F.regexp_extract(x, r"(\d+)", 1)
    return (
        F.when(x == F.lit(""), F.lit(None).cast("int"))
        .when(x.contains("신입") & ~x.contains("경력"), F.lit(0))
        .when(x.contains("무관"), F.lit(0))
        .otherwise(F.nullif(digits, F.lit("")).try_cast("int"))
    )


def experience_years(experience: Column, description: Column, title: Column) -> Column:
    """Given experience text, or else years found in description and title, as an int."""
    text = F.concat_ws(" ", description, title)
    chosen = F.when(experience.isin("", "nan"), experience_from_text(text)).otherwise(experience)
    return normalize_experience(chosen)


# ---------------------------------------------------------------- employment
def employment_type(current: Column, title: Column, description: Column) -> Column:
    """Given employment type, else inferred from title and the description's start."""
    low_title = F.lower(title)
    window = F.concat_ws(" ", low_title, F.lower(F.substring(description, 1, EMPLOYMENT_PREFIX_CHARS)))
    inferred = (
        F.when(contains_any(low_title, INTERN_WORDS), F.lit(EMPLOYMENT_LABELS[0]))
        .when(contains_any(window, CONTRACT_WORDS), F.lit(EMPLOYMENT_LABELS[1]))
        .when(contains_any(window, FREELANCE_WORDS), F.lit(EMPLOYMENT_LABELS[2]))
        .when(contains_any(window, PERMANENT_WORDS), F.lit(EMPLOYMENT_LABELS[3]))
        .otherwise(F.lit(schema.UNDISCLOSED))
    )
    return F.when(current.isin("", "nan", schema.UNDISCLOSED), inferred).otherwise(current)


def map_code(code: Column, book: RuleBook, rule_set: str = "employment_code", default: str = schema.UNDISCLOSED) -> Column:
    """Exact lookup of a code in a rule set's labels, with a default."""
    mapping = book.first_labels(rule_set)
    if not mapping:
        return F.lit(default)
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(lookup, code), F.lit(default))


# ---------------------------------------------------------------- deadlines
def _yearless_date(month: Column, day: Column, run_date: Column) -> Column:
    m = month.try_cast("long")
    d = day.try_cast("long")
    year = F.year(run_date) + F.when(m < F.month(run_date), F.lit(1)).otherwise(F.lit(0))
    return F.format_string("%04d-%02d-%02d", year, m, d)


def _iso(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")


def normalize_deadline(deadline: Column, file_source: Column, run_date: Column) -> Column:
    """Board deadline text rewritten as ISO dates relative to the run date."""
    x = utrim(deadline)
    sentinel = deadline.isNull() | x.isin("", *OPEN_ENDED_ALIASES)
    d_n = F.regexp_extract(x, r"D-(\d+)", 1)
    dot = r"~(\d+)\.(\d+)"
    slash_spaced = _u(r"~\s*(\d+)/(\d+)")
    slash = r"~(\d+)/(\d+)"
    saramin = (
        F.when(sentinel, F.lit(schema.OPEN_ENDED))
        .when(x.contains("오늘"), _iso(run_date))
        .when(x.contains("내일"), _iso(F.date_add(run_date, 1)))
        .when(x.rlike(r"D-(\d+)"), _iso(F.date_add(run_date, d_n.try_cast("int"))))
        .when(x.rlike(dot), _yearless_date(F.regexp_extract(x, dot, 1), F.regexp_extract(x, dot, 2), run_date))
        .when(
            x.rlike(slash_spaced),
            _yearless_date(F.regexp_extract(x, slash_spaced, 1), F.regexp_extract(x, slash_spaced, 2), run_date),
        )
        .otherwise(x)
    )
    jobkorea = (
        F.when(sentinel, F.lit(schema.OPEN_ENDED))
        .when(x.rlike(slash), _yearless_date(F.regexp_extract(x, slash, 1), F.regexp_extract(x, slash, 2), run_date))
        .otherwise(x)
    )
    return (
        F.when(file_source == F.lit(schema.SARAMIN), saramin)
        .when(file_source == F.lit(schema.JOBKOREA), jobkorea)
        .otherwise(deadline)
    )


def jobkorea_deadline(value: Column, run_date: Column) -> Column:
    return normalize_deadline(value, F.lit(schema.JOBKOREA), run_date)


def saramin_deadline(value: Column, run_date: Column) -> Column:
    return normalize_deadline(value, F.lit(schema.SARAMIN), run_date)


def is_active(deadline: Column, run_date: Column) -> Column:
    """Open-ended, blank or not yet passed, compared as 'YYYY.MM.DD' text."""
    head = F.translate(F.substring(deadline, 1, 10), "-", ".")
    today = F.date_format(run_date, "yyyy.MM.dd")
    return deadline.isin("", schema.OPEN_ENDED) | (head >= today)


# ---------------------------------------------------------------- structured payload fields
def format_salary(lo: Column, hi: Column) -> Column:
    """'a~b만원', 'a만원 이상' or '' from salary bounds (0 counts as missing)."""
    a = F.when(lo != 0, lo)
    b = F.when(hi != 0, hi)
    return (
        F.when(a.isNotNull() & b.isNotNull(), F.format_string("%d~%d만원", a, b))
        .when(a.isNotNull(), F.format_string("%d만원 이상", a))
        .otherwise(F.lit(""))
    )


def experience_wanted_style(lo: Column) -> Column:
    return F.when(lo.isNull(), F.lit("")).otherwise(lo.cast("string"))


def experience_remember_style(lo: Column, hi: Column) -> Column:
    return (
        F.when(lo.isNull(), F.lit(""))
        .when(lo == 0, F.lit("신입"))
        .when(hi.isNotNull(), F.format_string("%d~%d년", lo, hi))
        .otherwise(F.format_string("%d년 이상", lo))
    )
