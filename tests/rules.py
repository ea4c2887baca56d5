"""A small rule dictionary made up for the tests (same shape as the rule table)."""

from jobtide.functions.rules import RuleBook

ENTRIES = {
    "skill": (("SQL", None), ("MySQL", None), ("Python", None), ("Looker Studio", None), ("Looker", None), ("Node.js", None)),
    "skill_wanted": (("SQL", None), ("Python", None), ("Airflow", None)),
    "title_exclude": (("Frontend", None), ("백엔드", None)),
    "title_require": (("BI ", None), ("analyst", None), ("분석가", None)),
    "company_override": (("쿠팡", "이커머스·유통"),),
    "agency": (("컨설팅", "헤드헌팅"), ("서치", "헤드헌팅")),
    "label_map": (("금융", "금융·보험"), ("IT", "IT·플랫폼·SaaS")),
    "industry_keyword": (
        ("병원", "헬스케어·바이오"),
        ("은행", "금융·보험"),
        ("ess", "제조·모빌리티"),
        ("플랫폼", "IT·플랫폼·SaaS"),
    ),
    "competency": (("Power BI", "Data/BI"), ("BI", "Data/BI"), ("R", "Data/BI"), ("CRM", "CRM/Marketing")),
    "stop_word": (("and", None), ("있습니다", None)),
    "region": (("서울", None), ("경기", None)),
    "employment_code": (("regular", "정규직"), ("contract", "계약직"), ("intern", "인턴"), ("freelance", "프리랜서")),
}


def book() -> RuleBook:
    return RuleBook(ENTRIES)


def rule_rows() -> list[tuple]:
    rows, rid = [], 1
    for rule_set, pairs in ENTRIES.items():
        for order, (term, label) in enumerate(pairs, start=1):
            rows.append((rid, rule_set, order, term, label))
            rid += 1
    return rows


RULE_SCHEMA = "rule_id long, rule_set string, term_order int, term string, label string"
