"""Board registry, canonical posting columns and the sentinel values of postings."""

from __future__ import annotations

# Board export file names, their display labels and merge priority
# (rank 1 is kept first when the same posting appears on several boards).
BOARDS = (
    ("wanted", "원티드", 1),
    ("saramin", "사람인", 2),
    ("jobkorea", "잡코리아", 3),
    ("remember", "리멤버", 4),
)
BOARD_FILES = tuple(b[0] for b in BOARDS)
BOARD_LABELS = {b[0]: b[1] for b in BOARDS}
BOARD_RANKS = {b[0]: b[2] for b in BOARDS}
LABEL_RANKS = {b[1]: b[2] for b in BOARDS}

WANTED, SARAMIN, JOBKOREA, REMEMBER = BOARD_FILES

# Sentinel texts written into postings.
UNDISCLOSED = "미공개"  # salary or employment type not given
UNVERIFIED = "미확인"  # skills cannot be verified (board without descriptions)
OPEN_ENDED = "상시채용"  # no fixed deadline
AGENCY_CLASS = "헤드헌팅"  # recruiting agency industry class
OTHER_CLASS = "기타"  # no industry rule matched
FINANCE_CLASS = "금융·보험"  # industry class counted as insurance_jobs in history

# The 13 text columns of a curated posting, in publication order.
POSTING_COLUMNS = (
    "source",
    "company",
    "title",
    "industry",
    "location",
    "experience",
    "employment_type",
    "salary",
    "skills",
    "deadline",
    "url",
    "description",
    "crawled_at",
)

# Canonical posting URL prefixes of each board, followed by the posting id.
URL_PREFIXES = {
    "wanted": "https://www.wdjobs.example/wd/",
    "remember": "https://career.rmbapp.example/job/postings/",
    "saramin": "https://www.srmrecruit.example/zf_user/jobs/relay/view?rec_idx=",
    "jobkorea": "https://www.jkcareer.example/Recruit/GI_Read/",
}
# Host prefixed to root-relative links found on jobkorea pages.
JOBKOREA_HOST = "https://www.jkcareer.example"

# Default run date of the daily curation.
DEFAULT_RUN_DATE = "2026-06-12"

# Industries compared by the market analysis, in report order.
FOCUS_INDUSTRIES = ("금융·보험", "이커머스·유통", "IT·플랫폼·SaaS", "미디어·콘텐츠")
TEXT_INDUSTRIES = ("금융·보험", "IT·플랫폼·SaaS", "이커머스·유통", "미디어·콘텐츠", "헬스케어·바이오", "교육")
INTENSITY_INDUSTRIES = ("금융·보험", "이커머스·유통", "IT·플랫폼·SaaS", "미디어·콘텐츠", "헬스케어·바이오", "교육")
# Skill terms whose penetration the market analysis reports.
PENETRATION_TERMS = ("SQL", "Python", "통계", "Tableau", "A/B", "KPI", "Power BI", "ETL", "퍼널", "GA4")
