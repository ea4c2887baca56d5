"""DuckDB statements that state what some jobs return, used to test them.

Each ``<job>.sql`` file beside this module is one statement over views named
after the landed tables. ``{{curation}}`` inside a statement expands to the
shared curation CTEs of ``curation_ctes.sql``.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
SHARED = {"{{curation}}": "curation_ctes.sql"}


def statement(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text(encoding="utf-8")
    for marker, file in SHARED.items():
        if marker in text:
            text = text.replace(marker, (HERE / file).read_text(encoding="utf-8").strip())
    return text


def all_statements() -> dict[str, str]:
    return {p.stem: statement(p.stem) for p in sorted(HERE.glob("*.sql")) if p.name not in SHARED.values()}
