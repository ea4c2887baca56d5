"""Text predicates and extractors built from native Spark expressions.

Matching follows plain substring semantics (no word boundaries) so ``MySQL``
also mentions ``SQL``. Dictionaries are unrolled into ``CASE WHEN`` branches,
which stay inside whole-stage code generation, instead of interpreted
higher-order lambdas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space, as str.strip() understands it.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Description tokens: runs of two or more Hangul syllables, ASCII letters or
# digits, '+', '#' or '.'.
TOKEN_PATTERN = r"[가-힣a-zA-Z0-9+#.]{2,}"
# Word-cloud words: the same without digits and dots.
WORD_PATTERN = r"[가-힣a-zA-Z+#]{2,}"
# Characters replaced by a space before bigrams are formed.
BIGRAM_SEPARATORS = "\n\r•-·.,()"


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column_sql(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def utrim(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def is_blank(col: Column) -> Column:
    """True when the text is empty or only white space."""
    return F.coalesce(utrim(col) == F.lit(""), F.lit(True))


def lower_lit(term: str) -> Column:
    return F.lower(F.lit(term))


def contains_any(text: Column | str, terms: Sequence[str], ignore_case: bool = True, lowered: bool = False) -> Column:
    """True when ``text`` holds any term as a substring.

    With ``lowered`` the text is already lower case (computed once upstream)
    and only the terms are lowered. When ``text`` names a column, the whole
    test is written as one SQL expression, which keeps plan construction
    cheap for long dictionaries.
    """
    if not terms:
        return F.lit(False)
    if isinstance(text, str):
        hay = column_sql(text)
        if ignore_case and not lowered:
            hay = f"lower({hay})"
        needles = [f"lower({sql_string(t)})" if ignore_case else sql_string(t) for t in terms]
        return F.expr("coalesce(" + " OR ".join(f"contains({hay}, {n})" for n in needles) + ", false)")
    hay = F.lower(text) if ignore_case and not lowered else text
    cond = None
    for t in terms:
        c = hay.contains(lower_lit(t) if ignore_case else F.lit(t))
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def matched_terms(text: Column | str, terms: Sequence[str], lowered: bool = False) -> Column:
    """Dictionary terms found in ``text`` ignoring case, in dictionary order, each once."""
    if not terms:
        return F.array().cast("array<string>")
    if isinstance(text, str):
        hay = f"coalesce({column_sql(text)}, '')"
        if not lowered:
            hay = f"lower({hay})"
        hits = ", ".join(f"CASE WHEN contains({hay}, lower({sql_string(t)})) THEN {sql_string(t)} END" for t in terms)
        return F.expr(f"array_distinct(array_compact(array({hits})))")
    hay = F.coalesce(text, F.lit("")) if lowered else F.lower(F.coalesce(text, F.lit("")))
    hits = [F.when(hay.contains(lower_lit(t)), F.lit(t)) for t in terms]
    return F.array_distinct(F.array_compact(F.array(*hits)))


def first_label(text: Column | str, pairs: Sequence[tuple[str, str | None]], ignore_case: bool) -> Column:
    """Label of the first (term, label) pair whose term occurs in ``text``; null if none."""
    if isinstance(text, str):
        if not pairs:
            return F.lit(None).cast("string")
        hay = f"lower({column_sql(text)})" if ignore_case else column_sql(text)
        branches = " ".join(
            f"WHEN contains({hay}, {'lower(' + sql_string(t) + ')' if ignore_case else sql_string(t)}) THEN {sql_string(lab)}"
            for t, lab in pairs
        )
        return F.expr(f"CASE {branches} END")
    out = None
    hay = F.lower(text) if ignore_case else text
    for term, label in pairs:
        cond = hay.contains(lower_lit(term) if ignore_case else F.lit(term))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out if out is not None else F.lit(None).cast("string")


def occurrences_sql(text: str, terms: Sequence[str]) -> Column:
    """Summed non-overlapping occurrences of every term in the column named ``text``."""
    if not terms:
        return F.lit(0).cast("long")
    col = column_sql(text)
    parts = [
        f"CAST((length({col}) - length(replace({col}, {sql_string(t)}, ''))) / {len(t)} AS BIGINT)" for t in terms if t
    ]
    return F.expr(" + ".join(parts) if parts else "CAST(0 AS BIGINT)")


def occurrences(text: Column, term: str) -> Column:
    """Non-overlapping left-to-right occurrences of ``term`` in ``text``."""
    if not term:
        return F.lit(0)
    removed = F.replace(text, F.lit(term), F.lit(""))
    return ((F.length(text) - F.length(removed)) / F.lit(len(term))).cast("long")


def split_skills(skills: Column, drop: Sequence[str] = ()) -> Column:
    """Skill text split on ',' into trimmed, non-empty pieces (``drop`` removed)."""
    pieces = F.transform(F.split(F.coalesce(skills, F.lit("")), ","), utrim)
    unwanted = ["", *drop]
    return F.filter(pieces, lambda p: ~p.isin(*unwanted))


def tokens(text: Column, pattern: str = TOKEN_PATTERN) -> Column:
    """All maximal matches of ``pattern`` in ``text``, left to right."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def strip_separators(text: Column, separators: str = BIGRAM_SEPARATORS) -> Column:
    """Replace every separator character with a space."""
    return F.translate(F.coalesce(text, F.lit("")), separators, " " * len(separators))


def adjacent_pairs(words: Column) -> Column:
    """'A B' for every pair of neighbouring array elements."""
    n = F.size(words)
    return F.when(
        n >= 2,
        F.zip_with(F.slice(words, 1, n - 1), F.slice(words, 2, n - 1), lambda a, b: F.concat_ws(" ", a, b)),
    ).otherwise(F.array().cast("array<string>"))
