"""Deterministic keep-first deduplication.

"First" is defined by explicit ordering columns, never by partition layout.
Each pass is a hash aggregation that keeps the minimum of a struct whose
leading fields are the ordering columns: map-side partial aggregation reduces
every key, even a hot one (such as the blank URL), to one row per input
partition before the shuffle, so no task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], count: str | None = None) -> DataFrame:
    """One row per distinct ``keys``: the row that is smallest by ``order``.

    Null keys form one group. Output columns are those of ``df`` in order,
    and the number of rows with these keys under the name ``count``, if given.
    """
    keys = list(keys)
    order = [c for c in order if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    counted = [F.count(F.lit(1)).alias(count)] if count else []
    first = df.groupBy(*keys).agg(F.min(packed).alias("_first"), *counted)
    kept = [F.col(c) if c in keys else F.col(f"_first.{c}").alias(c) for c in df.columns]
    return first.select(*kept, *([count] if count else []))


POSTING_ORDER = ("source_rank", "line_no", "export_row")


def dedup_by_url(postings: DataFrame, order: Sequence[str] = POSTING_ORDER) -> DataFrame:
    """First posting per (run_date, url); '' is one URL."""
    return keep_first(postings, ["run_date", "url"], order)


def dedup_by_company_title(postings: DataFrame, order: Sequence[str] = POSTING_ORDER) -> DataFrame:
    """First posting per (run_date, exact company, exact title)."""
    return keep_first(postings, ["run_date", "company", "title"], order)


def dedup_cascade(postings: DataFrame, order: Sequence[str] = POSTING_ORDER) -> DataFrame:
    """URL pass, then company-title pass over its survivors (sequential, not transitive)."""
    return dedup_by_company_title(dedup_by_url(postings, order), order)


def distinct_postings(postings: DataFrame, order: Sequence[str] = POSTING_ORDER) -> DataFrame:
    """What ``dedup_cascade`` keeps, found without moving long texts.

    The winners are chosen on their keys alone and then fetch their rows by
    ``export_row``, which copies of a line share; so each text moves once at most.
    """
    keys = postings.select("run_date", "url", "company", "title", *order)
    kept = dedup_cascade(keys, order).select("run_date", "export_row")
    return postings.join(kept, ["run_date", "export_row"], "left_semi").dropDuplicates(["run_date", "export_row"])
