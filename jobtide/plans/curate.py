"""Daily curation of board exports into posting snapshots, and its run diffs.

The curation of one run: conform the four exports, keep the first row per URL
and then per exact (company, title) in board-priority and file order, assign
an industry class, fill skills from the dictionary, drop skill-less postings
(except on the board without descriptions), derive required years and the
employment type. Runs are independent, so every run date is curated in one
distributed pass partitioned by run date; only the new/closed flags relate a
run to its predecessor, which ``operators.snapshots`` expresses as joins.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schema
from ..functions import enrich
from ..functions.rules import RuleBook
from ..functions.text import split_skills
from ..operators import dedup, snapshots
from ..sources.exports import conform
from ..sources.tables import read_table

SNAPSHOT_COLUMNS = ("run_date", *schema.POSTING_COLUMNS)


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


# ------------------------------------------------------------------ inputs
def export_lines(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    lines = read_table(spark, tables_dir, "source_exports")
    if run_date is not None:
        lines = lines.where(F.col("run_date") == F.lit(_as_date(run_date)))
    return lines


def conformed_exports(spark: SparkSession, tables_dir: str, run_date=None, distinct: bool = True) -> DataFrame:
    return conform(export_lines(spark, tables_dir, run_date), distinct=distinct)


def prior_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prior_snapshot")


# ------------------------------------------------------------------ curation
def enrich_postings(postings: DataFrame, book: RuleBook) -> DataFrame:
    """Industry class, skills (then the skill filter), years and employment type."""
    c = F.col
    # Lower-cased search texts, computed once per row and shared by every rule term.
    texts = postings.withColumn("_itext", enrich.industry_text(c("company"), c("description"), c("title"))).withColumn(
        "_stext", F.lower(enrich.skill_text(c("description"), c("title")))
    )
    out = texts.withColumn("industry", enrich.industry_class("company", "industry", "_itext", book)).withColumn(
        "skills", enrich.backfill_skills(c("skills"), c("description"), c("title"), c("source"), book, "_stext")
    ).drop("_itext", "_stext")
    out = out.where((c("skills") != F.lit("")) | (c("source") == F.lit(schema.BOARD_LABELS[schema.SARAMIN])))
    years = enrich.experience_years(c("experience"), c("description"), c("title"))
    return out.withColumn("experience", F.coalesce(years.cast("string"), F.lit(""))).withColumn(
        "employment_type", enrich.employment_type(c("employment_type"), c("title"), c("description"))
    )


def curate(conformed: DataFrame, book: RuleBook) -> DataFrame:
    """Curated snapshot rows (run_date + 13 text columns) of every run in ``conformed``."""
    kept = dedup.distinct_postings(conformed)
    return enrich_postings(kept, book).select(*SNAPSHOT_COLUMNS)


def curated_snapshots(
    spark: SparkSession,
    tables_dir: str,
    run_date=None,
    book: RuleBook | None = None,
    reused: bool = False,
    columns: Sequence[str] = SNAPSHOT_COLUMNS,
) -> DataFrame:
    """Curated snapshots of one or all run dates.

    With ``reused`` the result is persisted (memory, spilling to disk), for
    jobs that read it several times, such as diffs against the previous run;
    a lost executor's blocks are recomputed from lineage. Such jobs name the
    ``columns`` they need, so that posting texts are kept only where they are
    part of the result.
    """
    book = book or RuleBook.load(spark, tables_dir)
    # Identical reloaded lines collapse inside the keep-first passes.
    snaps = curate(conformed_exports(spark, tables_dir, run_date, distinct=False), book).select(*columns)
    return snaps.persist(StorageLevel.MEMORY_AND_DISK) if reused else snaps


def flagged_snapshots(spark: SparkSession, tables_dir: str, columns: Sequence[str] = SNAPSHOT_COLUMNS) -> DataFrame:
    """Every run's curated snapshot with ``is_new`` against the previous run; ``columns`` include run_date and url."""
    snaps = curated_snapshots(spark, tables_dir, reused=True, columns=columns)
    return snapshots.flag_new(snaps, prior_snapshot(spark, tables_dir))


# ------------------------------------------------------------------ history
# What a run's history row is counted from.
HISTORY_COLUMNS = ("run_date", "url", "source", "industry", "skills")


def top_skill_counts(snaps: DataFrame, n: int = 5, drop: tuple[str, ...] = ()) -> DataFrame:
    """(run_date, top_skills array<struct<skill,count>>) ordered by count desc, skill asc."""
    pieces = snaps.select("run_date", F.explode(split_skills(F.col("skills"), drop)).alias("skill"))
    counts = pieces.groupBy("run_date", "skill").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("run_date").orderBy(F.col("count").desc(), F.col("skill").asc())
    top = counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    return top.groupBy("run_date").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("_rank", "skill", "count"))),
            lambda s: F.struct(s["skill"].alias("skill"), s["count"].alias("count")),
        ).alias("top_skills")
    )


def daily_history(flagged: DataFrame, closed: DataFrame) -> DataFrame:
    """One history row per run date: totals, new, closed, per board, finance, top skills."""
    label = schema.BOARD_LABELS
    per_run = flagged.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("total_jobs"),
        F.count_if("is_new").alias("new_jobs"),
        *[F.count_if(F.col("source") == F.lit(label[b])).alias(f"{b}_count") for b in schema.BOARD_FILES],
        F.count_if(F.col("industry").contains(schema.FINANCE_CLASS)).alias("insurance_jobs"),
    )
    closed_n = closed.groupBy("run_date").agg(F.count(F.lit(1)).alias("closed_jobs"))
    tops = top_skill_counts(flagged, 5)
    out = per_run.join(closed_n, "run_date", "left").join(tops, "run_date", "left")
    return out.select(
        "run_date",
        F.col("total_jobs").cast("long"),
        F.col("new_jobs").cast("long"),
        F.coalesce("closed_jobs", F.lit(0)).cast("long").alias("closed_jobs"),
        *[F.col(f"{b}_count").cast("long") for b in schema.BOARD_FILES],
        F.col("insurance_jobs").cast("long"),
        F.coalesce("top_skills", F.array().cast("array<struct<skill:string,count:bigint>>")).alias("top_skills"),
    )


def render_top_skills(top: F.Column) -> F.Column:
    """"{'SQL': 12, 'Python': 9}" text of an ordered skill-count array."""
    items = F.transform(top, lambda s: F.format_string("'%s': %d", s["skill"], s["count"]))
    return F.concat(F.lit("{"), F.array_join(items, ", "), F.lit("}"))


def merge_history(existing: DataFrame, recomputed: DataFrame) -> DataFrame:
    """History log with recomputed dates replaced and every other row kept as is."""
    fresh = recomputed.select(
        F.date_format("run_date", "yyyy-MM-dd").alias("date"),
        "total_jobs",
        "new_jobs",
        "closed_jobs",
        "wanted_count",
        "saramin_count",
        "jobkorea_count",
        "remember_count",
        "insurance_jobs",
        render_top_skills(F.col("top_skills")).alias("top_skills"),
        F.lit(None).cast("double").alias("it_jobs"),
        F.lit(None).cast("double").alias("finance_jobs"),
    )
    kept = existing.join(fresh.select("date"), "date", "left_anti")
    return kept.unionByName(fresh, allowMissingColumns=True).select(*fresh.columns)


# ------------------------------------------------------------------ run statistics
def run_stats(lines: DataFrame) -> DataFrame:
    """Loaded lines per board and run before deduplication (each export_row once)."""
    distinct = lines.select("run_date", "file_source", "export_row").distinct()
    counts = distinct.groupBy("run_date").agg(
        *[F.count_if(F.col("file_source") == F.lit(b)).cast("long").alias(b) for b in schema.BOARD_FILES]
    )
    clock = lines.groupBy("run_date").agg(F.max("crawled_at").alias("_last"))
    total = sum((F.col(b) for b in schema.BOARD_FILES), F.lit(0))
    return counts.join(clock, "run_date").select(
        F.date_format("run_date", "yyyy-MM-dd").alias("date"),
        F.coalesce(F.substring("_last", 12, 5), F.lit("")).alias("time"),
        *[F.col(b) for b in schema.BOARD_FILES],
        total.cast("long").alias("total"),
    )


def stage_funnel(conformed: DataFrame, book: RuleBook) -> DataFrame:
    """Rows surviving each curation stage, per run date.

    Every posting left by both deduplication passes carries how many URLs it
    stands for, so one pass over the texts gives all stages after loading.
    """
    c = F.col
    loaded = conformed.select("run_date", "export_row").distinct().groupBy("run_date").agg(F.count(F.lit(1)).alias("loaded"))
    slim = conformed.select(*dedup.POSTING_ORDER, "run_date", "source", "company", "title", "skills", "deadline", "url", "description")
    kept = dedup.keep_first(dedup.dedup_by_url(slim), ["run_date", "company", "title"], dedup.POSTING_ORDER, count="urls")
    texts = kept.withColumn("_stext", F.lower(enrich.skill_text(c("description"), c("title"))))
    skills = enrich.backfill_skills(c("skills"), c("description"), c("title"), c("source"), book, "_stext")
    skilled = (skills != "") | (c("source") == schema.BOARD_LABELS[schema.SARAMIN])
    judged = texts.select("run_date", "urls", skilled.alias("skilled"), enrich.is_active(c("deadline"), c("run_date")).alias("open"))
    stages = judged.groupBy("run_date").agg(
        F.sum("urls").alias("after_url"),
        F.count(F.lit(1)).alias("after_company_title"),
        F.count_if("skilled").alias("after_skills"),
        F.count_if(c("skilled") & c("open")).alias("active"),
    )
    return loaded.join(stages, "run_date").select(
        "run_date", "loaded", "after_url", "after_company_title", "after_skills", "active", (c("after_skills") - c("active")).alias("expired")
    )
