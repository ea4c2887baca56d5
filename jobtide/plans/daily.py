"""Curation jobs over the landed tables.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame whose
columns are the published ones. ``publish_daily_run`` is the scheduled daily
job: it curates one run date and writes its snapshot, new and active postings,
run log row and history row, idempotently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema
from ..functions import enrich
from ..functions.rules import RuleBook
from ..functions.text import contains_any, matched_terms, split_skills
from ..operators import dedup, snapshots, stats
from ..sources import warehouse
from ..sources.exports import CONFORMED_COLUMNS
from ..session import stored
from ..sources.tables import read_table
from . import curate as cur


def conform_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded export lines as canonical postings, each line once."""
    return cur.conformed_exports(spark, tables_dir).select(*CONFORMED_COLUMNS)


def dedup_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's postings after the URL pass and the company-title pass."""
    return dedup.distinct_postings(cur.conformed_exports(spark, tables_dir, distinct=False)).select(*CONFORMED_COLUMNS)


def keep_first_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First line of every URL inside each board's daily export file."""
    lines = read_table(spark, tables_dir, "source_exports").select(
        "export_row", "run_date", "file_source", "line_no", F.coalesce("url", F.lit("")).alias("_url"), "url"
    )
    kept = dedup.keep_first(lines, ["run_date", "file_source", "_url"], ["line_no", "export_row"])
    return kept.select("export_row", "run_date", "file_source", "line_no", "url")


def _conformed_with_rules(spark: SparkSession, tables_dir: str):
    return cur.conformed_exports(spark, tables_dir, distinct=False), RuleBook.load(spark, tables_dir)


def _per_line(result: DataFrame) -> DataFrame:
    """One row per export line. Reloaded copies are identical, so their results
    are too; collapsing after the projection shuffles only the small result
    columns instead of whole lines."""
    return result.dropDuplicates(["export_row"])


def classify_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, book = _conformed_with_rules(spark, tables_dir)
    c = F.col
    texts = rows.withColumn("_itext", enrich.industry_text(c("company"), c("description"), c("title")))
    return _per_line(
        texts.select("export_row", enrich.industry_class("company", "industry", "_itext", book).alias("industry_class"))
    )


def backfill_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, book = _conformed_with_rules(spark, tables_dir)
    c = F.col
    texts = rows.withColumn("_stext", F.lower(enrich.skill_text(c("description"), c("title"))))
    return _per_line(
        texts.select(
            "export_row",
            enrich.backfill_skills(c("skills"), c("description"), c("title"), c("source"), book, "_stext").alias("skills"),
        )
    )


def extract_experience_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = cur.conformed_exports(spark, tables_dir, distinct=False)
    c = F.col
    return _per_line(
        rows.select(
            "export_row", enrich.experience_years(c("experience"), c("description"), c("title")).alias("experience_years")
        )
    )


def infer_employment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = cur.conformed_exports(spark, tables_dir, distinct=False)
    c = F.col
    return _per_line(
        rows.select(
            "export_row", enrich.employment_type(c("employment_type"), c("title"), c("description")).alias("employment_type")
        )
    )


def normalize_deadline(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "source_exports")
    return _per_line(
        lines.select(
            "export_row",
            enrich.normalize_deadline(F.col("deadline"), F.col("file_source"), F.col("run_date")).alias("deadline"),
        )
    )


def title_keyword_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    book = RuleBook.load(spark, tables_dir)
    lines = read_table(spark, tables_dir, "source_exports").withColumn("_title", F.coalesce(F.col("title"), F.lit("")))
    flagged = lines.select(
        "export_row",
        "file_source",
        contains_any("_title", book.terms("title_exclude")).alias("excluded"),
        contains_any("_title", book.terms("title_require")).alias("required"),
    )
    kept = ~F.col("excluded") & ((F.col("file_source") != F.lit(schema.SARAMIN)) | F.col("required"))
    return _per_line(flagged.select("export_row", "excluded", "required", F.coalesce(kept, F.lit(False)).alias("kept")))


def match_skill_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    book = RuleBook.load(spark, tables_dir)
    lines = read_table(spark, tables_dir, "source_exports")
    text = F.concat_ws(" ", F.coalesce("description", F.lit("")), F.coalesce("title", F.lit("")))
    matched = lines.withColumn("_text", text).select("export_row", matched_terms("_text", book.skills).alias("matched"))
    return _per_line(matched).withColumn("n_matched", F.size("matched").cast("int"))


# ------------------------------------------------------------------ snapshots and diffs
NEW_POSTING_COLUMNS = ("run_date", "url", "source", "company", "title", "deadline")


def curate_daily_snapshot(spark: SparkSession, tables_dir: str, run_date: str = schema.DEFAULT_RUN_DATE) -> DataFrame:
    """Curated snapshot of one run date (the scan reads only that date)."""
    return cur.curated_snapshots(spark, tables_dir, run_date)


def curate_all_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run's curated snapshot with a flag for postings new since the previous run."""
    return cur.flagged_snapshots(spark, tables_dir)


def new_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    flagged = cur.flagged_snapshots(spark, tables_dir, columns=NEW_POSTING_COLUMNS)
    return flagged.where("is_new").drop("is_new")


def closed_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    snaps = cur.curated_snapshots(spark, tables_dir, reused=True, columns=("run_date", "url"))
    return snapshots.closed_urls(snaps, cur.prior_snapshot(spark, tables_dir)).select("run_date", "url")


def active_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.active_only(cur.curated_snapshots(spark, tables_dir))


def daily_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    book = RuleBook.load(spark, tables_dir)
    snaps = cur.curated_snapshots(spark, tables_dir, book=book, reused=True, columns=cur.HISTORY_COLUMNS)
    previous = snapshots.previous_urls(snaps, cur.prior_snapshot(spark, tables_dir))
    return cur.daily_history(snapshots.flag_new(snaps, None, previous), snapshots.closed_urls(snaps, None, previous))


def upsert_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cur.merge_history(read_table(spark, tables_dir, "job_history"), daily_history(spark, tables_dir))


def run_stats_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cur.run_stats(read_table(spark, tables_dir, "source_exports"))


def stage_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, book = _conformed_with_rules(spark, tables_dir)
    return cur.stage_funnel(rows, book)


# ------------------------------------------------------------------ the scheduled daily job
def previous_run_urls(spark: SparkSession, tables_dir: str, day, book: RuleBook) -> DataFrame:
    """URLs of the snapshot before ``day``: the latest earlier run with curated rows, else the prior snapshot.

    Curated from the exports, so it doesn't depend on which runs were published before.
    """
    dates = read_table(spark, tables_dir, "source_exports").select("run_date").where(F.col("run_date") < F.lit(day)).distinct()
    for row in dates.orderBy(F.desc("run_date")).toLocalIterator():
        urls = stored(cur.curated_snapshots(spark, tables_dir, row.run_date, book=book).select("url").distinct(), "previous-urls")
        if not urls.isEmpty():
            return urls
    return cur.prior_snapshot(spark, tables_dir).select(F.coalesce("url", F.lit("")).alias("url")).distinct()


def publish_daily_run(
    spark: SparkSession, tables_dir: str, warehouse_dir: str, run_date: str = schema.DEFAULT_RUN_DATE
) -> dict[str, int]:
    """Curate ``run_date`` and publish its outputs under ``warehouse_dir``.

    Writes the run's snapshot, new postings, run log row and history row keyed by
    the run date; a rerun supersedes them. If a later run is already published,
    its new postings and history row are worked out again, because they depend
    on this one. The serving table always holds the latest published run's
    active postings. Publishing dates in any order gives the same tables.
    """
    book = RuleBook.load(spark, tables_dir)
    day = cur._as_date(run_date)
    wh = warehouse.Warehouse(spark, warehouse_dir)
    snap = stored(cur.curated_snapshots(spark, tables_dir, day, book=book), "snapshot")
    wh.write_runs("snapshots", snap, keys=[day])
    _publish_changes(spark, tables_dir, wh, day, snap, book)
    published = wh.read_runs("snapshots")
    later = published.where(F.col("run_date") > F.lit(day)).agg(F.min("run_date").alias("d")).first().d
    if later is not None:
        _publish_changes(spark, tables_dir, wh, later, stored(published.where(F.col("run_date") == F.lit(later)), "snapshot"), book)
    publish_serving(wh)
    run = cur.run_stats(cur.export_lines(spark, tables_dir, day)).withColumn("run_date", F.lit(day))
    wh.write_runs("run_log", run, keys=[day])
    counts = snap.agg(F.count(F.lit(1)).alias("n"), F.count_if(enrich.is_active(F.col("deadline"), F.col("run_date"))).alias("a")).first()
    return {"snapshot": counts.n, "active": counts.a, "expired": counts.n - counts.a}


def published_run_log(spark: SparkSession, tables_dir: str, warehouse_dir: str) -> DataFrame:
    """The earlier run log rows and one row per published run; publishing a run adds a file and rewrites none."""
    runs = warehouse.Warehouse(spark, warehouse_dir).read_runs("run_log")
    earlier = read_table(spark, tables_dir, "run_log")
    return earlier if runs is None else earlier.unionByName(runs.drop("run_date"))


def _publish_changes(spark: SparkSession, tables_dir: str, wh: warehouse.Warehouse, day, snap: DataFrame, book: RuleBook) -> None:
    """New postings and history row of one run against the snapshot before it."""
    before = previous_run_urls(spark, tables_dir, day, book)
    closed = before.join(snap.select("url"), "url", "left_anti").select(F.lit(day).alias("run_date"), "url")
    flagged = snap.join(before.withColumn("_seen", F.lit(True)), "url", "left").select(*snap.columns, F.col("_seen").isNull().alias("is_new"))
    new = flagged.where("is_new").select(*NEW_POSTING_COLUMNS)
    wh.write_runs("new_postings", new, keys=[day])
    wh.upsert_history(cur.daily_history(flagged, closed), seed=read_table(spark, tables_dir, "job_history"), merge=cur.merge_history)


def publish_serving(wh: warehouse.Warehouse) -> None:
    """The latest published run's active postings, as Parquet and CSV."""
    runs = wh.read_runs("snapshots")
    latest = runs.agg(F.max("run_date").alias("d")).first().d
    active = snapshots.active_only(runs.where(F.col("run_date") == F.lit(latest)))
    wh.write_table("active_postings", active)
    wh.write_table("active_postings_csv", active.drop("run_date"), fmt="csv")


def complete_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earlier run log rows, as they are, and one row per run of the exports."""
    earlier = read_table(spark, tables_dir, "run_log")
    return earlier.unionByName(run_stats_log(spark, tables_dir)).select("date", "time", *schema.BOARD_FILES, "total")


# ------------------------------------------------------------------ alerts
def notification_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One chat message per run date with new postings: totals per board, no posting list.

    The message is built from aggregated counts only, so its size does not
    grow with the number of postings.
    """
    flagged = cur.flagged_snapshots(spark, tables_dir, columns=("run_date", "url", "source")).where("is_new")
    label = schema.BOARD_LABELS
    counts = flagged.groupBy("run_date").agg(
        F.count(F.lit(1)).cast("long").alias("new_postings"),
        *[F.count_if(F.col("source") == F.lit(label[b])).cast("long").alias(b) for b in schema.BOARD_FILES],
    )
    per_board = F.concat_ws(", ", *[F.format_string(f"{label[b]} %d", F.col(b)) for b in schema.BOARD_FILES])
    message = F.format_string("[%s] 새 채용 공고 %d건 (%s)", F.date_format("run_date", "yyyy-MM-dd"), F.col("new_postings"), per_board)
    return counts.select("run_date", "new_postings", message.alias("message"))


def publish_outbox(spark: SparkSession, tables_dir: str, warehouse_dir: str) -> None:
    """Write the outbox, one partition per run date (a rerun replaces its messages)."""
    warehouse.Warehouse(spark, warehouse_dir).write_runs("outbox", notification_outbox(spark, tables_dir))


# ------------------------------------------------------------------ flagship
def top_skills_of_run(spark: SparkSession, tables_dir: str, run_date: str | None = None, n: int = 10) -> DataFrame:
    """Which skills are most in demand on a run, and in what share of its curated postings.

    Curates the run (the latest loaded run date by default), splits skills and
    ranks them by mentions with their percentage of the run's postings.
    """
    if run_date is None:
        run_date = read_table(spark, tables_dir, "source_exports").agg(F.max("run_date").alias("d")).first().d
    snap = cur.curated_snapshots(spark, tables_dir, run_date, reused=True, columns=("run_date", "skills"))
    demand = stats.skill_demand(snap, stats.row_total(snap))
    ranked = stats.top_k(demand, [F.col("mentions").desc(), F.col("skill").asc()], n)
    return ranked.select("rank", "skill", "mentions", "ratio")


SEEKER_SKILLS = ("SQL", "Python", "Tableau")
SEEKER_YEARS = 3


def match_postings_to_seeker(
    spark: SparkSession, tables_dir: str, own_skills: Sequence[str] = SEEKER_SKILLS, years: float = SEEKER_YEARS
) -> DataFrame:
    """The latest run's active postings, ranked by how well they fit a job seeker.

    Postings that ask for more than ``years`` of experience are left out. Skills
    compare as whole names, ignoring case; ``missing`` names those not yet held.
    """
    latest = read_table(spark, tables_dir, "source_exports").agg(F.max("run_date").alias("d")).first().d
    snap = cur.curated_snapshots(spark, tables_dir).where(F.col("run_date") == F.lit(latest))
    open_ = enrich.is_active(F.col("deadline"), F.col("run_date"))
    fitting = snap.where(open_ & ((F.col("experience") == "") | (F.col("experience").try_cast("double") <= years)))
    own = F.array(*[F.lower(F.lit(s.strip())) for s in own_skills]).cast("array<string>")
    wanted = F.array_distinct(split_skills(F.lower("skills"), (schema.UNVERIFIED,)))
    scored = fitting.withColumn("_wanted", wanted).select(
        "url", "source", "company", "title", "deadline",
        F.size("_wanted").alias("asked"),
        F.size(F.array_intersect("_wanted", own)).alias("matched"),
        F.sort_array(F.array_except("_wanted", own)).alias("missing"),
    )
    scored = scored.withColumn("coverage", F.when(F.col("asked") > 0, F.col("matched") / F.col("asked")))
    ranked = stats.ranked(scored, [F.desc("matched"), F.desc_nulls_last("coverage"), F.asc("url")])
    return ranked.select(
        F.col("rank").cast("int"), "url", "source", "company", "title", "deadline", "asked", "matched", "coverage", "missing"
    )


def publish_all_runs(spark: SparkSession, tables_dir: str, warehouse_dir: str) -> None:
    """Replay every run date: snapshots, new and closed postings per run, and the latest run's serving table.

    Run dates depend on each other only through the previous snapshot, which
    the plan joins in, so all dates are written in one pass; a rerun
    supersedes every run date it covers.
    """
    wh = warehouse.Warehouse(spark, warehouse_dir)
    book = RuleBook.load(spark, tables_dir)
    snaps = cur.curated_snapshots(spark, tables_dir, book=book, reused=True)
    prior = cur.prior_snapshot(spark, tables_dir)
    previous = snapshots.previous_urls(snaps, prior)
    flagged = snapshots.flag_new(snaps, None, previous)
    dates = [r.run_date for r in snaps.select("run_date").distinct().collect()]
    wh.write_runs("snapshots", snaps, keys=dates)
    wh.write_runs("new_postings", flagged.where("is_new").select(*NEW_POSTING_COLUMNS), keys=dates)
    wh.write_runs("closed_postings", snapshots.closed_urls(snaps, None, previous), keys=dates)
    publish_serving(wh)
    snaps.unpersist()
