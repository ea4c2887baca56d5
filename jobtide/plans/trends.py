"""Trends across daily curated snapshots.

All jobs read the flagged snapshots of every run (``curate_all_runs``) and
aggregate by run date, URL or company; per-URL and per-company state comes
from hash aggregations, and windows are partitioned by URL (one row per run
the URL was seen) or run over the distinct run dates only.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schema
from ..functions.enrich import is_active
from ..operators import graph, stats
from ..sources.tables import read_table
from ..sources.warehouse import Warehouse
from . import curate as cur


def skill_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings mentioning each skill per run date and their share of the run."""
    snaps = cur.curated_snapshots(spark, tables_dir, reused=True, columns=("run_date", "skills"))
    sizes = snaps.groupBy("run_date").agg(F.count(F.lit(1)).alias("n"))
    counts = stats.skill_pieces(snaps, ["run_date"]).groupBy("run_date", "skill").agg(F.count(F.lit(1)).alias("mentions"))
    return counts.join(sizes, "run_date").select(
        "run_date", "skill", F.col("mentions").cast("long"), (F.col("mentions") / F.col("n")).cast("double").alias("share")
    )


def industry_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    flagged = cur.flagged_snapshots(spark, tables_dir, columns=("run_date", "url", "industry"))
    return flagged.groupBy("run_date", "industry").agg(
        F.count(F.lit(1)).cast("long").alias("postings"), F.count_if("is_new").cast("long").alias("new_postings")
    )


def agency_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    snaps = cur.curated_snapshots(spark, tables_dir)
    out = snaps.groupBy("run_date").agg(
        F.count(F.lit(1)).cast("long").alias("postings"),
        F.count_if(F.col("industry") == F.lit(schema.AGENCY_CLASS)).cast("long").alias("agency_postings"),
    )
    return out.withColumn("share", (F.col("agency_postings") / F.col("postings")).cast("double"))


def posting_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last run, runs present and separate spells of every URL."""
    runs = read_table(spark, tables_dir, "source_exports").select("run_date").distinct()
    # Position of each run date among all run dates (one row per date).
    run_index = runs.withColumn("idx", F.row_number().over(Window.orderBy("run_date")))
    snaps = cur.curated_snapshots(spark, tables_dir).where(F.col("url") != F.lit(""))
    seen = snaps.join(run_index, "run_date")
    w = Window.partitionBy("url").orderBy("idx")
    marked = seen.withColumn("_start", F.coalesce(F.lag("idx").over(w) != F.col("idx") - 1, F.lit(True)))
    return marked.groupBy("url").agg(
        F.min_by(F.struct("source", "company", "title"), F.col("run_date")).alias("_first"),
        F.min("run_date").alias("first_seen"),
        F.max("run_date").alias("last_seen"),
        F.count(F.lit(1)).cast("int").alias("runs_present"),
        F.count_if("_start").cast("int").alias("spells"),
    ).select("url", "_first.source", "_first.company", "_first.title", "first_seen", "last_seen", "runs_present", "spells")


VERSIONED = tuple(c for c in schema.POSTING_COLUMNS if c not in ("url", "crawled_at"))


def posting_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every posting's history as dated versions.

    A version spans consecutive runs that list the URL unchanged. It holds from
    ``valid_from`` up to, but without, ``valid_to``, which is null while it lasts.
    """
    dates = Window.orderBy("run_date")
    runs = read_table(spark, tables_dir, "source_exports").select("run_date").distinct().select(
        "run_date", F.row_number().over(dates).alias("idx"), F.lead("run_date").over(dates).alias("next_run")
    )
    seen = _postings(spark, tables_dir, *VERSIONED).join(runs, "run_date").withColumn("state", F.struct(*VERSIONED))
    w = Window.partitionBy("url").orderBy("idx")
    follows = (F.lag("idx").over(w) == F.col("idx") - 1) & (F.lag("state").over(w) == F.col("state"))
    versions = seen.select("url", "run_date", "idx", "next_run", "state", F.when(follows, 0).otherwise(1).alias("starts"))
    versions = versions.withColumn("version", F.sum("starts").over(w))
    out = versions.groupBy("url", "version").agg(
        F.min("run_date").alias("valid_from"), F.max_by("next_run", "idx").alias("valid_to"), F.first("state").alias("state")
    )
    return out.select("url", "valid_from", "valid_to", "state.*")


def publish_posting_versions(spark: SparkSession, tables_dir: str, warehouse_dir: str) -> None:
    """Write the version history as the table ``posting_versions``."""
    Warehouse(spark, warehouse_dir).write_table("posting_versions", posting_versions(spark, tables_dir))


def returning_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New postings per run whose URL had appeared on an earlier run and vanished."""
    flagged = cur.flagged_snapshots(spark, tables_dir, columns=("run_date", "url"))
    first_seen = flagged.where(F.col("url") != F.lit("")).groupBy("url").agg(F.min("run_date").alias("_first"))
    in_prior = cur.prior_snapshot(spark, tables_dir).where(F.col("url") != F.lit("")).select("url").distinct().withColumn("_prior", F.lit(True))
    new = flagged.where("is_new").select("run_date", "url")
    marked = new.join(first_seen, "url", "left").join(in_prior, "url", "left")
    returning = (F.col("url") != F.lit("")) & (F.coalesce("_prior", F.lit(False)) | (F.col("_first") < F.col("run_date")))
    out = marked.groupBy("run_date").agg(F.count(F.lit(1)).alias("new_postings"), F.count_if(returning).alias("returning"))
    runs = flagged.select("run_date").distinct()
    out = runs.join(out, "run_date", "left")
    n = F.coalesce("new_postings", F.lit(0)).cast("long")
    r = F.coalesce("returning", F.lit(0)).cast("long")
    return out.select("run_date", n.alias("new_postings"), r.alias("returning"), (n - r).alias("first_time"))


def company_hiring_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    snaps = cur.curated_snapshots(spark, tables_dir, reused=True, columns=("run_date", "company", "industry", "url"))
    daily = snaps.groupBy("company", "run_date").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.col("industry") == F.lit(schema.AGENCY_CLASS)).alias("agency")
    )
    per_company = daily.groupBy("company").agg(
        F.countDistinct("run_date").cast("int").alias("active_runs"),
        F.max("rows").cast("long").alias("peak_daily"),
        F.min("run_date").alias("first_run"),
        F.max("run_date").alias("last_run"),
        F.max("agency").alias("agency"),
    )
    urls = snaps.groupBy("company").agg(F.countDistinct("url").cast("long").alias("postings"))
    return per_company.join(urls, "company").select(
        "company", "postings", "active_runs", "peak_daily", "first_run", "last_run", "agency"
    )


def deadline_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest run's active postings by closing date (null: no fixed date)."""
    latest = read_table(spark, tables_dir, "source_exports").agg(F.max("run_date").alias("d")).first().d
    if latest is None:
        return spark.createDataFrame([], "closing date, postings bigint, days_left int")
    snap = cur.curated_snapshots(spark, tables_dir, latest)
    active = snap.where(is_active(F.col("deadline"), F.col("run_date")))
    head = F.substring("deadline", 1, 10)
    closing = F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))
    out = active.select(closing.alias("closing")).groupBy("closing").agg(F.count(F.lit(1)).cast("long").alias("postings"))
    return out.select("closing", "postings", F.datediff("closing", F.lit(latest)).cast("int").alias("days_left"))


def posting_identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs linked transitively by sharing an exact (company, title) on any run."""
    rows = cur.conformed_exports(spark, tables_dir, distinct=False).where(F.col("url") != F.lit(""))
    edges = rows.select("url", F.struct("company", "title").alias("key")).distinct()
    return graph.bipartite_components(edges, "url", "key")


def approx_skill_reach(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct URLs listing each skill on any run."""
    snaps = cur.curated_snapshots(spark, tables_dir).where(F.col("url") != F.lit(""))
    pieces = stats.skill_pieces(snaps, ["url"])
    return pieces.groupBy("skill").agg(F.approx_count_distinct("url", rsd).cast("long").alias("postings"))


def salary_disclosure_by_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date and board: curated postings and the share that state a salary."""
    snaps = cur.curated_snapshots(spark, tables_dir)
    disclosed = ~F.col("salary").isin("", schema.UNDISCLOSED)
    out = snaps.groupBy("run_date", "source").agg(
        F.count(F.lit(1)).cast("long").alias("postings"), F.count_if(disclosed).cast("long").alias("disclosed")
    )
    return out.withColumn("share", (F.col("disclosed") / F.col("postings")).cast("double"))


def employment_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date: curated postings of each employment type and their share of the run."""
    snaps = cur.curated_snapshots(spark, tables_dir, reused=True, columns=("run_date", "employment_type"))
    counts = snaps.groupBy("run_date", "employment_type").agg(F.count(F.lit(1)).cast("long").alias("postings"))
    sizes = snaps.groupBy("run_date").agg(F.count(F.lit(1)).alias("_n"))
    return counts.join(sizes, "run_date").select(
        "run_date", "employment_type", "postings", (F.col("postings") / F.col("_n")).cast("double").alias("share")
    )


def _postings(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Curated postings of all runs that have a URL, with only the columns needed."""
    return cur.curated_snapshots(spark, tables_dir).where(F.col("url") != "").select("run_date", "url", *columns)


def posting_duration_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long roles stay open: days between a posting's first and last run, per industry of its first run."""
    latest = read_table(spark, tables_dir, "source_exports").agg(F.max("run_date").alias("latest")).first().latest
    spans = _postings(spark, tables_dir, "industry").groupBy("url").agg(
        F.min_by("industry", "run_date").alias("industry"), F.min("run_date").alias("first"), F.max("run_date").alias("last")
    )
    days = F.datediff("last", "first")
    return spans.groupBy("industry").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.col("last") == F.lit(latest)).alias("still_open"),
        F.avg(days).alias("mean_days"),
        F.percentile(days, F.lit(0.5)).alias("median_days"),
        F.max(days).alias("max_days"),
    )


def salary_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest stated salaries in units of 10,000 won per industry, from each posting's latest run."""
    postings = _postings(spark, tables_dir, "industry", "salary").groupBy("url").agg(
        F.max_by(F.struct("industry", "salary"), "run_date").alias("p")
    )
    text = F.replace(F.col("p.salary"), F.lit(","), F.lit(""))
    floor = F.when(text.contains("만원") & text.rlike("[0-9]"), F.regexp_extract(text, "[0-9]+", 0).cast("double"))
    return postings.select("p.industry", floor.alias("floor")).groupBy("industry").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count("floor").alias("stated"),
        F.min("floor").alias("min_floor"),
        F.percentile("floor", F.lit(0.5)).alias("median_floor"),
        F.max("floor").alias("max_floor"),
    )


def board_overlap_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings that each pair of boards shares on a run, by exact company and title."""
    rows = cur.conformed_exports(spark, tables_dir, distinct=False).select("run_date", "company", "title", "source")
    # At most four boards list a company and title, so the set stays small.
    listed = rows.groupBy("run_date", "company", "title").agg(F.collect_set("source").alias("boards"))
    labels = [schema.BOARD_LABELS[b] for b in schema.BOARD_FILES]
    pairs = list(combinations(labels, 2))
    both = lambda a, b: F.array_contains("boards", a) & F.array_contains("boards", b)
    counts = listed.groupBy("run_date").agg(*[F.count_if(both(a, b)).alias(f"_{n}") for n, (a, b) in enumerate(pairs)])
    stacked = F.explode(F.array(*[F.struct(F.lit(a).alias("board_a"), F.lit(b).alias("board_b"), F.col(f"_{n}").alias("shared")) for n, (a, b) in enumerate(pairs)]))
    return counts.select("run_date", stacked.alias("p")).select("run_date", "p.*")
