"""Demand on the market: unusual jumps, totals for any cut, and reach over periods."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import stats
from ..session import checkpoint_dir
from ..sources.tables import read_table
from . import curate as cur

# Days that a run is compared with, and how many times their share counts as a jump.
WEEK = 7
JUMP = 2


def skill_demand_jumps(spark: SparkSession, tables_dir: str, times: int = JUMP) -> DataFrame:
    """Each run's share of postings that ask for a skill, against that of the seven days before.

    The week is counted in calendar days, so missing runs make it shorter. A skill has a row
    on every run that mentions it or whose week does.
    """
    snaps = cur.curated_snapshots(spark, tables_dir, reused=True, columns=("run_date", "skills"))
    days = F.datediff(F.col("run_date"), F.lit("1970-01-01").cast("date"))
    runs = snaps.groupBy("run_date").agg(F.count(F.lit(1)).alias("rows")).withColumn("day", days)
    # One row per run.
    runs = runs.withColumn("week_rows", F.sum("rows").over(Window.orderBy("day").rangeBetween(-WEEK, -1))).persist()
    counts = stats.skill_pieces(snaps, ["run_date"]).groupBy("run_date", "skill").agg(F.count(F.lit(1)).alias("mentions"))
    following = F.explode(F.sequence(F.date_add("run_date", 1), F.date_add("run_date", WEEK)))
    echoes = counts.select(following.alias("run_date"), "skill", F.lit(0).cast("long").alias("mentions"))
    every = counts.unionByName(echoes).groupBy("run_date", "skill").agg(F.sum("mentions").alias("mentions")).join(F.broadcast(runs), "run_date")
    week = F.sum("mentions").over(Window.partitionBy("skill").orderBy("day").rangeBetween(-WEEK, -1))
    out = every.withColumn("week", F.when(F.col("week_rows").isNotNull(), F.coalesce(week, F.lit(0))))
    share, week_share = F.col("mentions") / F.col("rows"), F.col("week") / F.col("week_rows")
    # Whole numbers, so that exact multiples count.
    jump = (F.col("mentions") > 0) & (F.col("mentions") * F.col("week_rows") >= times * F.col("week") * F.col("rows"))
    return out.select(
        "run_date", "skill", "mentions", share.alias("share"), week_share.alias("week_share"),
        F.when(F.col("week") > 0, share / week_share).alias("lift"), F.when(F.col("week_rows").isNotNull(), jump).alias("jump"),
    )


CUTS = ("source", "industry", "location")


def market_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings, companies and mean experience of every run by board, industry and location, with all subtotals.

    A null in one of the three columns means all of its values; '' is a value of its own.
    """
    snaps = cur.curated_snapshots(spark, tables_dir).select("run_date", *CUTS, "company", "experience")
    sets = [["run_date", *[c for n, c in enumerate(CUTS) if mask >> n & 1]] for mask in range(1 << len(CUTS))]
    grouped = snaps.groupingSets([[F.col(c) for c in s] for s in sets], "run_date", *CUTS)
    years = F.when(F.col("experience") != "", F.col("experience").try_cast("double"))
    return grouped.agg(F.count(F.lit(1)).alias("postings"), F.countDistinct("company").alias("companies"), F.avg(years).alias("mean_experience"))


# ------------------------------------------------------------------ reach over periods
# Sketches of 2**14 registers err by about 1 %.
SKETCH_BITS = 14
PERIODS = (7, 30)


def publish_daily_reach(spark: SparkSession, tables_dir: str, folder: str, run_date=None) -> None:
    """Append one small summary per board of a run, or of all runs, to the Parquet table ``folder``.

    A summary holds HyperLogLog sketches of the run's companies and posting URLs. Earlier
    summaries stay as they are; if a run is summed up again, both count as one.
    """
    lines = cur.export_lines(spark, tables_dir, run_date)
    url = F.when(F.col("url") != "", F.col("url"))
    # Sketches skip empty texts, and a blank company is one.
    company = F.concat(F.lit("="), F.col("company"))
    daily = lines.groupBy("run_date", "file_source").agg(
        F.hll_sketch_agg(company, SKETCH_BITS).alias("companies"), F.hll_sketch_agg(url, SKETCH_BITS).alias("postings")
    )
    daily.write.mode("append").parquet(folder)


def reach_by_period(summaries: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """Different companies and postings of each board over the ``days`` up to every run, from the daily summaries alone."""
    runs = summaries.select("run_date").distinct()
    days = F.explode(F.array(*[F.lit(d) for d in periods]))
    spans = runs.select(F.col("run_date").alias("until"), days.alias("days"))
    spans = spans.select("until", "days", F.explode(F.sequence(F.date_sub("until", F.col("days") - 1), F.col("until"))).alias("run_date"))
    merged = summaries.join(F.broadcast(spans), "run_date").groupBy("until", "file_source", "days").agg(
        F.countDistinct("run_date").cast("int").alias("runs"),
        *[F.hll_sketch_estimate(F.hll_union_agg(c)).cast("double").alias(c) for c in ("companies", "postings")],
    )
    return merged.select(F.col("until").alias("run_date"), "file_source", "days", "runs", "companies", "postings")


def hiring_reach_by_period(spark: SparkSession, tables_dir: str, periods: Sequence[int] = PERIODS) -> DataFrame:
    """Reach of each board over every week and month, answered from stored daily summaries."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/daily-reach-{uuid4().hex}"
    publish_daily_reach(spark, tables_dir, folder)
    return reach_by_period(spark.read.parquet(folder), periods)
