"""Run-to-run diffs of curated snapshots.

A run's previous snapshot is the curated snapshot of the latest earlier run
date that has rows; the first run diffs against a given prior snapshot. All
run dates are diffed at once: the previous-date relation is a small table of
(run_date, prev_date) pairs, so new and closed postings are equi-joins on
(run_date, url) that shuffle by key instead of a driver loop over dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.enrich import is_active


def run_links(snapshots: DataFrame) -> DataFrame:
    """(run_date, prev_date) for every run date with rows; prev_date null for the first.

    The window runs over distinct run dates only (one row per day).
    """
    dates = snapshots.select("run_date").distinct()
    return dates.withColumn("prev_date", F.lag("run_date").over(Window.orderBy("run_date")))


def previous_urls(snapshots: DataFrame, prior: DataFrame | None) -> DataFrame:
    """(run_date, url): the URLs of each run's previous snapshot, distinct."""
    links = run_links(snapshots)
    carried = (
        snapshots.select(F.col("run_date").alias("prev_date"), "url")
        .join(links.where(F.col("prev_date").isNotNull()), "prev_date")
        .select("run_date", "url")
    )
    if prior is None:
        return carried
    first = links.where(F.col("prev_date").isNull()).select("run_date")
    # The first run date is one value; pin it onto the prior snapshot's URLs.
    first_date = first.first()
    if first_date is None:
        return carried
    seeded = prior.select(F.coalesce("url", F.lit("")).alias("url")).distinct().select(
        F.lit(first_date.run_date).alias("run_date"), "url"
    )
    return carried.unionByName(seeded)


def flag_new(snapshots: DataFrame, prior: DataFrame | None, previous: DataFrame | None = None) -> DataFrame:
    """Snapshots with ``is_new``: URL absent from the run's previous snapshot.

    ``previous`` is ``previous_urls(snapshots, prior)`` when already built.
    """
    if previous is None:
        previous = previous_urls(snapshots, prior)
    seen = previous.withColumn("_seen", F.lit(True))
    return (
        snapshots.join(seen, ["run_date", "url"], "left")
        .withColumn("is_new", F.col("_seen").isNull())
        .drop("_seen")
        .select(*snapshots.columns, "is_new")
    )


def closed_urls(snapshots: DataFrame, prior: DataFrame | None, previous: DataFrame | None = None) -> DataFrame:
    """(run_date, url) of previous-snapshot URLs absent from the run's snapshot."""
    if previous is None:
        previous = previous_urls(snapshots, prior)
    return previous.join(snapshots.select("run_date", "url"), ["run_date", "url"], "left_anti")


def active_only(snapshots: DataFrame) -> DataFrame:
    """Rows whose deadline has not passed on their run date."""
    return snapshots.where(is_active(F.col("deadline"), F.col("run_date")))
