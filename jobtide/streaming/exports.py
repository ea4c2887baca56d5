"""Streaming jobs over landed export files.

Export files land in a folder (Parquet, the ``source_exports`` columns), in
landing order, and can arrive days after their run date. Every job here is
restartable from its checkpoint: sinks are either Spark's exactly-once file
sink or ``foreachBatch`` writers that publish versions keyed by run date, so
a replayed batch supersedes its own earlier output with the same content.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.rules import RuleBook
from ..plans import curate as cur
from ..session import stored
from ..sources.exports import conform
from ..sources.tables import path_exists
from ..sources.warehouse import Warehouse


def export_stream(spark: SparkSession, landing_dir: str, file_schema, files_per_trigger: int = 10) -> DataFrame:
    """Export lines of files landing in ``landing_dir``, oldest files first."""
    return (
        spark.readStream.schema(file_schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ------------------------------------------------------------------ clean landing table
def start_dedup_exports(lines: DataFrame, clean_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each export line once to a clean Parquet table, whenever its copies land.

    The table is partitioned by run date, and a batch reads only the run dates it touches.
    """
    spark = lines.sparkSession

    def append(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["export_row"])
        if path_exists(spark, clean_dir):
            touched = [r.run_date for r in batch.select("run_date").distinct().collect()]
            known = spark.read.schema(batch.schema).parquet(clean_dir).where(F.col("run_date").isin(touched))
            fresh = fresh.join(known.select("export_row"), "export_row", "left_anti").select(batch.columns)
        fresh.write.mode("append").partitionBy("run_date").parquet(clean_dir)

    return _run(lines.writeStream.foreachBatch(append), checkpoint, available_now)


# ------------------------------------------------------------------ run counts
def start_run_counts(lines: DataFrame, warehouse_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``run_counts`` (run_date, file_source, rows, last_loaded) current as files land.

    A log of slim line ids stands behind the counts: each batch counts the run
    dates it touches again, so late files and repeated batches give the batch result.
    """
    wh = Warehouse(lines.sparkSession, warehouse_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        touched = [r.run_date for r in batch.select("run_date").distinct().collect()]
        if not touched:
            return
        wh.append_log("counted_lines", batch.select("run_date", "file_source", "export_row", "loaded_at").distinct())
        known = wh.read_log("counted_lines").where(F.col("run_date").isin(touched)).dropDuplicates(["run_date", "file_source", "export_row"])
        counts = known.groupBy("run_date", "file_source").agg(F.count(F.lit(1)).cast("long").alias("rows"), F.max("loaded_at").alias("last_loaded"))
        wh.write_runs("run_counts", counts, keys=touched)

    return _run(lines.writeStream.foreachBatch(publish), checkpoint, available_now)


# ------------------------------------------------------------------ incremental curation
class IncrementalCuration:
    """Curates run dates as their export files land.

    State lives in the warehouse: the log of landed lines, the curated
    snapshot of every run date, and the flagged snapshots and new-posting
    alerts, each versioned by run date. A batch recomputes the snapshots of the
    run dates it touched and the new-posting flags of those dates and of the
    run date following each, so late files give the same final state as an
    in-order load.
    """

    def __init__(self, spark: SparkSession, warehouse_dir: str, prior: DataFrame, book: RuleBook):
        self.spark = spark
        self.wh = Warehouse(spark, warehouse_dir)
        self.prior = prior
        self.book = book

    def process(self, batch: DataFrame, batch_id: int) -> None:
        touched = [r.run_date for r in batch.select("run_date").distinct().collect()]
        if not touched:
            return
        # A replayed batch appends its lines again; identical copies collapse in curation.
        self.wh.append_log("lines", batch)
        lines = self.wh.read_log("lines").where(F.col("run_date").isin(touched))
        curated = stored(cur.curate(conform(lines, distinct=False), self.book), "curated-runs")
        self.wh.write_runs("snapshots", curated, keys=touched)
        # One row per run date, so that no batch looks through all snapshots for them.
        self.wh.write_runs("run_sizes", curated.groupBy("run_date").agg(F.count(F.lit(1)).alias("postings")), keys=touched, partition=False)
        dates = sorted(r.run_date for r in self.wh.read_runs("run_sizes").select("run_date").collect())
        before = dict(zip(dates[1:], dates))
        targets = sorted(set(touched) | {d for d, previous in before.items() if previous in touched})
        flagged = flag_dates(self.wh.read_runs("snapshots"), self.prior, {d: before.get(d) for d in targets if d in dates})
        flagged = stored(flagged, "flagged-runs")
        self.wh.write_runs("flagged", flagged, keys=targets)
        alerts = flagged.where("is_new").select("run_date", "url", "source", "company", "title", "deadline")
        self.wh.write_runs("alerts", alerts, keys=targets)


def flag_dates(snaps: DataFrame, prior: DataFrame, links: dict[dt.date, dt.date | None]) -> DataFrame:
    """``is_new`` of the run dates in ``links``, each against the run date before it, or the prior snapshot if that is None.

    Only the snapshots of these dates are read.
    """
    spark = snaps.sparkSession
    previous = spark.createDataFrame([(p, d) for d, p in links.items() if p], "run_date date, following date")
    carried = snaps.where(F.col("run_date").isin(*[p for p in links.values() if p])).select("run_date", "url").join(F.broadcast(previous), "run_date")
    seen = carried.select(F.col("following").alias("run_date"), "url")
    for first in [d for d, p in links.items() if p is None]:
        seen = seen.unionByName(prior.select(F.lit(first).alias("run_date"), F.coalesce("url", F.lit("")).alias("url")).distinct())
    current = snaps.where(F.col("run_date").isin(*links))
    return (
        current.join(seen.withColumn("_seen", F.lit(True)), ["run_date", "url"], "left")
        .select(*current.columns, F.col("_seen").isNull().alias("is_new"))
    )


def start_incremental_curation(
    lines: DataFrame,
    warehouse_dir: str,
    checkpoint: str,
    prior: DataFrame,
    book: RuleBook,
    available_now: bool = True,
) -> StreamingQuery:
    job = IncrementalCuration(lines.sparkSession, warehouse_dir, prior, book)
    writer = lines.writeStream.foreachBatch(job.process)
    return _run(writer, checkpoint, available_now)
