"""Published tables of the curation: run-keyed snapshots, serving tables and logs.

Writes never delete: every write adds a new version folder (``v=<version>``)
and then records, in the table's manifest, which keys (run dates) that version
covers. A reader sees, for every key, the rows of the latest version that
covers it, so a rerun or a replayed micro-batch supersedes earlier output
instead of adding to it, and a write that died before its manifest entry is
never seen. Versions are ordered by time; old versions stay until an operator
expires them.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

ALL = "*"  # manifest key of whole-table versions


def new_version() -> str:
    """Sortable, unique version id."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _layout(df: DataFrame, partition_columns) -> StructType:
    """Schema as read back: data columns, then the partition columns in folder order."""
    fields = {f.name: f for f in df.schema.fields}
    data = [f for f in df.schema.fields if f.name not in partition_columns]
    return StructType(data + [fields[c] for c in partition_columns])


class Warehouse:
    """Versioned Parquet tables under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def manifest_path(self, name: str) -> str:
        return f"{self.root}/manifests/{name}"

    def _manifest(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.manifest_path(name))
        except AnalysisException:
            return None

    def _commit(self, name: str, version: str, keys: list[str], layout: StructType) -> None:
        """Record the version's keys and its stored schema (so even an empty version reads back)."""
        rows = [(k, version, layout.json()) for k in keys]
        self.spark.createDataFrame(rows, "key string, v string, layout string").write.mode("append").parquet(
            self.manifest_path(name)
        )

    def _stored(self, manifest: DataFrame) -> StructType:
        latest = manifest.orderBy(F.col("v").desc()).select("layout").first().layout
        return StructType.fromJson(json.loads(latest))

    def exists(self, name: str) -> bool:
        return self._manifest(name) is not None

    # ------------------------------------------------------------------ writes
    def write_runs(
        self, name: str, df: DataFrame, keys: list | None = None, column: str = "run_date", partition: bool = True
    ) -> str:
        """Add a version holding the rows of the given run dates.

        ``keys`` lists the run dates this version replaces (defaults to those
        present in ``df``); a listed date without rows becomes empty. With
        ``partition`` the rows are also laid out by ``column`` so readers of
        one run date prune the others.
        """
        version = new_version()
        if keys is None:
            keys = [r[0] for r in df.select(column).distinct().collect()]
        parts = ("v", column) if partition else ("v",)
        versioned = df.withColumn("v", F.lit(version))
        versioned.write.mode("append").partitionBy(*parts).parquet(self.path(name))
        self._commit(name, version, [str(k) for k in keys], _layout(versioned, parts))
        return version

    def write_table(self, name: str, df: DataFrame, fmt: str = "parquet") -> str:
        """Add a version holding the whole table."""
        version = new_version()
        writer = df.write.mode("append")
        if fmt == "csv":
            writer.option("header", "true").option("encoding", "UTF-8").csv(f"{self.path(name)}/v={version}")
        else:
            writer.parquet(f"{self.path(name)}/v={version}")
        self._commit(name, version, [ALL], df.schema)
        return version

    def append_log(self, name: str, df: DataFrame, column: str = "run_date") -> str:
        """Add a version whose rows join every earlier version (an append-only log)."""
        version = new_version()
        versioned = df.withColumn("v", F.lit(version))
        versioned.write.mode("append").partitionBy("v", column).parquet(self.path(name))
        self._commit(name, version, ["log"], _layout(versioned, ("v", column)))
        return version

    # ------------------------------------------------------------------ reads
    def read_log(self, name: str) -> DataFrame | None:
        """Rows of every committed version of an append-only log."""
        manifest = self._manifest(name)
        if manifest is None:
            return None
        data = self.spark.read.schema(self._stored(manifest)).parquet(self.path(name))
        return data.join(manifest.select("v").distinct(), "v", "left_semi").drop("v")

    def read_runs(self, name: str, column: str = "run_date") -> DataFrame | None:
        """Rows of the latest version of every run date."""
        manifest = self._manifest(name)
        if manifest is None:
            return None
        data = self.spark.read.schema(self._stored(manifest)).parquet(self.path(name))
        latest = manifest.groupBy("key").agg(F.max("v").alias("v"))
        keyed = data.withColumn("_key", F.col(column).cast("string"))
        rows = keyed.join(latest.withColumnRenamed("key", "_key"), ["_key", "v"]).drop("_key", "v")
        return rows.select(column, *[c for c in rows.columns if c != column])

    def read_table(self, name: str, fmt: str = "parquet") -> DataFrame | None:
        """The latest whole-table version."""
        manifest = self._manifest(name)
        if manifest is None:
            return None
        whole = manifest.where(F.col("key") == F.lit(ALL))
        latest = whole.agg(F.max("v").alias("v")).first().v
        path = f"{self.path(name)}/v={latest}"
        stored = self._stored(whole)
        if fmt == "csv":
            text = StructType([StructField(f.name, StringType()) for f in stored.fields])
            return self.spark.read.schema(text).option("header", "true").option("encoding", "UTF-8").csv(path)
        return self.spark.read.schema(stored).parquet(path)

    def latest_path(self, name: str) -> str | None:
        manifest = self._manifest(name)
        if manifest is None:
            return None
        return f"{self.path(name)}/v={manifest.agg(F.max('v').alias('v')).first().v}"

    def previous_snapshot(self, run_date: dt.date, name: str = "snapshots") -> DataFrame | None:
        """Snapshot of the latest published run date before ``run_date``."""
        snaps = self.read_runs(name)
        if snaps is None:
            return None
        before = snaps.where(F.col("run_date") < F.lit(run_date))
        latest = before.agg(F.max("run_date").alias("d")).first()
        if latest is None or latest.d is None:
            return None
        return before.where(F.col("run_date") == F.lit(latest.d))

    def upsert_history(self, recomputed: DataFrame, seed: DataFrame, merge, name: str = "job_history") -> DataFrame:
        """New history version: the stored history (seeded once) merged with recomputed rows."""
        existing = self.read_table(name)
        if existing is None:
            existing = seed
        self.write_table(name, merge(existing, recomputed))
        return self.read_table(name)
