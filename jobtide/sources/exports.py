"""Board exports: CSV reading and conformance to the canonical posting table.

A board export is one CSV file per board and run. Exports differ in column
order and column set, can start with a byte-order mark, may repeat a header
column and may be missing or hold only a header. ``read_export_csv`` reads one
export by column name; ``conform`` turns loaded export lines (from CSV or from
the landed ``source_exports`` table) into the canonical posting rows.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema
from .tables import path_exists

BOM = "﻿"

# Columns carried by a conformed export line.
CONFORMED_COLUMNS = (
    "export_row",
    "run_date",
    "source_rank",
    "line_no",
    *schema.POSTING_COLUMNS,
)


def _clean_header(name: str) -> str:
    return name.replace(BOM, "").strip()


def read_export_csv(spark: SparkSession, path: str, file_source: str, run_date: str) -> DataFrame:
    """Read one board's export CSV as text columns matched by name.

    A missing file or a header-only file yields no rows. Header names are
    stripped of a BOM and spaces; a repeated column keeps its first occurrence;
    missing canonical columns are added as null and extra columns are dropped.
    Multi-line quoted descriptions are supported. ``line_no`` is the 1-based
    position of the line inside the file; ``export_row`` is left for the
    loader to assign.
    """
    out_cols = ["export_row", "run_date", "file_source", "line_no", *schema.POSTING_COLUMNS]
    empty = spark.createDataFrame(
        [], "export_row long, run_date date, file_source string, line_no int, " + ", ".join(f"{c} string" for c in schema.POSTING_COLUMNS)
    )
    if not path_exists(spark, path):
        return empty
    raw = (
        spark.read.option("header", "false")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("inferSchema", "false")
        .csv(path)
    )
    # A multi-line CSV file is read unsplit, as one partition in file order, so
    # the record number inside the partition (low 33 bits of the id) is the
    # line position; record 0 is the header.
    numbered = raw.withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
    header = numbered.where(F.col("_pos") == 0).first()
    if header is None:
        return empty
    picked: dict[str, Column] = {}
    for col in raw.columns:
        clean = _clean_header(header[col] or "")
        if clean and clean not in picked:
            picked[clean] = F.col(col)
    body = numbered.where(F.col("_pos") > 0)
    cols = [
        F.lit(None).cast("long").alias("export_row"),
        F.lit(run_date).cast("date").alias("run_date"),
        F.lit(file_source).alias("file_source"),
        F.col("_pos").cast("int").alias("line_no"),
    ]
    for c in schema.POSTING_COLUMNS:
        cols.append((picked[c] if c in picked else F.lit(None)).cast("string").alias(c))
    return body.select(*cols).select(*out_cols)


def board_label(file_source: Column) -> Column:
    out = None
    for name, label, _ in schema.BOARDS:
        cond = file_source == F.lit(name)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def board_rank(file_source: Column) -> Column:
    out = None
    for name, _, rank in schema.BOARDS:
        cond = file_source == F.lit(name)
        out = F.when(cond, F.lit(rank)) if out is None else out.when(cond, F.lit(rank))
    return out.cast("int")


def conform(lines: DataFrame, distinct: bool = True) -> DataFrame:
    """Canonical posting rows from loaded export lines.

    ``source`` becomes the board label of ``file_source`` with its priority as
    ``source_rank``; nulls become ''; blank salary and employment type become
    the undisclosed marker. Nothing else is altered (no trimming or case
    folding). With ``distinct`` a line loaded twice (same ``export_row``)
    counts once; curation can skip that shuffle because its keep-first
    aggregations already collapse identical copies.
    """
    text = {c: F.coalesce(F.col(c), F.lit("")) for c in schema.POSTING_COLUMNS if c != "source"}
    for c in ("employment_type", "salary"):
        text[c] = F.when(text[c] == F.lit(""), F.lit(schema.UNDISCLOSED)).otherwise(text[c])
    out = lines.select(
        F.col("export_row").cast("long").alias("export_row"),
        F.col("run_date").cast("date").alias("run_date"),
        board_rank(F.col("file_source")).alias("source_rank"),
        F.col("line_no").cast("int").alias("line_no"),
        board_label(F.col("file_source")).alias("source"),
        *[text[c].alias(c) for c in schema.POSTING_COLUMNS if c != "source"],
    )
    if distinct:
        out = out.dropDuplicates(["export_row"])
    return out


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Loaded export lines with each ``export_row`` once (copies are identical)."""
    return lines.dropDuplicates(["export_row"])


def read_run_exports(spark: SparkSession, folder: str, run_date: str) -> DataFrame:
    """One run's four board exports, ``<folder>/<board>.csv``, as loaded export lines.

    A missing or header-only file contributes no rows; no files give no rows.
    ``export_row`` is a stable id of (run date, board, line), so reloading the
    same files yields the same ids.
    """
    frames = [read_export_csv(spark, f"{folder.rstrip('/')}/{board}.csv", board, run_date) for board in schema.BOARD_FILES]
    lines = frames[0]
    for f in frames[1:]:
        lines = lines.unionByName(f)
    row_id = F.xxhash64(F.col("run_date").cast("string"), F.col("file_source"), F.col("line_no"))
    return lines.withColumn("export_row", row_id)
