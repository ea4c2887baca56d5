"""Gapless numbering of rows within groups without gathering a group in one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, group: str, key: str, name: str, level: Column | None = None) -> DataFrame:
    """Adds ``name``: 0, 1, 2 and so on within each ``group``, by ``level`` first.

    Each group is dealt by a hash of ``key`` into about as many buckets as a
    bucket has rows (the square root of the table), so both the buckets and the
    list of their starts stay small at any size. ``rows`` should be stored: it is
    read three times.
    """
    buckets = max(1, math.isqrt(rows.count()))
    at = [group, "_level", "_bucket"]
    dealt = rows.withColumn("_level", F.lit(0) if level is None else level).withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_level", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(at).agg(F.count(F.lit(1)).alias("_n")).select(*at, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = dealt.withColumn("_row", F.row_number().over(Window.partitionBy(at).orderBy(key)) - 1)
    return inside.join(starts, at).withColumn(name, F.col("_start") + F.col("_row")).drop("_level", "_bucket", "_row", "_start")
