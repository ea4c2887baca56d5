"""Distributions and skill statistics over a curated snapshot.

Counts are hash aggregations with map-side partial aggregation, so a hot group
(one location or industry holding a third of the rows) is pre-reduced on every
partition before the shuffle. Totals that a ratio needs are computed as one
scalar aggregate. Percentiles are exact (``percentile`` keeps a value-count
map, small for whole years); approximate forms live in ``operators.approx``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schema
from ..functions.text import split_skills
from ..session import stored


def as_number(col: Column) -> Column:
    """Numeric value of text; blank, non-numeric or NaN text gives null."""
    x = F.trim(col).try_cast("double")
    return F.when(~F.isnan(x), x)


def row_total(df: DataFrame) -> int:
    return df.agg(F.count(F.lit(1)).alias("n")).first().n


def ratio_half_up(part: Column, whole: Column | int, scale_pct: bool = True, digits: int = 1) -> Column:
    """round(100 * part / whole, digits), halves rounded up, in exact integer arithmetic."""
    whole = F.lit(whole) if isinstance(whole, int) else whole
    factor = (100 if scale_pct else 1) * 10**digits
    num = F.lit(2 * factor) * part.cast("long") + whole.cast("long")
    den = F.lit(2) * whole.cast("long")
    return (F.floor(num / den) / F.lit(10**digits)).cast("double")


def value_counts(df: DataFrame, col: str, name: str = "postings") -> DataFrame:
    """Rows per exact value of ``col`` ('' is its own group)."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``limit`` plans a partial top-k on every partition (TakeOrderedAndProject),
    so only k rows per partition reach the final merge; the rank window then
    runs over those k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: str, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, ranked 1..k (groups are aggregated rows)."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def numeric_summary(df: DataFrame, col: Column) -> DataFrame:
    """n, mean, sample deviation, min, interpolated quartiles, max of a numeric column."""
    x = col.alias("x")
    base = df.select(x)
    q = F.percentile(F.col("x"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return base.agg(
        F.count("x").alias("n"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"),
        q.alias("_q"),
        F.max("x").alias("max"),
    ).select(
        F.col("n").cast("long"),
        "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
        "max",
    )


def histogram(spark: SparkSession, df: DataFrame, col: Column, bins: int = 10) -> DataFrame:
    """Equal-width bins between min and max; the last bin is closed; empty bins kept."""
    values = df.select(col.alias("x")).where(F.col("x").isNotNull())
    bounds = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    if bounds is None or bounds.lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, postings bigint")
    lo, hi = float(bounds.lo), float(bounds.hi)
    if lo == hi:
        lo, hi = lo - 0.5, lo + 0.5
    w = (hi - lo) / bins
    edges = [(b, lo + (b - 1) * w, lo + b * w) for b in range(1, bins + 1)]
    guess = F.least(F.greatest(F.floor((F.col("x") - F.lit(lo)) / F.lit(w)).cast("int") + 1, F.lit(1)), F.lit(bins))

    def lower_of(b: Column) -> Column:
        return F.lit(lo) + (b - 1).cast("double") * F.lit(w)

    def upper_of(b: Column) -> Column:
        return F.lit(lo) + b.cast("double") * F.lit(w)

    fixed = (
        F.when((guess > 1) & (F.col("x") < lower_of(guess)), guess - 1)
        .when((guess < bins) & (F.col("x") >= upper_of(guess)), guess + 1)
        .otherwise(guess)
    )
    counts = values.select(fixed.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("postings"))
    grid = spark.createDataFrame(edges, "bin int, lower double, upper double")
    return grid.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("postings", F.lit(0)).cast("long").alias("postings")
    )


def skill_pieces(df: DataFrame, keep: Sequence[str] = (), drop_unverified: bool = True) -> DataFrame:
    """One row per skill piece of every posting (plus ``keep`` columns)."""
    drop = (schema.UNVERIFIED,) if drop_unverified else ()
    return df.select(*keep, F.explode(split_skills(F.col("skills"), drop)).alias("skill"))


def skill_demand(df: DataFrame, total: int) -> DataFrame:
    """Mentions per skill and their percentage of ``total`` postings (1 decimal)."""
    counts = skill_pieces(df).groupBy("skill").agg(F.count(F.lit(1)).alias("mentions"))
    return counts.select(
        "skill", F.col("mentions").cast("long"), ratio_half_up(F.col("mentions"), total).alias("ratio")
    )


def skill_sets(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Sorted distinct skill pieces of every posting."""
    return df.select(*keep, F.array_sort(F.array_distinct(split_skills(F.col("skills"), (schema.UNVERIFIED,)))).alias("S"))


def skill_pairs(df: DataFrame) -> DataFrame:
    """Postings asking for both skills of every co-occurring pair (skill_a < skill_b).

    Pairs are formed inside one posting's own skill set, never across rows.
    """
    sets = skill_sets(df)
    pairs = F.flatten(
        F.transform(
            F.col("S"),
            lambda x, i: F.transform(F.slice(F.col("S"), i + 2, F.size("S")), lambda y: F.struct(x.alias("a"), y.alias("b"))),
        )
    )
    exploded = sets.where(F.size("S") >= 2).select(F.explode(pairs).alias("p"))
    return exploded.groupBy(F.col("p.a").alias("skill_a"), F.col("p.b").alias("skill_b")).agg(
        F.count(F.lit(1)).cast("long").alias("postings")
    )


def ranked(df: DataFrame, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """All rows with their 1-based place by ``order``, which has to be free of ties.

    Rows are sorted by ranges and numbered inside each range; only the ranges'
    row counts are added up in one place.
    """
    rows = stored(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "ranked")
    # The upper bits of the generated id name the range, the lower 33 the row in it.
    rows = rows.withColumn("_range", F.shiftright("_at", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1
    return rows.join(starts, "_range").withColumn(rank, place).drop("_range", "_at", "_start")
