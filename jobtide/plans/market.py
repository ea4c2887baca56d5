"""Market analysis jobs over one curated snapshot.

The input is a curated snapshot table (``prior_snapshot`` in the landed
folder, or any published run). Jobs report where postings come from, which
industries and locations hire, how much experience is asked, which skills and
competencies are in demand, and which words and phrases descriptions use.
``publish_market_analysis`` runs them all and writes every table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema
from ..functions.rules import RuleBook
from ..operators import stats, textstats
from ..session import checkpoint_dir
from ..sources.tables import read_table


def snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prior_snapshot")


def postings_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.value_counts(snapshot(spark, tables_dir), "source").select("source", F.col("postings").cast("long"))


def postings_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = snapshot(spark, tables_dir)
    total = stats.row_total(snap)
    counts = stats.value_counts(snap, "industry")
    return counts.select(
        "industry", F.col("postings").cast("long"), (F.col("postings") / F.lit(total)).cast("double").alias("share")
    )


def top_locations(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    counts = stats.value_counts(snapshot(spark, tables_dir), "location")
    ranked = stats.top_k(counts, [F.col("postings").desc(), F.col("location").asc()], n)
    return ranked.select("rank", "location", F.col("postings").cast("long"))


def experience_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.numeric_summary(snapshot(spark, tables_dir), stats.as_number(F.col("experience")))


def experience_histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    return stats.histogram(spark, snapshot(spark, tables_dir), stats.as_number(F.col("experience")), bins)


def skill_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = snapshot(spark, tables_dir)
    return stats.skill_demand(snap, stats.row_total(snap))


def top_skills(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    demand = skill_demand(spark, tables_dir)
    ranked = stats.top_k(demand, [F.col("mentions").desc(), F.col("skill").asc()], n)
    return ranked.select("rank", "skill", "mentions", "ratio")


def top_skills_by_industry(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    snap = snapshot(spark, tables_dir)
    sizes = stats.value_counts(snap, "industry", "industry_postings")
    counts = stats.skill_pieces(snap, ["industry"]).groupBy("industry", "skill").agg(F.count(F.lit(1)).alias("mentions"))
    ranked = stats.top_k_per_group(counts, "industry", [F.col("mentions").desc(), F.col("skill").asc()], n)
    return ranked.join(sizes, "industry").select(
        "industry", "rank", "skill", F.col("mentions").cast("long"), F.col("industry_postings").cast("long")
    )


def skill_penetration(
    spark: SparkSession,
    tables_dir: str,
    industries: tuple[str, ...] = schema.FOCUS_INDUSTRIES,
    terms: tuple[str, ...] = schema.PENETRATION_TERMS,
) -> DataFrame:
    """Postings of each chosen industry whose skills text contains each term."""
    snap = snapshot(spark, tables_dir).where(F.col("industry").isin(*industries))
    low = F.lower(F.col("skills"))
    sums = snap.groupBy("industry").agg(
        F.count(F.lit(1)).alias("size"),
        *[F.count_if(low.contains(F.lower(F.lit(t)))).alias(f"_t{i}") for i, t in enumerate(terms)],
    )
    stacked = sums.select(
        "industry",
        "size",
        F.explode(F.array(*[F.struct(F.lit(i).alias("tid"), F.col(f"_t{i}").alias("hits")) for i in range(len(terms))])).alias("x"),
    ).select("industry", "size", "x.tid", "x.hits")
    grid = spark.createDataFrame(
        [(ind, i, t) for ind in industries for i, t in enumerate(terms)], "industry string, tid int, term string"
    )
    out = grid.join(stacked, ["industry", "tid"], "left")
    size = F.coalesce("size", F.lit(0)).cast("long")
    hits = F.coalesce("hits", F.lit(0)).cast("long")
    return out.select(
        "industry",
        "term",
        hits.alias("postings"),
        F.when(size > 0, stats.ratio_half_up(hits, size)).otherwise(F.lit(0.0)).alias("ratio"),
    )


def skill_matrix(spark: SparkSession, tables_dir: str, industries: tuple[str, ...] = schema.FOCUS_INDUSTRIES) -> DataFrame:
    """Skill by industry penetration ratios as a pivot (one column per industry)."""
    pen = skill_penetration(spark, tables_dir, industries)
    return pen.groupBy("term").pivot("industry", list(industries)).agg(F.first("ratio"))


def keyword_group_intensity(
    spark: SparkSession, tables_dir: str, industries: tuple[str, ...] = schema.INTENSITY_INDUSTRIES
) -> DataFrame:
    book = RuleBook.load(spark, tables_dir)
    out = textstats.group_intensity(spark, snapshot(spark, tables_dir), book.groups("competency"), industries)
    return out.select("industry", "competency", "occurrences", "postings", "per_posting")


def top_groups_by_industry(
    spark: SparkSession, tables_dir: str, industries: tuple[str, ...] = schema.INTENSITY_INDUSTRIES, n: int = 3
) -> DataFrame:
    book = RuleBook.load(spark, tables_dir)
    rates = textstats.group_intensity(spark, snapshot(spark, tables_dir), book.groups("competency"), industries)
    ranked = stats.top_k_per_group(
        rates.where(F.col("per_posting").isNotNull()), "industry", [F.col("per_posting").desc(), F.col("gid").asc()], n
    )
    return ranked.select("industry", "rank", "competency", "per_posting")


def competency_matrix(spark: SparkSession, tables_dir: str, industries: tuple[str, ...] = schema.INTENSITY_INDUSTRIES) -> DataFrame:
    rates = keyword_group_intensity(spark, tables_dir, industries)
    return rates.groupBy("competency").pivot("industry", list(industries)).agg(F.first("per_posting"))


def _stop_words(spark: SparkSession, tables_dir: str) -> list[str]:
    return RuleBook.load(spark, tables_dir).stop_words


def top_keywords(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return textstats.top_keywords(snapshot(spark, tables_dir), _stop_words(spark, tables_dir), n)


def top_keywords_by_industry(
    spark: SparkSession, tables_dir: str, industries: tuple[str, ...] = schema.TEXT_INDUSTRIES, n: int = 15
) -> DataFrame:
    scoped = snapshot(spark, tables_dir).where(F.col("industry").isin(*industries))
    rows = textstats.token_rows(scoped, _stop_words(spark, tables_dir), keep=["industry"])
    return textstats.top_terms_by(rows, "industry", "token", n)


def top_bigrams(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return textstats.top_bigrams(snapshot(spark, tables_dir), _stop_words(spark, tables_dir), n)


def top_bigrams_by_industry(
    spark: SparkSession, tables_dir: str, industries: tuple[str, ...] = schema.TEXT_INDUSTRIES, n: int = 15
) -> DataFrame:
    scoped = snapshot(spark, tables_dir).where(F.col("industry").isin(*industries))
    rows = textstats.phrase_rows(scoped, _stop_words(spark, tables_dir), keep=["industry"])
    return textstats.top_terms_by(rows, "industry", "phrase", n)


def term_weights(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return textstats.term_weights(snapshot(spark, tables_dir), _stop_words(spark, tables_dir), n)


def skill_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.skill_pairs(snapshot(spark, tables_dir))


def experience_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = snapshot(spark, tables_dir).select("industry", stats.as_number(F.col("experience")).alias("x"))
    return snap.groupBy("industry").agg(
        F.count(F.lit(1)).cast("long").alias("postings"),
        F.count("x").cast("long").alias("n"),
        F.avg("x").alias("mean"),
        F.percentile("x", 0.5).alias("median"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )


# Tables written by the market analysis, in order.
MARKET_TABLES = (
    ("postings_by_source", postings_by_source),
    ("postings_by_industry", postings_by_industry),
    ("top_locations", top_locations),
    ("experience_summary", experience_summary),
    ("experience_histogram", experience_histogram),
    ("experience_by_industry", experience_by_industry),
    ("skill_demand", skill_demand),
    ("top_skills", top_skills),
    ("top_skills_by_industry", top_skills_by_industry),
    ("skill_penetration", skill_penetration),
    ("skill_matrix", skill_matrix),
    ("skill_cooccurrence", skill_cooccurrence),
    ("keyword_group_intensity", keyword_group_intensity),
    ("top_groups_by_industry", top_groups_by_industry),
    ("competency_matrix", competency_matrix),
    ("top_keywords", top_keywords),
    ("top_keywords_by_industry", top_keywords_by_industry),
    ("top_bigrams", top_bigrams),
    ("top_bigrams_by_industry", top_bigrams_by_industry),
    ("term_weights", term_weights),
)


def publish_market_analysis(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write every market table as a new version under ``out_dir``; return (table, rows) read back."""
    from ..sources.warehouse import Warehouse

    wh = Warehouse(spark, out_dir)
    manifest = []
    for name, job in MARKET_TABLES:
        wh.write_table(name, job(spark, tables_dir))
        written = wh.read_table(name)
        manifest.append(written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows"))
    out = manifest[0]
    for m in manifest[1:]:
        out = out.unionByName(m)
    return out


def market_analysis_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole market analysis written to a fresh folder in the shared checkpoint area."""
    out_dir = f"{checkpoint_dir(spark).rstrip('/')}/market-{uuid.uuid4().hex}"
    return publish_market_analysis(spark, tables_dir, out_dir)
