"""The same job on several boards, spelled differently.

Boards write one employer with or without its legal form and reword titles, so
exact comparison misses many shared postings. Two listings match when their
companies agree once legal forms, case and white space are set aside and few
characters of the titles differ.

Comparing all titles of a company would grow with the square of its postings, and one
agency posts a tenth of all. Titles are therefore compared only when their MinHash
signatures agree in a band: the more pairs of neighbouring characters two titles
share, the likelier one of the bands is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from . import curate as cur

LEGAL_FORMS = ("(주)", "㈜", "주식회사")
# Characters that may differ, as a share of the longer title: one in so many.
ONE_IN = 5
# Bands of two hashes each: titles with a fifth of the characters changed share
# four in ten character pairs, and meet in one of 24 bands in 98 of 100 cases.
BANDS = 24


def _without_spaces(text: Column) -> Column:
    return F.regexp_replace(F.lower(text), r"(?U)\s+", "")


def _company_key(company: Column) -> Column:
    name = F.lower(company)
    for form in LEGAL_FORMS:
        name = F.replace(name, F.lit(form), F.lit(""))
    return _without_spaces(name)


def _band_key(employer: Column, title: Column, band: Column) -> Column:
    """One hash of the employer, the band's number and its part of the title's signature."""
    pairs = F.transform(F.sequence(F.lit(0), F.length(title)), lambda i: F.substring(F.concat(F.lit(" "), title, F.lit(" ")), i + 1, F.lit(2)))
    smallest = lambda seed: F.array_min(F.transform(pairs, lambda pair: F.xxhash64(pair, seed)))
    return F.xxhash64(employer, band, smallest(2 * band), smallest(2 * band + 1))


def similar_titles(titles: DataFrame, one_in: int = ONE_IN, bands: int = BANDS) -> DataFrame:
    """(employer, left, right, distance) of an employer's different titles on different boards.

    ``titles`` has the columns employer, title and boards, the list of boards that show the title.
    ``distance`` counts the characters to insert, delete or replace, at most one in ``one_in``
    of the longer title. Every pair returned is exact; a few similar ones can be missed.
    """
    banded = titles.withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))))
    keyed = banded.select(_band_key(F.col("employer"), F.col("title"), F.col("band")).alias("key"), "employer", "title", "boards")
    left, right = keyed.alias("l"), keyed.alias("r")
    size = F.greatest(F.length("l.title"), F.length("r.title"))
    allowed = F.floor(size / one_in)
    possible = (
        (F.col("l.key") == F.col("r.key"))
        & (F.col("l.employer") == F.col("r.employer"))
        & (F.col("l.title") < F.col("r.title"))
        & (F.size(F.array_union("l.boards", "r.boards")) > 1)
        & (F.abs(F.length("l.title") - F.length("r.title")) <= allowed)
    )
    distance = F.levenshtein(F.col("l.title"), F.col("r.title"))
    met = left.join(right, possible).where(distance <= allowed)
    return met.select(F.col("l.employer").alias("employer"), F.col("l.title").alias("left"), F.col("r.title").alias("right"), distance.alias("distance")).distinct()


def match_postings_across_boards(spark: SparkSession, tables_dir: str, one_in: int = ONE_IN) -> DataFrame:
    """Listings of different boards that show the same job in other words, with the distance of their titles.

    Listings with exactly equal company and title are left out; ``cross_board_postings`` has them.
    """
    rows = cur.conformed_exports(spark, tables_dir, distinct=False).select("source_rank", "source", "company", "title").distinct()
    listings = rows.withColumns({"employer": _company_key(F.col("company")), "plain": _without_spaces(F.col("title"))})
    listings = stored(listings.where((F.col("employer") != "") & (F.col("plain") != "")), "listings")
    titles = listings.groupBy("employer", F.col("plain").alias("title")).agg(F.collect_set("source_rank").alias("boards"))
    similar = similar_titles(titles, one_in)
    same = titles.where(F.size("boards") > 1).select("employer", F.col("title").alias("left"), F.col("title").alias("right"), F.lit(0).alias("distance"))
    turned = similar.select("employer", F.col("right").alias("left"), F.col("left").alias("right"), "distance")
    pairs = similar.unionByName(turned).unionByName(same)

    side = lambda end, name: listings.select(
        "employer", F.col("plain").alias(end), *[F.col(c).alias(f"{c}_{name}") for c in ("source_rank", "source", "company", "title")]
    )
    matched = pairs.join(side("left", "a"), ["employer", "left"]).join(side("right", "b"), ["employer", "right"])
    equal = (F.col("company_a") == F.col("company_b")) & (F.col("title_a") == F.col("title_b"))
    found = matched.where((F.col("source_rank_a") < F.col("source_rank_b")) & ~equal)
    return found.select("source_a", "company_a", "title_a", "source_b", "company_b", "title_b", "distance")
