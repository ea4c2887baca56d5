"""Token, phrase and competency statistics over posting descriptions.

Tokenising is ``regexp_extract_all`` on the JVM; tokens are exploded and
counted with partial aggregation, and stop words are removed with an ``IN``
set before the shuffle. Phrases pair neighbouring tokens inside one
description, so they never span two postings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import TOKEN_PATTERN, WORD_PATTERN, adjacent_pairs, occurrences_sql, strip_separators, tokens
from .stats import ratio_half_up, top_k, top_k_per_group


def _without(words: Column, stop_words: Sequence[str]) -> Column:
    if not stop_words:
        return words
    return F.filter(words, lambda t: ~t.isin(*stop_words))


def token_rows(df: DataFrame, stop_words: Sequence[str], pattern: str = TOKEN_PATTERN, keep: Sequence[str] = ()) -> DataFrame:
    """One row per non-stop-word token of every description."""
    tok = F.explode(tokens(F.col("description"), pattern)).alias("token")
    out = df.select(*keep, tok)
    if stop_words:
        out = out.where(~F.col("token").isin(*stop_words))
    return out


def phrase_rows(df: DataFrame, stop_words: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per adjacent content-word pair 'A B' of every description."""
    words = _without(tokens(strip_separators(F.col("description"))), stop_words)
    return df.select(*keep, F.explode(adjacent_pairs(words)).alias("phrase"))


def top_terms(rows: DataFrame, col: str, n: int, count_name: str = "occurrences") -> DataFrame:
    counts = rows.groupBy(col).agg(F.count(F.lit(1)).cast("long").alias(count_name))
    ranked = top_k(counts, [F.col(count_name).desc(), F.col(col).asc()], n)
    return ranked.select("rank", col, count_name)


def top_terms_by(rows: DataFrame, group: str, col: str, n: int, count_name: str = "occurrences") -> DataFrame:
    counts = rows.groupBy(group, col).agg(F.count(F.lit(1)).cast("long").alias(count_name))
    ranked = top_k_per_group(counts, group, [F.col(count_name).desc(), F.col(col).asc()], n)
    return ranked.select(group, "rank", col, count_name)


def top_keywords(df: DataFrame, stop_words: Sequence[str], n: int = 20) -> DataFrame:
    return top_terms(token_rows(df, stop_words), "token", n)


def term_weights(df: DataFrame, stop_words: Sequence[str], n: int = 100) -> DataFrame:
    rows = token_rows(df, stop_words, WORD_PATTERN).withColumnRenamed("token", "word")
    return top_terms(rows, "word", n, "weight")


def top_bigrams(df: DataFrame, stop_words: Sequence[str], n: int = 20) -> DataFrame:
    return top_terms(phrase_rows(df, stop_words), "phrase", n)


def group_intensity(
    spark: SparkSession,
    df: DataFrame,
    groups: Sequence[tuple[str, Sequence[str]]],
    industries: Sequence[str],
) -> DataFrame:
    """Competency-group term occurrences per chosen industry, total and per posting.

    Occurrences are non-overlapping, counted per posting (never across two
    postings) and summed in one aggregation pass; every (industry, group)
    pair appears, zero-count industries included.
    """
    text = F.lower(F.concat_ws(" ", F.col("title"), F.col("description"), F.col("skills")))
    per_group = [F.sum(occurrences_sql("_t", [t.lower() for t in terms])).alias(f"_g{i}") for i, (_, terms) in enumerate(groups)]
    scoped = df.where(F.col("industry").isin(*industries)).select("industry", text.alias("_t"))
    sums = scoped.groupBy("industry").agg(F.count(F.lit(1)).alias("postings"), *per_group)
    stacked = sums.select(
        "industry",
        "postings",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("gid"), F.col(f"_g{i}").alias("occ")) for i in range(len(groups))])
        ).alias("g"),
    ).select("industry", "postings", "g.gid", "g.occ")
    grid = spark.createDataFrame(
        [(ind, gi, name, ii) for ii, ind in enumerate(industries) for gi, (name, _) in enumerate(groups)],
        "industry string, gid int, competency string, _io int",
    )
    out = grid.join(stacked, ["industry", "gid"], "left")
    postings = F.coalesce("postings", F.lit(0)).cast("long")
    occ = F.coalesce("occ", F.lit(0)).cast("long")
    return out.select(
        "industry",
        "competency",
        occ.alias("occurrences"),
        postings.alias("postings"),
        F.when(postings > 0, ratio_half_up(occ, postings, scale_pct=False, digits=2)).alias("per_posting"),
        "gid",
        "_io",
    )
