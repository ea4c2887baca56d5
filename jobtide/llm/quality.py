"""Document quality: rules on a text's own words, and lines that a host repeats everywhere.

A line that many documents of one host share is boilerplate: menus, notices,
footers. Such lines are taken out, and a document of which too little remains is
rejected. Lines are compared by a hash of their normalised text. Copies of a
document count as one, and so do near copies, so they don't make its lines boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from ..sources.tables import read_table

SPACES = "[\\x20\\x09-\\x0D]+"
SPACE_CHARACTERS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
LEAST_WORDS = 10
# Most pages of a host that may share a line: a number, and a share of a large host's pages.
LINE_LIMIT = 20
HOST_SHARE = 0.001
# Of a document's words, the share that must remain without boilerplate.
LEAST_REST = 0.2


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), body)[0]


def _count_outside(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def repeated_words(words: Column) -> Column:
    """Words inside runs of five that occur at least twice in the text."""

    def windows(hashes: Column) -> Column:
        return F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
            lambda h, i: F.xxhash64(h, *[F.get(hashes, i + n) for n in range(1, WINDOW)]),
        )

    def covered(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda rows: F.filter(
            rows,
            lambda r, n: (F.get(rows, n - 1)["h"] == r["h"]) | F.coalesce(F.get(rows, n + 1)["h"] == r["h"], F.lit(False)),
        )
        starts = _let(ordered, lambda rows: F.sort_array(F.transform(twice(rows), lambda r: r["i"])))
        gaps = lambda at: F.aggregate(
            F.transform(at, lambda i, n: F.least(F.coalesce(F.get(at, n + 1) - i, F.lit(WINDOW)), F.lit(WINDOW))), F.lit(0), lambda a, b: a + b
        )
        return _let(starts, gaps)

    runs = lambda hashes: _let(windows(hashes), lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r)))
    return _let(F.transform(words, lambda w: F.xxhash64(w)), runs)


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACE_CHARACTERS))
    return F.when(trimmed != "", F.split(trimmed, SPACES)).otherwise(F.array().cast("array<string>"))


def text_rules(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with the measures of each whole text and ``base_failed``; a null text has no words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARACTERS)) != "")
    measured = documents.withColumns({"_words": _words(text), "_lines": lines}).withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": _count_outside(text, SPACE_CHARACTERS).cast("long"),
            "n_symbols": (F.length(text) - _count_outside(text, SYMBOLS)).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": repeated_words(F.col("_words")).cast("long"),
        }
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).drop("_words", "_lines")


def _line(text: Column) -> Column:
    """Lines in lower case, with single spaces."""
    single = F.regexp_replace(F.lower(text), " *[\\x09\\x0B-\\x0D][\\x20\\x09\\x0B-\\x0D]*|  +", " ")
    return F.transform(F.split(single, "\n"), lambda x: F.trim(x))


def _page_lines(text: Column, host: Column) -> Column:
    """(line, words, phrase, fresh) of every line with a word.

    ``line`` is a hash of host and line, ``phrase`` one of the alphabetically first word
    and the two after it, and ``fresh`` marks the first of equal lines.
    """

    def described(line: Column) -> Column:
        phrase = lambda words: F.slice(words, F.array_position(words, F.array_min(words)).cast("int"), 3)
        return _let(F.split(line, " "), lambda words: F.struct(F.xxhash64(host, line).alias("line"), F.size(words).alias("words"), F.xxhash64(phrase(words)).alias("phrase")))

    lines = F.sort_array(F.transform(F.filter(_line(text), lambda x: x != ""), described))
    fresh = lambda all_: F.transform(all_, lambda x, i: F.struct(x["line"], x["words"], x["phrase"], ~F.get(all_, i - 1)["line"].eqNullSafe(x["line"])))
    return _let(lines, fresh).cast("array<struct<line:bigint,words:int,phrase:bigint,fresh:boolean>>")


def shared_lines(pages: DataFrame, line_limit: int = LINE_LIMIT, host_share: float = HOST_SHARE) -> DataFrame:
    """(page, boilerplate_words, boilerplate): words in, and hashes of, the lines of a page that its host repeats everywhere.

    ``pages`` has the columns page, host and text; rows of one page are copies and count once.
    A line is common when more than ``line_limit`` pages of the host, and more than
    ``host_share`` of all its pages, hold it. Near copies of one article have many lines
    in common too, so what a page says apart from its common lines decides: those of
    boilerplate say different things, those of near copies nearly the same.
    """
    once = pages.select("page", "host", _page_lines(F.col("text"), F.col("host")).alias("lines")).dropDuplicates(["page"])
    lines = stored(once.select("page", "host", F.inline("lines")), "page-lines")
    hosts = lines.groupBy("host", "page").agg(F.lit(1)).groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    held = lines.groupBy("line", "host").agg(F.count_if("fresh").alias("n")).where(F.col("n") > line_limit)
    limit = F.greatest(F.lit(line_limit), F.floor(F.col("pages") * host_share))
    common = held.join(hosts, "host").where(F.col("n") > limit).select("line", limit.alias("limit"))
    marked = stored(lines.drop("host").join(common, "line", "left"), "marked-lines")

    rest = marked.groupBy("page").agg(F.min(F.when(F.col("limit").isNull(), F.col("phrase"))).alias("rest"), F.max("limit").alias("any")).where("any IS NOT NULL")
    holders = marked.where(F.col("fresh") & F.col("limit").isNotNull()).select("page", "line", "limit").join(rest.select("page", "rest"), "page")
    sayings = holders.groupBy("line", "limit", "rest").agg(F.count(F.lit(1)).alias("n"))
    boilerplate = sayings.groupBy("line", "limit").agg(F.count(F.lit(1)).alias("different"), F.sum("n").alias("n"))
    boilerplate = boilerplate.where((F.col("different") > F.col("limit")) & (2 * F.col("different") > F.col("n"))).select("line")
    return marked.where(F.col("limit").isNotNull()).join(boilerplate, "line").groupBy("page").agg(
        F.sum("words").alias("boilerplate_words"), F.collect_set("line").alias("boilerplate")
    )


def _without(text: Column, host: Column, boilerplate: Column) -> Column:
    """``text`` without the lines whose hashes are listed; as it is where the list is null."""
    keys = F.transform(_line(text), lambda x: F.xxhash64(host, x))
    rest = lambda keys: F.filter(F.split(text, "\n"), lambda _, i: ~F.coalesce(F.array_contains(boilerplate, F.get(keys, i)), F.lit(False)))
    return F.when(boilerplate.isNull(), text).otherwise(F.array_join(_let(keys, rest), "\n"))


def assess(
    documents: DataFrame, text_col: str = "text", host_col: str = "source", line_limit: int = LINE_LIMIT, host_share: float = HOST_SHARE
) -> DataFrame:
    """``documents`` with each text's measures, ``base_failed``, ``boilerplate_words`` and ``kept``, and the text without boilerplate.

    The measures are those of the whole text. Documents without a host count as one
    host. Columns of these names are replaced. Callers that leave out the text
    column don't move texts between executors.
    """
    host, text = F.coalesce(F.col(host_col), F.lit("")), F.col(text_col)
    page = F.xxhash64(host, text)
    found = shared_lines(documents.where(text.isNotNull()).select(page.alias("page"), host.alias("host"), text.alias("text")), line_limit, host_share)
    found = stored(found.select(F.col("page").alias("_page"), F.col("boilerplate_words").alias("_lost"), F.col("boilerplate").alias("_boilerplate")), "boilerplate")
    judged = text_rules(documents, text_col).withColumn("_page", page).join(found, "_page", "left")
    lost = F.coalesce("_lost", F.lit(0)).cast("long")
    left = F.col("n_words") - lost
    depleted = (lost > 0) & ((left < LEAST_WORDS) | (left < LEAST_REST * F.col("n_words")))
    out = judged.withColumns({"boilerplate_words": lost, "kept": ~F.col("base_failed") & ~depleted, text_col: _without(text, host, F.col("_boilerplate"))})
    return out.drop("_page", "_lost", "_boilerplate")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    found = assess(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "boilerplate_words")
