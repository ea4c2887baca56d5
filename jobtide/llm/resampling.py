"""Drawing documents that resemble a target collection (importance resampling).

Words, and runs of words, fall into hashed buckets. A bucket's gain tells how much
more often the target collection uses it than the documents do, and a document's
weight is the sum of its gains. A random number drawn from the document's id is
added to the weight, so that taking the highest scores amounts to drawing without
replacement with chances that grow with the weight.

The lowest score drawn is found by narrowing: every pass counts, over the stored scores,
the rows above a few evenly spaced limits and keeps the interval that holds the
wanted number. Documents tied at that score are parted the same way by their ids. Nothing
is sorted as a whole; only the drawn rows are dealt by range and numbered.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from ..sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 1
SEED = 2024
LEAST_WORDS = 20
PERCENT = 10
# Limits whose counts one pass over the scores takes.
LIMITS = 31
# Bytes of text, and features, that a task hashes at a time.
BATCH_BYTES = 1 << 22
BATCH_FEATURES = 1 << 16
# Features above this many bytes are hashed one by one.
LONG_FEATURE = 64
# A to Z in lower case, digits, a to z and all bytes from 128 on make words; the rest parts them.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _checksum_steps() -> np.ndarray:
    """What each byte does to a CRC-32."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


STEPS = _checksum_steps()


def checksums(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of ``letters``; all spans advance together, byte by byte."""
    out = np.empty(len(starts), np.uint32)
    for at in range(0, len(starts), BATCH_FEATURES):
        sizes = ends[at : at + BATCH_FEATURES] - starts[at : at + BATCH_FEATURES]
        order = np.argsort(-sizes, kind="stable")
        first, sizes = starts[at : at + BATCH_FEATURES][order], sizes[order]
        long = int(np.searchsorted(-sizes, -LONG_FEATURE))
        sums = np.full(len(order), 0xFFFFFFFF, np.uint32)
        for n in range(int(sizes[long]) if long < len(sizes) else 0):
            # Spans that have a byte here, the longest ones first.
            here = slice(long, int(np.searchsorted(-sizes, -n)))
            sums[here] = STEPS[(sums[here] ^ letters[first[here] + n]) & 255] ^ (sums[here] >> 8)
        sums ^= np.uint32(0xFFFFFFFF)
        sums[:long] = [zlib.crc32(letters[a : a + n]) for a, n in zip(first[:long], sizes[:long])]
        out[at + order] = sums
    return out


def features(texts: list[bytes], buckets: int = BUCKETS, longest_run: int = LONGEST_RUN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of every run of 1 to ``longest_run`` words, by text, and the number of words of each text."""
    letters = np.frombuffer(b" ".join(texts).translate(LETTERS), np.uint8)
    blank = letters == 32
    limits = np.cumsum([len(t) + 1 for t in texts])
    edges = lambda gaps: np.flatnonzero(np.diff(gaps, prepend=True, append=True))
    counts = np.diff(np.searchsorted(edges(blank)[::2], limits), prepend=0)
    if longest_run > 1:
        # One space between words.
        kept = ~blank
        kept[1:] |= ~blank[:-1]
        letters, blank = letters[kept], blank[kept]
    bounds = edges(blank)
    starts, ends, owner = bounds[::2], bounds[1::2], np.repeat(np.arange(len(texts)), counts)
    found, owners = [], []
    for width in range(1, longest_run + 1):
        runs = max(0, len(starts) - width + 1)
        inside = owner[:runs] == owner[len(owner) - runs :]
        found.append(checksums(letters, starts[:runs][inside], ends[len(ends) - runs :][inside]) % buckets)
        owners.append(owner[:runs][inside])
    order = np.argsort(np.concatenate(owners), kind="stable")
    return np.concatenate(found)[order].astype(np.int64), np.concatenate(owners)[order], counts


def _batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in frames of about ``BATCH_BYTES`` bytes of text each; null texts become empty."""
    for frame in frames:
        frame["text"] = [text or b"" for text in frame["text"]]
        for _, rows in frame.groupby(frame["text"].str.len().cumsum() // BATCH_BYTES, sort=False):
            yield rows


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS, longest_run: int = LONGEST_RUN) -> np.ndarray:
    """Features of all texts in each bucket. Every task adds up its own; only these sums are shuffled."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(buckets, np.int64)
        for rows in _batches(frames):
            sums += np.bincount(features(list(rows["text"]), buckets, longest_run)[0], minlength=buckets)
        seen = np.flatnonzero(sums)
        yield pd.DataFrame({"bucket": seen, "n": sums[seen]})

    partial = texts.select(F.col(text_col).cast("binary").alias("text")).mapInPandas(count, "bucket int, n long")
    total = np.zeros(buckets, np.int64)
    for row in partial.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to that in the source, rounded down; one is added to each count."""
    buckets = len(source)
    all_source, all_target = float(source.sum() + buckets), float(target.sum() + buckets)
    ratio = lambda s, t: ((t + 1.0) * all_source) / ((s + 1.0) * all_target)
    return np.array([math.floor(1000 * math.log(ratio(float(s), float(t)))) for s, t in zip(source, target)], np.int64)


def _luck(id_: Column, seed: int) -> Column:
    """A document's random part: a Gumbel number in thousandths, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_.cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def scored(documents: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text", longest_run: int = LONGEST_RUN, seed: int = SEED) -> DataFrame:
    """(id, n_words, n_features, weight, score) of every row."""
    buckets = len(gains)

    def weigh(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _batches(frames):
            found, owner, words = features(list(rows["text"]), buckets, longest_run)
            ends = np.searchsorted(owner, np.arange(len(rows) + 1))
            sums = np.concatenate([[0], np.cumsum(gains[found])])[ends]
            yield pd.DataFrame({"id": rows["id"].astype("Int64"), "n_words": words, "n_features": np.diff(ends), "weight": np.diff(sums)})

    slim = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    weighed = slim.mapInPandas(weigh, "id long, n_words long, n_features long, weight long")
    return weighed.withColumn("score", F.col("weight") + _luck(F.col("id"), seed))


def cutoff(rows: DataFrame, column: str, wanted: int) -> tuple[int, int]:
    """The largest value that at least ``wanted`` rows reach, and how many rows lie above it.

    ``rows`` holds at least ``wanted`` rows, one at the least, with whole numbers in ``column``.
    """
    ends = rows.agg(F.min(column).alias("low"), F.max(column).alias("high")).first()
    # ``low`` is reached by enough rows; ``high`` is not.
    low, high, above = ends["low"], ends["high"] + 1, 0
    while high - low > 1:
        limits = sorted({low + (high - low) * n // (LIMITS + 1) for n in range(1, LIMITS + 1)} - {low})
        counts = rows.agg(*[F.count_if(F.col(column) >= limit).alias(f"n{n}") for n, limit in enumerate(limits)]).first()
        for limit, count in zip(limits, counts):
            if count >= wanted:
                low = limit
            else:
                high, above = limit, count
                break
    return low, above


def drawn(scores: DataFrame, wanted: int) -> DataFrame:
    """The ``wanted`` rows with the highest scores, ties to the smaller id. ``scores`` should be stored: it is read many times."""
    if wanted <= 0:
        return scores.where(F.lit(False))
    least, above = cutoff(scores, "score", wanted)
    tied = scores.where(F.col("score") == least).select((-F.col("id")).alias("turned"))
    last, _ = cutoff(tied, "turned", wanted - above)
    return scores.where((F.col("score") > least) | ((F.col("score") == least) & (F.col("id") <= -last)))


def ranked(rows: DataFrame) -> DataFrame:
    """(id, rank): 1, 2, 3 and so on by falling score, then id. Rows are dealt by range; each range is numbered by its own task."""

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = 0
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "range": TaskContext.get().partitionId(), "place": np.arange(before, before + len(batch))})
            before += len(batch)

    order = [F.desc("score"), F.asc("id")]
    dealt = rows.select("score", "id").repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = stored(dealt.mapInPandas(number, "id long, range int, place long"), "drawn-ranges")
    # One row per range: as many as the shuffle has partitions.
    sizes = numbered.groupBy("range").agg(F.count(F.lit(1)).alias("n")).orderBy("range").collect()
    starts, at = [], 1
    for row in sizes:
        starts.append((row["range"], at))
        at += row["n"]
    offsets = numbered.sparkSession.createDataFrame(starts, "range int, start long")
    return numbered.join(F.broadcast(offsets), "range").select("id", (F.col("start") + F.col("place")).alias("rank"))


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    buckets: int = BUCKETS,
    longest_run: int = LONGEST_RUN,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, n_features, weight, score, rank) of every document; ``rank`` is null for those not drawn.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are
    drawn, rounded down. ``target`` has the text column too. Null and empty texts have
    no features and weight 0. Ids are unique numbers; a row without one is scored but never drawn.
    """
    source = bucket_counts(documents, text_col, buckets, longest_run)
    gains = bucket_gains(source, bucket_counts(target, text_col, buckets, longest_run))
    scores = stored(scored(documents, gains, id_col, text_col, longest_run, seed), "resampling-scores")
    fit = scores.where((F.col("n_words") >= least_words) & F.col("id").isNotNull()).select("id", "score")
    ranks = ranked(drawn(fit, fit.count() * percent // 100))
    return scores.join(ranks, "id", "left").select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts, and the scores of all."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
