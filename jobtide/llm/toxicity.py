"""Toxicity scores from a linear classifier on character n-grams.

A text is described by which hashed n-grams of its lower-cased bytes occur in
it. Each n-gram is scaled by its naive Bayes log-count ratio: how much more
often labelled toxic texts contain it than clean ones. A logistic regression on
the scaled features gives the score.

Document counts per n-gram are summed by Spark. The regression itself is fitted
on the driver, from a sample of at most about ``training_rows`` texts reduced to
the ``features`` most telling n-grams, so its size doesn't depend on the input.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from ..sources.tables import read_table

GRAMS = (4, 6, 8)
BUCKET_BITS = 22
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)
TRAINING_ROWS = 20_000
FEATURES = 4_096
# An n-gram in fewer labelled texts tells nothing.
LEAST_TEXTS = 5
# N-grams hashed at a time, so that a very long text needs little memory.
CHUNK = 1 << 20


def buckets(text: bytes | None) -> Iterator[np.ndarray]:
    """Hash buckets of a text's n-grams, chunk by chunk; words at its ends count as bounded by spaces."""
    data = b" " + (text or b"") + b" "
    for start in range(0, len(data), CHUNK):
        letters = LOWER[np.frombuffer(data[start : start + CHUNK + max(GRAMS) - 1], np.uint8)]
        # Each pass makes every n-gram one byte longer.
        hashed = np.zeros(len(letters), np.uint64)
        for n in range(1, min(max(GRAMS), len(letters)) + 1):
            hashed = (hashed[: len(letters) - n + 1] + letters[n - 1 :]) * MULTIPLIER
            hashed ^= hashed >> np.uint64(29)
            if n in GRAMS:
                yield ((hashed * MULTIPLIER) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _present(text: bytes | None, column: np.ndarray) -> np.ndarray:
    """Columns of the chosen n-grams that a text contains."""
    found = [column[b] for b in buckets(text)]
    found = np.concatenate([f[f >= 0] for f in found]) if found else np.empty(0, np.int64)
    return np.unique(found)


@dataclass(frozen=True)
class ToxicityModel:
    """The chosen n-grams' buckets with their weights, naive Bayes scaling included."""

    chosen: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Score of a text column, 0 to 1; a null text scores like an empty one."""
        chosen, weights, intercept = self.chosen, self.weights, self.intercept

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            column = _columns(chosen)
            for texts in batches:
                yield pd.Series(_sigmoid(np.array([weights[_present(t, column)].sum() for t in texts], np.float64) + intercept))

        return score(text.cast("binary"))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _columns(chosen: np.ndarray) -> np.ndarray:
    column = np.full(1 << BUCKET_BITS, -1, np.int64)
    column[chosen] = np.arange(len(chosen))
    return column


def _text_counts(labelled: DataFrame) -> DataFrame:
    """(bucket, toxic, clean): labelled texts of either kind that contain an n-gram."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                counts[toxic, np.concatenate([*buckets(text), np.empty(0, np.int64)])] += 1  # once for a repeated index
        seen = np.flatnonzero(counts.any(axis=0))
        for start in range(0, len(seen), 100_000):
            at = seen[start : start + 100_000]
            yield pd.DataFrame({"bucket": at, "toxic": counts[1, at], "clean": counts[0, at]})

    partial = labelled.select("text", "toxic").mapInPandas(count, "bucket int, toxic long, clean long")
    return partial.groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _fit_logistic(rows: list[np.ndarray], scale: np.ndarray, toxic: np.ndarray, penalty: float = 1.0, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights on presence, already multiplied by ``scale``, and the intercept; accelerated gradient descent."""
    index = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64)
    value = scale[column]
    weights = ahead = np.zeros(len(scale) + 1)
    # The largest curvature that the loss can have bounds the step.
    squares = np.bincount(index, value**2, len(rows)) + 1
    step = 1 / (0.25 * squares.sum() + penalty)
    for n in range(steps):
        error = _sigmoid(np.bincount(index, value * ahead[column], len(rows)) + ahead[-1]) - toxic
        slope = np.append(np.bincount(column, value * error[index], len(scale)) + penalty * ahead[:-1], error.sum())
        following = ahead - step * slope
        ahead = following + n / (n + 3) * (following - weights)
        weights = following
    return weights[:-1] * scale, float(weights[-1])


def fit_toxicity(labelled: DataFrame, training_rows: int = TRAINING_ROWS, features: int = FEATURES) -> ToxicityModel:
    """Model learned from rows of (doc_id, text, toxic); rows without a label are passed over.

    Without a labelled text of each kind every score is the share of toxic ones (0 if none).
    """
    labelled = labelled.where(F.col("toxic").isin(0, 1))
    known = labelled.select("doc_id").count()
    share = min(1.0, training_rows / max(1, known))
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = labelled.where(picked).select("doc_id", F.col("text").cast("binary").alias("text"), F.col("toxic").cast("int").alias("toxic"))
    sample = stored(sample, "toxicity-sample")
    kinds = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = kinds.get(1, 0), kinds.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), 40.0 if toxic else -40.0)

    ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("clean") + 1) / (clean + 2))
    telling = F.abs(F.col("toxic") / toxic - F.col("clean") / clean) * F.abs(ratio)
    top = _text_counts(sample).where(F.col("toxic") + F.col("clean") >= LEAST_TEXTS).select("bucket", ratio.alias("ratio"), telling.alias("telling"))
    best = top.orderBy(F.desc("telling"), "bucket").limit(features).toPandas()
    chosen = best["bucket"].to_numpy(np.int64)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        column = _columns(chosen)
        for batch in batches:
            yield pd.DataFrame({"present": [_present(t, column) for t in batch["text"]], "toxic": batch["toxic"]})

    rows = sample.select("text", "toxic").mapInPandas(reduce, "present array<int>, toxic int").toPandas()
    weights, intercept = _fit_logistic([np.asarray(p, np.int64) for p in rows["present"]], best["ratio"].to_numpy(np.float64), rows["toxic"].to_numpy(np.float64))
    return ToxicityModel(chosen, weights, intercept)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def model_for_documents(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Model learned from the labelled documents that aren't held out for measuring it."""
    known = labels.where(F.col("toxic").isNotNull() & ~_held_out()).select("doc_id", "toxic")
    return fit_toxicity(documents.select("doc_id", "text").join(known, "doc_id"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from learning."""
    documents = read_table(spark, tables_dir, "documents")
    model = model_for_documents(documents, read_table(spark, tables_dir, "labels"))
    scores = documents.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
