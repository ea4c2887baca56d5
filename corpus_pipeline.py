"""Turns the raw ``documents`` table into packed training sequences.

Each stage reads what the stage before it kept: toxic documents go, then those of
poor quality, then all but one of each group of near duplicates; personal data in
the rest is masked, and the texts are packed into sequences of token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm import packing, personal, quality, simhash, toxicity
from jobtide.session import stored
from jobtide.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.5; learned from the labelled ones."""
    model = toxicity.model_for_documents(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score(F.col("text")) < 0.5)


def _text_only(docs: DataFrame) -> DataFrame:
    """Id, source and text, and all other columns out of reach of the operators' own."""
    return docs.select("doc_id", "source", "text", F.struct(*[c for c in docs.columns if c not in ("text", "n_chars")]).alias("_rest"))


def _with_text(docs: DataFrame, changed: DataFrame, text: Column) -> DataFrame:
    """The columns of ``docs`` for the rows of ``changed``, with another text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return changed.select(*[new.get(c, F.col("_rest")[c]).alias(c) for c in docs.columns])


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that their host repeats everywhere."""
    return _with_text(docs, quality.assess(_text_only(docs)).where("kept"), F.col("text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    groups = simhash.near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    others = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each span of personal data replaced by its kind."""
    found = personal.find_personal_data(_text_only(docs))
    masked = found.withColumn("text", personal.masked(F.col("text"), personal.all_spans(F.col("more"))))
    return _with_text(docs, masked, F.col("text"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token ids with their place in sequences of 1,024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each one's result is written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
