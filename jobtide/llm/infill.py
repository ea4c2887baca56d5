"""Fill-in-the-middle examples: texts cut into prefix, middle and suffix and put in another order.

A model learns to fill a gap by seeing the middle of a text last. Where a text is
cut, and in which order its parts stand, follows from its id alone, so every run
gives the same examples.

Cuts are drawn in characters (code points) but made in UTF-8 bytes. Texts are mostly
ASCII, so only the exceptions are indexed: for each character of several bytes its
position and how many bytes beyond one it has taken up so far. A binary search
in that list turns a character position into a byte position and back; between
exceptions both move in step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 1
# Percent of the texts that are rearranged, and of these, percent that start with the suffix.
REARRANGED = 90
SUFFIX_FIRST = 20
SCHEMA = "form string, prefix_chars long, middle_chars long, output binary"


@dataclass(frozen=True)
class CharacterIndex:
    """Character and byte positions of a UTF-8 text; holds only its characters of several bytes."""

    size: int
    at_char: np.ndarray
    at_byte: np.ndarray
    # Bytes beyond one a character, up to and with each exception; 0 before the first.
    excess: np.ndarray

    @classmethod
    def of(cls, data: bytes) -> CharacterIndex:
        if data.isascii():
            none = np.empty(0, np.int64)
            return cls(len(data), none, none, np.zeros(1, np.int64))
        letters = np.frombuffer(data, np.uint8)
        at_byte = np.flatnonzero(letters >= 0xC0)
        lead = letters[at_byte]
        excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0))])
        return cls(len(data), at_byte - excess[:-1], at_byte, excess)

    @property
    def characters(self) -> int:
        return self.size - int(self.excess[-1])

    def to_byte(self, character: int) -> int:
        """Where the character at a position (or the end of the text) starts."""
        return character + int(self.excess[np.searchsorted(self.at_char, character)])

    def to_character(self, byte: int) -> int:
        """Which character starts at a byte."""
        return byte - int(self.excess[np.searchsorted(self.at_byte, byte)])


def draws(doc_id: int | None, seed: int) -> tuple[int, int, int, int]:
    """Four numbers below 2**32 that depend on the id and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    first, second, third, fourth = (int.from_bytes(digest[n : n + 4], "big") for n in range(0, 16, 4))
    return first, second, third, fourth


def rearrange(data: bytes, doc_id: int | None, seed: int = SEED) -> tuple[str, int | None, int | None, bytes]:
    """Form (``plain``, ``psm`` or ``spm``), characters of prefix and middle, and the new text.

    Texts that are empty or hold one of the markers stay plain.
    """
    first, second, third, fourth = draws(doc_id, seed)
    prefix_mark, suffix_mark, middle_mark = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    if not data or third % 100 >= REARRANGED or prefix_mark in data or suffix_mark in data or middle_mark in data:
        return "plain", None, None, data
    index = CharacterIndex.of(data)
    start, end = sorted((first % (index.characters + 1), second % (index.characters + 1)))
    a, b = index.to_byte(start), index.to_byte(end)
    prefix, suffix = prefix_mark + data[:a], suffix_mark + data[b:]
    suffix_first = fourth % 100 < SUFFIX_FIRST
    outer = suffix + prefix if suffix_first else prefix + suffix
    return "spm" if suffix_first else "psm", start, end - start, outer + middle_mark + data[a:b]


def infilling_examples(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED) -> DataFrame:
    """(id, n, form, prefix_chars, middle_chars, output): one example per row.

    ``n`` counts the text's characters and ``output`` is the rearranged text. A null
    text is an empty one. Rows that share an id, or have none, are cut by the same draws.
    """

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [None if pd.isna(i) else int(i) for i in batch["id"]]
            made = pd.DataFrame([rearrange(data, i, seed) for i, data in zip(ids, batch["data"])], columns=["form", "prefix_chars", "middle_chars", "output"])
            made = made.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})
            yield pd.concat([batch[["id", "n"]].astype({"id": "Int64"}), made], axis=1)

    text = F.coalesce(F.col(text_col), F.lit(""))
    slim = documents.select(F.col(id_col).cast("long").alias("id"), F.length(text).cast("long").alias("n"), text.cast("binary").alias("data"))
    out = slim.mapInPandas(examples, f"id long, n long, {SCHEMA}")
    return out.withColumn("output", F.col("output").cast("string")).withColumnRenamed("id", id_col)


def restored(output: Column, form: Column) -> Column:
    """The original text of an example."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    part = lambda n: F.get(parts, F.lit(n))
    return F.when(form == "psm", F.concat(part(1), part(3), part(2))).when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output)


def document_infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the example and of the text rebuilt from it."""
    made = infilling_examples(read_table(spark, tables_dir, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"), digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
