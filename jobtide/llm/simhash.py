"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set when over half of its word shingles'
hashes have it set. Fingerprints that differ in few bits are found by the
pigeonhole rule: cut into ``max_distance + 2`` blocks, two fingerprints within
``max_distance`` bits agree on at least two whole blocks, so they meet in a join
on pairs of blocks and are then compared bit by bit. Equal fingerprints are
compared once, whatever the number of copies.

A large family of near copies crowds into the same blocks, where comparing all
members would grow with the square of the family. Fingerprints in such crowded
blocks are linked through the values they share after flipping up to half the
allowed bits, which finds exactly the same neighbours in linear work.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import linked_components
from ..session import stored
from ..sources.tables import read_table

BITS = 64
HASH_SEED = 42
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Blocks with more distinct fingerprints than this are linked through flipped bits.
CROWDED = 64
# Shingles hashed at a time, so that a very long text needs little memory.
CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number; 0 when it has no word."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, CHUNK):
        part = words[start : start + CHUNK + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every row; a null text has no words."""

    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "fingerprint": [fingerprint(t, shingle_words) for t in batch["text"]]})

    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return slim.mapInPandas(prints, "id long, fingerprint long")


def _block_keys(print_: Column, max_distance: int) -> Column:
    """One key for every pair of blocks: the pair's number and both blocks' bits."""
    blocks = max_distance + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    values = [F.shiftrightunsigned(print_, lo).bitwiseAND((1 << (hi - lo)) - 1) for lo, hi in zip(edges, edges[1:])]
    return F.array(*[F.struct(F.lit(n).alias("pair"), values[i].alias("a"), values[j].alias("b")) for n, (i, j) in enumerate(combinations(range(blocks), 2))])


def _flips(max_flips: int) -> list[int]:
    """Masks of up to ``max_flips`` set bits, as signed numbers."""
    masks = [sum(1 << b for b in bits) for n in range(max_flips + 1) for bits in combinations(range(BITS), n)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def close_fingerprints(distinct: DataFrame, max_distance: int, crowded: int = CROWDED) -> DataFrame:
    """(left, right) ids of distinct fingerprints within ``max_distance`` bits, enough of them
    to connect everything that is connected; every link returned is a true one.

    ``distinct`` holds (id, fingerprint), each fingerprint once. ``max_distance`` is even.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    keyed = distinct.select("id", "fingerprint", F.explode(_block_keys(F.col("fingerprint"), max_distance)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    keyed = stored(keyed.join(sizes, "key"), "simhash-blocks")

    small = keyed.where(F.col("members") <= crowded)
    left = small.select("key", F.col("id").alias("left"), F.col("fingerprint").alias("left_print"))
    right = small.select("key", F.col("id").alias("right"), F.col("fingerprint").alias("right_print"))
    near = F.bit_count(F.col("left_print").bitwiseXOR(F.col("right_print"))) <= max_distance
    verified = left.join(right, "key").where((F.col("left") < F.col("right")) & near).select("left", "right")

    dense = keyed.where(F.col("members") > crowded).select("id", "fingerprint").distinct()
    flips = F.array(*[F.lit(m) for m in _flips(max_distance // 2)])
    variants = dense.select("id", F.explode(F.transform(flips, lambda m: F.col("fingerprint").bitwiseXOR(m))).alias("variant"))
    hubs = variants.groupBy("variant").agg(F.min("id").alias("left"), F.count(F.lit(1)).alias("members")).where("members > 1")
    through = variants.join(hubs, "variant").where("id > left").select("left", F.col("id").alias("right"))
    return verified.union(through).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int, max_distance: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) of every row.

    ``component_id`` is the smallest id reachable over fingerprints that differ
    in at most ``max_distance`` bits. Texts without words, null or empty, share
    fingerprint 0 and link like any other. Repeated rows come back repeated.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "simhash-prints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "simhash-distinct")
    components = linked_components(close_fingerprints(distinct, max_distance), "left", "right")
    classes = distinct.join(components, distinct["id"] == components["item"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(classes, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, at most two differing bits."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
