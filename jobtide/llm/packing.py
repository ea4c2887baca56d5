"""Packing tokenised documents into training windows of fixed capacity.

Documents are tokenised whole. What fills whole windows is cut off first; the
rest of each document is halved into ever smaller pieces. Pieces are gathered into
batches, and each batch is spread over its windows by multiway differencing
(Karmarkar-Karp): every piece starts as a partition of its own, and the two
partitions with the largest imbalance are merged so that the fuller windows of
one meet the emptier windows of the other. The windows of a batch come out
nearly equal; if one still exceeds the capacity, the batch gets one window more.

Batches are formed inside each partition of the input, so nothing is shuffled
and a task that is repeated gives the same windows.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

CAPACITY = 1024
END_OF_TEXT = 0
# Windows that one batch of pieces is spread over.
BATCH_WINDOWS = 64
# Pieces, full windows included, that a task holds at most before it writes them out.
MOST_PIECES = 20_000
# A document's remainder of at most so many tokens isn't cut further.
SHORTEST_CUT = 32
# How byte-level BPE vocabularies split text into words before merging; white space follows.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
REPEATED_SPACE = re.compile(r"\s\s")

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Window of each size, so that the windows' sums are nearly equal."""
    if windows == 1 or len(sizes) == 0:
        return np.zeros(len(sizes), np.int64)
    heap, nodes = [], []
    for size in sizes:
        sums = np.zeros(windows, np.int64)
        sums[-1] = size
        heap.append((-int(size), len(nodes), sums))
        nodes.append(None)
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, high = heapq.heappop(heap)
        _, b, low = heapq.heappop(heap)
        sums = high + low[::-1]
        order = sums.argsort(kind="stable")
        sums = sums[order]
        sums -= sums[0]
        heapq.heappush(heap, (-int(sums[-1]), len(nodes), sums))
        nodes.append((a, b, order))
    # Walk the merges back: which window each slot of a partition became.
    places: list[np.ndarray | None] = [None] * len(nodes)
    places[-1] = np.arange(windows)
    for at in range(len(nodes) - 1, len(sizes) - 1, -1):
        a, b, order = nodes[at]
        places[a] = np.empty(windows, np.int64)
        places[a][order] = places[at]
        places[b] = np.empty(windows, np.int64)
        places[b][windows - 1 - order] = places[at]
        places[at] = None
    return np.array([place[-1] for place in places[: len(sizes)]])


def spread(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Window of each size with no window above ``capacity``; sizes must not exceed it."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        place = difference(sizes, windows)
        if len(sizes) == 0 or np.bincount(place, sizes).max() <= capacity:
            return place
        windows += 1


def cuts(tokens: int, capacity: int, shortest: int = SHORTEST_CUT) -> list[tuple[int, int]]:
    """(start, length) of each piece of a document: full windows, then ever smaller halves of the rest.

    Large pieces are placed first and small ones even the windows out.
    """
    start = tokens - tokens % capacity
    pieces = [(at, capacity) for at in range(0, start, capacity)]
    while start < tokens:
        left = tokens - start
        length = left if left <= shortest else (left + 1) // 2
        pieces.append((start, length))
        start += length
    return pieces


def _byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: itself if printable, else one from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


def text_encoder(path: str) -> Callable[[str], bytes]:
    """Encodes a text into little-endian ids under a byte-level BPE vocabulary.

    The vocabulary file is that of the ``tokenizers`` library; special tokens
    written in a text get their own ids, as there.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte = _byte_letters()
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    spaced, plain = (
        tiktoken.Encoding("byte-level", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)
        for pattern in (f"{WORDS}|\\s+(?!\\S)|\\s+", f"{WORDS}|\\s+")
    )

    def encode(text: str) -> bytes:
        # The costly look-ahead only matters where white space repeats.
        coder = spaced if REPEATED_SPACE.search(text) else plain
        return coder.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    return encode


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = END_OF_TEXT,
) -> DataFrame:
    """One row per piece: (doc_id, start, length, ids, doc_tokens, sequence_id, offset).

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit numbers.
    Every document is its text's ids followed by ``end_id``; a null or empty text
    is that id alone. Pieces cover each document once; pieces of one
    ``sequence_id`` cover their window from offset 0 without gaps. Repeated rows
    are packed once each.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = text_encoder(tokenizer_path)
        following = TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []
        gathered = 0

        def windows() -> pd.DataFrame:
            nonlocal following
            rows = pd.DataFrame(waiting, columns=["doc_id", "start", "length", "ids", "doc_tokens"])
            sizes = rows["length"].to_numpy(np.int64)
            place = np.empty(len(rows), np.int64)
            full = sizes == capacity
            place[full] = np.arange(full.sum())
            place[~full] = spread(sizes[~full], capacity) + full.sum()
            rows["sequence_id"] = place + following
            rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
            following = int(rows["sequence_id"].max()) + 1
            return rows.astype({"doc_id": "Int64"})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text) + end_id.to_bytes(4, "little")
                total = len(ids) // 4
                for start, length in cuts(total, capacity):
                    waiting.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], total))
                    gathered += length % capacity
                    if gathered >= BATCH_WINDOWS * capacity or len(waiting) >= MOST_PIECES:
                        yield windows()
                        waiting, gathered = [], 0
        if waiting:
            yield windows()

    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return slim.mapInPandas(pack, SCHEMA)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 1,024 tokens, with a checksum of each piece."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
