"""Passages that several documents share, cut out of all but the first of them.

Every run of ``WINDOW`` words has a Rabin-Karp hash: a polynomial in the hashes of its
words, which moves on by a word with one multiplication and one addition. A window
that an earlier document also has is repeated, and the repeated windows of a text,
which overlap where a longer passage is repeated, merge into the longest intervals
to remove.

There are about as many windows as words, so they travel packed: a task sends each
range of hashes one block of its windows with their documents. A window that many of the
task's documents share is sent once, for the first of them; the others are settled on the
spot. So a passage that a third of all documents hold fills no task's group.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

WINDOW = 13
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
# Bytes of text that a task hashes at a time, and then sends on or cuts.
BATCH_BYTES = 1 << 22
# Bytes of text behind each range of hashes; bounds what one task compares at a time.
RANGE_BYTES = 1 << 24
# Words above this many bytes are hashed one by one.
LONG_WORD = 256
SPACE = re.compile(rb"[\x20\x09-\x0D]")
BLANK = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])
# A random number for every byte.
LETTERS = np.random.default_rng(13).integers(0, 1 << 64, 256, np.uint64)


def _slices(data: bytes) -> Iterator[bytes]:
    """A text in parts of bounded size, cut between words."""
    start = 0
    while start < len(data):
        gap = SPACE.search(data, start + BATCH_BYTES)
        end = gap.end() if gap else len(data)
        yield data[start:end]
        start = end


def _powers(base: np.uint64, size: int) -> np.ndarray:
    powers = np.full(size, base)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of the texts, and how many words each text has."""
    data, found, starts_of, before = b" ".join(texts), [], [], 0
    for part in _slices(data):
        letters = np.frombuffer(part, np.uint8)
        edges = np.flatnonzero(np.diff(BLANK[letters], prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(LETTERS[letters] * _powers(BASE, len(part)), out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * _powers(INVERSE, len(part))[starts]
        hashes ^= hashes >> np.uint64(32)
        hashes *= LETTERS[0] | np.uint64(1)
        for n in np.flatnonzero(ends - starts > LONG_WORD):
            hashes[n] = xxhash.xxh64_intdigest(part[starts[n] : ends[n]])
        found.append(hashes)
        starts_of.append(starts + before)
        before += len(part)
    none = np.empty(0, np.int64)
    limits = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(np.concatenate([none, *starts_of]), limits), prepend=0)
    return np.concatenate([none.astype(np.uint64), *found]), counts


def window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """The hash of every window, from the hashes of the words."""
    total = max(0, len(words) - window + 1)
    hashes = np.zeros(total, np.uint64)
    for n in range(window):
        hashes = hashes * BASE + words[n : n + total]
    return hashes


def _packed(ids: np.ndarray) -> bytes:
    """Rising ids, which lie close together, as their compressed steps."""
    return zstandard.compress(np.diff(ids, prepend=0).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), np.int64))


def _firsts(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of each hash's smallest id, and of the larger ids that have it too, once for each id.

    ``ids`` must rise among equal hashes.
    """
    order = np.argsort(hashes, kind="stable")
    hashes, ids = hashes[order], ids[order]
    start = np.ones(len(hashes), bool)
    start[1:] = hashes[1:] != hashes[:-1]
    fresh = start.copy()
    fresh[1:] |= ids[1:] != ids[:-1]
    return np.sort(order[start]), np.sort(order[fresh & ~start])


def _batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in frames of about ``BATCH_BYTES`` bytes of text each."""
    for frame in frames:
        number = frame["data"].str.len().cumsum() // BATCH_BYTES
        for _, rows in frame.groupby(number, sort=False):
            yield rows


def repeated_windows(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """(id, hash): the windows of each document that a document with a smaller id also has.

    ``texts`` has the columns id and data, a text's bytes; neither is null.
    """
    size = texts.agg(F.sum(F.octet_length("data")).alias("bytes")).first()["bytes"] or 0
    ranges = size // RANGE_BYTES + 1

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for turn, rows in enumerate(_batches(frames)):
            rows = rows.sort_values("id")
            words, counts = word_hashes(list(rows["data"]))
            owner = np.repeat(np.arange(len(rows)), counts)
            hashes = window_hashes(words, window)
            inside = owner[: len(hashes)] == owner[len(owner) - len(hashes) :]
            hashes, ids = hashes[inside], rows["id"].to_numpy(np.int64)[owner[: len(hashes)][inside]]
            first, later = _firsts(hashes, ids)
            # What is settled needs no comparison, so any task may pass it on.
            spread = (np.arange(len(later)) * ranges // max(1, len(later)) + turn) % ranges
            aimed = ((hashes[first] >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
            for places, target, settled in ((first, aimed, False), (later, spread, True)):
                order = np.argsort(target, kind="stable")
                bounds = np.flatnonzero(np.diff(target[order], prepend=-1))
                blocks = [places[part] for part in np.split(order, bounds[1:])] if len(bounds) else []
                yield pd.DataFrame(
                    {
                        "range": target[order][bounds],
                        "settled": settled,
                        "ids": [_packed(ids[b]) for b in blocks],
                        "hashes": [hashes[b].tobytes() for b in blocks],
                    }
                )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        def joined(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
            ids = [_unpacked(i) for i in rows["ids"]] or [np.empty(0, np.int64)]
            return np.concatenate(ids), np.frombuffer(b"".join(rows["hashes"]), np.uint64)

        ids, hashes = joined(group[~group["settled"]])
        order = np.argsort(ids, kind="stable")
        ids, hashes = ids[order], hashes[order]
        _, later = _firsts(hashes, ids)
        settled_ids, settled = joined(group[group["settled"]])
        return pd.DataFrame({"id": np.concatenate([ids[later], settled_ids]), "hash": np.concatenate([hashes[later], settled]).view(np.int64)})

    blocks = texts.select("id", "data").mapInPandas(send, "range long, settled boolean, ids binary, hashes binary")
    return blocks.groupBy("range").applyInPandas(compare, "id long, hash long")


def intervals(starts: np.ndarray, owner: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, text) of the longest intervals that windows cover; ``owner`` is the text of every word, and ``starts`` rise."""
    if not len(starts):
        return starts, starts, starts
    text = owner[starts]
    parted = (np.diff(starts) > window) | (text[1:] != text[:-1])
    first = starts[np.concatenate([[True], parted])]
    return first, starts[np.concatenate([parted, [True]])] + window, owner[first]


def _mark(text: np.ndarray) -> np.ndarray:
    return text.astype(np.uint64) * LETTERS[1]


def _kept(data: bytes, stays: np.ndarray) -> bytes:
    """The words of a text that stay, joined by spaces."""
    kept, at = [], 0
    for part in _slices(data):
        words = part.split()
        here = stays[at : at + len(words)]
        at += len(words)
        if here.any():
            kept.append(b" ".join(words if here.all() else compress(words, here)))
    return b" ".join(kept)


def without_repeated_passages(documents: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_removed, removed, text) of every row.

    ``removed`` lists the intervals of words, first to last, the latter left out, that were
    cut, and ``text`` has the words that stay, joined by spaces. Rows that share an id count
    as one document; rows without one keep all their words and take none from others. A
    null text has no words.
    """
    slim = documents.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"))
    gone = repeated_windows(slim.where(F.col("id").isNotNull()), window).groupBy("id").agg(F.collect_list("hash").alias("gone"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _batches(frames):
            words, counts = word_hashes(list(rows["data"]))
            owner = np.repeat(np.arange(len(rows)), counts)
            hashes = window_hashes(words, window)
            # A hash and its text's number in one key; windows that lie in two texts match nothing.
            gone = [np.empty(0, np.int64) if g is None else g for g in rows["gone"]]
            marks = np.concatenate(gone).view(np.uint64) ^ _mark(np.repeat(np.arange(len(rows)), list(map(len, gone))))
            hit = np.isin(hashes ^ _mark(owner[: len(hashes)]), marks) & (owner[: len(hashes)] == owner[len(owner) - len(hashes) :])
            stays = np.ones(len(words), bool)
            removed = [[] for _ in range(len(rows))]
            first_word = np.cumsum(counts) - counts
            for start, end, text in zip(*intervals(np.flatnonzero(hit), owner, window)):
                stays[start:end] = False
                removed[text].append({"start": start - first_word[text], "end": end - first_word[text]})
            texts = [_kept(data, stays[a : a + n]) for data, a, n in zip(rows["data"], first_word, counts)]
            lost = [sum(r["end"] - r["start"] for r in spans) for spans in removed]
            yield pd.DataFrame({"id": rows["id"].astype("Int64"), "n_words": counts, "n_removed": lost, "removed": removed, "text": texts})

    joined = slim.join(gone.hint("merge"), "id", "left")
    out = joined.mapInPandas(cut, "id long, n_words long, n_removed long, removed array<struct<start:long,end:long>>, text binary")
    return out.select(F.col("id").alias(id_col), "n_words", "n_removed", "removed", F.col("text").cast("string").alias("text"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 13 words or more that an earlier one has, as a digest."""
    found = without_repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
