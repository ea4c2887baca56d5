"""Encoding texts into SentencePiece ids and back, by batched Viterbi search.

A text is cut before every word. Words of equal length advance together, one
character at a time: substring hashes are looked up in the sorted hashes of all
pieces, and for every position the best total score and the piece that ends there
are kept as arrays. Characters that no piece covers fall back to byte pieces.
Among all ways to cut a word the one with the highest sum of piece scores wins.
Very long words, such as whole texts without spaces, are searched stretch by
stretch, and each stretch goes on from the scores of the last one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ..sources.tables import read_table

SPACE = "▁"
# A space and what follows up to the next word.
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*")
BASE = 0x100000001B3
MASK = (1 << 64) - 1
# Added to the lowest score for each byte of a character without a piece.
BYTE_PENALTY = 10.0
# Longer words are searched one by one.
LONGEST_WORD = 512
# Characters of such a word whose pieces are looked up at a time.
STRETCH = 1 << 16
# Words whose ids a task remembers.
REMEMBERED_WORDS = 300_000
# Characters in one array of equally long words.
BATCH_CHARACTERS = 1 << 20
# Stands for a character that isn't the last one of its piece.
INSIDE = -2


def _hash(text: str) -> int:
    value = 0
    for c in text:
        value = (value * BASE + ord(c) + 1) & MASK
    return value


class PieceCoder:
    """Encoder and decoder for the vocabulary of a SentencePiece model file."""

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        normal = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.text_of = [model.id_to_piece(i) for i in range(size)]
        self.byte_of = {i: int(self.text_of[i][1:-1], 16) for i in range(size) if model.is_byte(i)}
        self.id_of_byte = {b: i for i, b in self.byte_of.items()}
        self.unknown = model.unk_id()
        # The length is part of the key, so that only substrings of the same length can match.
        keys = np.array([_hash(self.text_of[i]) for i in normal], np.uint64) ^ self._salt(np.array([len(self.text_of[i]) for i in normal]))
        order = keys.argsort()
        self.keys, self.ids = keys[order], np.array(normal)[order]
        scores = np.array([model.get_score(i) for i in normal])
        if (scores == np.round(scores)).all():
            # Merge vocabularies only number their pieces; by Zipf's law the number tells how likely a piece is.
            scores = -np.log1p(-scores) - np.log(np.log(len(scores)))
        self.scores = scores[order]
        self.lengths = sorted({len(self.text_of[i]) for i in normal})
        self.fallback = self.scores.min() - BYTE_PENALTY
        self.bytes_of = [bytes([self.byte_of[i]]) if i in self.byte_of else t.replace(SPACE, " ").encode() for i, t in enumerate(self.text_of)]
        self.score_of = dict(zip(self.ids.tolist(), self.scores.tolist()))
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _salt(length: np.ndarray | int) -> np.ndarray:
        return np.asarray(length, np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def _search(self, words: list[str]) -> list[bytes]:
        """Ids, as 32-bit numbers, of words that all have the same length."""
        length, count = len(words[0]), len(words)
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(count, length)
        sums = np.zeros((length + 1, count), np.uint64)
        for i in range(length):
            sums[i + 1] = sums[i] * np.uint64(BASE) + letters[:, i] + np.uint64(1)
        widths = 1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF)
        best = np.full((length + 1, count), -np.inf)
        best[0] = 0
        piece = np.full((length + 1, count), -1)
        back = np.zeros((length + 1, count), np.int64)
        for end in range(1, length + 1):
            # A character written as bytes is always possible.
            best[end], back[end] = best[end - 1] + self.fallback * widths[:, end - 1], 1
            for size in self.lengths:
                if size > end:
                    break
                power = np.uint64(pow(BASE, size, 1 << 64))
                key = (sums[end] - sums[end - size] * power) ^ self._salt(size)
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                total = best[end - size] + self.scores[at]
                better = (self.keys[at] == key) & (total > best[end])
                best[end][better], back[end][better], piece[end][better] = total[better], size, self.ids[at[better]]
        # All words go back from their ends together: at the last character of each piece stands its id.
        cut, chosen = np.full(count, length), np.empty((length, count), np.int32)
        for end in range(length, 0, -1):
            here = cut == end
            chosen[end - 1] = np.where(here, piece[end], INSIDE)
            cut = np.where(here, end - back[end], cut)
        chosen = chosen.T
        taken = chosen >= 0
        ids, ends = chosen[taken].tobytes(), (4 * taken.sum(axis=1).cumsum()).tolist()
        out = [ids[start:end] for start, end in zip([0, *ends], ends)]
        for n in np.flatnonzero((chosen == -1).any(axis=1)).tolist():
            out[n] = self._with_bytes(words[n], chosen[n].tolist())
        return out

    def _with_bytes(self, word: str, chosen: list[int]) -> bytes:
        """Ids, as 32-bit numbers, of a word in which some characters have no piece."""
        ids = []
        for character, number in zip(word, chosen):
            if number >= 0:
                ids.append(number)
            elif number != INSIDE:
                ids += [self.id_of_byte.get(b, self.unknown) for b in character.encode("utf-8", "replace")]
        return np.array(ids, np.int32).tobytes()

    def _matches(self, letters: np.ndarray) -> tuple[list[int], list[int], list[int], list[float]]:
        """(end, size, id, score) of every piece found in a row of characters, by end and size."""
        found = []
        hashes = np.zeros(len(letters) + 1, np.uint64)
        for size in range(1, min(self.lengths[-1], len(letters)) + 1):
            # The substring one longer is the one that ended a character earlier, and this character.
            hashes = hashes[:-1] * np.uint64(BASE) + letters[size - 1 :] + np.uint64(1)
            key = hashes ^ self._salt(size)
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = np.flatnonzero(self.keys[at] == key)
            found.append((hit + size, np.full(len(hit), size), self.ids[at[hit]], self.scores[at[hit]]))
        ends, *rest = map(np.concatenate, zip(*found))
        order = ends.argsort(kind="stable")
        return ends[order].tolist(), *(column[order].tolist() for column in rest)

    def _search_long(self, word: str) -> bytes:
        """Ids, as 32-bit numbers, of one word of any length."""
        letters = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), "<u4")
        steps = (self.fallback * (1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF))).tolist()
        piece, back = np.full(len(word) + 1, -1, np.int32), np.ones(len(word) + 1, np.int32)
        first, best = 0, [0.0]  # Best scores of the positions from ``first`` on.
        for start in range(0, len(word), STRETCH):
            best, first = best[max(0, start - self.lengths[-1]) - first :], max(0, start - self.lengths[-1])
            stop = min(start + STRETCH, len(word))
            best += [-np.inf] * (stop - start)
            done = start - first
            for end, size, number, score in zip(*self._matches(letters[first:stop])):
                if end <= start - first:
                    continue
                while done < end:
                    # A character written as bytes is always possible.
                    done += 1
                    best[done] = best[done - 1] + steps[first + done - 1]
                if best[end - size] + score > best[end]:
                    best[end], piece[first + end], back[first + end] = best[end - size] + score, number, size
            for end in range(done + 1, len(best)):
                best[end] = best[end - 1] + steps[first + end - 1]
        ids, end = [], len(word)
        while end:
            if piece[end] >= 0:
                ids.append(piece[end])
            else:
                ids += [self.id_of_byte.get(b, self.unknown) for b in reversed(word[end - 1].encode("utf-8", "replace"))]
            end -= int(back[end])
        return np.array(ids[::-1], np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; an empty text has none."""
        split = [WORDS.findall((SPACE + text).replace(" ", SPACE)) if text else [] for text in texts]
        new = set().union(*split) - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known, new = {}, set().union(*split)
        long = [w for w in new if len(w) > LONGEST_WORD]
        by_length: dict[int, list[str]] = {}
        for word in new.difference(long):
            by_length.setdefault(len(word), []).append(word)
        for length, words in by_length.items():
            step = max(1, BATCH_CHARACTERS // length)
            for i in range(0, len(words), step):
                self.known.update(zip(words[i : i + step], self._search(words[i : i + step])))
        self.known.update((w, self._search_long(w)) for w in long)
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]
        for word in long:  # Too large to remember.
            del self.known[word]
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids; the space that every text was given at its start is taken off."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def encode_documents(documents: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids, decoded) of every row: the whole text's ids and the text they stand for.

    ``decoded`` equals the text, but for U+2581, which stands for a space. A null
    text counts as empty.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = PieceCoder(model_path)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                ids = coder.encode(part["text"].to_list())
                yield pd.DataFrame({"id": part["id"].to_numpy(), "ids": ids, "decoded": [coder.decode(i) for i in ids]})

    slim = documents.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return slim.mapInPandas(encode, "id long, ids array<int>, decoded string").withColumnRenamed("id", id_col)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, their number, and a checksum of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = encode_documents(read_table(spark, tables_dir, "documents"), path)
    return coded.select("doc_id", "ids", F.size("ids").alias("n_pieces"), F.crc32(F.col("decoded").cast("binary")).alias("decoded_crc32"))
