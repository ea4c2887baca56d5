"""Packing: exact token round trip, full coverage, windows within capacity and well filled."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from jobtide.llm.packing import cuts, pack_documents, spread, text_encoder

ODD = [None, "", " ", "a  b   c", "x \n\n y\n  z", "it's  'll", "<|endoftext|> a <|endoftext|>", "漢字 　 é\x00 b", "a\n b\t c ", "z" * 5000, "\x1c \x85 q"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_those_of_the_tokenizer(vocabulary):
    texts = [t or "" for t in ODD] * 2
    want = [np.array(e.ids, "<u4").tobytes() for e in Tokenizer.from_file(vocabulary).encode_batch(texts, add_special_tokens=False)]
    assert [text_encoder(vocabulary)(t) for t in texts] == want


def test_windows_hold_every_token_once(spark, vocabulary):
    rng = np.random.default_rng(1)
    texts = ODD + [" ".join(rng.choice(["tree", "unpacking", "été", "42", "x,\ny"], size)) for size in rng.integers(1, 3000, 120)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(2)
    rows = pack_documents(docs, vocabulary, capacity=256).collect()
    plain = Tokenizer.from_file(vocabulary)
    by_doc, by_window = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) // 4
        by_doc[r.doc_id].append(r)
        by_window[r.sequence_id].append(r)
    assert by_doc.keys() == set(range(len(texts)))
    for i, pieces in by_doc.items():
        pieces.sort(key=lambda r: r.start)
        ids = plain.encode(texts[i] or "", add_special_tokens=False).ids + [0]
        assert b"".join(bytes(p.ids) for p in pieces) == np.array(ids, "<u4").tobytes()
        assert all(p.doc_tokens == len(ids) for p in pieces)
    for pieces in by_window.values():
        at = 0
        for p in sorted(pieces, key=lambda r: r.offset):
            assert p.offset == at
            at += p.length
        assert at <= 256
    assert sum(r.length for r in rows) >= 0.95 * 256 * len(by_window)


def test_spread_never_exceeds_the_capacity():
    rng = np.random.default_rng(3)
    for size in (0, 1, 2, 50, 700):
        sizes = rng.integers(1, 101, size)
        place = spread(sizes, 100)
        assert size == 0 or np.bincount(place, sizes).max() <= 100
    assert cuts(1, 8) == [(0, 1)] and cuts(16, 8) == [(0, 8), (8, 8)] and sum(n for _, n in cuts(1023, 256)) == 1023


def test_empty_table(spark, vocabulary):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary).collect() == []
