"""Shared passages against a brute-force search for equal runs of words."""

import random
import re

from jobtide.llm import passages
from jobtide.llm.passages import WINDOW, without_repeated_passages

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows):
    """(id, words, removed words, kept text) of every row, by comparing word tuples."""
    split = [(i, WORDS.findall(t or "")) for i, t in rows]
    first = {}
    for i, words in split:
        if i is not None:
            for n in range(len(words) - WINDOW + 1):
                window = tuple(words[n : n + WINDOW])
                first[window] = min(i, first.get(window, i))
    out = []
    for i, words in split:
        gone = set()
        for n in range(len(words) - WINDOW + 1):
            if i is not None and first[tuple(words[n : n + WINDOW])] < i:
                gone |= set(range(n, n + WINDOW))
        out.append((i, len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone)))
    return sorted(out, key=str)


def check(spark, rows, parts=5):
    docs = spark.createDataFrame([(i, t, "h", 1) for i, t in rows], "doc_id long, text string, hash string, range int").repartition(parts)
    got = without_repeated_passages(docs).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in got), key=str) == plain(rows)
    for r in got:
        assert sum(s.end - s.start for s in r.removed) == r.n_removed
        assert all(a.end < b.start for a, b in zip(r.removed, r.removed[1:]))
    return got


def test_equals_brute_force(spark):
    rng = random.Random(3)
    say = lambda n: [rng.choice("abcdefgé한") * rng.randrange(1, 4) for _ in range(n)]
    shared = [say(n) for n in (12, 13, 14, 60, 200)]
    texts = [None, "", " \n\t", "one", "w " * 5_000, "w " * 40, " ".join(shared[1]), " ".join(shared[0])]
    for _ in range(150):
        words = say(rng.randrange(30))
        for _ in range(rng.randrange(4)):
            words += rng.choice(shared) + say(rng.randrange(20))
        texts.append("".join(w + rng.choice([" ", "\n", "\t ", "\x0b"]) for w in words))
    texts += [texts[20]] * 30
    order = list(range(len(texts)))
    rng.shuffle(order)
    rows = list(zip(order, texts)) + [(None, texts[20]), (order[30], texts[30]), (order[31], texts[32])]
    check(spark, rows)


def test_many_ranges_and_small_batches(spark, monkeypatch):
    monkeypatch.setattr(passages, "RANGE_BYTES", 2_000)
    monkeypatch.setattr(passages, "BATCH_BYTES", 500)
    rng = random.Random(4)
    passage = " ".join(str(rng.random()) for _ in range(50))
    rows = [(i, f"{rng.random()} {passage if i % 3 else ''} {'x' * 3_000 if i % 7 == 0 else i}") for i in range(90)]
    check(spark, rows)


def test_empty_table(spark):
    assert without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
