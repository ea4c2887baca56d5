"""Importance resampling against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from jobtide.llm import resampling
from jobtide.llm.resampling import checksums, cutoff, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(docs, target, longest_run, percent, least_words):
    """(id, features, weight, score, rank) of every row."""

    def runs(text):
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        return len(words), [" ".join(words[i : i + n]) for n in range(1, longest_run + 1) for i in range(len(words) - n + 1)]

    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    source, wanted = Counter(bucket(f) for _, t in docs for f in runs(t)[1]), Counter(bucket(f) for t in target for f in runs(t)[1])
    s_all, t_all = source.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((source[b] + 1) * (t_all + 10_000))))
    rows = []
    for i, text in docs:
        n_words, found = runs(text)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(f)) for f in found)
        rows.append((i, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    fit = sorted((-r[4], r[0]) for r in rows if r[1] >= least_words)
    rank = {i: n for n, (_, i) in enumerate(fit[: percent * len(fit) // 100], 1)}
    return sorted((i, n, w, s, rank.get(i)) for i, _, n, w, s in rows)


def test_equals_plain_python(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcDEé1한", k=rng.randrange(1, 4))) for _ in range(200)]
    say = lambda n: rng.choice([" ", ", ", "\n", "_", "'"]).join(rng.choices(vocabulary, k=n))
    docs = [(i * 3, say(rng.randrange(40))) for i in range(400)] + [(5_000, None), (5_003, ""), (5_006, "ab" * 40_000), (-7, say(3_000))]
    target = [say(60) for _ in range(10)] + [None, ""]
    table = spark.createDataFrame([(i, t, 5, 6) for i, t in docs], "doc_id long, text string, score int, id int").repartition(4)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for run, percent in ((1, 10), (3, 70), (1, 100), (1, 0)):
        got = resample(table, wanted, percent=percent, longest_run=run).collect()
        assert sorted(map(tuple, got)) == plain(docs, target, run, percent, 20)
    assert resample(table.limit(0), wanted).collect() == []


def test_ties_go_to_the_smaller_id(spark):
    scores = spark.createDataFrame([(i, 10 if i < 50 else i % 2) for i in range(-50, 90)], "id long, score long")
    for wanted in (1, 99, 100, 101, 119, 120, 140):
        best = sorted(((-r.score, r.id) for r in scores.collect()))[:wanted]
        chosen = resampling.drawn(scores, wanted)
        assert sorted(r.id for r in chosen.collect()) == sorted(i for _, i in best)
        assert [r.id for r in resampling.ranked(chosen).orderBy("rank").collect()] == [i for _, i in best]
    assert cutoff(scores, "score", 100) == (10, 0)


def test_checksums_of_spans(monkeypatch):
    monkeypatch.setattr(resampling, "BATCH_FEATURES", 7)
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 2_000).astype(np.uint8)
    starts = rng.integers(0, 1_800, 60)
    ends = starts + rng.choice([0, 1, 5, 64, 65, 200], 60)
    assert checksums(data, starts, ends).tolist() == [zlib.crc32(data[a:b]) for a, b in zip(starts, ends)]
