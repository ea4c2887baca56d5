"""SimHash near duplicates against plain-Python fingerprints and all-pairs comparison."""

import random
import re

import xxhash

from jobtide.llm.simhash import close_fingerprints, fingerprint, near_duplicate_groups
from jobtide.operators.graph import linked_components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text, width=3):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    width = min(width, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + width]), 42) for i in range(len(words) - width + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance):
    ids = sorted(prints)
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if bin((prints[a] ^ prints[b]) & (2**64 - 1)).count("1") <= distance:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in ids}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdé", k=4)) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=400)) for _ in range(12)]
    for base in texts[:6]:
        for _ in range(5):
            words = base.split()
            words[rng.randrange(400)] = "Changed"
            texts.append("\n".join(words))
    texts += [None, "", " \t\n", "one", "One", "two words", "a b　c d e", texts[0], "x " * 100_000]
    rows = [(i, t, "kept apart") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(5)
    got = {r.doc_id: r for r in near_duplicate_groups(docs, 3, 2).collect()}
    want = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == want
    assert {i: r.component_id for i, r in got.items()} == plain_components(want, 2)


def test_crowded_blocks_link_the_same_neighbours(spark):
    rng = random.Random(9)
    prints = {}
    for _ in range(4):
        value = rng.getrandbits(64)
        for _ in range(40):
            value ^= sum(1 << b for b in rng.sample(range(64), rng.choice((1, 2, 3))))
            prints[len(prints)] = value
    want = plain_components(prints, 2)
    signed = [(i, p - 2**64 if p >> 63 else p) for i, p in prints.items()]
    distinct = spark.createDataFrame(signed, "id long, fingerprint long").dropDuplicates(["fingerprint"])
    for crowded in (1, 3, 1000):
        found = {r["item"]: r["component"] for r in linked_components(close_fingerprints(distinct, 2, crowded), "left", "right").collect()}
        assert {i: found.get(i, i) for i in want} == want


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string"), 3, 2).collect() == []
    assert fingerprint(None, 3) == 0
