"""Balanced shards: even counts, gapless slots, and few groups cut."""

import zlib
from collections import Counter, defaultdict

from jobtide.llm.sharding import balanced_shards, text_shards


def test_even_shards_keep_copies_together(spark):
    texts = [f"text {i}" for i in range(90)] + [f"pair {i // 2}" for i in range(60)] + ["hot"] * 100 + ["é"] * 7 + [None, None, "", ""]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(4)
    got = text_shards(docs, 8).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    shards, homes = defaultdict(list), defaultdict(Counter)
    for r in got:
        data = (texts[r.doc_id] or "").encode()
        assert r["size"] == len(data) + 1
        assert r.text_crc32 == (None if texts[r.doc_id] is None else zlib.crc32(data))
        shards[r.shard].append(r.slot)
        homes[texts[r.doc_id]][r.shard] += 1
    assert set(shards) == set(range(8))
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert all(len(homes[t]) == 1 for t in homes if t not in ("hot", None))
    assert len(homes["hot"]) <= 5  # 100 documents need at least four shards of 33


def test_all_linked_and_missing_ids(spark):
    rows = [(i, i // 4) for i in range(64)]
    links = spark.createDataFrame(rows, "id long, key long")
    got = {r.id: r.shard for r in balanced_shards(links.select("id"), links, 4).collect()}
    assert Counter(got.values()) == dict.fromkeys(range(4), 16)
    assert sum(len({got[4 * g + i] for i in range(4)}) for g in range(16)) < 40
    odd = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a")], "doc_id long, text string")
    assert sorted((r.doc_id or -1, r["size"]) for r in text_shards(odd, 2).collect()) == [(-1, 2), (1, 2)]
    assert text_shards(odd.limit(0), 2).collect() == []
