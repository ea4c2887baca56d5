"""Fill-in-the-middle examples against plain string slicing."""

import hashlib
import random

from pyspark.sql import functions as F

from jobtide.llm.infill import CharacterIndex, infilling_examples, restored


def plain(doc_id, text):
    text = text or ""
    digits = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digits[n : n + 8], 16) for n in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_plain_slicing(spark):
    rng = random.Random(1)
    texts = [None, "", "a", "é", "😀", "one <P> two", "x<M>", "<", "line\nline\r\n\x00", "한국어 😀 ascii é" * 5_000]
    texts += ["".join(rng.choices("ab é한😀\n<>P", k=rng.randrange(40))) for _ in range(300)]
    rows = [(i, t, "x", 7) for i, t in enumerate(texts)] + [(3, "é", "x", 7), (3, "another text", "x", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int").repartition(3)
    made = infilling_examples(docs)
    got = made.withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    key = lambda row: tuple((v is not None, v) for v in row)
    want = [(i, *plain(i, t), t or "") for i, t, *_ in rows]
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert infilling_examples(docs.limit(0)).collect() == []


def test_null_ids_are_kept(spark):
    rows = infilling_examples(spark.createDataFrame([(None, "some text"), (None, None)], "doc_id long, text string")).collect()
    assert [r.doc_id for r in rows] == [None, None]


def test_character_index_goes_both_ways():
    text = "aé한😀b" * 3
    index = CharacterIndex.of(text.encode())
    assert index.characters == len(text)
    for n in range(len(text) + 1):
        byte = len(text[:n].encode())
        assert (index.to_byte(n), index.to_character(byte)) == (byte, n)
