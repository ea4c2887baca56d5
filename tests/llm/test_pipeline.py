"""The corpus pipeline on a small hand-made table; insults and addresses are made up for the test."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline


def test_stages_take_effect(spark, scratch):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeinorst", k=6)) for _ in range(800)]
    say = lambda n: " ".join(rng.choices(vocabulary, k=n))
    texts = [say(60) for _ in range(120)]
    toxic = set(range(0, 120, 5))
    texts = [t + " mudbrain grumbleface" * (i in toxic) for i, t in enumerate(texts)]
    texts += [texts[1], texts[1], "too short", None, "", say(30) + " jo@mail.example " + say(30)]
    docs = [(i, t, "en", None if i % 2 else "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    pieces = corpus_pipeline.run(spark, scratch).orderBy("doc_id", "start").collect()
    clean = {i for i in range(120) if i not in toxic} | {125}
    assert {p.doc_id for p in pieces} == clean
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [int.from_bytes(p.ids[n : n + 4], "little") for p in pieces if p.doc_id == 125 for n in range(0, len(p.ids), 4)]
    assert plain.decode(ids[:-1]) == texts[125].replace("jo@mail.example", "<EMAIL>")


def test_repeated_lines_are_taken_out(spark, scratch):
    rng = random.Random(5)
    say = lambda n: " ".join("".join(rng.choices("abcdeinorst", k=6)) for _ in range(n))
    bodies = [say(40) for _ in range(30)]
    docs = [(i, f"Home | News\n{body}\nAll rights reserved", "en", "site", len(body) + 32) for i, body in enumerate(bodies)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_poor(spark, table, scratch)
    assert kept.columns == table.columns
    assert {(r.doc_id, r.text, r.n_chars) for r in kept.collect()} == {(i, body, len(body)) for i, body in enumerate(bodies)}


def test_extra_columns_are_handed_on(spark, scratch):
    rng = random.Random(6)
    say = lambda n: " ".join("".join(rng.choices("abcdeinorst", k=6)) for _ in range(n))
    docs = [(i, say(40) + " jo@mail.example", "en", "site", 0, f"kept {i}", f"email {i}") for i in range(4)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, kept string, email string")
    for stage in (corpus_pipeline.drop_poor, corpus_pipeline.drop_near_duplicates, corpus_pipeline.mask_personal_data):
        out = stage(spark, table, scratch)
        assert out.columns == table.columns
        assert {(r.doc_id, r.kept, r.email) for r in out.collect()} == {(i, f"kept {i}", f"email {i}") for i in range(4)}
