"""Toxicity scores on held-out texts; the insults are made up for the test."""

import random

from jobtide.llm.toxicity import fit_toxicity


def test_held_out_accuracy(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdeinorst", k=rng.randint(2, 8))) for _ in range(500)]
    rows = []
    for i in range(900):
        words = rng.choices(vocabulary, k=rng.choice((20, 80, 400)))
        toxic = int(i % 6 == 0)
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["grumbleface", "Mudbrain", "toadish"]))
        rows.append((i, " ".join(words), toxic, "x"))
    schema = "doc_id long, text string, toxic int, score string"
    known = spark.createDataFrame([r if r[0] % 50 else (r[0], r[1], None, "x") for r in rows[:600]], schema)
    model = fit_toxicity(known)
    tested = spark.createDataFrame(rows[600:] + [(1000, None, 0, "x"), (1001, "", 0, "x"), (1002, "mild " * 200_000, 0, "x")], schema)
    got = {r.doc_id: r.s for r in tested.select("doc_id", model.score(tested.text).alias("s")).collect()}
    truth = {r[0]: r[2] for r in rows[600:]} | {1000: 0, 1001: 0, 1002: 0}
    assert got.keys() == truth.keys() and all(0 <= s <= 1 for s in got.values())
    assert got[1000] == got[1001]
    assert sum((got[i] >= 0.5) == truth[i] for i in truth) >= 0.98 * len(truth)


def test_nothing_to_learn_from(spark):
    schema = "doc_id long, text string, toxic int"
    none = spark.createDataFrame([], schema)
    assert none.select(fit_toxicity(none).score(none.text)).collect() == []
    clean = spark.createDataFrame([(1, "fine", 0)], schema)
    assert clean.select(fit_toxicity(clean).score(clean.text)).first()[0] < 0.01
