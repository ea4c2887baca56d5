"""Personal data spans against plain Python; all addresses and numbers are made up for the test."""

import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from jobtide.llm.personal import _listed, all_spans, find_personal_data, labeler_posteriors, masked

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in twice) % 10 == 0


def plain(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else 0, "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}
            if fits[kind]:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


def test_fixed_spans_equal_plain_python(spark):
    rng = random.Random(6)
    texts = [
        None, "", "a@b.c_d@e.f x..@y.z-. @a.b a@b a@.b", "é😀 me.you+x@mail-1.example.com, 10.0.0.255 and 1.2.3.256 1.2.3.4.5.6.7.8 010.1.1.1",
        "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 4111111111111111222", "+1 (456) 555-2186 +49.30.1234 +1+1 555 123 4567 89", "7" * 40_000, "a" * 60_000 + "@x.yz", "1 " * 9_000,
    ]
    texts += ["".join(rng.choices("01.@ +-(a)é9", k=400)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, email string").repartition(3)
    got = {r.doc_id: r.base for r in find_personal_data(docs).select("doc_id", _listed(all_spans()).alias("base")).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}
    assert find_personal_data(docs.limit(0)).collect() == []


def test_learned_spans_and_masking(spark):
    rng = random.Random(1)
    number = lambda: f"{rng.randint(200, 999)} {rng.randint(200, 999)} {rng.randint(2000, 9999)}"
    texts = [f"please call Anna at {number()} today" for _ in range(60)] + [f"invoice total {number()} EUR paid" for _ in range(60)]
    texts += ["write to jo (at) mail.example.com or a@b.example, +1 456 555 2186"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_personal_data(docs)
    got = {r.doc_id: (r.n, r.out) for r in found.select("doc_id", F.size("more").alias("n"), masked(F.col("text"), all_spans(F.col("more"))).alias("out")).collect()}
    assert all(got[i] == (1, "please call Anna at <PHONE> today") for i in range(60))
    assert all(got[i] == (0, texts[i]) for i in range(60, 120))
    assert got[120][1].endswith("or <EMAIL>, <PHONE>")


def test_national_numbers_in_any_grouping(spark):
    rng = random.Random(2)
    forms = ["030 ########", "0171 #######", "06########", "(030) ########", "01 ## ## ## ##"]
    fill = lambda form: re.sub("#", lambda _: str(rng.randint(1, 9)), form)
    texts = [f"Tel. {fill(form)}, ask for Anna" for form in forms for _ in range(12)]
    other = [fill(f"{what} ######### of the list") for what in ("order", "invoice", "serial") for _ in range(20)]
    other += ["number 1234 5678 9012 3456", "version 2024-01-15 10:30"]
    docs = spark.createDataFrame(list(enumerate(texts + other)), "doc_id long, text string")
    found = find_personal_data(docs)
    got = {r.doc_id: r.out for r in found.select("doc_id", masked(F.col("text"), all_spans(F.col("more"))).alias("out")).collect()}
    assert [got[i] for i in range(len(texts))] == ["Tel. <PHONE>, ask for Anna"] * len(texts)
    assert [got[len(texts) + i] for i in range(len(other))] == other


def test_reliable_labelers_outweigh_a_random_one():
    counts = {(1, 1, 1): 40, (1, 1, -1): 40, (-1, -1, 1): 40, (-1, -1, -1): 40}
    chance = labeler_posteriors(counts)
    assert chance[1, 1, -1] > 0.9 > 0.1 > chance[-1, -1, 1]


def test_many_spans_take_linear_time(spark):
    def seconds(n):
        text = "é " + " ".join(f"u{i}@mail.example or 0171 {i % 10_000_000:07}" for i in range(n))
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        begun = time.perf_counter()
        row = find_personal_data(docs).select(masked(F.col("text"), all_spans(F.col("more"))).alias("text"), F.size("email").alias("n")).first()
        assert row.n == n and "@" not in row.text and row.text.startswith("é <EMAIL> or ")
        return time.perf_counter() - begun

    few = seconds(2_000)
    assert seconds(20_000) < 10 * few
