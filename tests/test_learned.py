"""Learned skills and industries on held-out examples, and the page reconciliation against sets of URLs."""

from __future__ import annotations

import time
from collections import defaultdict

from pyspark.sql import functions as F

from jobtide.plans import collect, daily, learned

from .conftest import tables


def test_skills_of_held_out_reviews(spark):
    reviews = spark.read.parquet(tables("sf0.01") + "/skill_reviews.parquet")
    held_out = F.pmod(F.xxhash64("review_id"), F.lit(4)) == 0
    found = learned.extract_skills(reviews.where(held_out), learned.fit_skill_phrases(reviews.where(~held_out)), "review_id")
    pairs = found.withColumnRenamed("skills", "found").join(reviews, "review_id").select("found", "skills").collect()
    right = sum(len(set(p.found) & set(p.skills)) for p in pairs)
    assert right >= 0.95 * sum(len(p.found) for p in pairs)
    assert right >= 0.95 * sum(len(p.skills) for p in pairs)


def test_skills_of_odd_texts(spark):
    # Made-up texts: a synonym with a particle, none, null, empty.
    phrases = spark.createDataFrame([("파이썬", "Python"), ("Power BI", "Power BI")], "phrase string, skill string")
    texts = spark.createDataFrame([(1, "파이썬으로 Power BI"), (2, "a b"), (3, None), (4, "")], "id int, text string")
    assert dict(map(tuple, learned.extract_skills(texts, phrases, "id").collect())) == {1: ["Power BI", "Python"], 2: [], 3: [], 4: []}


def test_skill_phrases_of_a_long_text(spark):
    # A made-up text of 20,000 words, which takes minutes if it is split again for each of them.
    text = spark.createDataFrame([(" ".join(f"w{n % 500}" for n in range(20_000)),)], "text string")
    began = time.monotonic()
    found = text.select(learned.skill_phrases(F.col("text"))).first()[0]
    assert set(found) == {f"w{n}" for n in range(500)} | {f"w{(n - 1) % 500} w{n}" for n in range(500)}
    assert time.monotonic() - began < 20


def test_industries_of_held_out_postings(spark):
    lines = learned.rule_labelled_texts(spark, tables("sf0.01")).where("industry_class <> '기타'")
    lines = lines.select("text", "industry_class").dropDuplicates(["text"]).cache()
    held_out = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    found = learned.fit_industries(lines.where(~held_out)).transform(lines.where(held_out))
    common = lines.where(~held_out).groupBy("industry_class").count().orderBy(F.desc("count")).first().industry_class
    right, plain = found.agg(F.count_if(F.col("predicted_class") == F.col("industry_class")), F.count_if(F.col("industry_class") == common)).first()
    assert right > plain


def test_reconciliation(spark):
    folder = tables("odd")
    boards = {"원티드": "wanted", "사람인": "saramin", "잡코리아": "jobkorea", "리멤버": "remember"}
    exported, rebuilt = defaultdict(set), defaultdict(set)
    for r in daily.conform_exports(spark, folder).where("url <> ''").select("run_date", "source", "url").collect():
        exported[r.run_date, boards[r.source]].add(r.url)
    for board in boards.values():
        for r in getattr(collect, f"{board}_export")(spark, folder).where("url <> ''").select("run_date", "url").collect():
            rebuilt[r.run_date, board].add(r.url)
    dates = [r.run_date for r in spark.read.parquet(folder + "/landed_pages.parquet").select("run_date").distinct().collect()]
    want = {}
    for key in [(d, b) for d in dates for b in boards.values()]:
        e, p = exported[key], rebuilt[key]
        want[key] = (len(e), len(p), len(e & p), len(e - p), len(p - e))
    assert {(r[0], r[1]): tuple(r)[2:] for r in collect.reconcile_collected_exports(spark, folder).collect()} == want
