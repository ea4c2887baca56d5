"""Keep-first and the two-pass cascade against a plain Python version on random rows with hot keys."""

from __future__ import annotations

import random

from jobtide.operators.dedup import dedup_cascade, keep_first

SCHEMA = "export_row long, run_date string, source_rank int, line_no int, company string, title string, url string"


def random_rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # A third of the rows share one blank URL and one agency, as hot keys.
        url = "" if rng.random() < 0.33 else f"u{rng.randrange(60)}"
        company = "agency" if rng.random() < 0.33 else f"c{rng.randrange(15)}"
        rows.append((i, f"d{rng.randrange(3)}", rng.randrange(1, 5), rng.randrange(1, 40), company, f"t{rng.randrange(4)}", url))
    return rows


def first_by(rows, key):
    best = {}
    for r in sorted(rows, key=lambda r: (r[2], r[3], r[0])):
        best.setdefault(key(r), r)
    return list(best.values())


def test_keep_first_and_cascade_match_python(spark):
    for seed in range(3):
        rows = random_rows(seed)
        df = spark.createDataFrame(rows, SCHEMA).repartition(5)
        order = ["source_rank", "line_no", "export_row"]
        got = sorted(tuple(r) for r in keep_first(df, ["run_date", "url"], order).collect())
        assert got == sorted(first_by(rows, lambda r: (r[1], r[6])))
        by_url = first_by(rows, lambda r: (r[1], r[6]))
        expected = sorted(first_by(by_url, lambda r: (r[1], r[4], r[5])))
        assert sorted(tuple(r) for r in dedup_cascade(df, order).collect()) == expected
