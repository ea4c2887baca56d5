"""Licence notices against plain-Python Dice coefficients."""

import random
import time

from jobtide.llm.licences import TEMPLATES, normal_words, scan_licences

MIT_FILE = """MIT License

Copyright (c) 2020 Someone

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
APACHE_HEADER = """#!/usr/bin/env python
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
import os
"""


NOTICES = [(licence, words, set(zip(words, words[1:]))) for licence, words in ((n, normal_words(t)) for n, t in TEMPLATES)]


def plain(text):
    words = [(w, n) for n, line in enumerate((text or "").split("\n"), 1) for w in normal_words(line)]
    pairs = [(a[0], b[0]) for a, b in zip(words, words[1:])]
    runs = []
    for at in range(len(pairs)):
        found = []
        for licence, theirs, own in NOTICES:
            if pairs[at] in own and not (at and pairs[at - 1] in own):
                mine = set(pairs[at : at + len(theirs) - 1])
                found.append((2 * len(mine & own) / (len(mine) + len(own)), licence, len(theirs) - 1))
        if found and max(found)[0] >= 0.8:
            runs.append((at, *max(found)))
    beaten = lambda r: any(o[0] < r[0] + r[3] and r[0] < o[0] + o[3] and (o[1], -o[0]) > (r[1], -r[0]) for o in runs)
    return [(words[at][1], licence, round(dice, 9)) for at, dice, licence, size in runs if not beaten((at, dice, licence, size))]


def found(spark, texts):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, licences int").repartition(3)
    return {r.doc_id: [(n.line, n.licence, round(n.dice, 9)) for n in r.notices] for r in scan_licences(docs).collect()}


def test_notices_equal_brute_force(spark):
    texts = [None, "", "\n\n", "word", "Some prose about a license.", "x\nReleased under the MIT license\ny", "released UNDER the  mit LICENSE!", "licensed under cc by-nc 4.0", "word " * 50_000]
    texts += [t for _, t in TEMPLATES] + [t.replace(" the", "") for _, t in TEMPLATES] + [t.replace(" of", "\nof") for _, t in TEMPLATES]
    rng = random.Random(5)
    for _ in range(60):  # Notices with words left out, inside other words of notices.
        parts = [[w for w in rng.choice(TEMPLATES)[1].split(" ") if rng.random() > 0.04] for _ in range(4)]
        parts[1] = rng.sample(parts[1], len(parts[1]))
        texts.append("\n".join(" ".join(p) for p in parts))
    got = found(spark, texts)
    assert got == {i: plain(t) for i, t in enumerate(texts)}
    assert got[5] == [(2, "MIT", 1.0)]
    assert found(spark, texts[:1]) == {0: []}


def test_notices_in_files_and_paragraphs(spark):
    paragraph = "These notes were written for a talk. All of the code is licensed under the MIT License. Questions are welcome."
    got = found(spark, [MIT_FILE, APACHE_HEADER, paragraph, MIT_FILE.replace("\n", " ") + APACHE_HEADER])
    names = {i: [(line, licence) for line, licence, _ in notices] for i, notices in got.items()}
    assert names == {0: [(5, "MIT")], 1: [(2, "Apache-2.0")], 2: [(1, "MIT")], 3: [(1, "MIT"), (2, "Apache-2.0")]}


def test_time_grows_with_the_text(spark):
    def seconds(copies):
        start = time.monotonic()
        assert len(found(spark, [APACHE_HEADER * copies])[0]) == copies
        return time.monotonic() - start

    seconds(10)
    assert seconds(8_000) < 25 * seconds(800) + 5
