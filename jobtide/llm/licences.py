"""Licence notices in texts, by comparison with templates.

A notice may stand anywhere: in a line of its own, wrapped over many lines, behind
comment marks, or inside a paragraph. So a text is taken as one row of words, and
runs of as many words as a template has are compared with it by the Dice
coefficient over sets of word bigrams: twice the shared bigrams over the sum of
both counts. A run only starts where shared bigrams start, and sets of very
different size can't reach the threshold and are not compared. All comparisons are
plain DataFrame expressions over one row; nothing is joined or shuffled, and the
time grows with the length of the text.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

THRESHOLD = 0.8

# Licence identifiers with the notices by which texts declare them.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
]


def normal_words(text: str) -> list[str]:
    """Lower-cased words of letters, digits and inner dots; the same as in ``notices_sql``."""
    return re.sub(r"[^\w.]+|\.(?!\d)", " ", text.lower(), flags=re.ASCII).split()


def anchor_words(templates: list[tuple[str, str]], threshold: float) -> list[str]:
    """Words of which every text that reaches the threshold holds at least one.

    Such a text shares at least ``threshold / (2 - threshold)`` of a template's
    bigrams, so it can't miss all of a larger rest. Long words, which prose seldom
    holds, are taken first.
    """
    chosen: set[str] = set()
    for _, notice in sorted(templates, key=lambda t: len(t[1])):
        words = normal_words(notice)
        pairs = set(zip(words, words[1:]))
        missable = int(len(pairs) * (1 - threshold / (2 - threshold)) + 1e-9)
        for word in sorted(set(words), key=lambda w: (-len(w), w)):
            if sum(not chosen.isdisjoint(p) for p in pairs) > missable:
                break
            chosen.add(word)
    return sorted(chosen)


def template_bigrams(notice: str) -> list[str]:
    words = normal_words(notice)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _quoted(values: list[str]) -> str:
    return ", ".join("'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" for v in values)


def _let(name: str, value: str, use: str) -> str:
    """SQL of ``use`` with ``value``, computed once, under a name."""
    return f"transform(array({value}), {name} -> {use})[0]"


def _closeness(licence: str, notice: str, threshold: float) -> str:
    """SQL of (dice, licence, size) for the run of ``pairs`` from ``i`` and a template; null below the threshold."""
    own, size = template_bigrams(notice), len(normal_words(notice)) - 1
    # Dice is at most 2 min / (n + m), so sizes further apart can't reach the threshold.
    least, most = int(len(own) * threshold / (2 - threshold)), int(len(own) * (2 - threshold) / threshold) + 1
    dice = f"2D * size(array_intersect(run, array({_quoted(own)}))) / (size(run) + {len(own)})"
    judged = f"IF(size(run) BETWEEN {least} AND {most}, {dice}, 0D)"
    close = _let("dice", judged, f"IF(dice >= {threshold}D, named_struct('dice', dice, 'licence', {_quoted([licence])}, 'size', {size}), NULL)")
    starts = f"pair IN ({_quoted(own)}) AND NOT coalesce(get(pairs, i - 1) IN ({_quoted(own)}), false)"
    return f"IF({starts}, {_let('run', f'array_distinct(slice(pairs, i + 1, {size}))', close)}, NULL)"


def notices_sql(text: str, templates: list[tuple[str, str]], threshold: float) -> str:
    """SQL of the array of (line, licence, dice) for a text column."""
    every = sorted({pair for _, notice in templates for pair in template_bigrams(notice)})
    longest = max(len(normal_words(notice)) for _, notice in templates)
    # Words with their lines, and each word with the one after it.
    line_words = r"filter(split(regexp_replace(lower(line), '[^0-9a-z_.]+|\\.(?![0-9])', ' '), ' +'), w -> w <> '')"
    words = f"flatten(transform(split({text}, '\\n'), (line, n) -> transform({line_words}, w -> named_struct('word', w, 'line', n + 1))))"
    pairs = _let("ws", "words.word", "transform(slice(ws, 2, greatest(size(ws), 1)), (w, i) -> concat_ws(' ', get(ws, i), w))")
    # Every run that is close to a template, by start.
    closest = f"greatest({', '.join(_closeness(*t, threshold) for t in templates)}, NULL)"
    runs = f"filter(transform(pairs, (pair, i) -> IF(pair IN ({_quoted(every)}), named_struct('at', i, 'best', {closest}), NULL)), r -> r.best IS NOT NULL)"
    # A run starts at most as many words away from those that it overlaps as the longest template has.
    near = f"slice(runs, greatest(n - {longest}, 0) + 1, {2 * longest + 1})"
    overlap = "o.at < r.at + r.best.size AND r.at < o.at + o.best.size"
    better = "(o.best.dice > r.best.dice OR o.best.dice = r.best.dice AND o.at < r.at)"
    unbeaten = f"filter(runs, (r, n) -> NOT exists({near}, o -> {overlap} AND {better}))"
    notices = f"transform({unbeaten}, r -> named_struct('line', get(words, r.at).line, 'licence', r.best.licence, 'dice', r.best.dice))"
    found = _let("words", words, _let("pairs", pairs, _let("runs", runs, notices)))
    possible = " OR ".join(f"contains(lowered, {_quoted([w])})" for w in anchor_words(templates, threshold))
    return f"IF(exists(array(lower({text})), lowered -> {possible}), {found}, CAST(array() AS array<struct<line:int,licence:string,dice:double>>))"


def scan_licences(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """(id, notices, licences) of every row, also of rows that repeat others.

    ``notices`` lists (line, licence, dice) of every notice in order, with the line,
    counted from 1, in which it starts. Of runs that overlap, only those stay that no
    other one beats: by dice, then by the earlier start. Where templates are equally
    close, the licence last in the alphabet counts. ``licences`` holds the distinct
    licences in order. Both are empty for null and empty texts.
    """
    texts = documents.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    found = texts.select(F.col(id_col), F.expr(notices_sql("_text", templates or TEMPLATES, threshold)).alias("notices"))
    return found.withColumn("licences", F.array_sort(F.array_distinct(F.col("notices.licence"))))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licences(read_table(spark, tables_dir, "documents"))
