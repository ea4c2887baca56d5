"""SentencePiece ids: exact round trip, and the best score against a plain search."""

import os
import random
import sys

from jobtide.llm.pieces import PieceCoder, encode_documents


def test_round_trip_and_best_score(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coder = PieceCoder(path)
    score = {coder.text_of[i]: s for i, s in coder.score_of.items()}
    lowest = coder.fallback

    def best(text):
        text = ("▁" + text).replace(" ", "▁")
        totals = [0.0]
        for end in range(1, len(text) + 1):
            options = [totals[end - 1] + lowest * len(text[end - 1].encode())]
            options += [totals[s] + score[text[s:end]] for s in range(max(0, end - 48), end) if text[s:end] in score]
            totals.append(max(options))
        return totals[-1]

    rng = random.Random(3)
    words = ["the", "unpacking", "Zürich", "漢字", "\n", "\t", "😀", "", "42", "x" * 40]
    texts = [None, "", " ", "   ", "a", " lead", "trail ", "z" * 3000, "漢字かな交じり文" * 400] + [" ".join(rng.choices(words, k=30)) for _ in range(40)]
    # Without spaces, longer than what is searched at a time.
    texts.append("".join(rng.choices(["the", "unpacking", "漢字", "😀", "\n", "42"], k=30_000)))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int").repartition(3)
    got = {r.doc_id: r for r in encode_documents(docs, path).collect()}
    assert {i: r.decoded for i, r in got.items()} == {i: t or "" for i, t in enumerate(texts)}
    value = lambda i: coder.score_of.get(i, lowest)
    for i, text in enumerate(texts):
        if text:
            assert abs(sum(map(value, got[i].ids)) - best(text)) < 1e-6 * abs(best(text)), text
    assert encode_documents(docs.limit(0), path).collect() == []


def test_words_are_cut_together():
    coder = PieceCoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    words = ["▁" + "".join(random.Random(n).choices("abcdefgh", k=9)) for n in range(5000)]
    calls = 0

    def count(frame, event, argument):
        nonlocal calls
        calls += event in ("call", "c_call")

    sys.setprofile(count)
    try:
        found = coder._search(words)
    finally:
        sys.setprofile(None)
    assert ["".join(coder.text_of[i] for i in memoryview(ids).cast("i")) for ids in found] == words
    assert calls < len(words)
