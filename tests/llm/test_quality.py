"""Quality measures against plain Python, and boilerplate found across documents."""

import random
import re

from jobtide.llm.quality import assess

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORDS.findall(text)
    runs = {}
    for i in range(len(words) - 4):
        runs.setdefault(tuple(words[i : i + 5]), []).append(i)
    repeat = {i + n for at in runs.values() if len(at) > 1 for i in at for n in range(5)}
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    failed = len(words) < 10 or 100 * len(repeat) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeat), failed


def test_measures_and_boilerplate(spark):
    rng = random.Random(2)
    say = lambda n: " ".join("".join(rng.choices("abcdeé", k=6)) for _ in range(n))
    texts = [None, "", " \n\t\n", "a b c", "a b c d e " * 3, "x y\nx y\n x y\n\n\n" + say(30), "#a *b $% & | <> " + say(12), "w " * 30_000, "é　ü\x0b\x0cz " + say(9)]
    hosts = ["h"] * len(texts)
    clean = [say(60) + "\n" + say(40) for _ in range(40)]
    texts += clean
    hosts += [None] * 20 + ["site"] * 20
    notice = "Accept all cookies to read on " + say(40)
    thin = range(len(texts), len(texts) + 30)
    texts += [say(5) + "\n" + notice + "\n" + say(4) for _ in thin]
    copies = range(len(texts), len(texts) + 60)
    texts += [clean[3]] * 60
    hosts += ["site"] * 90
    rows = [(i, t, h, True) for i, (t, h) in enumerate(zip(texts, hosts))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, kept boolean").repartition(4)
    got = {r.doc_id: r for r in assess(docs).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain(t), (i, t and t[:50])
    assert not any(got[i].kept for i in thin)
    assert all(got[i].kept for i in [*range(9, 49), *copies])
    assert assess(docs.limit(0)).collect() == []


def test_boilerplate_is_what_many_documents_share(spark):
    rng = random.Random(3)
    say = lambda n: " ".join("".join(rng.choices("abcde", k=7)) for _ in range(n))
    menu = "\n".join(f"menu entry {n} {say(3)}" for n in range(10))
    footer, refrain = say(8), say(6)
    rows = [(menu + "\n" + say(30), "menus", 60) for _ in range(30)] + [(menu + "\n" + say(9), "menus", 60) for _ in range(3)]
    rows += [row for _ in range(25) for row in [(say(30) + "\n" + footer, "copied", 8)] * 3]
    rows += [("\n".join(f"{say(40)}\n{refrain}" for _ in range(30)), "single", 0)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, source string, lost int").repartition(3)
    got = {r.doc_id: r for r in assess(docs).collect()}
    assert len(got) == len(rows)
    assert all(r.boilerplate_words == r.lost for r in got.values())
    assert {i for i, r in got.items() if not r.kept} == {30, 31, 32}


def test_near_copies_count_as_one_document(spark):
    rng = random.Random(4)
    say = lambda n: ["".join(rng.choices("abcde", k=7)) for _ in range(n)]
    article, footer = [say(30) for _ in range(8)], " ".join(say(8))
    rows = []
    for copies, host in ((25, "small"), (400, "large")):
        for i in range(copies):
            lines = [list(line) for line in article]
            lines[i % 8][i % 30] = f"edit{i}"
            rows.append(("\n".join(map(" ".join, lines)), host))
    rows += [(" ".join(say(30)) + "\n" + footer, "small") for _ in range(40)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, source string").repartition(3)
    got = {r.doc_id: r for r in assess(docs).collect()}
    assert all(got[i].kept and got[i].text == text for i, (text, _) in enumerate(rows[:425]))
    assert all(r.kept and r.boilerplate_words == 8 for i, r in got.items() if i >= 425)


def test_limit_grows_with_the_host(spark):
    rng = random.Random(5)
    say = lambda n: " ".join("".join(rng.choices("abcde", k=7)) for _ in range(n))
    rows = [(i, say(15) + "\n" + ("rare line" if i < 30 else "common line"), "h") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    lost = {r.doc_id: r.boilerplate_words for r in assess(docs, host_share=0.2).collect()}
    assert lost == {i: 0 if i < 30 else 2 for i in range(200)}
