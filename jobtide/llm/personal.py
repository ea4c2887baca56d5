"""Personal data in texts: fixed patterns, and further spans learned by weak supervision.

Spans that match a fixed pattern (mail and network addresses, payment cards,
international phone numbers) always count. Looser candidates, such as national
phone numbers, are judged by three labelers that may each vote for, against or
not at all: the span's own form, a gazetteer of names and units beside it, and
cue words around it. Expectation-maximisation estimates from their agreement how
far each labeler can be trusted, and a logistic regression trained on the
resulting probabilities decides on every candidate by its features.

Everything runs as DataFrame expressions; only counts per pattern of votes and the
fitted coefficients reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from ..sources.tables import read_table

# Possessive quantifiers and the left edge keep long runs of letters or digits linear.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": f"(?:(?<!{_LOCAL})|\\G){_LOCAL}++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++",
    "ip": "(?:(?<![0-9])|\\G)[0-9]++\\.[0-9]++\\.[0-9]++\\.[0-9]++",
    "card": "[0-9](?:[ -]?[0-9])++",
    "phone": "\\+[0-9][ ().0-9-]+[0-9]",
}
# Cheaper patterns without which a text can't hold a span.
NEEDED = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "[0-9](?:[ -]?[0-9]){12}", "phone": "\\+[0-9]"}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Looser forms, judged by the labelers.
CANDIDATES = {
    # Groups of four as on cards stay whole; else 7 to 15 digits, with or without separators.
    "phone": "(?<![0-9A-Za-z+])(?<![0-9][.-])(?:[0-9]{4}(?:[ -]?[0-9]{4}){3}|(?:[(](?=[0-9]{1,5}[)]))?[0-9](?:[ ()./-]{0,3}[0-9]){6,14})(?![0-9A-Za-z])",
    "email": "(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64} ?[(\\[]at[)\\]] ?[a-z0-9-]{1,63}(?: ?(?:[(\\[]dot[)\\]]|\\.) ?[a-z0-9-]{1,63}){1,4}",
    "id": "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
CANDIDATE_NEEDED = {"phone": "[0-9](?:[ ()./-]{0,3}[0-9]){6}", "email": "(?i)[(\\[]at[)\\]]", "id": "[0-9]-[0-9]{2}-[0-9]"}
# Words before a span that speak for or against personal data.
CUES = "(?i)\\b(?:phone|tel|telephone|telefon|call|mobile|cell|fax|contact|mail|email|reach|ssn|passport|appelez|llame|anrufen)\\b"
OTHER_CUES = "(?i)\\b(?:order|invoice|version|isbn|issn|total|price|sum|date|page|section|table|score|model|serial|part)\\b"
NAMES = "\\b(?:Mr|Mrs|Ms|Dr|Anna|Maria|Laura|Julia|Sarah|Emma|John|James|David|Michael|Thomas|Peter|Paul|Daniel|Pierre|Marie|Carlos|Jose|Hans|Klaus)\\b"
UNITS = "(?i)^\\s*(?:eur|usd|gbp|kg|km|mm|cm|ms|px|mb|gb|%|\\$|€|£)"
NEAR = 40

# Places in code points, and where the span starts in bytes.
SPAN = "struct<start:int,end:int,at:int,value:string>"
# Values that ``_running`` adds to one array before it starts the next.
BLOCK = 64
LABELERS = ("form", "gazetteer", "context")
FEATURES = ("digits", "separators", "cue", "other_cue", "name", "unit", "dated", "trunk", "is_email", "is_id")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), body)[0]


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``values`` (whole numbers) combined with all before them: running sums or maxima.

    Appending to an array copies it, so results are gathered in short blocks, whose
    ends are then carried on. Long arrays take time in proportion to their length.
    """
    start = F.struct(F.lit(0).alias("last"), F.array().cast("array<int>").alias("all"))

    def step(done: Column, value: Column) -> Column:
        return _let(combine(done["last"], value), lambda last: F.struct(last.alias("last"), F.concat(done["all"], F.array(last)).alias("all")))

    def carry(done: Column, block: Column) -> Column:
        return F.struct(combine(done["last"], block["last"]).alias("last"), F.concat(done["all"], F.array(done["last"])).alias("all"))

    blocks = lambda rows: F.transform(F.sequence(F.lit(1), F.size(rows), F.lit(BLOCK)), lambda n: F.aggregate(F.slice(rows, n, F.lit(BLOCK)), start, step))
    joined = lambda parts: F.flatten(F.zip_with(parts, F.aggregate(parts, start, carry)["all"], lambda part, before: F.transform(part["all"], lambda x: combine(before, x))))
    return _let(values, lambda rows: F.when(F.size(rows) > 0, _let(blocks(rows), joined)).otherwise(F.array().cast("array<int>")))


def _matches(text: Column, pattern: str, needed: str) -> Column:
    """Leftmost non-overlapping matches with their places."""

    def placed(parts: Column) -> Column:
        ends = lambda size: _running(F.transform(parts, lambda p: size(p["gap"]) + size(p["value"])), lambda a, b: a + b)
        both = F.struct(ends(F.length).alias("chars"), ends(F.octet_length).alias("bytes"))

        def span(part: Column, n: Column, end: Column) -> Column:
            last, value = F.get(end["chars"], n), part["value"]
            return F.struct((last - F.length(value)).alias("start"), last.alias("end"), (F.get(end["bytes"], n) - F.octet_length(value)).alias("at"), value.alias("value"))

        return _let(both, lambda end: F.transform(parts, lambda part, n: span(part, n, end)))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = _let(found, lambda values: F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values)).alias("gap"), values.alias("value")))
    return F.when(text.rlike(needed), _let(parts, placed)).otherwise(F.array()).cast(f"array<{SPAN}>")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    turned = F.reverse(digits)
    doubled = lambda i: F.substring(turned, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda sum_, i: sum_ + doubled(i) - F.when(doubled(i) > 9, 9).otherwise(0))
    return total % 10 == 0


VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(f"^{_BYTE}(?:\\.{_BYTE}){{3}}$"),
    "card": lambda v: F.when(F.length(_digits(v)).between(13, 19), _luhn(_digits(v))).otherwise(False),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def fixed_spans(text: Column, kind: str) -> Column:
    """Spans of one fixed pattern; matches that fail its check are dropped."""
    return F.filter(_matches(text, PATTERNS[kind], NEEDED[kind]), lambda s: VALID[kind](s["value"]))


def _apart(candidates: Column, spans: Column) -> Column:
    """Candidates that overlap none of the spans; both have start and end.

    A candidate overlaps if, of the spans that start before its end, the last to end does
    so after its start. One sorted walk over all of them tells that.
    """
    event = lambda at, n, start, end: F.struct(at.alias("at"), n.alias("n"), start.alias("start"), end.alias("end"))
    none = F.lit(-1)

    def walked(x: Column) -> Column:
        latest = _running(F.transform(x["events"], lambda e: e["end"]), lambda a, b: F.greatest(a, b))
        free = lambda last: F.filter(F.transform(x["events"], lambda e, i: F.when((e["n"] >= 0) & (F.get(last, i) <= e["start"]), e["n"])), lambda n: n.isNotNull())
        return F.transform(F.array_sort(_let(latest, free)), lambda n: F.get(x["candidates"], n))

    # Of equal places, candidates (by number) come before spans.
    last = F.lit(1 << 30)
    events = F.concat(
        F.transform(candidates, lambda c, n: F.struct(c["end"].alias("at"), n.alias("order"), event(c["end"], n, c["start"], F.lit(0)).alias("e"))),
        F.transform(spans, lambda s: F.struct(s["start"].alias("at"), last.alias("order"), event(s["start"], none, none, s["end"]).alias("e"))),
    )
    ordered = F.transform(F.sort_array(events), lambda x: x["e"])
    return F.when((F.size(candidates) > 0) & (F.size(spans) > 0), _let(F.struct(candidates.alias("candidates"), ordered.alias("events")), walked)).otherwise(candidates)


def _judged(text: Column, kind: str) -> Column:
    """Candidates of a kind with the labelers' votes (1, 0, -1) and the classifier's features."""

    def near(span: Column, data: Column) -> Column:
        # Bytes are found by place; letters would be counted from the start of the text. Four bytes hold any letter.
        back = F.least(span["at"], F.lit(4 * NEAR))
        before = F.substring(F.substring(data, span["at"] - back + 1, back).cast("string"), -NEAR, NEAR)
        after = F.substring(F.substring(data, span["at"] + F.octet_length(span["value"]) + 1, F.lit(32)).cast("string"), 1, 8)
        return F.struct(span.alias("span"), before.alias("before"), after.alias("after"), F.length(_digits(span["value"])).alias("digits"))

    def judge(x: Column) -> Column:
        span, before, after, digits = (x[name] for name in ("span", "before", "after", "digits"))
        value = span["value"]
        flags = {
            "cue": before.rlike(CUES), "other_cue": before.rlike(OTHER_CUES), "name": before.rlike(NAMES), "unit": after.rlike(UNITS),
            "dated": value.rlike("^(?:19|20)[0-9]{2}\\D|\\D(?:19|20)[0-9]{2}$"), "trunk": value.rlike("^[(]?0"), "is_email": F.lit(kind == "email"), "is_id": F.lit(kind == "id"),
        }
        # Short numbers, and plain runs without the 0 of national calls, may be anything.
        shaped = F.lit(True) if kind != "phone" else digits.between(9, 12) & (flags["trunk"] | value.rlike("[^0-9]"))
        misshaped = F.lit(False) if kind != "phone" else digits > 12
        vote = lambda yes, no: F.when(no, -1).when(yes, 1).otherwise(0)
        return F.struct(
            F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), span["at"].alias("at"), F.octet_length(value).alias("bytes"),
            vote(shaped, flags["dated"] | misshaped).alias("form"),
            vote(flags["name"], flags["unit"]).alias("gazetteer"),
            vote(flags["cue"], flags["other_cue"]).alias("context"),
            digits.cast("double").alias("digits"),
            F.length(F.regexp_replace(value, "[0-9A-Za-z]", "")).cast("double").alias("separators"),
            *[flag.cast("double").alias(name) for name, flag in flags.items()],
        )

    found = _matches(text, CANDIDATES[kind], CANDIDATE_NEEDED[kind])
    return _let(F.struct(found.alias("spans"), text.cast("binary").alias("data")), lambda x: F.transform(x["spans"], lambda s: _let(near(s, x["data"]), judge)))


def labeler_posteriors(counts: dict[tuple[int, ...], int], steps: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a span is personal data, for every pattern of votes.

    Expectation-maximisation over the counts of vote patterns: labelers vote
    independently given the truth, each with its own reliability.
    """
    votes = list(product((-1, 0, 1), repeat=len(LABELERS)))
    chance = {v: 1 / (1 + math.exp(-1.5 * sum(v))) for v in votes}
    for _ in range(steps):
        weight = {truth: {v: n * (chance[v] if truth else 1 - chance[v]) for v, n in counts.items()} for truth in (0, 1)}
        total = {truth: sum(w.values()) for truth, w in weight.items()}
        # One imagined labelling by a fair labeler keeps unseen votes possible.
        rate = {
            (truth, i, vote): (sum(w for v, w in weight[truth].items() if v[i] == vote) + (2 if vote == (1 if truth else -1) else 1)) / (total[truth] + 4)
            for truth in (0, 1) for i in range(len(LABELERS)) for vote in (-1, 0, 1)
        }
        for v in votes:
            like = [(total[truth] + 1) * math.prod(rate[truth, i, vote] for i, vote in enumerate(v)) for truth in (0, 1)]
            chance[v] = like[1] / sum(like)
    return chance


def _classifier(candidates: DataFrame) -> Callable[[Column], Column]:
    """Decides on a candidate struct; trained on all candidates, grouped by equal features."""
    counts = {tuple(r[name] for name in LABELERS): r["count"] for r in candidates.groupBy(*LABELERS).count().collect()}
    if not counts:
        return lambda c: F.lit(False)
    chance = labeler_posteriors(counts)
    key = F.concat_ws(",", *LABELERS)
    posterior = F.create_map(*[F.lit(x) for v, p in chance.items() for x in (",".join(map(str, v)), p)])[key]
    grouped = candidates.groupBy(*FEATURES).agg(F.sum(posterior).alias("yes"), F.sum(1 - posterior).alias("no"))
    soft = grouped.select(*FEATURES, F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("yes").alias("weight")), F.struct(F.lit(0.0).alias("label"), F.col("no").alias("weight")))).alias("t"))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(soft.select(*FEATURES, "t.label", "t.weight"))
    model = LogisticRegression(weightCol="weight", regParam=0.01, maxIter=50).fit(rows)
    weights = [float(w) for w in model.coefficients]
    return lambda c: reduce(lambda sum_, x: sum_ + x, [c[f] * w for f, w in zip(FEATURES, weights)], F.lit(float(model.intercept))) > 0


def _with_candidates(documents: DataFrame, text_col: str) -> DataFrame:
    """Adds a column for each fixed pattern's spans, and ``more``: judged candidates that overlap none of them."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    spans = {kind: fixed_spans(text, kind) for kind in PATTERNS}
    found = documents.withColumns(spans | {"more": F.concat(*[_judged(text, kind) for kind in CANDIDATES])})
    return found.withColumn("more", _apart(F.col("more"), F.concat(*PATTERNS)))


def find_personal_data(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with the columns email, ip, card, phone and more.

    The first four hold the fixed patterns' spans as (start, end, at, value), in code
    points with the end left out, ``at`` being the first byte; ``more`` holds the learned
    ones as (kind, start, end, at, bytes), none of which overlaps a fixed one. Columns of these names are replaced.
    A null text has no spans.
    """
    candidates = _with_candidates(documents.select(F.col(text_col).alias("text")), "text").select(F.explode("more").alias("c"))
    accept = _classifier(stored(candidates.select("c.*"), "personal-candidates"))
    kept = F.transform(F.filter("more", accept), lambda c: F.struct(*[c[x].alias(x) for x in PLACE]))
    return _with_candidates(documents, text_col).withColumn("more", kept)


KIND_ORDER = (*PATTERNS, "id")
PLACE = ("kind", "start", "end", "at", "bytes")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def all_spans(more: Column | None = None) -> Column:
    """Spans by kind, then start, as (kind, start, end, at, bytes); only the fixed ones without ``more``."""
    size = lambda s: F.octet_length(s["value"]).alias("bytes")
    fixed = lambda kind: F.transform(F.col(kind), lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["at"].alias("at"), size(s)))
    if more is None:
        return F.concat(*[fixed(kind) for kind in PATTERNS])
    both = lambda kind: F.filter(more, lambda s: s["kind"] == kind) if kind not in PATTERNS else F.concat(fixed(kind), F.filter(more, lambda s: s["kind"] == kind))
    return F.concat(*[F.array_sort(both(kind)) for kind in KIND_ORDER])


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span of ``all_spans`` replaced by its kind in angle brackets; what overlaps is replaced once."""

    def pieces(x: Column) -> Column:
        def piece(span: Column, n: Column) -> Column:
            before = F.coalesce(F.get(x["ends"], n - 1), F.lit(0))
            gap = F.substring(x["data"], before + 1, span["at"] - before).cast("string")
            return F.when(span["at"] >= before, F.concat(gap, F.lit("<"), F.upper(span["kind"]), F.lit(">"))).otherwise("")

        end = F.element_at(x["ends"], -1)
        rest = F.substring(x["data"], end + 1, F.octet_length(x["data"])).cast("string")
        return F.concat(F.array_join(F.transform(x["spans"], piece), ""), rest)

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["at"].alias("at"), (s["at"] + s["bytes"]).alias("end"), s["kind"].alias("kind"))))
    ends = lambda rows: _running(F.transform(rows, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
    cut = _let(ordered, lambda rows: _let(F.struct(rows.alias("spans"), ends(rows).alias("ends"), text.cast("binary").alias("data")), pieces))
    return F.when(F.size(spans) > 0, cut).otherwise(text)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the fixed patterns' spans, and all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(_listed(all_spans()).cast("binary"), 256).alias("base_sha256"), _listed(all_spans(F.col("more"))).alias("spans"),
    )
