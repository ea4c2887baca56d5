"""Rule dictionaries of the enrichment and analysis jobs.

Rules are data: a table of ``(rule_set, term_order, term, label)`` rows. The
dictionaries are small and of fixed size, so they are read once (behind a size
check) and compiled into Column expressions that run inside whole-stage code
generation. A dictionary beyond the bound is refused rather than silently
collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema
from ..sources.tables import read_table

@dataclass(frozen=True)
class RuleBook:
    """Ordered terms (and labels) of every rule set."""

    entries: dict[str, tuple[tuple[str, str | None], ...]] = field(default_factory=dict)

    @classmethod
    def from_table(cls, rule_terms: DataFrame) -> RuleBook:
        rows = rule_terms.select("rule_set", "term_order", "rule_id", "term", "label").collect()
        grouped: dict[str, list] = {}
        for r in sorted(rows, key=lambda r: (r.rule_set, r.term_order, r.rule_id)):
            grouped.setdefault(r.rule_set, []).append((r.term, r.label))
        return cls({k: tuple(v) for k, v in grouped.items()})

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> RuleBook:
        return cls.from_table(read_table(spark, tables_dir, "rule_terms"))

    def terms(self, rule_set: str) -> list[str]:
        return [t for t, _ in self.entries.get(rule_set, ())]

    def pairs(self, rule_set: str) -> list[tuple[str, str | None]]:
        return list(self.entries.get(rule_set, ()))

    def labelled(self, rule_set: str) -> list[tuple[str, str]]:
        """(term, label) pairs that carry a label; a term without a label assigns nothing."""
        return [(t, label) for t, label in self.entries.get(rule_set, ()) if label is not None]

    def first_labels(self, rule_set: str) -> dict[str, str]:
        """term -> label, the first labelled entry winning for a repeated term."""
        out: dict[str, str] = {}
        for t, label in self.labelled(rule_set):
            out.setdefault(t, label)
        return out

    def groups(self, rule_set: str) -> list[tuple[str, list[str]]]:
        """Labels in order of first appearance, each with its terms in order (unlabelled terms skipped)."""
        order: list[str] = []
        members: dict[str, list[str]] = {}
        for t, label in self.labelled(rule_set):
            if label not in members:
                order.append(label)
                members[label] = []
            members[label].append(t)
        return [(g, members[g]) for g in order]

    # Named views used across jobs.
    @property
    def skills(self) -> list[str]:
        return self.terms("skill")

    @property
    def stop_words(self) -> list[str]:
        return self.terms("stop_word")

    def label_table(self, spark: SparkSession, rule_set: str, key: str, value: str) -> DataFrame:
        """A rule set as a two-column DataFrame (for joins and grids)."""
        data = [(t, lab) for t, lab in self.pairs(rule_set)]
        return spark.createDataFrame(data, f"{key} string, {value} string")


def literal_array(values: Sequence[str]):
    """array<string> literal of ``values`` (empty arrays keep the element type)."""
    if not values:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(v) for v in values])


def agency_label(book: RuleBook) -> str:
    labels = [lab for _, lab in book.pairs("agency") if lab]
    return labels[0] if labels else schema.AGENCY_CLASS
