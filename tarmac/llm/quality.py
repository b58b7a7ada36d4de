"""Text quality rules: statistics of whole texts, and a decision list learned from labelled documents.

Sequential covering learns one rule at a time. A rule is a conjunction of thresholds on text statistics that
describes bad documents. It is grown condition by condition, by information gain, on two thirds of the labelled
rows, and pruned on the rest. The rows that it covers are set aside, and the next rule is learned from the
others. The ordered rules become one Spark conditional expression that anyone can read.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
NOT_SYMBOLS = r"[^#*$%&|<>]+"

#: The statistics that rules may use, as expressions over the columns of ``text_statistics``.
MEASURES = {
    "n_words": "double(n_words)",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbols_per_char": "n_symbols / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return (table[self.measure] > self.threshold) == self.above

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value > self.threshold if self.above else value <= self.threshold


def text_statistics(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Per row of ``docs`` the columns in ``keep`` and statistics of its whole text; null counts as empty.

    Words are divided by ASCII white space. ``word_chars`` counts the characters in words, ``n_symbols`` those
    of ``#*$%&|<>``, ``n_lines`` the lines with a word, ``n_dup_lines`` those equal to an earlier line, and
    ``n_repeat_words`` the words in runs of three words that occur more than once in the text.
    """
    split = docs.select(*keep, F.coalesce(text, F.lit("")).alias("_t")).select(
        *keep, "_t", F.regexp_extract_all("_t", F.lit(WORD), F.lit(0)).alias("_w"),
        F.filter(F.split("_t", "\n", -1), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]"))).alias("_l"),
    )
    triples = F.transform("_w", lambda w, i: F.xxhash64(w, F.get("_w", i + 1), F.get("_w", i + 2)))
    counted = split.select(
        *keep,
        F.size("_w").cast("long").alias("n_words"),
        F.length(F.array_join("_w", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("_t", NOT_SYMBOLS, "")).cast("long").alias("n_symbols"),
        F.size("_l").cast("long").alias("n_lines"),
        (F.size("_l") - F.size(F.array_distinct("_l"))).cast("long").alias("n_dup_lines"),
        F.slice(triples, F.lit(1), F.greatest(F.size("_w") - 2, F.lit(0))).alias("_h"),
    )
    # Only texts that repeat a triple need their triples sorted to find where the repeats are.
    placed = F.sort_array(F.transform("_h", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    none = F.expr("cast(array() as array<struct<h: bigint, i: int>>)")
    sorted_ = counted.withColumn("_s", F.when(F.size(F.array_distinct("_h")) < F.size("_h"), placed).otherwise(none)).drop("_h")
    twice = F.filter("_s", lambda x, i: F.coalesce(x.h == F.get("_s", i - 1).h, F.lit(False)) | F.coalesce(x.h == F.get("_s", i + 1).h, F.lit(False)))
    at = sorted_.withColumn("_i", F.sort_array(F.transform(twice, lambda x: x.i))).drop("_s")
    new = F.transform("_i", lambda i, k: F.least(F.lit(3), F.coalesce(F.get("_i", k + 1) - i, F.lit(3))))
    return at.withColumn("n_repeat_words", F.aggregate(new, F.lit(0).cast("long"), lambda a, n: a + n)).drop("_i")


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, steps: int) -> list[Condition]:
    """Adds the condition with the greatest information gain until only bad rows are covered."""
    rule, covered = [], np.ones(len(bad), bool)
    while bad[covered].any() and not bad[covered].all():
        before = math.log2(bad[covered].mean())
        best, gain = None, 1e-9
        for measure, values in table.items():
            levels = np.unique(np.quantile(values[covered], np.linspace(0, 1, steps)))
            for cut in (levels[1:] + levels[:-1]) / 2:
                for above in (True, False):
                    inside = covered & ((values > cut) == above)
                    hits = int(bad[inside].sum())
                    if hits and (new := hits * (math.log2(hits / inside.sum()) - before)) > gain:
                        best, gain = Condition(measure, above, float(cut)), new
        if best is None:
            break
        rule.append(best)
        covered &= best.holds(table)
    return rule


def _covers(rule: Sequence[Condition], table: dict[str, np.ndarray], n: int) -> np.ndarray:
    return np.logical_and.reduce([np.ones(n, bool), *[c.holds(table) for c in rule]])


def learn_rules(
    table: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, most_rules: int = 10, steps: int = 33
) -> list[list[Condition]]:
    """The decision list: rules for bad rows, in order. A rule whose share of bad rows on the pruning rows is
    below ``precision`` ends the learning, so clean documents are left alone. Without bad rows there are no rules."""
    rules: list[list[Condition]] = []
    to_prune = np.arange(len(bad)) % 3 == 0
    left = np.ones(len(bad), bool)
    while len(rules) < most_rules and (bad & left & ~to_prune).any():
        grow, prune = left & ~to_prune, left & to_prune
        rule = _grow({k: v[grow] for k, v in table.items()}, bad[grow], steps)
        held, held_bad = {k: v[prune] for k, v in table.items()}, bad[prune]

        def worth(length: int) -> float:
            inside = _covers(rule[:length], held, len(held_bad))
            return (2 * held_bad[inside].sum() - inside.sum()) / max(inside.sum(), 1)

        rule = rule[: max(range(1, len(rule) + 1), key=lambda n: (worth(n), -n), default=0)]
        if not rule or (worth(len(rule)) + 1) / 2 < precision:
            break
        rules.append(rule)
        left &= ~_covers(rule, table, len(bad))
    return rules


def passes(rules: Sequence[Sequence[Condition]]) -> Column:
    """The decision list as a conditional expression over the columns of ``text_statistics``: true to keep."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        all_hold = rule[0].column()
        for condition in rule[1:]:
            all_hold &= condition.column()
        verdict = F.when(all_hold, F.lit(False)).otherwise(verdict)
    return verdict


def fit_quality_rules(
    statistics: DataFrame, labels: DataFrame, sample: int = 20_000, **options
) -> list[list[Condition]]:
    """Learns the decision list from ``statistics`` of documents with a ``quality`` of 0 or 1 in ``labels``.

    At most ``sample`` labelled documents are used, chosen by a hash of ``doc_id``. Rows with a null ``doc_id``
    or ``quality`` teach nothing.
    """
    labelled = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = (
        statistics.join(labelled, "doc_id")
        .select("quality", *[F.expr(e).alias(m) for m, e in MEASURES.items()], F.xxhash64("doc_id").alias("_order"))
        .orderBy("_order").limit(sample).collect()
    )
    table = {m: np.array([r[m] for r in rows], float) for m in MEASURES}
    return learn_rules(table, np.array([r.quality == 0 for r in rows], bool), **options)
