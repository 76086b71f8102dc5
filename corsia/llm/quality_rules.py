"""Quality filter: fixed base rules, then a decision list learned from labelled documents.

Everything is a DataFrame function or a grouped count; nothing runs in Python per row.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corsia.llm.texts import WORD, stored

#: What rules may test, all computed from the text alone.
FEATURES = ("symbol_share", "capital_share", "mark_share", "mean_word", "dup_line_share", "repeat_share", "n_words")
#: Quantiles of the labelled documents at which a rule may put a threshold.
QUANTILES = tuple(k / 40 for k in range(1, 40)) + (0.99,)


class Condition(NamedTuple):
    """``feature`` above (or not above) its threshold number ``step``."""

    feature: int
    above: bool
    step: int

    def holds(self) -> Column:
        reached = F.get("steps", F.lit(self.feature))
        return reached > self.step if self.above else reached <= self.step


def _kept(pattern: str) -> Column:
    """How many characters of the text belong to a class, given the pattern of all others."""
    return F.length(F.regexp_replace("text", pattern, "")).cast("long")


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts over each whole text (null: empty), base_failed and the shares that rules test.

    n_words, word_chars, n_symbols (``#*$%&|<>``), n_dup_lines (lines with a word that equal an
    earlier one), n_repeat_words (words inside three-word windows that occur twice or more).
    base_failed: under 50 words, or over half of them repeated.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select(
        "doc_id", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
        (F.length("text") - _kept(WORD)).alias("word_chars"),
        _kept(r"[^#*$%&|<>]+").alias("n_symbols"), _kept(r"[^\p{Lu}]+").alias("n_capitals"), _kept(r"[^!?.,;:]+").alias("n_marks"),
        F.filter(F.split("text", "\n"), lambda line: F.rlike(line, F.lit(WORD))).alias("lines"))
    windows = F.transform(F.sequence(F.lit(0), F.size("words") - 3),
                          lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))
    rows = rows.withColumn("windows", F.when(F.size("words") >= 3, windows).otherwise(F.array().cast("array<long>")))
    ranked = F.array_sort(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    rows = rows.withColumn("ranked", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), ranked))
    same = lambda x, k: F.coalesce(x["w"] == F.get("ranked", k)["w"], F.lit(False))
    again = F.filter("ranked", lambda x, k: same(x, k - 1) | same(x, k + 1))
    covered = F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    rows = rows.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.col("word_chars").cast("long"), "n_symbols", "n_capitals", "n_marks",
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("ranked").isNull(), 0).otherwise(F.size(covered)).cast("long").alias("n_repeat_words"))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part).cast("double"), whole), F.lit(0.0))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
        share("n_symbols", "n_words").alias("symbol_share"), share("n_capitals", "word_chars").alias("capital_share"),
        share("n_marks", "n_words").alias("mark_share"), share("word_chars", "n_words").alias("mean_word"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"), share("n_repeat_words", "n_words").alias("repeat_share"))


def _passed(feature: str, limits: list[float]) -> Column:
    """How many of the limits lie under the feature."""
    return F.size(F.filter(F.lit(limits), lambda limit: limit < F.col(feature)))


def _all(conditions: list[Condition]) -> Column:
    held = F.lit(True)
    for c in conditions:
        held = held & c.holds()
    return held


def _grown(cells: DataFrame, most: int) -> list[Condition]:
    """Add the condition of the highest information gain until only poor rows are left."""
    rule: list[Condition] = []
    while len(rule) < most:
        counts = (cells.where(_all(rule)).select("poor", "rows", F.posexplode("steps").alias("feature", "step"))
                  .groupBy("feature", "step").agg(F.sum(F.when(F.col("poor"), F.col("rows")).otherwise(0)),
                                                  F.sum(F.when(F.col("poor"), 0).otherwise(F.col("rows")))).collect())
        poor, good = (sum(r[k] for r in counts if r[0] == 0) for k in (2, 3))
        if not poor or not good:
            break
        best = (0.0, None)
        for f in range(len(FEATURES)):
            own = [r for r in counts if r[0] == f]
            for step in sorted({r[1] for r in own}):
                for above in (True, False):
                    p, n = (sum(r[k] for r in own if (r[1] > step) == above) for k in (2, 3))
                    gain = p * (math.log2(p / (p + n)) - math.log2(poor / (poor + good))) if p else 0.0
                    best = max(best, (gain, Condition(f, above, step)), key=lambda x: x[0])
        if best[1] is None:
            break
        rule.append(best[1])
    return rule


def learn_rules(measures: DataFrame, labels: DataFrame, most_rules: int = 8, most_conditions: int = 3,
                least_precision: float = 0.95, least_rows: int = 3) -> list[list[tuple[str, bool, float]]]:
    """Sequential covering: rules that single out poor documents, as (feature, above, threshold).

    ``labels`` has doc_id and quality (0 poor, 1 good; null rows are left out).  A rule is grown
    on two thirds of the labelled documents that no earlier rule covers, cut back to the
    prefix that is best on the other third, and accepted only if it is right there at least
    ``least_precision`` of the time on ``least_rows`` poor documents.  All statistics are grouped
    counts over every labelled document.  Without labels there is no rule.
    """
    marked = labels.where("quality is not null").groupBy(F.col("doc_id").alias("labelled")).agg(F.min("quality").alias("quality"))
    known = measures.where("not base_failed").join(marked, F.col("doc_id") == F.col("labelled"))
    at = known.agg(*(F.percentile_approx(f, list(QUANTILES), 1000) for f in FEATURES)).first()
    if at[0] is None:
        return []
    limits = [sorted({float(x) for x in a}) for a in at]
    steps = F.array(*(_passed(f, a) for f, a in zip(FEATURES, limits, strict=True)))
    cells = stored(known.select(steps.alias("steps"), (F.col("quality") == 0).alias("poor"),
                                (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held"))
                   .groupBy("steps", "poor", "held").agg(F.count("*").alias("rows")), "labelled_cells")
    rules: list[list[Condition]] = []
    for _ in range(most_rules):
        rule = _grown(cells.where("not held"), most_conditions)
        if not rule:
            break
        cuts = [rule[:k] for k in range(1, len(rule) + 1)]
        sums = cells.where("held").agg(*(F.coalesce(F.sum(F.when(_all(c) & (F.col("poor") == poor), F.col("rows"))), F.lit(0))
                                         for c in cuts for poor in (True, False))).first()
        scored = [((p - n) / max(p + n, 1), -len(c), p, n) for c, p, n in zip(cuts, sums[::2], sums[1::2], strict=True)]
        _, size, p, n = max(scored)
        if p < least_rows or p < least_precision * (p + n):
            break
        rules.append(rule[:-size])
        cells = cells.where(~_all(rule[:-size]))
    # A threshold number counts the limits under a value: above step s means above limit s.
    return [[(FEATURES[c.feature], c.above, limits[c.feature][c.step] if c.step < len(limits[c.feature]) else math.inf) for c in rule]
            for rule in rules]


def verdict(rules: list[list[tuple[str, bool, float]]]) -> Column:
    """The decision list as one ordered conditional: false at the first rule that holds, else true."""
    decided = F.when(F.col("base_failed"), False)
    for rule in rules:
        held = F.lit(True)
        for feature, above, limit in rule:
            held = held & ((F.col(feature) > limit) if above else (F.col(feature) <= limit))
        decided = decided.when(held, False)
    return decided.otherwise(True)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures of every document and ``kept``: false if it fails the base or a learned rule."""
    measures = stored(text_measures(docs), "text_measures")
    return measures.withColumn("kept", verdict(learn_rules(measures, labels)))
