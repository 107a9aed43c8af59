"""Quality rules learned from labelled texts, as ordered conditions on text statistics.

Sequential covering: a rule is grown condition by condition until it covers
junk only, pruned on examples kept apart, and the texts it covers are set
aside before the next one.  The list becomes one Spark conditional expression.
Statistics, training counts and verdicts are all DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.session import checkpoint_dir

SPACES = "\t\n\x0b\x0c\r "
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 3
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Rates that rules may use, so that they do not depend on a text's length.
RATES = {
    "symbol_rate": "n_symbols / greatest(word_chars, 1)",
    "repeat_rate": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_rate": "n_dup_lines / greatest(n_lines, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "capital_rate": "n_capitals / greatest(word_chars, 1)",
    "digit_rate": "n_digits / greatest(word_chars, 1)",
    "mark_rate": "n_marks / greatest(word_chars, 1)",
    "line_length": "n_words / greatest(n_lines, 1)",
}


class Condition(NamedTuple):
    rate: str
    above: bool
    limit: float

    def column(self) -> Column:
        return F.col(self.rate) > self.limit if self.above else F.col(self.rate) <= self.limit


Rule = tuple[Condition, ...]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def whole(a: Column, b: Column) -> Column:
    """Integer division."""
    return F.call_function("div", a, b)


def without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def repeated_words(words: Column) -> Column:
    """Words inside any run of WINDOW words that occurs at least twice.

    Every run's hash and position share one number, so sorting brings equal
    runs together; neighbours are then compared word by word.
    """
    n = F.size(words).cast("bigint")
    run = lambda at: F.slice(words, at.cast("int") + 1, WINDOW)

    def key(word: Column, i: Column) -> Column:
        hashed = F.xxhash64(word, *[F.get(words, i + k) for k in range(1, WINDOW)])
        return F.pmod(hashed, whole(F.lit(1 << 62), n)) * n + i

    def covered(keys: Column) -> Column:
        def equal(a: Column, b: Column) -> Column:
            close = whole(a, n) == whole(b, n)
            return F.when(close, run(a % n) == run(b % n)).otherwise(False)
        twice = F.filter(keys, lambda k, i: F.coalesce(equal(k, F.get(keys, i + 1)), F.lit(False))
                         | F.coalesce(equal(k, F.get(keys, i - 1)), F.lit(False)))
        return let(F.sort_array(F.transform(twice, lambda k: k % n)), lambda at: F.aggregate(
            F.transform(at, lambda p, i: F.least(F.lit(WINDOW).cast("bigint"), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)))),
            F.lit(0).cast("bigint"), lambda total, x: total + x))

    runs = F.transform(F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))), key)
    return let(F.sort_array(runs), covered)


def with_statistics(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, the counts in STATISTICS and the rates in RATES of every row; a null text is empty."""
    value = F.coalesce(F.col("text"), F.lit(""))
    count = lambda c, name: c.cast("bigint").alias(name)
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(WORD))
    in_words = let(F.regexp_extract_all(value, F.lit(f"({WORD})")), lambda w: F.struct(
        count(F.size(w), "n_words"), count(repeated_words(w), "n_repeat_words")))
    in_lines = let(lines, lambda x: F.struct(
        count(F.size(x), "n_lines"), count(F.size(x) - F.size(F.array_distinct(x)), "n_dup_lines")))
    counted = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).select(
        F.col("key"), in_words.alias("in_words"), in_lines.alias("in_lines"),
        count(F.length(without(value, SPACES)), "word_chars"),
        count(F.length(value) - F.length(without(value, SYMBOLS)), "n_symbols"),
        count(F.regexp_count(value, F.lit(r"\p{Lu}")), "n_capitals"),
        count(F.regexp_count(value, F.lit(r"[0-9]")), "n_digits"),
        count(F.length(value) - F.length(without(value, "!?")), "n_marks"))
    return counted.select("*", "in_words.*", "in_lines.*").selectExpr(
        f"key AS `{key}`", *STATISTICS, *[f"{formula} AS {name}" for name, formula in RATES.items()])


def learn(labelled: DataFrame, cuts: int = 24, precision: float = 0.95, most_rules: int = 12) -> list[Rule]:
    """Rules that cover junk, in order, from the RATES and ``good`` (1 or 0) of labelled texts.

    Limits are quantiles of each rate.  Texts are counted by the limits they
    lie between, so the driver sees at most one row per labelled text; the
    caller bounds those.  Without both sorts of labels there are no rules.
    """
    checkpoint_dir(labelled.sparkSession)
    rows = labelled.where("good IS NOT NULL").checkpoint()
    steps = [i / cuts for i in range(cuts)] + [0.98, 0.995]
    limits = rows.agg(*[F.percentile_approx(r, steps, 10_000).alias(r) for r in RATES]).first().asDict()
    limits = {r: sorted(set(v or [])) for r, v in limits.items()}
    place = [sum((F.col(r) > v).cast("int") for v in limits[r]).alias(r) if limits[r] else F.lit(0).alias(r) for r in RATES]
    apart = (F.pmod(F.xxhash64(*RATES), F.lit(3)) == 0).alias("apart")
    cells = rows.select(*place, "good", apart).groupBy(*RATES, "good", "apart").count().collect()
    if not cells:
        return []
    table = np.array([[c[r] for r in RATES] for c in cells])
    junk = np.array([c["good"] == 0 for c in cells])
    apart = np.array([c["apart"] for c in cells])
    weight = np.array([c["count"] for c in cells], float)
    options = {Condition(r, above, v): (table[:, i] > j) == above
               for i, r in enumerate(RATES) for j, v in enumerate(limits[r]) for above in (True, False)}

    def counts(covered: np.ndarray) -> tuple[float, float]:
        return weight[covered & junk].sum(), weight[covered & ~junk].sum()

    rules: list[Rule] = []
    left = np.ones(len(table), bool)
    while len(rules) < most_rules:
        rule = _prune(_grow(options, left & ~apart, counts), options, left & apart, counts)
        covered = _covered(rule, options, left)
        bad, good = counts(covered & apart)
        if not rule or bad < 3 or bad < precision * (bad + good):
            return rules
        rules.append(rule)
        left &= ~covered
    return rules


def _covered(rule: Rule, options: dict, within: np.ndarray) -> np.ndarray:
    for condition in rule:
        within = within & options[condition]
    return within


def _grow(options: dict, within: np.ndarray, counts: Callable) -> Rule:
    """Add the condition with the greatest information gain until no good text is covered."""
    rule: Rule = ()
    purity = lambda bad, good: np.log2(max(bad, 1e-9) / max(bad + good, 1e-9))
    while True:
        bad, good = counts(within)
        if not bad or not good or len(rule) == 4:
            return rule
        def gain(condition):
            b, g = counts(within & options[condition])
            return b * (purity(b, g) - purity(bad, good)) if b else 0.0
        best = max(options, key=gain)
        if gain(best) <= 1e-9:
            return rule
        rule += (best,)
        within = within & options[best]


def _prune(rule: Rule, options: dict, within: np.ndarray, counts: Callable) -> Rule:
    """Drop last conditions while that covers more junk than good texts kept apart."""
    def worth(n):
        bad, good = counts(_covered(rule[:n], options, within))
        return (bad - good) / (bad + good) if bad + good else -1.0
    return rule[:max(range(1, len(rule) + 1), key=lambda n: (worth(n), -n))] if rule else rule


def verdict(rules: list[Rule]) -> Column:
    """False where a rule covers the text, checked in order; else true."""
    found = F.lit(True)
    for rule in reversed(rules):
        covers = rule[0].column()
        for condition in rule[1:]:
            covers &= condition.column()
        found = F.when(covers, F.lit(False)).otherwise(found)
    return found
