"""Text statistics against a plain count, and what the rule learner finds."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlens.llm import quality
from orderlens.llm.jobs import quality_verdicts


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    covered = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_statistics_equal_a_plain_count(spark, sf_small):
    rng = random.Random(1)
    texts = [None, "", " \n ", "a", "a b", "a a a a", "a b c a b c", "x\x1cy\xa0z   \x85", "é € 漢 é € 漢 #*", "a\n\na\n a\na",
             "same line\n" * 4000] + ["".join(rng.choices(["a ", "b ", "c\n", "d\t", "#", "🙂 "], k=rng.randrange(120))) for _ in range(300)]
    texts += [r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r.doc_id: tuple(r[c] for c in quality.STATISTICS) for r in quality.with_statistics(docs).collect()}
    for i, text in enumerate(texts):
        assert got[i] == plain(text), text[:200]


def labelled(spark, n: int):
    """Made up for the test: junk has many symbols, or short words with capitals."""
    rng = random.Random(2)
    rows = []
    for i in range(n):
        r = {name: rng.random() for name in quality.RATES}
        junk = r["symbol_rate"] > 0.8 or (r["word_length"] < 0.3 and r["capital_rate"] > 0.6)
        rows.append((*r.values(), int(not junk)))
    return spark.createDataFrame(rows, ", ".join(f"{r} double" for r in quality.RATES) + ", good int")


def test_rules_find_both_kinds_of_junk(spark):
    rules = quality.learn(labelled(spark, 3000))
    test = labelled(spark, 3000).withColumn("kept", quality.verdict(rules))
    right = test.where((F.col("good") == 1) == F.col("kept")).count()
    assert len(rules) >= 2 and right > 0.93 * 3000
    assert {c.rate for rule in rules for c in rule} >= {"symbol_rate", "word_length", "capital_rate"}


@pytest.mark.parametrize("condition", ["good = 1", "good = 0 AND good = 1"])
def test_no_junk_no_rules(spark, condition):
    rows = labelled(spark, 200)
    assert quality.learn(rows.where(condition)) == []
    assert rows.where(quality.verdict([])).count() == 200


def test_plan_has_no_python(spark, sf_small):
    plan = quality_verdicts(spark, sf_small)._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_query_keeps_good_documents(spark, sf_medium):
    rows = quality_verdicts(spark, sf_medium).join(spark.read.parquet(f"{sf_medium}/labels.parquet"), "doc_id").collect()
    assert not any(r.kept and r.base_failed for r in rows)
    fine = [r for r in rows if not r.base_failed]
    assert sum(r.kept == (r.quality == 1) for r in fine) > 0.95 * len(fine)
