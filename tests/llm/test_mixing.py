"""Targets, flow and selection of the source mix."""

from __future__ import annotations

import itertools
import re

import pytest

from orderlens.llm.jobs import source_mix, source_weights
from orderlens.llm.mixing import capped_shares, cheapest_flow, choose, mix, take_mix


def test_shares_stop_at_the_cap():
    sizes = {"a": 10, "b": 1000, "c": 500, "d": 0}
    target = capped_shares(sizes, {"a": 5, "b": 2, "c": 1, "d": 5}, 3)
    assert target["a"] == 30 and target["d"] == 0
    assert target["b"] == pytest.approx(2 * target["c"])
    assert sum(target.values()) == pytest.approx(1510)


def test_flow_has_least_repeats():
    """Against trying every split of three patterns over two sources."""
    patterns = {("a",): 4, ("b",): 3, ("a", "b"): 2}
    quotas = {"a": 7, "b": 5}
    got = cheapest_flow(patterns, quotas, 3)
    cost = lambda taken: sum(max(0, taken[p] - k * n) for p, n in patterns.items() for k in (1, 2))
    best = None
    for a, b, both in itertools.product(range(13), range(10), range(7)):
        if a + b + both == 12 and a <= 7 and b <= 5:
            now = cost({("a",): a, ("b",): b, ("a", "b"): both})
            best = now if best is None else min(best, now)
    assert sum(got.values()) == 12 and cost(got) == best


def test_choose_comes_near():
    sizes = [900, 50, 430, 77, 610]
    sums = [sum(c) for n in range(6) for c in itertools.combinations(sizes, n)]
    for want in (0, 130, 500, 1200, 2067):
        got = sum(sizes[i] for i in choose(sizes, 0, 2067, want))
        assert abs(got - want) <= min(abs(s - want) for s in sums) + 5


def check(rows, texts, slack):
    """Totals against the definition, source by source."""
    word = re.compile(r"[^\x20\x09-\x0D]+")
    sizes = {k: len(word.findall(t or "")) for k, (t, _) in texts.items()}
    names = sorted({s for _, s in texts.values()}, key=lambda s: (s is None, s or ""))
    total = {s: sum(sizes[k] for k in texts if texts[k][1] == s) for s in names}
    target = capped_shares(total, dict(zip(names, source_weights(names))), 3)
    taken = dict.fromkeys(names, 0)
    for r in rows:
        source = texts[r.doc_id][1]
        assert (r.size, r.source_size) == (sizes[r.doc_id], total[source])
        assert r.target == pytest.approx(target[source]) and 0 <= r.taken <= 3 * r.size
        taken[source] += r.taken
    assert len(rows) == len(texts)
    for s in names:
        assert abs(taken[s] - target[s]) <= slack * max(total[s], 100), s


def test_every_source_meets_its_target(spark, sf_medium, sf_small, odd_dir):
    for folder, slack in ((sf_medium, 0.01), (sf_small, 0.12), (odd_dir, 0.01)):
        texts = {r.doc_id: (r.text, r.source) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        first = source_mix(spark, folder).collect()
        check(first, texts, slack)
    assert sorted(source_mix(spark, folder).collect()) == sorted(first)


def test_overlapping_sources_and_odd_rows(spark):
    rows = [(i, "w " * (i % 7), ["a", "b"] if i % 3 == 0 else ["a"], "x") for i in range(60)]
    rows += [(None, "one two", ["b"], "y"), (61, None, ["b", None], None), (61, None, ["b", None], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sources array<string>, size string")
    got = mix(docs, "sources", lambda names: [1] * len(names)).collect()
    assert len(got) == len(rows) and all(0 <= r.copies <= 3 for r in got)
    mixed = take_mix(docs, "sources", lambda names: [1] * len(names))
    assert mixed.columns == docs.columns
    assert mix(docs.limit(0), "sources", lambda names: []).count() == 0
