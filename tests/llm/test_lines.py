"""Repeated lines against a plain recount, and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from orderlens.llm.lines import drop_repeated_lines

SCHEMA = "doc_id long, text string, position int, lost string"


def result(df):
    return sorted((r.doc_id is None, r.doc_id or 0, r.text, r.n_lines, r.n_dropped) for r in df.collect())


def test_matches_a_plain_recount(spark):
    rng = random.Random(5)
    known = ["All rights reserved.", "short", " \tALL rights reserved.\r", "Ärger mit Zeilen", "ärger mit Zeilen", "", "1234567890"]
    texts = [(i, "\n".join(rng.choice(known + [f"only in text {rng.randrange(60)}"]) for _ in range(rng.randrange(1, 9))))
             for i in range(80)]
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\r"))
    holders: dict[str, set] = {}
    for i, text in texts:
        for line in text.split("\n"):
            holders.setdefault(key(line), set()).add(i)
    for least in (2, 5):
        expected = []
        for i, text in texts:
            lines = text.split("\n")
            kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < least or min(holders[key(x)]) == i]
            expected.append((False, i, "\n".join(kept), len(lines), len(lines) - len(kept)))
        docs = spark.createDataFrame([(i, t, 0, "x") for i, t in texts], SCHEMA).repartition(5)
        assert result(drop_repeated_lines(docs, least_documents=least)) == sorted(expected)


def test_odd_rows(spark):
    shared = "this line is shared"
    rows = [(1, None), (2, ""), (3, shared), (3, shared), (3, f"mine\n{shared}\n"), (4, f"{shared}\n{shared}\nown"),
            (None, shared), (5, "\n".join(f"line number {i}" for i in range(60_000)))]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], SCHEMA)
    found = result(drop_repeated_lines(docs))
    assert found == [(False, 1, "", 1, 0), (False, 2, "", 1, 0), (False, 3, f"mine\n{shared}\n", 3, 0), (False, 3, shared, 1, 0),
                     (False, 3, shared, 1, 0), (False, 4, "own", 3, 2), (False, 5, rows[-1][1], 60_000, 0), (True, 0, shared, 1, 0)]
    assert drop_repeated_lines(docs.where(F.lit(False))).count() == 0
