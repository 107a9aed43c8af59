"""Filter interactions against a plain recount, whatever order the documents arrive in."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa

from orderlens.llm.audit import count_cells, failed_filters, interactions

SCHEMA = "doc_id long, text string, lang string, part string, cell int"
LABELS = "doc_id long, quality int, toxic int"


def failed(text: str) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = (len(words) < 100, 100 * len(set(words)) < 80 * len(words),
             100 * len(re.findall("[A-Z]", text)) > 10 * len(text), re.search("[#$%&*|]", text))
    return "".join(letter for letter, f in zip("ABCD", fails) if f)


def recount(rows: list, labels: dict) -> dict:
    first: dict = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    judged = [(lang or "", failed(text or "") + "E" * (i is not None and first[text or ""] < i), *labels.get(i, (0, 0)))
              for i, text, lang in rows]
    found, removed = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {j[0] for j in judged}:
            own = [j for j in judged if j[0] == part]
            for step, letter in enumerate(order):
                left = [j for j in own if not set(order[:step]) & set(j[1])]
                gone = [j for j in left if letter in j[1]]
                removed[part, letter] += len(gone)
                found[part, order, step + 1] = [len(left) - len(gone), len(gone), sum(letter in j[1] for j in own) - len(gone),
                                                sum(j[1] == letter for j in own), sum(j[2] == 1 for j in gone), sum(j[3] == 1 for j in gone)]
    return {k: (*v, removed[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def audited(spark, folder, batches: list, labels: dict) -> dict:
    for n, rows in enumerate(batches):
        frame = spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA)
        frame.coalesce(1).write.parquet(f"{folder}/docs/{n}")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] * 2, LABELS)
    stream = (spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1)
              .parquet(f"{folder}/docs"))
    cells = count_cells(stream, marks, f"{folder}/state", buckets=2)
    return {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in interactions(cells).collect()}


def test_smaller_ids_that_come_later_take_counts_back(spark, tmp_path):
    rng = random.Random(2)
    texts = [None, "", "one # two", "SHOUT " * 150, " ".join(f"w{i}" for i in range(30_000)), *(
        " ".join(f"w{rng.randrange(most)}" for _ in range(120)) for most in (20, 10_000))]
    rows = [(i, rng.choice(texts), rng.choice(("en", "de", None))) for i in range(90)]
    rows += [rows[5], rows[5], (None, "one # two", "en"), (None, None, "en")]
    rng.shuffle(rows)
    labels = {i: (rng.choice((0, 1, None)), rng.choice((0, 1))) for i in range(0, 90, 2)}
    found = audited(spark, str(tmp_path), [rows[:40], rows[40:70], rows[70:]], labels)
    assert found == recount(rows, labels) and len(found) == 3 * 600


def test_no_documents(spark, tmp_path):
    assert audited(spark, str(tmp_path), [[]], {}) == {}


def test_limits_of_the_filters():
    different = " ".join(f"w{i}" for i in range(80))
    texts = [different + " w1" * 20, different + " w1" * 21, " ".join(f"w{i}" for i in range(99)), "", "Abcdefghij", "ABcdefghij"]
    assert failed_filters(pa.array(texts)).tolist() == [0, 2, 1, 1, 1, 5]
