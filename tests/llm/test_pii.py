"""Strict spans against plain patterns, and the learned detector on other forms.

All addresses and numbers here are made up for the test.
"""

from __future__ import annotations

import random
import re

import pytest

from orderlens.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_valid(kind, text):
    digits = [int(c) for c in text if "0" <= c <= "9"]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    found = [(kind, *m.span()) for kind, p in PLAIN.items() for m in re.finditer(p, text) if plain_valid(kind, m[0])]
    return sorted(found, key=lambda s: (s[1], list(PLAIN).index(s[0])))


def test_strict_spans_equal_plain_patterns():
    rng = random.Random(3)
    pieces = ["a", "b_c", "@", "@", ".", ".", "-", "+", "+", " ", "(", ")", "1", "22", "255", "256", "007", "0000", "é", "٣",
              "4111111111111111", "x.y@z.org", "10.0.0.1", "+49 (30) 123456"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 14)))
        assert [tuple(s) for s in pii.strict_spans(text)] == plain_spans(text), text


def invented(n: int):
    rng = random.Random(9)
    digits = lambda k: "".join(rng.choices("0123456789", k=k))
    for i in range(n):
        card = digits(15)
        card += next(c for c in "0123456789" if pii.luhn(card + c))
        piece = [f"mail ann{i}@mail{i % 9}.example.com", f"from 10.{i % 256}.3.{i % 200}", f"card {card}",
                 f"call +1 ({digits(3)}) 555-{digits(4)}", f"version 3.{i}", f"order {digits(9)}x", f"key=ab{digits(8)}f", "plain"][i % 8]
        yield i, f"Some words before {piece} and some after."


@pytest.fixture(scope="module")
def detector(spark):
    return pii.train(spark.createDataFrame(list(invented(1600)), "doc_id long, text string"))


def test_other_forms_are_found_and_clean_texts_left_alone(spark, detector):
    hidden = {1: "mail bob (at) mail3.example.com today", 2: "call (212) 555-0187 today"}
    clean = {3: "version 3.14 of 2021", 4: "key=ab12345678f", 5: None, 6: "", 7: "plain " * 50_000}
    rows = [(i, t, "x") for i, t in {**hidden, **clean}.items()] + [(6, "", "x")]
    got = pii.find(spark.createDataFrame(rows, "doc_id long, text string, spans string"), detector).collect()
    assert len(got) == len(rows)
    for r in got:
        assert not r.strict and bool(r.spans) == (r.doc_id in hidden), r


def test_other_forms_common_in_the_texts_learned_from(spark):
    """Half of the phone numbers and addresses learned from are in a looser form."""
    rng = random.Random(4)
    digits = lambda k: "".join(rng.choices("0123456789", k=k))
    loose = [(10_000 + i, f"Some words before {piece} and some after.") for i in range(200) for piece in (
        f"call ({digits(3)}) 555-{digits(4)}", f"mail ann{i} (at) mail{i % 9}.example.com")]
    loose = [(10_000 + i, text) for i, (_, text) in enumerate(loose)]
    docs = spark.createDataFrame(list(invented(1600)) + loose, "doc_id long, text string")
    got = {r.doc_id: [s.kind for s in r.spans] for r in pii.find(docs, pii.train(docs)).collect()}
    assert all(got[i] == ["phone" if "call" in text else "email"] for i, text in loose)
    assert not any(got[i] for i in range(1600) if i % 8 in (4, 5, 6, 7))


def test_numbers_side_by_side_are_found_one_by_one(detector):
    for text, wanted in {
        "paid by 4111/1111/1111/1111 12/26 today": [("card", "4111/1111/1111/1111")],
        "call (212) 555-0187 (212) 555-0188 today": [("phone", "(212) 555-0187"), ("phone", "(212) 555-0188")],
        "paid by 4111/1111/1111/1112 12/26 today": [],
    }.items():
        assert [(s.kind, text[s.start:s.end]) for s in pii.find_spans(text, detector)[1]] == wanted


def test_redaction(spark, detector):
    text = "Ask x.y@z.org or +49 (30) 1234567, é 10.0.0.1!"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "as it is")], "doc_id long, text string")
    cleaned = pii.redact(docs, detector)
    assert cleaned.schema == docs.schema
    assert {r.doc_id: r.text for r in cleaned.collect()} == {1: "Ask <EMAIL> or <PHONE>, é <IP>!", 2: None, 3: "as it is"}


def test_texts_full_of_numbers_give_a_bounded_number_of_examples(spark):
    """Made-up lists of addresses: each text alone holds more spans than are wanted."""
    lists = [(i, " ".join(f"10.{i}.{n}.7 user{n}@site{i}.example" for n in range(200))) for i in range(8)]
    docs = spark.createDataFrame(lists, "doc_id long, text string").repartition(4)
    every = [tuple(r) for r in pii.labelled_spans(docs).collect()]
    some = [tuple(r) for r in pii.labelled_spans(docs, most_examples=150).collect()]
    assert len(every) > 8 * 200 and len(some) == 150
    assert {y for _, y in some} == {0, 1} and set(map(str, some)) <= set(map(str, every))
    assert sorted(some) == sorted(tuple(r) for r in pii.labelled_spans(docs.repartition(2), most_examples=150).collect())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "no numbers"), (None, None)], "doc_id long, text string")
    assert pii.find(docs, pii.train(docs)).count() == 2
    assert pii.find(docs.limit(0), pii.train(docs.limit(0))).count() == 0


def test_very_long_runs_take_linear_time():
    for text in ("a" * 300_000 + " 1", "1" * 300_000, "a@" * 100_000, "1.1" * 60_000, "+1 " * 60_000, "(at)" * 50_000):
        pii.strict_spans(text)
        pii.candidates(text)
