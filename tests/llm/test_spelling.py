"""Near words against comparing all pairs, misspellings put in, and odd rows."""

from __future__ import annotations

import random
from collections import Counter
from zlib import crc32

import pytest

from orderlens.llm.spelling import GRAM_LENGTHS, count_words, entries, near_words, variants


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    return a != b and any(a[:i] + a[i + 1 - (len(b) > len(a)):] == b[:i] + b[i + 1:] for i in range(len(b)))


def invented(n: int) -> dict[str, int]:
    """Made up for the test: words of few letters, with many near each other."""
    rng = random.Random(7)
    stems = ["".join(rng.choices("abé", k=rng.randrange(5, 14))) for _ in range(n)]
    words = {}
    for stem in stems:
        words[stem] = rng.choice((3, 5, 8, 40, 41))
        at = rng.randrange(len(stem))
        words[stem[:at] + rng.choice(("", "a", "xy"[:1] + stem[at])) + stem[at + 1:]] = rng.choice((3, 4, 10))
    return words


@pytest.mark.parametrize("most_shared, most_broadcast", [(2, 1_000_000), (2, 0), (1000, 1_000_000)])
def test_all_pairs_are_found(spark, most_shared, most_broadcast):
    words = invented(150)
    expected = {(a, b) for a in words for b in words if a < b and one_edit(a, b)}
    frame = spark.createDataFrame(list(words.items()), "word string, n long")
    found = near_words(frame, most_shared, most_broadcast).collect()
    assert {(r.a, r.b) for r in found} == expected and len(found) == len(expected) > 100
    assert all((r.n_a, r.n_b) == (words[r.a], words[r.b]) for r in found)


def test_near_words_share_an_entry():
    """Whatever is frequent: the same surroundings give the same entries."""
    rng = random.Random(3)
    for _ in range(300):
        word = "".join(rng.choices("abc", k=rng.randrange(3, 12)))
        at = rng.randrange(len(word))
        other = word[:at] + rng.choice(("", "b", "c" + word[at])) + word[at + 1:]
        frequent = {g for g in {f"<{w}>"[i:i + n] for w in (word, other) for i in range(14) for n in GRAM_LENGTHS}
                    if crc32(g.encode()) % 3 and len(g) < 9}
        known = lambda w: {(i, n) for n in GRAM_LENGTHS for i in range(len(w) + 3 - n) if any(
            f"<{w}>"[i:i + n] == g for g in frequent)}
        closed = {(i, n) for i, n in known(word)}, {(i, n) for i, n in known(other)}
        assert set(entries(word, closed[0])[0]) & set(entries(other, closed[1])[0])


def test_forms_and_roots(spark):
    rows = [("colour", 40), ("color", 90), ("colours", 7), ("kolours", 3), ("alone", 5), ("twins", 9), ("twine", 9),
            ("straße", 20), ("strasse", 12), (None, 3)]
    found = {r.word: tuple(r)[1:] for r in variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert found == {"colour": ("color", "color", 40, 2, 90), "color": (None, "color", 90, 1, None),
                     "colours": ("colour", "color", 7, 2, 40), "kolours": ("colours", "color", 3, 1, 7),
                     "alone": (None, "alone", 5, 0, None), "twins": (None, "twins", 9, 1, None), "twine": (None, "twine", 9, 1, None),
                     "straße": (None, "straße", 20, 0, None), "strasse": (None, "strasse", 12, 0, None)}
    assert variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_are_counted_and_misspelt(spark):
    texts = [(i, "Größe ÉCLAIR x×y don't, Ünder中文word " * (i % 5)) for i in range(60)] + [(60, None), (61, ""), (61, " "), (None, "lone"), (62, "w " * 90_000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, n int")
    plain = {r.word: r.n for r in count_words(docs, typos=False).collect()}
    assert plain == {"größe": 120, "Éclair": 120, "x×y": 120, "don": 120, "t": 120, "Ünder": 120, "word": 120, "lone": 1, "w": 90_000}
    expected: Counter = Counter()
    for i, text in texts:
        for w in (text or "").replace("中文", " ").replace("'", " ").replace(",", " ").split():
            w = "".join(c.lower() if c.isascii() else c for c in w)
            h = crc32(f"{i}:{w}".encode())
            expected[w if h % 97 else w[:h % len(w)] + w[h % len(w) + 1:]] += 1
    expected.pop("", None)
    assert {r.word: r.n for r in count_words(docs).collect()} == expected
