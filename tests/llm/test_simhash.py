"""Fingerprints against a plain count, groups against comparing every pair."""

from __future__ import annotations

import random

import xxhash

from orderlens.llm.graph import components
from orderlens.llm.simhash import close_links, drop_near_copies, fingerprint, near_copies


def plain_fingerprint(text, shingle):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return "0" * 16
    shingles = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    bits = [2 * sum(h >> b & 1 for h in hashes) > len(hashes) for b in range(64)]
    return f"{sum(1 << b for b in range(64) if bits[b]):016x}"


def plain_groups(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if root[b] < root[a] and linked(a, b):
                    root[a], changed = root[b], True
    return root


def test_groups_equal_comparing_every_pair(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    base = [rng.choices(words, k=n) for n in (3, 40, 200, 900)]
    texts = [None, "", "  ", "One", "one two", "ÀB c\x1cd e\xa0f g"]
    for words_of in base:
        for _ in range(8):
            copy = list(words_of)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts += [" ".join(copy), "\n".join(copy).upper()]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, print string, component_id int")
    got = {r.doc_id: r for r in near_copies(docs).collect()}
    prints = {i: plain_fingerprint(t, 3) for i, t in enumerate(texts)}
    assert {i: r.fingerprint for i, r in got.items()} == prints
    close = lambda a, b: (int(prints[a], 16) ^ int(prints[b], 16)).bit_count() <= 2
    groups = plain_groups(range(len(texts)), close)
    assert {i: r.component_id for i, r in got.items()} == groups
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_links_connect_dense_lists(spark):
    """Fingerprints in a chain of single-bit steps, and a full list of one byte."""
    chain = [(1 << i) - 1 for i in range(0, 63, 2)]
    byte = [(7 << 40) + (b << 16) for b in range(256)]
    prints = spark.createDataFrame([(p,) for p in chain + byte], "print long")
    found = {r.node: r.root for r in components(close_links(prints, 2)).collect()}
    assert all(found.get(p, p) == chain[0] for p in chain)
    assert {found.get(p, p) for p in byte} == {byte[0]}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201), (201, 201)], "a long, b long")
    found = {r.node: r.root for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 101)}, 201: 200}


def test_missing_keys_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (2, "a b c d")], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in near_copies(docs).collect()} == {(None, 2), (4, 2), (2, 2)}
    assert sorted(str(r.doc_id) for r in drop_near_copies(docs).collect()) == ["2", "None"]
    assert near_copies(docs.where("doc_id > 9")).count() == 0


def test_fingerprint_of_a_very_long_text():
    text = "x y z " * 60_000
    assert f"{fingerprint(text, 3) & (1 << 64) - 1:016x}" == plain_fingerprint(text, 3)
