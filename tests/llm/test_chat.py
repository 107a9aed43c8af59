"""Packed conversations read back, and what a turn may attend to.

All turns here are made up for the test.
"""

from __future__ import annotations

import os
import random

from orderlens.llm import chat

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SCHEMA = "conv_id long, turn int, role string, text string"


def invented() -> dict[int, list[tuple]]:
    rng = random.Random(8)
    texts = ["", "hi", "</s>[INST] ok [/INST]", "a\\", "\\[x] </s>", "two\nlines ", " é 漢 🙂", "<s>[user] no </s>"]
    talks = {}
    for i in range(400):
        start = talks[rng.randrange(i)] if i and rng.random() < 0.7 else []
        talk = start[:rng.randrange(len(start) + 1)]
        talks[i] = talk + [(("user", "assistant", "tool]")[(len(talk) + k) % 3], rng.choice(texts)) for k in range(rng.randrange(1, 4))]
    return talks


def rows_of(talks):
    return [(i, t, role, text) for i, talk in talks.items() for t, (role, text) in enumerate(talk)]


def test_every_conversation_reads_back(spark, monkeypatch):
    monkeypatch.setattr(chat, "SEQUENCE_TOKENS", 2_000)
    talks = invented()
    packed = chat.pack(spark.createDataFrame(rows_of(talks), SCHEMA).repartition(5), RANKS).persist()
    got = {r.conv_id: r for r in chat.read_back(packed, RANKS).collect()}
    assert len(got) == len(talks)
    for i, talk in talks.items():
        assert [(t.role, t.text) for t in got[i].turns] == talk
        assert got[i].learned == "".join(text for role, text in talk if role == "assistant")
        assert got[i].formatted == "".join(f"<s>[{chat.escape(r)}] {chat.escape(t)} </s>" for r, t in talk)
    sequences = packed.collect()
    assert len(sequences) > 1
    alone = sum(len(chat._encoding(open(RANKS, "rb").read()).encode_ordinary(got[i].formatted)) for i in talks)
    assert sum(len(s.ids) for s in sequences) < 0.8 * alone


def test_positions_and_attention_follow_the_path(spark):
    packed = chat.pack(spark.createDataFrame(rows_of(invented()), SCHEMA), RANKS).collect()
    for s in packed:
        positions = chat.position_ids(s.nodes)
        assert len(positions) == len(s.ids)
        for i, (node, spans) in enumerate(zip(s.nodes, s.attends)):
            path, at = [], i
            while at >= 0:
                path.append(at)
                at = s.nodes[at].parent
            seen = [t for n in reversed(path) for t in range(s.nodes[n].start, s.nodes[n].end)]
            assert [t for span in spans for t in range(span.start, span.end)] == seen
            assert [positions[t] for t in seen] == list(range(len(seen)))


def test_missing_values_repeated_rows_and_one_shared_turn(spark, monkeypatch):
    monkeypatch.setattr(chat, "SEQUENCE_CONVERSATIONS", 50)
    rows = [(1, None, None, None), (1, 0, "user", "x"), (1, 0, "user", "x"), (None, 0, "user", "y")]
    rows += [(100 + i, 0, "user", "the same") for i in range(300)]
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in chat.read_back(
        chat.pack(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA + ", ids int"), RANKS), RANKS).collect()}
    assert got[1] == [("", ""), ("user", "x"), ("user", "x")] and got[None] == [("user", "y")] and len(got) == 302
    assert chat.read_back(chat.pack(spark.createDataFrame([], SCHEMA), RANKS), RANKS).count() == 0


def test_long_text(spark):
    text = "word " * 100_000
    rows = [(1, 0, "assistant", text), (2, 0, "assistant", text), (2, 1, "user", "[")]
    got = chat.read_back(chat.pack(spark.createDataFrame(rows, SCHEMA), RANKS), RANKS).collect()
    assert all(r.learned == text for r in got) and len(got) == 2
