"""Conversations as training sequences in which shared turns occur once.

Sorted by their turns, conversations that begin alike are neighbours and form a
prefix tree in depth-first order.  A sequence holds the tokens of each turn of
the tree once.  A turn's positions go on from its parent's, and it attends to
its ancestors' stretches and itself alone, so every conversation reads as if it
stood by itself.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A sequence ends before the conversation that would take it over either number.
SEQUENCE_TOKENS = 32_768
SEQUENCE_CONVERSATIONS = 4_096
# How the byte-level vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A turn is "<s>[role] text </s>"; inside role and text a backslash stands before these.
CONTROL = re.compile(r"([\\<\[\]])")
TURN = re.compile(r"<s>\[((?:[^\\\]]|\\.)*)\] (.*?) </s>", re.DOTALL)
SEQUENCE = ("ids array<int>, nodes array<struct<parent: int, start: int, text_start: int, text_end: int, "
            "end: int, position: int, learned: boolean>>, attends array<array<struct<start: int, end: int>>>, leaves array<struct<conversation: bigint, node: int>>")


def escape(text: str) -> str:
    return CONTROL.sub(r"\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("turns", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


class Sequence:
    """One sequence while it is built."""

    def __init__(self):
        self.ids, self.nodes, self.attends, self.leaves, self.path = [], [], [], [], []

    def shared(self, turns: list[tuple]) -> int:
        """How many first turns the last conversation has in common with this one."""
        n = 0
        while n < min(len(turns), len(self.path)) and self.path[n][0] == turns[n]:
            n += 1
        return n

    def add(self, conversation, turns: list[tuple], parts: list[tuple]) -> None:
        """Add a conversation; ``parts`` are the encoded turns that are not shared."""
        self.path = self.path[:len(turns) - len(parts)]
        for turn, (head, text, tail) in zip(turns[len(self.path):], parts):
            parent = self.path[-1][1] if self.path else -1
            start = len(self.ids)
            self.ids += head + text + tail
            above, position = [], 0
            if parent >= 0:
                node = self.nodes[parent]
                above = self.attends[parent]
                position = node["position"] + node["end"] - node["start"]
            own = {"start": start, "end": len(self.ids)}
            if above and above[-1]["end"] == start:
                above, own = above[:-1], {"start": above[-1]["start"], "end": len(self.ids)}
            self.attends.append([*above, own])
            self.path.append((turn, len(self.nodes)))
            self.nodes.append({"parent": parent, "start": start, "text_start": start + len(head),
                               "text_end": start + len(head) + len(text), "end": len(self.ids),
                               "position": position, "learned": turn[0] == "assistant"})
        self.leaves.append({"conversation": conversation, "node": self.path[-1][1]})


def pack(turns: DataFrame, ranks_path: str, conversation: str = "conv_id", turn: str = "turn",
         role: str = "role", text: str = "text") -> DataFrame:
    """Format and encode all conversations.

    A conversation's rows are ordered by turn (null first), then role and text;
    repeated rows are turns like any other, and null roles and texts are empty.
    Returns one row per sequence: ``ids``; ``nodes``, the turns in the order of
    their tokens, with the first ``position`` id and whether the text between
    ``text_start`` and ``text_end`` is ``learned``; ``attends``, the stretches
    each turn attends to, itself last; ``leaves``, each conversation's last turn.
    One conversation has to fit in a task; many that begin alike do not.
    """
    with open(ranks_path, "rb") as file:
        ranks = turns.sparkSession.sparkContext.broadcast(file.read())
    empty = lambda name: F.coalesce(F.col(name), F.lit(""))
    whole = (turns.select(F.col(conversation).cast("bigint").alias("conversation"),
                          F.struct(F.col(turn).alias("turn"), empty(role).alias("role"), empty(text).alias("text")).alias("said"))
             .groupBy("conversation").agg(F.sort_array(F.collect_list("said")).alias("turns"))
             .withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(ranks.value).encode_ordinary
        now = Sequence()
        for batch in batches:
            for key, said in zip(batch.column("conversation"), batch.column("turns")):
                said = [(t["role"], t["text"]) for t in said.as_py()]
                parts = [(encode(f"<s>[{escape(r)}] "), encode(escape(t)), encode(" </s>")) for r, t in said[now.shared(said):]]
                if now.leaves and (len(now.ids) + sum(map(len, sum(parts, ()))) > SEQUENCE_TOKENS
                                   or len(now.leaves) == SEQUENCE_CONVERSATIONS):
                    yield _record(now)
                    shared, now = len(said) - len(parts), Sequence()
                    parts = [(encode(f"<s>[{escape(r)}] "), encode(escape(t)), encode(" </s>")) for r, t in said[:shared]] + parts
                now.add(key.as_py(), said, parts)
        if now.leaves:
            yield _record(now)

    return (whole.repartitionByRange("path", "conversation").sortWithinPartitions("path", "conversation")
            .select("conversation", "turns").mapInArrow(build, SEQUENCE))


def _record(sequence: Sequence) -> pa.RecordBatch:
    i = pa.int32()
    node = pa.struct([(n, pa.bool_() if n == "learned" else i) for n in
                      ("parent", "start", "text_start", "text_end", "end", "position", "learned")])
    return pa.record_batch({
        "ids": pa.array([sequence.ids], pa.list_(i)), "nodes": pa.array([sequence.nodes], pa.list_(node)),
        "attends": pa.array([sequence.attends], pa.list_(pa.list_(pa.struct([("start", i), ("end", i)])))),
        "leaves": pa.array([sequence.leaves], pa.list_(pa.struct([("conversation", pa.int64()), ("node", i)])))})


def read_back(sequences: DataFrame, ranks_path: str, conversation: str = "conv_id") -> DataFrame:
    """Every conversation as its last turn sees it: ``turns`` (role and text),
    ``learned`` (the text under the loss mask) and ``formatted``."""
    with open(ranks_path, "rb") as file:
        ranks = sequences.sparkSession.sparkContext.broadcast(file.read())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _encoding(ranks.value).decode
        for batch in batches:
            for ids, nodes, attends, leaves in zip(*(batch.column(c) for c in ("ids", "nodes", "attends", "leaves"))):
                ids, nodes, attends = ids.values.to_numpy(), nodes.as_py(), attends.as_py()
                learned = [unescape(decode(ids[n["text_start"]:n["text_end"]].tolist())) if n["learned"] else "" for n in nodes]
                rows = []
                for leaf in leaves.as_py():
                    at, path = leaf["node"], []
                    while at >= 0:
                        path.append(learned[at])
                        at = nodes[at]["parent"]
                    seen = decode([i for s in attends[leaf["node"]] for i in ids[s["start"]:s["end"]].tolist()])
                    rows.append((leaf["conversation"], [{"role": unescape(r), "text": unescape(t)} for r, t in TURN.findall(seen)],
                                 "".join(reversed(path)), seen))
                    if len(rows) == 256:
                        yield _read_record(rows)
                        rows = []
                if rows:
                    yield _read_record(rows)

    return (sequences.mapInArrow(read, "key bigint, turns array<struct<role: string, text: string>>, learned string, formatted string")
            .withColumnRenamed("key", conversation))


def _read_record(rows: list[tuple]) -> pa.RecordBatch:
    key, turns, learned, formatted = zip(*rows)
    said = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    return pa.record_batch({"key": pa.array(key, pa.int64()), "turns": pa.array(turns, said),
                            "learned": pa.array(learned, pa.string()), "formatted": pa.array(formatted, pa.string())})


def position_ids(nodes: list) -> list[int]:
    """The position of every token of a sequence."""
    return [n["position"] + i for n in nodes for i in range(n["end"] - n["start"])]


def transcript(turns: Column) -> Column:
    """Role and text of each turn, a line end after both."""
    return F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
