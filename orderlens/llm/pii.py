"""Personal data in texts: strict formats, and looser ones that a learned model confirms.

Four kinds have a strict format that always counts.  Generators with high
recall also propose looser spans, which may overlap: numbers without a country
code, other separators, spelled-out at signs.  Boosted trees judge those by
their format and context; thresholds calibrated on examples kept apart decide.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.ragged import slices

KINDS = ("email", "ip", "card", "phone")
# Characters before an at sign that belong to the address.
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Looser forms: any at sign or its spelling in brackets, and digits in groups.
LOOSE_EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[\w-]{1,63}+(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]{1,63}+){0,4}")
DIGITS, BETWEEN = re.compile(r"[0-9]++"), re.compile(r"[\x20()./-]{1,3}")
AT, DOT = re.compile(r"@|\(at\)|\[at\]"), re.compile(r"\.|\(dot\)|\[dot\]")
DATE = re.compile(r"(?:[0-9]{1,2}[./-]){2}(?:1[5-9]|20)[0-9]{2}|(?:1[5-9]|20)[0-9]{2}(?:[./-][0-9]{1,2}){2}")
# Words whose number is not a phone number.
NAMED = re.compile(r"\b(?:version|isbn|order|invoice)[ :#]{0,3}(?:(?:no\.|number)[ :#]{0,3})?$", re.IGNORECASE)
WORD = re.compile(r"\w", re.ASCII)
# Texts without any of these hold no candidate.
TRACE = r"[0-9@]|\(at\)|\[at\]"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class Detector(NamedTuple):
    """Trees of one split per level: the features, their limits and the leaf values."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    thresholds: dict[str, float]

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for features, limits, leaves in self.trees:
            total += leaves[((rows[:, features] > limits) @ (1 << np.arange(len(features))))]
        return 1 / (1 + np.exp(-total))


def luhn(digits: str) -> bool:
    """The check digit of card numbers."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def strict_spans(text: str) -> list[Span]:
    """Spans in a strict format, by start and then kind; each kind is matched from
    the left without overlaps, and a match that fails its check is dropped whole."""
    found = []
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at - len(part := text[end:at]) + len(part.rstrip(LOCAL))
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append(Span("email", start, end))
        at = text.find("@", max(at + 1, end))
    for kind, pattern, valid in (
            ("ip", IP, lambda s: all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in s.split("."))),
            ("card", CARD, lambda s: 12 <= len(d := digits_of(s)) <= 19 and luhn(d)),
            ("phone", PHONE, lambda s: 9 <= len(digits_of(s)) <= 15)):
        found += [Span(kind, *m.span()) for m in pattern.finditer(text) if valid(m[0])]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def digits_of(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def candidates(text: str) -> list[Span]:
    """Spans that may be personal data, overlaps included: of numbers written side by
    side, every stretch of whole groups with as many digits as a kind can have."""
    found = [Span("email", *m.span()) for m in LOOSE_EMAIL.finditer(text)]
    groups = [m.span() for m in DIGITS.finditer(text)]
    joined = [bool(BETWEEN.fullmatch(text, end, start)) for (_, end), (start, _) in zip(groups, groups[1:])] + [False]
    for i, (start, _) in enumerate(groups):
        start -= text[max(0, start - 1):start] == "("
        start -= text[max(0, start - 1):start] == "+"
        n = 0
        for j in range(i, len(groups)):
            end = groups[j][1]
            n += end - groups[j][0]
            if n > 19:
                break
            found += [Span(kind, start, end) for kind, least, most in (("ip", 4, 12), ("card", 12, 19), ("phone", 7, 15))
                      if least <= n <= most and (kind != "ip" or text.count(".", start, end) == 3)]
            if not joined[j]:
                break
    return found


def _beside(text: str, span: Span) -> tuple[int, int]:
    """How many characters part a span from digits before and after it; 4 if more than 3."""
    before, after = text[max(0, span.start - 4):span.start], text[span.end:span.end + 4]
    return (next((i for i, c in enumerate(reversed(before)) if c in "0123456789"), 4),
            next((i for i, c in enumerate(after) if c in "0123456789"), 4))


def describe(text: str, span: Span) -> list[float]:
    """Format of a span and what stands around it."""
    inside = text[span.start:span.end]
    before, after = text[max(0, span.start - 1):span.start], text[span.end:span.end + 1]
    groups = re.findall(r"[0-9]+", inside)
    digits = "".join(groups)
    around = text[max(0, span.start - 24):span.start].lower()
    return [
        KINDS.index(span.kind), len(inside), len(digits), len(groups),
        max(map(len, groups), default=0), min(map(len, groups), default=0), len(groups[-1]) if groups else 0,
        inside.startswith("+"), inside.count("("), inside.count("."), inside.count("-"), inside.count(" "),
        inside.count("/"), bool(digits) and luhn(digits), max((int(g[:9]) for g in groups), default=0) <= 255,
        inside.count("(") - inside.count(")"), *_beside(text, span),
        len(DOT.split(inside)[-1]) if span.kind == "email" else 0,
        len(DOT.split(AT.split(inside)[-1])) if span.kind == "email" else 0, bool(DATE.fullmatch(inside)),
        "@" in inside or "at" in inside.lower(), before.isalnum(), after.isalnum(), before in ("=", '"', "_", "#", "/"),
        bool(re.search(r"tel|phone|call|fax|mail|contact|card|address", around)),
        bool(re.search(r"version|token|password|key|isbn|order|no\.", around)),
    ]


def _placed(text: str, span: Span, forms: list[str]) -> list[tuple[str, Span]]:
    """The text around a span with each of the forms in its place."""
    start = min(40, span.start)
    return [(text[span.start - start:span.start] + form + text[span.end:span.end + 40],
             Span(span.kind, start, start + len(form))) for form in forms]


def rewritten(text: str, span: Span) -> list[tuple[str, Span]]:
    """The text with a strict span in other forms people write it in."""
    inside = text[span.start:span.end]
    if span.kind == "email":
        name, domain = inside.split("@", 1)
        return _placed(text, span, [f"{name} (at) {domain}", f"{name} (at) {'.'.join(domain.split('.')[-2:])}"] + [
            f"{name}{gap}[at]{gap}{domain.replace('.', f'{gap}[dot]{gap}')}" for gap in ("", " ")])
    if span.kind == "card":
        return _placed(text, span, [re.sub(r"(.{4})(?=.)", rf"\1{mark}", digits_of(inside)) for mark in "./"])
    if span.kind == "phone":
        national = re.sub(r"^\+[0-9]+[ .-]?", "", inside)
        forms = [national, *(re.sub(r"[ ().-]+", mark, national).strip(mark) for mark in ".- "),
                 re.sub(r"[ ().-]+", ".", inside).strip("+.")]
        return _placed(text, span, [f for f in dict.fromkeys(forms) if len(digits_of(f)) >= 7])
    return []


def resembling(text: str, span: Span) -> list[tuple[str, Span]]:
    """The text with something that only looks like the strict span in its place: words
    around an at sign, a list of numbers, a wrong check digit, a date, an order number or a fraction."""
    inside = text[span.start:span.end]
    digits = digits_of(inside)
    if span.kind == "email":
        name, domain = inside.split("@", 1)
        forms = [f"{name} {at} {word} " for at in ("@", "(at)") for word in (domain.split(".")[0], domain.replace(".", ""))]
    elif span.kind == "ip":
        forms = [inside.replace(".", ". ")]
    elif span.kind == "card":
        wrong = digits[:-1] + str((int(digits[-1]) + 1) % 10)
        forms = [re.sub(r"(.{4})(?=.)", rf"\1{mark}", wrong) for mark in ("", " ", ".", "/")]
    else:
        year, month, day = 1950 + int(digits[-2:]), int(digits[-4:-2]) % 12 + 1, int(digits[-6:-4]) % 28 + 1
        forms = [f"{year}-{month:02}-{day:02}", f"{day:02}.{month:02}.{year}", f"{month}/{day}/{year}", f"order {digits}",
                 f"{digits[0]}.{digits[1:]}"]
    return _placed(text, span, forms)


def known_clean(text: str, span: Span) -> bool:
    """Whether a candidate outside the strict spans is surely not personal data of its
    kind.  One in a form that people write such data in is not: it may well be real."""
    inside = text[span.start:span.end]
    if span.kind == "email":
        return not DOT.search(AT.split(inside)[-1])
    part_of_word = WORD.match(text, span.end) or WORD.match(text, max(0, span.start - 1), span.start)
    if part_of_word or span.kind == "ip":
        return True
    if span.kind == "card":
        return not luhn(digits_of(inside))
    return bool(DATE.fullmatch(inside) or NAMED.search(text[max(0, span.start - 24):span.start]))


def _twice(text: str, span: Span) -> Iterator[tuple[list[float], int]]:
    """Labelled candidates where a number is followed by another like it: only the two
    whole numbers are right, not their parts or what spans both."""
    if span.kind == "email":
        return
    text = f"{text[:span.end]} {text[span.start:]}"
    second = span.end + 1
    right = {span, Span(span.kind, second, second + span.end - span.start)}
    for near in right.union(c for c in candidates(text) if c.start < second + span.end - span.start and span.start < c.end):
        yield describe(text, near), int(near in right)


def examples(text: str) -> Iterator[tuple[list[float], int]]:
    """Labelled candidates of a text: strict spans and their other forms are personal
    data; what only resembles them and other candidates known to be clean are not.
    The rest may be either and gets no label."""
    strict = strict_spans(text)
    for span in strict:
        yield describe(text, span), 1
        for other, place in rewritten(text, span):
            yield describe(other, place), 1
            yield from _twice(other, place)
        for other, place in resembling(text, span):
            for near in candidates(other):
                if near.start < place.end and place.start < near.end:
                    yield describe(other, near), 0
    taken = _marks(text, strict)
    for span in candidates(text):
        if taken.find(1, span.start, span.end) < 0 and known_clean(text, span):
            yield describe(text, span), 0


def boost(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.3) -> list:
    """Fit trees to the slope of the logistic loss; each level splits all leaves alike."""
    # Limits by share of the rows, and by share of the values, which also parts rare kinds.
    shares = np.linspace(0, 1, 17)[:-1]
    limits = [(f, v) for f in range(rows.shape[1]) for v in np.unique(np.concatenate([
        np.quantile(values, shares, method="lower") for values in (rows[:, f], np.unique(rows[:, f]))]))]
    above = np.stack([rows[:, f] > v for f, v in limits])
    total, found = np.zeros(len(rows)), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = labels - p, p * (1 - p)
        leaf, chosen = np.zeros(len(rows), np.int64), []
        for level in range(depth):
            def gain(side):
                at = leaf + (side << level)
                g = np.bincount(at, slope, 2 << level)
                return (g * g / (np.bincount(at, curve, 2 << level) + 1)).sum()
            best = int(np.argmax([gain(side) for side in above]))
            chosen.append(limits[best])
            leaf += above[best].astype(np.int64) << level
        value = rate * np.bincount(leaf, slope, 1 << depth) / (np.bincount(leaf, curve, 1 << depth) + 1)
        total += value[leaf]
        found.append((np.array([f for f, _ in chosen]), np.array([v for _, v in chosen]), value))
    return found


def fit(rows: np.ndarray, labels: np.ndarray, precision: float = 0.98) -> Detector:
    """Train on three quarters of the examples; on the rest find, for each kind,
    the lowest score from which on the wanted share of candidates is right.
    A kind without examples of both sorts accepts nothing beyond its strict format."""
    apart = np.arange(len(rows)) % 4 == 0
    if len(np.unique(labels[~apart])) < 2:
        return Detector([], dict.fromkeys(KINDS, 2.0))
    found = Detector(boost(rows[~apart], labels[~apart]), {})
    scores = found.score(rows[apart])
    for i, kind in enumerate(KINDS):
        own = rows[apart][:, 0] == i
        order = np.argsort(-scores[own], kind="stable")
        right = np.cumsum(labels[apart][own][order]) / np.arange(1, own.sum() + 1)
        good = np.flatnonzero(right >= precision)
        found.thresholds[kind] = max(0.5, float(scores[own][order][good[-1]])) if len(good) else 2.0
    return found


def labelled_spans(docs: DataFrame, most: int = 20_000, text: str = "text", key: str = "doc_id",
                   most_examples: int = 100_000) -> DataFrame:
    """Training examples from about ``most`` rows chosen by a hash of the key: the
    features of a span (``row``) and whether it is personal data (``label``).

    One text can hold any number of spans, so at most ``most_examples`` are
    kept, chosen by a hash as well.
    """
    share = min(1.0, most / max(1, docs.count()))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [(crc32(b"%d" % i, crc32(t.encode())), *e) for t in batch.column("text").to_pylist() for i, e in enumerate(examples(t))]
            yield pa.record_batch({"pick": pa.array([p for p, *_ in found], pa.int64()),
                                   "row": pa.array([r for _, r, _ in found], pa.list_(pa.float64())),
                                   "label": pa.array([y for *_, y in found], pa.int32())})

    chosen = (docs.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < share * (1 << 30))
              .select(F.col(text).alias("text")).where(F.col("text").rlike(TRACE)).distinct())
    # Every task passes on no more than the wanted number of examples.
    return (chosen.mapInArrow(gather, "pick bigint, row array<double>, label int")
            .orderBy("pick", F.xxhash64("row"), "label").limit(most_examples).select("row", "label"))


def train(docs: DataFrame, most: int = 20_000, text: str = "text", key: str = "doc_id", most_examples: int = 100_000) -> Detector:
    """Train on :func:`labelled_spans`, whose number is bounded.  The rows' strict
    spans serve as labels, so none are needed from outside."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [b for b in batches if b.num_rows]
        rows = np.array([r for b in tables for r in b.column("row").to_pylist()], float)
        labels = np.concatenate([b.column("label").to_numpy() for b in tables]) if tables else np.empty(0, int)
        yield pa.record_batch({"model": pa.array([pickle.dumps(fit(rows, labels))])})

    model = (labelled_spans(docs, most, text, key, most_examples).repartition(1)
             .sortWithinPartitions(F.xxhash64("row"), "label").mapInArrow(learn, "model binary").collect())
    return pickle.loads(model[0].model) if model else Detector([], dict.fromkeys(KINDS, 2.0))


def _marks(text: str, spans: list[Span]) -> bytearray:
    """A byte per character, 1 within the spans."""
    marks = bytearray(len(text))
    for span in spans:
        marks[span.start:span.end] = b"\1" * (span.end - span.start)
    return marks


def find_spans(text: str, detector: Detector) -> tuple[list[Span], list[Span]]:
    """The strict spans, and all spans: those and the accepted candidates beside
    them, the surest first where candidates overlap."""
    strict = strict_spans(text)
    marks = _marks(text, strict)
    loose = [c for c in candidates(text) if marks.find(1, c.start, c.end) < 0]
    taken = []
    if loose and detector.trees:
        scores = detector.score(np.array([describe(text, c) for c in loose], float))
        for score, span in sorted(zip(scores, loose), key=lambda x: (-x[0], x[1])):
            if score >= detector.thresholds[span.kind] and marks.find(1, span.start, span.end) < 0:
                marks[span.start:span.end] = b"\1" * (span.end - span.start)
                taken.append(span)
    return strict, sorted(strict + taken, key=lambda s: (s.start, KINDS.index(s.kind)))


def _per_text(texts: pa.Array, one: Callable[[str], object], none: object) -> list:
    """``one(text)`` for texts that can hold a candidate, ``none`` for the others."""
    maybe = pc.fill_null(pc.match_substring_regex(texts, TRACE), False).to_numpy(zero_copy_only=False)
    return [one(texts[i].as_py()) if m else none for i, m in enumerate(maybe)]


def find(docs: DataFrame, detector: Detector, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``strict`` and ``spans`` of every row: arrays of kind, start and
    end (in characters, end exclusive).  A null text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(detector)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = _per_text(batch.column("text"), lambda t: find_spans(t, shared.value), ([], []))
            yield pa.record_batch({"key": batch.column("key")} | {
                name: pa.array([[s._asdict() for s in f[i]] for f in found], kind) for i, name in enumerate(("strict", "spans"))})

    spans = "array<struct<kind: string, start: bigint, end: bigint>>"
    key_type = docs.schema[key].dataType.simpleString()
    return (docs.selectExpr(f"`{key}` AS key", f"`{text}` AS text")
            .mapInArrow(compute, f"key {key_type}, strict {spans}, spans {spans}").withColumnRenamed("key", key))


def redact(docs: DataFrame, detector: Detector, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with every span replaced by its kind in angle brackets;
    overlapping spans become one mark."""
    shared = docs.sparkSession.sparkContext.broadcast(detector)

    def clean(value: str) -> str:
        parts, end = [], 0
        for span in find_spans(value, shared.value)[1]:
            if span.start >= end:
                parts += [value[end:span.start], f"<{span.kind.upper()}>"]
            end = max(end, span.end)
        return "".join(parts) + value[end:] if parts else value

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            old = batch.column(text)
            new = _per_text(old, clean, None)
            merged = pc.coalesce(pa.array(new, old.type), old)
            yield batch.set_column(batch.schema.get_field_index(text), text, merged)

    return docs.mapInArrow(compute, docs.schema)
