"""Spelling variants: words one edit apart, and the common form each rarer one stands for.

Near words are found through an index of grams of variable length.  A gram
grows until few words share it, so that no list of the index is long.  One edit
changes only the grams around it.  The most that any edit can change in a word
is the number of its lists that may all miss, so one list more is enough.  Where
an edit would leave none of a word's grams, what surrounds the edit is indexed
as one entry instead.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.frequent import join_counted
from orderlens.llm.ragged import slices
from orderlens.session import checkpoint_dir

# Lengths a gram grows through, and how many words may share one that stops growing.
GRAM_LENGTHS = (4, 6, 8, 10)
MOST_SHARED = 24
# Frequent grams up to this number are broadcast; more of them are joined in a shuffle.
MOST_BROADCAST = 1_000_000
# One word in this many is misspelt on purpose, by a checksum.
TYPO_EVERY = 97


def only_letters(texts: pa.Array) -> pa.Array:
    """The texts with A-Z in lower case and a blank for every byte outside a-z and U+00C0 to U+00FF."""
    texts = pc.ascii_lower(texts)
    _, offsets, data = texts.buffers()
    raw = np.frombuffer(data or b"", np.uint8)
    latin = raw == 0xC3  # leads the two bytes of exactly those 64 characters
    letter = (raw >= ord("a")) & (raw <= ord("z")) | latin
    letter[1:] |= latin[:-1]
    return pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(np.where(letter, raw, np.uint8(32))), offset=texts.offset)


def joint_checksums(keys: list, names: list[bytes], owner: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """CRC-32 of ``<key>:<word>`` for each word, given as its owner's row and its code.

    A checksum of joined texts is that of the second, combined with that of the
    first followed by as many zeros.  So each word is read once, and each key
    once per word length.
    """
    sizes, size = np.unique([len(w) for w in names], return_inverse=True)
    pair = owner * max(1, len(sizes)) + size[codes]
    ordered = np.sort(pair)
    pairs = ordered[np.diff(ordered, prepend=-1) != 0]
    zeros = memoryview(bytes(max(sizes, default=0)))
    starts = [crc32(f"{key}:".encode()) for key in keys]
    empty = [crc32(zeros[:n]) for n in sizes]
    shifted = [crc32(zeros[:sizes[j]], starts[i]) ^ empty[j] for i, j in zip(*(x.tolist() for x in np.divmod(pairs, max(1, len(sizes)))))]
    words = np.array([crc32(w) for w in names], np.int64)
    return np.array(shifted, np.int64)[np.searchsorted(pairs, pair)] ^ words[codes]


def count_words(docs: DataFrame, text: str = "text", key: str = "doc_id", typos: bool = True) -> DataFrame:
    """How often each ``word`` (``n``) occurs: runs of A-Z, a-z and U+00C0 to U+00FF, A-Z in lower case.

    With ``typos``, a run whose CRC-32 with its document's key is divisible by
    TYPO_EVERY loses one character, which gives known misspellings to find.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            runs = pc.ascii_split_whitespace(only_letters(batch.column("text")))
            words = runs.flatten().dictionary_encode()
            codes, ends = words.indices.to_numpy(), runs.offsets.to_numpy()
            names = words.dictionary.cast(pa.binary()).to_pylist()
            lost: Counter = Counter()
            kept = np.array([len(w) > 0 for w in names], bool)[codes] if len(codes) else np.empty(0, bool)
            if typos:
                owner = np.repeat(np.arange(len(runs)), np.diff(ends))
                sums = joint_checksums(batch.column("key").to_pylist(), names, owner, codes)
                for i in np.flatnonzero((sums % TYPO_EVERY == 0) & kept):
                    word = names[codes[i]].decode()
                    at = int(sums[i]) % len(word)
                    lost[word[:at] + word[at + 1:]] += 1
                    kept[i] = False
            n = np.bincount(codes[kept], minlength=len(names))
            yield pa.record_batch({"word": words.dictionary, "n": pa.array(n, pa.int64())})
            yield pa.record_batch({"word": pa.array(lost, pa.string()), "n": pa.array(lost.values(), pa.int64())})

    return (docs.select(docs[key].alias("key"), F.coalesce(docs[text], F.lit("")).alias("text"))
            .mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where("word <> '' AND n > 0"))


def entries(word: str, frequent: set) -> tuple[list[str], list[int]]:
    """Index entries of a word, and where each begins.  ``frequent`` holds (start, length) of its frequent grams."""
    marked = f"<{word}>"
    size = len(marked)
    grams = []
    for start in range(size):
        for length in GRAM_LENGTHS:
            if start + length > size:
                break
            if (start, length) not in frequent:
                grams.append((start, start + length))
                break
    found, affected = [], 0
    for at in range(1, size):
        for after in (at, at + 1):  # a character put in before ``at``, or the one there changed or left out
            if after < size:
                left = sum(end <= at or start >= after for start, end in grams)
                affected = max(affected, len(grams) - left)
                if not left:
                    found.append((f"{marked[:at]}|{marked[after:]}", at))
    # Any order serves that is the same for all words; equal grams stay together.
    ranked = sorted((-(end - start), marked[start:end], start) for start, end in grams)
    last = ranked[min(affected, len(ranked) - 1)][:2] if ranked else None
    found += [(gram, start) for size, gram, start in ranked if (size, gram) <= last]
    return [f[0] for f in found], [f[1] for f in found]


def near_words(words: DataFrame, most_shared: int = MOST_SHARED, most_broadcast: int = MOST_BROADCAST) -> DataFrame:
    """All pairs of different ``word`` values one edit apart, as ``a`` < ``b`` with their counts ``n_a`` and ``n_b``.

    ``words`` has each word once, with its count ``n``, and is read several times.
    """
    marked = words.select("word", F.concat(F.lit("<"), "word", F.lit(">")).alias("marked"))
    grams = (marked.select("*", F.explode(F.array(*map(F.lit, GRAM_LENGTHS))).alias("length")).where("char_length(marked) >= length")
             .select("*", F.explode(F.expr("sequence(0, char_length(marked) - length)")).alias("start"))
             .select("word", "start", "length", F.expr("xxhash64(substring(marked, start + 1, length))").alias("gram")))
    frequent = grams.groupBy("gram").agg(F.count("*").alias("held")).where(F.col("held") > most_shared).checkpoint()
    small = frequent.count() <= most_broadcast
    known = grams.join(F.broadcast(frequent), "gram") if small else join_counted(grams, frequent, "gram", "held")
    known = known.groupBy("word").agg(F.collect_list(F.struct("start", "length")).alias("frequent"))

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("frequent")
            spots = list(zip(*(x.to_pylist() for x in lists.flatten().flatten())))
            ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            found = [entries(w, set(spots[a:b])) for w, a, b in zip(batch.column("word").to_pylist(), ends[:-1], ends[1:])]
            yield (batch.select(["word", "n"]).append_column("entry", pa.array([f[0] for f in found], pa.list_(pa.string())))
                   .append_column("start", pa.array([f[1] for f in found], pa.list_(pa.int32()))))

    index = (words.join(known, "word", "left")
             .select("word", "n", F.coalesce("frequent", F.array().cast("array<struct<start:int,length:int>>")).alias("frequent"))
             .mapInArrow(decompose, "word string, n bigint, entry array<string>, start array<int>")
             .select("word", "n", F.explode(F.arrays_zip("entry", "start")).alias("e"))
             .select("word", "n", F.xxhash64("e.entry").alias("entry"), F.col("e.start").alias("start")).checkpoint())
    a = index.select("entry", F.col("word").alias("a"), F.col("n").alias("n_a"), F.col("start").alias("start_a"))
    b = index.select("entry", F.col("word").alias("b"), F.col("n").alias("n_b"), F.col("start").alias("start_b"))
    near = "a < b AND abs(start_a - start_b) <= 1 AND abs(char_length(a) - char_length(b)) <= 1 AND levenshtein(a, b, 1) = 1"
    return a.join(b, "entry").where(near).select("a", "n_a", "b", "n_b").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from ``word`` to ``word`` until there is none; returns ``word`` and ``root``.

    Every round follows twice as many steps at once."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                           F.col("further").isNotNull().alias("moved")).checkpoint()
        roots = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return roots


def variants(words: DataFrame, ratio: int = 2, most_shared: int = MOST_SHARED, most_broadcast: int = MOST_BROADCAST) -> DataFrame:
    """For every word, the near word that is ``ratio`` times as frequent, if any.

    ``words`` has each ``word`` once with its count ``n``.  Returns ``word``,
    ``form`` (the most frequent near word, ties to the smaller; null if it is not
    frequent enough), ``root`` (the last form reached, or the word), ``n``,
    ``n_near`` (near words) and ``form_n``.  No rows give none.
    """
    checkpoint_dir(words.sparkSession)
    words = words.where("word IS NOT NULL").select("word", "n").checkpoint()
    links = near_words(words, most_shared, most_broadcast)
    both = links.select(F.explode(F.expr("array(struct(a AS word, b AS near, n_b AS n), struct(b AS word, a AS near, n_a AS n))")).alias("l"))
    best = both.groupBy("l.word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("l.n")).alias("less"), "l.near")).alias("best"))
    chosen = F.col("best.less") <= -ratio * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", F.when(chosen, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(chosen, -F.col("best.less")).alias("form_n")).checkpoint()
    return (found.join(last_forms(found.where("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
