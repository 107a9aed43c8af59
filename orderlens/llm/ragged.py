"""Batches of texts as arrays: distinct words once, and a code per occurrence.

Texts repeat most of their words, so operators work on the distinct words of a
batch and spread the results over the occurrences with array indexing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once; bounds a task's memory whatever the row sizes.
SLICE_BYTES = 24 << 20


class Ragged(NamedTuple):
    """Rows of different lengths: row i is ``values[starts[i]:starts[i + 1]]``."""

    values: np.ndarray
    starts: np.ndarray

    def take(self, rows: np.ndarray) -> Ragged:
        """The given rows, in order, repeats included."""
        first = self.starts[rows]
        lengths = self.starts[rows + 1] - first
        starts = offsets(lengths)
        index = np.arange(starts[-1]) + np.repeat(first - starts[:-1], lengths)
        return Ragged(self.values[index], starts)

    def regroup(self, outer: np.ndarray) -> Ragged:
        """Join consecutive rows into longer ones; ``outer`` counts rows."""
        return Ragged(self.values, self.starts[outer])


def offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def slices(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that one slice holds at most ``limit`` text bytes, or one row."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Words (runs of anything but the six ASCII white-space characters):
    the distinct ones, and per text the codes of its words.  A null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy(zero_copy_only=False)
    starts = lists.offsets.to_numpy().astype(np.int64)
    gap = pc.index(words.dictionary, pa.scalar("", words.dictionary.type)).as_py()
    if gap >= 0:  # the empty piece beside leading or trailing white space
        kept = codes != gap
        starts = offsets(kept)[starts]
        codes = codes[kept]
    return words.dictionary, Ragged(codes, starts)


def joined(strings: pa.Array, rows: Ragged, separator: str) -> pa.Array:
    """Per row, the strings its codes name, joined."""
    items = strings.take(pa.array(rows.values))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(rows.starts.astype(np.int32)), items), pa.scalar(separator, items.type))


def spread(per_word: Ragged, rows: Ragged) -> pa.Array:
    """Per row, the values of its words one after another, as a list array."""
    lists = pa.LargeListArray.from_arrays(pa.array(per_word.starts), pa.array(per_word.values))
    values = lists.take(pa.array(rows.values)).flatten()
    starts = offsets(np.diff(per_word.starts)[rows.values])[rows.starts]
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), values)
