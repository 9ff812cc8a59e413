"""Pieces of text that a byte-level BPE tokenizer encodes independently."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Before a single space that a visible character follows, such a tokenizer's
# split pattern always starts a new pre-token, whatever stands before it.  So a
# text's ids are those of the pieces between such places, in order, and pieces
# that return (mostly words) need encoding once.
_BREAK = re.compile(r" (?=\S)")

MEMO_PIECES = 1_000_000


def pieces(text: str) -> list[str]:
    """The text cut before each space that a visible character follows; every
    piece but the first has lost that space."""
    return _BREAK.split(text)


def sized_slices(batch: pa.RecordBatch, column: int, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts or lists in ``column`` have at most
    ``most`` bytes or items together; a longer one comes alone."""
    values = batch.column(column)
    sizes = values.value_lengths() if pa.types.is_list(values.type) else pc.binary_length(values)
    ends = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    at = done = 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(ends, done + most, "right")))
        yield batch.slice(at, stop - at)
        at, done = stop, int(ends[stop - 1])
