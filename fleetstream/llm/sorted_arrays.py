"""Tables of counted 64-bit keys as sorted arrays in shared files, which
workers map into memory."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PACKED_SCHEMA = "part int, keys binary, counts binary"


def merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their counts added up."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def _planes(values: np.ndarray) -> bytes:
    """All lowest bytes, then all second ones and so on: high bytes are mostly
    zero, and lie together for the compression of shuffles and tables."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(data: pa.Buffer, n: int, kind: str) -> np.ndarray:
    """``n`` integers of the ``kind`` "i" or "u" from their byte planes."""
    width = len(data) // n
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, n).T).view(f"<{kind}{width}")[:, 0]


def packed(keys: np.ndarray, counts: np.ndarray, parts: np.ndarray) -> pa.RecordBatch:
    """Sorted keys and counts as one row for each part; ``parts`` must not decrease.

    Keys are packed as differences from the one before.
    """
    cuts = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])) if len(parts) else np.zeros(0, np.int64)
    ends = np.append(cuts[1:], len(parts))
    counts = counts.astype("<u4") if not len(counts) or counts.max() < 1 << 32 else counts.astype("<u8")
    columns = [
        pa.array(parts[cuts], pa.int32()),
        pa.array([_planes(np.diff(keys[a:b].astype("<i8"), prepend=np.int64(0))) for a, b in zip(cuts, ends)], pa.binary()),
        pa.array([_planes(counts[a:b]) for a, b in zip(cuts, ends)], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["part", "keys", "counts"])


def unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All rows of one part merged into distinct sorted keys and their counts."""
    keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for k, c in zip(table["keys"], table["counts"]):
        if n := len(k.as_buffer()) // 8:
            keys.append(np.cumsum(_from_planes(k.as_buffer(), n, "i")))
            counts.append(_from_planes(c.as_buffer(), n, "u").astype(np.int64))
    return merge(np.concatenate(keys), np.concatenate(counts))


def write_part(folder: str, keys: np.ndarray, values: np.ndarray) -> tuple[str, int]:
    """Store sorted keys with rows of values beside them; returns the file and
    the bytes of a value: 1, 2, 4 or 8, as the largest one needs.

    The file gets a name of its own, so another attempt of the task cannot
    change what a committed one wrote.
    """
    os.makedirs(folder, exist_ok=True)
    name = f"{uuid.uuid4().hex}.npy"
    largest = int(values.max(initial=0))
    value_bytes = next(n for n in (1, 2, 4, 8) if largest < 1 << 8 * n)
    # Keys and values are stored apart, so that a search touches keys only.
    with open(os.path.join(folder, name), "wb") as file:
        file.write(np.ascontiguousarray(keys, "<i8").tobytes())
        file.write(np.ascontiguousarray(values, f"<u{value_bytes}").tobytes())
    return name, value_bytes


class SortedArrays:
    """Lookups in the parts of one table: (first key, file, number of keys,
    bytes of a value)."""

    def __init__(self, folder: str, parts: list[tuple[int, str, int, int]], width: int) -> None:
        parts = sorted(p for p in parts if p[2])
        self.width = width
        self.starts = np.array([p[0] for p in parts], np.int64)
        self.before = np.cumsum([0, *(p[2] for p in parts)])
        self._keys, self._values = [], []
        for _, name, n, value_bytes in parts:
            path = os.path.join(folder, name)
            self._keys.append(np.memmap(path, "<i8", "r", 0, (n,)))
            self._values.append(np.memmap(path, f"<u{value_bytes}", "r", 8 * n, (n, width)))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position among all keys of the table (-1: absent) and values (0) of
        each of the sorted ``keys``."""
        place = np.full(len(keys), -1, np.int64)
        values = np.zeros((len(keys), self.width), np.int64)
        cuts = np.append(np.searchsorted(keys, self.starts), len(keys)).tolist()
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                stored = self._keys[i]
                at = np.minimum(np.searchsorted(stored, keys[a:b]), len(stored) - 1)
                hit = np.flatnonzero(stored[at] == keys[a:b])
                place[a + hit] = self.before[i] + at[hit]
                values[a + hit] = self._values[i][at[hit]]
        return place, values

    def keys_at(self, places: np.ndarray) -> np.ndarray:
        """The keys at sorted positions among all keys of the table."""
        cuts = np.searchsorted(places, self.before).tolist()
        found = [k[places[a:b] - first] for k, first, a, b in zip(self._keys, self.before, cuts, cuts[1:])]
        return np.concatenate([np.zeros(0, np.int64), *found])


def part_list(written: DataFrame) -> list[tuple[int, str, int, int]]:
    """First key, file, size and bytes of a value of each written part: one row
    for each part."""
    return [tuple(r) for r in written.select("first", "file", "size", "value_bytes").collect()]


def flush_batches(
    batches: Iterator[tuple[np.ndarray, np.ndarray]], part_of, most: int = 1 << 21
) -> Iterator[pa.RecordBatch]:
    """Pack counted keys, merging batches until they hold ``most`` keys."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for keys, counts in batches:
        held.append((keys, counts))
        size += len(keys)
        if size >= most:
            keys, counts = merge(*(np.concatenate(x) for x in zip(*held)))
            if len(keys) > most // 2:
                yield packed(keys, counts, part_of(keys))
                held, size = [], 0
            else:
                held, size = [(keys, counts)], len(keys)
    if held:
        keys, counts = merge(*(np.concatenate(x) for x in zip(*held)))
        yield packed(keys, counts, part_of(keys))
