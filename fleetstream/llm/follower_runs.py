"""N-grams as runs: for each context, by its id, the sorted ids of the tokens
that follow it.  The runs lie in shared files, which workers map into memory.

An n-gram costs four bytes and its count one, since its context is known from
its place.  Keys of n-grams hold the context's id above ``bits`` bits of the
last token's id.
"""

from __future__ import annotations

import os
import uuid

import numpy as np

_LARGE = 255  # stands for a value that is listed apart


def _kind(largest: int) -> str:
    return "<u4" if largest < 1 << 32 else "<u8"


def _write(folder: str, *arrays: np.ndarray) -> str:
    """A file of its own for each attempt of a task."""
    os.makedirs(folder, exist_ok=True)
    name = f"{uuid.uuid4().hex}.bin"
    with open(os.path.join(folder, name), "wb") as file:
        for array in arrays:
            file.write(np.ascontiguousarray(array).tobytes())
    return name


def write_runs(folder: str, keys: np.ndarray, bits: int) -> tuple[int, int, str, int]:
    """Store the sorted distinct ``keys`` (at least one); returns the first context,
    the contexts from there to the last one, the file, and the number of keys."""
    first = int(keys[0]) >> bits
    ends = np.cumsum(np.bincount((keys >> bits) - first))
    last_ids = keys & ((1 << bits) - 1)
    return first, len(ends), _write(folder, last_ids.astype(_kind(1 << bits)), ends.astype(_kind(len(keys)))), len(keys)


def write_values(folder: str, values: np.ndarray) -> tuple[str, int]:
    """Store non-negative integers in a byte each, and large ones in full beside
    them; returns the file and how many are large."""
    large = np.flatnonzero(values >= _LARGE)
    name = _write(folder, large.astype("<i8"), values[large].astype("<i8"), np.minimum(values, _LARGE).astype(np.uint8))
    return name, len(large)


def _mapped(path: str, kind: str, offset: int, size: int) -> np.ndarray:
    """Part of a file as a plain array, whose lookups cost less than a memmap's."""
    return np.asarray(np.memmap(path, kind, "r", offset, (size,))) if size else np.zeros(0, kind)


class _Values:
    def __init__(self, path: str, size: int, large: int) -> None:
        self._places, self._large = _mapped(path, "<i8", 0, 2 * large).reshape(2, large)
        self._small = _mapped(path, "u1", 16 * large, size)

    def at(self, places: np.ndarray) -> np.ndarray:
        found = self._small[places].astype(np.int64)
        large = np.flatnonzero(found == _LARGE)
        found[large] = self._large[np.searchsorted(self._places, places[large])]
        return found


def _search(ids: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each i, the first place from low[i] to high[i] whose id is not below wanted[i]."""
    found = low.copy()
    at = np.flatnonzero(low < high)
    low, high, wanted = low[at], high[at], wanted[at]
    while len(at):
        middle = (low + high) >> 1
        below = ids[middle] < wanted
        low, high = np.where(below, middle + 1, low), np.where(below, high, middle)
        left = low < high
        found[at[~left]] = low[~left]
        at, low, high, wanted = at[left], low[left], high[left], wanted[left]
    return found


class FollowerRuns:
    """Lookups in the parts of the n-grams of one length: (first context, number
    of contexts, file, number of n-grams), and if values are stored, also (file,
    large ones) of the n-grams' counts and of the contexts' sums."""

    def __init__(self, folder: str, parts: tuple, bits: int) -> None:
        parts = sorted(parts)
        self._bits = bits
        self._first = np.array([p[0] for p in parts], np.int64)
        self._before = np.cumsum([0, *(p[3] for p in parts)])
        self._ids, self._ends, self._counts, self._sums = [], [], [], []
        for _, contexts, name, size, *values in parts:
            path, kind = os.path.join(folder, name), _kind(1 << bits)
            self._ids.append(_mapped(path, kind, 0, size))
            self._ends.append(_mapped(path, _kind(size), size * np.dtype(kind).itemsize, contexts))
            if values:
                self._counts.append(_Values(os.path.join(folder, values[0]), size, values[1]))
                self._sums.append(_Values(os.path.join(folder, values[2]), 3 * contexts, values[3]))

    def _runs(self, i: int, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the runs of contexts of part ``i`` begin and end; without followers, both are equal."""
        ends = self._ends[i]
        here = np.minimum(contexts - self._first[i], len(ends) - 1)
        end = ends[here].astype(np.int64)
        start = np.where(here > 0, ends[np.maximum(here, 1) - 1], 0).astype(np.int64)
        return np.where(contexts - self._first[i] < len(ends), start, end), end

    def _parts(self, keys: np.ndarray):
        """For each part that sorted ``keys`` fall in: its number, where its keys
        begin and end, their contexts' runs, and their places, -1 if absent."""
        cuts = np.append(np.searchsorted(keys, self._first << self._bits), len(keys)).tolist()
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                ids, wanted = self._ids[i], keys[a:b] & ((1 << self._bits) - 1)
                start, end = self._runs(i, keys[a:b] >> self._bits)
                at = _search(ids, start, end, wanted)
                yield i, a, b, start, end, np.where((at < end) & (ids[np.minimum(at, len(ids) - 1)] == wanted), at, -1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position among all n-grams of each of the sorted ``keys``; -1 if absent."""
        place = np.full(len(keys), -1, np.int64)
        for i, a, b, _, _, at in self._parts(keys):
            place[a:b] = np.where(at >= 0, at + self._before[i], -1)
        return place

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions as from ``find`` and counts of n-grams (0 if absent), and four
        numbers on each one's context, also where only that is known: its
        followers' total count, and how many of them have a count of one, of two,
        and above."""
        place = np.full(len(keys), -1, np.int64)
        counts = np.zeros(len(keys), np.int64)
        followers = np.zeros((4, len(keys)), np.int64)
        for i, a, b, start, end, at in self._parts(keys):
            hit = np.flatnonzero(at >= 0)
            place[a + hit] = at[hit] + self._before[i]
            counts[a + hit] = self._counts[i].at(at[hit])
            known = np.flatnonzero(start < end)
            sums = 3 * ((keys[a:b][known] >> self._bits) - self._first[i])
            for k in range(3):
                followers[k, a + known] = self._sums[i].at(sums + k)
            followers[3, a:b] = end - start - followers[1, a:b] - followers[2, a:b]
        return place, counts, followers

    def keys_at(self, places: np.ndarray) -> np.ndarray:
        """The keys at sorted positions."""
        cuts = np.searchsorted(places, self._before).tolist()
        found = [np.zeros(0, np.int64)]
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            at = places[a:b] - self._before[i]
            contexts = self._first[i] + np.searchsorted(self._ends[i], at, "right")
            found.append((contexts << self._bits) | self._ids[i][at].astype(np.int64))
        return np.concatenate(found)


def context_sums(keys: np.ndarray, counts: np.ndarray, bits: int) -> np.ndarray:
    """Three numbers for each context from the first to the last: the total count of
    its n-grams, and how many of them have a count of one and of two."""
    at = (keys >> bits) - (int(keys[0]) >> bits)
    cuts = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    sums = np.zeros((int(at[-1]) + 1, 3), np.int64)
    sums[at[cuts]] = np.stack([np.add.reduceat(x.astype(np.int64), cuts) for x in (counts, counts == 1, counts == 2)], 1)
    return sums.reshape(-1)
