"""Elias-Fano coding of non-decreasing integers with select."""

from __future__ import annotations

import numpy as np

_SAMPLE = 256
_HEAD = 4  # 64-bit words: count, width of the low parts, samples, bytes of high bits


def encode(values: np.ndarray) -> bytes:
    """Encode non-decreasing non-negative integers in about
    2 + log2(largest / count) bits each.

    The low bits of each value are stored as they are.  The high parts are
    stored in unary in one bit string: value i sets bit (high part + i).  The
    position of every 256th set bit is kept, so that a value is found without
    reading the string from its start.
    """
    values = np.asarray(values, np.int64)
    n = len(values)
    width = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
    places = (values >> width) + np.arange(n)
    bits = np.zeros(int(places[-1]) + 1 if n else 0, bool)
    bits[places] = True
    high = np.packbits(bits, bitorder="little")
    samples = places[::_SAMPLE].astype("<i8")
    low = np.packbits((values[:, None] >> np.arange(width)) & 1, bitorder="little") if width else np.zeros(0, np.uint8)
    head = np.array([n, width, len(samples), len(high)], "<i8")
    return head.tobytes() + samples.tobytes() + high.tobytes() + low.tobytes()


class EliasFano:
    """Random access to what ``encode`` wrote."""

    def __init__(self, data: bytes) -> None:
        self._n, self._width, samples, high = np.frombuffer(data, "<i8", _HEAD).tolist()
        at = 8 * _HEAD
        self._samples = np.frombuffer(data, "<i8", samples, at)
        at += 8 * samples
        self._high = np.frombuffer(data, np.uint8, high, at)
        self._low = np.frombuffer(data, np.uint8, -1, at + high)

    def __len__(self) -> int:
        return self._n

    def select(self, start: int, stop: int) -> np.ndarray:
        """The values with indexes from ``start`` to ``stop`` (exclusive)."""
        if not 0 <= start <= stop <= self._n:
            raise IndexError(f"{start}:{stop} of {self._n} values")
        if start == stop:
            return np.zeros(0, np.int64)
        first = start // _SAMPLE
        last = -(-stop // _SAMPLE)
        begin = int(self._samples[first]) // 8
        end = int(self._samples[last]) // 8 + 1 if last < len(self._samples) else len(self._high)
        ones = np.flatnonzero(np.unpackbits(self._high[begin:end], bitorder="little")) + 8 * begin
        ones = ones[ones >= self._samples[first]][start - first * _SAMPLE : stop - first * _SAMPLE]
        values = ones - np.arange(start, stop)
        if not self._width:
            return values
        a, b = start * self._width, stop * self._width
        bits = np.unpackbits(self._low[a // 8 : -(-b // 8)], bitorder="little")[a % 8 : a % 8 + b - a]
        low = bits.reshape(-1, self._width) @ (1 << np.arange(self._width, dtype=np.int64))
        return (values << self._width) | low
