"""Files that tasks write to and read from shared storage.

Spark's writers have no form for archives and binary arrays, so tasks write
them through pyarrow's file systems: a mounted path, ``file:``, ``hdfs:``,
``s3:`` or ``gs:``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs


def open_new(folder: str, stem: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """A new file in ``folder`` for one attempt of a task.

    The name is unique, so a retried or speculative attempt never touches
    another's file; only files named by the index of committed attempts count.
    """
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{stem}-{uuid.uuid4().hex[:12]}{suffix}"
    return name, system.open_output_stream(f"{path}/{name}", compression=None)


def open_beside(folder: str, name: str, suffix: str) -> pa.NativeFile:
    """A second file of the same attempt: ``name`` with ``suffix`` added."""
    system, path = fs.FileSystem.from_uri(folder)
    return system.open_output_stream(f"{path}/{name}{suffix}", compression=None)


def read_whole(folder: str, name: str) -> bytes:
    system, path = fs.FileSystem.from_uri(folder)
    with system.open_input_stream(f"{path}/{name}", compression=None) as file:
        return file.read()


class Reader:
    """Byte ranges of files in ``folder``; keeps the last file open."""

    def __init__(self, folder: str) -> None:
        self._system, self._path = fs.FileSystem.from_uri(folder)
        self._name: str | None = None
        self._file: pa.NativeFile | None = None

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name != self._name:
            self.close()
            self._file = self._system.open_input_file(f"{self._path}/{name}")
            self._name = name
        self._file.seek(offset)
        data = self._file.read(length)
        if len(data) != length:
            raise EOFError(f"{name}: {length} bytes wanted at {offset}, {len(data)} found")
        return data

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        self._file = self._name = None


def coalesced(
    ranges: Iterable[tuple[str, int, int]], gap: int = 1 << 16, most: int = 1 << 23
) -> Iterator[tuple[str, int, int, int]]:
    """Merge (file, offset, length) ranges, sorted by file and offset, into
    reads: (file, offset, length, number of ranges served).

    Neighbours are read together if at most ``gap`` unwanted bytes lie between
    them, until a read reaches ``most`` bytes.
    """
    held: tuple[str, int, int, int] | None = None
    for name, offset, length in ranges:
        if held:
            file, start, size, n = held
            end = offset + length
            if name == file and start <= offset <= start + size + gap and end - start <= most:
                held = (file, start, max(size, end - start), n + 1)
                continue
            yield held
        held = (name, offset, length, 1)
    if held:
        yield held
