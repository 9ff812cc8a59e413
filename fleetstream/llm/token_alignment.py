"""Two tokenizers' ids for the same text, aligned where their tokens end together."""

from __future__ import annotations

import functools
import itertools
import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.llm.common import free_name, stage
from fleetstream.llm.pretokens import sized_slices
from fleetstream.llm.sorted_arrays import PACKED_SCHEMA, SortedArrays, flush_batches, part_list, unpacked, write_part
from fleetstream.llm.token_count import byte_letters
from fleetstream.session import new_work_dir, ship_package

# Places where a byte-level tokenizer always starts a new token: at a space after
# a visible character, and at a full stop or comma after a letter.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ɏ]"
_CUT = rf"(?<=\S)(?= .)|(?<={_LETTER})(?=[.,])"
_JOINS = re.compile(rf"[^▁]▁|{_LETTER}[.,]")  # pieces that go across such a place
_MEMO = 300_000
_BARE = str.maketrans("", "", "[] ")


def groups(a_ends: list[int], b_ends: list[int]) -> list[tuple[int, int, int, int]]:
    """Cut two token lists that cover the same bytes at the offsets where tokens
    of both end: (start, stop) in the first list and in the second.

    ``a_ends`` and ``b_ends`` are the tokens' cumulative ends.  Of tokens
    without bytes, which end where the one before them does, all fall into the
    group of that one.
    """
    a_index = {end: i for i, end in enumerate(a_ends, 1)}
    b_index = {end: i for i, end in enumerate(b_ends, 1)}
    found, i, j = [], 0, 0
    for end in sorted(a_index.keys() & b_index.keys()):
        found.append((i, a_index[end], j, b_index[end]))
        i, j = a_index[end], b_index[end]
    return found


def links(group: tuple[int, int, int, int], a_ends: list[int], b_ends: list[int]) -> list[tuple[int, int]]:
    """The pairs of tokens in a group that end together, as indexes in both lists."""
    i, a_stop, j, b_stop = group
    end = a_ends[a_stop - 1]
    x, y = a_stop - 1, b_stop - 1
    while x > i and a_ends[x - 1] == end:
        x -= 1
    while y > j and b_ends[y - 1] == end:
        y -= 1
    return [(p, q) for p in range(x, a_stop) for q in range(y, b_stop)]


def _ends(tokens: list[bytes]) -> list[int]:
    return list(itertools.accumulate(map(len, tokens)))


@dataclass(frozen=True, slots=True)
class Stretch:
    """A stretch of text that both tokenizers encode by itself."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str  # ids joined by commas; the second tokenizer's after a bar; groups apart by semicolons
    links: bytes  # linked pairs as 64-bit integers: second id * size of the first vocabulary + first id


class Aligner:
    """Aligns a byte-level BPE file of the ``tokenizers`` library with a
    ``sentencepiece`` model that marks spaces in its pieces."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_str(byte_level)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        code = {letter: byte for byte, letter in byte_letters().items()}
        self.a_size, self.b_size = self._a.get_vocab_size(), self._b.get_piece_size()
        named = [self._a.id_to_token(i) or "" for i in range(self.a_size)]
        self._a_bytes = [bytes(code[c] for c in t) if all(c in code for c in t) else t.encode() for t in named]
        self._b_bytes = [self._piece_bytes(i) for i in range(self.b_size)]
        joined = any(_JOINS.search(self._b.id_to_piece(i)) for i in range(self.b_size))
        self._cut = re.compile(r"(?!)" if joined else _CUT, re.DOTALL)
        self._memo: dict[str, Stretch | None] = {}

    def _piece_bytes(self, i: int) -> bytes:
        piece = self._b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()

    def _aligned(self, text: str, a: list[int], b: list[int]) -> Stretch | None:
        """None if the tokens do not spell the text."""
        a_tokens, b_tokens = list(map(self._a_bytes.__getitem__, a)), list(map(self._b_bytes.__getitem__, b))
        spelled = text.encode()
        if b"".join(a_tokens) != spelled or b"".join(b_tokens) != spelled:
            return None
        a_ends, b_ends = _ends(a_tokens), _ends(b_tokens)
        cut = groups(a_ends, b_ends)
        linked = [b[y] * self.a_size + a[x] for group in cut for x, y in links(group, a_ends, b_ends)]
        # A list's text is its items between brackets, with a space after each comma.
        spelled = ";".join([f"{a[i:k]}|{b[j:m]}" for i, k, j, m in cut]).translate(_BARE)
        return Stretch(len(a), len(b), len(cut), spelled, struct.pack(f"<{len(linked)}q", *linked))

    def align(self, texts: list[str]) -> list[list[Stretch] | None]:
        """The stretches of each text with a space before it; None for empty
        texts and those that a tokenizer does not keep byte for byte."""
        if len(self._memo) > _MEMO:
            self._memo.clear()
        known = self._memo
        cut = [self._cut.split(" " + t) if t else [] for t in texts]
        if new := list({x for found in cut for x in found if x not in known}):
            a = self._a.encode_batch_fast(new, add_special_tokens=False)
            # The second tokenizer adds a space.  A stretch that has none follows a letter.
            b = self._b.encode([x[1:] if x[0] == " " else "a" + x for x in new], num_threads=1)
            skip = len(self._b.encode("a"))
            known.update((x, self._aligned(x, p.ids, q if x[0] == " " else q[skip:])) for x, p, q in zip(new, a, b))
        result = []
        for found in cut:
            stretches = [known[x] for x in found]
            result.append(stretches if stretches and None not in stretches else None)
        return result


@functools.lru_cache(maxsize=2)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    """One aligner for each worker process, kept between tasks."""
    return Aligner(byte_level, pieces)


@functools.lru_cache(maxsize=4)
def _open(folder: str, parts: tuple) -> SortedArrays:
    return SortedArrays(folder, list(parts), 2)


def _joined(found: list[list[Stretch] | None]) -> tuple[np.ndarray, np.ndarray]:
    """The links of texts, one text after the other, and their number in each."""
    codes = [b"".join([s.links for s in text]) if text else b"" for text in found]
    return np.frombuffer(b"".join(codes), "<i8"), np.fromiter(map(len, codes), np.int64, len(codes)) // 8


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of runs of ``sizes`` values."""
    upto = np.append(0, np.cumsum(values))
    ends = np.cumsum(sizes)
    return upto[ends] - upto[ends - sizes]


def alignments(docs: DataFrame, byte_level_file: str, piece_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers lie to each other in each text:
    ``key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups``.

    ``groups`` lists the ids between offsets where both tokenizers' tokens end,
    as ``a1,a2|b1;a3|b2,b3``.  A link joins two tokens that end together.  Its
    count is how often the corpus links these two ids; ``count_sum`` adds up the
    counts, and ``n_best`` counts the links whose count is the highest of their
    second id, ties included.

    Texts that are null or empty, or that a tokenizer does not keep byte for
    byte, have zeros and an empty ``groups``.  Repeated rows count each time.

    The corpus is read twice: for the counts of linked ids, which lie in shared
    files that workers map into memory, and for the rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(byte_level_file, encoding="utf-8") as file:
        byte_level = spark.sparkContext.broadcast(file.read())
    with open(piece_file, "rb") as file:
        pieces = spark.sparkContext.broadcast(file.read())
    sizes = Aligner(byte_level.value, pieces.value)
    a_size, b_size = sizes.a_size, sizes.b_size
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = new_work_dir(spark, "linked-ids")
    body = free_name([key], "body")
    rows = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias(body))

    def aligned(batch: pa.RecordBatch, column: int) -> Iterator[tuple[pa.RecordBatch, list[list[Stretch] | None]]]:
        own = _aligner(byte_level.value, pieces.value)
        for part in sized_slices(batch, column):
            yield part, own.align(part.column(column).to_pylist())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (np.unique(_joined(texts)[0], return_counts=True) for batch in batches for _, texts in aligned(batch, 0))
        # All links of a second id fall into one range; there are at most as many as first ids.
        yield from flush_batches(found, lambda codes: codes // a_size * ranges // b_size)

    def store(table: pa.Table) -> pa.Table:
        codes, counts = unpacked(table)
        second = codes // a_size
        starts = np.flatnonzero(np.append(True, second[1:] != second[:-1])) if len(codes) else np.zeros(0, np.int64)
        best = np.repeat(np.maximum.reduceat(counts, starts), np.diff(np.append(starts, len(codes)))) if len(codes) else counts
        name, value_bytes = write_part(folder, codes, np.stack([counts, counts == best], 1))
        first = int(codes[0]) if len(codes) else 0
        return pa.table({"first": [first], "file": [name], "size": [len(codes)], "value_bytes": [value_bytes]})

    counted = rows.select(body).mapInArrow(count, PACKED_SCHEMA).groupBy("part")
    counted = stage(counted.applyInArrow(store, "first long, file string, size long, value_bytes long"), "linked-ids-list")
    parts = tuple(part_list(counted))

    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    schema = docs.select(F.col(key), *(F.lit(0).cast("long").alias(c) for c in numbers), F.lit("").alias("groups")).schema

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _open(folder, parts)
        for batch in batches:
            for part, texts in aligned(batch, 1):
                codes, n_links = _joined(texts)
                distinct, place = np.unique(codes, return_inverse=True)
                values = table.find(distinct)[1][place]
                own = [(sum([s.n_a for s in t]), sum([s.n_b for s in t]), sum([s.n_groups for s in t])) if t else (0, 0, 0) for t in texts]
                columns = [*np.array(own, np.int64).reshape(-1, 3).T, n_links, _sums(values[:, 1], n_links), _sums(values[:, 0], n_links)]
                spelled = pa.array([";".join([s.groups for s in t]) if t else "" for t in texts], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, columns), spelled], names=schema.names)

    return rows.mapInArrow(describe, schema)
