"""Token counts of texts by merging ragged arrays of pre-tokens."""

from __future__ import annotations

import functools
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.llm.common import free_name
from fleetstream.llm.pretokens import MEMO_PIECES, pieces
from fleetstream.session import ship_package

# The pattern that byte-level BPE vocabularies of this kind split text by.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level
    vocabulary: printable Latin-1 bytes for themselves, the others in order
    from code point 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class ArrayMerger:
    """Counts the symbols that byte-pair merges leave of many pre-tokens at once."""

    def __init__(self, vocab: dict[str, int], merges: Iterable[tuple[str, str]]) -> None:
        letters = byte_letters()
        self._bytes = np.array([vocab[letters[b]] for b in range(256)], np.int64)
        rows = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        self._base = max(vocab.values()) + 1
        keys = rows[:, 0] * self._base + rows[:, 1]
        order = np.argsort(keys, kind="stable")
        # A last key above all others lets every search end inside the array.
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, 0)
        self._made = rows[:, 2]

    def counts(self, tokens: list[bytes]) -> np.ndarray:
        """How many symbols each non-empty pre-token ends as.

        All pre-tokens lie in one array.  Each pass finds every sequence's
        lowest-ranked pair, merges all its occurrences from left to right, and
        closes the gaps; sequences without a mergeable pair leave the array.
        """
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        result = lengths.copy()
        symbols = self._bytes[np.frombuffer(b"".join(tokens), np.uint8)]
        owner = np.repeat(np.arange(len(tokens)), lengths)
        none = len(self._made)
        while len(symbols) > 1:
            pair = symbols[:-1] * self._base + symbols[1:]
            at = np.searchsorted(self._keys, pair)
            rank = np.where((self._keys[at] == pair) & (owner[:-1] == owner[1:]), self._ranks[at], none)
            rank = np.append(rank, none)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(owner)))
            lowest = np.minimum.reduceat(rank, starts)
            result[owner[starts]] = sizes
            best = np.repeat(lowest, sizes)
            hit = (rank == best) & (best < none)
            # In a run of overlapping occurrences, every second one is merged.
            place = np.arange(len(hit))
            run_start = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), place, 0))
            hit &= (place - run_start) % 2 == 0
            symbols[hit] = self._made[rank[hit]]
            stay = ~np.append(False, hit[:-1]) & (best < none)
            symbols, owner = symbols[stay], owner[stay]
            left = owner[np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))] if len(owner) else owner
            if len(left):
                result[left] = np.bincount(owner, minlength=len(tokens))[left]
        return result


class TokenCounter:
    """Counts tokens of whole texts with a byte-level BPE file of the
    ``tokenizers`` library, without special tokens added.

    A special token's string inside a text is one token.  Counts of pieces are
    remembered between texts, and the memory is emptied when it reaches
    ``memo`` pieces.
    """

    def __init__(self, spec: str, memo: int = MEMO_PIECES) -> None:
        data = json.loads(spec)
        model, before = data["model"], data.get("pre_tokenizer") or {}
        if model.get("type") != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or data.get("normalizer"):
            raise ValueError("a byte-level BPE tokenizer without normalizer or prefix space is needed")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._merger = ArrayMerger(model["vocab"], merges)
        self._split = regex.compile(SPLIT)
        special = [regex.escape(t["content"]) for t in data.get("added_tokens", [])]
        self._special = regex.compile("|".join(sorted(special, key=len, reverse=True))) if special else None
        self._memo: dict[str, int] = {}
        self._most = memo

    def count(self, texts: list[str]) -> list[int]:
        cut: list[list[str]] = []
        owner: list[int] = []
        result = [0] * len(texts)
        for i, text in enumerate(texts):
            parts = [text]
            if self._special and self._special.search(text):
                parts = self._special.split(text)
                result[i] += len(parts) - 1
            for part in parts:
                if part:
                    found = pieces(part)
                    found[1:] = [" " + x for x in found[1:]]
                    cut.append(found)
                    owner.append(i)
        if len(self._memo) > self._most:
            self._memo.clear()
        known = self._memo
        new = list({x for found in cut for x in found if x not in known})
        tokens = [self._split.findall(x) for x in new]
        if flat := [t.encode("utf-8", "replace") for found in tokens for t in found]:
            ends = np.cumsum([0, *map(len, tokens)])
            sums = np.append(0, np.cumsum(self._merger.counts(flat)))
            known.update(zip(new, np.diff(sums[ends]).tolist()))
        known.setdefault("", 0)
        for i, found in zip(owner, cut):
            result[i] += sum(map(known.__getitem__, found))
        return result


@functools.lru_cache(maxsize=2)
def _counter(spec: str) -> TokenCounter:
    """One counter for each worker process, kept between tasks."""
    return TokenCounter(spec)


def token_counts(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", limit: int = 1024) -> DataFrame:
    """Each row's key with ``n_bytes`` (UTF-8), ``n_tokens`` and whether that is
    over ``limit``.  A null text counts as empty; repeated rows and null keys
    are returned like any other.

    The driver reads ``tokenizer_file`` and sends it to the tasks once.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    body = free_name([key], "body")
    rows = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias(body))
    schema = docs.select(key, F.lit(0).cast("long").alias("n_tokens"), F.lit(0).cast("long").alias("n_bytes")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(spec.value)
        for batch in batches:
            for part in slices(batch):
                texts = part.column(1)
                n = pa.array(counter.count(texts.to_pylist()), pa.int64())
                size = pa.compute.binary_length(texts).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), n, size], names=[key, "n_tokens", "n_bytes"])

    counted = rows.mapInArrow(run, schema)
    return counted.select(key, "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batch in short runs of rows, to bound the memory that their pieces take."""
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)
