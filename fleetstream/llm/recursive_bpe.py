"""Byte-level BPE as relational queries: each task keeps the merge table in a
DuckDB database of its own and encodes and decodes its documents with SQL."""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.llm.common import free_name
from fleetstream.llm.pretokens import pieces, sized_slices
from fleetstream.llm.token_count import SPLIT
from fleetstream.session import ship_package

_MEMO = 300_000  # pieces and words that a worker remembers
_WORDS = 20_000  # words that one query encodes
_TOKENS = 1 << 19  # tokens that one query decodes

# One step contracts the pair of lowest rank in each word, leftmost first, and
# leaves out words without a pair to contract, so the last step of a word holds
# its tokens.  The pair's other occurrences are contracted in the same step up to
# the first whose new token forms a pair of still lower rank with a neighbour:
# until then, the next pair to contract would be the next occurrence anyway.
# Of overlapping occurrences ("aaa"), every second one counts.
_ENCODE = """
WITH RECURSIVE state(word, pos, id, step) AS (
  SELECT word, pos, id, 0 FROM symbols
  UNION ALL
  (WITH pairs AS (
     SELECT s.*, m.made, m.yields
     FROM (SELECT *, lag(id) OVER w AS before, lead(id) OVER w AS following, lead(id, 2) OVER w AS after,
                  lead(pos) OVER w AS next_pos, row_number() OVER w AS place
           FROM state WINDOW w AS (PARTITION BY word ORDER BY pos)) s
     LEFT JOIN merges m ON m.a = s.id AND m.b = s.following),
   lowest AS (SELECT word, min(made) AS made FROM pairs WHERE made IS NOT NULL GROUP BY word),
   hits AS (
     SELECT p.*, p.place - row_number() OVER (PARTITION BY p.word ORDER BY p.place) AS run
     FROM lowest l JOIN pairs p ON p.word = l.word AND p.made = l.made),
   apart AS (SELECT * FROM hits QUALIFY row_number() OVER (PARTITION BY word, run ORDER BY place) % 2 = 1),
   formed AS (
     SELECT word, place, made, unnest([made, made, before]) AS a, unnest([after, made, made]) AS b FROM apart WHERE yields),
   yielding AS (
     SELECT f.word, min(f.place) AS place
     FROM formed f JOIN merges m ON m.a = f.a AND m.b = f.b WHERE m.made < f.made GROUP BY f.word),
   merged AS (
     SELECT h.word, h.pos, h.next_pos, h.made FROM apart h LEFT JOIN yielding y ON y.word = h.word
     WHERE y.place IS NULL OR h.place <= y.place)
   SELECT p.word, p.pos, coalesce(h.made, p.id), p.step + 1
   FROM pairs p SEMI JOIN lowest l ON l.word = p.word LEFT JOIN merged h ON h.word = p.word AND h.pos = p.pos
   WHERE NOT EXISTS (SELECT 1 FROM merged g WHERE g.word = p.word AND g.next_pos = p.pos))
)
SELECT word, list(id ORDER BY pos) AS ids
FROM state JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step)
GROUP BY word ORDER BY word
"""

_DECODE = """
SELECT doc, list(bytes ORDER BY pos) AS parts FROM tokens JOIN vocabulary USING (id) GROUP BY doc ORDER BY doc
"""


class RankedBpe:
    """Encodes and decodes with a file of token ranks: a base64 token and its
    rank, which is also its id, in each line."""

    def __init__(self, ranks: str, memo: int = _MEMO) -> None:
        self._ids = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        self._bytes = np.array([self._ids[bytes([b])] for b in range(256)], np.int32)
        self._split = regex.compile(SPLIT)
        self._memo: dict[str, bytes] = {}
        self._words: dict[bytes, bytes] = {}
        self._most = memo
        # Spark runs a task on each core already; batches are small enough to stay in memory.
        self._db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        vocabulary = pa.table({"id": pa.array(self._ids.values(), pa.int32()), "bytes": pa.array(self._ids, pa.binary())})
        # Any two tokens that spell a third can be contracted to it.
        found = [
            (self._ids[t[:i]], self._ids[t[i:]], made)
            for t, made in self._ids.items() for i in range(1, len(t)) if t[:i] in self._ids and t[i:] in self._ids
        ]
        rules = pa.table(dict(zip("abc", np.array(found, np.int32).reshape(-1, 3).T)))
        self._create("vocabulary", "SELECT * FROM given", vocabulary)
        self._create("rules", "SELECT a, b, c AS made FROM given", rules)
        self._db.execute("""
            CREATE TABLE merges AS SELECT *, made IN (SELECT a FROM rules r WHERE r.made < r.a
                                                      UNION ALL SELECT b FROM rules r WHERE r.made < r.b) AS yields FROM rules
        """)

    def _create(self, name: str, query: str, given: pa.Table) -> None:
        self._db.register("given", given)
        self._db.execute(f"CREATE TABLE {name} AS {query}")
        self._db.unregister("given")

    def _query(self, query: str, name: str, given: pa.Table) -> pa.Table:
        self._db.register(name, given)
        try:
            return self._db.sql(query).to_arrow_table()
        finally:
            self._db.unregister(name)

    def contract(self, words: list[bytes]) -> list[bytes]:
        """The ids of each non-empty word, as little-endian 32-bit integers."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes) - sizes
        symbols = pa.table({
            "word": np.repeat(np.arange(len(words)), sizes),
            "pos": np.arange(sizes.sum()) - np.repeat(starts, sizes),
            "id": self._bytes[np.frombuffer(b"".join(words), np.uint8)],
        })
        ids = self._query(_ENCODE, "symbols", symbols)["ids"].combine_chunks()
        data = ids.values.to_numpy(zero_copy_only=False).astype("<i4").tobytes()
        ends = (ids.offsets.to_numpy() * 4).tolist()
        return [data[a:b] for a, b in zip(ends, ends[1:])]

    def _learn(self, new: list[str]) -> None:
        split = [[t.encode() for t in self._split.findall(x)] for x in new]
        known = self._words
        words = list({t for tokens in split for t in tokens if t not in known})
        whole = {t: np.int32(self._ids[t]).tobytes() for t in words if t in self._ids}
        known.update(whole)
        rest = [t for t in words if t not in whole]
        for at in range(0, len(rest), _WORDS):
            some = rest[at : at + _WORDS]
            known.update(zip(some, self.contract(some)))
        self._memo.update((x, b"".join(map(known.__getitem__, tokens))) for x, tokens in zip(new, split))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of whole texts; strings of special tokens are plain text."""
        for memo in (self._memo, self._words):
            if len(memo) > self._most:
                memo.clear()
        cut = [pieces(text) for text in texts]
        for found in cut:
            found[1:] = [" " + x for x in found[1:]]
        known = self._memo
        if new := list({x for found in cut for x in found if x not in known}):
            self._learn(new)
        return [b"".join(map(known.__getitem__, found)) for found in cut]

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """The bytes of documents whose ids lie one after the other in ``ids``."""
        tokens = pa.table({"doc": np.repeat(np.arange(len(sizes)), sizes), "pos": np.arange(len(ids)), "id": ids})
        found = self._query(_DECODE, "tokens", tokens)
        texts = [b""] * len(sizes)
        if found.num_rows:
            parts = found["parts"].combine_chunks()
            if len(parts.values) != len(ids):
                raise ValueError("an id is not in the vocabulary")
            # Tokens lie in order in one buffer, so a document is a slice of it.
            whole = parts.values.cast(pa.large_binary())
            ends = np.frombuffer(whole.buffers()[1], np.int64)[whole.offset :][parts.offsets.to_numpy()].tolist()
            data = whole.buffers()[2].to_pybytes()
            for doc, a, b in zip(found["doc"].to_pylist(), ends, ends[1:]):
                texts[doc] = data[a:b]
        return texts


@functools.lru_cache(maxsize=2)
def _bpe(ranks: str) -> RankedBpe:
    """One database for each worker process, kept between tasks."""
    return RankedBpe(ranks)


def _ranks(df: DataFrame, rank_file: str):
    ship_package(df.sparkSession)
    with open(rank_file, encoding="ascii") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encoded(docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (an array of token ids) of each row.

    A null text counts as empty and has no ids; repeated rows and null keys are
    returned like any other.  ``rank_file`` is read by the driver and sent to the
    tasks once.
    """
    ranks = _ranks(docs, rank_file)
    body = free_name([key], "body")
    rows = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias(body))
    schema = docs.select(F.col(key), F.array().cast("array<int>").alias("ids")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(ranks.value)
        for batch in batches:
            for part in sized_slices(batch, 1):
                found = bpe.encode(part.column(1).to_pylist())
                ends = np.cumsum([0, *map(len, found)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=[key, "ids"])

    return rows.mapInArrow(run, schema)


def decoded(rows: DataFrame, rank_file: str, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """``rows`` and the bytes that their ``ids`` stand for in the column ``name``,
    which must be new.  Null counts as no ids; an unknown id is an error."""
    ranks = _ranks(rows, rank_file)
    schema = rows.withColumn(name, F.lit(b"")).schema
    at = rows.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(ranks.value)
        for batch in batches:
            for part in sized_slices(batch, at, _TOKENS):
                column = part.column(at)
                sizes = column.value_lengths().fill_null(0).to_numpy()
                texts = bpe.decode(column.flatten().to_numpy(), sizes)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=schema.names)

    return rows.mapInArrow(run, schema)
