"""Benchmark decontamination: every passage of a corpus queries a BM25 index
of test items, and retrieved pairs are verified word by word."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.llm.common import free_name, stage, stored_row
from fleetstream.llm.token_count import slices
from fleetstream.session import ship_package

SHINGLE = 5
_AT_ONCE = 1 << 17  # words whose bounds are added up at once
_BLOCK = 4  # items whose largest term weights bound a passage's score together
_ANSWER = re.compile(rb"(?<=[.!?])\s+(?=\S)")


def _words(text: bytes) -> list[bytes]:
    return text.lower().split()


def _shingles(words: list[bytes]) -> set[bytes]:
    n = min(SHINGLE, len(words))
    return {b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()


def split_item(text: bytes) -> tuple[list[bytes], list[bytes]]:
    """Question and answer words of a test item: the answer is the last
    sentence, or the last quarter of a text of one sentence."""
    sentences = [s for s in _ANSWER.split(text.strip()) if s]
    if len(sentences) > 1:
        answer = _words(sentences[-1])
        return _words(text)[: -len(answer)], answer
    words = _words(text)
    cut = len(words) - max(1, len(words) // 4)
    return words[:cut], words[cut:]


@dataclass
class Index:
    """An inverted index over one set of items, for use inside tasks.

    Postings are ordered by term and, within a term, by block of items, so the
    postings of a term in one block are one slice.  ``bounds`` has each term's
    largest weight in each block.  An item's weights are its BM25 weights over
    their sum: a passage with all of its words scores 1.
    """

    items: list[tuple[int, bytes]]
    terms: dict[bytes, int]
    bounds: np.ndarray
    first: np.ndarray
    item: np.ndarray
    weight: np.ndarray
    longest: int

    @classmethod
    def build(cls, items: list[tuple[int, bytes]], k1: float = 1.2, b: float = 0.75) -> Index:
        # Items of like length stand together: their weights are alike, so the bounds are tight.
        items = sorted((i for i in items if _words(i[1])), key=lambda i: (len(_words(i[1])), i[0]))
        counts = [Counter(_words(text)) for _, text in items]
        lengths = [sum(c.values()) for c in counts]
        mean = sum(lengths) / max(1, len(items))
        having = Counter(w for c in counts for w in c)
        terms = {w: i for i, w in enumerate(sorted(having), 1)}  # 0 stands for all other words
        blocks = -(-len(items) // _BLOCK)
        found = []
        for i, (count, length) in enumerate(zip(counts, lengths)):
            weights = {
                w: math.log(1 + (len(items) - having[w] + 0.5) / (having[w] + 0.5)) * n * (k1 + 1) / (n + k1 * (1 - b + b * length / mean))
                for w, n in count.items()
            }
            total = sum(weights.values())
            found += [(terms[w] * blocks + i // _BLOCK, i, x / total) for w, x in weights.items()]
        found.sort()
        place = np.array([x[0] for x in found], np.int64)
        weight = np.array([x[2] for x in found], np.float32)
        bounds = np.zeros((len(terms) + 1) * blocks, np.float32)
        np.maximum.at(bounds, place, weight)
        first = np.searchsorted(place, np.arange(len(bounds) + 1))
        item = np.array([x[1] for x in found], np.int64)
        return cls(items, terms, bounds.reshape(len(terms) + 1, blocks), first, item, weight, max(lengths, default=1))

    def above(self, ids: np.ndarray, least: float) -> Iterator[tuple[int, int, int, float]]:
        """(from, to, item, score) of every passage and item that reach ``least``.

        ``ids`` are one text's terms.  Passages are twice the longest item's
        length and overlap by half, so one of them holds any copy of an item
        whole.  A block whose bound for a passage is under ``least`` is skipped
        with all its items; in the others the postings give exact scores.
        """
        step, blocks = self.longest, self.bounds.shape[1]
        halves = []
        size = step * max(1, _AT_ONCE // step)
        for at in range(0, len(ids), size):
            part = ids[at : at + size]
            halves.append(np.add.reduceat(self.bounds[part], np.arange(0, len(part), step)))
        half = np.concatenate(halves)
        bound = half[:-1] + half[1:] if len(half) > 1 else half
        passages, reached = np.nonzero(bound >= least)
        for p, group in zip(*_runs(passages)):
            a, b = int(p) * step, int(p + 2) * step
            terms = np.unique(ids[a:b])
            terms = terms[terms > 0]
            for block in reached[group].tolist():
                place = terms * blocks + block
                starts, sizes = self.first[place], self.first[place + 1] - self.first[place]
                ends = np.cumsum(sizes)
                if not len(ends) or not ends[-1]:
                    continue
                at = np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)
                scores = np.bincount(self.item[at] - block * _BLOCK, self.weight[at], _BLOCK)
                for i in np.flatnonzero(scores >= least).tolist():
                    yield a, b, block * _BLOCK + i, float(scores[i])


def _runs(values: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Distinct values of a sorted array and the slice that holds each."""
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
    return values[first], [slice(a, b) for a, b in zip(first, np.append(first[1:], len(values)))]


class Passage:
    """The words of a passage, and its five-word shingles, to look up items in."""

    def __init__(self, words: list[bytes]) -> None:
        self.words = set(words)
        self.shingles = _shingles(words)
        self.text = b" %b " % b" ".join(words)

    def overlaps(self, item: bytes) -> tuple[float, float, float]:
        """Shares of an item's five-word shingles, of its question's and of its
        answer's words that the passage holds.  A shorter item is one shingle."""
        whole = _shingles(_words(item))
        found = sum(s in self.shingles for s in whole) if len(whole) > 1 else sum(b" %b " % s in self.text for s in whole)
        question, answer = split_item(item)
        share = lambda part: sum(w in self.words for w in part) / len(part) if part else 1.0
        return found / len(whole), share(question), share(answer)


def matches(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    least_score: float = 0.7,
    least_overlap: float = 0.8,
    items_at_once: int = 1024,
    keep: list[str] | None = None,
) -> DataFrame:
    """Every document and test item where a passage of the document holds the item.

    Returns ``key``, the columns ``keep``, ``item_id, score, overlap,
    question_overlap, answer_overlap`` of the best passage.  Retrieval asks for
    ``least_score`` of the item's own BM25 score.  Verification asks for
    ``least_overlap`` of its five-word shingles and of its question's words, and
    half of its answer's words.

    The items go through the corpus in sets of about ``items_at_once``, so the
    index that tasks hold is bounded however large the benchmark is.  Null and
    empty texts match nothing.
    """
    spark = docs.sparkSession
    ship_package(spark)
    keep = keep or []
    items = benchmark.select(
        F.col(item_key).cast("long").alias("i"), F.col(item_text).cast("binary").alias("t")
    ).where("t is not null")
    sets = max(1, math.ceil(items.count() / items_at_once))
    body = free_name([key, *keep], "body")
    rows = docs.select(key, *keep, F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias(body))
    added = {"item_id": "long", "score": "double", "overlap": "double", "question_overlap": "double", "answer_overlap": "double"}
    schema = rows.drop(body).withColumns({c: F.lit(0).cast(t) for c, t in added.items()}).schema
    width = 1 + len(keep)

    def scan(index) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known: Index = index.value
            for batch in batches:
                for part in slices(batch):
                    rows_found, values = [], []
                    for row, data in enumerate(part.column(width)):
                        words = _words(data.as_py())
                        ids = np.fromiter(map(known.terms.get, words, repeat(0)), np.int64, len(words))
                        best: dict[int, tuple] = {}
                        start = passage = None
                        for a, b, i, score in known.above(ids, least_score) if len(ids) and known.items else ():
                            if a != start:
                                start, passage = a, Passage(words[a:b])
                            whole, question, answer = passage.overlaps(known.items[i][1])
                            if whole >= least_overlap and question >= least_overlap and answer >= 0.5:
                                best[i] = max(best.get(i, (0.0,)), (whole, score, question, answer))
                        for i, (whole, score, question, answer) in best.items():
                            rows_found.append(row)
                            values.append((known.items[i][0], score, whole, question, answer))
                    columns = [c.take(pa.array(rows_found, pa.int64())) for c in part.columns[:width]]
                    types = [pa.int64(), *[pa.float64()] * 4]
                    columns += [pa.array([v[k] for v in values], t) for k, t in enumerate(types)]
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)

        return rows.mapInArrow(run, schema)

    found = None
    for n in range(sets):
        some = items.where(F.pmod(F.xxhash64("i", "t"), F.lit(sets)) == n).collect()
        index = spark.sparkContext.broadcast(Index.build([(r.i, bytes(r.t)) for r in some]))
        found = scan(index) if found is None else found.union(scan(index))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The input rows whose texts hold no test item.

    ``docs`` must be a table read from Parquet files: it is scanned twice, and
    the list of rows to drop is joined by their places in the files.
    """
    row = free_name(docs.columns, "stored_row")
    numbered = docs.withColumn(row, stored_row(docs))
    drop = stage(matches(numbered, benchmark, row, text).select(row).distinct(), "contaminated")
    return numbered.join(drop, row, "left_anti").select(*docs.columns)
