"""Language-model scores: an interpolated n-gram model with modified
Kneser-Ney discounts, counted in Spark and mapped into memory by the workers."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream.llm.common import stage
from fleetstream.llm.follower_runs import FollowerRuns, context_sums, write_runs, write_values
from fleetstream.llm.sorted_arrays import (
    PACKED_SCHEMA,
    SortedArrays,
    flush_batches,
    merge,
    packed,
    part_list,
    unpacked,
    write_part,
)
from fleetstream.llm.token_count import slices
from fleetstream.session import new_work_dir, ship_package

_END = xxhash.xxh64_intdigest(b"")  # no word is empty


@dataclass(frozen=True)
class Level:
    """The n-grams of one length.  An n-gram's key is its context's id and its
    last token's id; its own id is its position among the sorted keys.  A
    context of starts only has the id after the last n-gram of its length."""

    grams: tuple  # runs with counts; below the longest n-grams, numbers of distinct tokens before each
    size: int  # distinct n-grams
    discounts: tuple[float, float, float]


@dataclass(frozen=True)
class Model:
    """What a worker needs to open the model's files."""

    folder: str
    tokens: int  # N: training tokens
    types: int  # V: distinct training tokens
    words: tuple  # word hash: count
    levels: tuple[Level, ...]  # for n-grams of two tokens, of three, and so on
    endings: tuple  # id: number of distinct tokens before it
    ending_discounts: tuple[float, float, float]
    ending_sizes: tuple[int, int, int, int]  # all distinct pairs; words with one, two, more predecessors


def discounts(counts: list[int]) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts for counts of one, two and three or more,
    from how many n-grams occur once, twice, three and four times.

    Small samples can lack one of these; a discount is kept between a tenth of
    a count and the count less a tenth.
    """
    n1, n2, n3, n4 = (max(n, 1) for n in counts)
    y = n1 / (n1 + 2 * n2)
    raw = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return tuple(min(max(d, 0.1), k - 0.1) for k, d in enumerate(raw, 1))


def _token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of a run of texts, and each text's number of tokens.

    Tokens are words (A-Z lower-cased) and one end for each text.
    """
    digest = xxhash.xxh64_intdigest
    hashes: list[int] = []
    sizes = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = text.as_py().lower().split()
        hashes += map(digest, words)
        hashes.append(_END)
        sizes[i] = len(words) + 1
    return np.array(hashes, np.uint64).view(np.int64), sizes


def _previous(ids: np.ndarray, sizes: np.ndarray, start: int) -> np.ndarray:
    """The id before each token; ``start`` before the first one of a text."""
    before = np.empty_like(ids)
    before[1:] = ids[:-1]
    before[np.cumsum(sizes) - sizes] = start
    return before


def _find(keys: np.ndarray, table: SortedArrays) -> tuple[np.ndarray, np.ndarray]:
    distinct, inverse = np.unique(keys, return_inverse=True)
    place, values = table.find(distinct)
    return place[inverse], values[inverse]


def _place(keys: np.ndarray, runs: FollowerRuns) -> np.ndarray:
    distinct, inverse = np.unique(keys, return_inverse=True)
    return runs.find(distinct)[inverse]


def _bits(types: int) -> int:
    """How many bits of an n-gram's key the last token's id takes."""
    return max(1, types.bit_length())


def _keys(contexts: np.ndarray, ids: np.ndarray, bits: int) -> np.ndarray:
    return np.where((contexts < 0) | (ids < 0), -1, (contexts << bits) | ids)


def _contexts(ids: np.ndarray, sizes: np.ndarray, tables: list[FollowerRuns], starts: list[int], bits: int) -> list[np.ndarray]:
    """The ids of the contexts of one token, of two and so on before each token.

    ``tables`` hold the n-grams of two tokens and more, ``starts`` the ids of
    contexts of starts only.
    """
    found = [_previous(ids, sizes, starts[0])]
    for table, start in zip(tables, starts[1:]):
        found.append(_previous(_place(_keys(found[-1], ids, bits), table), sizes, start))
    return found


def _without_first(keys: np.ndarray, tables: list[FollowerRuns], starts: list[int], bits: int) -> np.ndarray:
    """The keys of n-grams less their first token; ``tables`` and ``starts`` are
    those of all shorter n-grams, as for ``_contexts``."""
    last = keys & ((1 << bits) - 1)
    if not tables:
        return last
    contexts, inverse = np.unique(keys >> bits, return_inverse=True)
    inner = contexts < starts[-1]
    shorter = _without_first(tables[-1].keys_at(contexts[inner]), tables[:-1], starts[:-1], bits)
    place = np.full(len(contexts), starts[-2])
    place[inner] = _place(shorter, tables[-2]) if len(tables) > 1 else shorter
    return (place[inverse] << bits) | last


@functools.lru_cache(maxsize=16)
def _open(folder: str, parts: tuple, width: int) -> SortedArrays:
    return SortedArrays(folder, list(parts), width)


@functools.lru_cache(maxsize=16)
def _open_runs(folder: str, parts: tuple, bits: int) -> FollowerRuns:
    return FollowerRuns(folder, parts, bits)


_WRITTEN = "first long, file string, value_bytes long, size long, n1 long, n2 long, n3 long, n4 long, total long"


def _written(folder: str, keys: np.ndarray, values: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Store a part and report it with its counts of counts."""
    name, value_bytes = write_part(folder, keys, values)
    first = int(keys[0]) if len(keys) else 0
    return _row(_WRITTEN, first, name, value_bytes, len(keys), *_sizes(counts))


def _sizes(counts: np.ndarray) -> list[int]:
    """How many counts are one, two, three and four, and their total."""
    return [*(int((counts == k).sum()) for k in (1, 2, 3, 4)), int(counts.sum())]


def _row(schema: str, *values) -> pa.Table:
    return pa.table([pa.array([x]) for x in values], names=[x.split()[0] for x in schema.split(", ")])


_RUNS = "part long, first long, contexts long, file string, size long"
_VALUES = "counts_file string, large_counts long, sums_file string, large_sums long, n1 long, n2 long, n3 long, n4 long, total long"


def train(docs: DataFrame, text: str = "text", order: int = 2) -> Model:
    """Count n-grams of up to ``order`` (2 or more) tokens over all rows of ``docs``; null texts count as empty.
    Without rows, the model knows only the unknown token, with probability 1.

    Words get the positions of their hashes in a sorted array as ids, n-grams
    those of their keys.  A context's id and a word's id share a 64-bit key; an
    error is raised if there are too many of them for that.  Tasks
    merge their own counts before the shuffle and send them as packed arrays to
    one of ``spark.sql.shuffle.partitions`` key ranges, so a very frequent word
    or pair costs one entry for each task.  Workers map the model's files into
    memory, so the checkpoint folder must be a mounted one.
    """
    if order < 2:
        raise ValueError("the model needs n-grams of two tokens at least")
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "ngrams")
    if "://" in folder:
        raise ValueError(f"the model's files are mapped into memory, which needs a mounted checkpoint folder, not {folder}")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (np.unique(_token_hashes(part.column(0))[0], return_counts=True) for b in batches for part in slices(b))
        # The upper 32 bits of a hash, from lowest to highest, in equal ranges.
        yield from flush_batches(found, lambda keys: (((keys >> 32) + 2**31) * ranges) >> 32)

    def store_words(table: pa.Table) -> pa.Table:
        keys, counts = unpacked(table)
        return _written(folder, keys, counts[:, None], counts)

    words = texts.mapInArrow(words_of, PACKED_SCHEMA).groupBy("part").applyInArrow(store_words, _WRITTEN)
    words = stage(words, "ngrams-words")
    tokens, types = words.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("size"), F.lit(0))).first()
    word_parts = tuple(part_list(words))
    bits = _bits(types)
    starts = [types]
    known: list[tuple] = []  # the n-grams of two tokens and more whose ids longer ones need

    def part_of(keys: np.ndarray, length: int) -> np.ndarray:
        """Ranges of words, or of contexts, so that a context's n-grams stay together."""
        return keys * ranges // types if length == 1 else (keys >> bits) * ranges // (starts[length - 2] + 1)

    def counted(length: int) -> DataFrame:
        """Packed counts of the n-grams of ``length`` tokens."""
        if (starts[-1] + 1) << bits >= 1 << 63:
            raise ValueError(f"too many distinct words and contexts for n-grams of {length} tokens")

        def grams_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words = _open(folder, word_parts, 1)
            tables = [_open_runs(folder, parts, bits) for parts in known]

            def grams() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                for batch in batches:
                    for part in slices(batch):
                        hashes, sizes = _token_hashes(part.column(0))
                        ids, _ = _find(hashes, words)
                        context = _contexts(ids, sizes, tables, starts, bits)[-1]
                        yield np.unique(_keys(context, ids, bits), return_counts=True)

            yield from flush_batches(grams(), lambda keys: part_of(keys, length))

        return texts.mapInArrow(grams_of, PACKED_SCHEMA)

    def store(table: pa.Table) -> pa.Table:
        keys, counts = unpacked(table)
        return _written(folder, keys, counts[:, None], counts)

    def store_runs(table: pa.Table) -> pa.Table:
        return _row(_RUNS, table["part"][0].as_py(), *write_runs(folder, unpacked(table)[0], bits))

    def run_parts(written: DataFrame) -> dict[int, tuple]:
        """The runs' files by part: one row for each."""
        return {r[0]: tuple(r[1:]) for r in written.select(*(x.split()[0] for x in _RUNS.split(", "))).collect()}

    files: dict[int, dict[int, tuple]] = {}
    for length in range(2, order):
        runs = stage(counted(length).groupBy("part").applyInArrow(store_runs, _RUNS), f"ngrams-{length}-ids")
        files[length] = run_parts(runs)
        known.append(tuple(files[length].values()))
        starts.append(sum(p[3] for p in known[-1]))

    both = f"{_RUNS}, {_VALUES}, ending_part int, keys binary, counts binary"

    def stored(packs: DataFrame, length: int) -> DataFrame:
        """Store the counts of n-grams and of their contexts, and the longest
        n-grams themselves; shorter ones are stored already.  Also returns the
        packed counts of distinct tokens before each n-gram that is one token
        shorter."""

        def store_grams(table: pa.Table) -> pa.Table:
            part = table["part"][0].as_py()
            keys, counts = unpacked(table)
            runs = write_runs(folder, keys, bits) if length == order else files[length][part]
            values = *write_values(folder, counts), *write_values(folder, context_sums(keys, counts, bits))
            row = _row(f"{_RUNS}, {_VALUES}", part, *runs, *values, *_sizes(counts))
            # Each distinct n-gram gives what follows its first token one more predecessor.
            tables = [_open_runs(folder, parts, bits) for parts in known[: length - 2]]
            endings, times = np.unique(_without_first(keys, tables, starts[: length - 1], bits), return_counts=True)
            more = pa.Table.from_batches([packed(endings, times, part_of(endings, length - 1))])
            more = more.rename_columns(["ending_part", "keys", "counts"])
            # The files' description stands in the first row only.
            for name in row.column_names:
                filler = pa.nulls(len(more) - 1, row.schema.field(name).type)
                more = more.append_column(name, pa.chunked_array([*row[name].chunks, filler]))
            return more.select([x.split()[0] for x in both.split(", ")])

        return stage(packs.groupBy("part").applyInArrow(store_grams, both), f"ngrams-{length}")

    def sums(written: DataFrame) -> list[int]:
        return [x or 0 for x in written.agg(*(F.sum(c) for c in ("n1", "n2", "n3", "n4", "size", "total"))).first()]

    levels: list[Level] = []
    packs = counted(order)
    for length in range(order, 1, -1):
        found = stored(packs, length)
        packs = found.select(F.col("ending_part").alias("part"), "keys", "counts")
        written = found.where("file is not null")
        parts = written.select("first", "contexts", "file", "size", "counts_file", "large_counts", "sums_file", "large_sums")
        n = sums(written)
        levels.insert(0, Level(tuple(tuple(r) for r in parts.collect()), n[4], discounts(n[:4])))
    endings = stage(packs.groupBy("part").applyInArrow(store, _WRITTEN), "ngrams-endings")
    e = sums(endings)
    return Model(
        folder, tokens, types, word_parts, tuple(levels), tuple(part_list(endings)),
        discounts(e[:4]), (e[5], e[0], e[1], e[4] - e[0] - e[1]),
    )


def _discounted(counts: np.ndarray, by: tuple[float, float, float]) -> np.ndarray:
    return np.maximum(counts - np.array([0.0, *by])[np.minimum(counts, 3)], 0.0)


def _shortest(ids: np.ndarray, model: Model) -> np.ndarray:
    """The probability of each token whatever comes before it."""
    # One more type stands for all unknown words, so probabilities add up to 1.
    total, once, twice, often = model.ending_sizes
    total = max(total, 1)
    kept = np.dot((once, twice, often), model.ending_discounts) / total
    _, before = _find(ids, _open(model.folder, model.endings, 1))
    return _discounted(before[:, 0], model.ending_discounts) / total + (kept if model.types else 1.0) / (model.types + 1)


def _longer(chance: np.ndarray, level: Level, context: np.ndarray, ids: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each token after a context, given that after one token
    less, and the ids of the n-grams that they make."""
    bits = _bits(model.types)
    # The id after the last word's follows no context, so it stands for unknown words.
    keys, inverse = np.unique(_keys(context, np.where(ids < 0, model.types, ids), bits), return_inverse=True)
    place, together, (total, *seen) = _open_runs(model.folder, level.grams, bits).look_up(keys)
    followers = np.maximum(total, 1)
    weight = np.where(total > 0, np.dot(level.discounts, seen) / followers, 1.0)
    own = _discounted(together, level.discounts) / followers
    return own[inverse] + weight[inverse] * chance, place[inverse]


def chances(contexts: np.ndarray | list[np.ndarray], ids: np.ndarray, model: Model) -> np.ndarray:
    """The probability of each token after its contexts of one token, of two and
    so on; -1 is an unknown token or context."""
    chance = _shortest(ids, model)
    for level, context in zip(model.levels, np.atleast_2d(contexts)):
        chance, _ = _longer(chance, level, context, ids, model)
    return chance


def log_scores(texts: pa.Array, model: Model) -> tuple[np.ndarray, ...]:
    """Tokens, known tokens, add-one unigram and n-gram log10 probability of each text."""
    hashes, sizes = _token_hashes(texts)
    ids, counts = _find(hashes, _open(model.folder, model.words, 1))
    counts = counts[:, 0]
    offsets = np.cumsum(sizes) - sizes
    base = np.log10((counts + 1) / (model.tokens + model.types + 1))
    chance, context = _shortest(ids, model), _previous(ids, sizes, model.types)
    for level in model.levels:
        chance, grams = _longer(chance, level, context, ids, model)
        context = _previous(grams, sizes, level.size)
    return (
        sizes,
        np.add.reduceat((counts > 0).astype(np.int64), offsets),
        np.add.reduceat(base, offsets),
        np.add.reduceat(np.log10(chance), offsets),
    )


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """``key, n_tokens, n_known, base_score, score`` for each row, and the
    columns ``keep``.

    ``score`` is the text's log10 probability under the model, its end
    included; perplexity is ``10 ** (-score / n_tokens)``.  ``base_score`` is
    that of single tokens with one added to each count.  Null texts count as
    empty and hold only the end.
    """
    ship_package(docs.sparkSession)
    kept = [c.alias(name) for name, c in (keep or {}).items()]
    body = F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("body")
    rows = docs.select(body, F.col(key).alias(key), *kept)
    added = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}
    schema = rows.drop("body").withColumns({c: F.lit(0).cast(t) for c, t in added.items()}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                columns = part.columns[1:] + [pa.array(x) for x in log_scores(part.column(0), model)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(run, schema)
