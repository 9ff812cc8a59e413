"""Collocations: frequent phrases whose parts occur together far more often than
they would by chance."""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.llm.common import stage
from fleetstream.llm.phrase_trie import WORD, PhraseTrie
from fleetstream.llm.pretokens import sized_slices
from fleetstream.llm.sorted_arrays import SortedArrays, write_part
from fleetstream.session import new_work_dir, ship_package

# A-Z become small; characters that end a piece become a byte that no UTF-8 text
# holds, which is then a word of its own.  Bytes between words are spaces and tabs.
_BREAK = b"\xff"
_ENDS = b".,;:!?\n\x0b\x0c\r"
_TABLE = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + _ENDS, b"abcdefghijklmnopqrstuvwxyz" + _BREAK * len(_ENDS))
_MEMO = 500_000
_GROUP = 1 << 21  # phrases that one task merges at a time


def words(text: bytes) -> list[bytes]:
    """The words of a text in order, and a break wherever a piece ends."""
    return text.translate(_TABLE).replace(_BREAK, b" \xff ").split()


@functools.lru_cache(maxsize=8)
def _open(folder: str, parts: tuple) -> SortedArrays:
    return SortedArrays(folder, list(parts), 1)


class Vocabulary:
    """Ids of a language's frequent words; -1 for others and for breaks."""

    def __init__(self, folder: str, parts: tuple) -> None:
        self._table = _open(folder, parts)
        self._known: dict[str, dict[bytes, int]] = {}

    def ids(self, texts: list[bytes], langs: list[str]) -> np.ndarray:
        """All words of the texts; a break follows each text."""
        if sum(map(len, self._known.values())) > _MEMO:
            self._known.clear()
        cut = [words(t) for t in texts]
        new = {}
        for found, lang in zip(cut, langs):
            known = self._known.setdefault(lang, {_BREAK: -1})
            for w in set(found).difference(known):
                new[lang, w] = xxhash.xxh64_intdigest(lang.encode() + b"\0" + w, 42)
        if new:
            hashes = np.fromiter(new.values(), np.uint64, len(new)).view(np.int64)
            order = np.argsort(hashes)
            place = np.empty(len(new), np.int64)
            place[order] = self._table.find(hashes[order])[0]
            for (lang, w), i in zip(new, place.tolist()):
                self._known[lang][w] = i
        result: list[int] = []
        for found, lang in zip(cut, langs):
            result += map(self._known[lang].__getitem__, found)
            result.append(-1)
        return np.array(result, np.int64)


@functools.lru_cache(maxsize=2)
def _vocabulary(folder: str, parts: tuple) -> Vocabulary:
    """One for each worker process, kept between tasks."""
    return Vocabulary(folder, parts)


def _extended(shorter: np.ndarray, last: np.ndarray, types: int) -> np.ndarray:
    """Codes of phrases: id of the phrase without its last word, and that word's id."""
    return np.where((shorter < 0) | (last < 0), -1, shorter * types + last)


def _phrase_ids(at: np.ndarray, levels: tuple, folder: str, types: int) -> np.ndarray:
    """The id of the frequent phrase of ``len(levels) + 1`` words that starts at
    each place of ``at`` (word ids); -1 where there is none."""
    found = at
    for length, parts in enumerate(levels, 2):
        last = np.full(len(at), -1)
        last[: max(len(at) - length + 1, 0)] = at[length - 1 :]
        codes, place = np.unique(_extended(found, last, types), return_inverse=True)
        found = _open(folder, parts).find(codes)[0][place]
    return found


def _numbered(rows: DataFrame, folder: str, purpose: str) -> tuple[DataFrame, tuple]:
    """Store the column ``code`` of ``rows`` in sorted shared arrays; returns the
    rows with their ``id``, which is the code's place among all, and the arrays."""
    schema = rows.withColumns({"file": F.lit(""), "place": F.lit(0).cast("long")}).schema
    column = rows.columns.index("code")

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            codes = np.concatenate([b.column(column).to_numpy() for b in held])
            name, _ = write_part(folder, codes, np.zeros((len(codes), 1), np.int64))
            at = 0
            for b in held:
                place = pa.array(np.arange(at, at + b.num_rows))
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array([name] * b.num_rows), place], names=schema.names)
                at += b.num_rows

    written = stage(rows.repartitionByRange("code").sortWithinPartitions("code").mapInArrow(store, schema), purpose)
    # One row for each file.
    files = written.groupBy("file").agg(F.min("code").alias("first"), F.count(F.lit(1)).alias("size")).orderBy("first").collect()
    before = np.cumsum([0, *(f["size"] for f in files)]).tolist()
    starts = rows.sparkSession.createDataFrame([(f["file"], n) for f, n in zip(files, before)], "file string, before long")
    numbered = written.join(starts, "file").withColumn("id", F.col("before") + F.col("place"))
    return numbered.drop("file", "place", "before"), tuple((f["first"], f["file"], f["size"], 1) for f in files)


def _word_counts(texts: DataFrame) -> DataFrame:
    """``lang, word, a``: how often each language has each word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, counts in held.items():
                counts.pop(_BREAK, None)
                columns = [pa.array([lang] * len(counts)), pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "a"])
            held.clear()

        for batch in batches:
            for part in sized_slices(batch, 1):
                for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    held.setdefault(lang, Counter()).update(words(text))
                if sum(map(len, held.values())) > _MEMO:
                    yield from rows()
        yield from rows()

    found = texts.mapInArrow(count, "lang string, word binary, a long").groupBy("lang", "word").agg(F.sum("a").alias("a"))
    return found.withColumn("word", F.col("word").cast("string"))


def _as_ids(texts: DataFrame, folder: str, vocabulary: tuple) -> DataFrame:
    """The texts as runs of word ids (32 bits each), so that they are cut into words
    only once.  Of several rare words or breaks in a row, one is kept."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _vocabulary(folder, vocabulary)
        for batch in batches:
            for part in sized_slices(batch, 1):
                at = own.ids(part.column(1).to_pylist(), part.column(0).to_pylist())
                at = at[(at >= 0) | np.append(True, at[:-1] >= 0)]
                yield pa.RecordBatch.from_arrays([pa.array([at.astype("<i4").tobytes()])], names=["ids"])

    return texts.mapInArrow(run, "ids binary")


def _phrase_counts(corpus: DataFrame, length: int, least: int, folder: str, levels: tuple, types: int, most: int) -> DataFrame:
    """``code, a`` of the phrases of ``length`` words that occur ``least`` times.

    Only phrases whose first and last ``length - 1`` words are frequent are
    counted; others cannot be.  ``most`` is the number of phrases at most.  Tasks
    send sorted runs, cut by the first two words, to the task that merges
    that prefix.
    """
    groups = max(int(corpus.sparkSession.conf.get("spark.sql.shuffle.partitions")), most // _GROUP + 1)

    def runs(entries: list[tuple[bytes, int]]) -> Iterator[pa.RecordBatch]:
        if not entries:
            return
        ids = np.frombuffer(b"".join([phrase for phrase, _ in entries]), ">u4").reshape(-1, length)
        counts = np.fromiter((n for _, n in entries), np.int64, len(entries))
        prefix = ids[:, 0].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + ids[:, 1].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
        part = ((prefix >> np.uint64(32)) % np.uint64(groups)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        cuts = np.flatnonzero(np.append(True, np.diff(part[order]) != 0))
        ends = np.append(cuts[1:], len(order))
        wide = counts.max() >> 32
        columns = [
            pa.array(part[order][cuts]),
            # Ids lie column by column: first words repeat in a sorted run, which compresses well.
            pa.array([ids[order[a:b]].T.tobytes() for a, b in zip(cuts, ends)], pa.binary()),
            pa.array([counts[order[a:b]].astype("<i8" if wide else "<u4").tobytes() for a, b in zip(cuts, ends)], pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["part", "phrases", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie(length)
        for batch in batches:
            for packed in batch.column(0):
                at = np.frombuffer(packed.as_buffer(), "<i4").astype(np.int64)
                shorter = _phrase_ids(at, levels, folder, types)
                starts = np.flatnonzero((shorter[:-1] >= 0) & (shorter[1:] >= 0)) if len(at) > 1 else np.zeros(0, np.int64)
                codes = shorter[starts] * types + at[starts + length - 1]
                _, first, times = np.unique(codes, return_index=True, return_counts=True)
                phrases = at[starts[first][:, None] + np.arange(length)].astype(">u4").tobytes()
                size = length * WORD
                for i, n in enumerate(times.tolist()):
                    trie.add(phrases[i * size : (i + 1) * size], n)
                    if trie.full:
                        yield from runs(trie.spill())
        yield from runs(trie.spill(everything=True))

    def merge(table: pa.Table) -> pa.Table:
        ids, counts = [], []
        for phrases, times in zip(table["phrases"], table["counts"]):
            own = np.frombuffer(phrases.as_buffer(), ">u4").reshape(length, -1)
            ids.append(own)
            counts.append(np.frombuffer(times.as_buffer(), f"<u{len(times.as_buffer()) // own.shape[1]}").astype(np.int64))
        phrases = np.ascontiguousarray(np.concatenate(ids, 1).T)
        counts = np.concatenate(counts)
        whole = phrases.view(f"S{length * WORD}")[:, 0]
        order = np.argsort(whole, kind="stable")  # takes advantage of the sorted runs
        whole = whole[order]
        first = np.flatnonzero(np.append(True, whole[1:] != whole[:-1]))
        sums = np.add.reduceat(counts[order], first)
        frequent = phrases[order[first]][sums >= least].astype(np.int64)
        # Each phrase stands alone between breaks while its first words are looked up.
        shorter = _phrase_ids(np.pad(frequent, ((0, 0), (0, 1)), constant_values=-1).ravel(), levels, folder, types)
        return pa.table({"code": shorter[:: length + 1] * types + frequent[:, -1], "a": sums[sums >= least]})

    packs = corpus.mapInArrow(count, "part int, phrases binary, counts binary")
    return packs.groupBy("part").applyInArrow(merge, "code long, a long")


def frequent_phrases(docs: DataFrame, longest: int = 5, least: int = 100, text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Count words and phrases for each language.

    Returns ``lang, phrase, size, a`` for every word and phrase of up to
    ``longest`` words that occurs ``least`` times or more, and ``lang, n``, the
    number of all words.  A-Z count as small letters.  Phrases do not go across
    line ends or the marks ``.,;:!?``; overlapping occurrences all count.
    A null language is ``und``; a null text counts as empty.

    Each length is counted in a pass of its own, and only where both of its
    shorter parts are frequent, so rare phrases never leave the task that
    saw them.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "phrases")
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    counts = stage(_word_counts(texts), "phrases-words")
    totals = stage(counts.groupBy("lang").agg(F.sum("a").alias("n")), "phrases-totals")
    code = F.xxhash64(F.concat("lang", F.lit("\0"), "word")).alias("code")
    known, vocabulary = _numbered(counts.where(F.col("a") >= least).select(code, "lang", "word", "a"), folder, "phrases-vocabulary")
    known = known.select("id", "lang", F.col("word").alias("phrase"), "a")
    types = max(1, sum(p[2] for p in vocabulary))
    corpus = stage(_as_ids(texts, folder, vocabulary), "phrases-corpus")
    last = known.select(F.col("id").alias("last"), F.col("phrase").alias("word"))
    found, levels = [known.withColumn("size", F.lit(1))], ()
    for length in range(2, longest + 1):
        shorter = found[-1]
        number, most = shorter.agg(F.count(F.lit(1)), F.coalesce(F.sum("a"), F.lit(0))).first()
        if not number:
            break
        if number * types >= 1 << 63:
            raise ValueError(f"too many frequent phrases for codes of {length} words")
        rows = _phrase_counts(corpus, length, least, folder, levels, types, most)
        rows, parts = _numbered(rows, folder, f"phrases-{length}-codes")
        levels = (*levels, parts)
        rows = rows.withColumns({"first": F.expr(f"code div {types}"), "last": F.col("code") % types})
        start = shorter.select(F.col("id").alias("first"), "lang", "phrase")
        spelled = rows.join(start, "first").join(last, "last")
        spelled = spelled.select("id", "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "a", F.lit(length).alias("size"))
        found.append(stage(spelled, f"phrases-{length}"))
    every = functools.reduce(DataFrame.unionByName, found)
    return every.select("lang", "phrase", "size", "a"), totals


def phrase_score(a: Column, l: Column, r: Column, n: Column) -> Column:
    """``1000 * a * n / (l * r)``, rounded down; decimals of 38 digits hold the
    products of counts exactly."""
    a, l, r, n = (c.cast("decimal(17,0)") for c in (a, l, r, n))
    return F.call_function("div", a * n * 1000, l * r)


def collocations(docs: DataFrame, top: int = 2000, longest: int = 5, least: int = 100, text: str = "text", lang: str = "lang") -> DataFrame:
    """The best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase that occurs ``a`` times is cut in two where its parts, which occur
    ``l`` and ``r`` times among ``n`` words, explain it best; its score is
    ``1000 * a * n / (l * r)``, rounded down.  Of equal cuts, the first counts.
    Phrases that never occur outside a longer one are left out.  Equal scores
    are ordered by ``a``, then by the phrase.  Counting is as in
    ``frequent_phrases``; languages without such phrases have no rows.
    """
    every, totals = frequent_phrases(docs, longest, least, text, lang)
    every = stage(every, "phrases-all")
    phrases = every.where("size > 1")
    parts = F.split("phrase", " ")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice(parts, 1, F.col("k")), " ").alias("first"),
        F.array_join(F.slice(parts, F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("rest"),
    )
    first = every.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    rest = every.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    score = phrase_score(*map(F.col, "alrn"))
    scored = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).join(totals, "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("cut"))
    # Every shorter phrase inside a longer one that occurs as often.
    size = F.col("size")
    inside = phrases.where("size > 2").withColumn("m", F.explode(F.sequence(F.lit(2), size - 1)))
    inside = inside.withColumn("i", F.explode(F.sequence(F.lit(1), size - F.col("m") + 1)))
    inside = inside.select("lang", F.array_join(F.slice(parts, F.col("i"), F.col("m")), " ").alias("phrase"), "a").distinct()
    kept = lowest.join(inside, ["lang", "phrase", "a"], "left_anti").select("lang", "phrase", "a", "n", "cut.*")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each share of a language first, so that no task sorts a whole language.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
