"""Tokenized corpora in binary files: one array of ids and its document
boundaries for each shard."""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.llm.common import stage
from fleetstream.llm.elias_fano import EliasFano, encode
from fleetstream.llm.pretokens import MEMO_PIECES, pieces
from fleetstream.llm.shared_files import Reader, open_beside, open_new, read_whole
from fleetstream.llm.token_count import slices
from fleetstream.session import ship_package


_TASK_IDS = 1 << 24  # ids that one task reads back
_LINES = 256  # new words encoded in one call; long texts leave the processor's caches
_LINE = re.compile(r"\S+(?:\n\S+)*")


class Encoder:
    """Encodes whole texts with a byte-level BPE file of the ``tokenizers``
    library into little-endian arrays, remembering the ids of pieces."""

    def __init__(self, spec: str, memo: int = MEMO_PIECES) -> None:
        # Spark runs one task on each core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(spec)
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._line_end = self._tokenizer.encode("\n", add_special_tokens=False).ids
        self._memo: dict[str, bytes] = {}
        self._most = memo

    def _library(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of words with a space before each.

        Most words go to the library many at a time, a line each, which saves
        most of its cost for each call: between visible characters, a line's end
        is a token of its own.  Where a tokenizer joins it to others, the number
        of line ends is not as expected, and each word is encoded by itself.
        """
        plain = [x for x in words if _LINE.fullmatch(x)] if len(self._line_end) == 1 else []
        found: dict[str, bytes] = {}
        for at in range(0, len(plain), _LINES):
            some = plain[at : at + _LINES]
            text = " " + "\n ".join(some) + "\n"
            ids = np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)
            ends = np.flatnonzero(ids == self._line_end[0])
            # A word with line ends of its own is over at the last of them.
            last = np.cumsum([x.count("\n") + 1 for x in some])
            if len(ends) == last[-1]:
                data, size = ids.tobytes(), self.dtype.itemsize
                stops = (ends[last - 1] * size).tolist()
                found.update((x, data[a:b]) for x, a, b in zip(some, [0, *(b + size for b in stops)], stops))
        rest = [x for x in words if x not in found]
        found.update(zip(rest, self._library([" " + x for x in rest])))
        return [found[x] for x in words]

    def _learn(self, new: set[str]) -> None:
        """Remember the ids of pieces that follow a space.  A full stop or comma
        after a letter is always a pre-token of its own, so such pieces share
        the ids of the word."""
        known = self._memo
        ended = {x for x in new if x[-1:] in (".", ",") and x[-2:-1].isalpha()}
        words = {x[:-1] for x in ended} | (new - ended)
        words = [x for x in words if x not in known]
        known.update(zip(words, self._words(words)))
        marks = dict(zip(".,", self._library([".", ","])))
        known.update({x: known[x[:-1]] + marks[x[-1]] for x in ended})

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self._memo) > self._most:
            self._memo.clear()
        get = self._memo.get
        cut = [None if any(s in text for s in self._special) else pieces(text) for text in texts]
        # Texts that contain a special token, and every text's first piece, go to the library as they are.
        heads = self._library([text if x is None else x[0] for x, text in zip(cut, texts)])
        tails = [x[1:] if x else [] for x in cut]
        ids = [list(map(get, x)) for x in tails]
        # Each piece is looked up once; only the places of new ones are filled in later.
        gaps = [[i for i, known in enumerate(found) if known is None] for found in ids]
        new = {x[i] for x, places in zip(tails, gaps) for i in places}
        if new:
            self._learn(new)
        result = []
        for head, x, found, places in zip(heads, tails, ids, gaps):
            for i in places:
                found[i] = get(x[i])
            result.append(head + b"".join(found))
        return result


@functools.lru_cache(maxsize=2)
def _encoder(spec: str) -> Encoder:
    """One encoder for each worker process, kept between tasks."""
    return Encoder(spec)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenize every row and write shards to ``folder`` in ascending key order;
    returns their index: ``key, shard, file, place, n_tokens``.

    Each document's ids are followed by ``end_id``.  A shard is an array of ids
    (16 bits each for vocabularies up to 65,536, else 32) and an Elias-Fano
    coded list of document boundaries.  Null keys come first; rows with equal
    keys are ordered by their texts' hashes.  A null text counts as empty and
    holds only the end id.  An empty table writes no files.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))
    schema = "key long, shard int, file string, place long, n_tokens long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec.value)
        end = np.array([end_id], encoder.dtype).tobytes()
        shard = TaskContext.get().partitionId()
        name = ids = None
        bounds = [np.zeros(1, np.int64)]
        place = 0
        for batch in batches:
            for part in slices(batch):
                if ids is None:
                    name, ids = open_new(folder, f"shard-{shard:05d}", ".ids")
                found = encoder.encode(part.column(1).to_pylist())
                ids.write(b"".join(x + end for x in found))
                sizes = np.fromiter(map(len, found), np.int64, len(found)) // encoder.dtype.itemsize + 1
                bounds.append(bounds[-1][-1] + np.cumsum(sizes))
                n = len(found)
                columns = [part.column(0), pa.array([shard] * n, pa.int32()), pa.array([name] * n), pa.array(range(place, place + n), pa.int64()), pa.array(sizes)]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "shard", "file", "place", "n_tokens"])
                place += n
        if ids is not None:
            ids.close()
            with open_beside(folder, name, ".ends") as ends:
                ends.write(encode(np.concatenate(bounds)))

    ordered = rows.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").select("key", "text")
    return stage(ordered.mapInArrow(run, schema), "token-files-index")


def read_token_files(index: DataFrame, folder: str, id_bytes: int = 2, with_ids: bool = False) -> DataFrame:
    """Read documents back from the shards that ``index`` (or any selection of
    its rows) names.

    Returns ``key, start, n_tokens, ids_crc32`` and, if asked for, ``ids``.
    ``start`` counts the ids of all earlier documents; ``ids_crc32`` is taken
    over the ids as little-endian 32-bit integers.
    """
    ship_package(index.sparkSession)
    shards = index.groupBy("shard", "file").agg(F.sum("n_tokens").alias("n"))
    # One row for each shard, so one task can add them up.
    before = Window.orderBy("shard", "file").rowsBetween(Window.unboundedPreceding, -1)
    bases = stage(shards.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")), "token-files-bases")
    schema = "key long, base long, n_tokens long, ids_crc32 long, first long" + (", ids array<int>" if with_ids else "")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(folder)
        name = bounds = None
        for batch in batches:
            keys, files, places, base = (batch.column(i) for i in range(4))
            files, places = files.to_pylist(), places.to_pylist()
            first, sizes, sums, ids = [], [], [], []
            for file, place in zip(files, places):
                if file != name:
                    name = file
                    bounds = EliasFano(read_whole(folder, file + ".ends"))
                a, b = bounds.select(place, place + 2).tolist()
                found = np.frombuffer(reader.read(file, a * id_bytes, (b - a) * id_bytes), f"<u{id_bytes}").astype("<u4")
                first.append(a)
                sizes.append(b - a)
                sums.append(zlib.crc32(found.tobytes()))
                if with_ids:
                    ids.append(found.astype(np.int32))
            columns = [keys, base, *(pa.array(x, pa.int64()) for x in (sizes, sums, first))]
            names = ["key", "base", "n_tokens", "ids_crc32", "first"]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)
        reader.close()

    # The index is narrow, so the number of tasks follows the ids it stands for.
    tasks = -(-(index.agg(F.sum("n_tokens")).first()[0] or 0) // _TASK_IDS) or 1
    wanted = index.join(bases, "file").select("key", "file", "place", "base")
    wanted = wanted.repartitionByRange(tasks, "file", "place").sortWithinPartitions("file", "place")
    found = wanted.mapInArrow(run, schema)
    columns = ["key", (F.col("base") + F.col("first")).alias("start"), "n_tokens", "ids_crc32"]
    return found.select(*columns, *(["ids"] if with_ids else []))
