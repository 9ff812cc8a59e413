"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.llm.common import free_name, stage, stored_row
from fleetstream.llm.components import connected_components
from fleetstream.session import ship_package

SEED = 42
_CHUNK = 1 << 15  # shingles whose bits are counted at once


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    Letters A-Z are lower-cased and words joined by single spaces; a text with
    fewer than ``shingle`` words counts as one shingle, and one without words
    has fingerprint 0.  A bit is set if more than half of the shingles' XXH64
    hashes (seed 42) have it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - shingle + 1].tolist()
    stops = ends[shingle - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), _CHUNK):
        spans = zip(starts[at : at + _CHUNK], stops[at : at + _CHUNK])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.dtype("<u8"))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * ones > len(starts), bitorder="little")
    return int(majority.view(np.dtype("<u8"))[0])


def fingerprints(docs: DataFrame, keep: list[str], text: str = "text", shingle: int = 3) -> DataFrame:
    """The columns ``keep`` of every row and its ``fingerprint`` as a signed long."""
    ship_package(docs.sparkSession)
    body = free_name(keep, "body")
    rows = docs.select(*keep, F.col(text).cast("binary").alias(body))
    out = rows.drop(body).withColumn("fingerprint", F.lit(0).cast("long")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = batch.column(len(keep))
            made = np.fromiter((fingerprint(x.as_py(), shingle) for x in bodies), np.uint64, len(bodies))
            columns = [*batch.columns[: len(keep)], pa.array(made.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "fingerprint"])

    return rows.mapInArrow(run, out)


def _stars(members: list[int], distance: int) -> tuple[list[int], list[int]]:
    """Links that connect what is connected among ``members`` by pairs within
    ``distance`` bits: at most one for each member."""
    if len(members) == 2:
        a, b = members
        return ([a], [b]) if ((a ^ b) & (2**64 - 1)).bit_count() <= distance else ([], [])
    prints = np.array(members, np.int64).view(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= distance
    label = np.arange(len(prints))
    while True:
        lower = np.where(near, label[None, :], len(prints)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    moved = np.flatnonzero(label != np.arange(len(prints)))
    signed = prints.view(np.int64)
    return signed[moved].tolist(), signed[label[moved]].tolist()


def links(prints: DataFrame, distance: int = 3, tile: int = 512) -> DataFrame:
    """Links (``a``, ``b``) that join every pair of fingerprints at most
    ``distance`` (1 to 3) bits apart, directly or through others.

    ``prints`` has one column of distinct fingerprints.  Two fingerprints within
    three bits differ by at most one bit in one of their two 32-bit segments.
    So each fingerprint is filed in the two tables under its segments, and looks
    up its segments with each one of their set bits cleared: of two segments
    that differ in one bit, one has it set, so half of the Hamming ball finds
    every pair.  Whole distances are then verified.

    Fingerprints that meet in one place are compared in tiles of bounded size,
    and a tile reports a connecting set of links instead of all pairs, so a
    segment shared by very many fingerprints neither fills one task nor
    multiplies rows.
    """
    if not 1 <= distance <= 3:
        raise ValueError("two tables find all pairs for distances from 1 to 3")
    ship_package(prints.sparkSession)
    fp = F.col(prints.columns[0])
    segments = prints.select(fp.alias("fp")).select(
        "fp",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("side"), F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF)).alias("part")),
                F.struct(F.lit(1).alias("side"), F.shiftrightunsigned("fp", 32).alias("part")),
            )
        ).alias("s"),
    )
    place = (F.col("s.side") * F.lit(1 << 32)).cast("long")
    filed = segments.select((place + F.col("s.part")).alias("place"), "fp")
    cleared = F.expr("filter(transform(sequence(0, 31), i -> s.part & ~shiftleft(1L, i)), x -> x <> s.part)")
    probes = segments.select("fp", place.alias("side"), F.explode(cleared).alias("part"))
    probes = probes.select((F.col("side") + F.col("part")).alias("place"), "fp")
    taken = stage(filed.select("place").distinct(), "simhash-filed")
    met = probes.join(taken, "place", "left_semi").union(filed)
    met = stage(met, "simhash-places")
    counts = met.groupBy("place").count().where("count > 1")
    counts = stage(counts.select("place", F.ceil(F.col("count") / tile).cast("int").alias("blocks")), "simhash-counts")
    blocks = met.join(counts, "place").select(
        "place", "fp", F.pmod(F.xxhash64("fp"), "blocks").alias("own"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("other")
    )
    tiles = blocks.groupBy("place", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(
        F.collect_set("fp").alias("members")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left: list[int] = []
            right: list[int] = []
            for members in batch.column(0):
                members = members.as_py()
                if len(members) > 1:
                    a, b = _stars(members, distance)
                    left += a
                    right += b
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], names=["a", "b"])

    return tiles.select("members").mapInArrow(run, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3, keep: list[str] | None = None
) -> DataFrame:
    """Every row's key, ``fingerprint`` (signed long), ``component_id`` and the
    group's own fingerprint ``group_print``.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest key reachable over links, the row's
    own included.  Null texts count as empty; texts without words share
    fingerprint 0 and are linked like any other.  Null keys never become a
    component's id unless it has no other.  Repeated rows are all returned.
    ``keep`` names further columns to carry along.  Only distinct fingerprints
    are compared, so exact copies cost nothing.
    """
    columns = [key, *(keep or [])]
    prints = stage(fingerprints(docs, columns, text, shingle), "simhash-prints")
    first = stage(prints.groupBy("fingerprint").agg(F.min(key).alias("first")), "simhash-first")
    groups = connected_components(links(first.select("fingerprint"), distance))
    labelled = first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    labelled = stage(
        labelled.select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "simhash-roots"
    )
    smallest = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    named = labelled.join(smallest, "root").select("fingerprint", "component_id", F.col("root").alias("group_print"))
    named = stage(named, "simhash-named")
    return prints.join(named, "fingerprint").select(*columns, "fingerprint", "component_id", "group_print")


def drop_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """The input rows with one document of each near-duplicate group: the one
    with the smallest key (of repeated rows with that key, one).

    ``docs`` must be a table read from Parquet files: it is scanned twice, and
    the narrow list of rows to drop is joined by their places in the files.
    """
    row = free_name(docs.columns, "stored_row")
    numbered = docs.withColumn(row, stored_row(docs))
    found = stage(near_duplicates(numbered, key, text, shingle, distance, [row]), "simhash-groups")
    order = F.struct(F.col(key).isNull().alias("a"), F.col(key).alias("b"), F.col(row).alias("c"))
    kept = stage(found.groupBy("group_print").agg(F.min(order)["c"].alias("kept")), "simhash-kept")
    drop = found.join(kept, "group_print").where(F.col(row) != F.col("kept"))
    return numbered.join(stage(drop.select(row), "simhash-drop"), row, "left_anti").select(*docs.columns)
