"""Web archives: write pages as WARC records with an index, read selected
records back by coalesced byte ranges."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.llm.common import stage, stored_row
from fleetstream.llm.shared_files import Reader, coalesced, open_new
from fleetstream.session import ship_package

INDEX_SCHEMA = (
    "file string, offset long, length long, url string, digest string, key long, record_type string, refers_to long"
)
RECORD_SCHEMA = (
    "key long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
)
_TASK_BYTES = 1 << 24  # compressed records that one task reads
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_IDS = uuid.uuid5(uuid.NAMESPACE_URL, "urn:fleetstream:warc-records")


def _record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(_IDS, ':'.join(map(str, parts)))}>"


def _record(key: int | None, url: str | None, payload: bytes, first: int | None, revisit: bool, place: str, date: str) -> tuple[bytes, str]:
    """One WARC/1.1 record and its payload digest.

    A revisit holds the HTTP header of its capture, which states the payload's
    full length, and no payload.
    """
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    source = first if revisit else key
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_record_id(place) if revisit else _record_id(source, digest)}",
        f"WARC-Date: {date}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe='!#$%&()*+,/:;=?@[]~' + chr(39))}")
    if key is not None:
        head.append(f"Source-Key: {key}")
    if revisit:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {_record_id(source, digest)}"]
        if first is not None:
            head.append(f"Refers-To-Source-Key: {first}")
    else:
        block += payload
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", digest


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines)


def parse_record(record: bytes) -> dict[str, object]:
    """The columns of ``RECORD_SCHEMA`` except ``url``; checks lengths and digest."""
    head, rest = record.split(b"\r\n\r\n", 1)
    fields = _fields(head)
    block = rest[: int(fields["Content-Length"])]
    http, payload = block.split(b"\r\n\r\n", 1)
    size = int(_fields(http)["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = fields["WARC-Type"]
    if kind == "response":
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if (len(payload), found) != (size, digest):
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}: payload differs from its digest")
    number = lambda name: int(fields[name]) if name in fields else None
    return {
        "key": number("Source-Key"),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": kind,
        "refers_to": number("Refers-To-Source-Key"),
        "payload": payload if kind == "response" else None,
    }


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", body: str = "html", least_bytes: int = 0
) -> DataFrame:
    """Write one record for each row into gzipped WARC files in ``folder``;
    returns their index, with file, offset, length, URL and digest of each record.

    Among rows with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest key becomes a response and the others revisits that refer
    to it; of repeated rows with that key, one is the response.  Null keys come
    last in that order, a null body is an empty payload, and a null URL leaves
    the field out.  ``pages`` must be a table read from Parquet files: it is
    scanned twice, and rows are told apart by their places in the files.

    Only digests that occur more than once are looked up while writing, so
    pages are shuffled only if those are too many to broadcast.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(F.col(body).cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col(key).cast("long").alias("key"), F.col(url).alias("url"), payload.alias("payload"), stored_row(pages).alias("row")
    ).withColumn("sha1", F.unhex(F.sha1("payload")))
    order = F.struct(F.col("key").isNull().alias("a"), F.col("key").alias("key"), F.col("row").alias("row"))
    repeated = (
        rows.where(F.length("payload") >= least_bytes)
        .groupBy("sha1")
        .agg(F.count("*").alias("n"), F.min(order).alias("first"))
        .where("n > 1")
        .select("sha1", F.col("first.key").alias("first"), F.col("first.row").alias("first_row"), F.lit(True).alias("repeated"))
    )
    linked = rows.join(stage(repeated, "warc-repeated"), "sha1", "left")
    revisit = F.coalesce("repeated", F.lit(False)) & (F.length("payload") >= least_bytes) & (F.col("row") != F.col("first_row"))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = out = None
        offset = 0
        for batch in batches:
            if out is None:
                name, out = open_new(folder, f"part-{TaskContext.get().partitionId():05d}", ".warc.gz")
            index: dict[str, list] = {x.split()[0]: [] for x in INDEX_SCHEMA.split(", ")}
            for k, address, data, first, again in zip(*(batch.column(i) for i in range(5))):
                k, address, first, again = k.as_py(), address.as_py(), first.as_py(), again.as_py()
                record, digest = _record(k, address, data.as_py(), first, again, f"{name}:{offset}", date)
                packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                member = packer.compress(record) + packer.flush()
                out.write(member)
                found = (name, offset, len(member), address, digest, k, "revisit" if again else "response", first if again else None)
                for column, value in zip(index.values(), found):
                    column.append(value)
                offset += len(member)
            types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(index.values(), types)], names=list(index))
        if out is not None:
            out.close()

    columns = linked.select("key", "url", "payload", "first", F.coalesce(revisit, F.lit(False)).alias("revisit"))
    return stage(columns.mapInArrow(run, INDEX_SCHEMA), "warc-index")


def read_archives(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records that ``index`` (or any selection of its rows) names.

    The rows are sorted by file and offset, and each task reads neighbouring
    records with one request.  ``payloads=False`` leaves the payload column null.
    """
    ship_package(index.sparkSession)
    # The index is narrow, so the number of tasks follows the bytes it stands for.
    size = index.agg(F.sum("length")).first()[0] or 0
    wanted = index.select("file", "offset", "length", "url").repartitionByRange(-(-size // _TASK_BYTES) or 1, "file", "offset")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(folder)
        names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            places = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
            urls = batch.column(3).to_pylist()
            at = 0
            for file, start, size, n in coalesced(places):
                data = reader.read(file, start, size)
                found: dict[str, list] = {x: [] for x in names}
                for (_, offset, length), url in zip(places[at : at + n], urls[at : at + n]):
                    member = data[offset - start : offset - start + length]
                    record = parse_record(zlib.decompress(member, 31)) | {"url": url}
                    if not payloads:
                        record["payload"] = None
                    for x in names:
                        found[x].append(record[x])
                at += n
                yield pa.RecordBatch.from_arrays([pa.array(found[x], t) for x, t in zip(names, types)], names=names)
        reader.close()

    return wanted.sortWithinPartitions("file", "offset").mapInArrow(run, RECORD_SCHEMA)
