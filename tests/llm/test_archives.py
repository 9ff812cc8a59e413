"""WARC files: exact round trip, duplicates as revisits."""

import base64
import gzip
import hashlib
import os
from collections import Counter

import pytest

from fleetstream.llm import warc
from fleetstream.llm.shared_files import coalesced

PAGES = [
    (5, "http://a.example/x?q=1#é", "<p>one</p>"), (2, "http://b.example/ y\r\nz", "<p>one</p>"), (9, None, "<p>é\r\n\r\n</p>"),
    (1, "http://c.example/", None), (7, "", ""), (None, "http://d.example/", "<p>one</p>"), (3, "u", "z" * 300000),
    (4, "u", "same row"), (4, "u", "same row"), (4, "u", "same row"),
]


@pytest.fixture(scope="module")
def pages(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("pages") / "pages.parquet")
    spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def test_round_trip_and_revisits(spark, pages, tmp_path):
    index = warc.write_archives(pages, str(tmp_path))
    rows = warc.read_archives(index, str(tmp_path)).collect()
    digest = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    want = Counter((k, u, len((h or "").encode()), digest(h)) for k, u, h in PAGES)
    assert Counter((r.key, r.url, r.payload_bytes, r.payload_digest) for r in rows) == want
    kinds = Counter((r.key, r.record_type, r.refers_to) for r in rows)
    assert kinds == Counter({
        (2, "response", None): 1, (5, "revisit", 2): 1, (None, "revisit", 2): 1, (9, "response", None): 1, (3, "response", None): 1,
        (1, "response", None): 1, (7, "revisit", 1): 1, (4, "response", None): 1, (4, "revisit", 4): 2,
    })
    bodies = {r.key: bytes(r.payload) for r in rows if r.record_type == "response"}
    assert bodies[9] == "<p>é\r\n\r\n</p>".encode() and len(bodies[3]) == 300000


def test_each_payload_is_stored_however_files_are_divided(spark, pages, tmp_path, monkeypatch):
    def stage_then_divide(df, purpose, stage=warc.stage):
        stored = stage(df, purpose)
        spark.conf.unset("spark.sql.files.minPartitionNum")  # the next scan gets more tasks
        return stored

    monkeypatch.setattr(warc, "stage", stage_then_divide)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    index = warc.write_archives(pages, str(tmp_path))
    stored = Counter(r.digest for r in index.where("record_type = 'response'").collect())
    assert stored == Counter({r.digest: 1 for r in index.collect()})


def test_selected_records_and_plain_gzip(spark, pages, tmp_path):
    index = warc.write_archives(pages, str(tmp_path))
    assert [r.key for r in warc.read_archives(index.where("key = 9"), str(tmp_path)).collect()] == [9]
    records = sum(gzip.open(tmp_path / f).read().count(b"WARC/1.1\r\n") for f in os.listdir(tmp_path) if f.endswith(".gz"))
    assert records == len(PAGES)


def test_small_payloads_can_be_exempt(spark, pages, tmp_path):
    index = warc.write_archives(pages, str(tmp_path), least_bytes=9)
    assert index.where("record_type = 'revisit'").count() == 2 and index.where("length = 0").count() == 0


def test_no_pages(spark, pages, tmp_path):
    assert warc.read_archives(warc.write_archives(pages.where("page_id = 99"), str(tmp_path)), str(tmp_path)).count() == 0


def test_neighbouring_ranges_are_read_together():
    ranges = [("a", 0, 10), ("a", 10, 10), ("a", 25, 5), ("a", 500, 5), ("b", 505, 5)]
    assert list(coalesced(ranges, gap=5)) == [("a", 0, 30, 3), ("a", 500, 5, 1), ("b", 505, 5, 1)]
