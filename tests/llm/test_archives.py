"""WARC archives: round trip, revisits, equal files on every run."""

from __future__ import annotations

import gzip
import hashlib
import os
import random

from riskloom.llm.warc import arrow_uri, open_folder, read_archives, write_archives

LONG = "<p>" + "é" * 60 + "</p>"
ROWS = [(1, "http://a/1", "short"), (2, "http://a/2", "short"), (7, "http://a/7", LONG), (3, None, LONG), (9, "http://a/9\r\nX: y", LONG),
        (4, "http://a/4", None), (5, "http://a/5", ""), (6, "http://a/6", "x\r\n\r\ny" * 30_000), (8, "http://a/8", "a"), (8, "http://a/8", "a"), (None, None, LONG)]


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_round_trip(spark, scratch):
    write_archives(pages(spark, ROWS), f"{scratch}/a", file_bytes=200)
    rows = read_archives(spark, f"{scratch}/a").collect()
    want = sorted((str(i), hashlib.sha256((h or "").encode()).hexdigest(), len((h or "").encode()),
                   "revisit" if i in (7, 9) else "response", "3" if i in (7, 9) else None) for i, _, h in ROWS)
    assert sorted((str(None if r.record_key is None else int(r.record_key)), r.payload_digest, r.payload_bytes, r.record_type, r.refers_to) for r in rows) == want
    texts = {r.record_key: bytes(r.payload).decode() for r in rows if r.record_type == "response"}
    assert texts["6"] == ROWS[7][2] and texts["4"] == ""


def test_same_files_from_any_partitioning(spark, scratch):
    found = []
    for n in (1, 5):
        manifest = write_archives(pages(spark, ROWS * 3).repartition(n), f"{scratch}/{n}", file_bytes=2000).collect()
        assert {f for f in os.listdir(f"{scratch}/{n}") if f.endswith("gz")} == {r.name for r in manifest} and not os.path.exists(f"{scratch}/{n}/writing")
        for r in manifest:
            with open(f"{scratch}/{n}/{r.name}", "rb") as file:
                data = file.read()
            assert hashlib.sha256(data).hexdigest() == r.sha256 and gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        found.append(sorted(manifest))
    assert found[0] == found[1]


def test_no_pages(spark, scratch):
    assert write_archives(pages(spark, []), f"{scratch}/a").count() == 0
    assert read_archives(spark, f"{scratch}/a").count() == 0


def test_files_close_by_compressed_size(spark, scratch):
    rng = random.Random(1)
    rows = [(i, None, rng.randbytes(20_000).hex()) for i in range(60)]
    manifest = write_archives(pages(spark, rows), f"{scratch}/a").orderBy("name").collect()
    limit = 60 * 40_000 // 2 // 16
    assert len(manifest) > 8 and sum(r.records for r in manifest) == 60
    last = {r.name[:6]: r.name for r in manifest}
    assert all(r.bytes >= limit for r in manifest if r.name not in last.values()) and all(r.bytes < limit + 30_000 for r in manifest)


def test_pages_without_key_spread_and_keep_records_of_their_own(spark, scratch):
    rows = [(None, f"http://a/{i % 50}", LONG) for i in range(100)] + [(1, "http://a/1", LONG), (1, "http://a/1", "other")]
    write_archives(pages(spark, rows), f"{scratch}/a", file_bytes=2000)
    ids = []
    for name in os.listdir(f"{scratch}/a"):
        if name.endswith("gz"):
            with gzip.open(f"{scratch}/a/{name}") as file:
                ids += [line for line in file if line.startswith(b"WARC-Record-ID")]
    assert len(ids) == len(set(ids)) > 102
    assert {r.record_type for r in read_archives(spark, f"{scratch}/a").collect()} == {"response"}


def test_folder_names(scratch):
    assert arrow_uri("s3a://bucket/pages") == "s3://bucket/pages" and arrow_uri("hdfs://host/pages") == "hdfs://host/pages"
    assert open_folder(f"file:{scratch}")[1] == open_folder(f"file://{scratch}")[1] == open_folder(str(scratch))[1] == str(scratch)
