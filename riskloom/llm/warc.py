"""Writing web pages to WARC archives that come out the same on every run, and reading them back.

Records are range-sorted by a hash of their key and payload, whose even spread fixes the ranges
without looking at the data. Each range fills files up to a compressed size. A task writes under
temporary names; Spark's own commit of the list of files decides which of them count, and only
those are renamed and entered in the manifest, so a repeated or lost task leaves nothing behind.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import ship_package

FILES = "temporary string, name string, bytes long, records long, sha256 string"
RECORDS = ("record_key string, url string, record_type string, payload_bytes long, "
           "payload_digest string, refers_to string, payload binary")


def arrow_uri(folder: str) -> str:
    """The folder's URI as Arrow spells it: Spark's ``s3a`` is plain ``s3``, and ``file:`` takes three slashes."""
    return re.sub("^file:/(?!/)", "file:///", re.sub("^s3[an]:", "s3:", folder))


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI or an absolute path.

    Credentials for cloud storage come from the environment of each process.
    """
    return fs.FileSystem.from_uri(arrow_uri(folder))


def header_block(first: str, fields: dict[str, object]) -> bytes:
    """``first`` line and the fields that have a value; line breaks in values become blanks."""
    lines = [f"{k}: {' '.join(str(v).splitlines())}" for k, v in fields.items() if v is not None]
    return "\r\n".join([first, *lines, "", ""]).encode("utf-8", "replace")


def record_id(*name: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, ' '.join(map(str, name)))}>"


def warc_record(kind: str, block: bytes, date: str, **fields: object) -> bytes:
    """One WARC record as a gzip member of its own, with no time stamp in it."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    head = header_block("WARC/1.1", {"WARC-Type": kind, "WARC-Date": date, **{k.replace("_", "-"): v for k, v in fields.items()},
                                     "WARC-Block-Digest": digest, "Content-Length": len(block)})
    return gzip.compress(head + block + b"\r\n\r\n", 6, mtime=0)


class RollingFile:
    """Files of one range, each closed once it has reached its compressed size."""

    def __init__(self, folder: str, range_: int, most: int, date: str):
        (self.system, self.path), self.range, self.most, self.date = open_folder(folder), range_, most, date
        self.attempt, self.number, self.stream, self.done = uuid.uuid4().hex, 0, None, []

    def write(self, record: bytes) -> None:
        if self.stream is None:
            self.name = f"{self.range:06d}-{self.number:05d}.warc.gz"
            self.temporary = f"{self.name}.{self.attempt}"
            self.stream = self.system.open_output_stream(f"{self.path}/writing/{self.temporary}", compression=None)
            self.bytes, self.records, self.digest = 0, 0, hashlib.sha256()
            self.put(warc_record("warcinfo", header_block("format: WARC File Format 1.1", {}), self.date,
                                 WARC_Record_ID=record_id(self.name), WARC_Filename=self.name,
                                 Content_Type="application/warc-fields"))
        self.put(record)
        self.records += 1
        if self.bytes >= self.most:
            self.close()

    def put(self, data: bytes) -> None:
        self.stream.write(data)
        self.digest.update(data)
        self.bytes += len(data)

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()
            self.done.append((self.temporary, self.name, self.bytes, self.records, self.digest.hexdigest()))
            self.stream, self.number = None, self.number + 1


def write_archives(pages: DataFrame, folder: str, *, key: str = "page_id", url: str = "url", payload: str = "html",
                   shared_from: int = 100, file_bytes: int | None = None, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of ``pages`` into the new folder ``folder``; return its manifest.

    Of rows with equal payloads of at least ``shared_from`` bytes, the one with the smallest key
    is a response record and the others are revisits of it, without the payload. Shorter
    payloads, and rows without a key, are always responses. A null payload is an empty one, a
    null URL leaves its header out. Rows with the same key are all written; if theirs is the
    smallest key of a payload, each is a response. Without rows the manifest is empty.

    A file is closed once its compressed records reach ``file_bytes``. By default that is a
    sixteenth of what a range holds before compression, at least 64 KB, so most ranges fill several
    files: 1 MB each for half a GB of pages, 600 MB each for 100 TB.
    """
    spark = pages.sparkSession
    ship_package(spark)
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.select("*", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("n"))
    first = (rows.where(F.col("n") >= shared_from).groupBy("digest")
             .agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last").drop("last"))
    # Which rows are revisits is found without moving payloads; the notes then travel to the
    # rows' range and stand there just before them.
    notes = rows.where(F.col("n") >= shared_from).select("key", "digest").join(first, "digest").where("key > first").distinct()
    total = rows.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()["n"]
    # Both the number of ranges and their size grow with the root of the volume: 22 of 22 MB for
    # half a GB of pages, 10,000 of 10 GB for 100 TB. A range is sorted on disk and written as it is read.
    ranges = max(1, round(total ** 0.5 / 1000))
    most = file_bytes or max(1 << 16, total // ranges // 16)
    both = notes.select("key", "digest", F.col("first").cast("string").alias("refers_to"), F.lit(True).alias("note")) \
        .unionByName(rows.select("key", "digest", "url", "payload", F.lit(False).alias("note")), allowMissingColumns=True)
    # Rows without a key are never noted and may be many, so their URL takes part in the hash.
    place = F.xxhash64("key", "digest", F.when(F.col("key").isNull(), F.col("url")))
    share = (place.cast("double") / 2.0 ** 64 + 0.5) * ranges
    ranged = (both.withColumn("place", place).withColumn("range", F.least(F.floor(share), F.lit(ranges - 1)).cast("int"))
              .withColumn("key", F.col("key").cast("string"))
              .repartitionById(ranges, F.col("range"))
              .sortWithinPartitions("range", "place", "key", "digest", F.desc("note"), "url"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, note, last, copy = None, (None, None, None), None, 0
        files: list[tuple] = []
        for batch in batches:
            columns = [batch.column(c) for c in ("range", "key", "digest", "refers_to", "note", "url", "payload")]
            for row in range(batch.num_rows):
                range_, key_, digest, refers_to, is_note, url_, payload_ = (c[row].as_py() for c in columns)
                if is_note:
                    note = (key_, digest, refers_to)
                    continue
                if out is None or out.range != range_:
                    if out:
                        out.close()
                        files += out.done
                    out = RollingFile(folder, range_, most, date)
                name = (key_, digest, url_ if key_ is None else None)
                copy, last = (copy + 1 if last == name else 0), name
                response = note[2] if note[:2] == (key_, digest) else None
                http = header_block("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload_)})
                fields = {"WARC_Record_ID": record_id(*name, copy), "WARC_Target_URI": url_, "Record_Key": key_,
                          "WARC_Payload_Digest": f"sha256:{digest}", "Content_Type": "application/http; msgtype=response"}
                if response is None:
                    out.write(warc_record("response", http + payload_, date, **fields))
                else:
                    out.write(warc_record("revisit", http, date, **fields, WARC_Refers_To=record_id(response, digest, None, 0), Refers_To_Key=response,
                                          WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
        if out:
            out.close()
            files += out.done
        names = [f.split()[0] for f in FILES.split(", ")]
        if files:
            yield pa.RecordBatch.from_pylist([dict(zip(names, f)) for f in files])

    system, path = open_folder(folder)
    system.create_dir(f"{path}/writing", recursive=True)
    ranged.mapInArrow(write, FILES).write.parquet(f"{folder}/writing/files")
    written = spark.read.schema(FILES).parquet(f"{folder}/writing/files")

    def rename(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = open_folder(folder)
        for files in batches:
            for temporary, name in zip(files["temporary"], files["name"]):
                if system.get_file_info(f"{path}/writing/{temporary}").type != fs.FileType.NotFound:
                    system.move(f"{path}/writing/{temporary}", f"{path}/{name}")
            yield files
    written.mapInPandas(rename, FILES).drop("temporary").write.parquet(f"{folder}/manifest")
    system.delete_dir(f"{path}/writing")
    return spark.read.parquet(f"{folder}/manifest")


def parse_archive(stream: io.BufferedIOBase) -> Iterator[dict]:
    """Response and revisit records of an archive, one at a time."""
    def fields() -> dict[str, str]:
        lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
        return dict(line.decode().split(": ", 1) for line in lines if b": " in line)

    while stream.readline():
        head = fields()
        block = stream.read(int(head["Content-Length"]))
        stream.read(4)
        if f"sha256:{hashlib.sha256(block).hexdigest()}" != head["WARC-Block-Digest"]:
            raise ValueError(f"damaged record {head['WARC-Record-ID']}")
        if head["WARC-Type"] in ("response", "revisit"):
            http, _, payload = block.partition(b"\r\n\r\n")
            length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length:"))
            revisit = head["WARC-Type"] == "revisit"
            yield {"record_key": head.get("Record-Key"), "url": head.get("WARC-Target-URI"), "record_type": head["WARC-Type"],
                   "payload_bytes": length, "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha256:"),
                   "refers_to": head.get("Refers-To-Key"), "payload": None if revisit else payload}


def read_archives(spark: SparkSession, folder: str, batch_bytes: int = 1 << 23) -> DataFrame:
    """Records of the archives that the manifest in ``folder`` lists, as :data:`RECORDS`."""
    ship_package(spark)
    files = spark.read.parquet(f"{folder}/manifest").select("name")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string()))
                            for n, t in (c.split() for c in RECORDS.split(", "))])
        for batch in batches:
            for name in batch.column("name").to_pylist():
                rows, held = [], 0
                with system.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    for record in parse_archive(stream):
                        rows.append(record)
                        held += len(record["payload"] or b"") + 500
                        if held >= batch_bytes:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)
    return files.repartition(max(1, files.count())).mapInArrow(read, RECORDS)
