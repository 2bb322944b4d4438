"""Web pages written as WARC files, and read back.

The files depend on the pages alone, not on the cluster or on the way rows are
partitioned: records are sorted by id and cut into shards of equally many records, and a
shard goes on in a new file when the compressed size of one reaches ``FILE_BYTES``.
Headers and digests are computed anew from url and payload; each record is a gzip member
of its own, so that single records can be read by their place.

Of records with equal payloads of ``LEAST_REVISITED`` bytes or more, the one with the
smallest id is a response; the others are revisits, which name it and hold no payload.

Tasks write under temporary names that no two attempts share. When all have ended, the
files of the successful attempts are renamed and then listed in the manifest, whose own
commit makes the archive valid: readers open only what a complete manifest names. A
stopped or repeated task, or a stopped job, leaves at most files that nobody reads.

A null payload is an empty one, a null url is left out. Rows that repeat an id and a
payload are written as often as they occur. Rows without an id come first; they revisit
others, but nothing refers to them. An empty table gives an archive without files.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaframe.llm.counted_join import join_counted
from voltaframe.operators.ordering import with_position
from voltaframe.storage import is_complete_output

LEAST_REVISITED = 100
# Payload bytes of a shard, and compressed bytes after which a file is full.
SHARD_BYTES = 1 << 30
FILE_BYTES = 1 << 27
# Small collections are written in parallel, too.
LEAST_SHARDS = 32
# Pages carry no time of capture, and a clock would make every run differ.
DATE = "2000-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_FIELDS = "file string, written string, records long, bytes long"
READ_TOGETHER = 1_000


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, from tasks as well as from the driver."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def _name(record: object) -> str:
    return f"<urn:record:{'' if record is None else quote(str(record), safe='')}>"


def _member(headers: dict[str, str], block: bytes) -> bytes:
    """A record as a gzip member that is the same at any time."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n", 6, mtime=0)


def page_record(page: object, url: str | None, payload: bytes, digest: str, response: object = None) -> bytes:
    """The record of a page: a response, or a revisit of the record ``response``."""
    headers = {
        "WARC-Type": "response" if response is None else "revisit",
        "WARC-Record-ID": _name(page),
        "WARC-Date": DATE,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if url is not None:
        # Characters that would end the header, or are not allowed in it, are escaped.
        headers["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if response is not None:
        headers |= {"WARC-Refers-To": _name(response), "WARC-Profile": PROFILE}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return _member(headers, http.encode() + (payload if response is None else b""))


class _ShardFiles:
    """The files of one shard, written one after the other under temporary names."""

    def __init__(self, folder: str, shard: int, file_bytes: int) -> None:
        self._files, self._folder = _file_system(folder)
        self._shard, self._file_bytes = shard, file_bytes
        self._out, self.done = None, []

    def add(self, member: bytes) -> None:
        if self._out is None:
            name = f"pages-{self._shard:06d}-{len(self.done):05d}.warc.gz"
            self._row = {"file": name, "written": f"{name}.{uuid.uuid4().hex}", "records": 0, "bytes": 0}
            self._out = self._files.open_output_stream(f"{self._folder}/{self._row['written']}", compression=None)
            self._write(_member({"WARC-Type": "warcinfo", "WARC-Record-ID": _name(name), "WARC-Date": DATE, "WARC-Filename": name}, b""))
        self._row["records"] += 1
        self._write(member)
        if self._row["bytes"] >= self._file_bytes:
            self.close()

    def _write(self, member: bytes) -> None:
        self._out.write(member)
        self._row["bytes"] += len(member)

    def close(self) -> None:
        if self._out is not None:
            self._out.close()
            self.done.append(self._row)
            self._out = None


def _revisits(pages: DataFrame) -> DataFrame:
    """(``page``, ``digest``, ``response``) of every page whose payload a page with a smaller id has."""
    long = pages.filter(F.col("size") >= LEAST_REVISITED)
    first = long.groupBy("digest").agg(F.min("page").alias("response"), F.count(F.lit(1)).alias("n"))
    repeated = first.filter("n > 1 and response is not null").checkpoint()
    return join_counted(long, repeated, "digest", "n").filter("page is null or page > response").select("page", "digest", "response").distinct()


def write_archive(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url: str = "url",
    payload: str = "html",
    file_bytes: int = FILE_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write the pages to a new archive in a shared folder; returns its manifest."""
    if is_complete_output(pages.sparkSession, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds an archive")
    rows = pages.select(
        F.col(id_column).alias("page"), F.col(url).alias("url"), F.coalesce(payload, F.lit("")).alias("payload")
    )
    known = rows.select("page", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("size")).checkpoint()
    n, total = known.agg(F.count(F.lit(1)), F.sum("size")).first()
    shards = LEAST_SHARDS + (total or 0) // shard_bytes
    place = with_position(known.select("page"), [F.col("page")], kind="bigint")
    starts = place.filter((F.col("position") - 1) % max(-(-n // shards), 1) == 0).select("page").orderBy("page").toArrow()["page"]
    # One id for each shard, which is all that the driver gets.
    edges = starts.drop_null().to_numpy()[1:]

    @F.arrow_udf("int")
    def shard_of(page: pa.Array) -> pa.Array:
        shard = np.zeros(len(page), np.int32)
        shard[page.is_valid().to_numpy(zero_copy_only=False)] = np.searchsorted(edges, page.drop_null().to_numpy(zero_copy_only=False), "right")
        return pa.array(shard)

    # A page's revisit rows sort right before it, so the payloads are shuffled once.
    nothing = F.lit(None).cast("string")
    marks = _revisits(known).select("page", nothing.alias("url"), nothing.alias("payload"), "digest", "response")
    both = rows.select("*", nothing.alias("digest"), F.lit(None).cast(rows.schema["page"].dataType).alias("response")).unionByName(marks)
    both = both.withColumn("shard", shard_of("page")).repartition(shards, "shard")
    both = both.sortWithinPartitions("shard", "page", F.col("payload").isNotNull(), "url", "payload")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, shard, last, responses = None, None, None, {}
        done = []
        for batch in batches:
            for row in (r for part in range(0, batch.num_rows, READ_TOGETHER) for r in batch.slice(part, READ_TOGETHER).to_pylist()):
                if row["shard"] != shard:
                    if files:
                        files.close()
                        done += files.done
                    shard, files = row["shard"], _ShardFiles(folder, row["shard"], file_bytes)
                if row["page"] != last:
                    last, responses = row["page"], {}
                if row["payload"] is None:
                    responses[row["digest"]] = row["response"]
                    continue
                content = row["payload"].encode()
                digest = hashlib.sha256(content).hexdigest()
                files.add(page_record(row["page"], row["url"], content, digest, responses.get(digest)))
        if files:
            files.close()
            yield pa.RecordBatch.from_pylist(done + files.done, FILE_SCHEMA)

    target, path = _file_system(folder)
    target.create_dir(path)
    both.mapInArrow(write, FILE_FIELDS).write.parquet(f"{folder}/written")

    def rename(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                # A repeated task finds the files that it renamed before.
                if files.get_file_info(f"{path}/{row['written']}").type != fs.FileType.NotFound:
                    files.move(f"{path}/{row['written']}", f"{path}/{row['file']}")
            yield batch

    spark = pages.sparkSession
    spark.read.parquet(f"{folder}/written").mapInArrow(rename, FILE_FIELDS).drop("written").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


FILE_SCHEMA = pa.schema([("file", pa.string()), ("written", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())])
RECORD_SCHEMA = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("url", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("refers_to", pa.string()),
        ("payload", pa.binary()),
    ]
)


def _headers(stream: BinaryIO) -> dict[str, str]:
    """Header lines up to the next empty one, by lower-case name; the first line has none."""
    lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _id(name: str | None) -> str | None:
    return unquote(name.removeprefix("<urn:record:").removesuffix(">")) or None if name else None


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """The page records of a WARC stream. A payload that is not what its digest says is an error."""
    while headers := _headers(stream):
        end = stream.tell() + int(headers["content-length"])
        if headers["warc-type"] != "warcinfo":
            length = int(_headers(stream)["content-length"])
            payload = stream.read(end - stream.tell())
            digest = headers["warc-payload-digest"].removeprefix("sha256:")
            if headers["warc-type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                raise ValueError(f"the payload of {headers['warc-record-id']} is damaged")
            yield {
                "record_id": _id(headers["warc-record-id"]),
                "record_type": headers["warc-type"],
                "url": headers.get("warc-target-uri"),
                "payload_bytes": length,
                "payload_digest": digest,
                "refers_to": _id(headers.get("warc-refers-to")),
                "payload": payload if headers["warc-type"] == "response" else None,
            }
        stream.read(end - stream.tell() + 4)


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row for each record of the files in the manifest; revisits have no ``payload``."""
    manifest = spark.read.parquet(f"{folder}/manifest")
    kept = RECORD_SCHEMA if payloads else RECORD_SCHEMA.remove(RECORD_SCHEMA.get_field_index("payload"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _file_system(folder)
        for name in (n for batch in batches for n in batch.column("file").to_pylist()):
            with gzip.open(files.open_input_stream(f"{path}/{name}", compression=None)) as stream:
                waiting, size = [], 0
                for record in read_records(stream):
                    waiting.append(record)
                    size += record["payload_bytes"]
                    if len(waiting) == READ_TOGETHER or size > SHARD_BYTES >> 6:
                        yield pa.RecordBatch.from_pylist(waiting, kept)
                        waiting, size = [], 0
                yield pa.RecordBatch.from_pylist(waiting, kept)

    fields = "record_id string, record_type string, url string, payload_bytes long, payload_digest string, refers_to string"
    files = manifest.select("file").repartition(max(manifest.count(), 1))
    return files.mapInArrow(read, fields + (", payload binary" if payloads else ""))
