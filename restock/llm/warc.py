"""Web archives (WARC 1.1) of pages, each record compressed by itself with a shared dictionary.

Every archive starts with a skippable Zstandard frame that holds a dictionary
built from the archive's own first records; each record follows as a frame of its
own, so a reader can start at any record once it has the dictionary. A page whose
payload another page archives in full is written as a revisit: its headers
alone, with a reference to that page's record.

Tasks write straight to the target store. A repeated task writes new files; only
those listed by the returned manifest belong to the archive.
"""

from __future__ import annotations

import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.tasks import mapped
from restock.plans.workspace import kept

SKIPPABLE = 0x184D2A5D  # magic number of the frame that holds the dictionary
DICTIONARY_BYTES = 110 << 10
SAMPLE_BYTES = 4 << 20  # records that the dictionary is built from
ARCHIVE_BYTES = 256 << 20
REVISIT = "http://netpreservefoundation.org/warc/1.1/revisit/identical-payload-digest"


def classify(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """page_id, url and payload of every page, with its SHA-1 digest and refers_to.

    Of pages with equal payloads of at least least_bytes bytes, that with the
    largest page_id is archived in full and the others refer to it; a page
    without an id refers to it too. Null html is an empty payload. Shorter pages look
    for nothing, so the many that are empty or alike are spread by their id and address.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    sized = pages.select("page_id", "url", payload.alias("payload"), F.unhex(F.sha1(payload)).alias("digest"))
    long = pages.where(F.octet_length("html") >= least_bytes).select("page_id", F.unhex(F.sha1("html")).alias("digest"))
    repeated = long.groupBy("digest").agg(F.max("page_id").alias("first_id"), F.count("*").alias("pages")).where("pages > 1")
    own = F.when(F.octet_length("payload") >= least_bytes, F.col("digest")).otherwise(F.unhex(F.hex(F.xxhash64("page_id", "url"))))
    joined = sized.withColumn("sought", own).join(repeated.select(F.col("digest").alias("sought"), "first_id"), "sought", "left")
    return joined.select("page_id", "url", "payload", "digest", F.expr("if(first_id <=> page_id, null, first_id)").alias("refers_to"))


def _uri(page_id: object) -> str:
    return f"<urn:page:{page_id}>"


def record(page_id: object, url: str | None, payload: bytes, digest: bytes, refers_to: object, date: str) -> bytes:
    """One WARC record: the page's HTTP response, or only its headers if it refers to another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\r\n]+", "", url or "")
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_uri(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest.hex()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: {_uri(refers_to)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary of at most a twentieth of the records' bytes; of raw content where they are too few to train on."""
    size = min(DICTIONARY_BYTES, max(1024, sum(map(len, records)) // 20))
    try:
        return zstandard.train_dictionary(size, records, k=512, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[:size])


def write_archive(out: io.IOBase, sample: list[bytes], rest: Iterable[bytes]) -> int:
    """Write the dictionary and all records; returns the bytes written."""
    shared = dictionary(sample)
    content = shared.as_bytes()
    out.write(struct.pack("<II", SKIPPABLE, len(content)) + content)
    size = 8 + len(content)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
    for records in (sample, rest):
        for r in records:
            frame = compressor.compress(r)
            size += len(frame)
            out.write(frame)
            if records is rest and size >= ARCHIVE_BYTES:
                return size
    return size


def read_archive(source: io.IOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, read as a stream."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != SKIPPABLE:
        raise ValueError("the archive doesn't start with a dictionary")
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(source.read(size)))
    with io.BufferedReader(decompressor.stream_reader(source, read_across_frames=True), 1 << 20) as stream:
        while line := stream.readline():
            if line != b"WARC/1.1\r\n":
                raise ValueError(f"not a record: {line[:40]!r}")
            headers = dict(h.decode().rstrip("\r\n").split(": ", 1) for h in iter(stream.readline, b"\r\n"))
            block = stream.read(int(headers["Content-Length"]))
            stream.read(4)
            yield headers, block


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file, and its path there."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri) if ":" in uri else f"file://{uri}")


def write(pages: DataFrame, folder: str) -> DataFrame:
    """Archive classified pages under folder; returns the manifest (file, bytes), written as well.

    folder is a path or URI of a store that all tasks reach (file, hdfs, s3, gs, abfs).
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        records = (record(*row, date) for row in rows)
        while True:
            sample, size = [], 0
            for r in records:
                sample.append(r)
                size += len(r)
                if size >= SAMPLE_BYTES:
                    break
            if not sample:
                return
            name = f"{uuid.uuid4().hex}.warc.zst"
            store.create_dir(path, recursive=True)
            with store.open_output_stream(f"{path}/{name}", compression=None) as out:
                written = write_archive(out, sample, records)
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "bytes": [written]})

    columns = ["page_id", "url", "payload", "digest", "refers_to"]
    return kept(mapped(pages.select(*columns), run, "file string, bytes bigint"), "manifest")


def read(manifest: DataFrame) -> DataFrame:
    """page_id (as text), url, payload_bytes, payload_digest, record_type and refers_to of every archived record.

    A full record's payload is checked against its digest.
    """
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def rows(file: str) -> Iterator[tuple]:
        store, path = _store(file)
        with store.open_input_stream(path, compression=None) as source:
            for headers, block in read_archive(source):
                http, _, payload = block.partition(b"\r\n\r\n")
                digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"]
                if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"{headers['WARC-Record-ID']} in {file} is damaged")
                size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                page, other = (headers.get(h, "<urn:page:None>")[10:-1] for h in ("WARC-Record-ID", "WARC-Refers-To"))
                yield None if page == "None" else page, headers["WARC-Target-URI"], size, digest, kind, None if other == "None" else other

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for file in b["file"].to_pylist():
                part: list[tuple] = []
                for row in rows(file):
                    part.append(row)
                    if len(part) == 10_000:
                        yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in part], schema)
                        part = []
                if part:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in part], schema)

    schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.string()) for n in names])
    ddl = ", ".join(f"{n} {'bigint' if n == 'payload_bytes' else 'string'}" for n in names)
    return mapped(manifest.select("file").repartition(max(1, manifest.count())), run, ddl)  # a task for each archive
