"""WARC archives compressed record by record with a shared Zstandard dictionary.

Every task writes its own archive files. It trains a dictionary on the first
records that it gets, stores it in a leading skippable frame, and compresses
each record as a frame of its own, so that any record can be read alone. A
record whose payload is already archived under a smaller id is written as a
``revisit`` without the payload.

Files are listed in a manifest that Spark commits only for tasks that
succeed, so files left by lost or repeated tasks are never read.
"""

from __future__ import annotations

import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echotrack.llm.storage import saved
from echotrack.session import scratch_path

DICTIONARY_MAGIC = 0x184D2A5D  # skippable frame that holds the archive's dictionary
DICTIONARY_BYTES = 112 * 1024
SAMPLE_BYTES = 8 * 1024 * 1024  # payload text from which a file's dictionary is trained
FILE_BYTES = 1024 * 1024 * 1024  # a file is closed once it is this large
MIN_REVISIT_BYTES = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def archive_pages(pages: DataFrame, folder: str | None = None, captured_at: str = "1970-01-01T00:00:00Z",
                  min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Writes one record per page and returns the manifest: (path, records, bytes).

    ``pages`` has page_id, url and html. Of pages with equal html of at least
    ``min_revisit_bytes`` the one with the smallest id is a response and the
    others revisit it; rows that repeat that id as well are responses too. A
    null html is empty, a null url is left out, and a page without an id is
    never revisited. No pages give no files. ``folder`` is any URI that
    pyarrow can write to, by default a new one under the checkpoint root.
    """
    folder = _qualified(pages.sparkSession, folder or scratch_path(pages.sparkSession, "warc"))
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    large = rows.where(F.length("payload") >= min_revisit_bytes)
    first = large.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(saved(first, "first-payloads"), "digest", "left")
    rows = rows.withColumn("refers_to", F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id"))).drop("first_id")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _write_files(batches, folder, captured_at)

    return saved(rows.mapInPandas(write, "path string, records long, bytes long"), "warc-manifest")


def read_archives(manifest: DataFrame) -> DataFrame:
    """All records of the files that ``manifest`` lists, with the digest computed anew from response payloads.

    A revisit has no payload; its digest and size are those in its headers.
    """
    # One task per file: a manifest is tiny, so Spark would read all files in one.
    return manifest.select("path").repartition(max(1, manifest.count())).mapInPandas(_read_files, READ_SCHEMA)


def _qualified(spark: SparkSession, folder: str) -> str:
    """The folder as a full URI; without a scheme it lies on the cluster's default file system, not on a task's own disk."""
    if "://" in folder:
        return folder
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def _write_files(batches: Iterator[pd.DataFrame], folder: str, captured_at: str) -> Iterator[pd.DataFrame]:
    records = (_record(row, captured_at) for batch in batches for row in batch.itertuples(index=False))
    system, base = _open(folder)
    record = next(records, None)
    while record is not None:
        sample, size = [], 0
        while record is not None and size < SAMPLE_BYTES:
            sample.append(record)
            size += len(record)
            record = next(records, None)
        system.create_dir(base, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        dictionary = _dictionary(sample)
        compress = zstandard.ZstdCompressor(level=9, dict_data=dictionary).compress
        with system.open_output_stream(f"{base}/{name}", compression=None) as out:
            content = dictionary.as_bytes()
            out.write(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content)
            for item in sample:
                out.write(compress(item))
            written = len(sample)
            del sample
            while record is not None and out.tell() < FILE_BYTES:
                out.write(compress(record))
                written += 1
                record = next(records, None)
            size = out.tell()
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [written], "bytes": [size]})


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on the records, or their own text where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        text = b"".join(records)[-DICTIONARY_BYTES:]
        return zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _record(row, captured_at: str) -> bytes:
    def page(number) -> str:
        return "<urn:page:>" if pd.isna(number) else f"<urn:page:{int(number)}>"

    revisit = not pd.isna(row.refers_to)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row.payload)}\r\n\r\n".encode()
    block = http if revisit else http + row.payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {page(row.page_id)}", f"WARC-Date: {captured_at}"]
    if row.url is not None:
        # A line break in an address would end the header.
        head.append("WARC-Target-URI: " + row.url.replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        head += [f"WARC-Refers-To: {page(row.refers_to)}", f"WARC-Profile: {PROFILE}"]
    head += [f"WARC-Payload-Digest: sha256:{row.digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _read_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path in batch["path"]:
            system, place = _open(path)
            with system.open_input_stream(place, compression=None) as source:
                rows, size = [], 0
                for row in _read_records(source):
                    rows.append(row)
                    size += len(row[-1] or b"")
                    if size >= SAMPLE_BYTES:
                        yield _frame(rows)
                        rows, size = [], 0
                yield _frame(rows)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = [column.split()[0] for column in READ_SCHEMA.split(", ")]
    frame = pd.DataFrame(rows, columns=names, dtype=object)
    return frame.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})


def _read_records(source) -> Iterator[tuple]:
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive doesn't start with a dictionary frame")
    content = source.read(size)
    trained = content[:4] == b"\x37\xa4\x30\xec"  # the mark of a trained dictionary
    kind = zstandard.DICT_TYPE_FULLDICT if trained else zstandard.DICT_TYPE_RAWCONTENT
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content, dict_type=kind)).stream_reader(source, read_across_frames=True)
    lines = io.BufferedReader(reader, 1 << 20)
    while lines.readline():  # WARC/1.1
        head = _headers(lines)
        block = lines.read(int(head["content-length"]))
        lines.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = head["warc-type"] == "revisit"
        length = int(re.search(rb"Content-Length: (\d+)", http)[1])
        digest = head["warc-payload-digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()
        yield (_page(head["warc-record-id"]), head.get("warc-target-uri"), head["warc-type"], _page(head.get("warc-refers-to", "")),
               digest, length if revisit else len(payload), None if revisit else payload)


def _headers(lines: io.BufferedReader) -> dict[str, str]:
    found = {}
    while line := lines.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        found[name.lower()] = value
    return found


def _page(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").rstrip(">")
    return int(number) if number else None
