"""WARC archives whose records can be read one by one.

Crawlers often compress a whole archive as one gzip stream, which can only be
read from its start. ``normalise_archives`` inflates such a stream once, rewrites
each record as a gzip member of its own and lists the members' offsets in an index
beside the archive, so that readers can go straight to any record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from response_mart.llm.common import stored, table
from response_mart.llm.files import open_input, open_output
from response_mart.session import new_run_dir

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"


def format_record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One record. A revisit keeps the HTTP header, which tells the payload's length, and leaves the payload out."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    header = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{PAGE_URN}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', lambda c: f'%{ord(c[0]):02X}', url)}"] if url else []),
        *([f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <{PAGE_URN}{refers_to}>"] if revisit else []),
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}"]
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(stream) -> tuple[dict[str, str], bytes, bytes] | None:
    """Next record of an inflated stream: its header fields by lower-case name, header bytes and block; None at the end.

    White space around a value does not count, and a line that starts with white space goes on with the last value.
    """
    while (line := stream.readline()) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    lines = [line]
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        lines.append(line)
    joined = re.sub(rb"\r?\n[ \t]+", b" ", b"".join(lines[1:])).decode("latin-1")
    fields = {name.strip().lower(): value.strip() for name, _, value in (part.partition(":") for part in joined.split("\n"))}
    block = stream.read(int(fields["content-length"]))
    return fields, b"".join(lines) + b"\r\n", block


def _per_archive(archives: DataFrame, function, schema: str) -> DataFrame:
    """Run ``function`` on each archive path, archives spread over tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                yield from function(path)

    return archives.select("path").repartition(max(1, archives.count()), "path").mapInArrow(run, schema)


def find_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add each page's payload digest and, for a repeated payload, the page_id that holds it.

    Of equal payloads of at least ``min_bytes``, the smallest page_id holds it; rows
    that repeat that page_id hold it too. The digest is grouped before the join, so a
    payload that many pages share meets the join as one row.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha1", F.sha1("html"))
    first = (pages.where(F.octet_length("html") >= min_bytes).groupBy("sha1")
             .agg(F.min("page_id").alias("holder"), F.count("*").alias("copies"))
             .where("copies > 1").select("sha1", "holder"))
    return pages.join(first, "sha1", "left").select(
        "page_id", "url", "html", "sha1",
        F.when(F.col("page_id").isNull() | (F.col("page_id") > F.col("holder")), F.col("holder")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", level: int = 1) -> DataFrame:
    """Write a record per page, each task one archive that is a single gzip stream; returns the archives' paths.

    A NULL html is an empty payload; a NULL url leaves the target out.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, stream = f"{folder}/{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            if stream is None:
                file = open_output(path)
                stream = gzip.GzipFile(fileobj=file, mode="wb", compresslevel=level, mtime=0)
            for page_id, url, html, sha1, refers_to in zip(*batch.columns):
                digest = base64.b32encode(bytes.fromhex(sha1.as_py())).decode()
                stream.write(format_record(page_id.as_py(), url.as_py(), html.as_py().encode(), digest,
                                           refers_to.as_py(), date))
        if stream is not None:
            stream.close()
            file.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return stored(find_revisits(pages).mapInArrow(write, "path string"), "warc")


def normalise_archives(archives: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite archives with one gzip member per record and an index ``<archive>.idx`` beside each.

    The index has a line per record: offset and length of its member, type and
    record id. Returns the new archives' paths. Archives that already have a
    member per record come out the same way.
    """

    def rewrite(source: str) -> Iterator[pa.RecordBatch]:
        path, at = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
        with (open_input(source) as raw, gzip.GzipFile(fileobj=io.BufferedReader(raw, 1 << 16)) as stream,
              open_output(path) as archive, open_output(path + ".idx") as index):
            while record := read_record(stream):
                fields, header, block = record
                member = gzip.compress(header + block + b"\r\n\r\n", level, mtime=0)
                archive.write(member)
                index.write(f"{at}\t{len(member)}\t{fields['warc-type']}\t{fields.get('warc-record-id', '')}\n".encode("latin-1"))
                at += len(member)
        yield pa.RecordBatch.from_pydict({"path": [path]})

    return stored(_per_archive(archives, rewrite, "path string"), "warc")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record, read member by member through the index.

    A response's length and digest are taken from its payload, a revisit's from
    its header fields.
    """

    def page(urn: str | None) -> int | None:
        number = (urn or "").strip("<>").removeprefix(PAGE_URN)
        return int(number) if number else None

    def read(path: str) -> Iterator[pa.RecordBatch]:
        with open_input(path + ".idx") as index:
            members = [line.split(b"\t") for line in index.read().splitlines()]
        rows = []
        with open_input(path) as archive:
            for at, length, *_ in members:
                archive.seek(int(at))
                fields, _, block = read_record(io.BytesIO(zlib.decompress(archive.read(int(length)), 31)))
                http, _, payload = block.partition(b"\r\n\r\n")
                revisit = fields["warc-type"] == "revisit"
                rows.append((
                    page(fields["warc-record-id"]),
                    int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
                    fields["warc-payload-digest"].removeprefix("sha1:") if revisit
                    else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                    fields["warc-type"], page(fields.get("warc-refers-to"))))
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        types = ["int64", "int64", "string", "string", "int64"]
        columns = zip(*rows) if rows else ([] for _ in names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return _per_archive(archives, read, "page_id bigint, payload_bytes bigint, payload_digest string, "
                                        "record_type string, refers_to bigint")


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, normalise the archives and describe the records read back from them."""
    root = new_run_dir(spark, "warc")
    whole = write_archives(table(spark, folder, "pages"), f"{root}/whole")
    return read_archives(normalise_archives(whole, f"{root}/records"))
