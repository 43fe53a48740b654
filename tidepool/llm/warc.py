"""WARC archives of web pages: written with an index, read back by byte range.

Archives are ``.warc.gz`` files with one gzip member per record. Writing a page
yields its index row (file, offset, length, URL, digest), so any selection of
records can later be read without scanning archives: selected rows are sorted
by place, and neighbouring ranges are fetched in one read.

A payload that an earlier page already has becomes a ``revisit`` record that
refers to that page. Files go through Arrow's file systems, so the archive
folder may be local, on HDFS or in an object store that Arrow can open.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import fresh_dir, stored
from tidepool.sources.tables import read_table

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "<urn:page:%s>"
MAX_READ = 8 << 20
MAX_GAP = 64 << 10
TASK_BYTES = 32 << 20

INDEX = "page_id bigint, url string, digest string, file string, offset bigint, length bigint"
RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def revisited(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of the pages whose payload of
    at least ``min_bytes`` an earlier page (by id) has."""
    html = F.coalesce("html", F.lit(""))
    payloads = pages.where(F.octet_length(html) >= min_bytes).select("page_id", F.sha2(html, 256).alias("digest"))
    first = payloads.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    return payloads.join(first, "digest").where("page_id > refers_to").distinct()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header but not the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": PAGE_URN % ("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        fields["WARC-Target-URI"] = "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": PAGE_URN % refers_to, "WARC-Profile": REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse(raw: bytes) -> dict:
    """The fields of ``RECORD`` from one uncompressed WARC record. The digest
    of a response is computed from its payload, that of a revisit is stated."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(p) if (p := fields.get(name, "")[len("<urn:page:") : -1]) else None
    response = fields["WARC-Type"] == "response"
    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload_bytes": len(payload) if response else int(http.rpartition(b": ")[2]),
        "payload_digest": hashlib.sha256(payload).hexdigest() if response else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": payload if response else None,
    }


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 100) -> DataFrame:
    """Write ``pages(page_id, url, html)`` to new archives in ``folder`` and
    return their stored index. Every task attempt writes a file of its own and
    only files of finished attempts are in the index, so a lost executor leaves
    no broken record behind. A null html is an empty payload."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        out = None
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                payload = (page["html"] or "").encode()
                member = gzip.compress(record(page["page_id"], page["url"], payload, page["digest"], page["refers_to"], date), mtime=0)
                out = out or files.open_output_stream(f"{root}/{name}", compression=None)
                out.write(member)
                rows.append({"page_id": page["page_id"], "url": page["url"], "digest": page["digest"], "file": name, "offset": offset, "length": len(member)})
                offset += len(member)
            yield pa.RecordBatch.from_pylist(rows, INDEX_SCHEMA)
        if out:
            out.close()

    digest = F.sha2(F.coalesce("html", F.lit("")), 256)
    copies = revisited(pages, min_bytes)
    planned = pages.select("page_id", "url", "html", digest.alias("digest")).join(copies, ["page_id", "digest"], "left")
    return stored(planned.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(write, INDEX), "warc-index")


INDEX_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("digest", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
RECORD_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records of the given index rows, parsed. Rows are sorted by file and
    offset; ranges at most ``MAX_GAP`` apart are read at once, up to
    ``MAX_READ`` bytes. A task gets about ``TASK_BYTES`` of records, whose index
    rows alone would look too small to share out."""

    def read(batches):
        files, root = fs.FileSystem.from_uri(folder)

        def fetch(name: str, ranges: list[tuple[int, int]]) -> pa.RecordBatch:
            begin, end = ranges[0][0], ranges[-1][0] + ranges[-1][1]
            with files.open_input_file(f"{root}/{name}") as f:
                data = f.read_at(end - begin, begin)
            return pa.RecordBatch.from_pylist([parse(gzip.decompress(data[o - begin : o - begin + n])) for o, n in ranges], RECORD_SCHEMA)

        name, ranges = None, []
        for batch in batches:
            for file, offset, length in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if ranges and (file != name or offset - sum(ranges[-1]) > MAX_GAP or offset + length - ranges[0][0] > MAX_READ):
                    yield fetch(name, ranges)
                    ranges = []
                name = file
                ranges.append((offset, length))
        if ranges:
            yield fetch(name, ranges)

    tasks = index.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0] // TASK_BYTES + 1
    places = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return places.mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, tables_root: str) -> DataFrame:
    """Archive all pages, read every record back and report what it holds."""
    folder = fresh_dir(spark, "warc")
    index = write_archives(read_table(spark, tables_root, "pages").select("page_id", "url", "html"), folder)
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
