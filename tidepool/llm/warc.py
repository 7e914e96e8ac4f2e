"""Web archives: one gzip member per record, written and read sequentially.

Pages with equal payloads are stored once; the others become revisit records
that refer to it. Reading needs no index: members are decompressed piece by
piece, blocks are framed by their Content-Length, and digests are verified.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.memory import frugal
from tidepool.llm.storage import stored

CHUNK = 1 << 20
RECORD_SCHEMA = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
                 "payload_digest string, payload binary")


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI."""
    if folder.startswith("file:"):
        folder = "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One compressed record. A revisit holds the HTTP header alone, which still tells the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = lambda x: f"<urn:page:{'' if x is None else x}>"
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20%]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        lines += [f"WARC-Refers-To: {name(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += [f"WARC-Payload-Digest: sha1:{digest(payload)}", f"WARC-Block-Digest: sha1:{digest(block)}",
              "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_bytes: int = 0) -> DataFrame:
    """Write a record per page and return the list of files: ``path, records``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest id is the response and the others revisit it (rows that repeat this id
    are responses too). Null payloads are empty. Each task writes a file of its own
    name; a file counts only once the stored list names it, so a repeated task
    leaves no double records.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))
    sums = rows.where(F.octet_length("html") >= least_bytes).select("page_id", F.sha1("html").alias("sum"))
    shared = sums.groupBy("sum").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").select("sum", "kept")
    rows = rows.withColumn("sum", F.sha1("html")).join(stored(shared, "shared-payloads"), "sum", "left")

    def run(batches):
        where, path = open_folder(folder)
        where.create_dir(path)
        name, out, count = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            out = out or where.open_output_stream(f"{path}/{name}", compression=None)
            for page_id, url, html, kept in zip(*(c.to_pylist() for c in batch.columns)):
                revisit = kept is not None and page_id != kept
                out.write(record(page_id, url, html.encode(), kept, revisit, date))
                count += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [name], "records": [count]})

    return stored(rows.select("page_id", "url", "html", "kept").mapInArrow(frugal(run), "path string, records bigint"), "archive-list")


def members(source) -> Iterator[bytes]:
    """The decompressed gzip members of a stream."""
    unpack, parts, data = zlib.decompressobj(31), [], source.read(CHUNK)
    while data:
        parts.append(unpack.decompress(data))
        data = unpack.unused_data
        if unpack.eof:
            yield b"".join(parts)
            unpack, parts = zlib.decompressobj(31), []
        data = data or source.read(CHUNK)
    if parts:
        raise ValueError("the archive ends within a record")


def _headers(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}, rest


def _page(name: str | None) -> int | None:
    """The page's id, if the record's name is one that :func:`record` gives."""
    found = re.fullmatch(r"<?urn:page:(-?\d+)>?", name or "")
    return int(found[1]) if found else None


def _matches(data: bytes, claim: str | None) -> bool:
    """Whether a labelled digest, in base32 or hex, is that of the data. A missing one, or one of an unknown kind, claims nothing."""
    kind, _, value = (claim or "").partition(":")
    kind = kind.lower().replace("-", "")
    if kind not in ("md5", "sha1", "sha256", "sha512"):
        return True
    found = hashlib.new(kind, data).digest()
    return value.lower() == found.hex() or value.upper().rstrip("=") == base64.b32encode(found).decode().rstrip("=")


def parse(data: bytes) -> dict:
    """One record as a row; raises ValueError if its length or a digest is wrong.

    Archives of other writers are read as well: digests may be missing, records may have any name (their
    ``page_id`` is null then), and what is not an HTTP message is its own payload. A payload digest of a body that was sent
    in chunks is not verified, since writers differ in what it covers. A revisit without lengths has null ``payload_bytes``.
    """
    head, rest = _headers(data)
    length = int(head["content-length"])
    block = rest[:length]
    if len(block) < length or rest[length:].strip(b"\r\n") or not _matches(block, head.get("warc-block-digest")):
        raise ValueError(f"damaged record {head.get('warc-record-id')}")
    http, payload = _headers(block) if block.startswith((b"HTTP/", b"GET ", b"POST ", b"HEAD ")) else ({}, block)
    revisit, claim = head["warc-type"] == "revisit", head.get("warc-payload-digest")
    if not revisit and "transfer-encoding" not in http and not _matches(payload, claim):
        raise ValueError(f"damaged payload of {head.get('warc-record-id')}")
    sent = http.get("content-length", "")
    own = (claim or "").partition(":")[2] if revisit else digest(payload)
    url = head.get("warc-target-uri")
    return {"page_id": _page(head.get("warc-record-id")), "url": url and re.sub(r"%([01][0-9A-F]|20|25)", lambda m: chr(int(m[1], 16)), url.strip("<>")),
            "record_type": head["warc-type"], "refers_to": _page(head.get("warc-refers-to")),
            "payload_bytes": (int(sent) if sent.isdigit() else None) if revisit else len(payload), "payload_digest": own or None,
            "payload": None if revisit else payload}


def read_archives(files: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of the listed files, each file read by one task; without ``payloads`` that column is null."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def run(batches):
        where, path = open_folder(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with where.open_input_stream(f"{path}/{name}", compression=None) as source:
                    for data in members(source):
                        row = parse(data)
                        rows.append(row if payloads else row | {"payload": None})
                        size += len(data) if payloads else 200
                        if size > CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("path").repartition(max(1, files.count())).mapInArrow(frugal(run), RECORD_SCHEMA)
