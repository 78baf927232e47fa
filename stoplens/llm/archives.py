"""Web archives in ZIP packages: written in parallel, indexed, and read record by record without extraction.

A package holds `archive/data.warc.gz`, in which every record is a gzip member of
its own, and `indexes/index.cdxj`, which gives each record's place in it. Both
are stored uncompressed in the ZIP file. A reader therefore finds the records
through the ZIP directory and the index, and fetches only their byte ranges.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import struct
import zipfile
from collections.abc import Callable, Iterator
from typing import NamedTuple
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplens.llm.common import saved

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"

# Payload bytes after which a package is closed.
PACKAGE_BYTES = 32 << 20

# Smaller payloads are written out even if they repeat.
MIN_REVISIT_BYTES = 1000

# Fetch time written for pages that come without one.
NO_DATE = "1970-01-01T00:00:00Z"

Read = Callable[[int, int], bytes]


class Member(NamedTuple):
    """A stored file inside a ZIP package."""

    name: str
    offset: int
    length: int


def zip_members(read: Read, size: int) -> list[Member]:
    """The stored files of a ZIP package of `size` bytes, from its directory; `read(offset, length)` gives bytes."""
    tail_at = max(0, size - 65_557)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory found")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if tail[max(0, end - 20) : end].startswith(b"PK\x06\x07"):  # the ZIP64 directory's place stands before the end record
        (place,) = struct.unpack_from("<Q", tail, end - 12)
        count, length, start = struct.unpack_from("<QQQ", read(place, 56), 32)
    directory, at, members = read(start, length), 0, []
    for _ in range(count):
        if directory[at : at + 4] != b"PK\x01\x02":
            raise ValueError("damaged ZIP directory")
        (method,) = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_length, extra_length, comment_length = struct.unpack_from("<IIHHH", directory, at + 20)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_length].decode()
        extra = directory[at + 46 + name_length : at + 46 + name_length + extra_length]
        while len(extra) >= 4:
            kind, span = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64 sizes, only for the fields that overflow, in this order
                wide = iter(struct.unpack_from(f"<{span // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + span :]
        if method:
            raise ValueError(f"{name} is compressed and cannot be read in ranges")
        local = struct.unpack_from("<HH", read(header, 30), 26)
        members.append(Member(name, header + 30 + sum(local), packed))
        at += 46 + name_length + extra_length + comment_length
    return members


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit record if an equal payload stands elsewhere."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": NO_DATE,
        "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%") if url else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC headers, the HTTP headers and the payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = lambda text: dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])
    warc = fields(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def _package(records: list[tuple[str, bytes]]) -> bytes:
    """A ZIP package of (url, record) pairs."""
    data, index = io.BytesIO(), []
    for url, record in records:
        start = data.tell()
        data.write(gzip.compress(record, 6, mtime=0))
        index.append(f"{url} {NO_DATE} {json.dumps({'offset': start, 'length': data.tell() - start})}\n")
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        package.writestr(RECORDS, data.getbuffer())
        package.writestr(INDEX, "".join(index))
        package.comment = b"\n"
    return out.getvalue()


def _with_payload(pages: DataFrame) -> DataFrame:
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    source = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    return source.withColumn("digest", F.sha1("payload")).withColumn("bytes", F.length("payload"))


def revisits(pages: DataFrame) -> DataFrame:
    """`page_id`, `refers_to` of every page whose payload a page with a larger id repeats."""
    marks = saved(_with_payload(pages).filter(F.col("bytes") >= MIN_REVISIT_BYTES).select("page_id", "digest", "bytes"), "payload-digests")
    last = marks.groupBy("digest", "bytes").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    return marks.join(last.select("digest", "refers_to"), "digest").filter("page_id < refers_to").select("page_id", "refers_to")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) into ZIP packages in the new folder `path`.

    Of equal payloads of at least MIN_REVISIT_BYTES the one with the largest
    `page_id` is a response and the others are revisits of it; all other payloads
    are responses. A null `html` is an empty payload, a null `url` is left out.
    Rows without a `page_id` are always responses.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for row in batch.itertuples():
                ids = [None if pd.isna(x) else int(x) for x in (row.page_id, row.refers_to)]
                record = _record(ids[0], row.url, row.payload, row.digest, ids[1])
                held.append((re.sub(r"\s", "%20", row.url or "-"), record))
                size += len(record)
                if size >= PACKAGE_BYTES:
                    yield pd.DataFrame({"package": [_package(held)[:-1]]})
                    held, size = [], 0
        if held:
            yield pd.DataFrame({"package": [_package(held)[:-1]]})

    known = saved(revisits(pages), "revisits").withColumnRenamed("page_id", "id")
    rows = _with_payload(pages)
    packages = rows.join(known.dropDuplicates(["id"]), rows["page_id"] == known["id"], "left").drop("id", "bytes")
    # Spark writes each package to a file of its own as it is, and ends it with the line break that is the ZIP comment.
    packages.mapInPandas(pack, "package binary").select(F.col("package").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record in the packages of folder `path`.

    `page_id`, `url`, `record_type`, `payload_bytes` and `payload_digest` (of the
    full payload, also for revisits), `refers_to`, and `payload` (null for
    revisits). The digest of each stored payload is checked.
    """

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for place, size in zip(batch["path"], batch["length"]):
                store, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", place))
                with store.open_input_file(name) as file:
                    read = lambda offset, length: file.read_at(length, offset)
                    members = {m.name: m for m in zip_members(read, size)}
                    index = read(members[INDEX].offset, members[INDEX].length).decode()
                    found, held = [], 0
                    for line in index.splitlines():
                        entry = json.loads(line.split(" ", 2)[2])
                        record = gzip.decompress(read(members[RECORDS].offset + entry["offset"], entry["length"]))
                        found.append(_row(record))
                        held += len(record)
                        if held > PACKAGE_BYTES // 4:
                            yield _frame(found)
                            found, held = [], 0
                    if found:
                        yield _frame(found)

    files = spark.read.format("binaryFile").load(path).select("path", "length")
    return files.mapInPandas(records, ", ".join(f"{name} {kind}" for name, kind in _FIELDS.items()))


_FIELDS = {
    "page_id": "long", "url": "string", "record_type": "string", "payload_bytes": "long",
    "payload_digest": "string", "refers_to": "long", "payload": "binary",
}


def _row(record: bytes) -> tuple:
    warc, http, payload = parse_record(record)
    number = lambda text: int(text[len("<urn:page:") : -1]) if text and text != "<urn:page:>" else None
    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = warc["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in record {warc['WARC-Record-ID']}")
    return (
        number(warc["WARC-Record-ID"]), warc.get("WARC-Target-URI"), warc["WARC-Type"], int(http["Content-Length"]),
        digest, number(warc.get("WARC-Refers-To")), None if revisit else payload,
    )


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=list(_FIELDS)).astype({"page_id": "Int64", "refers_to": "Int64"})
