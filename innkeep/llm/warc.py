"""Web archives (WARC): writing pages as records, and reading them sequentially.

Every record is a gzip member of its own.  The reader inflates an archive piece
by piece, frames each record by its content length and checks its digests.
Pages with equal payloads are stored once; the others are revisit records that
name the stored one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.files import new_file, open_input, open_output
from innkeep.session import new_output_dir
from innkeep.sources.tables import read_table

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PIECE = 1 << 18


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_of(page_id: int, url: str, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member.  A revisit keeps the HTTP header, with the
    payload's length, and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join((url or "about:blank").split()),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def members(source) -> Iterator[bytearray]:
    """The inflated bytes of each gzip member, one at a time."""
    data = b""
    while data or (data := source.read(PIECE)):
        inflate, out = zlib.decompressobj(wbits=31), bytearray()
        while not inflate.eof:
            if not data and not (data := source.read(PIECE)):
                raise ValueError("the archive ends within a record")
            out += inflate.decompress(data)
            data = inflate.unused_data
        yield out


def fields_of(head: bytes) -> dict[str, str]:
    """The named fields below the first line of a header."""
    lines = head.decode().split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def fits(digest: str | None, data: bytes) -> bool:
    """Whether the data have the given digest, in base 32 or hexadecimal.  None and unknown kinds can't be checked."""
    kind, _, value = (digest or "").lower().partition(":")
    if kind.replace("-", "") not in ("md5", "sha1", "sha256", "sha512"):
        return True
    found = hashlib.new(kind.replace("-", ""), data)
    return value in (found.hexdigest(), base64.b32encode(found.digest()).decode().lower())


def read_records(source) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """The WARC fields, HTTP fields and payload of each record, of any type.

    A record that holds no HTTP message has no HTTP fields; its payload is its whole
    block.  Raises ValueError if a record's length or one of its digests doesn't fit.
    """
    for member in members(source):
        head, _, rest = bytes(member).partition(b"\r\n\r\n")
        fields = fields_of(head)
        name, size = fields.get("warc-record-id", "a record without id"), int(fields["content-length"])
        block = rest[:size]
        if len(block) != size or rest[size:] != b"\r\n\r\n":
            raise ValueError(f"{name}: the content length doesn't fit")
        http, payload = b"", block
        if fields.get("content-type", "").startswith("application/http"):
            http, _, payload = block.partition(b"\r\n\r\n")
        if not fits(fields.get("warc-block-digest"), block):
            raise ValueError(f"{name}: the block doesn't fit its digest")
        if fields.get("warc-type") != "revisit" and not fits(fields.get("warc-payload-digest"), payload):
            raise ValueError(f"{name}: the payload doesn't fit its digest")
        yield fields, fields_of(http), payload


def stored_pages(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """For each page and payload that a page with a larger id has too: the page's
    id, the payload's digest and the largest such id.  Payloads below ``min_bytes`` never count as equal."""
    digests = pages.select("page_id", "digest").where(F.octet_length("html") >= min_bytes)
    kept = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return digests.join(kept, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write a record per page and return the table of archives (path, n_records).

    ``pages`` has page_id, url and html; other columns are ignored.  A null html
    is an empty payload.  Rows without a page_id are left out, as records are
    named by it; repeated ids each get a record.
    """
    rows = (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
            .where("page_id is not null").withColumn("digest", F.sha2("html", 256)))
    # Repeated ids may have different pages, so a revisit is known by its payload too.
    rows = rows.join(stored_pages(rows, min_bytes), ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, count = None, 0
        for batch in batches:
            if not path:
                path = new_file(f"{folder}/archives", ".warc.gz")
                out = open_output(path)
            for page_id, url, html, refers_to in zip(*(c for c in batch.columns), strict=True):
                out.write(record_of(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py()))
                count += 1
        if path:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [count]})

    rows.mapInArrow(run, "path string, n_records bigint").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the listed archives: a row per record with its page_id, url, type,
    the length and SHA-1 of the full payload, the page a revisit refers to, and
    the payload itself unless ``with_payload`` is false (null for revisits).

    Archives written elsewhere can be read too.  Their records have no page_id, and what they don't tell is null.
    """
    page = lambda name: int(name[10:-1]) if name and re.fullmatch(r"<urn:page:-?\d+>", name) else None
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("refers_to", pa.int64()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                with open_input(path) as source:
                    for warc, http, payload in read_records(source):
                        revisit = warc.get("warc-type") == "revisit"
                        digest = warc.get("warc-payload-digest", "")
                        length = http.get("content-length", "") if revisit else len(payload)
                        rows.append({
                            "page_id": page(warc.get("warc-record-id")), "url": warc.get("warc-target-uri"),
                            "record_type": warc.get("warc-type"), "payload_bytes": int(length) if length != "" else None,
                            "payload_digest": digest[5:] if digest.startswith("sha1:") else None if revisit else sha1_base32(payload),
                            "refers_to": page(warc.get("warc-refers-to")),
                            "payload": payload if with_payload and not revisit else None})
                        size += len(payload)
                        if len(rows) >= 5000 or with_payload and size > 16_000_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(
        run, "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, "
             "refers_to bigint, payload binary")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to web archives, read them back and report each record."""
    archives = write_archives(read_table(spark, sf_dir, "pages"), new_output_dir(spark, "archives"))
    return read_archives(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
