"""Web archives (WARC 1.1): writing, and normalising files that are one gzip stream.

An archive compressed as a single gzip member can only be read from its start.
The normaliser inflates such a file once, as a stream, writes every record as a
gzip member of its own and returns an index of the members' offsets, so that any
record can be read alone.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.llm.shared_files import dealt_by_bytes, new_folder, open_at, open_new, open_stream
from atelier.operators.ranking import materialize

_CHUNK = 1 << 20
_GZIP = 16 + zlib.MAX_WBITS
# One task inflates a whole archive, so archives stay near this size before compression.
ARCHIVE_BYTES = 1 << 30
INDEX = "file string, offset long, length long, record_id string"


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").rstrip(">")
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, captured: str) -> bytes:
    """One response, or a revisit of an earlier one, which keeps the HTTP header and leaves out the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_record_id(page_id)}",
        f"WARC-Date: {captured}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url:
        fields.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        fields.append(f"WARC-Refers-To: {_record_id(refers_to)}")
        fields.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines) if k}


def split_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and bytes of each record of an inflated archive; holds one record at a time."""
    held = bytearray()
    need, fields = 0, None
    for chunk in chunks:
        held += chunk
        while True:
            if fields is None:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                fields = _fields(bytes(held[:end]))
                need = end + 4 + int(fields["content-length"]) + 4
            if len(held) < need:
                break
            yield fields, bytes(held[:need])
            del held[:need]
            fields = None
    if held:
        raise ValueError("the archive ends within a record")


def _inflate(file) -> Iterator[bytes]:
    """Bytes of all gzip members of a stream, a bounded piece at a time."""
    inflater = zlib.decompressobj(_GZIP)
    while data := file.read(_CHUNK):
        while data:
            yield inflater.decompress(data, _CHUNK)
            data = inflater.unconsumed_tail
            if inflater.eof:
                data, inflater = inflater.unused_data, zlib.decompressobj(_GZIP)
    yield inflater.flush()


def _write(folder: str, captured: str, max_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, out, written = [], None, 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                if out is None:
                    name, out = open_new(folder, ".warc.gz")
                    names.append(name)
                    deflater, written = zlib.compressobj(4, zlib.DEFLATED, _GZIP), 0
                payload = (html.as_py() or "").encode()
                whole = record(page_id.as_py(), url.as_py(), payload, refers_to.as_py(), captured)
                out.write(deflater.compress(whole))
                written += len(whole)
                if written >= max_bytes:
                    out.write(deflater.flush())
                    out.close()
                    out = None
        if out is not None:
            out.write(deflater.flush())
            out.close()
        if names:
            yield pa.RecordBatch.from_arrays([pa.array(names)], ["file"])

    return run


def write_archives(
    pages: DataFrame, captured: str, min_revisit_bytes: int = 0, folder: str | None = None, max_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write one record per page into archives that are one gzip stream each; return their ``file`` names.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored
    and a null html is an empty payload. Of pages with equal payloads of at
    least ``min_revisit_bytes``, the one with the largest page_id is a response
    and the others revisit it.
    """
    folder = folder or new_folder(pages.sparkSession, "archives")
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    ).withColumns({"digest": F.sha1("html"), "long": F.octet_length("html") >= min_revisit_bytes})
    last = pages.where("long").groupBy("digest").agg(F.max("page_id").alias("last"))
    refers_to = F.when(F.col("long") & (F.col("page_id") != F.col("last")), F.col("last"))
    found = pages.join(last, "digest", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))
    return materialize(found.mapInArrow(_write(folder, captured, max_bytes), "file string"))


def _normalise(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column("file").to_pylist():
                name, out = open_new(folder, ".warc.gz")
                rows, offset = [], 0
                with open_stream(source) as file:
                    for fields, whole in split_records(_inflate(file)):
                        deflater = zlib.compressobj(4, zlib.DEFLATED, _GZIP)
                        member = deflater.compress(whole) + deflater.flush()
                        out.write(member)
                        rows.append((name, offset, len(member), fields["warc-record-id"]))
                        offset += len(member)
                out.close()
                types = (pa.string(), pa.int64(), pa.int64(), pa.string())
                if rows:
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                    yield pa.RecordBatch.from_arrays(columns, ["file", "offset", "length", "record_id"])

    return run


def normalise_archives(files: DataFrame, folder: str | None = None) -> DataFrame:
    """Rewrite archives so that each record is a gzip member of its own; return the index of the members."""
    folder = folder or new_folder(files.sparkSession, "members")
    files = files.select("file")
    return materialize(files.repartition(max(1, files.count())).mapInArrow(_normalise(folder), INDEX))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name = file = None
    for batch in batches:
        rows = []
        for address, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
            if address != name:
                if file is not None:
                    file.close()
                name, file = address, open_at(address)
            ((fields, whole),) = split_records(iter([zlib.decompress(file.read_at(length, offset), _GZIP)]))
            block = whole[whole.index(b"\r\n\r\n") + 4 : -4]
            http, _, payload = block.partition(b"\r\n\r\n")
            kind = fields["warc-type"]
            digest = fields["warc-payload-digest"].removeprefix("sha1:")
            if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"damaged payload of {fields['warc-record-id']}")
            rows.append(
                (
                    _page_id(fields["warc-record-id"]),
                    int(_fields(http)["content-length"]),
                    digest,
                    kind,
                    _page_id(fields.get("warc-refers-to")),
                    fields.get("warc-target-uri"),
                )
            )
        if rows:
            types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
            yield pa.RecordBatch.from_arrays(columns, names)
    if file is not None:
        file.close()


def read_records(index: DataFrame) -> DataFrame:
    """Read records by any part of an index and check their payloads against their digests."""
    return dealt_by_bytes(index.select("file", "offset", "length")).mapInArrow(
        _read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    )


def archive_pages(pages: DataFrame, captured: str = "2026-12-01T00:00:00Z") -> DataFrame:
    """Archive every page, normalise the archives and describe each record as read back from them."""
    return read_records(normalise_archives(write_archives(pages, captured)))
