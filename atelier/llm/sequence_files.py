"""Token ids as length-delimited binary records, with an index of their offsets.

A file is a run of records. Each record is framed as::

    uint64  length of the body
    uint32  masked checksum of those eight bytes
    body
    uint32  masked checksum of the body

and its body is one document: ``uint8`` bytes per id, ``uint8`` 1 if the document
has a doc_id, ``int64`` doc_id, then the ids. All numbers are little-endian. A
checksum is a CRC-32, rotated right by 15 bits plus a constant, so that a
checksum over data that holds checksums stays sound.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.llm.shared_files import dealt_by_bytes, new_folder, open_at, open_new
from atelier.llm.token_ids import encoder
from atelier.operators.ranking import materialize

_BODY = "<BBq"
INDEX = "file string, offset long, length long, doc_id long, place long, before long, n_tokens long"


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(body: bytes) -> bytes:
    """A body with its length and both checksums."""
    length = struct.pack("<Q", len(body))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), body, struct.pack("<I", masked_checksum(body))))


def unframe(record: bytes) -> bytes:
    """The body of a record; raises ValueError if the record is damaged."""
    length, mark = struct.unpack_from("<QI", record)
    if masked_checksum(record[:8]) != mark or len(record) != length + 16:
        raise ValueError("damaged record length")
    body = record[12:-4]
    if masked_checksum(body) != struct.unpack("<I", record[-4:])[0]:
        raise ValueError("damaged record body")
    return body


def _write(folder: str, vocabulary: str, end_id: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        end = b"" if end_id is None else np.array([end_id], dtype=words.dtype).tobytes()
        file = out = None
        offset = place = before = 0
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                if out is None:
                    file, out = open_new(folder, ".ids")
                ids = words.encode(text.as_py()) + end
                record = frame(struct.pack(_BODY, words.width, doc_id is not None, doc_id or 0) + ids)
                out.write(record)
                n = len(ids) // words.width
                rows.append((file, offset, len(record), doc_id, place, before, n))
                offset, place, before = offset + len(record), place + 1, before + n
            if rows:
                columns = [pa.array(c, pa.string() if i == 0 else pa.int64()) for i, c in enumerate(zip(*rows))]
                yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in INDEX.split(", ")])
        if out is not None:
            out.close()

    return run


def write_sequences(documents: DataFrame, vocabulary: str, folder: str | None = None, end_id: int | None = 0) -> DataFrame:
    """Encode every text and write the records in ascending doc_id order; return their index.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Null
    and empty texts hold only ``end_id``; rows without a doc_id come first and
    repeated rows are records of their own. The files lie in ``folder`` (a new
    one under the session's shared folder if None) and their names sort in
    doc_id order. The index has one row per record: ``file``, ``offset``,
    ``length``, ``doc_id``, ``place`` in the file, ids ``before`` it in the file
    and ``n_tokens``.
    """
    folder = folder or new_folder(documents.sparkSession, "sequences")
    ordered = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    return materialize(ordered.mapInArrow(_write(folder, vocabulary, end_id), INDEX))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name = file = None
    for batch in batches:
        rows, held = [], 0
        for address, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
            if address != name:
                if file is not None:
                    file.close()
                name, file = address, open_at(address)
            body = unframe(file.read_at(length, offset))
            width, known, doc_id = struct.unpack_from(_BODY, body)
            ids = np.frombuffer(body, dtype=f"<u{width}", offset=struct.calcsize(_BODY)).astype("<u4").tobytes()
            rows.append((address, offset, doc_id if known else None, len(ids) // 4, zlib.crc32(ids), ids))
            held += len(ids)
            if held > 4 << 20:
                yield _records(rows)
                rows, held = [], 0
        if rows:
            yield _records(rows)
    if file is not None:
        file.close()


def _records(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
    return pa.RecordBatch.from_arrays(columns, ["file", "offset", "doc_id", "n_tokens", "ids_crc32", "ids"])


def read_sequences(index: DataFrame) -> DataFrame:
    """Read records by any part of an index, in any order: ``ids`` are little-endian 32-bit numbers."""
    return dealt_by_bytes(index.select("file", "offset", "length")).mapInArrow(
        _read, "file string, offset long, doc_id long, n_tokens long, ids_crc32 long, ids binary"
    )


def sequence_digests(documents: DataFrame, vocabulary: str, end_id: int | None = 0) -> DataFrame:
    """Write the documents' ids to files, read the files back and describe each record.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32``, one row per document.
    """
    index = write_sequences(documents, vocabulary, end_id=end_id)
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("files_before"))
    starts = index.join(files, "file").select("file", "offset", (F.col("files_before") + F.col("before")).alias("start"))
    found = read_sequences(index).drop("ids")
    return found.join(starts, ["file", "offset"]).select("doc_id", "start", "n_tokens", "ids_crc32")
