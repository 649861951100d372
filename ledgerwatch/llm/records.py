"""Token ids in length-delimited binary record files with an offset index.

A folder of records has two parts:

* ``data``: files of records one after the other. A record is its payload's
  length (8 bytes), the masked CRC-32 of those 8 bytes (4), the payload, and
  the masked CRC-32 of the payload (4), all little-endian. The payload is one
  document's token ids, as unsigned integers of ``id_bytes`` bytes each.
* ``index``: a Parquet table with a row per record: its file, the file's place
  in document order, the record's byte offset and size, its document, its
  token count and the tokens before it in the file. A loader shuffles these
  rows and reads single records in any order.

Each task writes a file under a name of its own and reports it in the index
rows, which Spark commits once per task. A file left by a lost or repeated
task is in no index row, so nobody reads it.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.tokens import piece_encoder, slices, tokenizer_json
from ledgerwatch.session import scratch_path
from ledgerwatch.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
ID_BYTES = 2
HEADER, FOOTER = struct.Struct("<QI"), struct.Struct("<I")
_MASK_DELTA = 0xA282EAD8

INDEX = "file_no int, file string, byte_offset long, byte_size long, doc_id long, n_tokens long, tokens_before long"


def masked_crc(data: bytes) -> int:
    """CRC-32 rotated and shifted by a constant, so that a checksum of data that holds checksums stays useful."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + _MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return HEADER.pack(len(payload), masked_crc(length)) + payload + FOOTER.pack(masked_crc(payload))


def unframe(record: bytes) -> bytes:
    """The payload of one record; raises ``ValueError`` if a length or checksum is wrong."""
    if len(record) < HEADER.size + FOOTER.size:
        raise ValueError("record is cut short")
    length, length_crc = HEADER.unpack_from(record)
    if masked_crc(record[:8]) != length_crc or len(record) != HEADER.size + length + FOOTER.size:
        raise ValueError("record length is damaged")
    payload = record[HEADER.size:HEADER.size + length]
    if masked_crc(payload) != FOOTER.unpack_from(record, HEADER.size + length)[0]:
        raise ValueError("record payload is damaged")
    return payload


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri) if ":/" in uri else (fs.LocalFileSystem(), uri)


def write_token_records(docs: DataFrame, path: str, definition: str, end_id: int = END_ID, id_bytes: int = ID_BYTES) -> None:
    """Write the token ids of ``doc_id`` and ``text``, ``end_id`` after each document, in ascending ``doc_id`` order.

    ``path`` is a new folder on storage that all executors share; ``definition``
    is the tokenizer's JSON text; other columns are ignored. Missing and empty
    texts are written as the end id alone, rows without a ``doc_id`` come first,
    and repeated rows are written as often as they occur. An id too large for
    ``id_bytes`` bytes raises ``ValueError``.
    """
    end = np.array([end_id], "<u4").tobytes()
    kind = np.dtype(f"<u{id_bytes}")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = piece_encoder(definition), TaskContext.get().partitionId()
        store, folder = _file_system(path)
        store.create_dir(f"{folder}/data", recursive=True)
        name = f"data/records-{number:06d}-{uuid.uuid4().hex}"
        offset = tokens = 0
        with store.open_output_stream(f"{folder}/{name}") as out:
            for batch in (part for whole in batches for part in slices(whole)):
                rows = []
                for doc_id, raw in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                    ids = np.frombuffer(raw + end, "<u4")
                    if id_bytes < 4 and ids.max() >> (8 * id_bytes):
                        raise ValueError(f"token id {ids.max()} needs more than {id_bytes} bytes")
                    record = frame(ids.astype(kind).tobytes())
                    out.write(record)
                    rows.append((number, name, offset, len(record), doc_id, len(ids), tokens))
                    offset, tokens = offset + len(record), tokens + len(ids)
                types = [pa.int32(), pa.string(), *[pa.int64()] * 5]
                names = [c.split()[0] for c in INDEX.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(write, INDEX).write.parquet(f"{path}/index")
    )


def read_token_records(spark: SparkSession, path: str, id_bytes: int = ID_BYTES) -> DataFrame:
    """Read a folder of records: a row per document with ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned
    32-bit integers). Damaged records raise ``ValueError``."""
    index = spark.read.parquet(f"{path}/index")
    # One row per file: their number is that of the writing tasks.
    files = index.groupBy("file_no").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file_no", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("file_start"))
    kind = np.dtype(f"<u{id_bytes}")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _file_system(path)
        name, source = None, None
        for batch in (part for whole in batches for part in slices(whole)):
            out = []
            for row in batch.to_pylist():
                if row["file"] != name:
                    name, source = row["file"], store.open_input_file(f"{folder}/{row['file']}")
                ids = np.frombuffer(unframe(source.read_at(row["byte_size"], row["byte_offset"])), kind)
                if len(ids) != row["n_tokens"]:
                    raise ValueError(f"the index disagrees with {name}")
                out.append(ids.astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(out, pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"])

    return (
        index.join(F.broadcast(files), "file_no")
        .withColumn("start", F.col("file_start") + F.col("tokens_before"))
        .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
    )


def token_record_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ``documents`` table as token records, read them back and return each document's place and checksum."""
    path = scratch_path(spark, "token-records")
    write_token_records(read_table(spark, tables_dir, "documents"), path, tokenizer_json(TOKENIZER))
    return read_token_records(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
