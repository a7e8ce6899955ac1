"""Token ids as length-delimited binary records with an offset index.

A data file is a run of records:

    length of the data   8 bytes, little-endian
    its masked checksum  4 bytes: CRC-32 of the 8 length bytes
    data                 doc_id (8 bytes), then the ids at 2 or 4 bytes each
    masked checksum      4 bytes: CRC-32 of the data

Checksums are masked (rotated by 15 bits, plus a constant) so that a checksum
over bytes that hold checksums stays meaningful.  The index is a Parquet table
with one row per record: file, place in the file's order, doc_id, byte offset,
length, and the ids before it in that file.  It lets a reader fetch records in
any order.  A file that the index does not name belongs to a lost task attempt.
A document without a doc_id has 0 in its record and null in the index.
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
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wareloom.config import new_area
from wareloom.llm.tokens import END_OF_DOCUMENT, default_tokenizer_path, worker_tokenizer

MASK_DELTA = 0xA282EAD8
INDEX_COLUMNS = (
    "file string, record long, doc_id long, byte_offset long, byte_length long, file_start long, "
    "id_bytes int"
)
TEXT_BYTES_PER_FILE = 32 << 20


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK_DELTA) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    """One record around ``data``."""
    length = struct.pack("<Q", len(data))
    return b"".join([
        length, struct.pack("<I", masked_checksum(length)), data, struct.pack("<I", masked_checksum(data)),
    ])


def unframe(record: bytes) -> bytes:
    """The data of one record; raises ValueError if any checksum is wrong."""
    length, length_sum = struct.unpack_from("<QI", record)
    data = record[12:-4]
    if length_sum != masked_checksum(record[:8]) or length != len(data):
        raise ValueError("damaged record length")
    if struct.unpack("<I", record[-4:])[0] != masked_checksum(data):
        raise ValueError("damaged record data")
    return data


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI or a plain path."""
    return fs.FileSystem.from_uri(folder if "://" in folder else "file://" + folder.removeprefix("file:"))


def write_records(documents: DataFrame, folder: str, tokenizer_path: str) -> DataFrame:
    """Write all texts' ids in doc_id order and return the stored index.

    Files follow each other in the order of their first doc_id, then of their names.
    Documents without a doc_id come first, ordered by a hash of their text.  Null and
    empty texts hold the end-of-document id only.
    """
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(tokenizer_path)
        width = 2 if tokenizer.library.get_vocab_size() <= 1 << 16 else 4
        system, path = open_folder(folder)
        name = f"{TaskContext.get().partitionId():08}-{uuid.uuid4().hex}.records"
        out, record, offset, start = None, 0, 0, 0
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.frombuffer(tokenizer.encode(text.as_py()) + end, dtype="<u4")
                data = frame(struct.pack("<q", doc_id or 0) + ids.astype(f"<u{width}").tobytes())
                out = out or system.open_output_stream(f"{path}/{name}")
                out.write(data)
                rows.append((name, record, doc_id, offset, len(data), start, width))
                record, offset, start = record + 1, offset + len(data), start + len(ids)
            if rows:
                columns = [pa.array(c) for c in zip(*rows, strict=True)]
                columns[2], columns[-1] = columns[2].cast(pa.int64()), columns[-1].cast(pa.int32())
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in INDEX_COLUMNS.split(", ")])
        if out:
            out.close()

    spark = documents.sparkSession
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(-(-size // TEXT_BYTES_PER_FILE), spark.sparkContext.defaultParallelism)
    # Spreads documents without a doc_id over the files.
    order = ["doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text"))]
    ordered = rows.repartitionByRange(files, *order).sortWithinPartitions(*order)
    ordered.mapInArrow(written, INDEX_COLUMNS).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_COLUMNS).parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Records named by ``index``, in its order: its columns and ids (binary).

    The ids come back as little-endian unsigned 32-bit integers.  Neighbouring
    records of a file are read from one open stream.
    """

    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        name, source = None, None
        for batch in batches:
            ids, doc_ids = [], []
            for row in batch.select(["file", "doc_id", "byte_offset", "byte_length", "id_bytes"]).to_pylist():
                if row["file"] != name:
                    name = row["file"]
                    source = system.open_input_file(f"{path}/{name}")
                source.seek(row["byte_offset"])
                data = unframe(source.read(row["byte_length"]))
                doc_ids.append(None if row["doc_id"] is None else struct.unpack_from("<q", data)[0])
                ids.append(np.frombuffer(data, f"<u{row['id_bytes']}", offset=8).astype("<u4").tobytes())
                if len(ids) == 500:
                    yield _with_ids(batch, doc_ids, ids)
                    batch, doc_ids, ids = batch.slice(500), [], []
            if ids:
                yield _with_ids(batch, doc_ids, ids)

    return index.mapInArrow(fetched, INDEX_COLUMNS + ", ids binary")


def _with_ids(batch: pa.RecordBatch, doc_ids: list[int], ids: list[bytes]) -> pa.RecordBatch:
    rows = batch.slice(0, len(ids))
    rows = rows.set_column(2, "doc_id", pa.array(doc_ids, pa.int64()))
    return pa.RecordBatch.from_arrays([*rows.columns, pa.array(ids, pa.binary())], [*rows.schema.names, "ids"])


def corpus_positions(records: DataFrame, index: DataFrame) -> DataFrame:
    """doc_id, start in the whole corpus, n_tokens and ids_crc32 of each record."""
    files = index.groupBy("file").agg(
        F.min("doc_id").alias("first_id"),
        F.sum(((F.col("byte_length") - 24) / F.col("id_bytes")).cast("long")).alias("tokens"),
    )
    by_file = Window.orderBy("first_id", "file")
    before = files.select(
        F.col("file").alias("in_file"), (F.sum("tokens").over(by_file) - F.col("tokens")).alias("before")
    )
    digests = records.select(
        "file", "doc_id", "file_start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"),
    )
    return digests.join(before, digests.file == before.in_file).select(
        "doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_records(spark, data_dir: str) -> DataFrame:
    """Write all documents' token ids as records and describe what is read back."""
    folder = new_area(spark, "token-records")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    index = write_records(documents, folder, default_tokenizer_path())
    return corpus_positions(read_records(index, folder), index)
