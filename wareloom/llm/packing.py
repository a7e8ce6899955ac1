"""Pack token sequences of a fixed length by hierarchical best fit.

Every document becomes pieces no longer than a sequence.  Each partition packs
its own pieces by best fit and gives out the nearly full sequences.  The others
are the items of a next round, in an eighth of the partitions, and so on up to
one task, or to as many as the sequences left need.  Token ids never travel:
a sequence is a row with the list of its pieces, which its length bounds.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareloom.llm.storage import stored
from wareloom.llm.tokens import END_OF_DOCUMENT, default_tokenizer_path, worker_tokenizer

SEQUENCE_LENGTH = 2048
# A sequence filled to this share takes part in no further round.
NEARLY_FULL = 0.97
FAN_IN = 8
# Sequences that one task of a later round packs.
SEQUENCES_PER_TASK = 400_000
PIECE = np.dtype(
    [("doc_id", "<i8"), ("piece", "<i4"), ("start", "<i8"), ("length", "<i8"), ("ids_crc32", "<i8")]
)
SEQUENCE_COLUMNS = "filled int, pieces binary"
PACKED_COLUMNS = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
)


def piece_bounds(length: int, limit: int) -> list[tuple[int, int]]:
    """Start and end of each piece; only the first may be shorter than ``limit``."""
    first = length % limit or limit
    cuts = [0, *range(first, length + 1, limit)] if length > limit else [0, length]
    return list(zip(cuts, cuts[1:], strict=False))


def text_pieces(doc_id: int | None, ids: bytes, limit: int) -> np.ndarray:
    """PIECE rows of one document's ids (little-endian unsigned 32-bit)."""
    bounds = piece_bounds(len(ids) // 4, limit)
    rows = [
        (-1 if doc_id is None else doc_id, i, a, b - a, zlib.crc32(ids[4 * a : 4 * b]))
        for i, (a, b) in enumerate(bounds)
    ]
    return np.array(rows, dtype=PIECE)


def best_fit(lengths: np.ndarray, limit: int) -> np.ndarray:
    """Bin of each item, longest items first, each into the fullest bin it fits.

    Bit r of ``free`` says that some bin has r places left, so the fullest bin
    with room is the lowest such bit from the item's length on.
    """
    bins = np.empty(len(lengths), dtype=np.int64)
    by_room: list[list[int]] = [[] for _ in range(limit + 1)]
    free, opened = 0, 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                free ^= 1 << room
        else:
            room, chosen, opened = limit, opened, opened + 1
        bins[item] = chosen
        if room > length:
            by_room[room - length].append(chosen)
            free |= 1 << (room - length)
    return bins


def packed_rows(filled: np.ndarray, pieces: list[bytes], limit: int) -> Iterator[pa.RecordBatch]:
    """Sequences made of the given ones by best fit."""
    if not len(filled):
        return
    bins = best_fit(filled, limit)
    order = np.argsort(bins, kind="stable")
    firsts = np.flatnonzero(np.diff(bins[order], prepend=-1))
    totals = np.add.reduceat(filled[order], firsts)
    members = [b"".join(pieces[i] for i in group) for group in np.split(order, firsts[1:])]
    for at in range(0, len(members), 10_000):
        part = slice(at, at + 10_000)
        yield pa.RecordBatch.from_arrays(
            [pa.array(totals[part], pa.int32()), pa.array(members[part], pa.binary())],
            ["filled", "pieces"],
        )


def pack_texts(documents: DataFrame, tokenizer_path: str, limit: int = SEQUENCE_LENGTH) -> DataFrame:
    """Sequences (filled, pieces) of each partition's documents, packed in place."""
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(tokenizer_path)
        found = [np.empty(0, dtype=PIECE)]
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found.append(text_pieces(doc_id, tokenizer.encode(text.as_py()) + end, limit))
        pieces = np.concatenate(found)
        yield from packed_rows(pieces["length"], [row.tobytes() for row in pieces], limit)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, SEQUENCE_COLUMNS)


def merge_sequences(sequences: DataFrame, limit: int = SEQUENCE_LENGTH) -> DataFrame:
    """Join underfull sequences over ever fewer partitions; others pass as they are."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled, pieces = [np.empty(0, dtype=np.int64)], []
        for batch in batches:
            filled.append(batch.column(0).to_numpy())
            pieces += batch.column(1).to_pylist()
        yield from packed_rows(np.concatenate(filled), pieces, limit)

    full = F.col("filled") >= int(NEARLY_FULL * limit)
    done, tasks = sequences.where(full), sequences.rdd.getNumPartitions()
    underfull = sequences.where(~full)
    while tasks > 1:
        needed = -(-underfull.count() // SEQUENCES_PER_TASK)
        before, tasks = tasks, max(-(-tasks // FAN_IN), needed)
        if not needed or tasks >= before:
            break
        merged = stored(
            underfull.repartition(tasks).mapInArrow(packed, SEQUENCE_COLUMNS), "packed-sequences"
        )
        done, underfull = done.unionByName(merged.where(full)), merged.where(~full)
    return done.unionByName(underfull)


def placed_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece with its sequence_id and its offset there."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.frombuffer(x, dtype=PIECE) for x in batch.column(1).to_pylist()]
            if not rows:
                continue
            pieces = np.concatenate(rows)
            columns = [pa.array(np.ascontiguousarray(pieces[name])) for name in PIECE.names]
            ids = np.repeat(batch.column(0).to_numpy(), [len(x) for x in rows])
            offsets = np.concatenate([np.cumsum(x["length"]) - x["length"] for x in rows])
            names = [*PIECE.names, "sequence_id", "offset"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(ids), pa.array(offsets)], names)

    numbered = sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "pieces")
    return numbered.mapInArrow(placed, PACKED_COLUMNS)


def pack_documents(
    documents: DataFrame, tokenizer_path: str | None = None, limit: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Every document's pieces with their place in a packed sequence.

    A document is its ids and the end-of-document id; only one longer than
    ``limit`` is cut.  Null and empty texts are one piece with that last id only.
    A null doc_id comes back as -1.
    """
    path = tokenizer_path or default_tokenizer_path()
    local = stored(pack_texts(documents, path, limit), "packed-sequences")
    return placed_pieces(merge_sequences(local, limit))


def packed_sequences(spark, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
