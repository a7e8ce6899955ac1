"""Align the tokens of two vocabularies over the same texts.

Both tokenizers cut a text's bytes.  An A and a B token are linked where their byte
ranges overlap, and places where tokens of both end cut the text into groups.  How
many documents hold a pair of token ids linked is counted over the whole corpus:

1. Each task encodes its texts, keeps the ids, and counts its documents' pairs.
2. The distinct pairs get a minimal perfect hash, which numbers n pairs from 0 to
   n - 1 without gaps.  Counts then are plain vectors, which are summed in a tree.
3. A second pass aligns the stored ids again and looks its pairs up.  The pair kept
   under each number proves that the number is the pair's own.

Pairs are dealt out by their A id to PARTS tables.  If the tables together exceed
what a task should hold, the second pass runs once for each handful of them.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareloom.llm.storage import stored
from wareloom.llm.tokens import WordTokenizer

PARTS = 16
FAN_IN = 32
# Pairs whose tables a task holds at once, at about 40 bytes each.
PAIRS_PER_PASS = 4_000_000
# Tokens aligned at once, and distinct pairs a task gathers before it gives them out.
TOKENS_AT_ONCE = 250_000
PAIRS_AT_ONCE = 4_000_000
WORDS_REMEMBERED = 350_000
SPACE_MARK = "▁"
ALIGNED_COLUMNS = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
    "groups_sha256 string"
)


def default_vocabularies() -> tuple[str, str]:
    """The byte-level and the piece vocabulary in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


class ByteTokens:
    """Vocabulary A: ids of a space and the text, and every id's bytes."""

    def __init__(self, path: str):
        self.words = WordTokenizer(path)
        self.words.library.encode_special_tokens = True
        shown = {chr(code): byte for byte, code in self.words.bytes_shown.items()}
        entries = sorted(self.words.library.get_vocab(with_added_tokens=True).items(), key=lambda item: item[1])
        self.bytes = [b""] * (entries[-1][1] + 1)
        for entry, token in entries:
            known = all(letter in shown for letter in entry)
            self.bytes[token] = bytes(shown[x] for x in entry) if known else entry.encode()

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.words.encode(" " + text), dtype="<u4").tolist()


class PieceTokens:
    """Vocabulary B, whose library puts the space before the text itself.

    A word after a single space is cut the same in any text, so its ids are
    remembered.  Texts with other gaps go to the library whole.
    """

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        self.known: dict[str, list[int]] = {}
        self.bytes = [
            bytes([int(piece[1:-1], 16)]) if self.library.is_byte(token) else piece.replace(SPACE_MARK, " ").encode()
            for token in range(self.library.get_piece_size())
            for piece in [self.library.id_to_piece(token)]
        ]

    def encode(self, text: str) -> list[int]:
        words = text.split(" ")
        if "" in words or SPACE_MARK in text:
            return self.library.encode(text)
        found = list(map(self.known.get, words))
        if None in found:
            if len(self.known) > WORDS_REMEMBERED:
                for old in list(islice(self.known, WORDS_REMEMBERED // 2)):
                    del self.known[old]
            for at, ids in enumerate(found):
                if ids is None:
                    found[at] = self.known[words[at]] = self.known.get(words[at]) or self.library.encode(words[at])
        return [token for ids in found for token in ids]


_workers: dict[tuple[str, str], tuple[ByteTokens, PieceTokens]] = {}


def worker_vocabularies(paths: tuple[str, str]) -> tuple[ByteTokens, PieceTokens]:
    """This Python worker's pair of tokenizers."""
    if paths not in _workers:
        _workers[paths] = ByteTokens(paths[0]), PieceTokens(paths[1])
    return _workers[paths]


def encoded_pairs(documents: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """Both token lists (unsigned 16- or 32-bit ids) of every document, and a row number.

    Both are empty if a vocabulary's tokens do not spell the text after a space.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = worker_vocabularies(paths)
        spelled = [v.bytes.__getitem__ for v in vocabularies]
        widths = [_id_type(len(v.bytes)) for v in vocabularies]
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, columns = batch.slice(start, 500), ([], [])
                for text in part.column("text"):
                    text = text.as_py()
                    ids = [v.encode(text) if text else [] for v in vocabularies]
                    whole = b" " + text.encode() if text else b""
                    if any(b"".join(map(get, x)) != whole for get, x in zip(spelled, ids, strict=True)):
                        ids = [[], []]
                    for column, width, x in zip(columns, widths, ids, strict=True):
                        column.append(np.array(x, dtype=width).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("doc_id"), *[pa.array(c, pa.binary()) for c in columns]],
                    ["row", "doc_id", "a", "b"],
                )

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(encoded, "row long, doc_id long, a binary, b binary")


def _id_type(size: int) -> str:
    return "<u2" if size <= 1 << 16 else "<u4"


@dataclass
class Alignment:
    """Some documents' tokens in one row, and the links between them.

    Every document's A and B tokens spell the same bytes, so documents can follow
    each other.  A stretch between two neighbouring token ends is one link.
    """

    a: np.ndarray
    b: np.ndarray
    link_a: np.ndarray  # per link, the place of its A token in ``a``
    link_b: np.ndarray
    group_ends: np.ndarray  # per link, whether tokens of both end there
    a_ends: np.ndarray  # per link, whether its A token ends there
    b_ends: np.ndarray

    @classmethod
    def of(cls, a: np.ndarray, b: np.ndarray, a_lengths: np.ndarray, b_lengths: np.ndarray) -> Alignment:
        a_ends, b_ends = np.cumsum(a_lengths[a], dtype=np.int64), np.cumsum(b_lengths[b], dtype=np.int64)
        marks = np.zeros(int(a_ends[-1]) + 1 if len(a) else 1, dtype=np.uint8)
        marks[a_ends] |= 1
        marks[b_ends] |= 2
        marks = marks[marks > 0]
        ends_a, ends_b = (marks & 1) > 0, (marks & 2) > 0
        return cls(a, b, np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b, marks == 3, ends_a, ends_b)


def token_lengths(paths: tuple[str, str]) -> list[np.ndarray]:
    """The bytes of every A and every B token, all that aligning needs of the vocabularies."""
    return [np.array(list(map(len, v.bytes)), dtype=np.int32) for v in worker_vocabularies(paths)]


def aligned_batches(batches: Iterator[pa.RecordBatch], lengths: list[np.ndarray]) -> Iterator[tuple]:
    """Rows and doc_ids, A and B token counts of some documents, and their alignment."""
    # Texts are encoded by now: a worker that did so needs the memory for its links.
    _workers.clear()
    widths = [np.dtype(_id_type(len(x))) for x in lengths]
    for batch in batches:
        held = batch.to_pydict()
        start, tokens = 0, 0
        for end in range(1, batch.num_rows + 1):
            tokens += len(held["a"][end - 1]) // widths[0].itemsize
            if tokens < TOKENS_AT_ONCE and end < batch.num_rows:
                continue
            lists = [held[name][start:end] for name in ("a", "b")]
            a, b = (np.frombuffer(b"".join(x), dtype=w).astype(np.int64) for x, w in zip(lists, widths, strict=True))
            counts = [np.array(list(map(len, x))) // w.itemsize for x, w in zip(lists, widths, strict=True)]
            names = held["row"][start:end], held["doc_id"][start:end]
            yield names, *counts, Alignment.of(a, b, *lengths)
            start, tokens = end, 0


def pair_counts(encoded: DataFrame, lengths: list[np.ndarray]) -> DataFrame:
    """Each task's distinct pairs and in how many of its documents they are linked."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, base = TaskContext.get().partitionId(), len(lengths[1])
        pairs, documents = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for _, n_a, _, found in aligned_batches(batches, lengths):
            document = np.repeat(np.arange(len(n_a)), n_a)[found.link_a]
            pair = found.a[found.link_a] * base + found.b[found.link_b]
            order = np.lexsort((document, pair))
            pair, document = pair[order], document[order]
            fresh = np.flatnonzero((np.diff(pair, prepend=-1) != 0) | (np.diff(document, prepend=-1) != 0))
            some, times = np.unique(pair[fresh], return_counts=True)
            pairs.append(some)
            documents.append(times)
            if sum(map(len, pairs)) > PAIRS_AT_ONCE:
                some, times = _summed(pairs, documents)
                pairs, documents = [some], [times]
                if len(some) > PAIRS_AT_ONCE // 2:
                    yield _dealt(some, times, base, task)
                    pairs, documents = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        yield _dealt(*_summed(pairs, documents), base, task)

    return encoded.mapInArrow(counted, "part int, slot int, pairs binary, documents binary")


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(places, weights=np.concatenate(counts), minlength=len(distinct)).astype(np.int64)


def _dealt(pairs: np.ndarray, documents: np.ndarray, base: int, task: int) -> pa.RecordBatch:
    part = pairs // base % PARTS
    own = [part == i for i in range(PARTS)]
    return pa.RecordBatch.from_arrays([
        pa.array(range(PARTS), pa.int32()), pa.array([task] * PARTS, pa.int32()),
        pa.array([pairs[x].tobytes() for x in own], pa.binary()),
        pa.array([documents[x].tobytes() for x in own], pa.binary()),
    ], ["part", "slot", "pairs", "documents"])


def tree_merged(rows: DataFrame, slots: int, merge: Callable[[list[np.ndarray]], np.ndarray]) -> DataFrame:
    """One row (part, values) per part: the slots' values merged FAN_IN at a time."""

    def merged(group: pa.Table) -> pa.Table:
        values = [np.frombuffer(x.as_py(), dtype=np.int64) for x in group.column("values")]
        return pa.table(
            [group.column("part")[:1], group.column("slot")[:1], pa.array([merge(values).tobytes()], pa.binary())],
            ["part", "slot", "values"],
        )

    while True:
        slots = -(-slots // FAN_IN)
        rows = rows.withColumn("slot", F.floor(F.col("slot") / FAN_IN).cast("int"))
        rows = rows.groupBy("part", "slot").applyInArrow(merged, "part int, slot int, values binary")
        if slots <= 1:
            return rows.select("part", "values")


class PerfectHash:
    """Numbers n distinct keys from 0 to n - 1.

    Each level has twice as many places as keys left; keys alone in their place
    settle there, the others go on to the next level.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        while len(keys):
            places = self._places(keys, len(self.levels), 2 * len(keys))
            taken = np.bincount(places, minlength=2 * len(keys)) == 1
            self.levels.append(taken)
            keys = keys[~taken[places]]
        settled = np.cumsum(np.concatenate([np.zeros(1, np.int64), *self.levels]))
        starts = np.cumsum([0, *map(len, self.levels)])
        self.ranks = [settled[a:b].astype(np.int32) for a, b in zip(starts, starts[1:], strict=False)]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; a key it was not made for gets -1 or another's number."""
        found, left = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
        for level, (taken, ranks) in enumerate(zip(self.levels, self.ranks, strict=True)):
            places = self._places(keys[left], level, len(taken))
            here = taken[places]
            found[left[here]] = ranks[places[here]]
            left = left[~here]
        return found


@dataclass
class PairTable:
    """One part's pairs in the order of their perfect hash, with what is known of them."""

    numbering: PerfectHash
    pairs: np.ndarray
    counts: np.ndarray | None = None
    best: np.ndarray | None = None

    @classmethod
    def of(cls, pairs: np.ndarray) -> PairTable:
        numbering = PerfectHash(pairs)
        ordered = np.empty_like(pairs)
        ordered[numbering.numbers(pairs)] = pairs
        return cls(numbering, ordered)

    def places(self, pairs: np.ndarray) -> np.ndarray:
        """The pairs' places in the table; raises KeyError if one is not in it."""
        found = self.numbering.numbers(pairs)
        if len(pairs) and (found.min() < 0 or (self.pairs[found] != pairs).any()):
            raise KeyError("a pair of tokens that was not counted")
        return found

    def count(self, counts: np.ndarray, base: int) -> None:
        """Take the counts, and mark each A id's most frequent pairs."""
        tokens = self.pairs // base
        highest = np.zeros(int(tokens.max(initial=0)) + 1, dtype=np.int64)
        np.maximum.at(highest, tokens, counts)
        self.counts, self.best = counts, counts == highest[tokens]


def counted_tables(blocks: DataFrame, tables: dict[int, PairTable], base: int, slots: int) -> None:
    """Fill the tables with corpus-wide counts: vectors summed over all tasks."""
    known = blocks.sparkSession.sparkContext.broadcast(tables)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, slot, pairs, documents in zip(*batch.to_pydict().values(), strict=True):
                table = known.value[part]
                vector = np.zeros(len(table.pairs), dtype=np.int64)
                vector[table.places(np.frombuffer(pairs, np.int64))] = np.frombuffer(documents, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([slot], pa.int32()), pa.array([vector.tobytes()], pa.binary())],
                    ["part", "slot", "values"],
                )

    own = blocks.where(F.col("part").isin(*tables)).select("part", "slot", "pairs", "documents")
    dense = own.mapInArrow(vectors, "part int, slot int, values binary")
    for row in tree_merged(dense, slots, lambda values: np.sum(values, axis=0)).collect():
        tables[row.part].count(np.frombuffer(row["values"], np.int64), base)


def _group_texts(found: Alignment, n_a: np.ndarray, n_b: np.ndarray) -> list[str]:
    """SHA-256 of each document's groups, written as ``a1,a2|b1;a3|b2,b3``."""
    group = np.cumsum(found.group_ends) - found.group_ends
    group_a, group_b = group[found.a_ends], group[found.b_ends]
    out = np.empty(len(found.a) + len(found.b), dtype=object)
    for ids, own, other, side, mark in ((found.a, group_a, group_b, "left", b"|"), (found.b, group_b, group_a, "right", b";")):
        last = np.diff(own, append=-1) != 0
        used, places = np.unique(ids, return_inverse=True)
        inner, closing = (np.array([b"%d%s" % (i, sign) for i in used.tolist()], dtype=object) for sign in (b",", mark))
        at = np.arange(len(ids)) + np.searchsorted(other, own, side)
        if len(ids):
            out[at] = np.where(last, closing[places], inner[places])
    ends = np.cumsum(n_a + n_b).tolist()
    return [
        hashlib.sha256(b"".join(out[start:end].tolist())[:-1]).hexdigest() if end > start else ""
        for start, end in zip([0, *ends], ends, strict=False)
    ]


def looked_up(encoded: DataFrame, lengths: list[np.ndarray], tables: dict[int, PairTable], first: bool) -> DataFrame:
    """Align again and add up what the tables know of each document's links.

    Figures that need no table are given in the ``first`` pass only.
    """
    known = encoded.sparkSession.sparkContext.broadcast(tables)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = len(lengths[1])
        for (rows, doc_ids), n_a, n_b, found in aligned_batches(batches, lengths):
            tokens = found.a[found.link_a]
            pair, part = tokens * base + found.b[found.link_b], tokens % PARTS
            counts, best = np.zeros(len(pair), np.int64), np.zeros(len(pair), np.int64)
            for i, table in known.value.items():
                own = np.flatnonzero(part == i)
                places = table.places(pair[own])
                counts[own], best[own] = table.counts[places], table.best[places]
            document = np.repeat(np.arange(len(n_a)), n_a)[found.link_a]

            def per_document(values: np.ndarray, document=document, size=len(n_a)) -> pa.Array:
                total = np.zeros(size, dtype=np.int64)
                np.add.at(total, document, values)
                return pa.array(total)

            plain = [pa.array(n_a), pa.array(n_b), per_document(found.group_ends), per_document(np.ones(len(pair), np.int64))]
            texts = pa.array(_group_texts(found, n_a, n_b) if first else [None] * len(n_a), pa.string())
            if not first:
                plain = [pa.array(np.zeros(len(n_a), np.int64))] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), pa.array(doc_ids, pa.int64()), *plain, per_document(best), per_document(counts), texts],
                [column.split()[0] for column in ALIGNED_COLUMNS.split(", ")],
            )

    return encoded.mapInArrow(described, ALIGNED_COLUMNS)


def align_tokens(documents: DataFrame, paths: tuple[str, str] | None = None) -> DataFrame:
    """One row per document: its tokens, groups and links under both vocabularies.

    ``n_best`` counts links whose pair is in as many documents as any pair of the
    same A id, ``count_sum`` adds up the pairs' document counts, and
    ``groups_sha256`` names the sequence of groups.  Null and empty texts, and texts
    that a vocabulary cannot spell, have zeros and an empty name.  Repeated rows
    stay, and each counts as a document of its own.
    """
    paths = paths or default_vocabularies()
    lengths = token_lengths(paths)
    encoded = stored(encoded_pairs(documents, paths), "encoded-pairs")
    blocks = stored(pair_counts(encoded, lengths), "token-pairs")
    slots = encoded.rdd.getNumPartitions()
    pairs = stored(
        tree_merged(
            blocks.select("part", "slot", F.col("pairs").alias("values")), slots,
            lambda values: np.unique(np.concatenate(values)),
        ),
        "distinct-pairs",
    )
    sizes = {row.part: row.size // 8 for row in pairs.select("part", F.octet_length("values").alias("size")).collect()}
    base = len(lengths[1])
    results = []
    for number, parts in enumerate(_passes(sizes)):
        rows = pairs.where(F.col("part").isin(*parts)).collect()
        tables = {row.part: PairTable.of(np.frombuffer(row["values"], np.int64)) for row in rows}
        counted_tables(blocks, tables, base, slots)
        results.append(looked_up(encoded, lengths, tables, first=number == 0))
    if len(results) == 1:
        return results[0].drop("row")
    every = reduce(DataFrame.union, results)
    figures = [F.sum(c).alias(c) for c in every.columns if c.startswith(("n_", "count_"))]
    return every.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), *figures, F.max("groups_sha256").alias("groups_sha256")
    ).drop("row")


def _passes(sizes: dict[int, int]) -> list[list[int]]:
    """Parts grouped so that each group's tables fit a task."""
    groups: list[list[int]] = [[]]
    for part in range(PARTS):
        if groups[-1] and sum(sizes.get(p, 0) for p in groups[-1]) + sizes.get(part, 0) > PAIRS_PER_PASS:
            groups.append([])
        groups[-1].append(part)
    return groups


def token_alignment(spark, data_dir: str) -> DataFrame:
    """How the byte-level and the piece vocabulary cut every document."""
    return align_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
