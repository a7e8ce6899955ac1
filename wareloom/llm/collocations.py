"""Phrases whose words keep each other's company, from a graph of word runs.

The graph has runs of two words as nodes and runs of three as edges: an edge joins
the two runs that overlap in its middle word.  Only edges are counted.  The last
words of a piece of text have edges with blank ends, so every word and every pair
starts exactly one edge each time it occurs, and shorter runs need no count of their
own: a pair's count is the flow out of its node, a word's the flow out of all nodes
that begin with it.

Chains of nodes with one way in and one way out are passages that are always
repeated whole.  They are joined into one path, which tells how far the fixed
wording around a phrase goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wareloom.llm.storage import stored

MIN_COUNT = 10
# A phrase is left out if a longer one holds at least this share of its occurrences.
CONTAINED_PERCENT = 50
PHRASES_PER_LANGUAGE = 2000
UNKNOWN_LANGUAGE = "und"
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
# Text bytes whose edges one task of the second step adds up.
TEXT_BYTES_PER_BUCKET = 24 << 20
# Words of text that a task turns into edges at once.
WORDS_AT_ONCE = 3_000_000
# A byte that no UTF-8 text holds stands for the end of a piece.
END = b"\xff"
_MARK_ENDS = bytes(END[0] if byte in PIECE_ENDS else 32 if byte == 9 else byte for byte in range(256))
WORD_BITS = 21


def piece_words(text: str | None) -> list[bytes]:
    """A text's words in ASCII lower case, with END after each piece."""
    marked = (text or "").encode("utf-8", "surrogatepass").lower().translate(_MARK_ENDS)
    return [*marked.replace(END, b" \xff ").split(), END]


class LocalGraph:
    """Edges of one language's texts, with words numbered as they come; 0 is END."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = {END: 0}
        self.runs: list[np.ndarray] = []
        self.size = 0

    def add(self, words: list[bytes]) -> None:
        found = list(map(self.numbers.get, words))
        if None in found:
            numbers = self.numbers
            found = [numbers.setdefault(word, len(numbers)) for word in words]
        self.runs.append(np.array(found, dtype=np.int64))
        self.size += len(found)

    def full(self) -> bool:
        return self.size >= WORDS_AT_ONCE or len(self.numbers) > (1 << WORD_BITS) - 200_000

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct edges as one integer each (three word numbers), and their counts."""
        first = np.concatenate([*self.runs, np.zeros(2, np.int64)])
        second, third = first[1:-1], first[2:]
        first = first[:-2]
        third = np.where(second == 0, 0, third)
        packed = (first << 2 * WORD_BITS) | (second << WORD_BITS) | third
        return np.unique(packed[first > 0], return_counts=True)


def _unpacked(edges: np.ndarray) -> list[np.ndarray]:
    mask = (1 << WORD_BITS) - 1
    return [edges >> 2 * WORD_BITS, (edges >> WORD_BITS) & mask, edges & mask]


def local_edges(documents: DataFrame, buckets: int) -> DataFrame:
    """Edges counted per task, dealt out by their node: lang, bucket, words, edges, counts.

    ``words`` joins the words of a row's edges with line feeds, which no word holds;
    ``edges`` has three places in that list per edge, 0 for a blank end.
    """

    def dealt(lang: str, graph: LocalGraph) -> Iterator[pa.RecordBatch]:
        edges, counts = graph.edges()
        spelled = np.array(list(graph.numbers), dtype=object)
        parts = np.array([xxhash.xxh3_64_intdigest(word) & 0x7FFFFFFF for word in spelled], dtype=np.int64)
        places = _unpacked(edges)
        bucket = (parts[places[0]] * 31 + parts[places[1]]) % buckets
        order = np.argsort(bucket, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            if len(own):
                used, renamed = np.unique(np.concatenate([[0], *(x[own] for x in places)]), return_inverse=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang]), pa.array([int(bucket[own[0]])], pa.int32()),
                    pa.array([b"\n".join(spelled[used[1:]].tolist())], pa.binary()),
                    pa.array([renamed[1:].astype("<u4").tobytes()], pa.binary()),
                    pa.array([counts[own].astype("<u4").tobytes()], pa.binary()),
                ], ["lang", "bucket", "words", "edges", "counts"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graphs: dict[str, LocalGraph] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                graph = graphs.setdefault(lang, LocalGraph())
                graph.add(piece_words(text.as_py()))
                if graph.full() or sum(g.size for g in graphs.values()) > WORDS_AT_ONCE:
                    largest = max(graphs, key=lambda name: graphs[name].size)
                    yield from dealt(largest, graphs.pop(largest))
        for lang, graph in graphs.items():
            yield from dealt(lang, graph)

    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    return texts.mapInArrow(counted, "lang string, bucket int, words binary, edges binary, counts binary")


def graph_counts(blocks: DataFrame, buckets: int, min_count: int) -> DataFrame:
    """Rows lang, w1, w2, w3, count of frequent edges, of frequent nodes, and of words.

    A node has no w3.  A word has neither w2 nor w3, and one row per bucket, to be
    added up.  All edges of a node are in one bucket, so its flow is whole there.
    """

    def flows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graphs: dict[tuple[str, int], BucketGraph] = {}
        for batch in batches:
            for lang, bucket, *block in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                graphs.setdefault((lang, bucket), BucketGraph()).add(*block)
        for (lang, _), graph in graphs.items():
            for words, counts in graph.flows(min_count):
                columns = [pa.array(column, pa.string()) for column in words]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(counts), pa.string()), *columns, pa.array(counts)], ["lang", "w1", "w2", "w3", "count"]
                )

    return blocks.repartition(buckets, "lang", "bucket").mapInArrow(
        flows, "lang string, w1 string, w2 string, w3 string, count long"
    )


class BucketGraph:
    """One language's edges of one bucket, merged from all tasks."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = {END: 0}
        self.edges: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []

    def add(self, words: bytes, edges: bytes, counts: bytes) -> None:
        numbers = self.numbers
        known = np.array([0, *(numbers.setdefault(word, len(numbers)) for word in words.split(b"\n"))])
        self.edges.append(known[np.frombuffer(edges, "<u4")].reshape(3, -1).astype(np.int32))
        self.counts.append(np.frombuffer(counts, "<u4"))
        if len(self.edges) > 64:
            self._merge()

    def _merge(self) -> None:
        edges, counts = np.concatenate(self.edges, axis=1), np.concatenate(self.counts).astype(np.int64)
        order = np.lexsort(edges[::-1])
        edges, counts = edges[:, order], counts[order]
        starts = np.flatnonzero(_changes(edges))
        self.edges, self.counts = [edges[:, starts]], [np.add.reduceat(counts, starts)]

    def flows(self, min_count: int) -> Iterator[tuple[list[list], np.ndarray]]:
        self._merge()
        spelled = np.array([None, *(word.decode("utf-8", "replace") for word in list(self.numbers)[1:])], dtype=object)
        edges, counts = self.edges[0], self.counts[0]
        for length in (3, 2, 1):
            starts = np.flatnonzero(_changes(edges[:length]))
            total = np.add.reduceat(counts, starts)
            runs = edges[:length, starts]
            kept = (runs > 0).all(axis=0) & ((total >= min_count) | (length == 1))
            columns = [spelled[run[kept]].tolist() for run in runs]
            yield columns + [[None] * int(kept.sum())] * (3 - length), total[kept]


def _changes(runs: np.ndarray) -> np.ndarray:
    """Where a column differs from the one before it; the first one does."""
    return np.concatenate([[True], (runs[:, 1:] != runs[:, :-1]).any(axis=0)])


def unary_paths(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join edges over nodes with one way in and one way out.

    ``edges`` has lang, w1, w2, w3 and count, ``nodes`` lang, w1, w2 and count.  Adds
    ``passage_words``, the length of the fixed wording that each edge is part of.
    Links double in length each round, so rounds grow with the logarithm of the
    longest passage.
    """
    numbered = stored(edges.withColumn("edge", F.monotonically_increasing_id()), "phrase-edges")
    after = numbered.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), "count", F.col("edge").alias("next"))
    through = nodes.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), "count")
    # An edge as heavy as its end node is the only way in, and likewise out.
    steps = numbered.join(through, ["lang", "w2", "w3", "count"]).join(after, ["lang", "w2", "w3", "count"])
    links = stored(
        numbered.select("edge").join(steps.select("edge", "next"), "edge", "left").select(
            "edge", F.coalesce("next", "edge").alias("last"), F.col("next").isNotNull().cast("long").alias("steps")
        ),
        "phrase-paths",
    )
    before = 0
    while (total := links.agg(F.sum("steps")).first()[0] or 0) != before:
        before = total
        further = links.select(F.col("edge").alias("last"), F.col("last").alias("end"), F.col("steps").alias("more"))
        links = stored(
            links.join(further, "last").select("edge", F.col("end").alias("last"), (F.col("steps") + F.col("more")).alias("steps")),
            "phrase-paths",
        )
    lengths = links.groupBy("last").agg((F.max("steps") + 3).alias("passage_words"))
    return numbered.join(links.join(lengths, "last").select("edge", "passage_words"), "edge").drop("edge")


def scored_phrases(graph: DataFrame, contained_percent: int = CONTAINED_PERCENT) -> DataFrame:
    """Phrases of two and three words with their weakest cut, contained ones left out.

    ``graph`` is :func:`graph_counts`.  Columns lang, phrase, a, l, r, n, score and
    passage_words; counts are whole numbers and scores rounded down exactly.
    """
    words = stored(
        graph.where("w2 is null").groupBy("lang", "w1").agg(F.sum("count").alias("count")), "word-counts"
    )
    nodes = graph.where("w2 is not null and w3 is null").drop("w3")
    edges = unary_paths(graph.where("w3 is not null"), nodes)

    def counted(frame: DataFrame, name: str, *run: str) -> DataFrame:
        """Add the count of a word or pair that the named columns hold."""
        counts = words if len(run) == 1 else nodes
        own = counts.select("lang", *[F.col(f"w{i + 1}").alias(c) for i, c in enumerate(run)], F.col("count").alias(name))
        return frame.join(own, ["lang", *run])

    triples = counted(counted(counted(counted(edges, "f1", "w1"), "f23", "w2", "w3"), "f12", "w1", "w2"), "f3", "w3")
    triples = triples.select(
        "lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), F.col("count").alias("a"), "passage_words",
        F.array(_cut("f1", "f23", 1), _cut("f12", "f3", 2)).alias("cuts"),
    )
    longer = edges.select("lang", "w1", "w2", "count").union(edges.select("lang", "w2", "w3", "count"))
    holding = longer.groupBy("lang", "w1", "w2").agg(F.max("count").alias("longer"))
    alone = nodes.join(holding, ["lang", "w1", "w2"], "left").where(
        F.coalesce(100 * F.col("longer") < contained_percent * F.col("count"), F.lit(True))
    )
    pairs = counted(counted(alone, "f1", "w1"), "f2", "w2").select(
        "lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), F.col("count").alias("a"),
        F.lit(2).cast("long").alias("passage_words"), F.array(_cut("f1", "f2", 1)).alias("cuts"),
    )
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    weakest = triples.unionByName(pairs).withColumn("cut", F.array_min("cuts"))
    return weakest.join(totals, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score", "passage_words")


def _cut(left: str, right: str, after: int):
    """One cut; the least by score, then by place, is the phrase's weakest."""
    exact = f"cast((1000000BD * cast(count as decimal(19,0)) * count) div (cast({left} as decimal(19,0)) * {right}) as long)"
    return F.struct(F.expr(exact).alias("score"), F.lit(after).alias("after"), F.col(left).alias("l"), F.col(right).alias("r"))


def best_phrases(
    documents: DataFrame, min_count: int = MIN_COUNT, limit: int = PHRASES_PER_LANGUAGE
) -> DataFrame:
    """Each language's ``limit`` best phrases: lang, rank, phrase, a, l, r, n, score, passage_words.

    Texts are cut at punctuation and line ends; phrases stay within a piece.  Null and
    empty texts have no words, a null lang counts as ``und``, repeated rows count each.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(-(-size // TEXT_BYTES_PER_BUCKET), documents.sparkSession.sparkContext.defaultParallelism)
    graph = stored(graph_counts(local_edges(documents, buckets), buckets, min_count), "phrase-graph")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored_phrases(graph).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score", "passage_words")


def document_phrases(spark, data_dir: str) -> DataFrame:
    """The strongest phrases of two and three words in each language's documents."""
    return best_phrases(spark.read.parquet(f"{data_dir}/documents.parquet"))
