"""Groups of texts whose sets of word shingles are alike, by a prefix join.

A text's set holds its distinct runs of ``shingle_words`` words, each as a 64-bit
hash; two texts are linked if their Jaccard likeness reaches a threshold.  Equal
sets are one node.  All sets are sorted in one order, rarest shingles first (by a
table of counts over all texts), and only a prefix of each is compared:

* A set of n shingles shares at least ``least = ceil(threshold * n)`` of them with
  any set it is linked to.  So of its first ``n - least + m`` shingles, m are
  shared with that set's prefix of the same kind.
* Each text picks the m that makes its estimated number of candidates cheapest.
  A pair is verified only if it shares the smaller m of the two, and if the
  position of its first shared shingle leaves room for enough others.
* Each set has a small parity sketch: every shingle flips one of its bits.  Two
  sets differ in at least as many shingles as their sketches differ in bits, which
  discards most near misses where prefixes meet, before any pair is written.

Large groups of near copies never meet pair by pair: first, texts that share a
common shingle are compared with a few centres only.  Afterwards, just the texts
outside a shingle's largest group look for partners under it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wareloom.llm.components import connected_components
from wareloom.llm.storage import stored

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
# Counters of the shingle frequency table; its size does not grow with the corpus.
COUNTERS = 1 << 20
COUNTER_SLICES = 16
MOST_MATCHES = 8
# Shingles in more texts than this are first compared with centres only.
CROWDED = 8
CENTRES = 4
CENTRE_TURNS = 3
WORDS_REMEMBERED = 500_000
# 64-bit words of a set's parity sketch.
SKETCH_WORDS = 8


class ShingleReader:
    """Sorted distinct shingle hashes of texts; remembers the hashes of words."""

    def __init__(self, width: int):
        self.width = width
        self.known: dict[bytes, int] = {}

    def read(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if not words:
            return np.empty(0, dtype=np.uint64)
        found = list(map(self.known.get, words))
        if None in found:
            if len(self.known) > WORDS_REMEMBERED:
                for old in list(islice(self.known, WORDS_REMEMBERED // 2)):
                    del self.known[old]
            found = [
                self.known.setdefault(word, xxhash.xxh3_64_intdigest(word)) if known is None else known
                for word, known in zip(words, found, strict=True)
            ]
        hashes = np.array(found, dtype=np.uint64)
        width = min(self.width, len(hashes))
        mixed = np.full(len(hashes) - width + 1, width, dtype=np.uint64)
        for place in range(width):
            mixed = _scramble(mixed ^ hashes[place : place + len(mixed)])
        return np.unique(mixed)


def _scramble(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values, so that order and place of words count."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def shingle_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[list, list, list]]:
    """Per batch the doc_ids, shingle arrays and 16-byte names of the sets."""
    reader = ShingleReader(width)
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            sets = [reader.read(text.as_py()) for text in part.column("text")]
            yield part.column("doc_id").to_pylist(), sets, [xxhash.xxh3_128_digest(x.tobytes()) for x in sets]


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(40)) & np.uint64(COUNTERS - 1)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """SKETCH_WORDS signed 64-bit words; each shingle flips one bit."""
    flips = np.bincount((shingles % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS)
    return np.packbits(flips & 1).view(np.int64)


def describe_sets(documents: DataFrame, width: int) -> DataFrame:
    """One row per document (doc_id, size, node, sketch) and rows of partial shingle counts."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, dtype=np.int64)
        names = ["doc_id", "size", "node", "sketch", "slice", "counts"]
        for doc_ids, sets, nodes in shingle_sets(batches, width):
            counts += np.bincount(_slots(np.concatenate(sets)).astype(np.int64), minlength=COUNTERS)
            sizes, none = [len(x) for x in sets], [None] * len(sets)
            yield pa.RecordBatch.from_arrays([
                pa.array(doc_ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()),
                pa.array([parity_sketch(x) for x in sets], pa.list_(pa.int64())),
                pa.array(none, pa.int32()), pa.array(none, pa.binary()),
            ], names)
        if counts.any():
            none, parts = [None] * COUNTER_SLICES, np.split(counts, COUNTER_SLICES)
            yield pa.RecordBatch.from_arrays([
                pa.array(none, pa.int64()), pa.array(none, pa.int64()), pa.array(none, pa.binary()),
                pa.array(none, pa.list_(pa.int64())),
                pa.array(range(COUNTER_SLICES), pa.int32()), pa.array([_packed(x) for x in parts], pa.binary()),
            ], names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        described, "doc_id long, size long, node binary, sketch array<long>, slice int, counts binary"
    )


def _packed(counts: np.ndarray) -> bytes:
    """Counts that are not zero, as pairs of place and count."""
    places = np.flatnonzero(counts)
    return np.stack([places, counts[places]]).astype("<u4").tobytes()


def shingle_counts(described: DataFrame) -> np.ndarray:
    """The whole table of counts, summed slice by slice in the executors."""

    def summed(group: pa.Table) -> pa.Table:
        total = np.zeros(COUNTERS // COUNTER_SLICES, dtype=np.int64)
        for packed in group.column("counts"):
            places, counts = np.frombuffer(packed.as_py(), dtype="<u4").reshape(2, -1)
            total[places] += counts
        total = np.minimum(total, np.iinfo(np.uint32).max)
        return pa.table([group.column("slice")[:1], group.column("part")[:1], pa.array([_packed(total)])],
                        ["slice", "part", "counts"])

    rows = described.where("slice is not null").select("slice", F.spark_partition_id().alias("part"), "counts")
    parts = described.rdd.getNumPartitions()
    while parts > 1:
        parts = -(-parts // 32)
        rows = rows.withColumn("part", F.floor(F.col("part") / 32).cast("int"))
        rows = rows.groupBy("slice", "part").applyInArrow(summed, "slice int, part int, counts binary")
    table = np.zeros((COUNTER_SLICES, COUNTERS // COUNTER_SLICES), dtype=np.uint32)
    for row in rows.collect():
        places, counts = np.frombuffer(row.counts, dtype="<u4").reshape(2, -1)
        np.add.at(table[row.slice], places, counts)
    return table.reshape(-1)


def least_shared(size: int, percent: int) -> int:
    """Shingles that a set of ``size`` shares at least with any set it is linked to."""
    return -(-percent * size // 100)


def chosen_prefix(counts: np.ndarray, percent: int) -> tuple[int, int]:
    """Length of the prefix and the matches it requires, at the least estimated cost.

    ``counts`` are the shingles' frequencies in the common order.  A prefix with m
    required matches reads all texts under its shingles; at most an m-th of them
    can be candidates, and verifying one costs the more the longer the text is.
    """
    size = len(counts)
    least = least_shared(size, percent)
    most = min(MOST_MATCHES, least)
    read = np.cumsum(counts[: size - least + most], dtype=np.float64)[size - least :]
    matches = np.arange(1, most + 1)
    best = int(np.argmin(read * (1 + (1 + size / 50) / matches)))
    return size - least + best + 1, best + 1


def prefixes(documents: DataFrame, counts: np.ndarray, width: int, percent: int) -> DataFrame:
    """A row per set and prefix shingle: shingle, node, size, place, matches."""
    table = documents.sparkSession.sparkContext.broadcast(counts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for _, sets, nodes in shingle_sets(batches, width):
            rows = []
            for shingles, node in zip(sets, nodes, strict=True):
                if not len(shingles) or node in seen:
                    continue
                if len(seen) < 1_000_000:
                    seen.add(node)
                frequency = table.value[_slots(shingles)]
                order = np.lexsort((shingles, frequency))
                length, matches = chosen_prefix(frequency[order], percent)
                rows.append((shingles[order[:length]], node, len(shingles), matches))
            if rows:
                lengths = [len(row[0]) for row in rows]
                which = np.repeat(np.arange(len(rows)), lengths)
                places = np.concatenate([np.arange(n) for n in lengths])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([row[0] for row in rows]).view(np.int64)),
                    pa.array([row[1] for row in rows], pa.binary()).take(pa.array(which)),
                    pa.array(np.array([row[2] for row in rows], dtype=np.int32)[which]),
                    pa.array(places.astype(np.int32)),
                    pa.array(np.array([row[3] for row in rows], dtype=np.int32)[which]),
                ], ["shingle", "node", "size", "place", "matches"])

    return documents.select("doc_id", "text").mapInArrow(
        cut, "shingle long, node binary, size int, place int, matches int"
    )


def shared_prefixes(rows: DataFrame) -> DataFrame:
    """Prefix rows whose shingle is in several sets' prefixes, with that number."""
    tasks = max(rows.rdd.getNumPartitions(), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    once = rows.repartition(tasks, "shingle").dropDuplicates(["shingle", "node"])
    counted = once.withColumn("sharing", F.count("*").over(Window.partitionBy("shingle")))
    return stored(counted.where("sharing > 1"), "shared-prefixes")


def grouped_prefixes(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Prefix rows with the group and sketch of their set, ``settled`` in a crowded shingle's largest.

    The rows lie partitioned by shingle, as the joins that follow need them.
    """
    rows = shared.join(groups, "node")
    largest = (
        rows.where(F.col("sharing") > CROWDED).groupBy("shingle", "group").count()
        .groupBy("shingle").agg(F.max_by("group", F.struct("count", "group")).alias("largest"))
    )
    settled = F.coalesce(F.col("group") == F.col("largest"), F.lit(False))
    return rows.join(largest, "shingle", "left").withColumn("settled", settled).drop("largest")


def centre_pairs(rows: DataFrame, turn: int, percent: int) -> DataFrame:
    """Pairs of the sets under crowded shingles with a few centres of these.

    A centre is the first set of a shingle's largest group by one of a few random
    orders, which change with each turn.  Sets in that group need no more pairs.
    """
    order = F.xxhash64("node", F.pmod("shingle", F.lit(CENTRES)), F.lit(turn))
    centres = (
        rows.where("settled").groupBy("shingle")
        .agg(F.min(F.struct(order.alias("rank"), "node", "size", "group", "sketch")).alias("centre"))
    )
    pairs = rows.join(centres, "shingle").where(
        (F.col("group") != F.col("centre.group")) & _may_match("", "centre.", percent)
    )
    return pairs.select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b")).distinct()


def _may_match(one: str, other: str, percent: int) -> Column:
    """Whether sizes and sketches leave two sets a chance to be alike.

    Of n shingles in both sets together, alike sets differ in at most
    ``n * (100 - percent) / (100 + percent)``.
    """
    sizes, sketches = ([F.col(f"{side}{name}") for side in (one, other)] for name in ("size", "sketch"))
    differing = sum(
        (F.bit_count(sketches[0][i].bitwiseXOR(sketches[1][i])) for i in range(SKETCH_WORDS)), start=F.lit(0)
    )
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (
        (100 + percent) * differing <= (100 - percent) * (sizes[0] + sizes[1])
    )


def candidate_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in different groups that share enough prefix shingles."""
    rows = rows.drop("sharing")
    one = rows.where("not settled").select("shingle", *[F.col(c).alias(f"one_{c}") for c in rows.columns[1:]])
    met = one.join(rows, "shingle").where(
        (F.col("one_group") != F.col("group"))
        & (F.col("settled") | (F.col("one_node") < F.col("node")))
        & _may_match("one_", "", percent)
    )
    swap = F.col("one_node") > F.col("node")
    pair = met.select(
        F.least("one_node", "node").alias("a"), F.greatest("one_node", "node").alias("b"),
        F.least("one_matches", "matches").alias("needed"), (F.col("one_size") + F.col("size")).alias("sizes"),
        F.when(swap, F.col("size") - F.col("place")).otherwise(F.col("one_size") - F.col("one_place")).alias("a_left"),
        F.when(swap, F.col("one_size") - F.col("one_place")).otherwise(F.col("size") - F.col("place")).alias("b_left"),
    )
    counted = pair.groupBy("a", "b").agg(
        F.count("*").alias("matches"), F.first("needed").alias("needed"), F.first("sizes").alias("sizes"),
        F.max("a_left").alias("a_left"), F.max("b_left").alias("b_left"),
    )
    room = F.least("a_left", "b_left")
    return counted.where((F.col("matches") >= F.col("needed")) & ((100 + percent) * room >= percent * F.col("sizes"))).select("a", "b")


def verified_pairs(pairs: DataFrame, documents: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose whole sets are alike.  Only texts named in a pair are read again."""
    pairs = stored(pairs, "candidate-pairs")
    named = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = nodes.join(named, "node").select(F.col("doc_id").alias("wanted_id")).distinct()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets, names in shingle_sets(batches, width):
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.binary()), pa.array([x.tobytes() for x in sets], pa.binary())], ["node", "shingles"]
            )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for one, other in zip(batch.column("one"), batch.column("other"), strict=True):
                one, other = (np.frombuffer(x.as_py(), dtype=np.uint64) for x in (one, other))
                both = len(np.intersect1d(one, other, assume_unique=True))
                kept.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    texts = documents.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi")
    sets = texts.mapInArrow(whole, "node binary, shingles binary").dropDuplicates(["node"])
    ones = sets.select(F.col("node").alias("a"), F.col("shingles").alias("one"))
    others = sets.select(F.col("node").alias("b"), F.col("shingles").alias("other"))
    return stored(pairs.join(others, "b").join(ones, "a").mapInArrow(compared, "a binary, b binary"), "alike-pairs")


def alike_groups(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Words are separated by ASCII white space and compared in ASCII lower case.  A
    text with fewer words than a shingle has one shingle, the whole sequence.
    ``component_id`` is the smallest doc_id reachable over links of a Jaccard
    likeness of ``percent`` or more.  Texts without words, null ones too, are
    linked with nothing and have their own doc_id.  Repeated rows stay; rows that
    share a doc_id but not the text are linked only if their texts are.  A text
    without a doc_id counts for links, and has a null id if all it reaches have.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    described = stored(describe_sets(documents, shingle_words), "shingle-sets")
    sets = described.where("slice is null").withColumnRenamed("size", "n_shingles")
    texts = sets.drop("sketch", "slice", "counts")
    nodes = stored(
        sets.where("n_shingles > 0").groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"))
        .withColumn("id", F.monotonically_increasing_id()),
        "distinct-sets",
    )
    counts = shingle_counts(described)
    shared = shared_prefixes(prefixes(documents, counts, shingle_words, percent))

    def linked(pairs: DataFrame) -> DataFrame:
        return verified_pairs(pairs, documents, nodes, shingle_words, percent)

    def grouped(links: DataFrame) -> DataFrame:
        """Every set with its group, the smallest id it is linked to."""
        ones = nodes.select(F.col("node").alias("a"), F.col("id").alias("one"))
        others = nodes.select(F.col("node").alias("b"), F.col("id").alias("other"))
        ids = links.join(ones, "a").join(others, "b").select(F.col("one").alias("a"), F.col("other").alias("b"))
        found = connected_components(ids).select(F.col("node").alias("id"), F.col("component").alias("group"))
        return nodes.join(found, "id", "left").withColumn("group", F.coalesce("group", "id"))

    crowded = shared.where(F.col("sharing") > CROWDED)
    groups, links = nodes.withColumn("group", F.col("id")), None
    for turn in range(CENTRE_TURNS):
        rows = grouped_prefixes(crowded, groups.select("node", "group", "sketch"))
        found = linked(centre_pairs(rows, turn, percent))
        links = found if links is None else links.union(found)
        groups = stored(grouped(links), "centre-groups")
    rows = grouped_prefixes(shared, groups.select("node", "group", "sketch"))
    links = links.union(linked(candidate_pairs(rows, percent)))
    members = stored(grouped(links).select("node", "group", "doc_id"), "alike-sets")
    least = members.groupBy("group").agg(F.min("doc_id").alias("component"))
    found = members.join(least, "group").select("node", "component")
    return texts.join(found, "node", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def shingle_groups(spark, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their runs of five words."""
    return alike_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
