"""Near-duplicate documents by 64-bit similarity fingerprints.

A fingerprint has a bit set where more than half of the hashes of the text's
word shingles have it set.  Documents whose fingerprints differ in few bits are
linked.  Equal fingerprints are handled once.  Two fingerprints within the
allowed distance agree on at least two of ``distance + 2`` bit blocks, so only
fingerprints that share two blocks meet.  There a table of Hamming distances to
fixed reference fingerprints discards most pairs (by the triangle inequality
the distances of a close pair differ by no more than the pair's own distance),
and the survivors are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareloom.llm.components import connected_components
from wareloom.llm.storage import stored

HASH_SEED = 42
REFERENCES = np.array(
    [xxhash.xxh64_intdigest(str(i), HASH_SEED) for i in range(16)], dtype=np.uint64
)
# Fingerprints of one bucket that a task compares at once.
BUCKET_CHUNK = 20_000


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """Unsigned fingerprint of one text; 0 if it has no words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The keys, as longs, and fingerprint (the 64 bits as a signed long) of whole texts.

    Words are separated by ASCII white space and compared in ASCII lower case.
    A text with fewer words than a shingle counts as one shingle.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            signed = np.array(found, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, keys), pa.array(signed)], [*keys, "fingerprint"]
            )

    return documents.select(*[F.col(key).cast("long") for key in keys], "text").mapInArrow(
        hashed, ", ".join(f"{name} long" for name in [*keys, "fingerprint"])
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """One row per document: doc_id, fingerprint (signed long), component_id.

    ``component_id`` is the smallest doc_id reachable over links between
    fingerprints that differ in at most ``max_distance`` bits.  Texts without
    words (null ones too) share fingerprint 0; repeated rows stay.
    """
    prints = stored(fingerprints(documents, shingle_words), "fingerprints")
    nodes = stored(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints"
    )
    components = connected_components(close_pairs(nodes, max_distance))
    groups = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def close_pairs(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Links a, b that connect all nodes whose fingerprints are close.

    ``nodes`` has distinct fingerprints and their node ids.  Within a bucket
    only a spanning forest of the close pairs is returned, never all of them.
    A bucket with more than BUCKET_CHUNK fingerprints is dealt out as pairs of
    chunks, so no task holds it whole.
    """
    count = max_distance + 2
    cuts = [64 * i // count for i in range(count + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:], strict=False)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[
        F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(signed)
    ])
    keyed = nodes.where("node is not null").select("node", "fingerprint", F.explode(keys).alias("key"))
    crowded = stored(
        keyed.groupBy("key").count().where(F.col("count") > BUCKET_CHUNK)
        .select("key", F.ceil(F.col("count") / BUCKET_CHUNK).alias("chunks")),
        "crowded-buckets",
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.col("chunks"))
    pairs_of_chunks = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1),
        lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")),
    )
    single = F.array(F.struct(F.lit(0).cast("long").alias("i"), F.lit(0).cast("long").alias("j")))
    buckets = (
        keyed.join(crowded, "key", "left")
        .select(
            "key", "node", "fingerprint",
            F.explode(F.when(F.col("chunks").isNull(), single).otherwise(pairs_of_chunks)).alias("chunk"),
        )
        .groupBy("key", "chunk")
        .agg(F.collect_list("fingerprint").alias("fingerprints"), F.collect_list("node").alias("nodes"))
        .where(F.size("nodes") > 1)
        .select("fingerprints", "nodes")
    )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for values, ids in zip(batch.column(0), batch.column(1), strict=True):
                ids = ids.values.to_numpy()
                for x, y in spanning_links(values.values.to_numpy().view(np.uint64), max_distance):
                    a.append(np.full(len(y), ids[x]))
                    b.append(ids[y])
            if a:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"]
                )

    return buckets.mapInArrow(linked, "a long, b long")


def spanning_links(values: np.ndarray, max_distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions (one, others) whose links connect all close ``values``."""
    table = np.bitwise_count(values[:, None] ^ REFERENCES).astype(np.int8)
    left = np.arange(len(values))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            apart = np.abs(table[left] - table[one]).max(axis=1)
            maybe = np.flatnonzero(apart <= max_distance)
            close = maybe[np.bitwise_count(values[left[maybe]] ^ values[one]) <= max_distance]
            if len(close):
                yield int(one), left[close]
                reached.extend(left[close].tolist())
                left = np.delete(left, close)


def one_per_group(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id.

    Every column stays as it is.  Groups are formed by text alone: different texts
    under one doc_id are judged each for itself, and of equal texts under one doc_id
    one row stays.  Rows without a doc_id stay only if no other row of their group
    has one, and then one of them does.
    """
    doc_id = F.col("doc_id").cast("long")
    row_id = F.coalesce(doc_id, F.lit(2**63 - 1)).alias("row_id")
    row_text = F.xxhash64(doc_id.isNull(), "text").alias("row_text")
    prints = stored(
        fingerprints(documents.select(row_id, row_text, "text"), shingle_words, ("row_id", "row_text")), "fingerprints"
    )
    nodes = stored(
        prints.groupBy("fingerprint").agg(F.min(F.struct("row_id", "row_text")).alias("first"))
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-fingerprints",
    )
    components = connected_components(close_pairs(nodes, max_distance))
    kept = (
        nodes.join(components, "node", "left").groupBy(F.coalesce("component", "node").alias("component"))
        .agg(F.min("first").alias("first")).select("first.*")
    )
    rows = documents.select(row_id, row_text, F.struct("*").alias("document"))
    return (
        rows.join(kept, ["row_id", "row_text"], "left_semi").groupBy("row_id", "row_text")
        .agg(F.min_by("document", F.xxhash64("document")).alias("document")).select("document.*")
    )


def near_duplicates(spark, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
