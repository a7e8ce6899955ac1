"""Approximate nearest neighbours by multiprobe p-stable hashing.

Unit vectors are projected on normally distributed directions and cut into cells,
a few projections to each hash table.  A query looks into its own cell and the
cells next to it, in the order in which they are likely to hold a neighbour: the
closer the query lies to the walls between, the earlier.  Candidates of all
tables are ranked by their exact cosine.  A query whose cells hold too few vectors
for an answer is compared with all vectors.

Every usable vector is indexed.  Equal vectors are indexed once, with as many of
their smallest ids as an answer can show.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wareloom.llm.storage import stored

TABLES = 5
PROJECTIONS = 4
CELL_WIDTH = 2.0
PROBES = 10
# Vectors of one cell that a task compares at once.
CELL_CHUNK = 2_000
STEPS = np.array(list(product((-1, 0, 1), repeat=PROJECTIONS)))
CELL_COLUMNS = "size int, hash_table int, cell long, ids array<long>, vector binary"


def probed_cells(unit: np.ndarray, probes: int) -> np.ndarray:
    """Cell numbers of shape (vectors, TABLES, probes), the likeliest first."""
    count, size = unit.shape
    draw = np.random.default_rng(size)
    found = np.empty((count, TABLES, probes), dtype=np.int64)
    for table in range(TABLES):
        directions = draw.standard_normal((size, PROJECTIONS))
        place = unit @ directions / CELL_WIDTH + draw.uniform(0, 1, PROJECTIONS)
        cell = np.floor(place)
        inside = (place - cell)[:, None]
        walls = np.where(STEPS == 1, 1 - inside, np.where(STEPS == -1, inside, 0))
        likely = np.argsort((walls**2).sum(axis=2), axis=1, kind="stable")[:, :probes]
        cells = cell[:, None].astype(np.int64) + STEPS[likely]
        found[:, table] = (cells + 512) @ (1024 ** np.arange(PROJECTIONS))
    return found


def in_cells(vectors: DataFrame, probes: int) -> DataFrame:
    """A row for each cell that a vector (ids, embedding) lies in or looks into."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                sizes = np.array([len(x) for x in batch.column(1)])
                for size in np.unique(sizes):
                    rows = np.flatnonzero(sizes == size)
                    own = batch.take(pa.array(rows))
                    values = own.column(1).flatten().to_numpy().astype(np.float64).reshape(-1, size)
                    cells = probed_cells(values / np.linalg.norm(values, axis=1, keepdims=True), probes)
                    copies = np.repeat(np.arange(len(rows)), TABLES * probes)
                    vectors = pa.array([x.tobytes() for x in values], pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(copies), size), pa.int32()),
                            pa.array(np.tile(np.repeat(np.arange(TABLES), probes), len(rows)), pa.int32()),
                            pa.array(cells.ravel()), own.column(0).take(pa.array(copies)), vectors.take(pa.array(copies)),
                        ],
                        ["size", "hash_table", "cell", "ids", "vector"],
                    )

    return vectors.select("ids", "embedding").mapInArrow(hashed, CELL_COLUMNS)


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors with finite components that are not all zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return vectors.where("vec_id is not null and embedding is not null").where(
        finite & F.exists("embedding", lambda x: x != 0)
    )


def distinct_vectors(vectors: DataFrame, keep_ids: int) -> DataFrame:
    """Each different embedding once, with its smallest ids in order.

    Copies are cut down in parts first, so no task gets all copies of a vector.
    """
    parted = vectors.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(16)))
    for keys in (["embedding", "part"], ["embedding"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("vec_id"))
        parted = parted.withColumn("place", place).where(F.col("place") <= keep_ids)
    return parted.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of each query's nearest other vectors.

    Both tables have vec_id and embedding.  Nearest is the largest cosine, ties
    go to the smaller vec_id.  Vectors that are null, zero, or hold a null or
    non-finite component take no part; vectors of another length never meet.  A
    query gets fewer than ``count`` rows only if there are no more other vectors.
    """
    def columns(frame: DataFrame) -> DataFrame:
        return usable(frame.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")))

    everything = stored(in_cells(distinct_vectors(columns(vectors), count + 1), 1), "vector-index")
    wanted = columns(queries).select(F.array("vec_id").alias("ids"), "embedding")
    keys = ["size", "hash_table", "cell"]
    crowded = stored(
        everything.groupBy(*keys).count().where(F.col("count") > CELL_CHUNK)
        .select(*keys, F.ceil(F.col("count") / CELL_CHUNK).alias("chunks")), "crowded-cells",
    )
    chunks = F.coalesce("chunks", F.lit(1).cast("long"))
    index = everything.join(crowded, keys, "left").withColumn("chunk", F.pmod(F.xxhash64("ids"), chunks))
    asked = in_cells(wanted, PROBES).join(crowded, keys, "left").withColumn(
        "chunk", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1))
    )
    near = stored(best_of_groups(asked, index, [*keys, "chunk"], count), "near-vectors")
    answered = near.where(F.col("rank") == count).select("query_id")
    short = wanted.withColumn("query_id", F.col("ids")[0]).join(answered, "query_id", "left_anti")
    return near.join(answered, "query_id", "left_semi").unionByName(nearest_of_all(short, everything, count))


def nearest_of_all(queries: DataFrame, index: DataFrame, count: int) -> DataFrame:
    """The answers to ``queries`` (ids, embedding) from all vectors of their length.

    Queries and vectors are both dealt into parts of about CELL_CHUNK, and each pair
    of parts is compared by itself.
    """
    first_table = F.col("hash_table") == 0
    asked = stored(in_cells(queries, 1).where(first_table), "short-queries")
    index = index.where(first_table)

    def parts(frame: DataFrame, name: str) -> DataFrame:
        return frame.groupBy("size").agg(F.ceil(F.count("*") / CELL_CHUNK).alias(name))

    # One row for each length of vectors.
    grid = F.broadcast(parts(asked, "asked_parts").join(parts(index, "index_parts"), "size"))

    def dealt(frame: DataFrame, own: str, other: str) -> DataFrame:
        return frame.join(grid, "size").select(
            *frame.columns, F.pmod(F.xxhash64("ids"), f"{own}_parts").alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_parts") - 1)).alias(other),
        )

    return best_of_groups(
        dealt(asked, "asked", "index"), dealt(index, "index", "asked"), ["size", "asked", "index"], count
    )


def best_of_groups(asked: DataFrame, index: DataFrame, keys: list[str], count: int) -> DataFrame:
    """query_id, rank, vec_id and score of the best vectors that share a query's keys."""

    def compared(asked: pa.Table, stored_here: pa.Table) -> pa.Table:
        return best_in_cell(asked, stored_here, count + 1)

    columns = [*keys, "ids", "vector"]
    found = asked.select(columns).groupBy(*keys).cogroup(index.select(columns).groupBy(*keys)).applyInArrow(
        compared, "query_id long, ids array<long>, score double"
    )
    candidates = (
        found.select("query_id", "score", F.explode("ids").alias("vec_id"))
        .where("vec_id != query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= count)


def best_in_cell(asked: pa.Table, stored_here: pa.Table, count: int) -> pa.Table:
    """The best ``count`` different vectors of one cell for each query in it."""
    names = ["query_id", "ids", "score"]
    types = [pa.int64(), pa.list_(pa.int64()), pa.float64()]
    if not len(asked) or not len(stored_here):
        return pa.Table.from_arrays([pa.array([], t) for t in types], names)

    def matrix(table: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(table["vector"].to_pylist()), dtype=np.float64).reshape(len(table), -1)

    a, b = matrix(asked), matrix(stored_here)
    norms_a, norms_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    first_ids = np.array([x[0] for x in stored_here["ids"].to_pylist()])
    query_ids = np.array([x[0] for x in asked["ids"].to_pylist()])
    queries, rows, scores = [], [], []
    for i in range(len(a)):
        rough = b @ a[i] / (norms_b * norms_a[i])
        near = np.arange(len(b))
        if len(b) > count:
            near = np.flatnonzero(rough >= np.partition(rough, -count)[-count] - 1e-9)
        exact = (b[near] * a[i]).sum(axis=1) / (norms_b[near] * norms_a[i])
        best = np.lexsort((first_ids[near], -exact))[:count]
        queries.append(np.full(len(best), query_ids[i]))
        rows.append(near[best])
        scores.append(exact[best])
    ids = stored_here["ids"].take(pa.array(np.concatenate(rows))).combine_chunks()
    return pa.Table.from_arrays([pa.array(np.concatenate(queries)), ids, pa.array(np.concatenate(scores))], names)


def embedding_neighbours(spark, data_dir: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
