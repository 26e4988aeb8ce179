"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree halves the vectors again and again by random hyperplanes.  A query
looks at the leaves of all trees through one priority queue, ordered by how far
it lies on the wrong side of the hyperplanes above a leaf.  The vectors in the
leaves it reaches are then compared exactly.

Vectors without structure need many leaves for a good recall; see
``search_leaves``.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors on which the hyperplanes are fitted; every vector is indexed.
SAMPLE_VECTORS = 20_000
#: A leaf with more vectors is compared in parts, each in a task of its own.
PART_VECTORS = 16_384

FOUND_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass
class Forest:
    """Hyperplanes of complete binary trees; node k has the children 2k + 1 and 2k + 2."""

    trees: int
    depth: int
    normals: np.ndarray
    limits: np.ndarray
    longest: float

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Add a coordinate that gives all vectors one length, so that near means a large product."""
        rest = self.longest**2 - (vectors**2).sum(axis=1, keepdims=True)
        return np.hstack([vectors, np.sqrt(np.maximum(rest, 0))])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree, numbered through the forest."""
        lifted, found = self._lifted(vectors), []
        for t in range(self.trees):
            node = np.zeros(len(vectors), dtype=np.int64)
            for _ in range(self.depth):
                above = (lifted * self.normals[t, node]).sum(axis=1) > self.limits[t, node]
                node = 2 * node + 1 + above
            found.append(node - (1 << self.depth) + 1 + (t << self.depth))
        return np.stack(found, axis=1)

    def search(self, query: np.ndarray, wanted: int, sizes: list[int], k: int) -> list[int]:
        """The nearest leaves of all trees, by one shared queue.

        Takes ``wanted`` leaves, and more until they hold ``k`` vectors besides
        the query's own or none are left.  ``sizes`` counts the ids in each leaf.
        Leaves of different trees share vectors, so each tree is counted alone.
        """
        lifted = np.append(query * (self.longest / np.linalg.norm(query)), 0.0)
        sides = (self.normals @ lifted - self.limits).tolist()
        inner = (1 << self.depth) - 1
        queue, found, others = [(0.0, t, 0) for t in range(self.trees)], [], [0] * self.trees
        while queue and (len(found) < wanted or max(others) < k):
            wrong, t, node = heapq.heappop(queue)
            if node >= inner:
                leaf = node - inner + (t << self.depth)
                found.append(leaf)
                # Any leaf may hold the query's own id.
                others[t] += max(sizes[leaf] - 1, 0)
                continue
            side = sides[t][node]
            near, far = (2, 1) if side > 0 else (1, 2)
            heapq.heappush(queue, (wrong, t, 2 * node + near))
            heapq.heappush(queue, (wrong + side * side, t, 2 * node + far))
        return found


def grow_forest(vectors: np.ndarray, longest: float, trees: int, depth: int, seed: int = 11) -> Forest:
    """Fit the hyperplanes: random directions, cut at the median of the vectors that reach them."""
    random = np.random.default_rng(seed)
    inner = (1 << depth) - 1
    forest = Forest(trees, depth, np.zeros((trees, inner, vectors.shape[1] + 1)), np.zeros((trees, inner)), longest)
    lifted = forest._lifted(vectors)
    for t in range(trees):
        reached = {0: np.arange(len(vectors))}
        for node in range(inner):
            direction = random.normal(size=lifted.shape[1])
            direction /= np.linalg.norm(direction)
            rows = reached.pop(node)
            along = lifted[rows] @ direction
            limit = float(np.median(along)) if len(rows) else 0.0
            forest.normals[t, node], forest.limits[t, node] = direction, limit
            reached[2 * node + 1], reached[2 * node + 2] = rows[along <= limit], rows[along > limit]
    return forest


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that can be compared.

    Left out are vectors that are null or zero, hold a null or non-finite
    component, or differ in length from most.
    """
    vectors = rows.select(
        rows[id_col].cast("bigint").alias("vec_id"), rows[vector_col].cast("array<double>").alias("vector")
    ).where(
        "vec_id is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
        " and exists(vector, x -> x <> 0)"
    )
    usual = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return vectors.where(F.size("vector") == (usual["n"] if usual else 0))


def _best(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The exact k best of some vectors for each query; ties go to smaller ids."""
    out = []
    for at in range(0, len(queries), 256):
        products = queries[at : at + 256] @ vectors.T
        for query_id, query, row in zip(query_ids[at : at + 256], queries[at : at + 256], products):
            row[ids == query_id] = -np.inf
            enough = np.partition(row, -k)[-k] if len(row) > k else -np.inf
            # Matrix products may round equal vectors differently; sum the close ones alike.
            close = np.flatnonzero((row >= enough - 1e-9 * max(1.0, abs(enough))) if np.isfinite(enough) else row > -np.inf)
            exact = (vectors[close] * query).sum(axis=1)
            order = np.lexsort((ids[close], -exact))[:k]
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[close[order]], "score": exact[order]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 20,
    trees: int = 4,
    depth: int = 4,
    search_leaves: int = 22,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The k rows with the largest inner product for each query, nearest first.

    ``queries`` has the same columns as ``rows``; a row is never its own
    neighbour.  Each query looks into ``search_leaves`` of the ``trees`` *
    2**``depth`` leaves, or into more if those may hold fewer than k others.
    Real embeddings come in clusters and need few leaves; the default suits
    vectors spread evenly in all directions.  Returns query_id, rank (from 1),
    vec_id and score, which is the exact product.
    """
    vectors = usable_vectors(rows, id_col, vector_col)
    asked = usable_vectors(queries, id_col, vector_col)
    longest = vectors.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))).first()[0]
    if longest is None:
        return rows.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("vector").toArrow()
    forest = grow_forest(_matrix(sample["vector"].combine_chunks()), longest, trees, depth)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = forest.leaves(_matrix(batch.column(1)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves.tolist())], names=["vec_id", "vector", "leaves"])

    schema = "vec_id bigint, vector array<double>, leaves array<bigint>"
    placed = vectors.mapInArrow(place, schema).select("vec_id", "vector", F.explode("leaves").alias("leaf"))
    counts = placed.groupBy("leaf").agg(F.count(F.lit(1)), F.count_distinct("vec_id")).collect()
    parts, sizes = np.ones(trees << depth, dtype=np.int64), [0] * (trees << depth)
    for leaf, count, ids in counts:
        parts[leaf], sizes[leaf] = -(-count // PART_VECTORS), ids
    part_count = F.element_at(F.lit(parts.tolist()), (F.col("leaf") + 1).cast("int"))
    indexed = placed.withColumn("part", F.pmod(F.xxhash64("vec_id"), part_count))

    def seek(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = [forest.search(q, search_leaves, sizes, k) for q in _matrix(batch.column(1))]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves)], names=["vec_id", "vector", "leaves"])

    sought = (
        asked.mapInArrow(seek, schema)
        .select("vec_id", "vector", F.explode("leaves").alias("leaf"))
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), part_count - 1)))
    )

    def compare(held: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if held.empty or asking.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        if not held["vec_id"].is_unique:
            # A repeated row must not take the place of another neighbour.
            held = held[~held.assign(vector=held["vector"].map(np.ndarray.tobytes)).duplicated(["vec_id", "vector"])]
        return _best(
            held["vec_id"].to_numpy(), np.stack(held["vector"]), asking["vec_id"].to_numpy(), np.stack(asking["vector"]), k
        )

    found = (
        indexed.groupBy("leaf", "part").cogroup(sought.groupBy("leaf", "part")).applyInPandas(compare, FOUND_SCHEMA)
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.distinct()
        .withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Equally long lists of numbers as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def corpus_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every row whose id is divisible by 20."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(rows, rows.where("vec_id % 20 = 0"))
