"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import fresh_dir

_SCHEMA = "a bigint, b bigint"


def _roots(edges: Iterator[tuple[int, int]]) -> dict[int, int]:
    """The smallest node reachable from every node, within some edges."""
    above: dict[int, int] = {}

    def root(node: int) -> int:
        while (up := above.setdefault(node, node)) != node:
            above[node] = node = above[up]
        return node

    for a, b in edges:
        a, b = root(a), root(b)
        above[max(a, b)] = min(a, b)
    return {node: root(node) for node in above}


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of a partition by stars around the smallest nodes."""
    edges = (pair for batch in batches for pair in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
    rows = [(node, root) for node, root in _roots(edges).items() if node != root]
    for at in range(0, len(rows), 100_000):
        columns = [pa.array(c, pa.int64()) for c in zip(*rows[at : at + 100_000])]
        yield pa.RecordBatch.from_arrays(columns, names=["a", "b"])


def _contracted(edges: DataFrame) -> DataFrame:
    """Contract every partition and write the result, which also cuts the lineage."""
    spark = edges.sparkSession
    path = fresh_dir(spark, "graph-edges")
    edges.mapInArrow(_contract, _SCHEMA).write.parquet(path)
    return spark.read.schema(_SCHEMA).parquet(path)


def _all_stars(edges: DataFrame) -> bool:
    """Whether every larger node has one edge, to a node that has none to a smaller one."""
    doubled = edges.groupBy("a").count().where("count > 1").select("a")
    chained = edges.select("a").join(edges.select(F.col("b").alias("a")), "a", "left_semi")
    return doubled.unionAll(chained).isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with an edge.

    ``edges`` has two id columns, in any order, with repeats and loops; rows
    with a null are ignored.  Every partition contracts its own edges.  Then
    each round links the larger neighbours of a node to its smallest one, and
    after that the smaller neighbours (large-star and small-star), until all
    nodes point straight at the smallest.  No round gathers the neighbours of a
    node in one place, and edges only get fewer.
    """
    first, second = edges.columns
    edges = _contracted(
        edges.where(F.col(first) != F.col(second)).select(
            F.greatest(first, second).alias("a"), F.least(first, second).alias("b")
        )
    )
    while not _all_stars(edges):
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = _contracted(small.unionAll(least.select("a", F.col("least").alias("b"))).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b"), F.col("b")).distinct()
    )
