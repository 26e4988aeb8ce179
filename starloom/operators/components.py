"""Connected groups in a graph that is held as a table, hubs included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import stored

#: Parts into which the members of a widely shared key are dealt before they are linked.
KEY_PARTS = 1024


def shared_key_edges(members: DataFrame, member: str, key: list[str]) -> DataFrame:
    """Edges ``a``-``b`` that connect all members with the same key, one per member at most.

    Members are linked to the smallest one in their part of the key, and those to
    the smallest of all.  So no task sees all members of a key that many share,
    and no member gets an edge to each of them.  Rows with a NULL key link nobody.
    """
    rows = members.dropna(subset=[member, *key]).select(F.col(member).alias("a"), *key).distinct()
    part = F.pmod(F.hash("a"), F.lit(KEY_PARTS))
    inner = rows.withColumn("b", F.min("a").over(Window.partitionBy(*key, part)))
    firsts = inner.select(F.col("b").alias("a"), *key).distinct()
    outer = firsts.withColumn("b", F.min("a").over(Window.partitionBy(*key)))
    return inner.select("a", "b").unionAll(outer.select("a", "b")).where("a <> b").distinct()


def _priority(node: Column, turn: int) -> Column:
    """A fresh random order of the nodes in every turn."""
    return F.struct(F.xxhash64(node, F.lit(turn)).alias("order"), node.alias("node"))


def _followed(edges: DataFrame, turn: int) -> DataFrame:
    """For every node with an edge, a node of its group to be merged into.

    A node follows the first in this turn's order among itself and its
    neighbours, then twice the one that its leader follows.
    """
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    first = F.least(F.min(_priority(F.col("b"), turn)), F.first(_priority(F.col("a"), turn)))
    follows = stored(both.groupBy("a").agg(first["node"].alias("leader")), "followed")
    for _ in range(2):
        leaders = follows.select(F.col("a").alias("leader"), F.col("leader").alias("next"))
        follows = follows.join(leaders, "leader").select("a", F.col("next").alias("leader"))
        follows = stored(follows, "followed")
    return follows


def connected_groups(edges: DataFrame) -> DataFrame:
    """``node`` and ``group_id`` (the smallest node it is connected to) for every node with an edge.

    ``edges`` has two columns of one type; direction, repeats and loops don't
    matter.  In every turn, nodes are merged into others until no edges are left
    between different nodes.  At least a fixed share of the nodes goes each time,
    also in long chains.
    """
    first, second = edges.columns
    edges = stored(edges.select(F.col(first).alias("a"), F.col(second).alias("b")).where("a <> b").distinct(), "edges")
    turns: list[DataFrame] = []
    while not edges.isEmpty():
        follows = _followed(edges, len(turns))
        turns.append(follows)
        ends = follows.select(F.col("a").alias("b"), F.col("leader").alias("other"))
        merged = edges.join(follows, "a").join(ends, "b").where("leader <> other")
        edges = stored(merged.select(F.least("leader", "other").alias("a"), F.greatest("leader", "other").alias("b")).distinct(), "edges")
    if not turns:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("group_id"))
    # Back to front: where a node went in one turn, and where that one went later.
    last = turns.pop()
    while turns:
        later = last.select(F.col("a").alias("leader"), F.col("leader").alias("final"))
        last = turns.pop().join(later, "leader", "left").select("a", F.coalesce("final", "leader").alias("leader"))
    smallest = last.groupBy("leader").agg(F.min("a").alias("group_id"))
    return last.join(smallest, "leader").select(F.col("a").alias("node"), "group_id")
