"""Sharding by rendezvous hashing: a record's key and the shards decide its place.

Every shard draws a number from the record's key; the smallest draw wins, after
division by the shard's weight on a logarithmic scale.  A new shard can only win
records for itself, so growing from n to n + 1 equal shards moves about one
record in n + 1 and leaves the others where they are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.ranks import number_within

#: Bytes that each record takes besides its text.
RECORD_OVERHEAD = 16


def _draw(key: Column, shard: int, weight: float) -> Column:
    """The shard's draw for a key: exponentially distributed with rate ``weight``."""
    if not (weight > 0 and math.isfinite(weight)):
        raise ValueError(f"shard {shard} has weight {weight}; weights are positive numbers")
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 1) / F.lit(float(1 << 53))
    return F.struct((-F.ln(uniform) / weight).alias("draw"), F.lit(shard).alias("shard"))


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0, 1, ...) of a record key; ``weights`` has one number per shard.

    Shards receive records in proportion to their weights.  A null key is a
    key like any other.
    """
    return F.array_min(F.array(*[_draw(key, i, w) for i, w in enumerate(weights)]))["shard"]


def shard_documents(
    docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Assign each document a shard, a gapless slot in it, and its shard after growth.

    ``grown_shard`` is the place with one more shard of the mean weight.  A null
    text takes no bytes.  Rows that share an id share a shard.  Other columns
    are ignored.
    """
    text = docs[text_col].cast("string")
    more = [*weights, sum(weights) / len(weights)]
    placed = docs.select(
        docs[id_col].alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_OVERHEAD).cast("bigint").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(docs[id_col], weights).alias("shard"),
        rendezvous_shard(docs[id_col], more).alias("grown_shard"),
    )
    return number_within(placed, "shard", ["doc_id"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def forty_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents over 40 equal shards."""
    return shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), [1.0] * 40)
