"""Exact duplicates by two passes over a Bloom filter.

The first pass sets two positions of a bit field for each text and keeps only
the positions that were set more than once.  A text that repeats has both of
its positions there; most other texts do not.  The second pass lets every text
without them through as it is, and only the rest is shuffled and compared by
its SHA-256.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.id_filter import FILTER_BITS, may_be_in, packed_positions, test_positions
from starloom.llm.workers import forget_encoders
from starloom.session import fresh_dir

HASHED_SCHEMA = "doc_id bigint, digest binary, first bigint, second bigint"


def text_digest(text: str | None) -> bytes:
    """SHA-256 of a text with A-Z in lower case; null counts as empty."""
    return hashlib.sha256((text or "").encode().lower()).digest()


def text_sha256(text: Column) -> Column:
    """``text_digest`` in hexadecimal, without sending the texts to Python."""
    lowered = F.translate(text.cast("string"), ascii_uppercase, ascii_lowercase)
    return F.sha2(F.coalesce(lowered, F.lit("")), 256)


def _positions(digests: list[bytes], bits: int) -> np.ndarray:
    """Two filter positions for each digest."""
    words = np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 4)
    return (words[:, :2] % np.uint64(bits)).astype(np.int64)


def hash_texts(docs: DataFrame, bits: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Digest and filter positions of every text."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        for batch in batches:
            if batch.num_rows:
                digests = [text_digest(t.as_py()) for t in batch.column(1)]
                at = _positions(digests, bits)
                columns = [batch.column(0), pa.array(digests, pa.binary()), pa.array(at[:, 0]), pa.array(at[:, 1])]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "digest", "first", "second"])

    rows = docs.select(docs[id_col].cast("bigint").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    return rows.mapInArrow(digest, HASHED_SCHEMA)


def repeated_positions(hashed: DataFrame, bits: int) -> np.ndarray:
    """First pass: the bit field of positions that more than one text has set.

    Counts are added up in each task before the shuffle.  What reaches the
    driver is the field itself, at most ``bits`` / 8 bytes in 64-bit words.
    """
    position = F.explode(F.array_distinct(F.array("first", "second")))
    counted = hashed.select(position.alias("position")).groupBy("position").count()
    return packed_positions(counted.where("count > 1").select("position"), bits)


def _marked(field: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which rows have all of their positions set."""
    return test_positions(field, at).all(axis=1)


def _resolved(hashed: DataFrame, bits: int) -> tuple[DataFrame, DataFrame]:
    """Rows with a ``repeated`` flag, and the groups of the flagged ones."""
    spark = hashed.sparkSession
    field = spark.sparkContext.broadcast(repeated_positions(hashed, bits))

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.stack([batch.column(2).to_numpy(), batch.column(3).to_numpy()], axis=1)
            columns = [batch.column(0), batch.column(1), pa.array(_marked(field.value, at))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "digest", "repeated"])

    flagged = hashed.mapInArrow(test, "doc_id bigint, digest binary, repeated boolean")
    groups = (
        flagged.where("repeated")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    return flagged, groups


def _stored_hashes(docs: DataFrame, bits: int, id_col: str, text_col: str) -> DataFrame:
    """Digests written once to the shared folder, so that texts are read once."""
    spark = docs.sparkSession
    path = fresh_dir(spark, "text-digests")
    hash_texts(docs, bits, id_col, text_col).write.parquet(path)
    return spark.read.schema(HASHED_SCHEMA).parquet(path)


def exact_groups(
    docs: DataFrame, bits: int = FILTER_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document with the row that stays for its text.

    Texts are equal when identical with A-Z in lower case; null equals empty.
    The largest id of a group stays.  With more than about 20 million texts, a
    larger ``bits`` spares more of the unique ones the shuffle.  Rows that share both id and text share
    the decision; a null id stays only if its group has no other.
    """
    flagged, groups = _resolved(_stored_hashes(docs, bits, id_col, text_col), bits)
    columns = ["doc_id", "keep_id", "group_size", "digest"]
    alone = flagged.where("not repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), "digest"
    )
    shared = flagged.where("repeated").join(groups, "digest").select(*columns)
    return alone.unionByName(shared).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(
    docs: DataFrame, bits: int = FILTER_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One document of every text, all columns unchanged.

    Decides as ``exact_groups``, by id and text together: an id may be null or
    come with several texts, of which only some are copies.  Of rows that repeat
    both id and text, any one stays.  Only rows whose id may be among those
    concerned are hashed again and compared; the others pass straight through.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "exact-copies")
    (
        exact_groups(docs, bits, id_col, text_col)
        .where("group_size > 1")
        .groupBy(F.col("doc_id").alias("concerned"), F.col("text_sha256").alias("concerned_text"))
        .agg(F.bool_and("kept").alias("stays"), F.count(F.lit(1)).alias("times"))
        .where("not stays or times > 1")
        .write.parquet(path)
    )
    concerned = spark.read.schema("concerned bigint, concerned_text string, stays boolean").parquet(path)
    doc_id = docs[id_col].cast("bigint")
    affected = may_be_in(concerned.select("concerned"), doc_id)
    key, text_key = _unused_names(docs, "id_key", "text_key")
    hashed = docs.where(affected).withColumns({key: doc_id, text_key: text_sha256(docs[text_col])})
    dropped = concerned.where("not stays")
    same = hashed[key].eqNullSafe(dropped["concerned"]) & (hashed[text_key] == dropped["concerned_text"])
    single = hashed.join(dropped, same, "left_anti").dropDuplicates([key, text_key]).drop(key, text_key)
    return docs.where(~affected).unionAll(single)


def _unused_names(docs: DataFrame, *names: str) -> list[str]:
    """The names, with underscores before them where the table has such columns."""
    taken = {c.lower() for c in docs.columns}
    while taken.intersection(names):
        names = tuple(f"_{name}" for name in names)
    return list(names)


def corpus_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
