"""Packing tokenised documents into training sequences of a fixed length.

How pieces fit together depends only on their lengths, and there are at most as
many different lengths as a sequence has tokens.  So the plan is made on counts
per length: it lists patterns of lengths and how often each is used.  Its size
does not grow with the corpus.  The pieces are then numbered within their
length, and each finds its sequence and offset in the plan.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.ranks import number_within
from starloom.llm.tokens import default_vocabulary, segment_encoder
from starloom.llm.workers import forget_encoders
from starloom.session import fresh_dir

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"
_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]


class _Stock:
    """Pieces left of each length, with an index of the sums that pairs of lengths make."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.copy()
        self.there = (counts > 0).astype(np.int64)
        self.pairs = np.zeros(len(counts), dtype=np.int64)
        for length in np.flatnonzero(self.there):
            self.pairs[length:] += self.there[: len(counts) - length]

    def remove(self, length: int, amount: int) -> None:
        self.counts[length] -= amount
        if not self.counts[length]:
            self.pairs[length:] -= 2 * self.there[: len(self.there) - length]
            if 2 * length < len(self.pairs):
                self.pairs[2 * length] += 1
            self.there[length] = 0

    def exactly(self, gap: int) -> list[int]:
        """One, two or three lengths that fill a gap exactly, the largest first; or none."""
        if self.there[gap]:
            return [gap]
        if self.pairs[gap]:
            return self._pair(gap)
        thirds = np.flatnonzero(self.there[: gap + 1] & (self.pairs[gap::-1] > 0))
        return [int(thirds[-1]), *self._pair(gap - int(thirds[-1]))] if len(thirds) else []

    def _pair(self, total: int) -> list[int]:
        larger = int(np.flatnonzero(self.there[: total + 1] & self.there[total::-1])[-1])
        return [larger, total - larger]


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns of lengths and how many sequences use each.

    ``counts[n]`` pieces have length n.  A pattern starts with the largest
    piece left.  Whenever one, two or three available lengths fill the gap
    exactly, they close it; else the largest piece that fits goes in.  A
    pattern is used until one of its lengths runs short.
    """
    stock, plan = _Stock(counts), []
    while stock.there.any():
        gap, parts = capacity, Counter()
        while gap:
            closing = Counter(stock.exactly(gap)) if parts else Counter()
            if closing and all(stock.counts[n] >= c + parts[n] for n, c in closing.items()):
                parts += closing
                break
            fitting = np.flatnonzero(stock.there[: gap + 1])[::-1]
            best = next((int(n) for n in fitting if stock.counts[n] > parts[int(n)]), 0)
            if not best:
                break
            parts[best] += 1
            gap -= best
        times = min(int(stock.counts[n]) // c for n, c in parts.items())
        for n, c in parts.items():
            stock.remove(n, c * times)
        plan.append((dict(parts), times))
    return plan


class Placement:
    """Finds the sequence and offset of the k-th piece of a length."""

    def __init__(self, plan: list[tuple[dict[int, int], int]]):
        used: Counter = Counter()
        runs, first = [], 0
        for parts, times in plan:
            offset = 0
            for length, each in parts.items():
                runs.append((length, used[length], each, first, offset))
                used[length] += each * times
                offset += length * each
            first += times
        runs.sort()
        self.length, self.rank, self.each, self.first, self.offset = np.array(runs, dtype=np.int64).reshape(-1, 5).T

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = self.length * (1 << 45) + self.rank
        run = np.searchsorted(key, length * (1 << 45) + rank, side="right") - 1
        turn, place = np.divmod(rank - self.rank[run], self.each[run])
        return self.first[run] + turn, self.offset[run] + place * length

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``rank`` by ``sequence_id`` and ``offset``, and widen ids if there are any."""
        forget_encoders()
        for batch in (whole.slice(at, 1024) for whole in batches for at in range(0, whole.num_rows, 1024)):
            sequence, offset = self.find(batch["length"].to_numpy(), batch["rank"].to_numpy())
            names = [name for name in batch.schema.names if name != "rank"]
            columns = [batch[name] for name in names]
            if "ids" in names:
                ids = map(_widen, batch["ids"].to_pylist(), batch["length"].to_pylist())
                columns[names.index("ids")] = pa.array(ids, pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence), pa.array(offset)], names=[*names, "sequence_id", "offset"]
            )


def _narrow(ids: bytes) -> bytes:
    """32-bit ids with their low halves first; the high halves are left out if all are zero."""
    halves = np.frombuffer(ids, dtype="<u2").reshape(-1, 2)
    return (halves[:, 0] if not halves[:, 1].any() else halves.T).tobytes()


def _widen(kept: bytes, length: int) -> bytes:
    """The ids that ``_narrow`` was given."""
    halves = np.zeros((2, length), dtype="<u2")
    halves.reshape(-1)[: len(kept) // 2] = np.frombuffer(kept, dtype="<u2")
    return halves.T.tobytes()


def token_pieces(
    docs: DataFrame, vocabulary: str, capacity: int, end_id: int, with_ids: bool, id_col: str, text_col: str
) -> DataFrame:
    """Encode documents, close each with ``end_id`` and cut those that are too long; ids are kept narrow."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = segment_encoder(vocabulary)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, rows = batch.slice(at, 256), []
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                    ids += end
                    for k, start in enumerate(range(0, len(ids), 4 * capacity)):
                        piece = ids[start : start + 4 * capacity]
                        kept = _narrow(piece) if with_ids else None
                        rows.append((doc_id, k, start // 4, len(piece) // 4, zlib.crc32(piece), kept))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), _PIECE_TYPES)]
                yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in PIECE_SCHEMA.split(", ")])
        # Workers live on for later jobs; give back what this task no longer needs.
        pa.default_memory_pool().release_unused()

    rows = docs.select(docs[id_col].cast("bigint").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    return rows.mapInArrow(cut, PIECE_SCHEMA)


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = 4096,
    end_id: int = 1,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Place every document in a sequence of at most ``capacity`` tokens.

    One row per piece: its place in the document (``piece``, ``start``), length,
    CRC-32 of its ids, and ``sequence_id`` with the gapless ``offset`` there.
    With ``with_ids`` the ids come along.  Only documents longer than a sequence
    are cut.  A null or empty text is its closing id alone; repeated rows are
    packed each; other columns are ignored.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "token-pieces")
    token_pieces(docs, vocabulary, capacity, end_id, with_ids, id_col, text_col).write.parquet(path)
    pieces = spark.read.schema(PIECE_SCHEMA).parquet(path)
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        counts[length] = count
    placement = Placement(plan_sequences(counts, capacity))

    if not with_ids:
        pieces = pieces.drop("ids")
    schema = ", ".join(f"{name} {kind}" for name, kind in [*pieces.dtypes, ("sequence_id", "bigint"), ("offset", "bigint")])
    ranked = number_within(pieces, "length", ["doc_id", "piece"], "rank")
    return ranked.select(*pieces.columns, "rank").mapInArrow(placement.place, schema)


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The finished sequences: token ids in order, with the documents they come from."""
    joined = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))
    return (
        placed.groupBy("sequence_id")
        .agg(joined.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.expr("aggregate(parts.ids, cast('' as binary), (joined, ids) -> concat(joined, ids))").alias("ids"),
        )
    )


def corpus_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, default_vocabulary("word_bpe_49k.json"), capacity=4096, end_id=1)
