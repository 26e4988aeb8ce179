"""Periodic runs: passages that repeat a block of words four times or more.

A run is a stretch of words with smallest period q (words q apart are the same)
that no neighbouring word continues.  It has at least 4 * q words, and 6.

1. Periods are searched one octave (Q to 2 * Q - 1) at a time.  Every document
   is laid out in overlapping tiles whose size fits the octave, one around each
   boundary.  A run of the octave holds a whole block of words after one of its
   boundaries, so a tile with two unequal blocks has no run of that period.
2. Each tile is solved on its own.  At a boundary b, the Z-functions forward and
   backward give how far the words from b agree with those q later, up to the
   ends of the tile.  That is a fragment of a run.
3. Fragments are shuffled by document and period, and those that touch are
   joined to whole runs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.id_filter import may_be_in
from starloom.llm.shingle_join import word_hashes
from starloom.session import fresh_dir

FRAGMENTS_SCHEMA = "doc_id bigint, text_hash bigint, period bigint, begin bigint, end bigint"
RUNS_SCHEMA = "doc_id bigint, text_hash bigint, start bigint, length bigint, period bigint"

#: Documents are laid out together until they have this many words.
_WORDS_AT_ONCE = 1 << 17
#: Word pairs compared in one step.
_PAIRS_AT_ONCE = 1 << 20
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_FACTOR = 0x9E3779B97F4A7C15


def least_length(period):
    """Words that a run of this period has at least; takes numbers, arrays and columns."""
    if isinstance(period, (int, np.integer)):
        return max(6, 4 * period)
    if isinstance(period, np.ndarray):
        return np.maximum(6, 4 * period)
    return F.greatest(F.lit(6), 4 * period)


class BlockHashes:
    """Tells whether two blocks of words are the same, by sums over all words before them."""

    def __init__(self, words: np.ndarray):
        powers = np.full(len(words) + 1, np.uint64(_FACTOR))
        powers[0] = 1
        self.powers = np.cumprod(powers)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(words * self.powers[:-1])])

    def of(self, begin: np.ndarray, length) -> np.ndarray:
        """Hashes that can be compared after multiplying with the power of the distance."""
        return self.sums[begin + length] - self.sums[begin]

    def same(self, begin: np.ndarray, distance: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the words from ``begin`` are those ``distance`` later."""
        return self.of(begin, length) * self.powers[distance] == self.of(begin + distance, length)


def _smallest_factors(count: int) -> np.ndarray:
    """The smallest prime factor of every number below ``count``."""
    factors = np.arange(count)
    for p in range(2, int(count**0.5) + 1):
        if factors[p] == p:
            multiples = factors[p * p :: p]
            multiples[multiples == np.arange(p * p, count, p)] = p
    return factors


def _primitive(hashes: BlockHashes, begin: np.ndarray, period: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Whether the ``period`` words from ``begin`` are not themselves a repeated block."""
    whole = np.ones(len(begin), dtype=bool)
    rest = period.copy()
    while (rest > 1).any():
        at = np.flatnonzero(rest > 1)
        prime = factors[rest[at]]
        shorter = period[at] // prime
        whole[at] &= ~hashes.same(begin[at], shorter, period[at] - shorter)
        rest[at] //= prime
    return whole


def _boundary_extents(words: np.ndarray, at: np.ndarray, period: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Values of the two Z-functions at every boundary, for one period each, within its tile.

    They are the numbers of words from the boundary on, and before it, that
    equal the words one period later.
    """
    forward, backward = np.zeros(len(at), dtype=np.int64), np.zeros(len(at), dtype=np.int64)
    step = max(1, _PAIRS_AT_ONCE // (2 * block))
    after, before = np.arange(2 * block), -1 - np.arange(block)
    last = len(words) - 1
    for k in range(0, len(at), step):
        part = slice(k, k + step)
        for extents, offsets in ((forward, after), (backward, before)):
            first = at[part, None] + offsets
            second = first + period[part, None]
            same = (first >= 0) & (second <= last)
            same &= words[np.clip(first, 0, last)] == words[np.minimum(second, last)]
            extents[part] = np.where(same.all(axis=1), len(offsets), (~same).argmax(axis=1))
    return forward, backward


def octave_fragments(words: np.ndarray, hashes: BlockHashes, searched: int, octave: int, factors: np.ndarray):
    """Fragments ``(begin, end, period)`` of all runs with a period from ``octave`` to ``2 * octave - 1``.

    Runs are sought among the first ``searched`` words; at least 4 * ``octave``
    more must follow.  The words of a fragment from ``begin`` to before ``end``
    equal those one period later.  A run of period q has at least 3 * q such
    words, and 5, so it holds a whole block of ``1.5 * octave`` words from one of
    the boundaries on.
    """
    block = (3 * octave + 1) // 2 if octave > 1 else 3
    count = -(-searched // block)
    found_at, found_period = [], []
    rows = max(1, _PAIRS_AT_ONCE // octave)
    distances = np.arange(octave, 2 * octave)
    for k in range(0, count, rows):
        at = np.arange(k, min(count, k + rows)) * block
        # Sums of all blocks between the first and the last that the tiles compare.
        low, high = int(at[0]), int(at[-1]) + 2 * octave
        sums = hashes.sums[low + block : high + block] - hashes.sums[low:high]
        later = np.lib.stride_tricks.sliding_window_view(sums[octave:], octave)[::block][: len(at)]
        row, column = np.nonzero(sums[at - low, None] * hashes.powers[distances] == later)
        found_at.append(at[row])
        found_period.append(distances[column])
    if not found_at:
        return (np.zeros(0, dtype=np.int64),) * 3
    at, period = np.concatenate(found_at), np.concatenate(found_period)
    whole = _primitive(hashes, at, period, factors)
    at, period = at[whole], period[whole]
    forward, backward = _boundary_extents(words, at, period, block)
    # A fragment with both ends inside its tile is a whole stretch; short ones are no runs.
    open_ended = (forward == 2 * block) | (backward == block)
    long = (forward >= block) & (open_ended | (forward + backward + period >= least_length(period)))
    return (at - backward)[long], (at + forward)[long], period[long]


def text_fragments(texts: list[str | None]) -> tuple[np.ndarray, ...]:
    """``(text, begin, end, period)`` of run fragments, for texts laid out one after the other.

    A word that occurs nowhere else stands between texts, so that no run crosses
    it.  Longer texts come first: the search for an octave ends where texts get
    too short for it.
    """
    found = [word_hashes((t or "").encode()) for t in texts]
    sizes = np.array([len(words) for words in found], dtype=np.int64)
    order = np.argsort(-sizes, kind="stable")
    longest = int(sizes.max(initial=0))
    gaps = np.random.default_rng(len(texts)).integers(0, 1 << 63, len(texts) + longest + 4, dtype=np.uint64)
    words = np.concatenate([*(x for i in order for x in (found[i], gaps[i : i + 1])), gaps[len(texts) :]])
    ends = np.cumsum(sizes[order] + 1)
    starts = ends - sizes[order] - 1
    hashes = BlockHashes(words)
    factors = _smallest_factors(max(4, longest // 2 + 2))
    parts, octave = [(np.zeros(0, dtype=np.int64),) * 4], 1
    while least_length(octave) <= longest:
        used = int(np.count_nonzero(sizes >= least_length(octave)))
        begin, end, period = octave_fragments(words, hashes, int(ends[used - 1]), octave, factors)
        place = np.searchsorted(starts, begin, side="right") - 1
        parts.append((order[place], begin - starts[place], end - starts[place], period))
        octave *= 2
    return tuple(np.concatenate(column) for column in zip(*parts))


def _groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows of a batch in groups of bounded length; a long text is alone."""
    sizes = np.cumsum([len(t.as_py() or "") // 4 for t in batch.column(2)])
    at = 0
    while at < batch.num_rows:
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + _WORDS_AT_ONCE, side="right")))
        yield batch.slice(at, end - at)
        at = end


def run_fragments(docs: DataFrame) -> DataFrame:
    """Fragments of the runs of every text; ``docs`` has ``doc_id``, ``text_hash`` and ``text``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in _groups(batch) if batch.num_rows else ():
                text, begin, end, period = text_fragments([t.as_py() for t in group.column(2)])
                if len(text):
                    ids = group.select([0, 1]).take(pa.array(text))
                    columns = [*ids.columns, *map(pa.array, (period, begin, end))]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_hash", "period", "begin", "end"])

    return docs.select("doc_id", "text_hash", "text").mapInArrow(search, FRAGMENTS_SCHEMA)


def joined_runs(fragments: DataFrame) -> DataFrame:
    """Runs from their fragments: those of a document and period that touch belong together."""
    document = ["doc_id", "text_hash", "period"]
    # Repeated rows of a table have the same fragments; one of each is enough.
    once = fragments.groupBy(*document, "begin").agg(F.max("end").alias("end"))
    in_order = Window.partitionBy(*document).orderBy("begin")
    earlier = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = once.withColumn("opens", F.coalesce((earlier < F.col("begin")).cast("int"), F.lit(1)))
    length = F.max("end") - F.min("begin") + F.col("period")
    return (
        opened.withColumn("part", F.sum("opens").over(in_order))
        .groupBy(*document, "part")
        .agg(F.min("begin").alias("start"), length.alias("length"))
        .where(F.col("length") >= least_length(F.col("period")))
        .select("doc_id", "text_hash", "start", "length", "period")
    )


def keyed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text_hash`` and ``text``; rows with the same id may hold different texts."""
    text = docs[text_col].cast("string")
    return docs.select(docs[id_col].cast("bigint").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per run: ``doc_id``, ``text_hash``, and ``start``, ``length`` and ``period`` in words.

    Words lie between ASCII white space and are compared exactly.  Null, empty
    and wordless texts have no runs.  Rows that repeat both id and text count
    once; an id, null included, may come with several texts, which ``text_hash``
    (Spark's ``xxhash64``) tells apart.  Other columns are ignored.
    """
    return joined_runs(run_fragments(keyed_texts(docs, id_col, text_col)))


def collapsed_text(text: str | None, runs: list[tuple[int, int, int]]) -> str:
    """The words joined by single spaces, each run ``(start, length, period)`` cut down to its first period."""
    words = _WORD.findall((text or "").encode())
    dropped = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return b" ".join(compress(words, (np.cumsum(dropped) == 0).tolist())).decode()


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, its ``runs`` (start, period, length; in that order) and ``collapsed`` text.

    In ``collapsed``, a run keeps only its first period and words are joined by
    single spaces; it is empty for a null text.  Runs are searched first and
    written to the shared folder.  Then only texts that may have one are
    shuffled to meet them; the others pass straight through.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "periodic-runs")
    periodic_runs(docs, id_col, text_col).write.parquet(path)
    runs = spark.read.schema(RUNS_SCHEMA).parquet(path)
    texts = keyed_texts(docs, id_col, text_col)
    # Asks for the id only: a filter on the text would evaluate again how ``docs`` makes it.
    repeats = may_be_in(runs.select("doc_id"), F.col("doc_id"))
    listed = runs.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs")
    )

    @F.arrow_udf("string")
    def collapse(texts: pa.Array, runs: pa.Array) -> pa.Array:
        found = ([(r["start"], r["length"], r["period"]) for r in x.as_py() or ()] for x in runs)
        return pa.array([collapsed_text(t.as_py(), r) for t, r in zip(texts, found)], pa.string())

    tested = texts.withColumn("repeats", repeats)
    spaced = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    plain = tested.where(~F.col("repeats")).select(
        "doc_id", F.array().cast("array<struct<start:bigint,period:bigint,length:bigint>>").alias("runs"), spaced.alias("collapsed")
    )
    same = [texts["doc_id"].eqNullSafe(listed["doc_id"]), texts["text_hash"] == listed["text_hash"]]
    met = tested.where("repeats").join(listed, same, "left").select(
        texts["doc_id"], F.coalesce("runs", F.array()).alias("runs"), collapse("text", "runs").alias("collapsed")
    )
    return plain.unionByName(met)


def run_digests(collapsed: DataFrame) -> DataFrame:
    """One row per document: the number of runs, the longest one, and digests of runs and collapsed text.

    Of equally long runs the one that starts first counts, then the one with the
    smaller period.  Documents without runs have nulls there.
    """
    runs = F.col("runs")
    order = F.transform(runs, lambda r: F.struct(-r["length"], r["start"], r["period"], r["length"].alias("length")))
    longest = F.array_min(order)
    lines = F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size(runs) > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return collapsed.select(
        "doc_id",
        F.size(runs).cast("bigint").alias("n_runs"),
        longest["start"].alias("start"),
        longest["length"].alias("length"),
        longest["period"].alias("period"),
        F.floor(1000 * longest["length"] / longest["period"]).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
