"""Near-duplicate texts by the Jaccard similarity of their word shingles.

1. Every text becomes a sorted array of 64-bit shingle hashes.  Texts with the
   same array form a class and go on as one.
2. Min-hashes of the arrays, several to a key, bring similar classes together.
   Two texts right at the threshold share no key once in a hundred million
   cases.  Classes connected by keys form a neighbourhood.
3. Neighbourhoods are compared in tiles of bounded size, banded by the number of
   shingles, as texts whose sizes differ too much cannot link.  In a tile, hashed
   bitmaps bound each overlap from above.  Only pairs that may reach the
   threshold are intersected exactly, and only if no links connect them yet.
4. The links of all tiles together give the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.components import components
from starloom.llm.id_filter import filter_place, shared_filter, test_positions
from starloom.llm.workers import forget_encoders, give_back
from starloom.session import fresh_dir, stored

#: Classes in one cell of a tile; a tile compares two cells at most.
CELL_CLASSES = 1024

_KEY_HASHES = 4
_MISSED = 1e-8
_CHUNK = 1 << 20
_SEPARATORS = b" \t\n\x0b\x0c\r"

SETS_SCHEMA = "doc_id bigint, text_hash bigint, n_shingles bigint, class binary, keys array<bigint>"
LINKS_SCHEMA = "a bigint, b bigint"


def _odd_numbers(count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_LETTERS = _odd_numbers(256, 1)
_BASE, _NEXT_WORD = _odd_numbers(2, 2)
_POWERS = np.cumprod(np.concatenate([[np.uint64(1)], np.full(_CHUNK, _BASE)]))
_INVERSES = np.cumprod(np.concatenate([[np.uint64(1)], np.full(_CHUNK, np.uint64(pow(int(_BASE), -1, 1 << 64)))]))
_IS_SEPARATOR = np.isin(np.arange(256), list(_SEPARATORS))


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread each number's bits over all 64."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of every word, in order; words lie between ASCII white space.

    A word is a polynomial in its bytes, read off running sums over the text.
    The text is taken in chunks; a word that a chunk leaves unfinished is
    continued by the next one.
    """
    found, unfinished = [np.zeros(0, dtype=np.uint64)], 0
    for at in range(0, len(data), _CHUNK):
        part = np.frombuffer(data, dtype=np.uint8, count=min(_CHUNK, len(data) - at), offset=at)
        inside = np.concatenate([[False], ~_IS_SEPARATOR[part], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_LETTERS[part] * _POWERS[: len(part)])])
        hashes = (sums[ends] - sums[starts]) * _INVERSES[starts]
        lengths = ends - starts
        if unfinished and inside[1]:
            found[-1][-1:] += hashes[:1] * np.uint64(pow(int(_BASE), unfinished, 1 << 64))
            lengths[0] += unfinished
            hashes = hashes[1:]
        if len(hashes):
            found.append(hashes)
        unfinished = int(lengths[-1]) if inside[-2] else 0
    return _mixed(np.concatenate(found))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words, A-Z in lower case.

    A shorter text is one shingle; a text without words has none.
    """
    hashes = word_hashes((text or "").encode().lower())
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    run = np.full(len(hashes) - width + 1, np.uint64(width))
    for i in range(width):
        run = run * _NEXT_WORD + hashes[i : len(hashes) - width + 1 + i]
    return np.unique(_mixed(run))


class MinHashKeys:
    """Keys of which similar arrays share at least one."""

    def __init__(self, threshold: float):
        self.count = math.ceil(math.log(_MISSED) / math.log(1 - threshold**_KEY_HASHES))
        self.factors = (_odd_numbers(self.count * _KEY_HASHES, 3) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)

    def of(self, array: np.ndarray) -> np.ndarray:
        short = (array >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factors), np.uint32(0xFFFFFFFF))
        for at in range(0, len(short), 2048):
            np.minimum(least, (short[at : at + 2048, None] * self.factors).min(axis=0), out=least)
        keys = np.arange(self.count, dtype=np.uint64)
        for part in least.reshape(self.count, _KEY_HASHES).T:
            keys = _mixed(keys * _NEXT_WORD + part)
        return keys.view(np.int64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows a few at a time, so that few shingle arrays are held at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            yield batch.slice(at, 256)


def shingle_sets(docs: DataFrame, words: int, threshold: float, id_col: str, text_col: str) -> DataFrame:
    """Size, class (a digest of the shingle array) and keys of every document."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        keys = MinHashKeys(threshold)
        for batch in _slices(batches):
            arrays = [shingles(t.as_py(), words) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array([len(a) for a in arrays], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(a.tobytes()) if len(a) else None for a in arrays], pa.binary()),
                    pa.array([keys.of(a) if len(a) else None for a in arrays], pa.list_(pa.int64())),
                ],
                names=["doc_id", "text_hash", "n_shingles", "class", "keys"],
            )
        # Workers live on for later jobs.
        give_back()

    text = docs[text_col].cast("string")
    rows = docs.select(docs[id_col].cast("bigint").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    return rows.mapInArrow(summarise, SETS_SCHEMA)


def links_in_tile(ids: np.ndarray, arrays: list[np.ndarray], per_hundred: int) -> list[tuple[int, int]]:
    """Links that connect all members of a tile which the full set of links would connect.

    Two arrays link if 100 * overlap >= ``per_hundred`` * union.
    """
    sizes = np.array([len(a) for a in arrays], dtype=np.int64)
    order = np.argsort(sizes, kind="stable")
    ids, sizes, arrays = ids[order], sizes[order], [arrays[i] for i in order]
    bits = 1 << min(15, max(6, int(4 * sizes[-1]).bit_length()))
    maps = np.zeros((len(arrays), bits // 64), dtype=np.uint64)
    for row, array in zip(maps, arrays):
        at = array & np.uint64(bits - 1)
        np.bitwise_or.at(row, (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
    group = np.arange(len(arrays))
    links = []
    for i in range(len(arrays)):
        # Larger members up to the size at which even full containment is too little.
        end = np.searchsorted(sizes, 100 * sizes[i] // per_hundred, side="right")
        others = np.arange(i + 1, end)
        others = others[group[others] != group[i]]
        if not len(others):
            continue
        most = np.minimum(
            sizes[i] - np.bitwise_count(maps[i] & ~maps[others]).sum(axis=1, dtype=np.int64),
            sizes[others] - np.bitwise_count(maps[others] & ~maps[i]).sum(axis=1, dtype=np.int64),
        )
        possible = 100 * most >= per_hundred * (sizes[i] + sizes[others] - most)
        for j in others[possible][np.argsort(-most[possible], kind="stable")]:
            if group[i] == group[j]:
                continue
            overlap = len(np.intersect1d(arrays[i], arrays[j], assume_unique=True))
            if 100 * overlap >= per_hundred * (sizes[i] + sizes[j] - overlap):
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def _neighbourhoods(classes: DataFrame) -> DataFrame:
    """``rep`` and ``family``: classes connected by shared keys; the others are left out."""
    keys = classes.select("rep", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("rep").alias("hub"), F.max("rep").alias("last")).where("hub < last")
    edges = keys.join(shared, "key").where("rep > hub").select("rep", "hub").distinct()
    return components(edges).select(F.col("node").alias("rep"), F.col("component").alias("family"))


def _tiles(members: DataFrame, per_hundred: int) -> DataFrame:
    """Rows (``rep``, ``tile``): every two members of a family that may link meet in a tile.

    A family that fits is one cell.  A larger one is cut into bands by size, such
    that linked members are in the same or in neighbouring bands, and bands into
    parts by hash.  A tile is a pair of cells.
    """
    ratio = math.log(100 / per_hundred)
    banded = members.withColumn("band", F.floor(F.ln("n_shingles") / ratio + 1e-9))
    families = members.groupBy("family").count().where(F.col("count") > CELL_CLASSES).select("family")
    whole = members.join(families, "family", "left_anti").select(
        "rep", F.struct("family", F.lit(0).cast("bigint").alias("x"), F.lit(0).cast("bigint").alias("y")).alias("tile")
    )
    large = banded.join(families, "family")
    parts = large.groupBy("family", "band").agg(F.ceil(F.count(F.lit(1)) / CELL_CLASSES).alias("parts"))
    wide = 1 << 31
    celled = large.join(parts, ["family", "band"]).withColumn(
        "cell", F.col("band") * wide + F.pmod(F.xxhash64("rep"), F.col("parts"))
    )
    near = parts.select(
        "family",
        F.col("band").alias("other"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"),
    )
    met = celled.join(near, "family").where(F.abs(F.col("band") - F.col("other")) <= 1)
    other = F.col("other") * wide + F.col("part")
    split = met.select(
        "rep", F.struct("family", F.least("cell", other).alias("x"), F.greatest("cell", other).alias("y")).alias("tile")
    )
    return whole.unionAll(split)


def near_copies(
    docs: DataFrame, words: int = 5, per_hundred: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` and ``text_hash`` (Spark's ``xxhash64``).

    Two documents link when their shingle sets overlap in at least
    ``per_hundred`` percent of their union; a component is what links connect,
    named by its smallest id.  Null, empty and wordless texts have no shingles
    and stand alone.  Rows that repeat an id count as that one document; a null
    id stands alone.  Other columns are ignored.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "shingle-sets")
    shingle_sets(docs, words, per_hundred / 100, id_col, text_col).write.parquet(path)
    sets = spark.read.schema(SETS_SCHEMA).parquet(path)
    known = sets.where("class is not null and doc_id is not null")
    classes = known.groupBy("class").agg(
        F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")
    )
    members = classes.select("rep", "n_shingles").join(_neighbourhoods(classes), "rep")
    tiles_path = fresh_dir(spark, "shingle-tiles")
    _tiles(members, per_hundred).write.parquet(tiles_path)
    tiles = spark.read.parquet(tiles_path)
    wanted = shared_filter(tiles.select("rep").distinct())
    rep = docs[id_col].cast("bigint")
    texts = docs.select(rep.alias("rep"), docs[text_col].cast("string").alias("text"), filter_place(rep).alias("at"))

    def hash_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            near = batch.filter(pa.array(test_positions(wanted.value, batch.column(2).to_numpy())))
            held = [shingles(t.as_py(), words).tobytes() for t in near.column(1)]
            yield pa.RecordBatch.from_arrays([near.column(0), pa.array(held, pa.binary())], names=["rep", "array"])
        give_back()

    arrays = texts.mapInArrow(hash_again, "rep bigint, array binary")

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.drop_duplicates("rep")
        held = [np.frombuffer(a, dtype=np.uint64) for a in tile["array"]]
        return pd.DataFrame(links_in_tile(tile["rep"].to_numpy(), held, per_hundred), columns=["a", "b"], dtype="int64")

    links = arrays.join(tiles.distinct(), "rep").groupBy("tile").applyInPandas(compare, LINKS_SCHEMA)
    # Written out, so that tiles are not compared and links not joined by two workers side by side.
    groups = components(stored(links, "shingle-links")).withColumnsRenamed({"node": "rep", "component": "group_id"})
    named = classes.select("class", "rep").join(groups, "rep", "left")
    return sets.join(named, "class", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "rep", "doc_id")).alias("component_id"),
        "text_hash",
    )


def drop_near_copies(
    docs: DataFrame, words: int = 5, per_hundred: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep one document of each component, the one with the smallest id; columns stay as they are.

    An id may come with several texts.  A copy goes by its id and text together,
    so the other texts of that id stay.
    """
    found = near_copies(docs, words, per_hundred, id_col, text_col)
    path = fresh_dir(docs.sparkSession, "near-copies")
    found.where("component_id < doc_id").select("doc_id", "text_hash").distinct().write.parquet(path)
    dropped = docs.sparkSession.read.schema("doc_id bigint, text_hash bigint").parquet(path)
    same = [docs[id_col].cast("bigint") == dropped["doc_id"], F.xxhash64(docs[text_col].cast("string")) == dropped["text_hash"]]
    return docs.join(dropped, same, "left_anti")


def corpus_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share at least 85 percent of their four-word shingles."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4, per_hundred=85).drop("text_hash")
