"""How far the sources of a language differ in the terms they use.

Counts of kept terms form one matrix per language, with a row for each source
and a column for each term.  Every source gives every term a price, which is a
smoothed share; all terms that a source lacks have the same price there.

The matrix is cut into tiles.  In each, a K-squared quadtree (K = 2) tells which
quadrants hold no count.  Two sources are compared by walking down both of their
parts of the tree at once: where both are empty, one multiplication gives the
difference over the whole quadrant, and only the other leaves are compared term
by term.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.ranks import number_within
from starloom.session import stored

#: Sources and terms in one tile of the matrix.
TILE_ROWS, TILE_COLUMNS = 256, 4096

LEAST_DOCUMENTS = 30
MOST_TERMS = 50

_SCALE = 1_000_000_000
_SMOOTHING = 5
_LEAF = 16
_HELD_TERMS = 200_000
_COUNTS = "lang string, source string, term string, count bigint, documents bigint"
#: Letters A-Z in lower case; all other ASCII characters but a-z separate terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def text_terms(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of ASCII letters and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of every term, and documents with it, per language and source.

    ``docs`` has ``text``, ``lang`` and ``source`` without nulls.  Each task adds
    up what it reads before anything is shuffled, and passes its sums on when it
    holds many.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def summed() -> Iterator[pa.RecordBatch]:
            for (lang, source), (counts, documents) in groups.items():
                size = len(counts)
                columns = [
                    pa.repeat(lang, size),
                    pa.repeat(source, size),
                    pa.array(counts.keys(), pa.binary()).cast(pa.string()),
                    pa.array(counts.values(), pa.int64()),
                    pa.array(map(documents.__getitem__, counts), pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "count", "documents"])
            groups.clear()

        added = 0
        for batch in batches:
            for row in zip(*batch.columns):
                text, lang, source = (value.as_py() for value in row)
                words = text_terms(text)
                counts, documents = groups.setdefault((lang, source), (Counter(), Counter()))
                before = len(counts)
                counts.update(words)
                documents.update(set(words))
                # A very long word counts for as much memory as it takes.
                added += len(counts) - before + len(text) // 1000
                if added > _HELD_TERMS:
                    yield from summed()
                    added = 0
        yield from summed()

    parts = docs.select("text", "lang", "source").mapInArrow(count, _COUNTS)
    return parts.groupBy("lang", "source", "term").agg(
        F.sum("count").alias("count"), F.sum("documents").alias("documents")
    )


def price(count: Column, size: Column, terms: Column) -> Column:
    """1 + floor(10^9 * (count + 5) / (size + 5 * terms)), exact for counts of any size."""
    raised = F.lit(_SCALE).cast("decimal(10,0)") * (count + _SMOOTHING).cast("decimal(20,0)")
    whole = F.greatest(size + _SMOOTHING * terms, F.lit(1)).cast("decimal(20,0)")
    return 1 + F.call_function("div", raised, whole)


class PriceTree:
    """Prices of some sources for a range of terms, with a quadtree of the quadrants that hold counts.

    ``levels[s][i, j]`` tells whether the quadrant of ``s`` rows and columns at
    place (i, j) holds a count.  There are ``side`` rows, a power of two, and a
    multiple of that many columns; those beyond the given ones hold nothing.
    """

    def __init__(self, side: int, columns: int, empty: np.ndarray, row: np.ndarray, column: np.ndarray, price: np.ndarray):
        self.side, self.columns = side, -(-columns // side) * side
        self.empty = np.zeros(side, dtype=np.int64)
        self.empty[: len(empty)] = empty
        self.prices = np.repeat(self.empty[:, None], self.columns, axis=1)
        self.prices[row, column] = price
        held = np.zeros(self.prices.shape, dtype=bool)
        held[row, column] = True
        size, step = _LEAF, _LEAF
        self.levels = {}
        while size <= side:
            held = held.reshape(held.shape[0] // step, step, held.shape[1] // step, step).any(axis=(1, 3))
            self.levels[size] = held
            size, step = 2 * size, 2


def price_differences(first: PriceTree, second: PriceTree, columns: int) -> np.ndarray:
    """Sums of |p - q| over ``columns`` terms, for every source of ``first`` with every one of ``second``.

    Within one tree, only pairs of a source and a later one are whole.
    """
    side = first.side
    gaps = np.abs(first.empty[:, None] - second.empty)
    # Columns that only fill up the trees are empty on both sides.
    sums = (columns - first.columns) * gaps
    nodes = [(side, 0, 0, k) for k in range(first.columns // side)]
    while nodes:
        size, i, j, k = nodes.pop()
        rows, others = slice(i * size, (i + 1) * size), slice(j * size, (j + 1) * size)
        if not (first.levels[size][i, k] or second.levels[size][j, k]):
            sums[rows, others] += size * gaps[rows, others]
        elif size == _LEAF:
            terms = slice(k * size, (k + 1) * size)
            apart = first.prices[rows, None, terms] - second.prices[None, others, terms]
            sums[rows, others] += np.abs(apart).sum(axis=2)
        else:
            quadrants = [(a, b) for a in (2 * i, 2 * i + 1) for b in (2 * j, 2 * j + 1) if first is not second or a <= b]
            nodes += [(size // 2, a, b, c) for a, b in quadrants for c in (2 * k, 2 * k + 1)]
    return sums


def _tile_differences(tile: pa.Table) -> pa.Table:
    """Compare the sources of a tile; rows without a column give a source's price for terms it lacks."""
    lang, x, y = (tile[name][0].as_py() for name in ("lang", "x", "y"))
    columns = tile["columns"][0].as_py()
    part, row, price = (tile[name].to_numpy() for name in ("part", "row", "price"))
    column = tile["column"].fill_null(-1).to_numpy()
    # Terms that many sources share come first, so that empty quadrants are large.
    place = np.empty(columns, dtype=np.int64)
    place[np.argsort(-np.bincount(column[column >= 0], minlength=columns), kind="stable")] = np.arange(columns)
    members = [np.sort(row[(column < 0) & (part == p)]) for p in (x, y)]
    side = _LEAF
    while side < max(map(len, members)):
        side *= 2
    trees = []
    for p, rows in zip((x, y), members if x < y else members[:1]):
        empty, held = (part == p) & (column < 0), (part == p) & (column >= 0)
        prices = price[empty][np.argsort(row[empty])]
        trees.append(PriceTree(side, columns, prices, np.searchsorted(rows, row[held]), place[column[held]], price[held]))
    sums = price_differences(trees[0], trees[-1], columns)[: len(members[0]), : len(members[1])]
    a, b = np.nonzero(members[0][:, None] < members[1])
    found = [pa.repeat(lang, len(a)), *map(pa.array, (members[0][a], members[1][b], sums[a, b]))]
    return pa.Table.from_arrays(found, schema=pa.schema([("lang", pa.string()), *((n, pa.int64()) for n in "abv")]))


def source_differences(sources: DataFrame, cells: DataFrame) -> DataFrame:
    """Sums of price differences between every two sources of a language: ``lang``, rows ``a`` < ``b``, ``value``.

    ``sources`` has ``lang``, ``row`` (from 0), ``rows``, ``terms`` (kept ones of
    the language) and ``empty_price``; ``cells`` has ``lang``, ``row``, ``rows``,
    ``terms``, ``column`` (from 0) and ``price``.  A tile compares two parts of
    the rows over one part of the columns, so no task gets a whole large matrix.
    """
    last_column = F.greatest(F.ceil(F.col("terms") / TILE_COLUMNS), F.lit(1)) - 1
    zero = F.lit(0).cast("bigint")
    empty = sources.select(
        "lang", "row", "rows", "terms", F.explode(F.sequence(zero, last_column)).alias("strip"),
        F.lit(None).cast("bigint").alias("column"), F.col("empty_price").alias("price"),
    )
    held = cells.select(
        "lang", "row", "rows", "terms", F.floor(F.col("column") / TILE_COLUMNS).alias("strip"),
        (F.col("column") % TILE_COLUMNS).alias("column"), "price",
    )
    own, other = F.floor(F.col("row") / TILE_ROWS), F.col("other")
    tiled = (
        empty.unionByName(held)
        .withColumn("other", F.explode(F.sequence(zero, F.floor((F.col("rows") - 1) / TILE_ROWS))))
        .select(
            "lang", "strip", F.least(own, other).alias("x"), F.greatest(own, other).alias("y"), own.alias("part"), "row", "column", "price",
            F.least(F.lit(TILE_COLUMNS), F.col("terms") - F.col("strip") * TILE_COLUMNS).cast("bigint").alias("columns"),
        )
    )
    parts = tiled.groupBy("lang", "strip", "x", "y").applyInArrow(_tile_differences, "lang string, a bigint, b bigint, v bigint")
    return parts.groupBy("lang", "a", "b").agg(F.sum("v").alias("value"))


def source_divergence(
    docs: DataFrame,
    least_documents: int = LEAST_DOCUMENTS,
    most_terms: int = MOST_TERMS,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Compare each source of a language with every other one, and with the whole language.

    Null texts, languages and sources count as empty text.  A language keeps the
    terms found in at least ``least_documents`` of its documents; repeated rows
    count each time.  Rows of part ``pair`` have another source as ``item`` and as
    ``value`` the sum of all price differences, 0 if the language keeps no terms.
    Rows of part ``term`` have a term that the source uses more than its language
    does, and by how much; only the first ``most_terms`` are given.  ``rank``
    starts at 1 for the largest value of a source and part; ties go by item.
    Other columns are ignored.
    """
    named = {"text": text_col, "lang": lang_col, "source": source_col}
    docs = docs.select(*(F.coalesce(docs[c].cast("string"), F.lit("")).alias(name) for name, c in named.items()))
    counts = stored(term_counts(docs), "term-counts")
    kept = (
        counts.groupBy("lang", "term")
        .agg(F.sum("count").alias("total"), F.sum("documents").alias("documents"))
        .where(F.col("documents") >= least_documents)
    )
    kept = stored(number_within(kept.select("lang", "term", "total"), "lang", ["term"], "column"), "kept-terms")
    languages = kept.groupBy("lang").agg(F.sum("total").alias("lang_size"), F.count(F.lit(1)).alias("terms"))
    used = stored(counts.join(kept, ["lang", "term"]).drop("documents"), "used-terms")
    sources = number_within(docs.select("lang", "source").distinct(), "lang", ["source"], "row")
    sources = (
        sources.join(used.groupBy("lang", "source").agg(F.sum("count").alias("size")), ["lang", "source"], "left")
        .join(languages, "lang", "left")
        .join(sources.groupBy("lang").agg(F.count(F.lit(1)).alias("rows")), "lang")
        .na.fill(0, ["size", "terms", "lang_size"])
        .withColumn("empty_price", price(F.lit(0), F.col("size"), F.col("terms")))
    )
    sources = stored(sources, "sources")
    cells = used.join(sources, ["lang", "source"]).withColumn("price", price(F.col("count"), F.col("size"), F.col("terms")))

    halves = source_differences(sources, cells)
    sides = F.explode(F.array(F.struct(F.col("a").alias("row"), "b"), F.struct(F.col("b").alias("row"), F.col("a").alias("b"))))
    pairs = halves.select("lang", "value", sides.alias("side")).select("lang", "value", "side.row", F.col("side.b").alias("other"))
    names = sources.select("lang", "row", "source")
    others = sources.select("lang", F.col("row").alias("other"), F.col("source").alias("item"))
    pairs = pairs.join(names, ["lang", "row"]).join(others, ["lang", "other"]).select("lang", "source", "item", "value")

    more = F.col("price") - price(F.col("total"), F.col("lang_size"), F.col("terms"))
    terms = cells.select("lang", "source", F.col("term").alias("item"), more.alias("value")).where("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair"))
    top = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_terms)
    return ranked.unionByName(top.withColumn("part", F.lit("term"))).select("lang", "source", "part", "item", "value", "rank")


def corpus_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
