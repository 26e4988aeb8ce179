"""Toxicity scores from dense features of a text.

A lexicon of words and word beginnings that toxic documents use much more than
others is learned from labelled documents.  Each text gives densities of lexicon
words, their closeness to second-person words, and rates of capitals,
punctuation and obfuscated spellings.  Gradient-boosted trees turn these into a
margin, and isotonic regression turns the margin into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.boosting import BoostedTrees, fit_isotonic, fit_trees
from starloom.session import stored

#: Labelled documents that the classifier is fitted on.
MOST_LABELLED = 40_000
#: Words and word beginnings in the lexicon at most, the clearest ones.
MOST_ENTRIES = 20_000

#: Parts of the labelled documents; features of each come from a lexicon learned on the others.
_FOLDS = 4
_STEMS = (4, 5, 6)
_NEAR = 5
_KNOWN_WORDS = 300_000
#: How far the word's log-odds must lie above zero, in standard errors.
_CLEAR = 3.0

#: Words that address the reader: English, German, French, Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch euer tu toi te ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros".encode().split()
)
#: Letters that digits and signs stand for in obfuscated words.
_PLAIN_LETTERS = bytes.maketrans(b"013457@$!", b"oieastasi")
_SIGNS = b"@$*!"
_KEPT = bytes(b if b > 127 or chr(b).isalnum() or b in _SIGNS else 32 for b in range(256))
_CAPITALS, _SHOUTS, _MARKS = ascii_uppercase.encode(), b"!?", punctuation.encode()

N_FEATURES = 13


def words_of(text: str) -> list[bytes]:
    """Lower-case words; signs that may stand for letters belong to them."""
    return text.lower().encode().translate(_KEPT).split()


def entries_of(word: bytes) -> list[bytes]:
    """A word and its beginnings, as the lexicon lists them."""
    return [word, *(word[:n] + b"-" for n in _STEMS if len(word) > n)]


class Lexicon(dict):
    """Codes of words: 1 for second person, 2 for letters mixed with digits or signs, 4 * n for entry n.

    Words are looked up once and then remembered, as long as there is room.
    """

    def __init__(self, weights: dict[bytes, float]):
        super().__init__()
        self.entries = {entry: n for n, entry in enumerate(weights, 1)}
        self.weights = np.array([0.0, *weights.values()])

    def __reduce__(self):
        return Lexicon, (dict(zip(self.entries, self.weights[1:].tolist())),)

    def _entry(self, word: bytes) -> int:
        return max((self.entries.get(e, 0) for e in entries_of(word)), key=self.weights.__getitem__)

    def __missing__(self, word: bytes) -> int:
        plain = word.strip(_SIGNS)
        mixed = not plain.isalpha() and plain.isascii() and any(97 <= c <= 122 for c in plain)
        entry = self._entry(plain) or (mixed and self._entry(plain.translate(_PLAIN_LETTERS, b"*")))
        code = 4 * entry + 2 * mixed + (plain in SECOND_PERSON)
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        if len(word) <= 64:
            self[word] = code
        return code


def text_features(text: str | None, lexicon: Lexicon) -> list[float]:
    """The features of a whole text; all are 0 for a null or empty one."""
    words = words_of(text or "")
    if not words:
        return [0.0] * N_FEATURES
    codes = np.fromiter(map(lexicon.__getitem__, words), np.int64, len(words))
    data, n = text.encode(), len(words)

    def rate(signs: bytes) -> float:
        return 1 - len(data.translate(None, signs)) / len(data)

    hits = np.flatnonzero(codes > 3)
    addressed = np.flatnonzero(codes & 1)
    weights = lexicon.weights[codes[hits] >> 2]
    near = 0
    if len(hits) and len(addressed):
        after = np.searchsorted(addressed, hits)
        distance = np.minimum(
            np.abs(addressed[np.minimum(after, len(addressed) - 1)] - hits), np.abs(addressed[np.maximum(after - 1, 0)] - hits)
        )
        near = int((distance <= _NEAR).sum())
    mixed = codes & 2 > 0
    return [
        float(weights.max(initial=0)), float(weights.sum()), float(weights.sum()) / n, len(hits) / n, math.log1p(len(hits)),
        near / n, math.log1p(near), len(addressed) / n, rate(_CAPITALS), rate(_SHOUTS), rate(_MARKS),
        float(mixed.mean()), float(mixed[hits].sum()) / n,
    ]


def learn_weights(counts: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Log-odds of entries in toxic documents, 0 where unclear.

    ``counts`` has the documents with each entry, in columns for label 0 and 1;
    ``documents`` has the totals.
    """
    odds = np.log((counts + 0.5) / (documents + 1))
    weight = odds[:, 1] - odds[:, 0]
    error = np.sqrt((1 / (counts + 0.5)).sum(axis=1))
    return np.where((counts[:, 1] >= 3) & (weight > _CLEAR * error), weight, 0.0)


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    trees: BoostedTrees
    margins: np.ndarray
    shares: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Calibrated probabilities; a hundredth comes from the margin itself, which keeps texts of a step in order."""
        margins = self.trees.margins(features)
        steps = np.interp(margins, self.margins, self.shares)
        return np.clip(0.99 * steps + 0.01 / (1 + np.exp(-margins)), 0, 1)


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned: a fixed fifth, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``text``, ``label`` and ``fold`` of at most ``most`` labels, those whose ids have the smallest hashes."""
    usable = labels.where(labels["doc_id"].isNotNull() & ~held_out(labels["doc_id"]) & labels["toxic"].isin(0, 1))
    chosen = (
        usable.select(F.col("doc_id").alias("labelled"), F.col("toxic").alias("label"))
        .orderBy(F.xxhash64("labelled"), "labelled", "label")
        .limit(most)
        .groupBy("labelled")
        .agg(F.max("label").alias("label"))
    )
    # Copies of a text share a fold, so that none is judged by what another one taught.
    fold = F.pmod(F.xxhash64("text"), F.lit(_FOLDS)).cast("int").alias("fold")
    joined = docs.join(F.broadcast(chosen), docs["doc_id"] == F.col("labelled"))
    return joined.select("text", F.col("label").cast("int").alias("label"), fold)


def _entry_counts(texts: DataFrame) -> tuple[list[bytes], np.ndarray]:
    """Entries that may be clear, and the documents with them by fold and label."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = [Counter() for _ in range(2 * _FOLDS)]
        for batch in batches:
            for text, label, fold in zip(*(column.to_pylist() for column in batch.columns)):
                words = {w.strip(_SIGNS) for w in words_of(text or "") if len(w) <= 64}
                groups[2 * fold + label].update({e for w in words if w for e in entries_of(w)})
        for at, counts in enumerate(groups):
            columns = [pa.array(counts.keys(), pa.binary()), pa.repeat(at, len(counts)).cast(pa.int32()), pa.array(counts.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["entry", "at", "n"])

    columns = [F.sum(F.when(F.col("at") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(2 * _FOLDS)]
    toxic, clean = (sum(F.col(f"n{i}") for i in range(label, 2 * _FOLDS, 2)) for label in (1, 0))
    rows = (
        texts.mapInArrow(count, "entry binary, at int, n bigint")
        .groupBy("entry")
        .agg(*columns)
        .where((toxic >= 3) & (toxic > clean))
        .orderBy((toxic - clean).desc(), "entry")
        .limit(MOST_ENTRIES)
        .collect()
    )
    counts = np.array([row[1:] for row in rows], dtype=np.float64).reshape(len(rows), _FOLDS, 2)
    return [bytes(row["entry"]) for row in rows], counts


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED, text_col: str = "text", id_col: str = "doc_id") -> ToxicityModel:
    """Learn from labelled documents that are not held out.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows with anything else are
    left out; of differing labels of an id, 1 counts).  At most ``most_labelled``
    labels are used.  Without any label, every score is 0.5.
    """
    docs = docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("string").alias("text"))
    texts = stored(labelled_texts(docs, labels, most_labelled), "labelled-texts")
    documents = np.zeros((_FOLDS, 2))
    for row in texts.groupBy("fold", "label").count().collect():
        documents[row["fold"], row["label"]] = row["count"]
    entries, counts = _entry_counts(texts)

    def lexicon(folds: list[int]) -> Lexicon:
        weights = learn_weights(counts[:, folds].sum(axis=1), documents[folds].sum(axis=0))
        return Lexicon({entries[i]: float(weights[i]) for i in np.flatnonzero(weights)})

    others = [lexicon([f for f in range(_FOLDS) if f != fold]) for fold in range(_FOLDS)]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(t.as_py(), others[f.as_py()]) for t, f in zip(batch.column(0), batch.column(2))]
            columns = [batch.column(1), batch.column(2), pa.array(rows, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["label", "fold", "features"])

    found = texts.mapInArrow(describe, "label int, fold int, features array<double>").toArrow()
    label, fold = found["label"].to_numpy().astype(float), found["fold"].to_numpy()
    features = np.array(found["features"].to_pylist(), dtype=np.float64).reshape(-1, N_FEATURES)
    order = np.lexsort([*features.T, label])
    label, fold, features = label[order], fold[order], features[order]
    margins = np.zeros(len(label))
    for f in range(_FOLDS):
        margins[fold == f] = fit_trees(features[fold != f], label[fold != f]).margins(features[fold == f])
    places, shares = fit_isotonic(margins, label) if len(label) else (np.zeros(1), np.full(1, 0.5))
    return ToxicityModel(lexicon(list(range(_FOLDS))), fit_trees(features, label), places, shares)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The chance that a text is toxic, from 0 to 1."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features = [text_features(t.as_py(), model.lexicon) for t in texts]
        return pa.array(model.scores(np.array(features, dtype=np.float64).reshape(-1, N_FEATURES)))

    return score(text.cast("string"))


def score_documents(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``held_out``, ``score``, and ``predicted`` 1 for a score of at least 0.5.

    Scores come from the text alone; null counts as empty.  Other columns are not
    looked at.
    """
    scored = docs.select(docs[id_col].alias("doc_id"), toxicity(docs[text_col], model).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def corpus_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, by a model fitted on some of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_documents(docs, fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
