"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its hashed byte n-grams, followed by
a linear softmax layer.  Both are trained together by stochastic gradient
descent in numpy on a bounded sample of labelled documents.  Scores are
calibrated on labelled documents that training did not see, so that a score of
0.5 means "right every other time"; lower ones are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.workers import forget_encoders

BUCKET_BITS = 13
BUCKETS = 1 << BUCKET_BITS
UNKNOWN = "und"

#: Labelled documents used per language, and the number of languages (the most
#: frequent ones).  Together they bound what the driver receives: at most 32 KB
#: for each sampled document.
SAMPLE_PER_LANGUAGE = 600
MOST_LANGUAGES = 200

_CHUNK = 1 << 20
#: Odd multipliers that spread n-grams of two, three and four bytes over the buckets.
_SPREAD = np.array([2654435761, 2246822519, 3266489917], dtype=np.uint32)


def subword_counts(text: str) -> np.ndarray:
    """How often the byte n-grams (two to four bytes) of a text fall into each bucket."""
    data = np.frombuffer(text.encode().lower(), dtype=np.uint8)
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for at in range(0, len(data), _CHUNK):
        # Chunks overlap by three bytes, so that each n-gram is counted once.
        gram = data[at : at + _CHUNK + 3].astype(np.uint32)
        begins = min(_CHUNK, len(data) - at)
        key = gram
        for n, spread in zip((2, 3, 4), _SPREAD):
            if len(gram) < n:
                break
            key = (key[:-1] << np.uint32(8)) | gram[n - 1 :]
            hashed = (key[:begins] * spread) >> np.uint32(32 - BUCKET_BITS)
            counts += np.bincount(hashed, minlength=BUCKETS)
    return counts


def has_letter(text: str | None) -> bool:
    """Whether any character is a letter; number signs such as ½ are none."""
    return bool(text) and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Logits per bucket (embeddings times the output layer) and the calibration."""

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """One row per row of subword counts."""
        total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
        return _softmax(((counts / total) @ self.logits + self.bias) * self.sharpness)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its calibrated probability; ``und``, 0 without letters."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        found = self.probabilities(subword_counts(text)[None])[0]
        best = int(found.argmax())
        return self.languages[best], float(found[best])


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def train(
    counts: np.ndarray, labels: list[str], width: int = 16, epochs: int = 12, rate: float = 20.0, seed: int = 7
) -> LanguageModel:
    """Train on subword counts; every fifth document is kept back for calibration."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
    random = np.random.default_rng(seed)
    target = np.array([languages.index(x) for x in labels])
    bags = (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)
    order = random.permutation(len(target))
    kept_back = order[::5] if len(order) >= 50 else order
    learned = np.setdiff1d(order, kept_back) if len(order) >= 50 else order
    embeddings = random.normal(0, 1 / width, (BUCKETS, width)).astype(np.float32)
    output = random.normal(0, 1 / width, (width, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        random.shuffle(learned)
        for at in range(0, len(learned), 16):
            rows = learned[at : at + 16]
            bag = bags[rows]
            hidden = bag @ embeddings
            error = _softmax(hidden @ output + bias)
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            back = error @ output.T
            output -= 0.05 * step * (hidden.T @ error)
            bias -= 0.01 * step * error.sum(axis=0)
            embeddings -= step * (bag.T @ back)
    model = LanguageModel(languages, (embeddings @ output).astype(np.float64), bias.astype(np.float64))
    model.sharpness = _calibrate(model, counts[kept_back], target[kept_back])
    return model


def _calibrate(model: LanguageModel, counts: np.ndarray, target: np.ndarray) -> float:
    """The sharpness of the softmax that makes unseen labels likeliest."""

    def loss(sharpness: float) -> float:
        model.sharpness = sharpness
        likelihood = model.probabilities(counts)[np.arange(len(target)), target]
        return -np.log(np.maximum(likelihood, 1e-6)).mean()

    return min(np.geomspace(0.25, 16, 25), key=loss)


def held_out(doc_id: Column) -> Column:
    """Documents that take no part in training: a fixed third, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_languages(
    docs: DataFrame,
    per_language: int = SAMPLE_PER_LANGUAGE,
    most_languages: int = MOST_LANGUAGES,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train on a bounded sample of the labelled documents that are not held out.

    The sample takes, for each language, the documents whose ids have the
    smallest hashes.  Only ids and labels are read to choose it.  Documents
    without a label, text or letter teach nothing.
    """
    labelled = docs.where(docs[lang_col].isNotNull() & docs[text_col].isNotNull() & ~held_out(docs[id_col]))
    labelled = labelled.select(
        labelled[id_col].alias("doc_id"), labelled[lang_col].alias("lang"), labelled[text_col].alias("text")
    )
    frequent = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages)
    languages = [row["lang"] for row in frequent.collect()]
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labelled.where(F.col("lang").isin(languages))
        .select("lang", "doc_id")
        .withColumn("_place", F.row_number().over(by_hash))
        .where(F.col("_place") <= per_language)
        .select("doc_id")
        .distinct()
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                if has_letter(text.as_py()):
                    counts = subword_counts(text.as_py())
                    used = np.flatnonzero(counts)
                    share = (counts[used] / counts.sum()).astype(np.float32)
                    yield pa.RecordBatch.from_pydict(
                        {"lang": [lang.as_py()], "used": [used.astype("<u2").tobytes()], "share": [share.tobytes()]}
                    )

    # At most per_language * most_languages ids are broadcast.
    sampled = labelled.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text")
    rows = sampled.mapInArrow(features, "lang string, used binary, share binary").collect()
    counts = np.zeros((len(rows), BUCKETS), dtype=np.float32)
    for i, row in enumerate(rows):
        counts[i, np.frombuffer(row["used"], "<u2")] = np.frombuffer(row["share"], np.float32)
    return train(counts, [row["lang"] for row in rows])


def language_of(text: Column, model: LanguageModel) -> Column:
    """Predict from the whole text: a struct of ``lang`` and ``score``."""

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        forget_encoders()
        # Texts become Python strings one at a time, not a whole batch at once.
        found = [model.predict(t.as_py()) for t in texts]
        pa.default_memory_pool().release_unused()
        columns = [pa.array([lang for lang, _ in found], pa.string()), pa.array([float(x) for _, x in found], pa.float64())]
        return pa.StructArray.from_arrays(columns, names=["lang", "score"])

    return predict(text.cast("string"))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: predicted language, score from 0 to 1, and whether it was held out.

    The language is ``und`` with score 0 if the text is null, empty or has no
    letter.  Labels and other columns are not looked at.
    """
    found = docs.select(docs[id_col].alias("doc_id"), language_of(docs[text_col], model).alias("found"))
    return found.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score"
    )


def keep_identified(docs: DataFrame, model: LanguageModel, least_score: float = 0.5, text_col: str = "text") -> DataFrame:
    """Documents whose language is known with at least ``least_score``; columns stay as they are."""
    found = language_of(docs[text_col], model)
    return docs.where((found["lang"] != UNKNOWN) & (found["score"] >= least_score))


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents, by a model trained on some of their labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return identify_languages(docs, fit_languages(docs))
