"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes the session, the documents that
the step before kept, and the folder of the input tables.  All but the last
return documents with unchanged columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.exact_copies import drop_exact_copies
from starloom.llm.languages import fit_languages, keep_identified
from starloom.llm.packing import pack_documents, packed_sequences
from starloom.llm.shingle_join import drop_near_copies
from starloom.llm.tokens import default_vocabulary
from starloom.session import fresh_dir


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; texts without letters go."""
    return keep_identified(docs, fit_languages(docs))


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every text."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of similar texts."""
    return drop_near_copies(docs, words=5, per_hundred=80)


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of at most 4096 ids, with the documents in them."""
    vocabulary = default_vocabulary("word_bpe_49k.json")
    return packed_sequences(pack_documents(docs, vocabulary, capacity=4096, end_id=1, with_ids=True))


STAGES = [
    ("language", known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each reads what the one before has written."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"stage-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
