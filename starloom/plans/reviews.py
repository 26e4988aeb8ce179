"""Review text jobs: tokens, stop words, keyword flags and reviewer summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import text
from starloom.operators import reviews as review_ops
from starloom.plans import inputs
from starloom.sources import tables


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's lower-case tokens, cut at single white-space characters."""
    raw = tables.movie_review(spark, data_dir)
    return raw.select("review_id", text.tokenize(F.col("review_str")).alias("tokens"))


def remove_review_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens without English stop words, order and repeats kept."""
    raw = tables.movie_review(spark, data_dir)
    words = text.remove_stop_words(text.tokenize(F.col("review_str")))
    return raw.select("review_id", words.alias("words"))


def explode_review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per remaining token of every review (empty tokens included)."""
    raw = tables.movie_review(spark, data_dir)
    words = text.remove_stop_words(text.tokenize(F.col("review_str")))
    return raw.select("review_id", "user_id", F.explode(words).alias("word"))


def classify_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review flagged 1 or 0 by whether it holds the word ``good``."""
    return review_ops.classify_reviews(tables.movie_review(spark, data_dir))


def positive_reviews_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: accepted reviews, distinct review ids and positives.

    The distinct count is two aggregation levels: first per (user, review
    id), then per user.
    """
    r = inputs.accepted_reviews(spark, data_dir)
    per_review = r.groupBy("user_id", "review_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("positive_review").alias("pos")
    )
    return per_review.groupBy("user_id").agg(
        F.sum("n").cast("long").alias("reviews"),
        F.count("review_id").alias("distinct_reviews"),
        F.sum("pos").cast("long").alias("positives"),
    )


def conflicting_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids delivered with more than one distinct (user_id, text) pair.

    Texts are compared by their SHA-256 digest (NULL text stays NULL), so
    the shuffle moves 32-byte digests instead of review texts that can run
    to thousands of words.
    """
    raw = tables.movie_review(spark, data_dir).where(F.col("review_id").isNotNull())
    digest = F.unhex(F.sha2(F.col("review_str"), 256))
    variants = raw.groupBy("review_id", "user_id", digest.alias("text_digest")).agg(
        F.count(F.lit(1)).alias("n")
    )
    out = variants.groupBy("review_id").agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("variants")
    )
    return out.where(F.col("variants") > 1)


def approx_top_review_words(spark: SparkSession, data_dir: str, top: int = 50) -> DataFrame:
    """The ``top`` most frequent non-empty review words after stop-word removal.

    Counts are exact: a word count is a partial aggregation that combines
    repeats on every task before the shuffle, so even a word that makes up
    a large share of the text costs one row per task.  The ranking is a
    top-k (``orderBy`` + ``limit``), which Spark executes as a per-task
    top-k followed by a merge of those small lists.
    """
    raw = tables.movie_review(spark, data_dir)
    words = text.remove_stop_words(text.tokenize(F.col("review_str")))
    exploded = raw.select(F.explode(words).alias("word")).where(F.col("word") != "")
    counts = exploded.groupBy("word").agg(F.count(F.lit(1)).alias("est_count"))
    best = counts.orderBy(F.col("est_count").desc(), F.col("word").asc()).limit(top)
    from pyspark.sql import Window

    # The window runs over at most ``top`` rows.
    w = Window.orderBy(F.col("est_count").desc(), F.col("word").asc())
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"), "word", "est_count"
    )
