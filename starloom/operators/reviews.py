"""Review classification: the positive flag and the warehouse review table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions import text
from starloom.operators.quality import enforce_required, required_violations


def classify_reviews(raw: DataFrame, word: str = text.POSITIVE_WORD) -> DataFrame:
    """Every review with ``positive_review`` 1 or 0; no row is dropped.

    The flag is 1 when the lower-cased text, cut at single white-space
    characters, has a token exactly equal to ``word``.  NULL, empty or blank
    text gives 0.  Stop-word removal never removes the keyword, so it is not
    evaluated here.
    """
    return raw.select(
        F.col("user_id"),
        text.positive_flag(F.col("review_str"), word).alias("positive_review"),
        F.col("review_id"),
    )


def positive_reviews(raw: DataFrame, word: str = text.POSITIVE_WORD) -> DataFrame:
    """Only the reviews that hold ``word``, each flagged ``positive_review = 1``."""
    return raw.where(text.holds_word(F.col("review_str"), word)).select(
        F.col("user_id"),
        F.lit(1).alias("positive_review"),
        F.col("review_id"),
    )


def accepted_reviews(raw: DataFrame, word: str = text.POSITIVE_WORD, extra=()) -> DataFrame:
    """Classified reviews with both required ids present (warehouse rows).

    ``extra`` names raw columns to carry along (for example ``source_file``).
    """
    present = enforce_required(raw, schemas.MOVIE_REVIEW_REQUIRED)
    return present.select(
        F.col("user_id"),
        text.positive_flag(F.col("review_str"), word).alias("positive_review"),
        F.col("review_id"),
        *[F.col(c) for c in extra],
    )


def required_review_violations(raw: DataFrame) -> DataFrame:
    """One row per required review column with its count of NULL rows."""
    counts = required_violations(raw, schemas.MOVIE_REVIEW_REQUIRED)
    return counts.select(F.lit("movie_review").alias("table_name"), "column_name", "violations")
