"""Columnar inputs: one Parquet dataset per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom import schemas

RAW_SCHEMAS = {
    "user_purchase": schemas.RAW_USER_PURCHASE,
    "movie_review": schemas.RAW_MOVIE_REVIEW,
    "log_reviews": schemas.RAW_LOG_REVIEWS,
    "chart_data": schemas.RAW_CHART_DATA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    The raw inputs are read with their declared schema, so a file whose
    columns drift fails fast instead of being silently re-inferred, and
    only the columns a plan uses are decoded (Parquet column pruning).
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = RAW_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def user_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_purchase")


def movie_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_review")


def log_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_reviews")


def chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chart_data")
