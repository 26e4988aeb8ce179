"""The validated views of the raw inputs that every analysis starts from.

* accepted purchases: lines the typed operational load accepts;
* accepted reviews: every review with both ids present, flagged 0/1;
* accepted logs: well-formed ``log`` records with a valid id and date;
* accepted chart rows: chart lines whose texts fit the table's limits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import chart as chart_ops
from starloom.operators import logs as log_ops
from starloom.operators import purchases as purchase_ops
from starloom.operators import reviews as review_ops
from starloom.sources import tables


def accepted_purchases(spark: SparkSession, data_dir: str, keep_source_file=False) -> DataFrame:
    return purchase_ops.accepted_purchases(
        tables.user_purchase(spark, data_dir), keep_source_file=keep_source_file
    )


def accepted_reviews(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    return review_ops.accepted_reviews(tables.movie_review(spark, data_dir), extra=extra)


def accepted_logs(
    spark: SparkSession, data_dir: str, extra=(), date_format=log_ops.DEFAULT_DATE_FORMAT
) -> DataFrame:
    return log_ops.accepted_logs(tables.log_reviews(spark, data_dir), date_format, extra=extra)


def accepted_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return chart_ops.accepted_chart_rows(tables.chart_data(spark, data_dir))
