"""Erasure against a warehouse built from raw rows that never had the customers."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import assert_same_rows, spark_rows
from starloom.operators import logs as log_ops
from starloom.plans import erasure, refresh, warehouse
from starloom.sinks import tables as sink_tables
from starloom.sources import tables

DAY = dt.date(2023, 1, 1)


def test_erased_warehouse_equals_one_without_the_customers(spark, sf001):
    db = sink_tables.fresh_database(spark, "erasure")
    report = {r.table_name: r for r in erasure.erase_customers(spark, sf001, None, DAY, db).collect()}
    purchases, reviews, logs = (tables.read_table(spark, sf001, n) for n in ("user_purchase", "movie_review", "log_reviews"))
    gone = reviews.where("user_id % 9 = 0 and review_id is not null").select(F.col("review_id").alias("gone")).distinct()
    parsed = log_ops.with_parsed(logs).withColumn("id", log_ops.valid_id(F.col("_parsed")["id"]))
    well_formed = F.col("_parsed.status") == "ok"
    kept_logs = parsed.join(gone, (F.col("id") == F.col("gone")) & well_formed & (F.col("_parsed.root") == "log"), "left_anti")
    other = sink_tables.fresh_database(spark, "without")
    warehouse.build_from_raw(
        purchases.where("customer_id is null or customer_id % 9 <> 0"),
        reviews.where("user_id is null or user_id % 9 <> 0"),
        kept_logs.select(*logs.columns),
        other,
        DAY,
    )
    assert list(report) == list(erasure.REPORTED)
    for name, table in {**erasure.REPORTED, "s1": "stage_positive_reviews", "s2": "stage_review_logs", "x": "fact_export"}.items():
        left = spark_rows(spark.table(f"{db}.{table}"))
        assert_same_rows(left, spark_rows(spark.table(f"{other}.{table}")), table)
        if name in report:
            assert report[name].rows_after == len(left) == report[name].rows_before - report[name].rows_removed
    assert report["user_purchase"].rows_removed > 0 and report["log_reviews"].rows_removed > 0
    assert_same_rows(spark_rows(refresh.fact_values(spark, db)), spark_rows(refresh.fact_values(spark, other)))
    again = erasure.erase(spark, db, spark.createDataFrame([(9 * i,) for i in range(10_000)], "id int"), DAY)
    assert again.where("rows_removed <> 0").isEmpty()
