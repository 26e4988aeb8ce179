"""File-stream jobs: exactly-once loading across a restart, running totals."""

import time

from pyspark.sql import functions as F

from conftest import assert_same_rows, spark_rows
from starloom.operators import logs as log_ops
from starloom.operators import purchases as purchase_ops
from starloom.plans import review_logs, sales
from starloom.sources import tables
from starloom.streaming import files as S


def _landing(spark, data_dir, table, root):
    df = tables.read_table(spark, data_dir, table)
    path = f"{root}/{table}"
    df.repartition("source_file").write.partitionBy("source_file").parquet(path)
    return path


def _finish(query):
    query.awaitTermination()
    assert query.exception() is None


def test_purchase_stream_survives_restart(spark, sf001, scratch):
    landing = _landing(spark, sf001, "user_purchase", scratch)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    # First run: stop after a few micro-batches of one file each.
    q = S.start_purchase_ingest(
        spark, landing, out, ck, max_files_per_trigger=1, available_now=False,
        processing_time="100 milliseconds",
    )
    deadline = time.time() + 60
    while time.time() < deadline and (q.lastProgress is None or q.lastProgress["batchId"] < 3):
        time.sleep(0.2)
    q.stop()
    partial = S.loaded_purchases(spark, out).count()
    # Restart from the same checkpoint and drain the rest.
    _finish(S.start_purchase_ingest(spark, landing, out, ck, max_files_per_trigger=25))
    raw = tables.user_purchase(spark, sf001)
    expected = purchase_ops.accepted_purchases(raw, keep_source_file=True)
    got = S.loaded_purchases(spark, out)
    assert 0 < partial < got.count()
    assert_same_rows(spark_rows(got), spark_rows(expected), "stream purchases")
    rejected = S.read_outcome(spark, out, S.REJECTED).count()
    assert rejected == purchase_ops.purchase_rejects(raw).count()
    # A third run finds nothing new.
    _finish(S.start_purchase_ingest(spark, landing, out, ck))
    assert S.loaded_purchases(spark, out).count() == got.count()


def test_review_and_log_streams(spark, odd, scratch):
    reviews = _landing(spark, odd, "movie_review", scratch)
    logs = _landing(spark, odd, "log_reviews", scratch)
    _finish(S.start_review_ingest(spark, reviews, f"{scratch}/r", f"{scratch}/rck", max_files_per_trigger=300))
    _finish(S.start_log_ingest(spark, logs, f"{scratch}/l", f"{scratch}/lck", max_files_per_trigger=300))
    from starloom.plans import inputs

    assert_same_rows(
        spark_rows(S.loaded_reviews(spark, f"{scratch}/r")),
        spark_rows(inputs.accepted_reviews(spark, odd, extra=("source_file",))),
        "reviews",
    )
    assert_same_rows(
        spark_rows(S.loaded_logs(spark, f"{scratch}/l")),
        spark_rows(inputs.accepted_logs(spark, odd, extra=("source_file", "landed_at"))),
        "logs",
    )
    from starloom.operators import reviews as review_ops

    counted = S.rejected_review_counts(spark, f"{scratch}/r").first().asDict()
    expected = {
        r.column_name: r.violations
        for r in review_ops.required_review_violations(tables.movie_review(spark, odd)).collect()
    }
    assert counted == expected
    quarantined = S.read_outcome(spark, f"{scratch}/l", S.REJECTED).count()
    assert quarantined == log_ops.log_rejects(tables.log_reviews(spark, odd)).count()


def test_many_small_deliveries_share_a_batch(spark, sf001, scratch):
    landing = _landing(spark, sf001, "movie_review", scratch)
    query = S.start_review_ingest(spark, landing, f"{scratch}/o", f"{scratch}/ck", max_bytes_per_trigger=1 << 30)
    _finish(query)
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 1
    raw = tables.movie_review(spark, sf001)
    assert S.loaded_reviews(spark, f"{scratch}/o").count() == raw.dropna(subset=["user_id", "review_id"]).count()


def test_device_counts_equal_batch_pairs(spark, odd, scratch):
    reviews = _landing(spark, odd, "movie_review", scratch)
    logs = _landing(spark, odd, "log_reviews", scratch)
    _finish(
        S.start_device_pair_counts(
            spark, reviews, logs, f"{scratch}/o", f"{scratch}/ck", max_files_per_trigger=150
        )
    )
    got = spark_rows(S.read_device_pair_counts(spark, f"{scratch}/o"))
    batch = review_logs.positive_rate_by_log_attribute(spark, odd).where(F.col("attribute") == "device")
    expected = spark_rows(batch.select("value", "reviews", "positives"))
    assert_same_rows(got, expected, "device counts")


def test_daily_net_spend_and_late_logs(spark, odd, scratch):
    landing = _landing(spark, odd, "user_purchase", scratch)
    stream = S.checked_purchases(S.landing_stream(spark, landing, "user_purchase", max_files_per_trigger=200))
    _finish(S.start_daily_net_spend(stream, f"{scratch}/d", f"{scratch}/dck"))
    got = spark_rows(S.read_daily_net_spend(spark, f"{scratch}/d"))
    p = purchase_ops.accepted_purchases(tables.user_purchase(spark, odd))
    expected = p.groupBy(F.to_date("invoice_date").alias("d")).agg(
        F.count(F.lit(1)),
        F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(38,3)"),
        F.countDistinct("customer_id"),
    )
    assert_same_rows(got, spark_rows(expected), "daily spend")

    logs = _landing(spark, odd, "log_reviews", scratch)
    stream = S.checked_log_stream(S.landing_stream(spark, logs, "log_reviews", max_files_per_trigger=200))
    _finish(S.start_epoch_tables(S.late_log_arrivals_stream(stream), f"{scratch}/g", f"{scratch}/gck"))
    got = spark_rows(S.read_late_log_arrivals(spark, f"{scratch}/g"))
    from starloom.plans import inputs

    acc = inputs.accepted_logs(spark, odd, extra=("landed_at",))
    delay = F.datediff(F.to_date("landed_at"), F.col("log_date"))
    expected = acc.groupBy(F.to_date("landed_at")).agg(
        F.count(F.lit(1)), F.count_if(delay > 7), F.max(delay)
    )
    assert_same_rows(got, spark_rows(expected), "late logs")
    assert sales  # the batch jobs share the validation used above


def test_csv_landing_files(spark, sf001, scratch):
    from starloom.sinks import files as sink_files

    raw = tables.user_purchase(spark, sf001).where(F.col("source_file").isin(
        [r.source_file for r in tables.user_purchase(spark, sf001).select("source_file").distinct().limit(3).collect()]
    ))
    landing = f"{scratch}/csv_landing"
    for i, f in enumerate(r.source_file for r in raw.select("source_file").distinct().collect()):
        sink_files.csv_export(raw.where(F.col("source_file") == f).drop("source_file").coalesce(1), f"{landing}/d{i}")
    _finish(S.start_purchase_ingest(spark, landing + "/*", f"{scratch}/o", f"{scratch}/ck", fmt="csv"))
    got = S.loaded_purchases(spark, f"{scratch}/o")
    expected = purchase_ops.accepted_purchases(raw)
    assert_same_rows(spark_rows(got.drop("source_file")), spark_rows(expected), "csv stream")
    assert got.where(~F.col("source_file").endswith(".csv")).count() == 0
    assert got.select("source_file").distinct().count() == 3


def test_device_counts_survive_restart(spark, sf001, scratch):
    reviews = _landing(spark, sf001, "movie_review", scratch)
    logs = _landing(spark, sf001, "log_reviews", scratch)
    out, ck = f"{scratch}/o", f"{scratch}/ck"
    q = S.start_device_pair_counts(
        spark, reviews, logs, out, ck, max_files_per_trigger=20, available_now=False,
        processing_time="100 milliseconds",
    )
    deadline = time.time() + 120
    while time.time() < deadline and (q.lastProgress is None or q.lastProgress["batchId"] < 2):
        time.sleep(0.2)
    q.stop()
    _finish(S.start_device_pair_counts(spark, reviews, logs, out, ck, max_files_per_trigger=500))
    got = spark_rows(S.read_device_pair_counts(spark, out))
    batch = review_logs.positive_rate_by_log_attribute(spark, sf001).where(F.col("attribute") == "device")
    assert_same_rows(got, spark_rows(batch.select("value", "reviews", "positives")), "after restart")


def test_running_totals_survive_restart(spark, sf001, scratch):
    landing = _landing(spark, sf001, "user_purchase", scratch)
    out, ck = f"{scratch}/d", f"{scratch}/dck"

    def start(**kw):
        stream = S.checked_purchases(
            S.landing_stream(spark, landing, "user_purchase", max_files_per_trigger=kw.pop("files"))
        )
        return S.start_daily_net_spend(stream, out, ck, **kw)

    q = start(files=20, available_now=False, processing_time="100 milliseconds")
    deadline = time.time() + 120
    while time.time() < deadline and (q.lastProgress is None or q.lastProgress["batchId"] < 2):
        time.sleep(0.2)
    q.stop()
    _finish(start(files=500))
    got = spark_rows(S.read_daily_net_spend(spark, out))
    p = purchase_ops.accepted_purchases(tables.user_purchase(spark, sf001))
    expected = p.groupBy(F.to_date("invoice_date")).agg(
        F.count(F.lit(1)),
        F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(38,3)"),
        F.countDistinct("customer_id"),
    )
    assert_same_rows(got, spark_rows(expected), "totals after restart")
