"""The daily refresh against a full build, however deliveries are split and ordered."""

import datetime as dt
import random

from pyspark.sql import functions as F

from conftest import assert_same_rows, spark_rows
from starloom.plans import refresh, warehouse
from starloom.sinks import tables as sink_tables
from starloom.sinks.runs import RunTables
from starloom.sources import tables

DAY = dt.date(2023, 1, 1)


def dealt_tables(spark, data_dir, parts):
    """The raw tables with landing files dealt at random: a review and its log seldom come together."""
    raw = [tables.read_table(spark, data_dir, n) for n in ("user_purchase", "movie_review", "log_reviews")]
    part = F.pmod(F.hash(*[F.col(raw[0].columns[0])]), F.lit(parts))
    dealt = [raw[0].withColumn("source_file", F.concat(F.lit("file-"), part.cast("string")))]
    for table in raw[1:]:
        part = F.pmod(F.hash(F.col(table.columns[0]), F.lit(7)), F.lit(parts))
        dealt.append(table.withColumn("source_file", F.concat(F.lit("file-"), part.cast("string"))))
    return dealt


def test_any_split_and_order_gives_the_full_build(spark, sf001):
    dealt = dealt_tables(spark, sf001, 3)
    full = sink_tables.fresh_database(spark, "full")
    warehouse.fact_movie_analytics(spark, sf001, DAY, full)
    expected = spark_rows(refresh.fact_values(spark, full))
    db = sink_tables.fresh_database(spark, "refreshed")
    order = [(t, p) for t in range(3) for p in range(3)]
    random.Random(8).shuffle(order)
    devices = {}
    for step in (order[:4], order[4:6], order[6:]):
        offered = [
            table.where(F.col("source_file").isin([f"file-{p}" for t, p in step if t == i] or [""]))
            for i, table in enumerate(dealt)
        ]
        refresh.refresh(spark, db, *offered, DAY, merge_after=2)
        now = {r.device: r.id_dim_devices for r in spark.table(f"{db}.dim_devices").collect()}
        assert devices.items() <= now.items() and len(set(now.values())) == len(now)
        devices = now
    assert_same_rows(spark_rows(refresh.fact_values(spark, db)), expected)

    # A broken run leaves rows behind that nobody lists as complete.
    broken = RunTables(spark, db)
    broken.add(refresh.SPEND[0], broken.sums(*refresh.SPEND))
    # Processed deliveries may come again.
    refresh.refresh(spark, db, *dealt, DAY)
    assert_same_rows(spark_rows(refresh.fact_values(spark, db)), expected)


def test_rejects_are_kept_and_empty_deliveries_are_fine(spark, odd):
    db = sink_tables.fresh_database(spark, "refreshed")
    raw = [tables.read_table(spark, odd, n) for n in ("user_purchase", "movie_review", "log_reviews")]
    assert refresh.refresh(spark, db, *(t.where("false") for t in raw), DAY).count() == 0
    refresh.refresh(spark, db, *raw, DAY)
    full = sink_tables.fresh_database(spark, "full")
    warehouse.fact_movie_analytics(spark, odd, DAY, full)
    assert_same_rows(spark_rows(refresh.fact_values(spark, db)), spark_rows(refresh.fact_values(spark, full)))
    missing = raw[1].where("review_id is null or user_id is null").count()
    assert spark.table(f"{db}.movie_review_rejects").count() == missing
