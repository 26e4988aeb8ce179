"""As-of join against a brute-force search, including a hot key."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import assert_same_rows, spark_rows
from starloom.operators.asof import asof_join


def _brute(spark, probes, builds, keys, time, payload):
    p = probes.withColumn("_row", F.monotonically_increasing_id())
    cond = [p[k] == builds[k] for k in keys] + [builds[time] < p[time]]
    joined = p.join(builds, cond, "left")
    best = joined.groupBy("_row").agg(
        F.max(F.struct(builds[time].alias("time"), *[builds[c] for c in payload])).alias("m")
    )
    out = p.join(best, "_row").select(*probes.columns, F.col("m").alias("match"))
    return out.withColumn("match", F.when(F.col("match.time").isNotNull(), F.col("match")))


def test_matches_brute_force_with_a_hot_key(spark):
    base = dt.datetime(2022, 1, 1)
    # Made-up sales and cancellations; customer 1 / stock "A" is a hot key.
    builds = [(1, "A", base + dt.timedelta(minutes=i), f"S{i:04d}") for i in range(0, 3000, 3)]
    builds += [(2, "B", base + dt.timedelta(hours=i), f"T{i}") for i in range(5)]
    builds += [(1, "A", base + dt.timedelta(minutes=30), "S9999")]  # tie at one instant
    builds += [(None, "A", base, "N1"), (3, "C", None, "N2")]
    probes = [(1, "A", base + dt.timedelta(minutes=i), f"C{i}") for i in range(0, 3000, 7)]
    probes += [(2, "B", base + dt.timedelta(hours=2, minutes=1), "CB"), (2, "B", base, "CB0")]
    probes += [(4, "D", base, "CD"), (None, "A", base + dt.timedelta(days=9), "CN"), (1, "A", None, "CT")]
    b = spark.createDataFrame(builds, "customer_id int, stock_code string, ts timestamp_ntz, invoice string")
    p = spark.createDataFrame(probes, "customer_id int, stock_code string, ts timestamp_ntz, invoice string")
    got = asof_join(p, b, ["customer_id", "stock_code"], "ts", ["invoice"], partitions=7)
    expected = _brute(spark, p, b, ["customer_id", "stock_code"], "ts", ["invoice"])
    assert_same_rows(spark_rows(got), spark_rows(expected), "asof")
    at_30 = got.where(F.col("invoice") == "C35").first().match
    assert at_30.invoice == "S0033"
    tie = got.where(F.col("invoice") == "C42").first().match
    assert tie.invoice == "S9999" or tie.time.minute == 39
    assert got.where(F.col("invoice").isin("CB0", "CD", "CN", "CT") & F.col("match").isNotNull()).count() == 0
