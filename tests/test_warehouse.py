"""Star schema: golden case, brute-force fact, dimensions and table modes."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import assert_same_rows, plan_text, spark_rows
from starloom import schemas
from starloom.operators import dimensions as dim_ops
from starloom.operators import fact as fact_ops
from starloom.operators import purchases as purchase_ops
from starloom.operators import reviews as review_ops
from starloom.plans import inputs, loading, warehouse
from starloom.sinks import tables as sink_tables

AS_OF = dt.date(2023, 1, 1)


def _golden(spark):
    # Made-up purchases, reviews and logs for the test.
    purchases = spark.createDataFrame(
        [
            (1, 2, Decimal("2.500")),
            (1, -1, Decimal("1.000")),
            (1, 3, Decimal("2.000")),
            (2, 1, Decimal("4.000")),
            (3, 1, Decimal("9.000")),
            (None, 1, Decimal("7.000")),
        ],
        "customer_id int, quantity int, unit_price decimal(8,3)",
    )
    raw_reviews = spark.createDataFrame(
        [
            (1, 10, "A GOOD film"),
            (1, 11, "It was good."),
            (1, 12, "not good good"),
            (2, 13, None),
            (2, 14, "good"),
            (4, 15, "good"),
        ],
        "user_id bigint, review_id bigint, review_str string",
    )
    logs = spark.createDataFrame(
        [
            (10, dt.date(2021, 12, 1), "Mobile"),
            (11, dt.date(2021, 3, 1), "Mobile"),
            (12, dt.date(2021, 6, 1), "Tablet"),
            (13, dt.date(2021, 11, 30), "Mobile"),
            (14, dt.date(2021, 11, 30), None),
            (15, dt.date(2021, 12, 1), "Tablet"),
        ],
        "log_id bigint, log_date date, device string",
    ).select(
        "log_id", "log_date", "device",
        F.lit("Linux").alias("os"), F.lit("Ohio").alias("location"), F.lit("Chrome").alias("browser"),
    )
    return purchases, review_ops.accepted_reviews(raw_reviews), logs


def test_golden_star_schema(spark):
    purchases, reviews, logs = _golden(spark)
    flags = {r.review_id: r.positive_review for r in reviews.collect()}
    assert flags == {10: 1, 11: 0, 12: 1, 13: 0, 14: 1, 15: 1}
    dims = {
        a: dim_ops.surrogate_ids(logs, a, idn) for a, _, idn in schemas.ATTRIBUTE_DIMENSIONS
    }
    assert sorted(spark_rows(dims["device"]), key=lambda r: r[0]) == [
        (1, None), (2, "Mobile"), (3, "Tablet")
    ]
    fact = fact_ops.fact_movie_analytics(
        purchases, reviews, logs, dim_ops.dim_date(logs), dims, AS_OF
    )
    got = [(r.customerid, r.id_dim_devices, r.amount_spent, r.review_score, r.review_count)
           for r in fact.collect()]
    assert sorted(got) == [
        (1, 2, Decimal("20.000"), 3, 6),
        (1, 3, Decimal("10.000"), 3, 3),
        (2, 2, Decimal("4.000"), 0, 1),
    ]


def _brute_force_fact(spark, data_dir):
    """Every purchase x review x log combination, then one aggregation."""
    p = inputs.accepted_purchases(spark, data_dir)
    r = inputs.accepted_reviews(spark, data_dir)
    lg = inputs.accepted_logs(spark, data_dir)
    dd = dim_ops.dim_date(lg)
    j = (
        p.join(r, p.customer_id == r.user_id)
        .join(lg, r.review_id == lg.log_id)
        .join(dd.select("log_date"), "log_date")
    )
    for a, _, idn in schemas.ATTRIBUTE_DIMENSIONS:
        j = j.join(dim_ops.surrogate_ids(lg, a, idn), a)
    return j.groupBy(
        F.col("customer_id").cast("long").alias("customerid"),
        "id_dim_devices", "id_dim_location", "id_dim_os", "id_dim_browser",
    ).agg(
        F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(38,3)").alias("amount_spent"),
        F.sum("positive_review").cast("long").alias("review_score"),
        F.count(F.lit(1)).alias("review_count"),
        F.lit(AS_OF).alias("insert_date"),
    )


def test_fact_equals_brute_force_join(spark, sf01):
    expected = spark_rows(_brute_force_fact(spark, sf01))
    got = spark_rows(warehouse.fact_query(spark, sf01, AS_OF))
    assert len(got) > 100
    assert_same_rows(got, expected, "fact")


def test_fact_equals_brute_force_join_odd(spark, odd):
    expected = spark_rows(_brute_force_fact(spark, odd))
    got = spark_rows(warehouse.fact_query(spark, odd, AS_OF))
    assert_same_rows(got, expected, "fact odd")


def test_fact_plan_has_no_cartesian_product(spark, sf01):
    plan = plan_text(warehouse.fact_query(spark, sf01))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_surrogate_ids_are_gap_free_in_code_point_order(spark):
    values = [None, "b", "B", " b", "é", "a", "a", None, "😀", "z", "Ω"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = sorted(spark_rows(dim_ops.surrogate_ids(df, "v", "id", partitions=3)), key=lambda r: r[0])
    distinct = sorted({v for v in values if v is not None})
    assert rows == [(1, None)] + [(i + 2, v) for i, v in enumerate(distinct)]


def test_dim_date_attributes(spark):
    logs = spark.createDataFrame(
        [(dt.date(2021, 4, 25),), (dt.date(2021, 12, 1),), (dt.date(2022, 2, 28),), (None,)],
        "log_date date",
    )
    got = sorted(spark_rows(dim_ops.dim_date(logs)))
    assert got == [
        (20210425, dt.date(2021, 4, 25), "Sunday", "April", "2021", "Spring"),
        (20211201, dt.date(2021, 12, 1), "Wednesday", "December", "2021", "Winter"),
        (20220228, dt.date(2022, 2, 28), "Monday", "February", "2022", "Winter"),
    ]


def test_dimensions_are_created_once(spark, sf001):
    db = sink_tables.fresh_database(spark, "t")
    first = spark_rows(warehouse.dim_devices(spark, sf001, database=db))
    # An existing table is returned as it is: a folder without any logs is not even read.
    again = spark_rows(warehouse.dim_devices(spark, f"{sf001}/missing", database=db))
    assert len(first) > 1 and sorted(first, key=repr) == sorted(again, key=repr)


def test_several_attributes_are_numbered_apart(spark):
    rows = [(None, "x"), ("b", "x"), ("a", "y"), ("c", None), ("b", "z")]
    dims = dim_ops.attribute_dimensions(
        spark.createDataFrame(rows, "os string, browser string"), [("os", "id_os"), ("browser", "id_browser")]
    )
    assert sorted(spark_rows(dims["os"])) == [(1, None), (2, "a"), (3, "b"), (4, "c")]
    assert sorted(spark_rows(dims["browser"])) == [(1, None), (2, "x"), (3, "y"), (4, "z")]


def test_copies_are_recorded_in_the_load_history(spark, sf001):
    db = sink_tables.fresh_database(spark, "t")
    copied = loading.copy_purchases_to_warehouse(spark, sf001, database=db).count()
    history = spark.table(f"{db}.load_history").select("table_name", "rows_copied")
    assert spark_rows(history) == [("user_purchase", copied)]


def test_build_warehouse_twice_gives_same_tables(spark, sf001):
    db = sink_tables.fresh_database(spark, "t")
    one = spark_rows(warehouse.build_warehouse(spark, sf001, AS_OF, database=db))
    two = spark_rows(warehouse.build_warehouse(spark, sf001, AS_OF, database=db))
    assert_same_rows(one, two, "rebuild")
    assert_same_rows(one, spark_rows(warehouse.fact_query(spark, sf001, AS_OF)), "export")
    assert spark.table(f"{db}.user_purchase").count() == purchase_ops.accepted_purchases(
        spark.read.parquet(f"{sf001}/user_purchase.parquet")
    ).count()


def test_create_once_keeps_first_run(spark, sf001):
    db = sink_tables.fresh_database(spark, "t")
    table = f"{db}.fact"
    p = inputs.accepted_purchases(spark, sf001)
    r = inputs.accepted_reviews(spark, sf001)
    lg = inputs.accepted_logs(spark, sf001)
    assert warehouse.fact_into_table(spark, p, r, lg, table, db, dt.date(2023, 1, 1))
    first = spark_rows(spark.table(table))
    assert not warehouse.fact_into_table(
        spark, p.limit(10), r.withColumn("positive_review", F.lit(1)), lg, table, db,
        dt.date(2023, 1, 2),
    )
    assert_same_rows(spark_rows(spark.table(table)), first, "create once")


def test_bucketed_build_gives_the_same_fact(spark, sf001):
    db = sink_tables.fresh_database(spark, "t")
    bucketed = spark_rows(warehouse.build_warehouse(spark, sf001, AS_OF, database=db, bucket_tables=True))
    assert_same_rows(bucketed, spark_rows(warehouse.fact_query(spark, sf001, AS_OF)), "bucketed")
    plan = plan_text(spark.table(f"{db}.log_reviews").groupBy("log_id").count(), "simple")
    assert "Exchange" not in plan
