"""Round trips through CSV, bulk-load text, XML documents, JDBC and listings."""

import os

from pyspark.sql import functions as F

from conftest import assert_same_rows, spark_rows
from starloom import schemas
from starloom.operators import purchases as purchase_ops
from starloom.plans import inputs, loading, warehouse
from starloom.sinks import files as sink_files
from starloom.sinks import tables as sink_tables
from starloom.sources import tables


def _accepted(spark, data_dir):
    return purchase_ops.accepted_purchases(tables.user_purchase(spark, data_dir))


# Made-up rows with the characters that break naive CSV and text formats.
AWKWARD = [
    ("A1", "x\ty", 'say "hi", then\nleave\r\n', 1, "lead ", None),
    ("A2", "", "", None, "  both  ", "\\N"),
    ("A3", None, None, -5, "back\\slash\\n", "\r"),
    ("A4", "ü😀", "tab\tend\t", 0, '"', ","),
]
AWKWARD_SCHEMA = "a string, b string, c string, d int, e string, f string"


def test_bulk_text_escapes(spark, scratch):
    df = spark.createDataFrame([("a\\b\tc\nd\re", None)], "x string, y string")
    line = sink_files.bulk_text_lines(df).first().value
    assert line == "a\\\\b\\tc\\nd\\re\t\\N"


def test_purchase_round_trips_on_odd_data(spark, odd):
    expected = spark_rows(_accepted(spark, odd))
    for job in (
        loading.bulk_text_round_trip,
        loading.export_purchases_csv,
        loading.purchases_jdbc_round_trip,
    ):
        assert_same_rows(spark_rows(job(spark, odd)), expected, job.__name__)


def test_review_csv_round_trip_on_odd_data(spark, odd):
    raw = tables.movie_review(spark, odd)
    expected = spark_rows(
        raw.select(*[F.col(c).cast("string") for c in ("review_id", "user_id", "review_str", "source_file")])
    )
    assert_same_rows(spark_rows(loading.review_csv_round_trip(spark, odd)), expected, "reviews csv")


def test_log_xml_round_trip(spark, odd):
    expected = spark_rows(inputs.accepted_logs(spark, odd))
    assert_same_rows(spark_rows(loading.log_xml_file_scan(spark, odd)), expected, "xml")


def test_list_stage_files_matches_file_system(spark, sf001, scratch):
    prefix = f"{scratch}/stage"
    listed = {r.path.replace("file:", ""): r.length for r in warehouse.list_stage_files(spark, sf001, prefix).collect()}
    on_disk = {}
    for root, _, names in os.walk(prefix):
        for n in names:
            p = os.path.join(root, n)
            if not n.startswith(("_", ".")) and os.path.getsize(p) > 0:
                on_disk[p] = os.path.getsize(p)
    assert listed == on_disk and len(listed) >= 3
    tables = {os.path.relpath(p, prefix).split("/")[0] for p in listed}
    assert tables == {"positive_reviews", "review_logs", "review_log_rejects", "rated_logs"}


def test_loading_modes(spark, sf001):
    db = sink_tables.fresh_database(spark, "t")
    first = loading.ingest_user_purchases(spark, sf001, database=db).count()
    assert loading.ingest_user_purchases(spark, sf001, database=db).count() == first
    chart = loading.ingest_chart_data(spark, sf001, database=db).count()
    assert loading.ingest_chart_data(spark, sf001, database=db).count() == chart
    rejects = spark.table(f"{db}.user_purchase_rejects").count()
    assert first + rejects == tables.user_purchase(spark, sf001).count()
    n = loading.copy_table_append(spark, f"{db}.user_purchase", f"{db}.copy")
    assert n == first
    loading.copy_table_append(spark, f"{db}.user_purchase", f"{db}.copy")
    assert spark.table(f"{db}.copy").count() == 2 * first


def test_typed_table_rejects_overlong_text(spark):
    db = sink_tables.fresh_database(spark, "t")
    sink_tables.ensure_table(spark, f"{db}.p", schemas.PURCHASE_TABLE_DDL)
    bad = spark.createDataFrame(
        [("12345678901", None, None, None, None, None, None, None)], schemas.PURCHASE_TABLE
    )
    try:
        bad.write.insertInto(f"{db}.p")
        raised = False
    except Exception:
        raised = True
    assert raised


def test_stage_reviews_from_csv_equals_parquet(spark, odd, scratch):
    sink_files.csv_export(tables.movie_review(spark, odd), f"{scratch}/raw_reviews")
    from_csv = warehouse.stage_positive_reviews(
        spark, odd, raw_path=f"{scratch}/raw_reviews", raw_format="csv"
    )
    from_parquet = warehouse.stage_positive_reviews(spark, odd)
    assert_same_rows(spark_rows(from_csv), spark_rows(from_parquet), "stage from csv")


def test_reports_on_the_typed_table_equal_reports_on_raw_files(spark, odd):
    from starloom.plans import sales

    typed = loading.ingest_user_purchases(spark, odd)
    for name in ("customer_net_spend", "monthly_revenue_by_country", "customer_rfm", "product_pairs_in_invoices"):
        on_raw = getattr(sales, name)(spark, odd)
        on_typed = getattr(sales, f"{name}_from")(typed)
        assert_same_rows(spark_rows(on_typed), spark_rows(on_raw), name)
