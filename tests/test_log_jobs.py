"""Log-based jobs against brute force: explicit review-log pairs in DuckDB."""

import datetime as dt
import xml.etree.ElementTree as ET

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, spark_rows
from starloom.operators import logs as log_ops
from starloom.plans import inputs, review_logs, warehouse
from starloom.sources import tables


def _second_opinion(text):
    """Acceptance by the ElementTree parser, written independently of the library."""
    if text is None or text.strip(" \t\r\n") == "":
        return "empty"
    body = text.strip(" \t\r\n")
    if body.startswith("<?") or body.startswith("<!"):
        return "malformed"
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return "malformed"
    if root.tag != "log":
        return "wrong_root"
    rid = root.get("id")
    if rid is None or not rid.lstrip("-").isdigit() or not rid.lstrip("-").isascii():
        return "bad_id"
    if not (-(2**63) <= int(rid) < 2**63):
        return "bad_id"
    d = root.get("date")
    try:
        ok = d is not None and len(d) == 10 and dt.date.fromisoformat(d).isoformat() == d
    except ValueError:
        ok = False
    return None if ok else "bad_date"


def test_acceptance_agrees_with_a_second_parser(spark, odd):
    raw = tables.log_reviews(spark, odd)
    rows = log_ops.checked_logs(raw).select("xml", "reason").collect()
    disagreements = [(r.xml, r.reason) for r in rows if _second_opinion(r.xml) != r.reason]
    assert disagreements == []


@pytest.fixture(scope="module")
def duck(spark, request):
    """DuckDB over the accepted reviews and logs of the odd tables."""
    odd = request.getfixturevalue("odd")
    con = duckdb.connect()
    reviews = inputs.accepted_reviews(spark, odd).toPandas()
    logs = inputs.accepted_logs(spark, odd, extra=("rating",)).withColumn(
        "rating_value", log_ops.rating_value(F.col("rating"))
    ).toPandas()
    con.register("r", reviews)
    con.register("l", logs)
    con.execute("CREATE VIEW pairs AS SELECT * FROM r JOIN l ON r.review_id = l.log_id")
    return odd, con


def _check(spark, duck, job, sql):
    odd, con = duck
    assert_same_rows(spark_rows(job(spark, odd)), con.execute(sql).fetchall(), job.__name__)


def test_positive_rate_by_log_attribute(spark, duck):
    sql = " UNION ALL ".join(
        f"SELECT '{a}', {a}, count(*), sum(positive_review), sum(positive_review) / count(*) FROM pairs GROUP BY {a}"
        for a in ("device", "os", "location", "browser")
    )
    _check(spark, duck, review_logs.positive_rate_by_log_attribute, sql)


def test_positive_rate_by_season(spark, duck):
    sql = """SELECT year(log_date), CASE WHEN month(log_date) IN (12, 1, 2) THEN 'Winter'
                 WHEN month(log_date) IN (3, 4, 5) THEN 'Spring' WHEN month(log_date) IN (6, 7, 8) THEN 'Summer'
                 ELSE 'Fall' END AS s, count(*), sum(positive_review), sum(positive_review) / count(*)
             FROM pairs GROUP BY ALL"""
    _check(spark, duck, review_logs.positive_rate_by_season, sql)


def test_rating_distribution_by_device(spark, duck):
    _check(spark, duck, review_logs.rating_distribution_by_device,
           "SELECT device, rating_value, count(*) FROM l GROUP BY ALL")


def test_rating_vs_positive_flag(spark, duck):
    _check(spark, duck, review_logs.rating_vs_positive_flag,
           "SELECT rating_value, positive_review, count(*) FROM pairs GROUP BY ALL")


def test_daily_review_volume(spark, duck):
    sql = """SELECT l.log_date, (SELECT count(*) FROM l l2 WHERE l2.log_date = l.log_date),
                    count(DISTINCT l.log_id), count(r.review_id), coalesce(sum(r.positive_review), 0)
             FROM l LEFT JOIN r ON r.review_id = l.log_id GROUP BY l.log_date"""
    _check(spark, duck, review_logs.daily_review_volume, sql)


def test_reviews_and_logs_without_partner(spark, duck):
    _check(spark, duck, review_logs.reviews_without_logs,
           "SELECT review_id, count(*) FROM r WHERE review_id NOT IN (SELECT log_id FROM l) GROUP BY review_id")
    _check(spark, duck, review_logs.logs_without_reviews,
           "SELECT log_id, count(*) FROM l WHERE log_id NOT IN (SELECT review_id FROM r) GROUP BY log_id")


def test_log_attribute_profile(spark, duck):
    sql = " UNION ALL ".join(
        f"SELECT '{a}', {a}, count(*) FROM l GROUP BY {a}" for a in ("device", "os", "location", "browser")
    )
    _check(spark, duck, review_logs.log_attribute_profile, sql)


def test_dimensions(spark, duck):
    for job, col in (
        (warehouse.dim_devices, "device"),
        (warehouse.dim_location, "location"),
        (warehouse.dim_os, "os"),
        (warehouse.dim_browser, "browser"),
    ):
        sql = f"""SELECT row_number() OVER (ORDER BY {col} COLLATE "C" NULLS FIRST), {col}
                  FROM (SELECT DISTINCT {col} FROM l)"""
        _check(spark, duck, job, sql)
    _check(spark, duck, warehouse.dim_date, """
        SELECT CAST(strftime(log_date, '%Y%m%d') AS BIGINT), log_date, dayname(log_date), monthname(log_date),
               strftime(log_date, '%Y'), CASE WHEN month(log_date) IN (12, 1, 2) THEN 'Winter'
               WHEN month(log_date) IN (3, 4, 5) THEN 'Spring' WHEN month(log_date) IN (6, 7, 8) THEN 'Summer'
               ELSE 'Fall' END
        FROM (SELECT DISTINCT log_date FROM l)""")


def test_stage_and_load_jobs(spark, duck):
    _check(spark, duck, warehouse.stage_review_logs,
           "SELECT log_id, log_date, device, os, location, browser, ip, phone_number FROM l")
    _check(spark, duck, warehouse.load_log_reviews_warehouse,
           "SELECT log_id, log_date, device, os, location, browser, ip, phone_number FROM l")


def test_extract_ratings_keep_every_row(spark, odd):
    raw = tables.log_reviews(spark, odd)
    got = warehouse.extract_log_ratings(spark, odd)
    assert got.count() == raw.count()
    accepted = inputs.accepted_logs(spark, odd, extra=("source_file", "landed_at", "rating"))
    joined = accepted.select("source_file", "landed_at", "rating").exceptAll(got)
    assert joined.count() == 0


def test_reports_on_staged_logs_equal_reports_on_raw_records(spark, odd):
    staged = warehouse.stage_review_logs(spark, odd)
    reviews = inputs.accepted_reviews(spark, odd)
    for name in ("positive_rate_by_log_attribute", "daily_review_volume", "reviews_without_logs"):
        on_raw = getattr(review_logs, name)(spark, odd)
        on_staged = getattr(review_logs, f"{name}_from")(reviews, staged)
        assert_same_rows(spark_rows(on_staged), spark_rows(on_raw), name)
    assert_same_rows(
        spark_rows(review_logs.log_attribute_profile_from(staged)),
        spark_rows(review_logs.log_attribute_profile(spark, odd)),
        "profile",
    )
