"""Parsing of XML review-log records; the records below are made up for the test."""

from pyspark.sql import functions as F

from starloom.functions.xml_records import parse_record
from starloom.operators import logs as log_ops

RATING_CASES = [
    ("<l><rating>4</rating></l>", "4"),
    ("<l><rating> 4 </rating></l>", " 4 "),
    ("<l><rating>1</rating><rating>2</rating></l>", "1"),
    ("<l><rating>a&amp;b</rating></l>", "a&b"),
    ("<l><rating/></l>", None),
    ("<l/>", None),
    ("<l><x><rating>3</rating></x></l>", None),
    ("<l><rating>4</l>", None),
    ("", None),
    (None, None),
    ("<l><rating>4<i>z</i></rating></l>", "4"),
    ("<l><rating>4</rating></l>junk", None),
    ("  \n<l><rating>5</rating></l>\n", "5"),
    ("<l><x/><rating>2</rating></l>", "2"),
]


def test_rating_cases():
    for xml, expected in RATING_CASES:
        assert parse_record(xml)["rating"] == expected, xml


def test_status_cases():
    assert parse_record(None)["status"] == "empty"
    assert parse_record(" \n\t")["status"] == "empty"
    for bad in [
        "<log id='1'",
        "<log/><log/>",
        "<log/>junk",
        "junk<log/>",
        '<?xml version="1.0"?><log/>',
        "<!-- c --><log/>",
        "<log/><!-- c -->",
        '<log id="1" id="2"/>',
        "<log a='&nbsp;'/>",
        '<!DOCTYPE log [<!ENTITY a "b">]><log/>',
    ]:
        assert parse_record(bad)["status"] == "malformed", bad
    ok = parse_record('\n <log id="7" date="2021-01-02" device=" Mobile" phone_number="0123"/>\n')
    assert ok["status"] == "ok" and ok["root"] == "log"
    assert ok["device"] == " Mobile" and ok["phone_number"] == "0123" and ok["os"] is None


RECORDS = [
    # made-up log records covering every reject reason
    ('<log id="1" date="2021-03-04" device="Mobile" os="Linux" location="A &amp; B" browser="Edge" ip="1.2.3.4" phone_number="0012"><rating> 5 </rating></log>', None),
    ('<log id="2" date="2021-02-30" device="Mobile"/>', "bad_date"),
    ('<log id="3" date="03/04/2021"/>', "bad_date"),
    ('<log id="4" date=""/>', "bad_date"),
    ('<log id="" date="2021-03-04"/>', "bad_id"),
    ('<log date="2021-03-04"/>', "bad_id"),
    ('<log id="99999999999999999999" date="2021-03-04"/>', "bad_id"),
    ('<log id="1.5" date="2021-03-04"/>', "bad_id"),
    ('<entry id="5" date="2021-03-04"/>', "wrong_root"),
    ('<log id="6" date="2021-03-04"></log>junk', "malformed"),
    ('<log id="7" date="2021-03-04"', "malformed"),
    ("   ", "empty"),
    (None, "empty"),
    ('<log id="-8" date="2021-3-4"/>', "bad_date"),
    ('\n  <log id="9" date="2022-06-14">\n  <rating>1</rating>\n  </log>\n', None),
]


def _raw(spark):
    rows = [(x, f"log_reviews/2021-01-0{i % 9 + 1}/batch-000.csv", None) for i, (x, _) in enumerate(RECORDS)]
    return spark.createDataFrame(rows, "xml string, source_file string, landed_at timestamp_ntz")


def test_accept_and_reject_partition_the_input(spark):
    raw = _raw(spark)
    checked = log_ops.checked_logs(raw).collect()
    assert [r.reason for r in checked] == [r for _, r in RECORDS]
    accepted = log_ops.accepted_logs(raw).collect()
    rejects = log_ops.log_rejects(raw).collect()
    assert len(accepted) + len(rejects) == len(RECORDS)
    first = [r for r in accepted if r.log_id == 1][0]
    assert first.location == "A & B" and first.phone_number == "0012"
    assert str(first.log_date) == "2021-03-04"


def test_rating_value(spark):
    df = spark.createDataFrame(
        [(" 4 ",), ("5",), ("0",), ("6",), ("",), (None,), ("4 4",), ("\t3\n",), ("x",)], "r string"
    )
    got = [r.v for r in df.select(log_ops.rating_value(F.col("r")).alias("v")).collect()]
    assert got == [4, 5, None, None, None, None, None, 3, None]


def test_required_log_violations_counts_only_log_elements(spark):
    rows = {r.column_name: r.violations for r in log_ops.required_log_violations(_raw(spark)).collect()}
    assert rows == {"log_id": 4, "log_date": 4}


def test_attribute_value_variants(spark, odd):
    from starloom.plans import review_logs

    rows = review_logs.attribute_value_variants(spark, odd).collect()
    by_key = {(r.attribute, r.normalised): r for r in rows}
    logs = log_ops.accepted_logs(spark.read.parquet(f"{odd}/log_reviews.parquet"))
    devices = logs.where(F.col("device").isNotNull()).groupBy(
        F.lower(F.trim("device")).alias("k")
    ).agg(F.countDistinct("device").alias("s"), F.count(F.lit(1)).alias("n"))
    for r in devices.collect():
        got = by_key[("device", r.k)]
        assert (got.spellings, got.records) == (r.s, r.n)
        assert len(got["values"]) == r.s


def test_date_format_is_a_parameter(spark):
    # Made-up records written with a month/day/year date.
    rows = [
        ('<log id="1" date="04/16/2022"/>', "f", None),
        ('<log id="2" date="2022-04-16"/>', "f", None),
        ('<log id="3" date="4/16/2022"/>', "f", None),
        ('<log id="4" date="02/30/2022"/>', "f", None),
    ]
    raw = spark.createDataFrame(rows, "xml string, source_file string, landed_at timestamp_ntz")
    checked = log_ops.checked_logs(raw, date_format="MM/dd/yyyy").collect()
    assert [r.reason for r in checked] == [None, "bad_date", "bad_date", "bad_date"]
    assert str(checked[0].log_date) == "2022-04-16"
