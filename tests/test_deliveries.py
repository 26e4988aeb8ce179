"""Jobs that read delivered files and databases, against the same jobs over the raw tables.

Damaged records and odd texts here are made up for the tests.
"""

import datetime as dt
import uuid
from pathlib import Path

from pyspark.sql import functions as F

from conftest import assert_same_rows, spark_rows
from starloom import schemas
from starloom.plans import deliveries, inputs, loading, warehouse
from starloom.sinks import files as sink_files
from starloom.sinks import tables as sink_tables
from starloom.sources import tables

DAY = dt.date(2023, 1, 1)


def test_warehouse_from_csv_equals_the_direct_build(spark, odd, scratch):
    for name in tables.RAW_SCHEMAS:
        table = tables.read_table(spark, odd, name)
        texts = table.select(*[F.col(c).cast("string").alias(c) for c in table.columns])
        sink_files.csv_export(texts.repartition(3), f"{scratch}/{name}")
    header = ",".join(schemas.RAW_MOVIE_REVIEW.names)
    damaged = ["1,2,few", "1,2,too many,f,x", '9223372036854775808,2,"too large",f', "1.5,2,no integer,f", "1,,x,f"]
    Path(f"{scratch}/movie_review/damaged.csv").write_text("\n".join([header, *damaged]) + "\n", encoding="utf-8")
    direct, db = sink_tables.fresh_database(spark, "direct"), sink_tables.fresh_database(spark, "csv")
    warehouse.build_warehouse(spark, odd, DAY, direct)
    loading.ingest_chart_data(spark, odd, direct)
    for _ in range(2):
        fact = deliveries.warehouse_from_csv(spark, scratch, DAY, db)
    assert_same_rows(spark_rows(fact), spark_rows(spark.table(f"{direct}.fact_movie_analytics")))
    for table in spark.catalog.listTables(direct):
        assert_same_rows(spark_rows(spark.table(f"{db}.{table.name}")), spark_rows(spark.table(f"{direct}.{table.name}")), table.name)
    misfits = spark.table(f"{db}.movie_review_misfits").collect()
    assert sorted(r.misfit for r in misfits) == ["field_count", "field_count", "review_id", "review_id"]
    assert {"1,2,few", "1,2,too many,f,x"} < {r.record.strip() for r in misfits}
    assert sum(spark.table(f"{db}.{n}_misfits").count() for n in tables.RAW_SCHEMAS) == 4


def test_document_logs_are_the_direct_children_of_the_root(spark, odd, scratch):
    raw = [r.xml for r in tables.read_table(spark, odd, "log_reviews").select("xml").collect()]
    from starloom.functions.xml_records import parse_record

    whole = [x for x in raw if (p := parse_record(x))["status"] == "ok" and p["root"] == "log"]
    extra = '<group><log id="1" date="2022-01-01"/></group><log id="x"><log id="2" date="2022-01-01"/></log>'
    for i in range(3):
        Path(f"{scratch}/{i}.xml").write_text(f"<logs>{''.join(whole[i::3])}{extra if i == 0 else ''}</logs>", encoding="utf-8")
    Path(f"{scratch}/cut.xml").write_text('<logs><log id="3" date="2022-01-01"/>', encoding="utf-8")
    db = sink_tables.fresh_database(spark, "stage")
    staged = deliveries.stage_document_logs(spark, scratch, db)
    assert_same_rows(spark_rows(staged), spark_rows(inputs.accepted_logs(spark, odd)))
    reasons = [r.reason for r in spark.table(f"{db}.review_log_rejects").collect()]
    assert reasons.count("malformed") == 1 and len(reasons) == len(whole) + 2 - staged.count()
