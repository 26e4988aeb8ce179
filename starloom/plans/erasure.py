"""Erase customers from everything the warehouse build leaves behind."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import xml_records as X
from starloom.operators import logs as log_ops
from starloom.plans.loading import target_database
from starloom.plans.warehouse import DEFAULT_AS_OF, build_dimensions, build_fact, build_warehouse
from starloom.session import stored
from starloom.sinks import tables as sink_tables

#: Tables whose rows carry a customer, with the column that names them.
CUSTOMER_COLUMNS = {
    "user_purchase": "customer_id",
    "user_purchase_rejects": "customer_id",
    "stage_positive_reviews": "user_id",
    "movie_review": "user_id",
}
#: Report name of each table.
REPORTED = {
    "user_purchase": "user_purchase",
    "purchase_load_rejects": "user_purchase_rejects",
    "movie_review": "movie_review",
    "log_reviews": "log_reviews",
    "log_parse_rejects": "review_log_rejects",
    "fact_movie_analytics": "fact_movie_analytics",
}


def erase_rows(spark: SparkSession, table: str, key, erased: DataFrame) -> None:
    """Rewrite ``table`` without the rows whose ``key`` is among ``erased`` (one column); NULL stays.

    The remaining rows are written aside first, because a table can't be read
    while it is replaced.  A table without such rows is left as it is.
    """
    ids = erased.select(erased[0].cast("bigint").alias("_erased"))
    rows = spark.table(table).withColumn("_key", key.cast("bigint"))
    found = F.col("_key") == F.col("_erased")
    if not rows.join(ids, found, "left_semi").isEmpty():
        remaining = rows.join(ids, found, "left_anti").drop("_key")
        sink_tables.clear_and_load(stored(remaining, "remaining-rows"), table)


def rejected_log_id():
    """The id of a quarantined log that was rejected for its date alone; NULL for all others."""
    return F.when(F.col("reason") == "bad_date", log_ops.valid_id(X.parse_xml_record(F.col("xml"))["id"]))


def erase(spark: SparkSession, db: str, customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Erase ``customers`` (one column of ids) from the warehouse in ``db``; returns what was removed per table.

    Goes: their purchases and rejected purchase lines, their reviews, and the logs
    of these reviews, quarantined ones included.  Dimensions, fact and its CSV
    export are then made anew from the remaining rows.  Raw inputs stay as they
    are.

    Logs go first and purchases last.  A broken run can therefore be repeated: as
    long as logs remain, the reviews that lead to them do, too.
    """
    customers = stored(customers.distinct(), "erased-customers")
    before = {name: sink_tables.count_rows(spark, f"{db}.{table}") for name, table in REPORTED.items()}
    reviews = spark.table(f"{db}.movie_review")
    written = reviews.join(customers, reviews["user_id"] == customers[0].cast("bigint"), "left_semi")
    review_ids = stored(written.select("review_id").distinct(), "erased-reviews")
    erase_rows(spark, f"{db}.review_log_rejects", rejected_log_id(), review_ids)
    for table in ("stage_review_logs", "log_reviews"):
        erase_rows(spark, f"{db}.{table}", F.col("log_id"), review_ids)
    for table in ("stage_positive_reviews", "movie_review", "user_purchase_rejects", "user_purchase"):
        erase_rows(spark, f"{db}.{table}", F.col(CUSTOMER_COLUMNS[table]), customers)

    logs = spark.table(f"{db}.log_reviews")
    names = build_dimensions(spark, logs, db, replace=True)
    fact = build_fact(spark, spark.table(f"{db}.user_purchase"), spark.table(f"{db}.movie_review"), logs, names, as_of)
    sink_tables.replace_table(fact, f"{db}.fact_movie_analytics")
    sink_tables.clear_and_load(spark.table(f"{db}.fact_movie_analytics"), f"{db}.fact_export")
    report = []
    for name, table in REPORTED.items():
        after = sink_tables.count_rows(spark, f"{db}.{table}")
        report.append((name, before[name], before[name] - after, after))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")


def known_customers(spark: SparkSession, db: str) -> DataFrame:
    """Every customer that some table of the warehouse in ``db`` names."""
    ids = [spark.table(f"{db}.{t}").select(F.col(c).cast("bigint").alias("id")) for t, c in CUSTOMER_COLUMNS.items()]
    return ids[0].union(ids[1]).union(ids[2]).union(ids[3]).where("id is not null").distinct()


def erase_customers(
    spark: SparkSession, data_dir: str, customers: Iterable[int] | None = None, as_of=DEFAULT_AS_OF, database: str | None = None
) -> DataFrame:
    """Build the warehouse, then erase ``customers`` from it; returns the report.

    By default, customers whose id is divisible by 9 are erased.
    """
    db = target_database(spark, database, "erasure")
    build_warehouse(spark, data_dir, as_of, db)
    if customers is None:
        ids = known_customers(spark, db).where("id % 9 = 0")
    else:
        ids = spark.createDataFrame([(int(c),) for c in customers], "id bigint")
    return erase(spark, db, ids, as_of)
