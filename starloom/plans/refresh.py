"""Daily refresh: bring dimensions and fact up to date from new deliveries only.

A delivery is all rows of one landing file.  A run reads the deliveries that no
earlier run has processed and turns them into changes:

* spend and lines per customer;
* rows and positive rows per review and reviewer;
* rows per log and its attribute values;
* matching review-log pairs per reviewer and attribute values.  New reviews meet
  all logs, and new logs meet the earlier reviews, so a pair counts once, in
  whichever run its second half arrives.

The fact follows from the sums of these changes, so no run reads an earlier
delivery again.  Attribute values keep their dimension ids for good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.operators import dimensions as dim_ops
from starloom.operators import fact as fact_ops
from starloom.operators import logs as log_ops
from starloom.operators import purchases as purchase_ops
from starloom.operators import reviews as review_ops
from starloom.plans.loading import target_database
from starloom.plans.warehouse import DEFAULT_AS_OF
from starloom.session import stored
from starloom.sinks import tables as sink_tables
from starloom.sinks.runs import RunTables, added_up
from starloom.sources import tables

ATTRIBUTES = list(fact_ops.ATTRIBUTES)
_VALUES = ", ".join(f"{a} string" for a in ATTRIBUTES)

SPEND = ("customer_spend", "customerid bigint, spend decimal(38,3), n_purchases bigint", ["customerid"])
REVIEWS = ("review_counts", "review_id bigint, user_id bigint, n_reviews bigint, n_positive bigint", ["review_id", "user_id"])
LOGS = ("log_counts", f"review_id bigint, {_VALUES}, n_logs bigint", ["review_id", *ATTRIBUTES])
PAIRS = ("review_log_pairs", f"customerid bigint, {_VALUES}, pairs bigint, positives bigint", ["customerid", *ATTRIBUTES])
DELIVERIES = ("deliveries", "table_name string, source_file string")
DIMENSION_VALUES = ("dimension_values", "attribute string, id bigint, value string")
LOG_DATES = ("log_dates", "log_date date")


def new_deliveries(state: RunTables, name: str, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The landing files of ``raw`` that no complete run has processed, and their rows."""
    processed = state.rows(*DELIVERIES).where(F.col("table_name") == name).select("source_file")
    files = stored(raw.select("source_file").distinct().join(processed, "source_file", "left_anti"), "new-deliveries")
    return files, raw.join(files, "source_file", "left_semi").select(*raw.columns)


def matched_pairs(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """Review-log pairs per reviewer and attribute values, from counts on both sides."""
    return reviews.join(logs, "review_id").select(
        F.col("user_id").alias("customerid"),
        *ATTRIBUTES,
        (F.col("n_reviews") * F.col("n_logs")).alias("pairs"),
        (F.col("n_positive") * F.col("n_logs")).alias("positives"),
    )


def _add_dimension_values(state: RunTables, logs: DataFrame) -> None:
    """Give attribute values that are new the ids after the largest one in use."""
    known = state.rows(*DIMENSION_VALUES)
    pairs = ", ".join(f"'{a}', {a}" for a in ATTRIBUTES)
    found = logs.select(F.expr(f"stack({len(ATTRIBUTES)}, {pairs}) AS (attribute, value)")).distinct()
    same = (found["attribute"] == known["attribute"]) & found["value"].eqNullSafe(known["value"])
    numbered = dim_ops.numbered_values(found.join(known, same, "left_anti"))
    used = known.groupBy("attribute").agg(F.max("id").alias("used"))
    ids = (F.col("id") + F.coalesce("used", F.lit(0))).alias("id")
    state.add(DIMENSION_VALUES[0], numbered.join(used, "attribute", "left").select("attribute", ids, "value"))


def refresh(
    spark: SparkSession, db: str, purchases: DataFrame, reviews: DataFrame, logs: DataFrame, as_of, merge_after: int = 30
) -> DataFrame:
    """Process the deliveries among the given raw rows that are new to ``db``; returns the fact table.

    The rows are told apart by ``source_file``; processed deliveries may be
    offered again and are skipped.  Rejected rows are kept in
    ``user_purchase_rejects``, ``movie_review_rejects`` and
    ``log_reviews_rejects``, with the run that met them.
    """
    state = RunTables(spark, db, merge_after)
    offered = {"user_purchase": purchases, "movie_review": reviews, "log_reviews": logs}
    new = {name: new_deliveries(state, name, raw) for name, raw in offered.items()}
    files = [f.select(F.lit(name).alias("table_name"), "source_file") for name, (f, _) in new.items()]
    files = files[0].unionByName(files[1]).unionByName(files[2])
    if not files.isEmpty():
        state.add(DELIVERIES[0], files)
        _store_changes(state, *(rows for _, rows in new.values()))
        state.complete(as_of)
    return publish(RunTables(spark, db, merge_after))


def _store_changes(state: RunTables, purchases: DataFrame, reviews: DataFrame, logs: DataFrame) -> None:
    state.add("user_purchase_rejects", purchase_ops.purchase_rejects(purchases))
    spend = fact_ops.customer_spend(purchase_ops.accepted_purchases(purchases))
    state.add_sums(*SPEND[:2], spend.withColumn("spend", F.col("spend").cast(schemas.MONEY)), SPEND[2])

    missing = F.col("review_id").isNull() | F.col("user_id").isNull()
    state.add("movie_review_rejects", reviews.where(missing))
    new_reviews = stored(
        review_ops.accepted_reviews(reviews)
        .groupBy("review_id", "user_id")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.sum("positive_review").alias("n_positive")),
        "new-reviews",
    )

    parsed = stored(log_ops.checked_logs(logs), "parsed-logs")
    state.add("log_reviews_rejects", parsed.where("reason is not null").select(*logs.columns, "reason"))
    accepted = parsed.where("reason is null")
    _add_dimension_values(state, accepted)
    state.add(LOG_DATES[0], accepted.select("log_date").distinct())
    # NULL never matches a dimension value, so such logs have no part in the fact.
    new_logs = stored(
        accepted.dropna(subset=ATTRIBUTES)
        .groupBy(F.col("log_id").alias("review_id"), *ATTRIBUTES)
        .agg(F.count(F.lit(1)).alias("n_logs")),
        "new-logs",
    )

    all_logs = new_logs.unionByName(state.rows(LOGS[0], LOGS[1], state.merged_at))
    earlier_reviews = state.rows(REVIEWS[0], REVIEWS[1], state.merged_at)
    pairs = matched_pairs(new_reviews, all_logs).unionByName(matched_pairs(earlier_reviews, new_logs))
    state.add_sums(*PAIRS[:2], added_up(pairs, PAIRS[2]), PAIRS[2])
    state.add_sums(*REVIEWS[:2], new_reviews, REVIEWS[2])
    state.add_sums(*LOGS[:2], new_logs, LOGS[2])


def publish(state: RunTables) -> DataFrame:
    """Replace the dimension and fact tables by what the complete runs add up to."""
    spark, db = state.spark, state.db
    sink_tables.replace_table(dim_ops.dim_date(state.rows(*LOG_DATES)), f"{db}.dim_date")
    values = state.rows(*DIMENSION_VALUES)
    keyed = state.sums(*PAIRS)
    for attribute, name, id_name in schemas.ATTRIBUTE_DIMENSIONS:
        own = values.where(F.col("attribute") == attribute)
        sink_tables.replace_table(own.select(F.col("id").alias(id_name), F.col("value").alias(attribute)), f"{db}.{name}")
        keyed = keyed.join(spark.table(f"{db}.{name}"), attribute)
    as_of = spark.table(f"{db}.refresh_runs").agg(F.max("as_of")).first()[0]
    fact = keyed.join(state.sums(*SPEND), "customerid").select(
        "customerid",
        *[id_name for _, _, id_name in schemas.ATTRIBUTE_DIMENSIONS],
        (F.col("spend") * F.col("pairs")).cast(schemas.MONEY).alias("amount_spent"),
        (F.col("positives") * F.col("n_purchases")).alias("review_score"),
        (F.col("pairs") * F.col("n_purchases")).alias("review_count"),
        F.lit(as_of).cast("date").alias("insert_date"),
    )
    sink_tables.replace_table(fact, f"{db}.fact_movie_analytics")
    return spark.table(f"{db}.fact_movie_analytics")


def fact_values(spark: SparkSession, db: str) -> DataFrame:
    """The fact with attribute values in place of dimension ids."""
    fact = spark.table(f"{db}.fact_movie_analytics")
    for _, name, id_name in schemas.ATTRIBUTE_DIMENSIONS:
        fact = fact.join(spark.table(f"{db}.{name}"), id_name)
    return fact.select("customerid", *ATTRIBUTES, "amount_spent", "review_score", "review_count")


def refresh_warehouse_daily(
    spark: SparkSession, data_dir: str, runs: int = 3, as_of=DEFAULT_AS_OF, database: str | None = None
) -> DataFrame:
    """Work through all deliveries of ``data_dir`` in ``runs`` steps, by landing day; returns the fact with its values.

    Each step offers everything landed up to some day, as a daily run would, and
    processes what the steps before have not.  Files without a landing day in
    their name (``<table>/<day>/<batch>``) come first.
    """
    db = target_database(spark, database, "refreshed")
    names = ("user_purchase", "movie_review", "log_reviews")
    day = F.coalesce(F.get(F.split("source_file", "/"), F.lit(1)), F.lit(""))
    raw = [tables.read_table(spark, data_dir, name) for name in names]
    days = raw[0].select(day.alias("day")).union(raw[1].select(day)).union(raw[2].select(day)).distinct()
    landed = sorted(row["day"] for row in days.collect())
    steps = [landed[len(landed) * (i + 1) // runs - 1] for i in range(runs)] if len(landed) >= runs else landed[-1:]
    for last in steps or [""]:
        refresh(spark, db, *(table.where(day <= last) for table in raw), as_of)
    return fact_values(spark, db)
