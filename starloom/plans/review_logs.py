"""Jobs over review logs, alone or paired with the reviews they describe.

A review and a log pair up when ``review_id = log_id``; repeated rows pair
each time.  The pairs are never materialised: both sides are first
aggregated to their id (and the keys a job needs), the aggregates are
joined, and pair counts are products of the per-side counts
(``operators.fact.review_log_pairs``).  An id repeated many times on both
sides therefore costs one row per side instead of the full cross product.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import dates
from starloom.functions import xml_records as X
from starloom.operators import logs as log_ops
from starloom.operators import reviews as review_ops
from starloom.operators.fact import review_log_pairs
from starloom.plans import inputs
from starloom.sources import tables

ATTRIBUTES = ("device", "os", "location", "browser")


def _unpivot_attributes(df: DataFrame, measures) -> DataFrame:
    pairs = ", ".join(f"'{a}', {a}" for a in ATTRIBUTES)
    return df.select(
        F.expr(f"stack({len(ATTRIBUTES)}, {pairs}) AS (attribute, value)"), *measures
    )


def positive_rate_by_log_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review-log pairs and positive share per value of each log attribute."""
    return positive_rate_by_log_attribute_from(
        inputs.accepted_reviews(spark, data_dir),
        inputs.accepted_logs(spark, data_dir),
    )


def positive_rate_by_log_attribute_from(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """``positive_rate_by_log_attribute`` over accepted reviews and accepted (staged) logs."""
    pairs = review_log_pairs(
        reviews,
        logs,
        ATTRIBUTES,
        review_keys=(),
    )
    combos = pairs.groupBy(*ATTRIBUTES).agg(
        F.sum("pairs").alias("pairs"), F.sum("positives").alias("positives")
    )
    long = _unpivot_attributes(combos, ["pairs", "positives"])
    out = long.groupBy("attribute", "value").agg(
        F.sum("pairs").cast("long").alias("reviews"),
        F.sum("positives").cast("long").alias("positives"),
    )
    return out.select(
        "attribute",
        "value",
        "reviews",
        "positives",
        (F.col("positives") / F.col("reviews")).cast("double").alias("positive_rate"),
    )


def positive_rate_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review-log pairs and positive share per year and season of the log date."""
    return positive_rate_by_season_from(
        inputs.accepted_reviews(spark, data_dir),
        inputs.accepted_logs(spark, data_dir),
    )


def positive_rate_by_season_from(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """``positive_rate_by_season`` over accepted reviews and accepted (staged) logs."""
    logs = logs.select(
        "log_id",
        F.year("log_date").cast("int").alias("year"),
        dates.season(F.col("log_date")).alias("season"),
    )
    pairs = review_log_pairs(
        reviews, logs, ("year", "season"), review_keys=()
    )
    out = pairs.groupBy("year", "season").agg(
        F.sum("pairs").cast("long").alias("reviews"),
        F.sum("positives").cast("long").alias("positives"),
    )
    return out.withColumn(
        "positive_rate", (F.col("positives") / F.col("reviews")).cast("double")
    )


def _rated_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = inputs.accepted_logs(spark, data_dir, extra=("rating",))
    return logs.withColumn("rating_value", log_ops.rating_value(F.col("rating")))


def rating_distribution_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted log records per device and 1-5 rating (NULL when not a rating)."""
    return _rated_logs(spark, data_dir).groupBy("device", "rating_value").agg(
        F.count(F.lit(1)).alias("records")
    )


def rating_vs_positive_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review-log pairs per log rating and keyword flag."""
    pairs = review_log_pairs(
        inputs.accepted_reviews(spark, data_dir),
        _rated_logs(spark, data_dir).select("log_id", "rating_value"),
        ("rating_value",),
        review_keys=("positive_review",),
    )
    return pairs.groupBy("rating_value", "positive_review").agg(
        F.sum("pairs").cast("long").alias("pairs")
    )


def daily_review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log date: log records, distinct logs, review-log pairs and positives."""
    return daily_review_volume_from(
        inputs.accepted_reviews(spark, data_dir),
        inputs.accepted_logs(spark, data_dir),
    )


def daily_review_volume_from(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """``daily_review_volume`` over accepted reviews and accepted (staged) logs."""
    logs = (
        logs
        .groupBy("log_date", "log_id")
        .agg(F.count(F.lit(1)).alias("nl"))
    )
    reviews = (
        reviews
        .groupBy(F.col("review_id").alias("log_id"))
        .agg(F.count(F.lit(1)).alias("nr"), F.sum("positive_review").alias("pr"))
    )
    joined = logs.join(reviews, "log_id", "left")
    return joined.groupBy("log_date").agg(
        F.sum("nl").cast("long").alias("records"),
        F.count("log_id").alias("distinct_logs"),
        F.coalesce(F.sum(F.col("nl") * F.col("nr")), F.lit(0)).cast("long").alias("reviews"),
        F.coalesce(F.sum(F.col("nl") * F.col("pr")), F.lit(0)).cast("long").alias("positives"),
    )


def reviews_without_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted review ids with no accepted log, with their number of rows."""
    return reviews_without_logs_from(
        inputs.accepted_reviews(spark, data_dir),
        inputs.accepted_logs(spark, data_dir),
    )


def reviews_without_logs_from(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """``reviews_without_logs`` over accepted reviews and accepted (staged) logs."""
    per_review = (
        reviews
        .groupBy("review_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    # Distinct ids: a log id repeated many times is combined map-side before
    # the anti join's shuffle (adaptive skew handling cannot split the right
    # side of an anti join).
    log_ids = logs.select(F.col("log_id").alias("review_id")).distinct()
    return per_review.join(log_ids, "review_id", "left_anti")


def logs_without_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted log ids with no accepted review, with their number of records."""
    return logs_without_reviews_from(
        inputs.accepted_reviews(spark, data_dir),
        inputs.accepted_logs(spark, data_dir),
    )


def logs_without_reviews_from(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """``logs_without_reviews`` over accepted reviews and accepted (staged) logs."""
    per_log = (
        logs
        .groupBy("log_id")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    review_ids = reviews.select(F.col("review_id").alias("log_id")).distinct()
    return per_log.join(review_ids, "log_id", "left_anti")


def log_attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted logs per exact value of device, os, location and browser."""
    return log_attribute_profile_from(inputs.accepted_logs(spark, data_dir))


def log_attribute_profile_from(logs: DataFrame) -> DataFrame:
    """``log_attribute_profile`` over accepted (staged) logs."""
    combos = (
        logs
        .groupBy(*ATTRIBUTES)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    long = _unpivot_attributes(combos, ["n"])
    return long.groupBy("attribute", "value").agg(F.sum("n").cast("long").alias("records"))


def approx_distinct_reviewers_by_location(
    spark: SparkSession, data_dir: str, precision: int = 14
) -> DataFrame:
    """Estimated distinct reviewers per log location, from a sketch of 2**``precision`` registers.

    Only the existence of a pair matters, so both sides are reduced to
    distinct (id, key) rows before the join.
    """
    return approx_distinct_reviewers_by_location_from(
        inputs.accepted_reviews(spark, data_dir),
        inputs.accepted_logs(spark, data_dir),
        precision,
    )


def approx_distinct_reviewers_by_location_from(
    reviews: DataFrame,
    logs: DataFrame,
    precision: int = 14,
) -> DataFrame:
    """``approx_distinct_reviewers_by_location`` over accepted reviews and accepted (staged) logs."""
    reviews = (
        reviews.select("review_id", "user_id").distinct()
    )
    logs = (
        logs
        .select(F.col("log_id").alias("review_id"), "location")
        .distinct()
    )
    paired = reviews.join(logs, "review_id").select("location", "user_id")
    return paired.groupBy("location").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", precision)).cast("double").alias("est_reviewers")
    )


def log_parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records that parsing rejects, each with the first reason."""
    return log_ops.log_rejects(tables.log_reviews(spark, data_dir))


def required_column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per required warehouse column that would violate it (always four rows)."""
    reviews = review_ops.required_review_violations(tables.movie_review(spark, data_dir))
    logs = log_ops.required_log_violations(tables.log_reviews(spark, data_dir))
    return reviews.unionByName(logs)


def parse_xml_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``parse_xml`` for SQL and apply it to every log record."""
    X.register_parse_xml(spark, "parse_xml")
    view = f"log_reviews_{uuid.uuid4().hex[:8]}"
    tables.log_reviews(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT xml, source_file, parse_xml(xml) AS rating FROM {view}")


def attribute_value_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log attribute and normalised value (trimmed, lower-cased): the
    distinct raw spellings, how many there are, and the accepted logs
    carrying them.  Groups with more than one spelling are dimension rows
    that hold the same value written differently."""
    return attribute_value_variants_from(inputs.accepted_logs(spark, data_dir))


def attribute_value_variants_from(logs: DataFrame) -> DataFrame:
    """``attribute_value_variants`` over accepted (staged) logs."""
    combos = (
        logs
        .groupBy(*ATTRIBUTES)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    long = _unpivot_attributes(combos, ["n"]).where(F.col("value").isNotNull())
    per_spelling = long.groupBy("attribute", "value").agg(F.sum("n").alias("n"))
    normalised = F.lower(F.trim(F.col("value")))
    return per_spelling.groupBy("attribute", normalised.alias("normalised")).agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sort_array(F.collect_list("value")).alias("values"),
        F.sum("n").cast("long").alias("records"),
    )
