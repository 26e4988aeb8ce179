"""Groups of reviewer accounts that share an IP address or a phone number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.components import connected_groups, shared_key_edges
from starloom.plans import inputs
from starloom.session import stored


def reviewer_groups(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """One row per reviewer with a logged review: ``user_id``, ``group_id`` and ``reviewers`` in the group.

    Reviewers are linked when logs of their reviews carry the same ``ip`` or the
    same ``phone_number``, and links carry on over any number of steps.  NULL and
    empty values link nobody.  ``group_id`` is the smallest ``user_id``.

    All reviewers of one review id meet the same logs, so one of them stands for
    the id when values are compared: no review is paired with each of its logs.
    """
    written = reviews.select("user_id", F.col("review_id").alias("id")).dropna().distinct()
    seen = logs.select(F.col("log_id").alias("id"), "ip", "phone_number").where("id is not null").distinct()
    kinds = F.explode(F.array(*(F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in ("ip", "phone_number"))))
    values = stored(seen.select("id", kinds.alias("v")).select("id", "v.*").where("value <> ''").distinct(), "log-values")
    logged = stored(written.join(seen.select("id"), "id", "left_semi"), "logged-reviews")
    with_value = logged.join(values, "id", "left_semi")
    standing = with_value.groupBy("id").agg(F.min("user_id").alias("user_id"))
    edges = shared_key_edges(with_value, "user_id", ["id"]).unionAll(
        shared_key_edges(values.join(standing, "id"), "user_id", ["kind", "value"])
    )
    groups = stored(connected_groups(edges), "reviewer-groups")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("reviewers"))
    grouped = groups.join(sizes, "group_id").withColumnRenamed("node", "user_id")
    return (
        logged.select("user_id")
        .distinct()
        .join(grouped, "user_id", "left")
        .select("user_id", F.coalesce("group_id", "user_id").alias("group_id"), F.coalesce("reviewers", F.lit(1)).alias("reviewers"))
    )


def linked_reviewer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewer groups among the accepted reviews and logs."""
    return reviewer_groups(inputs.accepted_reviews(spark, data_dir), inputs.accepted_logs(spark, data_dir))
