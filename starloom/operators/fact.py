"""The fact table: spend and review measures per customer and log attributes.

Semantics: every purchase of a customer is matched to every review the
customer wrote, every
review to every log record with the same id, and every log to its
dimension rows; NULL keys never match.  Per customer and the four dimension
ids the fact holds

* ``amount_spent``  = sum of quantity x unit_price over the combinations,
* ``review_score``  = sum of positive_review over the combinations,
* ``review_count``  = number of combinations,

so spend is multiplied by the number of matching reviews and score and
count by the number of purchases.  These measures are inflated by design
and do not add up to true totals.

The plan never materialises the combinations.  Each side is aggregated to
its join key first and the products are formed after the join:

1. purchases per customer: ``spend = sum(q * p)``, ``n_purchases = count(*)``;
2. reviews per (review_id, user_id) and logs per (log_id, four attributes)
   are counted, joined on the id and reduced to (user, four attributes):
   ``pairs = sum(n_reviews * n_logs)``, ``pos = sum(n_positive * n_logs)``;
3. the attribute values are replaced by dimension ids (Spark broadcasts a
   dimension if its measured bytes allow) and joined to the customer aggregate:
   ``amount_spent = spend * pairs``, ``review_score = pos * n_purchases``,
   ``review_count = pairs * n_purchases``.

Partial aggregation happens before every shuffle, so a customer or id
holding a large share of the rows costs one pre-aggregated row per task,
and no join ever emits all pairs of a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions import money

ATTRIBUTES = tuple(a for a, _, _ in schemas.ATTRIBUTE_DIMENSIONS)


def customer_spend(purchases: DataFrame) -> DataFrame:
    """Per non-NULL customer: exact ``spend`` (NULL if no product) and ``n_purchases``."""
    return (
        purchases.where(F.col("customer_id").isNotNull())
        .groupBy(F.col("customer_id").cast("long").alias("customerid"))
        .agg(
            F.sum(money.line_amount(F.col("quantity"), F.col("unit_price"))).alias("spend"),
            F.count(F.lit(1)).alias("n_purchases"),
        )
    )


def review_log_pairs(
    reviews: DataFrame, logs: DataFrame, log_keys, review_keys=("user_id",)
) -> DataFrame:
    """Counts of review-log pairs with equal id, without emitting the pairs.

    Reviews are reduced to (review_id, review_keys) with their row count and
    positive count, logs to (log_id, log_keys) with their row count; the
    reduced sides are joined on the id.  Each output row carries
    ``pairs`` (= review rows x log rows) and ``positives`` (= positive
    review rows x log rows) for one combination of review and log keys, so
    summing them over any grouping gives exact pair counts.
    """
    r = (
        reviews.where(F.col("review_id").isNotNull())
        .groupBy("review_id", *review_keys)
        .agg(
            F.count(F.lit(1)).alias("_nr"),
            F.sum("positive_review").alias("_pr"),
        )
    )
    lg = (
        logs.where(F.col("log_id").isNotNull())
        .groupBy(F.col("log_id").alias("review_id"), *log_keys)
        .agg(F.count(F.lit(1)).alias("_nl"))
    )
    joined = r.join(lg, "review_id")
    return joined.select(
        "review_id",
        *review_keys,
        *log_keys,
        (F.col("_nr") * F.col("_nl")).alias("pairs"),
        (F.col("_pr") * F.col("_nl")).alias("positives"),
    )


def fact_movie_analytics(
    purchases: DataFrame,
    reviews: DataFrame,
    logs: DataFrame,
    dim_date: DataFrame,
    attribute_dims: dict[str, DataFrame],
    as_of,
) -> DataFrame:
    """Build the fact from accepted purchases, reviews, logs and dimensions.

    ``attribute_dims`` maps ``device``, ``location``, ``os`` and
    ``browser`` to their dimension DataFrames.  ``as_of`` is the load date
    stamped on every row.
    """
    # Logs join the date dimension on log_date; it contributes no column, so
    # it only keeps logs whose date is in the dimension (a semi join).
    dated = logs.where(F.col("log_date").isNotNull()).join(
        dim_date.select("log_date"), "log_date", "left_semi"
    )
    usable = dated
    for a in ATTRIBUTES:
        usable = usable.where(F.col(a).isNotNull())

    pairs = review_log_pairs(reviews, usable, ATTRIBUTES).where(F.col("user_id").isNotNull())
    per_user = pairs.groupBy(F.col("user_id").alias("customerid"), *ATTRIBUTES).agg(
        F.sum("pairs").alias("pairs"), F.sum("positives").alias("positives")
    )

    keyed = per_user
    id_cols = []
    for attribute, name, id_name in schemas.ATTRIBUTE_DIMENSIONS:
        dim = attribute_dims[attribute].where(F.col(attribute).isNotNull())
        keyed = keyed.join(dim, attribute)
        id_cols.append(id_name)
    # Dimension ids map one-to-one to attribute values, so (customer, ids)
    # identifies the same groups as (customer, values): no second aggregation.
    per_ids = keyed.select("customerid", *id_cols, "pairs", "positives")

    spend = customer_spend(purchases)
    fact = per_ids.join(spend, "customerid")
    return fact.select(
        F.col("customerid").cast("long").alias("customerid"),
        *[F.col(c).cast("long").alias(c) for c in id_cols],
        (F.col("spend") * F.col("pairs")).cast(schemas.MONEY).alias("amount_spent"),
        (F.col("positives") * F.col("n_purchases")).cast("long").alias("review_score"),
        (F.col("pairs") * F.col("n_purchases")).cast("long").alias("review_count"),
        F.lit(as_of).cast("date").alias("insert_date"),
    )
