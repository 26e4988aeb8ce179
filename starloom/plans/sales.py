"""Purchase analytics over the accepted purchase lines.

Every job reads ``user_purchase``, keeps the lines the typed load accepts
(see ``operators.purchases``) and aggregates them.  Distinct counts are
written as two aggregation levels (first by the distinct key, then by the
group) instead of ``countDistinct``, so Spark runs plain partial
aggregations and a hot customer or country is combined map-side before
any shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import dates, money
from starloom.operators import purchases as purchase_ops
from starloom.operators.dimensions import surrogate_ids
from starloom.plans import inputs
from starloom.session import stored
from starloom.sources import tables


def _amount():
    return money.line_amount(F.col("quantity"), F.col("unit_price"))


def _cancelled():
    return money.is_cancellation(F.col("invoice_number"))


def customer_net_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: invoices, lines, gross spend, returns and net spend.

    Gross spend sums lines of regular invoices, returns sums lines of
    cancellation invoices (numbers starting with ``C``); net = gross + returns.
    """
    return customer_net_spend_from(inputs.accepted_purchases(spark, data_dir))


def customer_net_spend_from(purchases: DataFrame) -> DataFrame:
    """``customer_net_spend`` over already accepted purchase lines (for example the typed
    operational table written by ``ingest_user_purchases``)."""
    p = purchases.where(F.col("customer_id").isNotNull())
    per_invoice = p.groupBy("customer_id", "invoice_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(~_cancelled(), _amount())).alias("gross"),
        F.sum(F.when(_cancelled(), _amount())).alias("returns"),
    )
    out = per_invoice.groupBy("customer_id").agg(
        F.count("invoice_number").alias("invoices"),
        F.sum("lines").alias("lines"),
        money.sum_money_or_zero(F.col("gross")).alias("gross_spend"),
        money.sum_money_or_zero(F.col("returns")).alias("returns"),
    )
    return out.select(
        "customer_id",
        "invoices",
        F.col("lines").cast("long").alias("lines"),
        "gross_spend",
        "returns",
        (F.col("gross_spend") + F.col("returns")).cast(money.MONEY).alias("net_spend"),
    )


def monthly_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue, lines and distinct buyers per country and month (yyyy-MM)."""
    return monthly_revenue_by_country_from(inputs.accepted_purchases(spark, data_dir))


def monthly_revenue_by_country_from(purchases: DataFrame) -> DataFrame:
    """``monthly_revenue_by_country`` over already accepted purchase lines (for example the typed
    operational table written by ``ingest_user_purchases``)."""
    p = purchases.withColumn(
        "month", dates.year_month(F.col("invoice_date"))
    )
    per_buyer = p.groupBy("country", "month", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(_amount()).alias("revenue")
    )
    return per_buyer.groupBy("country", "month").agg(
        F.sum("lines").cast("long").alias("lines"),
        money.sum_money_or_zero(F.col("revenue")).alias("net_revenue"),
        F.count("customer_id").alias("customers"),
    )


def top_stock_codes_by_revenue(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` stock codes by net revenue in each country.

    The ranking filter is recognised by Spark's window group limit, so each
    task keeps only its best ``top`` codes per country before the shuffle.
    """
    return top_stock_codes_by_revenue_from(inputs.accepted_purchases(spark, data_dir), top)


def top_stock_codes_by_revenue_from(purchases: DataFrame, top: int = 10) -> DataFrame:
    """``top_stock_codes_by_revenue`` over already accepted purchase lines (for example the typed
    operational table written by ``ingest_user_purchases``)."""
    p = purchases.where(F.col("country").isNotNull())
    revenue = p.groupBy("country", "stock_code").agg(
        money.sum_money_or_zero(_amount()).alias("net_revenue")
    )
    w = Window.partitionBy("country").orderBy(
        F.col("net_revenue").desc(), F.col("stock_code").asc_nulls_last()
    )
    ranked = revenue.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select(
        "country", F.col("rank").cast("int").alias("rank"), "stock_code", "net_revenue"
    )


def cancellation_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct invoices, cancelled invoices and their share per country."""
    return cancellation_rate_by_country_from(inputs.accepted_purchases(spark, data_dir))


def cancellation_rate_by_country_from(purchases: DataFrame) -> DataFrame:
    """``cancellation_rate_by_country`` over already accepted purchase lines (for example the typed
    operational table written by ``ingest_user_purchases``)."""
    p = purchases
    per_invoice = p.select("country", "invoice_number").distinct()
    out = per_invoice.groupBy("country").agg(
        F.count("invoice_number").alias("invoices"),
        F.count_if(money.is_cancellation(F.col("invoice_number"))).alias("cancelled"),
    )
    return out.select(
        "country",
        "invoices",
        F.col("cancelled").cast("long").alias("cancelled"),
        F.try_divide(F.col("cancelled").cast("double"), F.col("invoices").cast("double")).alias(
            "cancel_rate"
        ),
    )


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per invoice: smallest buyer id, earliest time, lines, units, total."""
    p = inputs.accepted_purchases(spark, data_dir)
    return invoice_summary(p)


def invoice_summary(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("invoice_number").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("invoice_date").alias("invoice_date"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        money.sum_money_or_zero(_amount()).alias("total"),
    )


DEFAULT_AS_OF = _dt.date(2023, 1, 1)


def customer_rfm(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recency (days since the last regular invoice), frequency (regular
    invoices) and monetary value (all lines, cancellations included)."""
    return customer_rfm_from(inputs.accepted_purchases(spark, data_dir), as_of)


def customer_rfm_from(purchases: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``customer_rfm`` over already accepted purchase lines (for example the typed
    operational table written by ``ingest_user_purchases``)."""
    p = purchases.where(F.col("customer_id").isNotNull())
    per_invoice = p.groupBy("customer_id", "invoice_number").agg(
        F.max("invoice_date").alias("last_ts"), F.sum(_amount()).alias("amount")
    )
    regular = ~money.is_cancellation(F.col("invoice_number"))
    out = per_invoice.groupBy("customer_id").agg(
        F.max(F.when(regular, F.col("last_ts"))).alias("last_ts"),
        F.count(F.when(regular, F.col("invoice_number"))).alias("frequency"),
        money.sum_money_or_zero(F.col("amount")).alias("monetary"),
    )
    return out.select(
        "customer_id",
        F.datediff(F.lit(as_of).cast("date"), F.to_date("last_ts")).cast("int").alias(
            "recency_days"
        ),
        "frequency",
        "monetary",
    )


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers per first-purchase month and months since it.

    Purchases are first reduced to distinct (customer, month) activity, so a
    customer contributes at most one row per month; the cohort is the
    minimum of those rows per customer (a window over one customer's months).
    """
    return monthly_cohort_retention_from(inputs.accepted_purchases(spark, data_dir))


def monthly_cohort_retention_from(purchases: DataFrame) -> DataFrame:
    """``monthly_cohort_retention`` over already accepted purchase lines (for example the typed
    operational table written by ``ingest_user_purchases``)."""
    p = purchases.where(
        F.col("customer_id").isNotNull() & ~_cancelled() & F.col("invoice_date").isNotNull()
    )
    month_index = F.year("invoice_date") * 12 + F.month("invoice_date") - 1
    activity = p.select("customer_id", month_index.alias("m")).distinct()
    with_cohort = activity.withColumn(
        "cohort", F.min("m").over(Window.partitionBy("customer_id"))
    )
    counts = with_cohort.groupBy("cohort", (F.col("m") - F.col("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active")
    )
    sizes = counts.where(F.col("months_since") == 0).select(
        "cohort", F.col("active").alias("cohort_size")
    )
    out = counts.join(sizes, "cohort")
    cohort_month = F.format_string(
        "%04d-%02d", (F.col("cohort") / 12).cast("int"), (F.col("cohort") % 12 + 1).cast("int")
    )
    return out.select(
        cohort_month.alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        F.col("active").cast("long").alias("active"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
    )


def product_pairs_in_invoices(
    spark: SparkSession, data_dir: str, min_invoices: int = 20
) -> DataFrame:
    """Pairs of stock codes that occur together on at least ``min_invoices``
    regular invoices.

    A pair can only reach the threshold if both codes do on their own, so
    codes below it are pruned first (Apriori pruning).  The surviving codes
    are numbered densely in code-point order (so comparing numbers compares
    the codes), and pairs are formed per invoice on those integers by a
    self-join whose output streams straight into a partial aggregation:
    pair rows are counted in the join's own pipeline and only per-task pair
    counts cross the shuffle.  The number of distinct pairs is bounded by
    the square of the product catalogue; adaptive execution splits an
    invoice far larger than the rest over several tasks.
    """
    return product_pairs_in_invoices_from(inputs.accepted_purchases(spark, data_dir), min_invoices)


def product_pairs_in_invoices_from(purchases: DataFrame, min_invoices: int = 20) -> DataFrame:
    """``product_pairs_in_invoices`` over already accepted purchase lines (for example the typed
    operational table written by ``ingest_user_purchases``)."""
    p = purchases.where(
        ~_cancelled() & F.col("invoice_number").isNotNull() & F.col("stock_code").isNotNull()
    )
    baskets = stored(p.select("invoice_number", "stock_code").distinct(), "baskets")
    frequent = (
        baskets.groupBy("stock_code")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_invoices)
        .select("stock_code")
    )
    codes = stored(surrogate_ids(frequent, "stock_code", "code"), "product-codes")
    coded = baskets.join(codes, "stock_code").select("invoice_number", "code")
    a = coded.select("invoice_number", F.col("code").alias("a"))
    b = coded.select("invoice_number", F.col("code").alias("b"))
    pairs = a.join(b, "invoice_number").where(F.col("a") < F.col("b"))
    counted = (
        pairs.groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("invoices"))
        .where(F.col("invoices") >= min_invoices)
    )
    names_a = codes.select(F.col("code").alias("a"), F.col("stock_code").alias("stock_a"))
    names_b = codes.select(F.col("code").alias("b"), F.col("stock_code").alias("stock_b"))
    named = counted.join(names_a, "a").join(names_b, "b")
    return named.select("stock_a", "stock_b", "invoices")


def stock_code_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a product's lowest selling price differs from the
    previous day it sold; the window sees one row per code and day."""
    return stock_code_price_changes_from(inputs.accepted_purchases(spark, data_dir))


def stock_code_price_changes_from(purchases: DataFrame) -> DataFrame:
    """``stock_code_price_changes`` over already accepted purchase lines (for example the typed
    operational table written by ``ingest_user_purchases``)."""
    p = purchases.where(
        (F.col("quantity") > 0) & F.col("unit_price").isNotNull() & F.col("invoice_date").isNotNull()
    )
    daily = p.groupBy("stock_code", F.to_date("invoice_date").alias("day")).agg(
        F.min("unit_price").alias("price")
    )
    w = Window.partitionBy("stock_code").orderBy("day")
    prev = daily.withColumn("old_price", F.lag("price").over(w))
    return prev.where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("price"))).select(
        "stock_code",
        F.col("day").alias("change_date"),
        "old_price",
        F.col("price").alias("new_price"),
    )


def buyers_without_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who bought but wrote no accepted review, with lines and net spend.

    Purchases are reduced to one row per customer before the anti join, so
    the join moves one row per customer rather than every line.
    """
    p = inputs.accepted_purchases(spark, data_dir).where(F.col("customer_id").isNotNull())
    per_customer = p.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"), money.sum_money_or_zero(_amount()).alias("net_spend")
    )
    reviewers = inputs.accepted_reviews(spark, data_dir).select(
        F.col("user_id").alias("reviewer")
    ).distinct()
    return per_customer.join(
        reviewers, per_customer["customer_id"].cast("long") == reviewers["reviewer"], "left_anti"
    )


def customer_true_spend_and_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uninflated spend next to review counts, for buyers and reviewers alike.

    Both sides are aggregated per customer before a full outer join, so no
    purchase is ever multiplied by a review.
    """
    p = inputs.accepted_purchases(spark, data_dir).where(F.col("customer_id").isNotNull())
    spend = p.groupBy(F.col("customer_id").cast("long").alias("customer_id")).agg(
        money.sum_money_or_zero(_amount()).alias("spend")
    )
    r = inputs.accepted_reviews(spark, data_dir)
    reviews = r.groupBy(F.col("user_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("positive_review").alias("positives")
    )
    out = spend.join(reviews, "customer_id", "full_outer")
    return out.select(
        "customer_id",
        "spend",
        F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
    )


def approx_distinct_customers_by_country(
    spark: SparkSession, data_dir: str, precision: int = 14
) -> DataFrame:
    """Estimated distinct buyers per country, from a sketch of 2**``precision`` registers.

    With 14 the standard error is below 1%, and small sets are counted almost
    exactly, so estimates stay well within 5%.
    """
    return approx_distinct_customers_by_country_from(
        inputs.accepted_purchases(spark, data_dir),
        precision,
    )


def approx_distinct_customers_by_country_from(
    purchases: DataFrame,
    precision: int = 14,
) -> DataFrame:
    """``approx_distinct_customers_by_country`` over already accepted purchase lines (for example the typed
    operational table written by ``ingest_user_purchases``)."""
    p = purchases.where(F.col("customer_id").isNotNull())
    return p.groupBy("country").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", precision)).cast("double").alias("est_customers")
    )


def approx_invoice_total_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate p50, p90 and p99 of invoice totals per country.

    ``percentile_approx`` keeps a mergeable quantile sketch per country
    (rank error at most n / accuracy), built by partial aggregation.
    """
    return approx_invoice_total_quantiles_from(
        inputs.accepted_purchases(spark, data_dir),
        accuracy,
    )


def approx_invoice_total_quantiles_from(purchases: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``approx_invoice_total_quantiles`` over already accepted purchase lines (for example the typed
    operational table written by ``ingest_user_purchases``)."""
    p = purchases
    totals = p.groupBy("country", "invoice_number").agg(
        F.coalesce(F.sum(_amount()), F.lit(0)).cast("double").alias("total")
    )
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    out = totals.groupBy("country").agg(q.alias("q"))
    return out.select(
        "country",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def duplicate_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw purchase lines delivered more than once (all nine columns equal,
    NULL equal to NULL), with the number of copies."""
    return repeated_rows(tables.user_purchase(spark, data_dir))


def repeated_rows(rows: DataFrame) -> DataFrame:
    """Every distinct row that occurs at least twice, with its number of ``copies``.

    Hashes are counted first, so that tasks hold whole rows only where a hash
    occurs twice, not every row they read.
    """
    cols = rows.columns
    hashed = rows.withColumn("_hash", F.xxhash64(*cols))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return (
        hashed.join(repeated, "_hash", "left_semi")
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def purchase_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines the typed load rejects, each with the first broken rule."""
    return purchase_ops.purchase_rejects(tables.user_purchase(spark, data_dir))


LANDING_DAY_PATTERN = r"^[^/]+/([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def landing_day(source_file):
    """The landing day in a landing-file name ``<input>/<yyyy-MM-dd>/<batch>``."""
    return F.try_to_date(F.regexp_extract(source_file, LANDING_DAY_PATTERN, 1), "yyyy-MM-dd")


def late_purchase_arrivals(spark: SparkSession, data_dir: str, late_days: int = 7) -> DataFrame:
    """Per landing day of the purchase files: accepted lines landed, lines
    landing more than ``late_days`` days after their invoice day, and the
    largest delay in days.  Lines whose file name carries no landing day
    form the NULL group."""
    p = inputs.accepted_purchases(spark, data_dir, keep_source_file=True)
    delay = F.datediff(landing_day(F.col("source_file")), F.to_date("invoice_date"))
    return p.groupBy(landing_day(F.col("source_file")).alias("landing_day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(delay > late_days).alias("late_lines"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


def spend_band_review_sentiment(
    spark: SparkSession, data_dir: str, bands: int = 5, accuracy: int = 10000
) -> DataFrame:
    """Do customers who spend more review more positively?

    Customers who both bought and reviewed are split into ``bands`` spend
    bands at approximate quantiles of their (uninflated) net spend; per band:
    customers, spend range, reviews, positives and the positive share.  The
    band limits come from one quantile-sketch aggregation (``bands - 1``
    numbers, collected to the driver) and are applied as literals.
    """
    p = inputs.accepted_purchases(spark, data_dir).where(F.col("customer_id").isNotNull())
    spend = p.groupBy(F.col("customer_id").cast("long").alias("customer_id")).agg(
        money.sum_money_or_zero(_amount()).alias("spend")
    )
    r = inputs.accepted_reviews(spark, data_dir)
    reviews = r.groupBy(F.col("user_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("positive_review").alias("positives")
    )
    both = spend.join(reviews, "customer_id")
    cuts = [i / bands for i in range(1, bands)]
    limits = both.agg(
        F.percentile_approx(F.col("spend").cast("double"), cuts, accuracy).alias("q")
    ).first()["q"] or []
    band = F.lit(len(limits) + 1)
    for i, limit in reversed(list(enumerate(limits, start=1))):
        band = F.when(F.col("spend").cast("double") <= F.lit(limit), F.lit(i)).otherwise(band)
    out = both.groupBy(band.cast("int").alias("spend_band")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.min("spend").alias("min_spend"),
        F.max("spend").alias("max_spend"),
        F.sum("reviews").cast("long").alias("reviews"),
        F.sum("positives").cast("long").alias("positives"),
    )
    return out.withColumn(
        "positive_rate", (F.col("positives") / F.col("reviews")).cast("double")
    )


def cancellation_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cancellation line with the latest earlier sale of the same
    customer and stock code (NULL sale columns when there is none)."""
    return cancellation_matches_from(inputs.accepted_purchases(spark, data_dir))


def cancellation_matches_from(purchases: DataFrame) -> DataFrame:
    """``cancellation_matches`` over already accepted purchase lines.

    Cancellations are lines of invoices starting with ``C``; sales are
    lines of other invoices.  Both need an invoice number, a customer, a
    stock code and a time.  The match is an as-of join (``operators.asof``): the sale with
    the latest ``invoice_date`` strictly before the cancellation, ties at
    one instant broken by the largest invoice number.  A customer with a
    large share of all lines is split across tasks by time.
    """
    from starloom.operators.asof import asof_join

    known = (
        F.col("invoice_number").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("stock_code").isNotNull()
        & F.col("invoice_date").isNotNull()
    )
    lines = purchases.where(known)
    cancels = lines.where(_cancelled()).select(
        "invoice_number", "customer_id", "stock_code", "invoice_date", "quantity"
    )
    sales = lines.where(~_cancelled()).select(
        "customer_id", "stock_code", "invoice_date", "invoice_number"
    )
    matched = asof_join(
        cancels, sales, ["customer_id", "stock_code"], "invoice_date", ["invoice_number"]
    )
    return matched.select(
        "invoice_number",
        "customer_id",
        "stock_code",
        "invoice_date",
        "quantity",
        F.col("match.invoice_number").alias("sale_invoice_number"),
        F.col("match.time").alias("sale_invoice_date"),
    )
