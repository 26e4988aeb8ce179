"""Approximate summaries against exact counts; the rating model against a baseline."""

import math

from pyspark.sql import functions as F

from starloom.functions import text
from starloom.plans import inputs, model, review_logs, reviews, sales
from starloom.sources import tables


def test_distinct_customer_estimates_within_bound(spark, sf01):
    est = {r.country: r.est_customers for r in sales.approx_distinct_customers_by_country(spark, sf01).collect()}
    p = inputs.accepted_purchases(spark, sf01).where(F.col("customer_id").isNotNull())
    exact = {r.country: r.n for r in p.groupBy("country").agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, (k, est[k], n)


def test_distinct_reviewer_estimates_within_bound(spark, sf01):
    est = {r.location: r.est_reviewers for r in review_logs.approx_distinct_reviewers_by_location(spark, sf01).collect()}
    r = inputs.accepted_reviews(spark, sf01)
    lg = inputs.accepted_logs(spark, sf01)
    exact = {
        row.location: row.n
        for row in r.join(lg, r.review_id == lg.log_id)
        .groupBy("location")
        .agg(F.countDistinct("user_id").alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_quantiles_within_rank_bound(spark, sf01):
    got = {r.country: r for r in sales.approx_invoice_total_quantiles(spark, sf01).collect()}
    p = inputs.accepted_purchases(spark, sf01)
    totals = (
        p.groupBy("country", "invoice_number")
        .agg(F.coalesce(F.sum(F.col("quantity") * F.col("unit_price")), F.lit(0)).cast("double").alias("t"))
        .groupBy("country")
        .agg(F.sort_array(F.collect_list("t")).alias("ts"))
        .collect()
    )
    for row in totals:
        ts, n = row.ts, len(row.ts)
        tol = max(1, math.ceil(0.01 * n))
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = getattr(got[row.country], name)
            target = math.ceil(q * n)
            ranks = [i + 1 for i, t in enumerate(ts) if t == value]
            assert ranks and min(abs(r - target) for r in ranks) <= tol, (row.country, name)


def test_top_words_within_bound(spark, sf01):
    got = reviews.approx_top_review_words(spark, sf01).collect()
    assert [r["rank"] for r in got] == list(range(1, 51))
    raw = tables.movie_review(spark, sf01)
    words = raw.select(
        F.explode(text.remove_stop_words(text.tokenize(F.col("review_str")))).alias("w")
    ).where(F.col("w") != "")
    exact = {r.w: r.n for r in words.groupBy("w").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    for r in got:
        assert abs(r.est_count - exact[r.word]) <= 0.001 * total
    fiftieth = sorted(exact.values(), reverse=True)[49]
    listed = {r.word for r in got}
    for w, n in exact.items():
        if n > fiftieth + 0.002 * total:
            assert w in listed


def test_rating_model_beats_most_frequent_rating(spark, sf01):
    pred = model.review_rating_model(spark, sf01)
    examples = model.rating_examples(spark, sf01)
    held = examples.where(F.col("review_id") % 10 == 0)
    train = examples.where(F.col("review_id") % 10 != 0)
    mode = train.groupBy("rating_value").count().orderBy(F.desc("count"), "rating_value").first()[0]
    joined = held.join(pred, "review_id")
    row = joined.agg(
        F.avg(F.abs(F.col("predicted_rating") - F.col("rating_value"))).alias("mae"),
        F.avg(F.abs(F.lit(mode) - F.col("rating_value"))).alias("base"),
    ).first()
    assert row.mae < row.base
    assert pred.count() == held.select("review_id").distinct().count()
    assert pred.where(~F.col("predicted_rating").between(1, 5)).count() == 0


def test_spend_bands_cover_every_reviewing_buyer(spark, sf01):
    bands = sales.spend_band_review_sentiment(spark, sf01).orderBy("spend_band").collect()
    truth = sales.customer_true_spend_and_reviews(spark, sf01).where(
        F.col("spend").isNotNull() & (F.col("reviews") > 0)
    )
    assert sum(b.customers for b in bands) == truth.count()
    assert sum(b.reviews for b in bands) == truth.agg(F.sum("reviews")).first()[0]
    assert [b.spend_band for b in bands] == list(range(1, len(bands) + 1))
    for lower, upper in zip(bands, bands[1:]):
        assert lower.max_spend <= upper.min_spend
    sizes = [b.customers for b in bands]
    assert max(sizes) <= 2 * min(sizes) + 5
