"""Spark jobs against their DuckDB reference SQL, on regular and odd data."""

import pytest

from conftest import assert_same_rows, duck_rows, spark_rows
from starloom.plans import chart, loading, reviews, sales, warehouse
from starloom.plans.sql import reference_sql

CASES = {
    "customer_net_spend": (sales.customer_net_spend, "customer_net_spend"),
    "monthly_revenue_by_country": (sales.monthly_revenue_by_country, "monthly_revenue_by_country"),
    "top_stock_codes_by_revenue": (sales.top_stock_codes_by_revenue, "top_stock_codes_by_revenue"),
    "cancellation_rate_by_country": (
        sales.cancellation_rate_by_country,
        "cancellation_rate_by_country",
    ),
    "invoice_totals": (sales.invoice_totals, "invoice_totals"),
    "customer_rfm": (sales.customer_rfm, "customer_rfm"),
    "monthly_cohort_retention": (sales.monthly_cohort_retention, "monthly_cohort_retention"),
    "product_pairs_in_invoices": (sales.product_pairs_in_invoices, "product_pairs_in_invoices"),
    "stock_code_price_changes": (sales.stock_code_price_changes, "stock_code_price_changes"),
    "customer_true_spend_and_reviews": (
        sales.customer_true_spend_and_reviews,
        "customer_true_spend_and_reviews",
    ),
    "buyers_without_reviews": (sales.buyers_without_reviews, "buyers_without_reviews"),
    "duplicate_purchase_lines": (sales.duplicate_purchase_lines, "duplicate_purchase_lines"),
    "purchase_load_rejects": (sales.purchase_load_rejects, "purchase_load_rejects"),
    "ingest_user_purchases": (loading.ingest_user_purchases, "accepted_purchases"),
    "bulk_text_round_trip": (loading.bulk_text_round_trip, "accepted_purchases"),
    "export_purchases_csv": (loading.export_purchases_csv, "accepted_purchases"),
    "purchases_jdbc_round_trip": (loading.purchases_jdbc_round_trip, "accepted_purchases"),
    "copy_purchases_to_warehouse": (loading.copy_purchases_to_warehouse, "accepted_purchases"),
    "classify_reviews": (reviews.classify_reviews, "classify_reviews"),
    "stage_positive_reviews": (warehouse.stage_positive_reviews, "stage_positive_reviews"),
    "load_movie_review_warehouse": (warehouse.load_movie_review_warehouse, "accepted_reviews"),
    "positive_reviews_by_customer": (
        reviews.positive_reviews_by_customer,
        "positive_reviews_by_customer",
    ),
    "conflicting_review_ids": (reviews.conflicting_review_ids, "conflicting_review_ids"),
    "review_csv_round_trip": (loading.review_csv_round_trip, "review_csv_round_trip"),
    "rows_per_source_file": (loading.rows_per_source_file, "rows_per_source_file"),
    "ingest_chart_data": (loading.ingest_chart_data, "accepted_chart"),
    "chart_monthly_revenue": (chart.chart_monthly_revenue, "chart_monthly_revenue"),
    "chart_top_artists": (chart.chart_top_artists, "chart_top_artists"),
    "chart_song_history": (chart.chart_song_history, "chart_song_history"),
    "chart_country_number_ones": (chart.chart_country_number_ones, "chart_country_number_ones"),
    "chart_country_coverage": (chart.chart_country_coverage, "chart_country_coverage"),
    "late_purchase_arrivals": (sales.late_purchase_arrivals, "late_purchase_arrivals"),
    "chart_rank_movement": (chart.chart_rank_movement, "chart_rank_movement"),
    "cancellation_matches": (sales.cancellation_matches, "cancellation_matches"),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    job, sql_name = CASES[name]
    df = job(spark, data_dir)
    expected = duck_rows(data_dir, reference_sql(sql_name))
    assert_same_rows(spark_rows(df), expected, f"{name}@{folder}")
