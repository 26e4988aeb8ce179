"""Every batch job by name; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from starloom.plans import (
    chart,
    erasure,
    loading,
    model,
    recommend,
    refresh,
    review_logs,
    reviewers,
    reviews,
    sales,
    warehouse,
)

JOBS = {
    # purchases
    "customer_net_spend": sales.customer_net_spend,
    "monthly_revenue_by_country": sales.monthly_revenue_by_country,
    "top_stock_codes_by_revenue": sales.top_stock_codes_by_revenue,
    "cancellation_rate_by_country": sales.cancellation_rate_by_country,
    "invoice_totals": sales.invoice_totals,
    "customer_rfm": sales.customer_rfm,
    "monthly_cohort_retention": sales.monthly_cohort_retention,
    "product_pairs_in_invoices": sales.product_pairs_in_invoices,
    "stock_code_price_changes": sales.stock_code_price_changes,
    "customer_true_spend_and_reviews": sales.customer_true_spend_and_reviews,
    "buyers_without_reviews": sales.buyers_without_reviews,
    "approx_distinct_customers_by_country": sales.approx_distinct_customers_by_country,
    "approx_invoice_total_quantiles": sales.approx_invoice_total_quantiles,
    "duplicate_purchase_lines": sales.duplicate_purchase_lines,
    "purchase_load_rejects": sales.purchase_load_rejects,
    "late_purchase_arrivals": sales.late_purchase_arrivals,
    "spend_band_review_sentiment": sales.spend_band_review_sentiment,
    "cancellation_matches": sales.cancellation_matches,
    # reviews
    "tokenize_reviews": reviews.tokenize_reviews,
    "remove_review_stop_words": reviews.remove_review_stop_words,
    "explode_review_tokens": reviews.explode_review_tokens,
    "classify_reviews": reviews.classify_reviews,
    "positive_reviews_by_customer": reviews.positive_reviews_by_customer,
    "conflicting_review_ids": reviews.conflicting_review_ids,
    "approx_top_review_words": reviews.approx_top_review_words,
    "review_rating_model": model.review_rating_model,
    # review logs
    "positive_rate_by_log_attribute": review_logs.positive_rate_by_log_attribute,
    "positive_rate_by_season": review_logs.positive_rate_by_season,
    "rating_distribution_by_device": review_logs.rating_distribution_by_device,
    "rating_vs_positive_flag": review_logs.rating_vs_positive_flag,
    "daily_review_volume": review_logs.daily_review_volume,
    "reviews_without_logs": review_logs.reviews_without_logs,
    "logs_without_reviews": review_logs.logs_without_reviews,
    "log_attribute_profile": review_logs.log_attribute_profile,
    "attribute_value_variants": review_logs.attribute_value_variants,
    "approx_distinct_reviewers_by_location": review_logs.approx_distinct_reviewers_by_location,
    "log_parse_rejects": review_logs.log_parse_rejects,
    "required_column_violations": review_logs.required_column_violations,
    "parse_xml_sql_function": review_logs.parse_xml_sql_function,
    # chart
    "chart_monthly_revenue": chart.chart_monthly_revenue,
    "chart_top_artists": chart.chart_top_artists,
    "chart_song_history": chart.chart_song_history,
    "chart_country_number_ones": chart.chart_country_number_ones,
    "chart_country_coverage": chart.chart_country_coverage,
    "chart_rank_movement": chart.chart_rank_movement,
    # loading, staging and the warehouse
    "ingest_user_purchases": loading.ingest_user_purchases,
    "ingest_chart_data": loading.ingest_chart_data,
    "copy_purchases_to_warehouse": loading.copy_purchases_to_warehouse,
    "export_purchases_csv": loading.export_purchases_csv,
    "bulk_text_round_trip": loading.bulk_text_round_trip,
    "review_csv_round_trip": loading.review_csv_round_trip,
    "log_xml_file_scan": loading.log_xml_file_scan,
    "purchases_jdbc_round_trip": loading.purchases_jdbc_round_trip,
    "rows_per_source_file": loading.rows_per_source_file,
    "stage_positive_reviews": warehouse.stage_positive_reviews,
    "stamp_review_insert_time": warehouse.stamp_review_insert_time,
    "stage_review_logs": warehouse.stage_review_logs,
    "extract_log_ratings": warehouse.extract_log_ratings,
    "list_stage_files": warehouse.list_stage_files,
    "load_movie_review_warehouse": warehouse.load_movie_review_warehouse,
    "load_log_reviews_warehouse": warehouse.load_log_reviews_warehouse,
    "dim_date": warehouse.dim_date,
    "dim_devices": warehouse.dim_devices,
    "dim_location": warehouse.dim_location,
    "dim_os": warehouse.dim_os,
    "dim_browser": warehouse.dim_browser,
    "fact_movie_analytics": warehouse.fact_movie_analytics,
    "export_fact_csv": warehouse.export_fact_csv,
    "build_warehouse": warehouse.build_warehouse,
    "refresh_warehouse_daily": refresh.refresh_warehouse_daily,
    "erase_customers": erasure.erase_customers,
    # customers
    "recommend_products": recommend.recommend_products,
    "linked_reviewer_groups": reviewers.linked_reviewer_groups,
}
