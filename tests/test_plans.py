"""Physical plan checks: pruning, pushdown, no Python in the hot path, no cartesian joins."""

from conftest import plan_text
from starloom.plans import chart, review_logs, reviews, sales, warehouse


def _plan(df) -> str:
    return plan_text(df)


def test_scans_read_only_needed_columns(spark, sf01):
    plan = _plan(sales.cancellation_rate_by_country(spark, sf01))
    read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schemas
    assert all("detail" not in line or "invoice_number" in line for line in read_schemas)
    assert "source_file" not in "".join(read_schemas)


def test_filters_reach_the_scan(spark, sf01):
    plan = _plan(sales.customer_net_spend(spark, sf01))
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan


def test_no_python_in_purchase_and_review_jobs(spark, sf01):
    for job in (
        sales.customer_net_spend,
        sales.top_stock_codes_by_revenue,
        sales.product_pairs_in_invoices,
        reviews.classify_reviews,
        reviews.approx_top_review_words,
        chart.chart_country_coverage,
    ):
        plan = _plan(job(spark, sf01))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_xml_parse_runs_once_per_record(spark, sf01):
    plan = plan_text(review_logs.log_parse_rejects(spark, sf01), "simple")
    assert plan.count("ArrowEvalPython") == 1


def test_no_cartesian_products(spark, sf01):
    for job in (
        warehouse.fact_query,
        review_logs.positive_rate_by_log_attribute,
        sales.product_pairs_in_invoices,
        sales.customer_true_spend_and_reviews,
    ):
        plan = _plan(job(spark, sf01))
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, job.__name__


def test_repeated_rows_are_found_by_hash_before_whole_rows_are_counted(spark):
    # Made up: NULL equals NULL, the empty string doesn't.
    rows = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), (None, 2), (None, 2), ("", 2), ("b", None)], "t string, n int")
    found = sales.repeated_rows(rows)
    assert {tuple(r) for r in found.collect()} == {("a", 1, 2), (None, 2, 3)}
    plan = plan_text(sales.repeated_rows(rows), "simple")
    assert plan.rindex("keys=[t#") < plan.index("LeftSemi") < plan.index("keys=[_hash#")
