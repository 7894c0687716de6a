"""Compare each job that has an exact SQL equivalent with that query's result in DuckDB.

Each job runs on sample, empty and edge-case tables. Edge-case runs use the job's large-scale plans.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.crosscheck import build_statement
from tallyhouse.jobs import JOBS
from tests.comparison import assert_same_table, run_sql

# Smoke-tested on every dataset; other tests check these against full builds, bounds or baselines.
JOBS_WITHOUT_SQL = {
    "approx_best_sellers",
    "approx_distinct_rollup",
    "approx_line_amount_quantiles",
    "approx_rfm_scores",
    "customer_repurchase_model",
    "customer_rfm_clusters",
    "customer_value_forecast",
    "daily_revenue_forecast",
    "dq_suite",
    "invoice_audit_sample",
    "mart_refresh_by_month",
    "product_demand_forecast",
    "product_recommendations",
    "return_risk_model",
    "stock_code_type_suggestions",
    "stream_exports_to_marts",
    "warehouse_release_gate",
}
SQL_NAME_BY_JOB = {job: job for job in JOBS if job not in JOBS_WITHOUT_SQL} | {
    "dim_date": "covering_calendar",
    "fct_invoice_lines_incremental": "fct_invoice_lines",
    "dim_customers_merge": "dim_customers",
    "stream_load_exports": "export_file_outcomes",
    "stream_fact_upsert": "fct_invoice_lines",
    "stream_revenue_daily": "mart_revenue_daily",
    "stream_dim_products": "dim_products",
    "stream_customer_rfm_base": "customer_rfm_base",
    "stream_load_monitor": "load_log",
    "stream_return_cover": "return_cover",
    "stream_order_sessions": "order_sessions",
    "stream_trending_products": "trending_products",
}
SETUPS = {
    "sample": ("spark", "sample_dir"),
    "empty": ("spark", "empty_dir"),
    "odd": ("spark_at_scale", "odd_dir"),
}


def compare(job, session, data_dir):
    actual = JOBS[job](session, data_dir).toArrow()
    if job in SQL_NAME_BY_JOB:
        assert_same_table(
            actual, run_sql(data_dir, build_statement(SQL_NAME_BY_JOB[job]))
        )


@pytest.fixture(scope="session")
def comparisons(request):
    """Run the selected comparisons concurrently, since small tables leave most cores idle."""
    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=3)
    yield {
        (case["job"], case["tables"]): pool.submit(
            compare, case["job"], *map(request.getfixturevalue, SETUPS[case["tables"]])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("tables", SETUPS)
def test_job_matches_reference_sql(comparisons, tables, job):
    comparisons[job, tables].result()
