"""Test that sketches, customer similarity and audit sampling stay within their error bounds."""

import math

import pytest

from tallyhouse.analytics import approximate, jobs
from tallyhouse.crosscheck import build_statement
from tallyhouse.sources.inputs import read_input
from tests.comparison import ResultInspector, assert_same_rows


@pytest.fixture(params=["larger_sample_dir", "odd_dir"])
def run(request, spark):
    data_dir = request.getfixturevalue(request.param)
    return lambda job: ResultInspector(job(spark, data_dir), data_dir)


def test_distinct_counts_are_within_five_percent(run):
    inspector = run(jobs.approx_distinct_rollup)
    inspector.define(
        "exact",
        """select grouping(invoice_month, country) as rollup_level, invoice_month, country,
               count(*) as line_count, count(distinct invoice_id) as invoices,
               count(distinct nullif(customer_id, -1)) as customers,
               count(distinct stock_code) as products
           from (select *, date_trunc('month', invoice_date)::date as invoice_month from lines)
           group by cube (invoice_month, country)""",
    )
    inspector.assert_columns_are(
        "select * exclude (invoices, customers, products) from exact"
    )
    for name in ("invoices", "customers", "products"):
        inspector.assert_none(
            f"""from result r join exact e on r.country is not distinct from e.country
                    and r.invoice_month is not distinct from e.invoice_month
                where (abs(approx_{name} - {name}) <= sign({name}) * greatest(2, {name} / 20))
                    is not true"""
        )


def test_quantiles_are_observed_amounts_within_rank_error(run):
    inspector = run(jobs.approx_line_amount_quantiles)
    inspector.define(
        "ranked",
        """select date_trunc('month', invoice_date)::date as invoice_month, transaction_type,
               line_amount, row_number() over (
                   partition by invoice_month, transaction_type order by line_amount) as place
           from lines""",
    )
    inspector.assert_columns_are(
        """select invoice_month, transaction_type, count(*) as line_count,
               unnest([1, 25, 50, 75, 99]) as percent_point
           from ranked group by 1, 2"""
    )
    inspector.assert_none(
        """from result r anti join ranked e on r.invoice_month = e.invoice_month
               and r.transaction_type = e.transaction_type and approx_amount = line_amount
               and abs(place - line_count * percent_point / 100) <= line_count / 200 + 1"""
    )


def test_approx_rfm_scores_match_percent_rank_within_tolerance(run):
    inspector = run(jobs.approx_rfm_scores)
    base_sql = build_statement("customer_rfm_base")
    inspector.assert_columns_are(
        f"select * exclude (last_purchase_date) from ({base_sql})"
    )
    sort_exprs = {"r_score": "-recency", "f_score": "frequency", "m_score": "monetary"}
    for score, sort_expr in sort_exprs.items():
        inspector.assert_none(
            f"""select *, (rank() over (order by {sort_expr}) - 1) / count(*) over () as worse,
                    0.01 + 1 / count(*) over () as slack
                from result
                qualify {score} not between 1 + floor(5 * greatest(worse - slack, 0))
                        and least(1 + floor(5 * (worse + slack)), 5)
                    or {score} <> max({score}) over (order by {sort_expr})"""
        )


def test_best_sellers_are_complete_and_counts_are_within_error_bound(run):
    inspector = run(jobs.approx_best_sellers)
    inspector.define(
        "exact",
        """select date_trunc('quarter', invoice_date)::date as quarter_start, stock_code,
               count(*) as sold, sum(count(*)) over (partition by quarter_start)::bigint as n
           from purchases group by 1, 2""",
    )
    inspector.assert_none(
        """from exact full join result using (quarter_start, stock_code)
           where if(approx_lines is null, sold < 0.005 * n,
               sold >= 0.004 * n and abs(approx_lines - sold) <= 0.001 * n and quarter_lines = n
           ) is not true"""
    )


def test_similar_customers_match_exact_result(run):
    inspector = run(jobs.similar_customers)
    inspector.assert_columns_are(build_statement("similar_customers"))
    assert inspector.tables["result"].num_rows


def test_audit_sample_is_stratified_and_unbiased(run):
    inspector = run(jobs.invoice_audit_sample)
    inspector.define(
        "invoices",
        """select *, count(*) over stratum as stratum_size,
               stratum_size / ceil(stratum_size / 50) as weight,
               row_number() over (stratum order by invoice_id) as by_id,
               row_number() over (stratum order by net_revenue, invoice_id) as by_value
           from (select invoice_id, date_trunc('month', min(invoice_date))::date as invoice_month,
                   invoice_id like 'C%' as is_cancelled, count(*) as line_count,
                   sum(line_amount) as net_revenue
               from lines group by 1)
           window stratum as (partition by invoice_month, is_cancelled)""",
    )
    inspector.assert_none(
        "from result except all select * exclude (by_id, by_value) from invoices"
    )
    inspector.assert_columns_are(
        "select invoice_month, is_cancelled from invoices where by_id <= ceil(stratum_size / 50)"
    )
    for rank_col in ("by_id", "by_value"):
        sample_size, deviation = inspector.row(f"""select count(*),
                    sum(({rank_col} <= stratum_size // 2)::int - stratum_size // 2 / stratum_size)
                from invoices semi join result using (invoice_id)""")
        assert abs(deviation) <= 2 * math.sqrt(sample_size) + 1


def test_audit_sample_does_not_depend_on_row_order(spark, odd_dir):
    raw_df = read_input(spark, odd_dir, "raw_invoice")
    assert_same_rows(
        approximate.sample_invoices_for_audit(raw_df),
        approximate.sample_invoices_for_audit(raw_df.repartition(5)),
    )
