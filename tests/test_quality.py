"""Each type of data quality check must fail on an injected defect and identify it."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr

from tallyhouse.models.catalog import LINES, RAW
from tallyhouse.quality import baseline, jobs
from tallyhouse.quality.audits import drift_by_day
from tallyhouse.quality.checks import (
    AcceptedValues,
    DataQualityError,
    NotNull,
    Relationship,
    RevenueSplit,
    Unique,
    evaluate_checks,
    build_failing_rows_report,
    assert_checks_pass,
    run_checks,
)
from tallyhouse.quality.freshness import check_freshness
from tallyhouse.quality.profile import profile_columns
from tallyhouse.quality.suite import LINES_MATCH_RAW
from tallyhouse.sources.inputs import create_literal_df
from tests.builders import (
    to_datetime,
    make_line,
    make_star_schema,
    get_query_plan,
    make_raw_df,
    collect_rows,
    make_sheet_row,
    make_sheets_df,
    collect_values,
    write_tables,
)

NOT_NULL = NotNull("child", ("id", "kind"))
UNIQUE = Unique("child", ("id",))
ACCEPTED = AcceptedValues("child", "kind", ("a", "b"))
RELATED = Relationship("child", "id", "parent", "key")


@pytest.fixture(scope="module")
def tables(spark):
    child_rows = [
        (1, "a"),
        (1, "b"),
        (2, "A"),
        (3, None),
        (3, "a"),
        (None, "a"),
        (None, "a"),
    ]
    return {
        "child": create_literal_df(spark, child_rows, "id int, kind string"),
        "parent": create_literal_df(spark, [(1,), (1,), (2,), (None,)], "key int"),
    }


def test_reports_count_violations(tables):
    assert collect_rows(NOT_NULL.report(tables), "column_name", "null_rows") == [
        ("id", 2),
        ("kind", 1),
    ]
    assert collect_rows(UNIQUE.report(tables)) == [("child", "id", 5, 2, 4, False)]
    assert collect_rows(RELATED.report(tables)) == [("id", 7, 2, 1, False)]
    values = collect_rows(
        ACCEPTED.report(tables), "found_value", "row_count", "accepted"
    )
    assert values == [("A", 1, False), ("a", 4, True), ("b", 1, True)]


def test_failing_rows_identify_violations(tables):
    assert collect_rows(NOT_NULL.failing_rows(tables)) == [
        (None, "a"),
        (None, "a"),
        (3, None),
    ]
    assert collect_rows(UNIQUE.failing_rows(tables)) == [(1, 2), (3, 2)]
    assert collect_rows(ACCEPTED.failing_rows(tables)) == [(2, "A")]
    assert collect_rows(RELATED.failing_rows(tables)) == [(3, 2)]


def test_failing_rows_report_includes_full_row_and_check_type(spark, tables):
    report = build_failing_rows_report(
        spark, evaluate_checks([UNIQUE, ACCEPTED, RELATED], tables), tables
    )
    actual = collect_rows(report, "test_kind", "failing_values", "row")
    assert [
        (kind, *values, *json.loads(row).values()) for kind, values, row in actual
    ] == [
        ("accepted_values", "A", 2, "A"),
        ("relationships", "3", 3, "a"),
        ("relationships", "3", 3, None),
        ("unique", "1", 1, "a"),
        ("unique", "1", 1, "b"),
        ("unique", "3", 3, "a"),
        ("unique", "3", 3, None),
    ]


def test_mixed_check_types_run_together(tables):
    checks = [NOT_NULL, UNIQUE, ACCEPTED, RELATED, Unique("child", ("id", "kind"))]
    failure_counts = dict(
        collect_rows(run_checks(checks, tables), "demand", "failing_rows")
    )
    assert [failure_counts[check.demand] for check in checks] == [3, 2, 1, 1, 0]
    with pytest.raises(DataQualityError, match="child: id found in parent"):
        assert_checks_pass(checks[-2:], tables)


@pytest.mark.parametrize(
    ("fact_prices", "raw_prices", "passed"),
    [
        (["1.01"], ["1"], True),
        (["1.02"], ["1"], False),
        ([], ["0"], False),
        ([], [], True),
    ],
)
def test_reconciliation(spark, fact_prices, raw_prices, passed):
    fact_df = make_star_schema(
        spark, [make_line(price=price) for price in fact_prices]
    ).lines
    raw_df = make_raw_df(spark, [make_line(price=price) for price in raw_prices])
    assert collect_values(
        LINES_MATCH_RAW.report({LINES: fact_df, RAW: raw_df}), "passed"
    ) == [passed]


@pytest.mark.parametrize(
    ("error", "passed"), [("0.01", True), ("0.02", False), ("null", False)]
)
def test_revenue_split(spark, error, passed):
    mart_df = make_star_schema(spark, [make_line()])["mart_revenue_daily"]
    modified_df = mart_df.withColumn(
        "merchandise_revenue", expr(f"merchandise_revenue + {error}")
    )
    report = RevenueSplit("mart", "day", "invoice_date").report({"mart": modified_df})
    assert collect_values(report, "passed") == [passed]


def test_dq_jobs_detect_violations_in_stored_tables(spark, warehouse, odd_dir):
    fact_df = make_star_schema(spark, [make_line(code="NOWHERE")])[LINES]
    warehouse.store(LINES, fact_df.union(fact_df))

    def collect_failures(job, column):
        return collect_values(
            job(spark, odd_dir, warehouse.root).filter("not passed"), column
        )

    assert LINES in collect_failures(jobs.dq_unique, "table_name")
    assert "current" in collect_failures(jobs.dq_relationships, "dimension_state")
    assert "lines_vs_raw" in collect_failures(jobs.dq_reconcile_totals, "check_name")


def test_suite_reports_duplicate_key_and_dropped_model(spark, warehouse, tmp_path):
    job_args = (
        spark,
        write_tables(tmp_path / "inputs", raw_invoice=[make_line()]),
        warehouse.root,
    )
    assert collect_values(jobs.dq_suite(*job_args), "passed") == [True] * 52
    for job, raw_scans in (
        (jobs.dq_not_null, 2),
        (jobs.dq_unique, 1),
        (jobs.dq_relationships, 2),
    ):
        assert (
            get_query_plan(job(*job_args)).count("/raw_invoice.parquet]") == raw_scans
        )

    customers_df = warehouse.read("dim_customers")
    warehouse.store(
        "dim_customers", customers_df.union(customers_df.filter("customer_id = 7"))
    )
    unique_check = ("unique", "dim_customers", "customer_id")
    assert collect_rows(jobs.dq_failing_rows(*job_args)) == [
        (*unique_check, None, "7", 2)
    ]
    warehouse.table("mart_revenue_by_country").drop_if_exists()
    assert collect_rows(
        jobs.dq_suite(*job_args).filter("not passed").drop("demand", "passed")
    ) == [
        ("not_null", "mart_revenue_by_country", "country", None),
        (*unique_check, 1),
        ("unique", "mart_revenue_by_country", "country", None),
    ]
    assert not warehouse.held("mart_revenue_by_country")

    warehouse.store("dim_customers", customers_df)
    assert jobs.dq_failing_rows(*job_args).isEmpty()
    assert warehouse.read(jobs.OFFENDING_ROWS).isEmpty()


def test_profile_orders_values_by_native_column_type(spark_at_scale):
    lines = [
        make_line(
            code=" a",
            quantity=10,
            price="-0.5",
            when="2011-03-13 02:30:00.25",
            customer=None,
        ),
        make_line(
            code="A",
            quantity=9,
            price="2",
            when="2011-03-13 02:30:00.75",
            customer=None,
        ),
        make_line(code="", quantity=100, price="2", when="2011-04-01"),
    ]
    columns = "stock_code", "quantity", "unit_price", "invoice_date", "customer_id"
    profile = collect_rows(
        profile_columns(make_raw_df(spark_at_scale, lines), columns, "invoice_date")
    )
    assert profile[:5] == [
        ("2011-03", "customer_id", 2, 2, 0, None, None, None, None, 0),
        ("2011-03", "invoice_date", 2, 0, 2, None, *["2011-03-13 02:30:00"] * 3, 1),
        ("2011-03", "quantity", 2, 0, 2, None, "9", "10", "9", 1),
        ("2011-03", "stock_code", 2, 0, 2, 1, " a", "A", " a", 1),
        ("2011-03", "unit_price", 2, 0, 2, None, "-0.50", "2.00", "-0.50", 1),
    ]
    assert profile[14:] == [
        ("all", "unit_price", 3, 0, 2, None, "-0.50", "2.00", "2.00", 2)
    ]


def test_drift_detects_missing_duplicate_and_changed_row_with_same_totals(spark):
    days = [f"2011-01-0{day}" for day in (1, 2, 2, 3)]
    raw_rows = [
        make_line(when=days[0]),
        make_line(when=days[1]),
        make_line(when=days[3], description=None),
    ]
    drift_df = drift_by_day(
        make_sheets_df(spark, [make_sheet_row(when=d) for d in days]),
        make_raw_df(spark, raw_rows),
    )
    assert collect_rows(drift_df) == [
        (date(2011, 1, 2), 2, 1, 1, 0, 1),
        (date(2011, 1, 3), 1, 1, 1, 1, 0),
    ]


def test_freshness_warns_only_after_36_hours(spark_at_scale):
    loaded_at = to_datetime("2012-03-10 12:00")
    ages = [-1.5, 129_600.9, 129_601]
    check_times = [loaded_at + timedelta(seconds=age) for age in ages]
    actual_df = check_freshness(
        make_raw_df(spark_at_scale, [make_line(loaded=loaded_at), make_line()]),
        check_times,
    )
    expected = [(-1, "pass"), (129_600, "pass"), (129_601, "warn")]
    assert collect_rows(actual_df, "age_seconds", "status") == expected


def test_baseline_comparison_reports_every_status(spark, tmp_path):
    path = tmp_path / "baseline.csv"
    path.write_text(
        "invoice_mth,net_revenue\n2011-01-01,1.01\n2011-02-01,1.02\n2011-03-01,5\n"
    )
    lines = [make_line(when=f"2011-0{month}-09") for month in (1, 2, 4)]
    comparison_df = baseline.compare_with_baseline(
        make_star_schema(spark, lines)["mart_revenue_monthly"],
        baseline.read_baseline(spark, str(path), 3),
    )
    assert collect_rows(comparison_df, "invoice_month", "difference", "status") == [
        (date(2011, 1, 1), Decimal("-0.01"), "match"),
        (date(2011, 2, 1), Decimal("-0.02"), "differs"),
        (date(2011, 3, 1), None, "missing"),
        (date(2011, 4, 1), None, "extra"),
    ]
    with pytest.raises(DataQualityError, match="3 months instead of 4"):
        baseline.read_baseline(spark, str(path), 4)
