"""Tests for each model's business logic, using inputs small enough to verify by hand."""

from datetime import date

import pytest

from tallyhouse.functions.dates import date_range
from tallyhouse.models import marts, rfm
from tallyhouse.models.catalog import CALENDAR, LINES, StarSchema
from tallyhouse.models.dimensions import (
    STANDARD_CALENDAR,
    get_calendar_bounds,
    build_date_dimension,
)
from tallyhouse.models.facts import aggregate_invoice_parts
from tallyhouse.models.star import with_dimensions
from tests.builders import (
    to_datetime,
    make_line,
    make_star_schema,
    make_raw_df,
    collect_rows,
    collect_values,
)
from tests.comparison import assert_same_rows


def test_transaction_type_precedence_is_return_then_code_then_price(spark):
    lines = [
        make_line("1"),
        make_line("2", price="0"),
        make_line("3", " post", price="0"),
        make_line("4", "D", price="-5"),
        make_line("C5", "POST"),
        make_line("C6", price="0"),
        make_line("c7", quantity=-1),
    ]
    classified_df = make_star_schema(spark, lines).lines
    assert collect_rows(
        classified_df, "invoice_id", "transaction_type", "is_merchandise"
    ) == [
        ("1", "sale", True),
        ("2", "adjustment", True),
        ("3", "postage", False),
        ("4", "adjustment", False),
        ("C5", "return", False),
        ("C6", "return", True),
        ("c7", "sale", True),
    ]


def test_line_numbering_orders_by_time_then_code_and_keeps_duplicates(spark):
    lines = [
        make_line(code="b"),
        make_line(code="A", quantity=2),
        make_line(code="A"),
        make_line(code="A"),
    ]
    fact_df = make_star_schema(spark, [*lines, make_line(code="Z", when="2010-12-31")])[
        LINES
    ]
    expected = [(1, "Z", 1), (2, "A", 1), (3, "A", 1), (4, "A", 2), (5, "B", 1)]
    assert collect_rows(fact_df, "line_number", "stock_code", "quantity") == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_line_amount_overflow_fails_job(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    with pytest.raises(Exception, match="line amount too large on invoice 9"):
        make_star_schema(
            session, [make_line("9", quantity=10**15, price="10")]
        ).lines.collect()


def test_dim_products_uses_latest_non_null_description(spark):
    description_history = [
        ("A", "ZOLD", 1),
        ("A", "NEW", 2),
        ("a", "NEWER", 2),
        ("A", None, 3),
    ]
    description_history += [("B", None, 1), ("POST", "POSTAGE", 1), ("POST", "", 2)]
    lines = [
        make_line(code=code, description=text, when=f"2011-01-0{day}")
        for code, text, day in description_history
    ]
    assert collect_rows(make_star_schema(spark, lines)["dim_products"]) == [
        (
            "A",
            "NEWER",
            "merchandise",
            True,
            to_datetime("2011-01-01"),
            to_datetime("2011-01-03"),
        ),
        (
            "B",
            None,
            "merchandise",
            True,
            to_datetime("2011-01-01"),
            to_datetime("2011-01-01"),
        ),
        (
            "POST",
            "",
            "postage",
            False,
            to_datetime("2011-01-01"),
            to_datetime("2011-01-02"),
        ),
    ]


def test_dim_customers_maps_guests_to_unknown_member(spark):
    lines = [
        make_line(customer=None),
        make_line(customer=-1),
        make_line(country="Z", when="2011-01-01"),
    ]
    lines += [make_line(country=country, when="2011-02-01") for country in "AB"]
    assert collect_rows(make_star_schema(spark, lines)["dim_customers"]) == [
        (-1, "UNKNOWN", None, None, None),
        (
            7,
            "B",
            to_datetime("2011-01-01"),
            to_datetime("2011-02-01"),
            date(2011, 1, 1),
        ),
    ]


def test_date_dimension_matches_python_datetime(spark):
    def make_expected_row(day):
        _, week, weekday = day.isocalendar()
        month_fields = (day.month + 2) // 3, day.month, day.replace(day=1), f"{day:%B}"
        day_fields = day.timetuple().tm_yday, day.day, weekday, f"{day:%A}", weekday > 5
        return day, day.year, *month_fields, week, *day_fields

    assert collect_rows(build_date_dimension(spark)) == [
        make_expected_row(day) for day in date_range(*STANDARD_CALENDAR)
    ]


def test_calendar_bounds_extend_by_whole_years(spark):
    raw_df = make_raw_df(spark, [make_line(when="2014-02-03")])
    assert get_calendar_bounds(raw_df) == (date(2009, 1, 1), date(2014, 12, 31))


def test_fct_invoices_aggregates_lines_and_selects_one_customer(spark):
    lines = [
        make_line(code="a", quantity=2),
        make_line(code="A", customer=None, country="Z"),
    ]
    lines.append(make_line(code="POST", price="4", when="2010-12-31"))
    expected = ("1", 7, "Norvale", date(2010, 12, 31), False, 3, 2, 4, 3, 4, 7)
    assert collect_rows(make_star_schema(spark, lines)["fct_invoices"]) == [expected]


def test_revenue_marts_compute_all_measures(spark):
    lines = [
        make_line("1", quantity=10, price="2"),
        make_line("1", "D", quantity=-1, price="3"),
        make_line("2", quantity=-4, price="0"),
        make_line("C3", quantity=-2, price="2"),
        make_line("C3", "POST", quantity=-1, price="5"),
        make_line("1", when="2011-01-11"),
    ]
    models = make_star_schema(spark, lines)
    assert collect_rows(models["mart_revenue_daily"]) == [
        (date(2011, 1, 10), 17, 9, 8, 16, -8, 3, 1, -5),
        (date(2011, 1, 11), 1, 0, 1, 1, 0, 1, 0, 0),
    ]
    expected_january = (date(2011, 1, 1), 18, 9, 9, 17, -8, 3, 1, -5)
    assert collect_rows(models["mart_revenue_monthly"]) == [expected_january]


def test_recency_includes_returns_and_reference_date_includes_guests(spark):
    lines = [
        make_line("1", price="10"),
        make_line("2", "POST", price="99"),
        make_line("C3", quantity=-1, price="4", when="2011-01-15"),
        make_line("C4", quantity=-1, customer=8),
        make_line("5", customer=None, when="2011-01-20"),
    ]
    assert collect_rows(rfm.rfm_base(make_star_schema(spark, lines).lines)) == [
        (7, date(2011, 1, 15), 5, 2, 6),
        (8, date(2011, 1, 10), 10, 0, -1),
    ]


def test_rfm_quintiles_break_ties_by_customer_id_with_larger_buckets_first(spark):
    scored_df = make_star_schema(spark, [make_line(customer=n) for n in range(7)])[
        "mart_customer_rfm"
    ]
    actual = collect_rows(scored_df, "customer_id", "r_score", "f_score", "m_score")
    assert actual == [
        (n, score, score, score) for n, score in enumerate([1, 1, 2, 2, 3, 4, 5])
    ]


def test_rfm_scores_map_to_segments(spark):
    segment_by_scores = {
        (4, 1, 4): "Champions",
        (5, 3, 3): "Recent/New",
        (2, 4, 1): "At Risk",
    }
    segment_by_scores |= {(3, 5, 5): "Others", (1, 3, 3): "Others"}
    scores_df = spark.createDataFrame(
        list(segment_by_scores), "r_score int, f_score int, m_score int"
    )
    assert [
        segment for (segment,) in scores_df.select(rfm.rfm_segment()).collect()
    ] == list(segment_by_scores.values())


@pytest.mark.parametrize(
    "mart", [marts.daily_revenue, marts.country_revenue, rfm.rfm_base]
)
def test_marts_from_invoice_parts_match_marts_from_lines(spark, odd_dir, mart):
    lines_df = StarSchema.over(spark, odd_dir).lines
    assert_same_rows(mart(aggregate_invoice_parts(lines_df)), mart(lines_df))


def test_join_to_stale_dimensions_preserves_all_lines(spark):
    stale_models = make_star_schema(spark, [make_line()])
    lines_df = make_star_schema(
        spark, [make_line(), make_line(customer=None), make_line(code="X", customer=8)]
    ).lines
    joined_df = with_dimensions(
        lines_df,
        stale_models[CALENDAR],
        stale_models["dim_products"],
        stale_models["dim_customers"],
    )
    assert collect_values(joined_df, "home_country") == [None, "Norvale", "UNKNOWN"]
