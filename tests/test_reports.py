"""Test report and audit edge cases against hand-calculated results."""

import math
from datetime import date, timedelta
from decimal import Decimal

from pytest import approx

from tallyhouse.analytics import customers, jobs, products, returns, revenue
from tallyhouse.models.catalog import LINES, LOOKUP, RAW, STAGING
from tallyhouse.plans.refresh import repair_drift
from tallyhouse.quality import audits
from tallyhouse.sources.inputs import create_literal_df
from tests.builders import (
    to_datetime,
    make_line,
    make_star_schema,
    make_raw_df,
    collect_rows,
    make_sheet_row,
    make_sheets_df,
    write_tables,
)

JANUARY, FEBRUARY, MARCH, APRIL = (date(2011, month, 1) for month in (1, 2, 3, 4))


def make_lines_df(spark, lines):
    return make_star_schema(spark, lines).lines


def day(offset):
    """Return the datetime `offset` days after Saturday, 1 January 2011."""
    return to_datetime("2011-01-01") + timedelta(days=offset)


def test_date_range_bounds_are_inclusive(spark, warehouse):
    lines = [make_line(str(n), when=day(n)) for n in (29, 30, 30, 31, 32)]
    warehouse.store(LINES, make_star_schema(spark, lines)[LINES])
    report = revenue.date_range_report(
        warehouse.table(LINES), date(2011, 1, 31), FEBRUARY
    )
    assert collect_rows(report) == [
        (day(30).date(), "sale", 2, 1, 2, 2),
        (FEBRUARY, "sale", 1, 1, 1, 1),
    ]


def test_lines_outside_default_calendar_get_date_attributes(spark, tmp_path):
    sales = [("2008-12-31", 7), ("2013-01-04", 7), ("2024-05-04", None)]
    data_dir = write_tables(
        tmp_path,
        raw_invoice=[make_line(when=t, customer=customer) for t, customer in sales],
    )
    assert collect_rows(jobs.revenue_by_dimensions(spark, data_dir)) == [
        (2008, 4, False, "merchandise", "Norvale", 1, 1, 1),
        (2013, 1, False, "merchandise", "Norvale", 1, 1, 1),
        (2024, 2, True, "merchandise", "UNKNOWN", 1, 1, 1),
    ]


def test_month_closes_at_start_of_second_day_of_next_month(spark):
    loads = {"2011-02-01 23:59:59": 5, "2011-02-02 00:00": 3, "2011-02-05 12:00": -8}
    raw_df = make_raw_df(
        spark, [make_line(quantity=units, loaded=time) for time, units in loads.items()]
    )
    assert collect_rows(revenue.find_restatements(raw_df)) == [
        (JANUARY, to_datetime("2011-02-02"), 0, 1, 3, 5, 8),
        (JANUARY, to_datetime("2011-02-05 12:00"), 3, 1, -8, 8, 0),
    ]


def test_day_is_anomalous_only_beyond_five_median_absolute_deviations(spark):
    # Eight weeks of 100 to 107 give a median of 103 and a median absolute deviation of 2.
    lines = [
        make_line(quantity=100 + n, when=day(7 * n), country=c)
        for n in range(8)
        for c in "ABC"
    ]
    lines += [
        make_line(quantity=n, when=day(56), country=c)
        for c, n in (("A", 113), ("B", 114))
    ]
    assert collect_rows(revenue.detect_anomalous_days(make_raw_df(spark, lines))) == [
        ("B", day(56).date(), 114, 103, 2, "high"),
        ("C", day(56).date(), 0, 103, 2, "low"),
    ]


def test_trailing_sums_respect_window_boundaries(spark):
    # Each quantity is a distinct power of two, so a sum identifies the lines it includes.
    days_back = enumerate([0, 6, 7, 27, 28, 32, 364])
    raw_df = make_raw_df(
        spark,
        [make_line(quantity=2**n, when=day(31 - offset)) for n, offset in days_back],
    )
    trend = collect_rows(revenue.calendar_trend(raw_df))
    assert len(trend) == 365
    assert trend[-1] == (
        "Norvale",
        FEBRUARY,
        1,
        1 + 2,
        1 + 2 + 4 + 8,
        1,
        1 + 2 + 4 + 8 + 16,
        64,
    )


def test_mom_and_yoy_growth_require_positive_revenue_in_exact_base_month(spark):
    sales = [
        ("A", "2010-04", 2),
        ("A", "2011-01", 4),
        ("A", "2011-02", 6),
        ("A", "2011-04", 3),
    ]
    sales += [("B", "2011-01", -4), ("B", "2011-02", 6)]
    raw_df = make_raw_df(
        spark,
        [make_line(country=c, when=f"{month}-09", quantity=n) for c, month, n in sales],
    )
    assert collect_rows(revenue.country_growth(raw_df))[1:] == [
        ("A", JANUARY, 4, 1, None, None, None),
        ("A", FEBRUARY, 6, 1, 0.5, 0.5, None),
        ("A", APRIL, 3, 1, 1, None, 0.5),
        ("B", JANUARY, -4, 2, None, None, None),
        ("B", FEBRUARY, 6, 1, 0.5, None, None),
    ]


def test_cube_revenue_is_additive_but_distinct_counts_are_not(spark):
    lines = [
        make_line("1", quantity=5),
        make_line("1", "POST"),
        make_line("C2", quantity=-2, customer=None),
    ]
    models = make_star_schema(spark, lines)
    cube = collect_rows(revenue.cube(models.lines, models[LOOKUP]))
    assert len(cube) == 12
    assert cube[-3:] == [
        (6, None, None, "merchandise", 5, 2, 3, 2, 1),
        (6, None, None, "postage", 1, 0, 1, 1, 1),
        (7, None, None, None, 6, 2, 4, 2, 1),
    ]


def test_price_volume_bridge_rounds_half_up_and_reconciles(spark):
    # One unit of A at last year's average price is 1.005.
    prior_year_sales = [("A", "1.00"), ("A", "1.01"), ("LOST", "5")]
    lines = [
        make_line(code=code, price=price, when="2010-01-05")
        for code, price in prior_year_sales
    ]
    lines += [
        make_line(code="A", price="3"),
        make_line(code="NEW", price="7"),
        make_line(when="2011-02-05"),
    ]
    assert collect_rows(revenue.price_volume_bridge(make_lines_df(spark, lines))) == [
        (JANUARY, Decimal("7.01"), -1, Decimal("1.99"), 7, -5, 10)
    ]


def test_invoice_counts_once_per_trading_hour_and_once_per_date(spark_at_scale):
    invoice_times = [
        ("1", "10 10:00"),
        ("2", "10 10:59:59"),
        ("1", "17 10:30"),
        ("3", "16 11:00"),
    ]
    lines = [
        make_line(invoice, when=f"2011-01-{day_time}")
        for invoice, day_time in invoice_times
    ]
    assert collect_rows(
        revenue.aggregate_by_trading_hour(make_lines_df(spark_at_scale, lines))
    ) == [
        (1, 10, False, 3, 3, 2, 2, 2, 0.75),
        (7, 11, False, 1, 1, 1, 1, 1, 0.25),
    ]


def test_order_value_percentiles_are_not_interpolated(spark):
    orders = [("1", -2), ("c2", 4), ("3", 4), ("4", 4), ("4", 6), ("C5", -99)]
    raw_df = make_raw_df(
        spark, [make_line(invoice, quantity=units) for invoice, units in orders]
    )
    expected = ("Norvale", 2011, 4, -2, 4, 4, 10, 10, 10, 4.0)
    assert collect_rows(revenue.order_value_distribution(raw_df)) == [expected]


def test_top_products_are_net_of_returns_and_break_ties_by_code(spark):
    sales = [
        ("1", "B", 3),
        ("1", "A", 9),
        ("C2", "A", -6),
        ("1", "E", 2),
        ("C2", "F", -1),
    ]
    models = make_star_schema(
        spark, [make_line(*sale) for sale in [*sales, ("1", "POST", 50)]]
    )
    top_df = products.top_products(models.lines, models["dim_products"], limit=2)
    assert collect_rows(top_df.drop("country", "invoice_month")) == [
        (1, "A", "MUG", 3, 3, 3 / 8),
        (2, "B", "MUG", 3, 3, 3 / 8),
    ]


def test_product_starting_at_abc_threshold_is_in_next_class(spark):
    sales = {"P": 40, "Q": 40, "R": 15, "S": 5, "T": 0, "U": -9}
    lines_df = make_lines_df(
        spark, [make_line(code=code, quantity=units) for code, units in sales.items()]
    )
    assert collect_rows(products.abc_classes(lines_df)) == [
        ("P", 40, 1, 0.4, "A"),
        ("Q", 40, 2, 0.8, "A"),
        ("R", 15, 3, 0.95, "B"),
        ("S", 5, 4, 1.0, "C"),
        ("T", 0, None, None, "C"),
        ("U", -9, None, None, "C"),
    ]


def test_daily_price_is_mode_with_ties_broken_by_lowest_price(spark):
    prices = {0: "23", 200: "2", 201: "233", 202: "2"}
    lines = [
        make_line(price=price, when=day(n))
        for n, day_prices in prices.items()
        for price in day_prices
    ]
    assert collect_rows(
        products.price_history(make_lines_df(spark, lines)).drop("stock_code")
    ) == [
        (JANUARY, day(201).date(), 2, None, 2),
        (day(201).date(), day(202).date(), 3, 2, 1),
        (day(202).date(), None, 2, 3, 1),
    ]


def test_elasticity_requires_ten_account_purchases_with_variance(spark):
    # The quantity is 16 / price**2.
    points = [(16, "1"), (4, "2"), (1, "4")] * 3
    lines = [
        make_line("1", code, units, price) for code in "AB" for units, price in points
    ]
    lines += [
        make_line("1", "A", 4, "2"),
        make_line("1", "B", 4, "2", customer=None),
        *[make_line(code="E")] * 10,
    ]
    actual = collect_rows(products.price_elasticity(make_lines_df(spark, lines)))
    assert actual == [("A", 10, approx(-2), approx(math.log(16)), approx(1))]


def test_recoded_products_are_grouped_transitively_by_description(spark):
    names = [("P", "lamp", 0), ("Q", " LAMP ", 1), ("Q", "SHADE", 2), ("R", "Shade", 2)]
    names += [("S", "", 0), ("T", " ", 0), ("T", None, 0)]
    models = make_star_schema(
        spark,
        [make_line(code=c, description=name, when=day(n)) for c, name, n in names],
    )
    assert collect_rows(
        products.group_recoded_products(models[STAGING], models[LOOKUP])
    ) == [
        *((code, "Q", 3, 4) for code in "PQR"),
        ("S", "S", 1, 1),
        ("T", "T", 1, 2),
    ]


def test_return_rate_can_exceed_one_or_be_null(spark):
    lines = [
        make_line("1", "A", 2, "3"),
        make_line("C2", "A", -1, "3"),
        make_line("3", "A", -4, "0"),
    ]
    lines += [
        make_line("C4", "A", -2, "3", customer=None),
        make_line("C2", "B", -1),
        make_line("C2", "POST", -1),
    ]
    assert collect_rows(returns.return_rates(make_lines_df(spark, lines))) == [
        ("A", 2, 6, 3, 9, -4, 1, 1.5),
        ("B", 0, 0, 1, 1, 0, 1, None),
    ]


def test_returning_to_previous_country_starts_new_period(spark):
    countries = [(0, "A"), (1, "A"), (2, "A"), (2, "B"), (3, "A")]
    lines = [
        make_line(when=day(n), country=c, customer=customer)
        for n, c in countries
        for customer in (7, None)
    ]
    assert collect_rows(customers.country_history(make_raw_df(spark, lines))) == [
        (7, 1, "A", day(0), day(2), False),
        (7, 2, "B", day(2), day(3), False),
        (7, 3, "A", day(3), None, True),
    ]


def make_lines_with_empty_march(spark):
    """Build a January cohort of two customers: one reorders in February, the other in April."""
    purchases = [(7, 1, 1), (8, 1, 2), (7, 2, 4), (8, 4, 8)]
    lines = [
        make_line(customer=c, when=f"2011-0{month}-09", quantity=n)
        for c, month, n in purchases
    ]
    return make_lines_df(
        spark, [*lines, make_line("C1", quantity=-1, when="2011-03-09")]
    )


def test_cohort_retention_includes_months_without_purchases(spark):
    assert collect_rows(
        customers.cohort_retention(make_lines_with_empty_march(spark))
    ) == [
        (JANUARY, 0, 2, 2, 1.0, 3, 3),
        (JANUARY, 1, 2, 1, 0.5, 4, 7),
        (JANUARY, 2, 2, 0, 0.0, 0, 7),
        (JANUARY, 3, 2, 1, 0.5, 8, 15),
    ]


def test_customer_lapses_once_and_not_after_last_month(spark):
    assert collect_rows(customers.lifecycle(make_lines_with_empty_march(spark))) == [
        (JANUARY, "new", 2, 3, 0),
        (FEBRUARY, "lapsed", 1, 0, 2),
        (FEBRUARY, "retained", 1, 4, 1),
        (MARCH, "lapsed", 1, 0, 4),
        (APRIL, "reactivated", 1, 8, 0),
    ]


def test_reorder_is_overdue_only_beyond_twice_median_gap(spark):
    order_days = {7: [0, 3, 3, 14], 8: [10, 13], 9: [5, 5], None: [20]}
    lines = [
        make_line(customer=customer, when=day(n))
        for customer, days in order_days.items()
        for n in days
    ]
    assert collect_rows(customers.reorder_gaps(make_lines_df(spark, lines))) == [
        (7, 3, 7.0, 3, 11, 6, False),
        (8, 2, 3.0, 3, 3, 7, True),
    ]


def test_active_customer_counts_once_per_rolling_window(spark):
    lines = [
        make_line(when=day(0)),
        make_line(when=day(1)),
        make_line(when=day(91), customer=8),
    ]
    active_counts = [
        row[1:]
        for row in collect_rows(
            customers.count_rolling_active_customers(make_lines_df(spark, lines))
        )
    ]
    periods = [
        ((1, 1, 1, 1), 2),
        ((0, 1, 1, 1), 6),
        ((0, 0, 1, 1), 23),
        ((0, 0, 0, 1), 60),
    ]
    assert active_counts == [
        counts for counts, days in periods for _ in range(days)
    ] + [(1, 1, 1, 1)]


def test_lift_includes_customers_without_purchases(spark):
    segments = [(1, "Champions"), (2, "Others"), (3, "Others"), (4, "Others")]
    segments_df = create_literal_df(
        spark, segments, "customer_id bigint, rfm_segment string"
    )
    lines_df = make_lines_df(
        spark, [make_line(customer=customer) for customer in (1, 1, 2, None)]
    )
    assert collect_rows(customers.segment_product_mix(lines_df, segments_df)) == [
        ("Champions", "10001", 1, 2, 1, 1.0, 2.0),
        ("Others", "10001", 1, 1, 3, approx(1 / 3), approx(2 / 3)),
    ]


def test_segment_migration_compares_with_previous_non_empty_quarter(spark):
    # Customer n initially scores (n, n, n). Customer 1 then ranks highest and the rest drop by one.
    lines = [
        make_line(str(n), quantity=n, when=day(n), customer=n) for n in range(1, 6)
    ]
    lines.append(make_line("6", quantity=9, when="2011-08-01", customer=1))
    assert collect_rows(customers.segment_migration(make_lines_df(spark, lines))) == [
        (JANUARY, "Absent", "Champions", 2, 9),
        (JANUARY, "Absent", "Others", 3, 6),
        (date(2011, 7, 1), "Champions", "Champions", 1, 5),
        (date(2011, 7, 1), "Champions", "Others", 1, 4),
        (date(2011, 7, 1), "Others", "Champions", 1, 10),
        (date(2011, 7, 1), "Others", "Others", 2, 5),
    ]


def test_distinguishes_cross_sheet_overlap_from_within_sheet_duplicates(spark):
    guest_line = make_line(price="2", customer=None, description=None)
    first_sheet = [guest_line] * 3 + [make_line(), make_line(when=day(0))]
    second_sheet = [guest_line, make_line(country="norvale")]
    report = audits.count_duplicates_by_day(
        make_raw_df(spark, first_sheet), make_raw_df(spark, second_sheet)
    )
    assert collect_rows(report) == [(date(2011, 1, 10), 6, 1, 2, 2, 4)]


def test_inconsistent_invoices_have_one_row_per_violated_rule(spark):
    lines = [
        make_line("1"),
        make_line("1", customer=None, country="norvale", when=day(0)),
    ]
    lines += [
        make_line("C2", quantity=0),
        make_line("C2", quantity=-1),
        make_line("3", price="-2"),
    ]
    lines += [
        make_line("4"),
        make_line("4", quantity=-1, price="0"),
        make_line("4", when="2011-01-10 23:59"),
    ]
    assert collect_rows(
        audits.find_inconsistent_invoices(make_lines_df(spark, lines))
    ) == [
        ("1", "many_countries", 2, 2, 2),
        ("1", "many_customers", 2, 2, 2),
        ("1", "many_days", 2, 2, 2),
        ("3", "negative_sale", 1, 1, -2),
        ("C2", "return_not_negative", 1, 2, -1),
    ]


def test_standard_code_has_at_least_five_digits_and_at_most_two_letters(spark):
    nonstandard_codes = ["", "1234", "12345\n", "12345ABC", "12345É"]
    codes = [*nonstandard_codes, "12345", "123456ab", "POST"]
    models = make_star_schema(
        spark, [make_line(code=code, when=day(n)) for code in codes for n in (0, 31)]
    )
    actual_df = audits.find_nonstandard_codes(models.lines, models["dim_products"])
    assert collect_rows(actual_df) == [
        (code, "MUG", 2, 1, 2, JANUARY, FEBRUARY) for code in nonstandard_codes
    ]


def test_price_exactly_tenfold_from_median_is_not_an_outlier(spark):
    prices = ["0.09", "0.10", "1.00", "2.00", "10.00", "10.01"]
    lines_df = make_lines_df(
        spark, [make_line(code="0"), *(make_line(quantity=2, price=p) for p in prices)]
    )
    outliers = collect_rows(
        audits.find_price_outliers(lines_df),
        "line_number",
        "median_price",
        "excess_amount",
    )
    assert outliers == [(2, 1, Decimal("-1.82")), (7, 1, Decimal("18.02"))]


def test_repair_reloads_only_drifted_days(spark, warehouse):
    stored_rows = [
        make_line("1", when=day(0)),
        make_line("2", when=day(1)),
        make_line("3", when=day(2)),
    ]
    source_rows = [
        make_sheet_row("1", when=day(0)),
        make_sheet_row("2", quantity=5, when=day(1)),
    ]
    warehouse.store(RAW, make_raw_df(spark, stored_rows))
    repair_drift(
        warehouse,
        make_sheets_df(spark, [*source_rows, make_sheet_row("4", when=day(40))]),
    )
    assert collect_rows(
        warehouse.read(RAW), "invoice_id", "quantity", "_loaded_at"
    ) == [
        ("1", 1, to_datetime("2011-01-02 03:00")),
        ("2", 5, to_datetime("2011-01-04 04:00")),
        ("4", 1, to_datetime("2011-01-04 04:00")),
    ]
