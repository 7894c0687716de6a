from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tallyhouse.functions.dates import (
    explode_date_range,
    is_on_days,
    local_time,
    parse_day,
    truncate_to_seconds,
)
from tallyhouse.functions.measures import (
    money_sum,
    prorate,
    safe_ratio,
    integer_sum,
    is_within_one_cent,
)
from tallyhouse.functions.text import is_product_number, normalize_code
from tallyhouse.sources.inputs import create_literal_df
from tests.builders import to_datetime, collect_values


def evaluate(spark, expression, values, data_type):
    df = create_literal_df(spark, [(value,) for value in values], f"x {data_type}")
    return [value for (value,) in df.select(expression).collect()]


def test_normalize_code_only_trims_spaces_and_uppercases_ascii(spark):
    expected = {
        " 85123a ": "85123A",
        "\tpost": "\tPOST",
        "a b": "A B",
        "maß é": "MAß é",
        "  ": "",
    }
    assert evaluate(spark, normalize_code("x"), expected, "string") == list(
        expected.values()
    )


@given(st.lists(st.text(), min_size=20))
def test_normalize_code_matches_bytewise_normalization(spark, texts):
    expected = [text.encode().strip(b" ").upper().decode() for text in texts]
    assert evaluate(spark, normalize_code("x"), texts, "string") == expected


def test_is_product_number_validates_format(spark):
    valid_codes = ["12345", "123456AB"]
    invalid_codes = ["1234", "12345ABC", "12345\n", "12345É", "", "１2345"]
    actual = evaluate(
        spark, is_product_number("x"), valid_codes + invalid_codes, "string"
    )
    assert actual == [True] * len(valid_codes) + [False] * len(invalid_codes)


@pytest.mark.parametrize(
    "text",
    [
        "2011-02-29",
        "2011-3-15",
        "20110315",
        " 2011-03-15",
        "2011-03-15\n",
        "２011-03-15",
        "",
    ],
)
def test_parse_day_rejects_invalid_or_malformed_dates(text):
    with pytest.raises(ValueError):
        parse_day(text)


def test_timestamps_in_session_dst_gap_are_preserved(spark_at_scale):
    dst_gap_ts = datetime(2012, 3, 11, 2, 30, 5)
    timestamps = [
        dst_gap_ts.replace(microsecond=999_999),
        to_datetime("1969-12-31 23:59:59.5"),
    ]
    truncated = evaluate(
        spark_at_scale, truncate_to_seconds("x"), timestamps, "timestamp_ntz"
    )
    assert truncated == [dst_gap_ts, to_datetime("1969-12-31 23:59:59")]
    assert evaluate(spark_at_scale, local_time(dst_gap_ts), [0], "int") == [dst_gap_ts]


@given(st.sets(st.dates(date(2011, 1, 1), date(2011, 1, 31))))
def test_is_on_days_matches_exactly_the_given_days(spark, days):
    times = [(0, 0), (23, 59, 59, 999_999)]
    timestamps = [
        datetime(2011, 1, day, *time) for day in range(1, 32) for time in times
    ]
    actual = evaluate(spark, is_on_days("x", days), timestamps, "timestamp_ntz")
    assert actual == [ts.date() in days for ts in timestamps]


def test_reversed_date_range_is_empty(spark):
    def collect_dates(start, end):
        return collect_values(
            spark.range(1).select(explode_date_range(lit(start), lit(end))), "col"
        )

    start, end = date(2012, 2, 28), date(2012, 3, 1)
    assert collect_dates(start, end) == [start, date(2012, 2, 29), end]
    assert collect_dates(end, start) == []


def test_sums_are_zero_when_no_rows_match(spark):
    always_false = col("id") < 0
    assert spark.range(3).agg(
        money_sum("id", always_false), integer_sum("id", always_false)
    ).first() == (0, 0)


def test_safe_ratio_is_null_unless_denominator_is_positive(spark):
    actual = evaluate(spark, safe_ratio(lit(1), "x"), [4, 0, -4, None], "int")
    assert actual == [0.25, None, None, None]


def test_tolerance_is_one_cent_and_excludes_null(spark):
    differences = [Decimal("-0.01"), Decimal("0.02"), None]
    assert evaluate(
        spark, is_within_one_cent(col("x")), differences, "decimal(9,2)"
    ) == [1, 0, 0]


@given(st.lists(st.tuples(*[st.integers(1, 10**9)] * 3), min_size=20))
def test_prorate_rounds_half_up(spark, cases):
    cases = [*cases, (1, 1, 2), (1, 499_999_999, 10**9)]
    rows = [
        (Decimal(cents) / 100, numerator, denominator)
        for cents, numerator, denominator in cases
    ]
    df = create_literal_df(
        spark, rows, "amount decimal(28,2), part bigint, whole bigint"
    )
    actual = [value * 100 for (value,) in df.select(prorate(*df)).collect()]
    assert actual == [
        int(Fraction(cents * num, denom) + Fraction(1, 2))
        for cents, num, denom in cases
    ]
