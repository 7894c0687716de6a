"""Tests for loading sheets, exports, queued requests and the lookup. Malformed input is synthetic."""

import csv
import io
import math
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.loading import exports, raw
from tallyhouse.loading.lookup import (
    clean_draft,
    load_lookup,
    count_lookup_violations,
    read_seed_lookup,
)
from tallyhouse.loading.requests import replay_requests
from tallyhouse.loading.validation import accepted_lines, with_verdict
from tallyhouse.models.catalog import LOOKUP, RAW
from tallyhouse.schemas import EXPORT_LINES, INPUT_SCHEMAS, LOAD_REQUESTS
from tallyhouse.sources.csv_files import read_csv, write_csv
from tallyhouse.sources.export_format import HEADER_LINE, parse_export_lines
from tallyhouse.sources.inputs import create_literal_df
from tallyhouse.sources.sheets import MissingColumnsError, read_sheet
from tests.builders import (
    Stopped,
    to_datetime,
    make_line,
    make_lookup_df,
    make_raw_df,
    collect_rows,
    make_sheet_row,
    make_sheets_df,
    collect_values,
)

RUN_TIME = to_datetime("2011-12-10 06:00")
VALID_LINE = "1,10001,MUG,2,2011-12-11 09:00:00,1.25,7,Norvale"


def test_prices_round_from_shortest_decimal_representation(spark):
    expected_prices = {
        0.002: "0",
        1.005: "1.01",
        -0.005: "-0.01",
        2.675: "2.68",
        0.1 + 0.2: "0.3",
    }
    expected_prices[math.nextafter(99_999_999.995, 0)] = "99999999.99"
    prices = [*expected_prices, 99_999_999.995, -1e8, math.nan, math.inf]
    accepted_df = accepted_lines(
        make_sheets_df(spark, [make_sheet_row(price=price) for price in prices])
    )
    assert collect_values(accepted_df, "unit_price") == sorted(
        map(Decimal, expected_prices.values())
    )


def test_validation_reports_first_failing_rule(spark):
    expected = {
        make_sheet_row(invoice=None, price=None): "null_invoice",
        make_sheet_row(quantity=None, country=None): "null_quantity",
        make_sheet_row(country=None, price=math.nan): "null_country",
        make_sheet_row(price=-math.inf): "bad_price",
        make_sheet_row("", "", 0, -1.0, customer=None, description=None): "accepted",
    }
    actual = with_verdict(make_sheets_df(spark, expected)).collect()
    assert [row.verdict for row in actual] == list(expected.values())


def test_csv_sheet_accepts_workbook_headers(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    record = '1, a ,"TWO\nLINES, ""Q""",2,2011-01-10 10:00:00,1.5,,Norvale'
    path.write_text(f"{HEADER_LINE}\n{record}\n")
    expected = make_sheet_row(
        "1", " a ", 2, 1.5, customer=None, description='TWO\nLINES, "Q"'
    )
    assert collect_rows(read_sheet(spark, str(path))) == [expected]


def test_csv_sheet_without_multiline_records_is_splittable(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    session = spark.newSession()
    path.write_text(
        f"{HEADER_LINE}\n" + "1,10001,MUG,1,2011-01-10 10:00:00,1,7,Norvale\n" * 100
    )
    session.conf.set("spark.sql.files.maxPartitionBytes", 1500)
    sheet_df = read_sheet(session, str(path), line_breaks=False)
    assert (
        sheet_df.rdd.getNumPartitions() > 1
        and collect_rows(sheet_df) == [make_sheet_row()] * 100
    )


def test_csv_sheet_accepts_only_whole_number_customer_ids(spark, tmp_path):
    def read_customer_ids(raw_id):
        path = tmp_path / f"{raw_id}.csv"
        path.write_text(f"{HEADER_LINE}\n{VALID_LINE.replace(',7,', f',{raw_id},')}\n")
        return collect_values(read_sheet(spark, str(path)), "customer_id")

    assert read_customer_ids("70.0") == read_customer_ids("70") == [70]
    with pytest.raises(Exception, match="not a customer id: 7.5"):
        read_customer_ids("7.5")


def test_read_sheet_raises_on_missing_column(spark, tmp_path):
    path = str(tmp_path / "sheet")
    make_sheets_df(spark, [make_sheet_row()]).drop("price").write.parquet(path)
    with pytest.raises(MissingColumnsError, match="price"):
        read_sheet(spark, path)


def test_backfill_overwrites_table_and_quarantines_invalid_rows(spark, warehouse):
    warehouse.store(RAW, make_raw_df(spark, [make_line("old", when="2010-05-05")]))
    sheets_df = make_sheets_df(
        spark, [make_sheet_row(), make_sheet_row(), make_sheet_row("2", quantity=None)]
    )
    raw.load(warehouse, sheets_df, RUN_TIME, everything=True)
    assert collect_rows(warehouse.read(RAW)) == [make_line(loaded=RUN_TIME)] * 2
    rejected_df = warehouse.read(raw.REJECTED_SHEET_ROWS)
    assert collect_rows(rejected_df, "invoice", "verdict") == [("2", "null_quantity")]


@pytest.mark.parametrize(
    "call",
    [
        {},
        {"everything": True, "day": "2011-01-10"},
        {"day": "2011-02-30"},
        {"everything": True, "strict": True},
    ],
)
def test_rejected_load_writes_nothing(spark, warehouse, tmp_path, call):
    sheets_df = make_sheets_df(spark, [make_sheet_row(), make_sheet_row(price=None)])
    with pytest.raises(ValueError):
        raw.load(warehouse, sheets_df, RUN_TIME, **call)
    assert not any(tmp_path.iterdir())


def test_reload_overwrites_or_clears_only_requested_days(spark, warehouse, stop_before):
    unchanged_lines = [make_line(when="2011-01-11 00:00"), make_line(when="2011-02-10")]
    replaced_lines = [
        make_line(when="2011-01-10 23:59:59.9"),
        make_line(when="2011-03-01"),
    ]
    warehouse.store(RAW, make_raw_df(spark, unchanged_lines + replaced_lines))
    sheets_df = make_sheets_df(
        spark, [make_sheet_row("new"), make_sheet_row("unasked", when="2011-02-10")]
    )
    days = [date(2011, 1, 10), date(2011, 3, 1)]

    stop_before(raw.REJECTED_SHEET_ROWS)
    with pytest.raises(Stopped):
        raw.reload_days(warehouse, sheets_df, days, RUN_TIME)
    raw.reload_days(warehouse, sheets_df, days, RUN_TIME)
    assert collect_rows(warehouse.read(RAW)) == [
        *unchanged_lines,
        make_line("new", loaded=RUN_TIME),
    ]
    assert warehouse.table(RAW).months_changed_since(1) == [201101, 201103]


def test_request_replay_produces_same_log_after_interruption(
    spark, warehouse, stop_before
):
    warehouse.store(
        RAW, make_raw_df(spark, [make_line()] * 3 + [make_line(when="2011-02-01")])
    )
    sheets_df = make_sheets_df(
        spark, [make_sheet_row(price=5.0), make_sheet_row(when="2011-04-01", price=2.0)]
    )
    queue = [(3, True, None), (2, False, "2011-01-10"), (1, False, None)]
    requests_df = create_literal_df(
        spark, [(*request, RUN_TIME) for request in queue], LOAD_REQUESTS
    )

    stop_before("load_requests/2", nth=2)
    with pytest.raises(Stopped):
        replay_requests(warehouse, sheets_df, requests_df)
    assert collect_rows(replay_requests(warehouse, sheets_df, requests_df)) == [
        (1, "refused", 0, 0, 4, 4),
        (2, "date", 3, 1, 2, 6),
        (3, "backfill", 2, 2, 2, 7),
    ]


def parse_and_collect(spark, raw_lines):
    lines_df = create_literal_df(
        spark, [(text,) for text in raw_lines], "line_text string"
    )
    return parse_export_lines(lines_df).collect()


def test_malformed_export_lines_are_rejected_with_all_fields_null(spark):
    invalid_replacements = {
        "MUG": ['"MUG', 'M"UG', '"MUG"S', ' "MUG"', "M,UG"],
        ",2,": [",+2,", ", 2,", ",2.0,", ",٢,", ",,", f",{'1' * 19},"],
        "2011-12-11 09": [
            "2011-02-29 09",
            "2011-12-11 24",
            "2011-12-11T09",
            "2011-12-11 9",
        ],
        "1.25": ["1.", ".5", "1e2", "NaN", "12345678"],
        ",7,": [",-7,", ",7.5,", ",7.00,"],
        ",Norvale": ["", ",", ',""', ",Norvale,"],
    }
    malformed_lines = [
        VALID_LINE.replace(valid, invalid)
        for valid, variants in invalid_replacements.items()
        for invalid in variants
    ]
    assert {row[1:] for row in parse_and_collect(spark, malformed_lines)} == {
        ("rejected", *[None] * 8)
    }
    statuses = [
        row.status for row in parse_and_collect(spark, [VALID_LINE, "", HEADER_LINE])
    ]
    assert statuses == ["loaded", "skipped", "skipped"]


@given(st.lists(st.text(' ,"a\\\té', min_size=1), min_size=20))
def test_export_round_trip_preserves_descriptions(spark, descriptions):
    descriptions = [*descriptions, '",' * 20_000]
    buffer = io.StringIO()
    fields = VALID_LINE.split(",")
    csv.writer(buffer).writerows(
        [*fields[:2], text, *fields[3:]] for text in descriptions
    )
    assert [
        row.description
        for row in parse_and_collect(spark, buffer.getvalue().splitlines())
    ] == descriptions


@pytest.mark.parametrize("stop_at", [exports.LEDGER, RAW])
def test_export_lines_are_loaded_exactly_once(spark, warehouse, stop_before, stop_at):
    raw_lines = [VALID_LINE, "1,", VALID_LINE]
    export_rows = [
        ("a.csv", line_number, text, RUN_TIME)
        for line_number, text in enumerate(raw_lines, start=1)
    ]
    stop_before(stop_at)
    with pytest.raises(Stopped):
        exports.load_exports(
            warehouse, create_literal_df(spark, export_rows[:2], EXPORT_LINES)
        )
    exports.load_exports(
        warehouse, create_literal_df(spark, export_rows * 2, EXPORT_LINES)
    )
    assert warehouse.read(RAW).count() == 2
    assert collect_rows(warehouse.read(exports.REJECTED_EXPORT_LINES)) == [
        export_rows[1]
    ]


def test_csv_round_trip_preserves_nulls_empty_strings_and_whitespace(spark, tmp_path):
    lookup_rows = [
        (None, None),
        (None, "fee"),
        ("", ""),
        (" a ", None),
        ('"q",\n', "\\"),
        ("#1", "fee"),
    ]
    lookup_df = make_lookup_df(spark, lookup_rows)
    path = str(tmp_path / "lookup")
    write_csv(lookup_df, path)
    assert collect_rows(read_csv(spark, path, INPUT_SCHEMAS[LOOKUP])) == collect_rows(
        lookup_df
    )


def test_invalid_lookup_version_is_not_published(spark, warehouse, tmp_path):
    for version, body in {
        "good": "POST,postage",
        "bad": "M,other\nM,Other\n,fee\nD,",
    }.items():
        (tmp_path / version).write_text(f"stock_code,product_type\n{body}\n")
        report_df = load_lookup(warehouse, str(tmp_path / version), version)
    assert collect_rows(report_df) == [("bad", 4, 1, 1, 1, 1, False)]
    assert collect_rows(warehouse.read(LOOKUP)) == [("POST", "postage")]


def test_seed_lookup_passes_validation(spark):
    assert collect_rows(
        count_lookup_violations(read_seed_lookup(spark)), "row_count", "passed"
    ) == [(25, True)]


def test_clean_draft_keeps_only_codes_with_one_valid_type(spark):
    draft_rows = [
        (" a", "fee"),
        ("A", "fee"),
        ("A", "Fee"),
        ("b", "fee"),
        ("B", "test"),
        (None, "fee"),
    ]
    valid_df, rejected_df = clean_draft(make_lookup_df(spark, draft_rows))
    assert collect_rows(valid_df) == [("A", "fee")]
    assert collect_values(rejected_df, "reason") == [
        "conflict",
        "conflict",
        "null_code",
        "unknown_type",
    ]
