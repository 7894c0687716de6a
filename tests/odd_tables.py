"""Small input tables that cover edge cases.

All rows are synthetic test data, including the malformed export lines.
"""

import math
import random
from datetime import datetime, timedelta

from tallyhouse.sources.export_format import HEADER_LINE
from tests.builders import DEFAULT_LOOKUP_ROWS, to_datetime, make_line, make_sheet_row

# The last two codes sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_CODES = [
    " post ",
    "\tpost",
    "d",
    "maß",
    "MASS",
    "",
    "  ",
    "10001\n",
    "Ａ",
    "\U0001f381",
]
COUNTRIES = ["Norvale", "Norvale", "Norvale", "norvale", "Ærø ", ""]


def generate_invoice_lines(rng: random.Random, num_invoices: int) -> list[tuple]:
    """Generate two years of invoice lines with duplicates, returns, late data and edge cases."""
    codes = [f"{10001 + number}" for number in range(30)] + EDGE_CASE_CODES
    weights = [1 / rank for rank in range(1, len(codes) + 1)]
    lines = []
    for number in range(num_invoices):
        invoiced_at = datetime(2009, 12, 1, 9) + timedelta(
            rng.randrange(738), 1800 * rng.randrange(6)
        )
        customer_fields = {
            "customer": rng.choice(
                [None, None, -1, 0, 7, 7, 7, 7, 7, 7, *range(10, 22)]
            ),
            "country": rng.choice(COUNTRIES),
        }
        for code in rng.choices(codes, weights, k=rng.randint(1, 8)):
            quantity = rng.choice([1, 1, 2, 3, 6, 12, 0, -2])
            price = rng.choice(
                ["1.25", "1.25", "1.25", "1.65", "0.85", "0.00", "-4.00", "125.00"]
            )
            extra_fields = {
                "description": rng.choice(
                    [f"MUG {code}", f" mug {code}", f"CUP {code}", None, ""]
                ),
                "loaded": (
                    invoiced_at + timedelta(rng.randrange(300))
                    if rng.random() < 0.1
                    else None
                ),
            }
            lines.append(
                make_line(
                    str(number),
                    code,
                    quantity,
                    price,
                    invoiced_at,
                    **customer_fields,
                    **extra_fields,
                )
            )
            if rng.random() < 0.15:
                returned_at = invoiced_at + timedelta(
                    hours=rng.choice([0, 1, 48, 720, 721])
                )
                lines.append(
                    make_line(
                        f"C{number}",
                        code,
                        -rng.randint(0, 14),
                        price,
                        returned_at,
                        **customer_fields,
                    )
                )
    return lines


def make_raw_lines() -> list[tuple]:
    rng = random.Random(1)
    large_invoice_lines = [
        make_line(
            "555555",
            f"{10001 + rng.randrange(300)}",
            when=f"2011-0{rng.randint(1, 8)}-15 10:00",
        )
        for _ in range(600)
    ]
    return [
        *generate_invoice_lines(rng, 260),
        *large_invoice_lines,
        *[make_line("777777", quantity=2, when="2011-08-16 12:00")] * 200,
        *[make_line("C777777", quantity=-3, when="2011-08-16 13:00")] * 60,
        make_line("", when="2010-03-14 02:30"),
        make_line("C", quantity=5, when="2010-03-28 01:30:00.250"),
        make_line(
            "c9", quantity=10**9, price="999999.99", when="2011-03-15 23:59:59.999999"
        ),
        make_line("C404", quantity=-1, customer=404),
        make_line("9001", "20001", description="LAMP", customer=10, country="Norvale"),
        make_line(
            "9001", "20002", description=" lamp ", customer=11, country="Elsewhere"
        ),
        make_line(
            "9002", "20002", description='SHADE, "TALL"\n' * 300, loaded="2010-01-01"
        ),
        make_line("9003", "20003", description=None, loaded="2011-07-01"),
    ]


def make_sheet_rows(lines: list[tuple]) -> list[tuple]:
    prices = [
        0.002,
        0.005,
        -0.005,
        1.005,
        2.675,
        99999999.994,
        99999999.995,
        math.nan,
        -math.inf,
    ]
    fields = [
        "invoice",
        "code",
        "quantity",
        "when",
        "price",
        "country",
        "customer",
        "description",
    ]
    return [
        *((*row[:5], float(row[5]), *row[6:8]) for row in lines if row[4].day != 16),
        *(
            make_sheet_row(price=price, when="2011-03-15 08:00:00.75")
            for price in prices
        ),
        *(make_sheet_row(**{"when": "2011-05-10", field: None}) for field in fields),
        (None,) * 8,
    ]


def export_lines() -> list[tuple]:
    csv_lines = [
        HEADER_LINE,
        "1,10001,MUG,2,2011-12-11 09:00:00,1.255,7.0,Norvale",
        "1,10001,MUG,2,2011-12-11 09:00:00,1.255,7.0,Norvale",
        'C2," a ","SAY ""HI"", ALL",-1,2011-11-30 23:59:59,-0.005,"",Ærø',
        "",
        "3,10001,MUG,2,2011-02-29 09:00:00,1.25,7,Norvale",
        '4,10001,"MUG,2,2011-12-11 09:00:00,1.25,7,Norvale',
        "5,10001,MUG,2,2011-12-11 09:00:00,1.25,7,Norvale,",
        "6,10001,MUG,2,2011-12",
    ]
    file_timestamps = {
        "a.csv": to_datetime("2011-12-12"),
        "b.csv": to_datetime("2012-01-02"),
    }
    rows = [
        (file_name, line_number, text, written_at)
        for file_name, written_at in file_timestamps.items()
        for line_number, text in enumerate(csv_lines, start=1)
    ]
    return [
        *rows,
        *rows[:6],
        ("only_header.csv", 1, HEADER_LINE, to_datetime("2012-01-03")),
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    raw_lines = make_raw_lines()
    sheet_rows = make_sheet_rows(raw_lines)
    draft_rows = [
        (" post", "fee"),
        ("10001", "test"),
        ("10001", "test"),
        ("10002", "fee"),
    ]
    draft_rows += [
        ("10002", "other"),
        ("D", "Adjustment"),
        (None, "fee"),
        ("", "other"),
        (None, None),
    ]
    load_requests = [
        (False, "2011-08-16"),
        (True, "2011-03-15"),
        (False, "2011-3-15"),
        (True, None),
    ]
    return {
        "raw_invoice": raw_lines,
        "sheet_year_one": sheet_rows[:900],
        "sheet_year_two": sheet_rows[850:],
        "export_lines": export_lines(),
        "stock_code_type": [*DEFAULT_LOOKUP_ROWS, ("maß", "test")],
        "stock_code_draft": draft_rows,
        "load_requests": [
            (n, *request, to_datetime("2011-12-10"))
            for n, request in enumerate(load_requests)
        ],
    }
