"""Standard checks that run on every build, plus advisory checks for unvalidated inputs."""

from collections.abc import Iterable

from tallyhouse.models.catalog import CALENDAR, LINES, LOOKUP, RAW, STAGING
from tallyhouse.models.dimensions import LISTED_TYPES, MERCHANDISE
from tallyhouse.models.facts import LINE_KEY
from tallyhouse.models.rfm import SEGMENTS
from tallyhouse.quality.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    RevenueSplit,
    TotalsMatch,
    Unique,
)
from tallyhouse.sources.sheets import REQUIRED_CELLS, SHEET_NAMES

_DRAFT = "stock_code_draft"
_DETAIL = "mart_daily_transaction_detail"

# Primary key of each model, which must be non-null and unique.
GRAINS = {
    LOOKUP: ("stock_code",),
    CALENDAR: ("date_day",),
    "dim_products": ("stock_code",),
    "dim_customers": ("customer_id",),
    LINES: LINE_KEY,
    "fct_invoices": ("invoice_id",),
    "mart_revenue_daily": ("invoice_date",),
    "mart_revenue_monthly": ("invoice_month",),
    "mart_revenue_by_country": ("country",),
    _DETAIL: ("stock_code", "country", "report_date", "is_cancelled", "is_merchandise"),
    "mart_customer_rfm": ("customer_id",),
}

LINES_MATCH_RAW = TotalsMatch(
    LINES, "line_amount", RAW, "quantity * unit_price", "lines_vs_raw"
)
INVOICES_MATCH_LINES = TotalsMatch(
    "fct_invoices", "net_revenue", LINES, "line_amount", "invoices_vs_lines"
)

_REQUIRED = (
    *GRAINS.items(),
    (
        RAW,
        (
            "invoice_id",
            "stock_code",
            "quantity",
            "invoice_date",
            "unit_price",
            "country",
        ),
    ),
    (
        STAGING,
        ("invoice_id", "stock_code", "quantity", "invoice_ts", "unit_price", "country"),
    ),
    (LOOKUP, ("product_type",)),
    ("dim_products", ("product_type",)),
)

STANDARD_CHECKS: tuple[Check, ...] = (
    *(NotNull(table, (column,)) for table, columns in _REQUIRED for column in columns),
    *(Unique(table, key) for table, key in GRAINS.items()),
    # `is_merchandise` is determined by the stock code, so the key must also be unique without it.
    Unique(_DETAIL, GRAINS[_DETAIL][:-1]),
    AcceptedValues(LOOKUP, "product_type", LISTED_TYPES),
    AcceptedValues("dim_products", "product_type", (*LISTED_TYPES, MERCHANDISE)),
    AcceptedValues("mart_customer_rfm", "rfm_segment", SEGMENTS),
    Relationship(LINES, "stock_code", "dim_products", "stock_code"),
    Relationship(LINES, "invoice_date", CALENDAR, "date_day"),
    Relationship(LINES, "customer_id", "dim_customers", "customer_id"),
    LINES_MATCH_RAW,
    INVOICES_MATCH_LINES,
    RevenueSplit("mart_revenue_daily", "day", "invoice_date"),
    RevenueSplit("mart_revenue_monthly", "month", "invoice_month"),
)

# These checks never fail a build. The last one shows why the line fact table needs line numbers.
ADVISORY_CHECKS: tuple[Check, ...] = (
    *(NotNull(sheet, (column,)) for sheet in SHEET_NAMES for column in REQUIRED_CELLS),
    *(NotNull(_DRAFT, (column,)) for column in ("stock_code", "product_type")),
    Unique(_DRAFT, ("stock_code",)),
    AcceptedValues(_DRAFT, "product_type", LISTED_TYPES),
    Unique(STAGING, ("invoice_id", "stock_code")),
)


def get_checks_for_tables(*table_names: str) -> list[Check]:
    """Return the standard checks for the given tables."""
    return [check for check in STANDARD_CHECKS if check.table in table_names]


def get_checks_by_type(
    check_type: type[Check] | tuple[type[Check], ...],
    checks: Iterable[Check] = STANDARD_CHECKS + ADVISORY_CHECKS,
) -> list[Check]:
    return [check for check in checks if isinstance(check, check_type)]
