"""Load the sheets into the raw table, which mirrors the source, as a full backfill or by day."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import is_on_days, local_time, parse_day
from tallyhouse.loading.validation import accepted_lines, rejected_rows
from tallyhouse.models.catalog import RAW
from tallyhouse.schemas import RAW_COLUMNS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import Warehouse

REJECTED_SHEET_ROWS = "rejected_sheet_rows"


class RejectedRowsError(ValueError):
    """Raised when a strict load finds invalid rows, before anything is written."""


def resolve_load_days(everything: bool, day: str | date | None) -> list[date] | None:
    """Check that exactly one load mode is set; return the days to load, or None for a backfill."""
    if everything == (day is not None):
        raise ValueError("ask for either a backfill or one day")
    return None if everything else [parse_day(day)]


def load(
    warehouse: Warehouse,
    sheets: DataFrame,
    run_time: datetime,
    *,
    everything: bool = False,
    day: str | date | None = None,
    strict: bool = False,
) -> None:
    """Run a backfill or reload one day. An invalid mode or day raises ValueError before any write."""
    days = resolve_load_days(everything, day)
    if days is None:
        backfill(warehouse, sheets, run_time, strict)
    else:
        reload_days(warehouse, sheets, days, run_time, strict)


def backfill(
    warehouse: Warehouse,
    sheets: DataFrame,
    run_time: datetime,
    strict: bool = False,
    *,
    arranged: bool = False,
) -> None:
    """Overwrite the raw table from the sheets. Invalid rows are quarantined, or fail a `strict` load.

    Set `arranged` to skip the shuffle for sheets read using `with_small_splits`.
    """
    valid, rejected = _split_valid_and_rejected(sheets, run_time, strict)
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.table(RAW).overwrite(valid, arranged=arranged),
            lambda: warehouse.store(REJECTED_SHEET_ROWS, rejected),
        ],
    )


def reload_days(
    warehouse: Warehouse,
    sheets: DataFrame,
    days: Sequence[date],
    run_time: datetime,
    strict: bool = False,
) -> None:
    """Overwrite `days` in the raw table from the sheets. Days with no source rows are cleared.

    The delete and insert are one atomic operation, and only rows for `days` are written.
    """
    valid, rejected = _split_valid_and_rejected(
        sheets.filter(is_on_days("invoicedate", days)), run_time, strict
    )
    raw_table = warehouse.table(RAW)
    quarantine_table = warehouse.table(REJECTED_SHEET_ROWS)
    run_concurrently(
        warehouse.spark,
        [
            lambda: raw_table.replace(valid, days=days),
            lambda: quarantine_table.replace(rejected, days=days),
        ],
    )


def _split_valid_and_rejected(
    sheets: DataFrame, run_time: datetime, strict: bool
) -> tuple[DataFrame, DataFrame]:
    rejected = rejected_rows(sheets)
    if strict and (example := rejected.first()):
        raise RejectedRowsError(
            f"the sheets hold rows that cannot be loaded, such as {example}"
        )
    valid = accepted_lines(sheets).withColumn("_loaded_at", local_time(run_time))
    return valid.select(*RAW_COLUMNS), rejected
