"""Process a queue of load requests, checkpointing each one so that a restarted job can resume."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import count

from tallyhouse.functions.lines import signed_amount
from tallyhouse.functions.measures import money_sum
from tallyhouse.loading.raw import resolve_load_days, load
from tallyhouse.models.catalog import RAW
from tallyhouse.schemas import RAW_INVOICE
from tallyhouse.sources.inputs import create_literal_df
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

LOG_SCHEMA = (
    "request_id bigint, outcome string, rows_deleted bigint, rows_inserted bigint, "
    "rows_after bigint, amount_after decimal(28,2)"
)


class Totals(NamedTuple):
    rows: int
    amount: Decimal


class LogEntry(NamedTuple):
    request_id: int
    outcome: str
    rows_deleted: int
    rows_inserted: int
    rows_after: int
    amount_after: Decimal


def replay_requests(
    warehouse: Warehouse, sheets: DataFrame, requests: DataFrame
) -> DataFrame:
    """Apply pending `requests` in chronological order, and return the log of all requests.

    Totals are computed once for the full table, then updated from the rows each request affects.
    """
    raw_table = warehouse.table(RAW)
    raw_table.create_if_missing(RAW_INVOICE)
    totals = _compute_totals(raw_table, None)
    log_entries = []
    for request in requests.orderBy("requested_at", "request_id").toLocalIterator():
        saved_entry = warehouse.record(_record_name(request)).read().get("finished")
        if saved_entry:
            *fields, amount = saved_entry
            entry = LogEntry(*fields, Decimal(amount))
        else:
            entry = _apply_request(warehouse, sheets, request, totals)
            warehouse.record(_record_name(request)).write({"finished": entry})
            totals = Totals(entry.rows_after, entry.amount_after)
        log_entries.append(entry)
    return create_literal_df(warehouse.spark, log_entries, LOG_SCHEMA)


def _record_name(request: Row) -> str:
    return f"load_requests/{request.request_id}"


def _compute_totals(raw_table: Table, days: Sequence[date] | None) -> Totals:
    lines = raw_table.read() if days is None else raw_table.read_days(days)
    return Totals(*lines.agg(count("*"), money_sum(signed_amount())).first())


def _apply_request(
    warehouse: Warehouse, sheets: DataFrame, request: Row, totals: Totals
) -> LogEntry:
    try:
        days = resolve_load_days(request.is_backfill, request.date_arg)
    except ValueError:
        return LogEntry(request.request_id, "refused", 0, 0, *totals)

    raw_table = warehouse.table(RAW)
    checkpoint = warehouse.record(_record_name(request))
    before = totals if days is None else _compute_totals(raw_table, days)
    # Checkpoint the count before loading: overwritten rows cannot be recounted after a restart.
    if not checkpoint.read():
        checkpoint.write({"rows_deleted": before.rows})
    load(
        warehouse,
        sheets,
        request.requested_at,
        everything=request.is_backfill,
        day=request.date_arg,
    )
    after = _compute_totals(raw_table, days)
    return LogEntry(
        request.request_id,
        "backfill" if days is None else "date",
        checkpoint.read()["rows_deleted"],
        after.rows,
        totals.rows - before.rows + after.rows,
        totals.amount - before.amount + after.amount,
    )
