"""Load each CSV export line exactly once, even if it is redelivered.

New lines are first appended to a ledger with a load id. The raw and quarantine tables then each
append their rows from that load and record its id, so the next run can recover from a failure at
any point. Batch jobs and streaming micro-batches use the same steps.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from tallyhouse.functions.lines import signed_amount
from tallyhouse.functions.measures import money_sum
from tallyhouse.models.catalog import RAW
from tallyhouse.operators.skew import skewed_join
from tallyhouse.schemas import RAW_COLUMNS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.export_format import (
    LOADED,
    REJECTED,
    SKIPPED,
    parse_export_lines,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

LEDGER = "export_ledger"
REJECTED_EXPORT_LINES = "rejected_export_lines"
LINE_KEY = ["file_name", "line_no"]


def load_exports(warehouse: Warehouse, export_lines: DataFrame) -> None:
    """Append new valid lines to the raw table and quarantine malformed lines."""
    ledger = warehouse.table(LEDGER, month_of="_loaded_at", order_by=LINE_KEY)
    _propagate_last_load(warehouse, ledger)
    _append_to_ledger(ledger, export_lines)
    _propagate_last_load(warehouse, ledger)


def get_line_statuses(warehouse: Warehouse) -> DataFrame:
    """Return all loaded and rejected lines with their file name and line number."""
    entries = warehouse.read(LEDGER).filter(col("status") != SKIPPED)
    return entries.select(*LINE_KEY, "status", *RAW_COLUMNS)


def summarize_export_files(warehouse: Warehouse) -> DataFrame:
    """Return per-file line counts by status, total loaded amount and latest loaded invoice time."""
    status_counts = [
        count_if(col("status") == status).alias(f"{status}_lines")
        for status in (LOADED, REJECTED, SKIPPED)
    ]
    return (
        warehouse.read(LEDGER)
        .groupBy("file_name")
        .agg(
            *status_counts,
            money_sum(signed_amount()).alias("loaded_amount"),
            F.max("invoice_date").alias("last_invoice_ts"),
        )
    )


def _append_to_ledger(ledger: Table, export_lines: DataFrame) -> None:
    lines = export_lines.withColumnRenamed("exported_at", "_loaded_at")
    # A redelivered line keeps its export time, so only that month's partition can hold a duplicate.
    files = materialize(lines.select("file_name", "_loaded_at").distinct())
    months = ledger.months_of(files)
    lines = lines.dropDuplicates(LINE_KEY)
    if ledger.exists():
        file_names = files.select("file_name").distinct()
        existing_lines = skewed_join(
            ledger.read(months), file_names, ["file_name"], "left_semi"
        )
        lines = lines.join(existing_lines, LINE_KEY, "left_anti")
    load_id = ledger.notes().get("export_load", 0) + 1
    entries = parse_export_lines(lines).withColumns(
        {
            "line_text": when(col("status") == REJECTED, col("line_text")),
            "export_load": lit(load_id).cast("bigint"),
        }
    )
    ledger.append(entries, notes={"export_load": load_id, "months": months})


def _select_raw_rows(entries: DataFrame) -> DataFrame:
    return entries.filter(col("status") == LOADED).select(*RAW_COLUMNS)


def _select_quarantine_rows(entries: DataFrame) -> DataFrame:
    return entries.filter(col("status") == REJECTED).select(
        *LINE_KEY, "line_text", "_loaded_at"
    )


def _propagate_last_load(warehouse: Warehouse, ledger: Table) -> None:
    last_load = ledger.notes()
    load_id = last_load.get("export_load", 0)

    def append_if_pending(
        target: Table, select_rows: Callable[[DataFrame], DataFrame]
    ) -> None:
        if target.notes().get("export_load", 0) < load_id:
            entries = ledger.read(last_load["months"]).filter(
                col("export_load") == load_id
            )
            target.append(select_rows(entries), notes={"export_load": load_id})

    run_concurrently(
        warehouse.spark,
        [
            partial(append_if_pending, warehouse.table(RAW), _select_raw_rows),
            partial(
                append_if_pending,
                warehouse.table(REJECTED_EXPORT_LINES),
                _select_quarantine_rows,
            ),
        ],
    )
