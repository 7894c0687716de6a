"""Incremental updates of stored models.

New rows are identified by load time, not invoice date, so late-arriving lines are picked up like
any other. New invoices are appended to the line fact, and only days that already contain an
affected invoice are rewritten. Those days are looked up in the invoice parts table, which is kept
in sync with the fact, so no other days of the fact are read.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.functions.dates import is_on_days
from tallyhouse.functions.lines import loaded_after
from tallyhouse.models.catalog import LINES, RAW
from tallyhouse.models.dimensions import customer_dimension
from tallyhouse.models.facts import (
    LINE_KEY,
    build_fact_lines,
    invoice_fact,
    aggregate_invoice_parts,
    number_lines,
    number_lines_by_day,
)
from tallyhouse.models.staging import stage
from tallyhouse.models.stored import (
    INVOICE_PARTS,
    refresh_invoice_parts,
    get_fact_lineage,
    made_from,
    find_stale_months,
)
from tallyhouse.operators.fingerprints import find_mismatched_days
from tallyhouse.operators.skew import HotGroups, skewed_join
from tallyhouse.quality.checks import Unique, assert_checks_pass
from tallyhouse.quality.suite import LINES_MATCH_RAW
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize, passing_scratch
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import DraftWarehouse, Warehouse


def get_latest_load_time(lines: DataFrame) -> datetime | None:
    return lines.agg(F.max("_loaded_at")).first()[0]


def _read_high_water_mark(table: Table) -> datetime | None:
    stored_mark = table.fresh_notes().get("loaded_through")
    return datetime.fromisoformat(stored_mark) if stored_mark else None


def get_high_water_mark(warehouse: Warehouse) -> datetime | None:
    """Return the fact's latest load time, or None if it is missing or empty (all rows are new).

    Falls back to scanning the invoice parts only if the fact's last write did not record the mark.
    """
    fact = warehouse.table(LINES)
    if not fact.folders():
        return None
    return _read_high_water_mark(fact) or get_latest_load_time(
        refresh_invoice_parts(warehouse).read()
    )


def _next_batch(df: DataFrame, mark: datetime | None) -> tuple[DataFrame, dict]:
    """Return the rows loaded after `mark` and metadata with their latest load time, if any.

    A filtered batch is materialized so that the filter runs only once.
    """
    batch = materialize(df.filter(loaded_after(mark))) if mark else df
    latest_load_time = get_latest_load_time(batch)
    return batch, {"loaded_through": latest_load_time} if latest_load_time else {}


def update_fact(warehouse: Warehouse, staged: DataFrame, lookup: DataFrame) -> None:
    """Incrementally load the fact with lines above its high-water mark.

    `staged` must be the full staging table. A day is replaced in full if its earlier loads no
    longer reconcile with the fact, which means it was reloaded or received a line with a load time
    at or below the mark. Raises without publishing unless the written days have unique keys and
    match the raw total.
    """
    spark = warehouse.spark
    draft = DraftWarehouse(warehouse)
    lines = build_fact_lines(staged, lookup)
    fact = draft.table(LINES)
    mark = get_high_water_mark(draft)
    with passing_scratch(spark):
        load_totals, batch = run_concurrently(
            spark,
            [
                lambda: materialize(
                    _aggregate_by_load(lines.withColumn("line_count", lit(1)))
                ),
                lambda: (
                    materialize(lines.filter(loaded_after(mark))) if mark else lines
                ),
            ],
        )
        if mark is None:
            _rebuild_fact(
                draft, batch, {"loaded_through": get_latest_load_time(load_totals)}
            )
            _validate_written_lines(fact.read(), load_totals)
        elif changes := _find_changed_loads(
            load_totals, refresh_invoice_parts(draft).read()
        ):
            if reloaded_days := [
                change.day for change in changes if change.first_load <= mark
            ]:
                earlier_lines = lines.filter(
                    is_on_days("invoice_ts", reloaded_days) & ~loaded_after(mark)
                )
                batch = batch.union(materialize(earlier_lines))
            metadata = {
                "loaded_through": max(mark, *(change.last_load for change in changes))
            }
            days = merge_lines(draft, batch, reloaded_days, metadata)
            days += [change.day for change in changes]
            _validate_written_lines(
                fact.read_days(days),
                load_totals.filter(is_on_days("invoice_date", days)),
            )
    draft.publish()


def _aggregate_by_load(lines: DataFrame) -> DataFrame:
    agg_exprs = (F.sum(name).alias(name) for name in ("line_count", "line_amount"))
    return lines.groupBy("invoice_date", "_loaded_at").agg(*agg_exprs)


def _find_changed_loads(load_totals: DataFrame, parts: DataFrame) -> list[Row]:
    """Return each `day` where a load's count or amount differs, with the first and last such load."""
    negated_parts = parts.select(
        "invoice_date", "_loaded_at", -col("line_count"), -col("line_amount")
    )
    return (
        _aggregate_by_load(load_totals.union(negated_parts))
        .filter("line_count != 0 or line_amount != 0")
        .groupBy(col("invoice_date").alias("day"))
        .agg(
            F.min("_loaded_at").alias("first_load"),
            F.max("_loaded_at").alias("last_load"),
        )
        .collect()
    )


def _validate_written_lines(written_lines: DataFrame, source: DataFrame) -> None:
    """Raise unless the lines have unique keys and their `line_amount` total matches `source`."""
    checks = [
        Unique(LINES, LINE_KEY),
        replace(LINES_MATCH_RAW, source_amount="line_amount"),
    ]
    assert_checks_pass(checks, {LINES: written_lines, RAW: source})


def sync_and_validate_fact(warehouse: Warehouse, lookup: DataFrame) -> None:
    """Run `sync_fact` and publish only if the written months pass the `update_fact` checks."""
    draft = DraftWarehouse(warehouse)
    version = warehouse.table(LINES).version()
    with passing_scratch(warehouse.spark):
        sync_fact(draft, lookup)
    months = draft.table(LINES).months_changed_since(version)
    source = build_fact_lines(stage(draft.table(RAW).read(months)), lookup)
    _validate_written_lines(draft.table(LINES).read(months), source)
    draft.publish()


def sync_fact(warehouse: Warehouse, lookup: DataFrame) -> None:
    """Sync the stored fact with the stored raw table, reading only changed month partitions.

    Those months are compared with the fact by day, and mismatched days are replaced in full. All
    months are compared if the lookup changed or another job wrote the fact since the last sync.
    """
    fact = warehouse.table(LINES)
    raw = warehouse.table(RAW)
    stored_lineage = fact.fresh_notes()
    lineage = get_fact_lineage(warehouse, lookup)
    is_incremental = stored_lineage.get("lookup") == lineage["lookup"]
    months = (
        raw.months_changed_since(stored_lineage["raw_version"])
        if is_incremental
        else None
    )
    lines = build_fact_lines(stage(raw.read(months)), lookup)
    if not fact.folders():
        _rebuild_fact(warehouse, lines, lineage)
    elif days := find_mismatched_days(
        lines, fact.read(months), "invoice_date", lines.columns
    ):
        merge_lines(
            warehouse,
            materialize(lines.filter(is_on_days("invoice_ts", days))),
            days,
            lineage,
        )
    elif lineage != stored_lineage:
        fact.note(lineage)


def merge_lines(
    warehouse: Warehouse,
    new_lines: DataFrame,
    days_to_clear: Sequence[date] = (),
    notes: Mapping | None = None,
) -> list[date]:
    """Delete the lines on `days_to_clear`, insert `new_lines`, and return the rewritten days.

    Any invoice that gains or loses a line is renumbered across all of its days. `new_lines` is
    read several times, so materialize it if it was filtered from a large table.
    """
    fact = warehouse.table(LINES)
    if not fact.folders():
        _rebuild_fact(warehouse, new_lines, notes)
        return []

    cleared_ids = fact.read_days(days_to_clear).select("invoice_id")
    affected_ids = new_lines.select("invoice_id").union(cleared_ids).distinct()
    affected_days = set(
        _find_invoice_days(refresh_invoice_parts(warehouse).read(), affected_ids)
    )
    existing_lines = fact.read_days(sorted(affected_days.difference(days_to_clear)))
    hot_invoices = _find_hot_invoices(existing_lines, new_lines)
    unaffected_lines = hot_invoices.join(existing_lines, affected_ids, "left_anti")
    affected_lines = hot_invoices.join(existing_lines, affected_ids, "left_semi").drop(
        "line_number"
    )
    lines = unaffected_lines.unionByName(
        number_lines(affected_lines.unionByName(new_lines), hot_invoices)
    )

    days = sorted(affected_days.union(days_to_clear))
    parts = warehouse.table(INVOICE_PARTS)
    run_concurrently(
        warehouse.spark,
        [
            lambda: fact.replace(lines, days=days, notes=notes),
            lambda: parts.replace(
                aggregate_invoice_parts(new_lines), days=days_to_clear
            ),
        ],
    )
    parts.note(made_from(fact))
    return days


def replace_by_key(warehouse: Warehouse, staged: DataFrame, lookup: DataFrame) -> None:
    """Number the new lines within the batch and upsert them into the fact by key.

    Only correct for sources that always send and resend complete invoices. A single late-arriving
    line is numbered 1 and overwrites its invoice's first line, so use `update_fact` otherwise.
    """
    fact = warehouse.table(LINES)
    parts = warehouse.table(INVOICE_PARTS)
    batch, metadata = _next_batch(
        build_fact_lines(staged, lookup), get_high_water_mark(warehouse)
    )
    if not fact.exists():
        _rebuild_fact(warehouse, batch, metadata)
    elif metadata:
        # Each invoice's new lines are numbered 1 to n, so the count identifies all keys to replace.
        line_counts = materialize(
            batch.groupBy("invoice_id").agg(count("*").alias("new_lines"))
        )
        days = _find_invoice_days(refresh_invoice_parts(warehouse).read(), line_counts)
        existing_lines = fact.read_days(days)
        hot_invoices = _find_hot_invoices(existing_lines, batch)
        retained_lines = hot_invoices.join(existing_lines, line_counts, "left").filter(
            "line_number > nvl(new_lines, 0)"
        )
        lines = retained_lines.drop("new_lines").unionByName(
            number_lines(batch, hot_invoices)
        )
        run_concurrently(
            warehouse.spark,
            [
                lambda: fact.replace(lines, days=days, notes=metadata),
                lambda: parts.replace(aggregate_invoice_parts(lines), days=days),
            ],
        )
        parts.note(made_from(fact))


def _rebuild_fact(
    warehouse: Warehouse, lines: DataFrame, notes: Mapping | None
) -> None:
    fact = warehouse.table(LINES)
    parts = warehouse.table(INVOICE_PARTS)
    run_concurrently(
        warehouse.spark,
        [
            lambda: fact.overwrite(number_lines_by_day(lines), notes, arranged=True),
            lambda: parts.overwrite(aggregate_invoice_parts(lines)),
        ],
    )
    parts.note(made_from(fact))


def _find_invoice_days(parts: DataFrame, invoices: DataFrame) -> list[date]:
    days = (
        parts.join(invoices, "invoice_id", "left_semi")
        .select("invoice_date")
        .distinct()
    )
    return [day for (day,) in days.collect()]


def _find_hot_invoices(existing_lines: DataFrame, new_lines: DataFrame) -> HotGroups:
    invoice_ids = existing_lines.select("invoice_id").union(
        new_lines.select("invoice_id")
    )
    return HotGroups.find(invoice_ids, ["invoice_id"])


def update_invoice_fact(warehouse: Warehouse) -> None:
    """Re-aggregate invoices with a line in a changed month, including their lines in other months.

    The invoice parts must be up to date.
    """
    invoices, fact, parts = map(warehouse.table, ("fct_invoices", LINES, INVOICE_PARTS))
    months = find_stale_months(invoices, fact)
    lineage = made_from(fact)
    if months is None:
        invoices.overwrite(invoice_fact(fact.read()), lineage)
    elif months:
        affected_ids = parts.read(months).select("invoice_id").distinct()
        days = _find_invoice_days(
            parts.read(parts.folders().keys() - set(months)), affected_ids
        )
        other_month_lines = skewed_join(
            fact.read_days(days), affected_ids, ["invoice_id"], "left_semi"
        )
        updated_invoices = invoice_fact(
            fact.read(months).unionByName(other_month_lines)
        )
        unaffected_invoices = invoices.read_days(days).join(
            affected_ids, "invoice_id", "left_anti"
        )
        invoices.replace(
            updated_invoices.unionByName(unaffected_invoices),
            months=months,
            days=days,
            notes=lineage,
        )


def merge_customers(dimension: Table, staged: DataFrame) -> None:
    """Upsert only the customers with lines loaded since the last run into the dimension.

    Lines deleted by a reload are not reflected here; the nightly refresh handles those.
    """
    customer_activity = staged.select(
        "customer_id", "country", "invoice_ts", "_loaded_at"
    )
    batch, metadata = _next_batch(customer_activity, _read_high_water_mark(dimension))
    if not dimension.exists():
        dimension.overwrite(customer_dimension(batch), metadata)
    elif metadata:
        customer_ids = batch.select("customer_id").distinct()
        existing_customers = dimension.read().join(
            customer_ids, "customer_id", "left_semi"
        )
        dimension.append(customer_dimension(batch, existing_customers), metadata)
