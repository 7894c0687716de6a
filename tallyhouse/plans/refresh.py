"""Nightly refresh, source drift repair, and reclassification after a lookup change."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tallyhouse.functions.dates import is_on_days, month_start, year_month
from tallyhouse.functions.measures import money_sum
from tallyhouse.loading.lookup import clean_draft
from tallyhouse.loading.raw import reload_days
from tallyhouse.models.catalog import (
    CALENDAR,
    DETAIL,
    LINES,
    LOOKUP,
    MODELS,
    RAW,
    STAGING,
)
from tallyhouse.models.dimensions import classify_products, build_date_dimension
from tallyhouse.models.facts import classify
from tallyhouse.models.staging import stage
from tallyhouse.models.stored import (
    DATED_MARTS,
    INVOICE_PARTS,
    DIMENSION_SOURCE_COLUMNS,
    arranged_detail,
    current_dimension,
    refresh_invoice_parts,
    find_stale_months,
    read_stored_models,
    refresh_stale_months,
)
from tallyhouse.operators.fingerprints import fingerprint
from tallyhouse.plans.build import record_tests_passed, find_untested_months
from tallyhouse.plans.incremental import (
    get_latest_load_time,
    sync_fact,
    update_invoice_fact,
)
from tallyhouse.quality.audits import drift_by_day
from tallyhouse.quality.checks import (
    Check,
    DataQualityError,
    Relationship,
    TotalsMatch,
    Unique,
    CheckResults,
    evaluate_checks,
    get_failed_check_names,
    assert_checks_pass,
)
from tallyhouse.quality.suite import (
    INVOICES_MATCH_LINES,
    STANDARD_CHECKS,
    get_checks_for_tables,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import create_literal_df
from tallyhouse.sources.scratch import materialize, passing_scratch
from tallyhouse.sources.warehouse import DraftWarehouse, Warehouse

DROPPED_LOOKUP_ROWS = "dropped_lookup_rows"
LOOKUP_CHANGES = "lookup_changes"


def next_run_time(raw: DataFrame) -> datetime:
    """Return a load time safely above the high-water mark, without using the system clock."""
    return (get_latest_load_time(raw) or datetime(1970, 1, 1)) + timedelta(hours=1)


def refresh_models(
    warehouse: Warehouse,
    lookup: DataFrame | None = None,
    checks: Sequence[Check] = STANDARD_CHECKS,
) -> None:
    """Run `refresh_and_publish`, defaulting to the stored lookup, and raise if any check fails."""
    lookup = warehouse.read(LOOKUP) if lookup is None else lookup
    if failed_checks := get_failed_check_names(
        refresh_and_publish(warehouse, lookup, checks)
    ):
        raise DataQualityError("; ".join(failed_checks))


def refresh_and_publish(
    warehouse: Warehouse, lookup: DataFrame, checks: Sequence[Check] = STANDARD_CHECKS
) -> CheckResults:
    """Refresh the models from `lookup` and the stored raw table, and publish if all checks pass.

    The lookup is validated before anything is written. The other `checks` run on the updated
    models before publishing (write-audit-publish). Row-level checks cover months that have not
    passed since they last changed, the line key check covers all lines of those months' invoices,
    and relationship checks cover all lines.

    Only changed months are re-aggregated: full-history models are built from aggregates stored by
    month. The next run picks up any work left by a blocked or interrupted run.
    """
    results = evaluate_checks(get_checks_for_tables(LOOKUP), {LOOKUP: lookup})
    if get_failed_check_names(results):
        return results
    spark = warehouse.spark
    draft = DraftWarehouse(warehouse)
    with passing_scratch(spark):
        run_concurrently(
            spark,
            [
                partial(_refresh_facts_and_marts, draft, lookup),
                *(
                    partial(_refresh_dimension, draft, name, lookup)
                    for name in DIMENSION_SOURCE_COLUMNS
                ),
                partial(
                    draft.store_missing,
                    {CALENDAR: build_date_dimension(spark)},
                    CALENDAR,
                ),
                partial(draft.store, LOOKUP, lookup),
            ],
        )
    results |= _run_incremental_checks(
        draft, [check for check in checks if check not in results]
    )
    if not get_failed_check_names(results):
        if results.keys() >= set(STANDARD_CHECKS):
            record_tests_passed(draft)
        draft.publish()
    return results


def _refresh_dimension(warehouse: Warehouse, name: str, lookup: DataFrame) -> None:
    warehouse.store(name, current_dimension(warehouse, name, lookup))


def _refresh_facts_and_marts(warehouse: Warehouse, lookup: DataFrame) -> None:
    sync_fact(warehouse, lookup)
    parts = refresh_invoice_parts(warehouse)

    def rebuild_mart(name: str) -> None:
        warehouse.store(name, MODELS[name].derive(parts.read()))

    run_concurrently(
        warehouse.spark,
        [
            partial(rebuild_mart, "mart_customer_rfm"),
            partial(rebuild_mart, "mart_revenue_by_country"),
            partial(update_invoice_fact, warehouse),
            partial(refresh_dated_marts, warehouse),
        ],
    )


def _run_incremental_checks(
    warehouse: Warehouse, checks: Sequence[Check]
) -> CheckResults:
    months = find_untested_months(warehouse)
    parts = warehouse.table(INVOICE_PARTS)
    raw = warehouse.table(RAW).read(months)
    lines = warehouse.table(LINES).read(months)
    # Invoices span months, so reconcile against all lines, using invoice parts for tested months.
    tested_parts = parts.read(
        [] if months is None else parts.folders().keys() - set(months)
    )
    all_lines = lines.select("line_amount").union(tested_parts.select("line_amount"))
    full_tables = read_stored_models(warehouse)
    untested_tables = {RAW: raw, STAGING: stage(raw), LINES: lines}
    tables = (
        full_tables
        | untested_tables
        | {f"whole_{name}": full_tables[name] for name in untested_tables}
    )
    tables["untested_detail"] = warehouse.table(DETAIL).read(months)
    affected_lines = (
        full_tables[LINES] if months is None else _read_invoice_lines(warehouse, lines)
    )

    def rescope_check(check: Check) -> Check:
        if check == INVOICES_MATCH_LINES:
            return replace(check, source="all_lines")
        if (
            isinstance(check, Unique)
            and check.table == LINES
            and "invoice_id" in check.key
        ):
            return replace(check, table="touched_lines")
        # A key that includes the date cannot have duplicates across month partitions.
        if (
            isinstance(check, Unique)
            and check.table == DETAIL
            and "report_date" in check.key
        ):
            return replace(check, table="untested_detail")
        if isinstance(check, Unique | Relationship) and check.table in untested_tables:
            check = replace(check, table=f"whole_{check.table}")
        if isinstance(check, Relationship) and check.parent in untested_tables:
            check = replace(check, parent=f"whole_{check.parent}")
        return check

    scoped_checks = [rescope_check(check) for check in checks]
    results = evaluate_checks(
        scoped_checks,
        tables | {"all_lines": all_lines, "touched_lines": affected_lines},
    )
    return {
        check: results[scoped]
        for check, scoped in zip(checks, scoped_checks, strict=True)
    }


def _read_invoice_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Read all stored lines of the invoices in `lines`, pruning to the months that contain them."""
    invoice_ids = lines.select("invoice_id").distinct()
    parts = warehouse.table(INVOICE_PARTS)
    months = parts.months_of(parts.read().join(invoice_ids, "invoice_id", "left_semi"))
    return (
        warehouse.table(LINES).read(months).join(invoice_ids, "invoice_id", "left_semi")
    )


def refresh_dated_marts(warehouse: Warehouse, run: int | None = None) -> None:
    """Overwrite the three dated marts' month partitions where fact lines were added or deleted.

    Renumbering alone does not make a month stale. If given, `run` is recorded for each month
    that is overwritten.
    """
    fact = warehouse.table(LINES)
    parts = refresh_invoice_parts(warehouse)

    def refresh_mart(name: str) -> None:
        mart = warehouse.table(name)
        is_detail = name == DETAIL
        source, transform = (
            (fact, arranged_detail) if is_detail else (parts, MODELS[name].derive)
        )
        months = find_stale_months(mart, parts)
        run_by_month = {
            str(month): run for month in (parts.folders() if months is None else months)
        }
        metadata = (
            {}
            if run is None
            else {"last_runs": mart.notes().get("last_runs", {}) | run_by_month}
        )
        refresh_stale_months(
            mart,
            parts,
            lambda months: transform(source.read(months)),
            metadata,
            is_detail,
        )

    run_concurrently(
        warehouse.spark, [partial(refresh_mart, name) for name in DATED_MARTS]
    )


def dated_mart_report(warehouse: Warehouse) -> DataFrame:
    """Return the monthly mart with `last_run` and the daily and detail row counts and revenue."""
    daily, monthly, detail = map(warehouse.table, DATED_MARTS)
    last_runs = [
        (int(month), run) for month, run in monthly.notes().get("last_runs", {}).items()
    ]
    report = (
        monthly.read()
        .withColumn("month", year_month("invoice_month"))
        .join(
            create_literal_df(warehouse.spark, last_runs, "month int, last_run int"),
            "month",
            "left",
        )
        .fillna({"last_run": 0})
        .drop("month")
    )
    for name, mart, amount_col in (
        ("daily", daily, "net_revenue"),
        ("detail", detail, "line_revenue"),
    ):
        agg_exprs = count("*").alias(f"{name}_rows"), money_sum(amount_col).alias(
            f"{name}_revenue"
        )
        monthly_totals = (
            mart.read()
            .groupBy(month_start(mart.dated_by).alias("invoice_month"))
            .agg(*agg_exprs)
        )
        report = report.join(monthly_totals, "invoice_month", "left")
    return report


def repair_drift(warehouse: Warehouse, sheets: DataFrame) -> DataFrame:
    """Reload the days where the raw table differs from the sheets, and return the drift report.

    Raises if a day still differs afterwards. Run `refresh_models` to propagate the repair to the
    marts.
    """
    raw = warehouse.table(RAW)
    drift = materialize(drift_by_day(sheets, raw.read()))
    if days := [day for (day,) in drift.select("invoice_day").collect()]:
        reload_days(warehouse, sheets, days, next_run_time(raw.read()))
        source_rows = sheets.filter(is_on_days("invoicedate", days))
        if mismatch := drift_by_day(source_rows, raw.read_days(days)).first():
            raise DataQualityError(
                f"{mismatch.invoice_day} still differs from the sheets"
            )
    return drift


def apply_lookup_draft(warehouse: Warehouse, draft_lookup: DataFrame) -> DataFrame:
    """Store the valid rows of `draft_lookup` as the lookup, and reclassify the fact and products.

    A lookup edit does not change load times, so incremental loads would miss it. Only months with
    reclassified lines are rewritten, and nothing is published unless their total is unchanged.
    Returns the changes, which are stored per lookup version so a rerun returns the same report.
    Run `refresh_models` to propagate them to the marts.
    """
    draft, (valid_rows, dropped_rows) = DraftWarehouse(warehouse), clean_draft(
        draft_lookup
    )
    fact = draft.table(LINES)
    lookup = materialize(valid_rows)
    changes = materialize(summarize_reclassifications(fact.read(), lookup))
    months = fact.months_of(changes.withColumnRenamed("invoice_month", "invoice_date"))
    report = draft.table(f"{LOOKUP_CHANGES}/{fingerprint(lookup)}")
    if months or not report.exists():
        report.overwrite(changes)
    original_lines = fact.read(months)
    products = classify_products(draft.read("dim_products"), lookup)
    run_concurrently(
        warehouse.spark,
        [
            partial(draft.store, LOOKUP, lookup),
            partial(draft.store, DROPPED_LOOKUP_ROWS, dropped_rows),
            partial(draft.store, "dim_products", products),
            partial(fact.replace_months, months, classify(original_lines, lookup)),
        ],
    )
    totals_check = TotalsMatch(
        LINES, "line_amount", "before", "line_amount", "after_vs_before"
    )
    assert_checks_pass(
        [totals_check], {LINES: fact.read(months), "before": original_lines}
    )
    draft.publish()
    return report.read()


def summarize_reclassifications(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the line count and revenue that `lookup` would reclassify, by month and stock code."""
    original_lines = lines.withColumnsRenamed(
        {"transaction_type": "old_type", "is_merchandise": "was_merchandise"}
    )
    return (
        classify(original_lines, lookup)
        .withColumnRenamed("transaction_type", "new_type")
        .filter("old_type != new_type or was_merchandise != is_merchandise")
        .groupBy(
            month_start("invoice_date").alias("invoice_month"),
            "stock_code",
            "old_type",
            "new_type",
            "was_merchandise",
            "is_merchandise",
        )
        .agg(
            count("*").alias("line_count"),
            money_sum("line_amount").alias("net_revenue"),
        )
    )
