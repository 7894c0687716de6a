"""Full build, incremental load and refresh jobs that read from a directory of input tables."""

import logging
from collections.abc import Iterator, Sequence
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.functions.lines import loaded_before
from tallyhouse.loading.jobs import DEFAULT_RUN_TIME
from tallyhouse.loading.lookup import resolve_lookup_csv, read_lookup_csv
from tallyhouse.loading.raw import backfill, reload_days
from tallyhouse.models.catalog import CALENDAR, LINES, LOOKUP, RAW, STAGING, StarSchema
from tallyhouse.models.dimensions import get_calendar_bounds, build_date_dimension
from tallyhouse.models.stored import resolve_inputs, model_sizes, ensure_raw_table
from tallyhouse.plans import incremental, refresh
from tallyhouse.plans.build import (
    SKIPPED,
    build_warehouse,
    report_build_results,
    set_up_warehouse,
)
from tallyhouse.quality.checks import get_failed_check_names, build_check_report
from tallyhouse.quality.suite import LINES_MATCH_RAW
from tallyhouse.sources.inputs import read_input, with_small_splits
from tallyhouse.sources.sheets import read_sheets
from tallyhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# A large backlog is processed in several runs, each ending at one of these load times.
DEFAULT_RUN_CUTOFFS = (
    datetime(2011, 1, 1),
    datetime(2011, 7, 1),
    datetime(2011, 11, 1),
)
DEFAULT_CHANGED_DAYS = (
    date(2011, 3, 15),
    date(2011, 5, 10),
    date(2011, 8, 16),
    date(2011, 12, 9),
)
# (day to reload, lookup) per nightly run. The lookup is an input table name or a CSV path.
DEFAULT_NIGHTLY_RUNS = (
    (date(2011, 3, 15), LOOKUP),
    (date(2011, 8, 16), "stock_code_draft"),
    (date(2011, 5, 10), LOOKUP),
    (date(2010, 6, 17), LOOKUP),
)


def _iter_run_snapshots(
    df: DataFrame, run_limits: Sequence[datetime], mark: datetime | None = None
) -> Iterator[DataFrame]:
    """Yield the rows loaded before each cutoff above the high-water `mark`, then all rows."""
    pending_cutoffs = (
        cutoff for cutoff in sorted(run_limits) if mark is None or cutoff > mark
    )
    return (df.filter(loaded_before(cutoff)) for cutoff in (*pending_cutoffs, None))


def warehouse_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and test all twelve models, and return each model's status, row count and total."""
    raw = read_input(spark, data_dir, RAW)
    lookup = read_input(spark, data_dir, LOOKUP)
    return report_build_results(
        spark, build_warehouse(Warehouse(spark, warehouse_dir), raw, lookup)
    )


def warehouse_build_retry(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build with the draft lookup, resume with the validated lookup, and report both attempts."""
    warehouse = Warehouse(spark, warehouse_dir)
    raw = read_input(spark, data_dir, RAW)
    attempts = [
        build_warehouse(
            warehouse, raw, read_input(spark, data_dir, "stock_code_draft")
        ),
        build_warehouse(
            warehouse, raw, read_input(spark, data_dir, LOOKUP), rebuild=[LOOKUP]
        ),
    ]
    first_report, retry_report = (
        report_build_results(spark, results).select(lit(attempt).alias("attempt"), "*")
        for attempt, results in enumerate(attempts, start=1)
    )
    return first_report.unionByName(retry_report).drop("amount_total")


def warehouse_from_sheets(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Build and test the warehouse from the source sheets, and return monthly revenue.

    The result is empty if a failed check caused the mart to be skipped.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    mart = "mart_revenue_monthly"
    backfill(
        warehouse,
        read_sheets(with_small_splits(spark), data_dir),
        run_time,
        arranged=True,
    )
    raw = warehouse.read(RAW)
    lookup = read_input(spark, data_dir, LOOKUP)
    statuses = {
        result.model: result.status
        for result in build_warehouse(warehouse, raw, lookup)
    }
    if statuses[mart] == SKIPPED:
        return StarSchema(raw, lookup)[mart].limit(0)
    return warehouse.read(mart)


def warehouse_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    days: Sequence[date] = DEFAULT_CHANGED_DAYS,
) -> DataFrame:
    """Run the nightly job: reload `days`, refresh downstream models, and return daily revenue."""
    warehouse = Warehouse(spark, warehouse_dir)
    sheets = read_sheets(spark, data_dir)
    lookup = set_up_warehouse(warehouse, data_dir, [RAW])[LOOKUP]
    if not warehouse.held(LINES):
        incremental.sync_fact(warehouse, lookup)
    reload_days(
        warehouse, sheets, days, refresh.next_run_time(read_input(spark, data_dir, RAW))
    )
    if not warehouse.held(CALENDAR):
        warehouse.store(
            CALENDAR,
            build_date_dimension(spark, *get_calendar_bounds(warehouse.read(RAW))),
        )
    refresh.refresh_models(warehouse, lookup)
    return warehouse.read("mart_revenue_daily")


def warehouse_release_gate(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    nights: Sequence[tuple[date, str]] = DEFAULT_NIGHTLY_RUNS,
) -> DataFrame:
    """Run several nightly refreshes and report the published row counts and totals after each.

    A run is published only if every check passes. Its reload stays in the raw table either way,
    and a later run catches up. Check results are stored under `releases/`, and completed runs are
    skipped on a rerun.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sheets = read_sheets(spark, data_dir)
    set_up_warehouse(warehouse, data_dir)
    start_time = (
        incremental.get_latest_load_time(read_input(spark, data_dir, RAW))
        or DEFAULT_RUN_TIME
    )
    reports = []
    for night, (day, lookup) in enumerate(nights, start=1):
        run_time = start_time + timedelta(days=night)
        release_dir = f"releases/{run_time.date()}_reloading_{day}"
        if not warehouse.held(f"{release_dir}/models"):
            reload_days(warehouse, sheets, [day], run_time)
            lookup_df = read_lookup_csv(
                spark, resolve_lookup_csv(spark, data_dir, lookup)
            )
            check_results = refresh.refresh_and_publish(warehouse, lookup_df)
            warehouse.store(
                f"{release_dir}/test_results", build_check_report(spark, check_results)
            )
            failed_count = len(get_failed_check_names(check_results))
            report = model_sizes(warehouse).select(
                lit(night).alias("night"),
                "model",
                lit(not failed_count).alias("published"),
                lit(failed_count).alias("failed_tests"),
                "row_count",
                "amount_total",
            )
            warehouse.store(f"{release_dir}/models", report)
        reports.append(warehouse.read(f"{release_dir}/models"))
    return reduce(DataFrame.union, reports)


def mart_refresh_by_month(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_limits: Sequence[datetime] = DEFAULT_RUN_CUTOFFS[-1:],
    days: Sequence[date] = DEFAULT_CHANGED_DAYS,
) -> DataFrame:
    """Incrementally refresh the dated marts, and return each month with the run that last wrote it.

    Runs are numbered from 0: one per cutoff in `run_limits`, one for the remaining loads, and one
    that reloads `days`. A restarted job resumes from the first incomplete run.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    cutoffs = [*sorted(run_limits), None]
    checkpoint = warehouse.record("dated_marts")
    for run in range(
        min(checkpoint.read().get("finished", 0), len(cutoffs)), len(cutoffs) + 1
    ):
        if run == len(cutoffs):
            ensure_raw_table(warehouse, data_dir)
            run_time = refresh.next_run_time(read_input(spark, data_dir, RAW))
            reload_days(warehouse, read_sheets(spark, data_dir), days, run_time)
        inputs = resolve_inputs(warehouse, data_dir)
        mark = incremental.get_high_water_mark(warehouse)
        staged = next(_iter_run_snapshots(inputs[STAGING], cutoffs[run:-1], mark))
        incremental.update_fact(warehouse, staged, inputs[LOOKUP])
        refresh.refresh_dated_marts(warehouse, run)
        checkpoint.write({"finished": run + 1})
    return refresh.dated_mart_report(warehouse)


def source_drift_repair(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload only the days that drifted from the sheets, and return the repaired raw table."""
    warehouse = Warehouse(spark, warehouse_dir)
    ensure_raw_table(warehouse, data_dir)
    refresh.repair_drift(warehouse, read_sheets(spark, data_dir))
    return warehouse.read(RAW)


def lookup_change_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the draft lookup to the stored fact, and return the reclassified revenue."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.store_missing(resolve_inputs(warehouse, data_dir), LINES, "dim_products")
    return refresh.apply_lookup_draft(
        warehouse, read_input(spark, data_dir, "stock_code_draft")
    )


def fct_invoice_lines_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_limits: Sequence[datetime] = DEFAULT_RUN_CUTOFFS,
) -> DataFrame:
    """Incrementally update the line fact by load time, and return it.

    Each run is validated against the raw table. A stored raw table tracks which month partitions
    changed, so only those are read.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    inputs = resolve_inputs(warehouse, data_dir)
    if warehouse.held(RAW, LINES) == [RAW, LINES]:
        incremental.sync_and_validate_fact(warehouse, inputs[LOOKUP])
    else:
        mark = incremental.get_high_water_mark(warehouse)
        for staged in _iter_run_snapshots(inputs[STAGING], run_limits, mark):
            incremental.update_fact(warehouse, staged, inputs[LOOKUP])
    return warehouse.read(LINES)


def fct_invoice_lines_keyed_replace(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_limits: Sequence[datetime] = DEFAULT_RUN_CUTOFFS,
) -> DataFrame:
    """Incrementally update the line fact using delete+insert on its key, and return it.

    This loses lines if a batch contains a partial invoice, so the difference from the raw total is
    logged and stored as `keyed_replace_difference`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    models = resolve_inputs(warehouse, data_dir)
    fact = warehouse.table(LINES)
    for staged in _iter_run_snapshots(models[STAGING], run_limits):
        incremental.replace_by_key(warehouse, staged, models[LOOKUP])
    report = LINES_MATCH_RAW.report({RAW: models[RAW], LINES: fact.read()})
    totals = warehouse.store("keyed_replace_difference", report).first()
    if not totals.passed:
        logger.warning(
            "the line fact differs from the raw table by %s", totals.difference
        )
    return fact.read()


def dim_customers_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_limits: Sequence[datetime] = DEFAULT_RUN_CUTOFFS,
) -> DataFrame:
    """Merge new loads into the customer dimension without reprocessing history, and return it."""
    warehouse = Warehouse(spark, warehouse_dir)
    dimension = warehouse.table("dim_customers")
    for staged in _iter_run_snapshots(
        resolve_inputs(warehouse, data_dir)[STAGING], run_limits
    ):
        incremental.merge_customers(dimension, staged)
    return dimension.read()
