"""Data quality and audit jobs over a directory of input tables.

Checks read materialized tables. Models missing from the warehouse are materialized first, once
each: in `warehouse_dir` if given, otherwise in scratch space.
"""

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, lit, when

from tallyhouse.functions.lines import loaded_before
from tallyhouse.loading.validation import accepted_lines
from tallyhouse.models.catalog import (
    LINES,
    LOOKUP,
    MODELS,
    RAW,
    STAGING,
    StarSchema,
    read_lines,
)
from tallyhouse.models.dimensions import CALENDAR_START
from tallyhouse.models.stored import (
    resolve_inputs,
    store_missing_models,
    read_stored_models,
)
from tallyhouse.quality import audits, baseline
from tallyhouse.quality.checks import (
    TEST_COLUMNS,
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    RevenueSplit,
    TotalsMatch,
    Unique,
    combined_report,
    evaluate_checks,
    evaluate_on_available_tables,
    failed_checks,
    build_failing_rows_report,
    build_check_report,
)
from tallyhouse.quality.freshness import check_freshness
from tallyhouse.quality.profile import profile_columns
from tallyhouse.quality.suite import (
    LINES_MATCH_RAW,
    STANDARD_CHECKS,
    get_checks_by_type,
    get_checks_for_tables,
)
from tallyhouse.schemas import SOURCE_COLUMNS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import scratch_path
from tallyhouse.sources.sheets import SHEET_NAMES, read_sheets
from tallyhouse.sources.warehouse import DraftWarehouse, Warehouse

OFFENDING_ROWS = "offending_rows"
DEFAULT_CHECK_TIMES = tuple(datetime(2011, 12, 10, hour) for hour in (13, 14, 15))
DEFAULT_DIMENSIONS_BUILT_AT = datetime(2011, 7, 1)
DEFAULT_FACT_BUILT_AT = datetime(2011, 11, 1)


def _ensure_models(
    warehouse: Warehouse, data_dir: str, model_names: Collection[str]
) -> StarSchema:
    """Materialize missing models for testing. Publish them only if the lookup passes its checks."""
    draft = DraftWarehouse(warehouse)
    tables, lookup_failures = run_concurrently(
        warehouse.spark,
        [
            partial(store_missing_models, draft, data_dir, model_names),
            partial(
                failed_checks,
                get_checks_for_tables(LOOKUP),
                resolve_inputs(warehouse, data_dir),
            ),
        ],
    )
    if not lookup_failures:
        draft.publish()
    return tables


def _tables_to_test(
    checks: Sequence[Check],
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
) -> StarSchema:
    """Load the tables that `checks` read. Scratch tables are only scanned, so need no layout."""
    warehouse = (
        Warehouse(spark, warehouse_dir)
        if warehouse_dir
        else Warehouse(spark, layouts={})
    )
    names = set().union(*(check.tables_read for check in checks))
    tables = _ensure_models(warehouse, data_dir, names & MODELS.keys())
    tables.update(
        {name: read_input(spark, data_dir, name) for name in names - {RAW, *MODELS}}
    )
    return tables


def _report_on_all_layers(
    kind: type[Check], spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    checks = get_checks_by_type(kind)
    return combined_report(
        checks, _tables_to_test(checks, spark, data_dir, warehouse_dir)
    )


def _dimension_states(
    current: StarSchema, stale_since: datetime
) -> dict[str, StarSchema]:
    """Pair the full line fact table with the current dimensions and those as of `stale_since`."""
    stale = _schema_as_of(current, stale_since)
    stale[LINES] = current[LINES]
    return {"current": current, "stale": stale}


def _schema_as_of(current: StarSchema, built_at: datetime) -> StarSchema:
    calendar_range = CALENDAR_START, built_at.date() - timedelta(days=1)
    return StarSchema(
        current[RAW].filter(loaded_before(built_at)), current[LOOKUP], calendar_range
    )


def dq_not_null(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count nulls in the required columns of every layer, the sheets and the draft lookup."""
    return _report_on_all_layers(NotNull, spark, data_dir, warehouse_dir)


def dq_unique(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report whether each table is unique at its grain, for single-column and composite keys."""
    return _report_on_all_layers(Unique, spark, data_dir, warehouse_dir)


def dq_accepted_values(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each product type and customer segment in use and whether it is an accepted value."""
    return _report_on_all_layers(AcceptedValues, spark, data_dir, warehouse_dir)


def dq_relationships(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    stale_since: datetime = DEFAULT_DIMENSIONS_BUILT_AT,
) -> DataFrame:
    """Count orphaned fact rows against the current dimensions and those as of `stale_since`."""
    checks = get_checks_by_type(Relationship)
    states = _dimension_states(
        _tables_to_test(checks, spark, data_dir, warehouse_dir), stale_since
    )
    reports = (
        combined_report(checks, tables).select(lit(state).alias("dimension_state"), "*")
        for state, tables in states.items()
    )
    return reduce(DataFrame.unionByName, reports)


def dq_failing_rows(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    stale_since: datetime = DEFAULT_DIMENSIONS_BUILT_AT,
) -> DataFrame:
    """Report every null, duplicate key, disallowed value and orphaned key that fails a check.

    Also overwrites the `offending_rows` table with the full rows and the check each one failed.
    """
    fk_checks = get_checks_by_type(Relationship)
    other_checks = get_checks_by_type((NotNull, Unique, AcceptedValues))
    current = _tables_to_test(fk_checks + other_checks, spark, data_dir, warehouse_dir)
    states = _dimension_states(current, stale_since)
    runs = [
        (None, other_checks, current),
        *((state, fk_checks, tables) for state, tables in states.items()),
    ]
    reports = (
        build_failing_rows_report(
            spark, evaluate_checks(checks, tables), tables
        ).withColumn("dimension_state", lit(state).cast("string"))
        for state, checks, tables in runs
    )
    warehouse = Warehouse(spark, warehouse_dir)
    check_columns = (*TEST_COLUMNS, "dimension_state")
    failing_value = when(
        col("test_kind") != NotNull.kind, array_join("failing_values", "|")
    )
    return (
        warehouse.store(OFFENDING_ROWS, reduce(DataFrame.union, reports))
        .groupBy(*check_columns, "failing_values")
        .agg(count("*").alias("row_count"))
        .select(*check_columns, failing_value.alias("failing_value"), "row_count")
    )


def dq_reconcile_totals(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    stale_since: datetime = DEFAULT_FACT_BUILT_AT,
) -> DataFrame:
    """Reconcile revenue across layers, and between raw and the fact table as of `stale_since`."""
    checks = get_checks_by_type(TotalsMatch)
    tables = _tables_to_test(checks, spark, data_dir, warehouse_dir)
    stale_tables = {
        RAW: tables[RAW],
        LINES: tables[LINES].filter(loaded_before(stale_since)),
    }
    stale_report_df = replace(LINES_MATCH_RAW, label="stale_lines_vs_raw").report(
        stale_tables
    )
    return combined_report(checks, tables).unionByName(stale_report_df)


def dq_revenue_split(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check that merchandise and non-merchandise sum to net revenue per stored day and month."""
    warehouse = Warehouse(spark, warehouse_dir)
    checks = get_checks_by_type(RevenueSplit)
    warehouse.store_missing(
        resolve_inputs(warehouse, data_dir), *(c.table for c in checks)
    )
    return combined_report(
        checks, {check.table: warehouse.read(check.table) for check in checks}
    )


def dq_suite(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run every standard check against the stored models and report failing row counts.

    Nothing is rebuilt, so this detects data that has gone stale or been modified since the build.
    Checks on a dropped or skipped model fail with a null count. Models are built first only if the
    warehouse has never contained any.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not any(warehouse.table(name).version() for name in MODELS.keys() - {LOOKUP}):
        _ensure_models(warehouse, data_dir, MODELS)
    inputs = resolve_inputs(warehouse, data_dir)
    tables = read_stored_models(warehouse) | {
        RAW: inputs[RAW],
        STAGING: inputs[STAGING],
    }
    return build_check_report(
        spark, evaluate_on_available_tables(STANDARD_CHECKS, tables)
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile source columns overall and by month: null and distinct counts, min, max and mode."""
    return profile_columns(
        read_input(spark, data_dir, RAW), SOURCE_COLUMNS, "invoice_date"
    )


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    check_times: Sequence[datetime] = DEFAULT_CHECK_TIMES,
) -> DataFrame:
    """Report raw table freshness per check time, warning if the last load is over 36 hours old."""
    return check_freshness(read_input(spark, data_dir, RAW), check_times)


def baseline_monthly_compare(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    baseline_path: str | None = None,
) -> DataFrame:
    """Compare monthly net revenue with a baseline file, by default generated from the sheets."""
    months = None
    if baseline_path is None:
        baseline_path = scratch_path(spark, "baseline")
        source_df = accepted_lines(read_sheets(spark, data_dir))
        months = baseline.write_baseline(source_df, baseline_path)
    warehouse = Warehouse(spark, warehouse_dir)
    name = "mart_revenue_monthly"
    return baseline.compare_with_baseline(
        (
            warehouse.read(name)
            if warehouse.held(name)
            else resolve_inputs(warehouse, data_dir)[name]
        ),
        baseline.read_baseline(spark, baseline_path, months),
    )


def source_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which the raw table has drifted from the sheets and needs a reload."""
    return audits.drift_by_day(
        read_sheets(spark, data_dir), read_input(spark, data_dir, RAW)
    )


def repeated_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue double-counted across sheets, separately from duplicates within a sheet."""
    lines_df = accepted_lines(read_sheets(spark, data_dir))
    return audits.count_duplicates_by_day(
        *(lines_df.filter(col("sheet_name") == name) for name in SHEET_NAMES)
    )


def invoice_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices with multiple customers, countries or dates, or with inconsistent signs."""
    return audits.find_inconsistent_invoices(read_lines(spark, data_dir))


def unlisted_special_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchandise codes that do not look like product numbers and may belong in the lookup."""
    models = StarSchema.over(spark, data_dir)
    return audits.find_nonstandard_codes(models.lines, models["dim_products"])


def price_outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases priced over 10x above or below the product median (likely entry errors)."""
    return audits.find_price_outliers(read_lines(spark, data_dir))
