"""Incremental loads and refreshes must match a full build while writing only changed data."""

from datetime import date

import pytest

from tallyhouse.crosscheck import build_statement
from tallyhouse.loading.jobs import load_one_date
from tallyhouse.loading.raw import reload_days
from tallyhouse.models.catalog import LINES, LOOKUP, MODELS, RAW, STAGING, StarSchema
from tallyhouse.models.staging import stage
from tallyhouse.models.stored import DATED_MARTS, INVOICE_PARTS, get_fact_lineage
from tallyhouse.plans import incremental, jobs, refresh
from tallyhouse.plans.build import build_warehouse
from tallyhouse.quality.checks import DataQualityError
from tallyhouse.quality.jobs import dq_accepted_values
from tallyhouse.sources.tables import Table
from tests.builders import (
    DEFAULT_LOOKUP_ROWS,
    Stopped,
    to_datetime,
    get_data_files,
    make_line,
    make_lookup_df,
    make_star_schema,
    make_raw_df,
    collect_rows,
    make_sheet_row,
    make_sheets_df,
    write_tables,
    collect_new_file_values,
)
from tests.comparison import run_sql

INITIAL_LINES = [
    make_line("1", "B", when="2011-02-01"),
    make_line("1", "C", when="2011-02-01"),
    make_line("2", when="2011-03-10"),
]
LATE_LINE = make_line("1", "A", when="2011-01-31", loaded="2011-06-01")


def make_inputs(spark, lines):
    return stage(make_raw_df(spark, lines)), make_lookup_df(spark)


def assert_matches_full_build(warehouse, model_names=MODELS.keys() - {STAGING}):
    full_build = StarSchema(warehouse.read(RAW), warehouse.read(LOOKUP))
    for name in model_names:
        assert collect_rows(warehouse.read(name)) == collect_rows(
            full_build[name]
        ), name


def get_table_versions(warehouse):
    return {name: warehouse.table(name).version() for name in MODELS}


def test_late_line_renumbers_invoice_across_months(spark, warehouse, stop_before):
    fact_table = warehouse.table(LINES)
    full_build = make_star_schema(spark, [*INITIAL_LINES, LATE_LINE])
    incremental.update_fact(warehouse, *make_inputs(spark, []))
    incremental.update_fact(warehouse, *make_inputs(spark, INITIAL_LINES))
    version_before = fact_table.version()

    stop_before(LINES)
    with pytest.raises(Stopped):
        incremental.update_fact(warehouse, full_build[STAGING], full_build[LOOKUP])
    for _ in range(2):
        incremental.update_fact(warehouse, full_build[STAGING], full_build[LOOKUP])
        assert collect_rows(fact_table.read()) == collect_rows(full_build[LINES])
    assert fact_table.months_changed_since(version_before) == [201101, 201102]


def test_incremental_load_reads_and_writes_only_affected_partitions(
    spark, warehouse, monkeypatch
):
    history = [
        *INITIAL_LINES,
        *(make_line(f"9{day}", when=f"2011-02-{day}") for day in range(10, 28)),
    ]
    incremental.update_fact(warehouse, *make_inputs(spark, history))
    fact_table = warehouse.table(LINES)
    months_read = set()
    original_read = Table.read
    files_before = get_data_files(fact_table)

    def spy_read(table, months=None):
        months = list(table.folders() if months is None else months)
        months_read.update(months if table.path == fact_table.path else ())
        return original_read(table, months)

    monkeypatch.setattr(Table, "read", spy_read)
    all_lines = [
        *history,
        LATE_LINE,
        make_line("3", when="2011-02-20", loaded="2011-06-01"),
    ]
    incremental.update_fact(warehouse, *make_inputs(spark, all_lines))
    assert months_read == {201101, 201102}
    assert collect_new_file_values(files_before, fact_table, "invoice_id") == [
        "1",
        "1",
        "1",
        "3",
    ]
    assert collect_rows(fact_table.read()) == collect_rows(
        make_star_schema(spark, all_lines)[LINES]
    )


@pytest.mark.parametrize("codes", ["ABCD", "C", ""], ids=["more", "fewer", "none"])
@pytest.mark.parametrize("by_load_time", [True, False])
def test_incremental_load_after_day_reload_matches_full_build(
    spark, warehouse, tmp_path, codes, by_load_time
):
    def run_incremental_load():
        if by_load_time:
            incremental.update_fact(
                warehouse, stage(warehouse.read(RAW)), warehouse.read(LOOKUP)
            )
        else:
            jobs.fct_invoice_lines_incremental(spark, input_dir, warehouse.root)
        return get_table_versions(warehouse)

    input_dir = write_tables(
        tmp_path / "inputs",
        raw_invoice=[*INITIAL_LINES, make_line("1", "E", when="2011-02-02")],
        sheet_year_one=[make_sheet_row("1", code, when="2011-02-01") for code in codes],
    )
    warehouse.store_missing(StarSchema.over(spark, input_dir), LINES, LOOKUP)
    load_one_date(spark, input_dir, warehouse.root, day="2011-02-01")
    assert run_incremental_load() == run_incremental_load()
    assert_matches_full_build(warehouse, [LINES])


def test_incremental_load_includes_line_at_high_water_mark(spark, warehouse):
    boundary_line = make_line("1", "A", when="2011-01-31", loaded=INITIAL_LINES[-1][-1])
    for lines in (INITIAL_LINES, [*INITIAL_LINES, boundary_line]):
        incremental.update_fact(warehouse, *make_inputs(spark, lines))
    assert collect_rows(warehouse.read(LINES)) == collect_rows(
        make_star_schema(spark, lines)[LINES]
    )


def test_incremental_load_publishes_nothing_on_dq_failure(
    spark, warehouse, monkeypatch
):
    incremental.update_fact(warehouse, *make_inputs(spark, INITIAL_LINES))
    versions_before = get_table_versions(warehouse)
    original_number_lines = incremental.number_lines
    monkeypatch.setattr(
        incremental, "number_lines", lambda df, _: original_number_lines(df.union(df))
    )
    with pytest.raises(DataQualityError, match="total equals"):
        incremental.update_fact(
            warehouse, *make_inputs(spark, [*INITIAL_LINES, LATE_LINE])
        )
    assert get_table_versions(warehouse) == versions_before


def test_replace_by_key_overwrites_first_line_with_single_late_line(spark, warehouse):
    fact_table = warehouse.table(LINES)
    for lines in (INITIAL_LINES, [*INITIAL_LINES, LATE_LINE]):
        incremental.replace_by_key(warehouse, *make_inputs(spark, lines))
    expected = [("1", 1, "A"), ("1", 2, "C"), ("2", 1, "10001")]
    assert (
        collect_rows(fact_table.read(), "invoice_id", "line_number", "stock_code")
        == expected
    )


def test_late_line_backdates_first_purchase_and_preserves_country(spark, warehouse):
    dim_table = warehouse.table("dim_customers")
    late_line = make_line(when="2010-01-01", country="Zemlya", loaded="2011-06-01")
    for batch in ([], [make_line()], [late_line], [late_line]):
        incremental.merge_customers(dim_table, make_star_schema(spark, batch)[STAGING])
    assert collect_rows(dim_table.read()) == collect_rows(
        make_star_schema(spark, [make_line(), late_line])["dim_customers"]
    )
    assert dim_table.notes() == {"loaded_through": "2011-06-01 00:00:00"}


def test_merge_writes_only_customers_in_batch(spark, warehouse):
    dim_table = warehouse.table("dim_customers")
    lines = [make_line(customer=n) for n in range(30)]
    incremental.merge_customers(dim_table, make_star_schema(spark, lines)[STAGING])
    files_before = get_data_files(dim_table)
    full_build = make_star_schema(spark, [*lines, make_line(when="2011-05-05")])
    incremental.merge_customers(dim_table, full_build[STAGING])
    assert collect_new_file_values(files_before, dim_table, "customer_id") == [-1, 7]
    assert collect_rows(dim_table.read()) == collect_rows(full_build["dim_customers"])


def test_refresh_propagates_deleted_and_reloaded_days(spark, warehouse, stop_before):
    lookup_df = make_lookup_df(spark)
    detail_table = warehouse.table("mart_daily_transaction_detail")
    # Each of these invoices has one line in a month that will change, and one in another month.
    cross_month_lines = [
        make_line("8", when="2010-12-30"),
        make_line("8", when="2011-01-02"),
    ]
    cross_month_lines += [
        make_line("9", when="2011-02-27"),
        make_line("9", when="2011-03-01"),
    ]
    deleted_line = make_line(
        "4", when="2011-04-04", description="TYPO", country="Nowhere"
    )
    raw_df = warehouse.store(
        RAW,
        make_raw_df(
            spark, [*INITIAL_LINES, LATE_LINE, *cross_month_lines, deleted_line]
        ),
    )
    build_warehouse(warehouse, raw_df, lookup_df)
    summary_tables = [
        detail_table,
        *map(warehouse.table, (INVOICE_PARTS, "description_sightings")),
    ]
    versions_before = [table.version() for table in summary_tables]
    daily_table = warehouse.table(DATED_MARTS[0])
    files_before = get_data_files(daily_table)

    sheets_df = make_sheets_df(
        spark, [make_sheet_row("3", when="2011-04-04", customer=8)]
    )
    reload_days(
        warehouse,
        sheets_df,
        [date(2011, 1, 31), date(2011, 4, 4)],
        to_datetime("2011-07-01"),
    )
    stop_before("mart_revenue_monthly")
    with pytest.raises(Stopped):
        refresh.refresh_models(warehouse, lookup_df)
    refresh.refresh_models(warehouse, lookup_df)

    assert_matches_full_build(warehouse)
    for table, version in zip(summary_tables, versions_before, strict=True):
        assert table.months_changed_since(version) == [201101, 201104]
    assert collect_new_file_values(files_before, daily_table, "invoice_date") == [
        date(2011, 1, 2),
        date(2011, 4, 4),
    ]


def test_refresh_publishes_nothing_on_dq_failure(spark, warehouse):
    warehouse.store(RAW, make_raw_df(spark, INITIAL_LINES))
    refresh.refresh_models(warehouse, make_lookup_df(spark))
    versions_before = get_table_versions(warehouse)
    warehouse.table(RAW).append(make_raw_df(spark, [make_line("5", when="2024-01-06")]))
    with pytest.raises(
        DataQualityError, match=f"^{LINES}: invoice_date found in dim_date$"
    ):
        refresh.refresh_models(warehouse)
    assert get_table_versions(warehouse) == versions_before


def test_duplicate_line_number_in_unchanged_month_blocks_refresh(spark, warehouse):
    warehouse.store(RAW, make_raw_df(spark, INITIAL_LINES))
    refresh.refresh_models(warehouse, make_lookup_df(spark))
    # Numbering the late January line in isolation duplicates a February line number on its invoice.
    late_models = make_star_schema(spark, [LATE_LINE])
    warehouse.table(RAW).append(late_models[RAW])
    warehouse.table(LINES).append(
        late_models[LINES], get_fact_lineage(warehouse, warehouse.read(LOOKUP))
    )
    versions_before = get_table_versions(warehouse)
    with pytest.raises(
        DataQualityError, match=rf"^{LINES}: unique \(invoice_id, line_number\)$"
    ):
        refresh.refresh_models(warehouse)
    assert get_table_versions(warehouse) == versions_before


def test_refresh_validates_unchanged_lines_against_rebuilt_dimensions(
    spark, warehouse, monkeypatch
):
    warehouse.store(RAW, make_raw_df(spark, INITIAL_LINES))
    refresh.refresh_models(warehouse, make_lookup_df(spark))
    versions_before = get_table_versions(warehouse)
    original_current_dimension = refresh.current_dimension
    monkeypatch.setattr(
        refresh,
        "current_dimension",
        lambda *args: original_current_dimension(*args).limit(0),
    )
    with pytest.raises(
        DataQualityError, match="found in dim_customers.*found in dim_products"
    ):
        refresh.refresh_models(warehouse)
    assert get_table_versions(warehouse) == versions_before


def test_invalid_lookup_does_not_propagate_to_models(spark, warehouse):
    invalid_lookup_df = make_lookup_df(spark, [("B", "bogus")])
    build_warehouse(
        warehouse,
        warehouse.store(RAW, make_raw_df(spark, INITIAL_LINES)),
        invalid_lookup_df,
    )
    assert not warehouse.held(LOOKUP)
    versions_before = get_table_versions(warehouse)
    with pytest.raises(DataQualityError, match="accepted values"):
        refresh.refresh_models(warehouse, invalid_lookup_df)
    assert (
        get_table_versions(warehouse) == versions_before
        and not warehouse.table(LINES).unused_folders()
    )


def test_jobs_write_no_models_when_input_lookup_is_invalid(spark, warehouse, tmp_path):
    input_dir = write_tables(
        tmp_path, raw_invoice=[make_line()], stock_code_type=[("B", "bogus")]
    )
    with pytest.raises(DataQualityError, match="accepted values"):
        jobs.warehouse_daily_refresh(spark, input_dir, warehouse.root)
    violations_df = dq_accepted_values(spark, input_dir, warehouse.root).filter(
        "not accepted"
    )
    assert collect_rows(violations_df, "table_name", "found_value") == [
        (LOOKUP, "bogus")
    ]
    assert not warehouse.held(RAW, *MODELS)


def test_refresh_builds_no_marts_when_fact_reconciliation_fails(spark, warehouse):
    fact_table = warehouse.table(LINES)
    lookup_df = make_lookup_df(spark)
    warehouse.store(RAW, make_raw_df(spark, INITIAL_LINES))
    incremental.sync_fact(warehouse, lookup_df)
    fact_table.append(fact_table.read().limit(1), fact_table.fresh_notes())
    with pytest.raises(DataQualityError):
        refresh.refresh_models(warehouse, lookup_df)
    assert not warehouse.held("fct_invoices", "mart_revenue_daily")


def test_incremental_load_recovers_from_external_overwrite(spark, warehouse):
    fact_table = warehouse.table(LINES)
    models = make_star_schema(spark, [*INITIAL_LINES, LATE_LINE])
    warehouse.store(RAW, models[RAW])
    for run_incremental_load in (
        lambda: incremental.sync_fact(warehouse, models[LOOKUP]),
        lambda: incremental.update_fact(warehouse, models[STAGING], models[LOOKUP]),
    ):
        run_incremental_load()
        fact_table.overwrite(make_star_schema(spark, INITIAL_LINES)[LINES])
        run_incremental_load()
        assert collect_rows(fact_table.read()) == collect_rows(models[LINES])


def test_refresh_detects_replaced_lookup(spark, warehouse):
    warehouse.store(RAW, make_raw_df(spark, INITIAL_LINES))
    incremental.sync_fact(warehouse, make_lookup_df(spark))
    full_build = make_star_schema(spark, INITIAL_LINES, [("B", "fee")])
    refresh.refresh_models(warehouse, make_lookup_df(spark, [("B", "fee")]))
    for name in (LINES, "mart_revenue_monthly"):
        assert collect_rows(warehouse.read(name)) == collect_rows(full_build[name])


def test_lookup_change_rewrites_only_months_with_reclassified_lines(spark, warehouse):
    warehouse.store_missing(
        make_star_schema(spark, INITIAL_LINES), LINES, "dim_products"
    )
    changes_df = refresh.apply_lookup_draft(
        warehouse, make_lookup_df(spark, [(" b", "fee")])
    )
    assert collect_rows(changes_df) == [
        (date(2011, 2, 1), "B", "sale", "fee", True, False, 1, 1)
    ]
    full_build = make_star_schema(spark, INITIAL_LINES, [("B", "fee")])
    for name in (LINES, "dim_products"):
        assert collect_rows(warehouse.read(name)) == collect_rows(full_build[name])
    assert warehouse.table(LINES).months_changed_since(1) == [201102]


def test_lookup_change_and_report_persist_after_retry_and_refresh(
    spark, warehouse, tmp_path
):
    input_dir = write_tables(
        tmp_path / "inputs",
        raw_invoice=[*INITIAL_LINES, LATE_LINE],
        stock_code_type=DEFAULT_LOOKUP_ROWS,
        stock_code_draft=[("B", "fee")],
    )
    for _ in range(2):
        jobs.warehouse_daily_refresh(spark, input_dir, warehouse.root)
        changes_df = jobs.lookup_change_refresh(spark, input_dir, warehouse.root)
        assert collect_rows(changes_df, "stock_code", "old_type", "new_type") == [
            ("B", "sale", "fee")
        ]
    assert collect_rows(warehouse.read(LOOKUP)) == [("B", "fee")]
    assert_matches_full_build(warehouse)


def test_mart_refresh_reports_last_run_that_changed_each_month(
    spark, warehouse, tmp_path, stop_before
):
    # The late line only renumbers February. March is reloaded unchanged, and August is deleted.
    late_line = make_line("1", "A", when="2011-01-31", loaded="2011-11-01")
    reloaded_lines = [
        make_line("3", when="2011-03-15"),
        make_line("4", when="2011-08-16"),
    ]
    input_dir = write_tables(
        tmp_path / "inputs",
        raw_invoice=[*INITIAL_LINES, late_line, *reloaded_lines],
        sheet_year_two=[make_sheet_row("3", when="2011-03-15")],
    )
    stop_before("mart_revenue_monthly", nth=2)
    with pytest.raises(Stopped):
        jobs.mart_refresh_by_month(spark, input_dir, warehouse.root)
    columns = "invoice_month", "last_run", "net_revenue", "daily_rows", "detail_rows"
    for _ in range(2):
        assert collect_rows(
            jobs.mart_refresh_by_month(spark, input_dir, warehouse.root), *columns
        ) == [
            (date(2011, 1, 1), 1, 1, 1, 1),
            (date(2011, 2, 1), 0, 2, 1, 2),
            (date(2011, 3, 1), 2, 2, 2, 2),
        ]
    warehouse.store(LOOKUP, make_lookup_df(spark, []))
    assert_matches_full_build(warehouse, DATED_MARTS)


def test_next_nightly_run_catches_up_after_blocked_release(
    spark, warehouse, sample_dir, stop_before
):
    stop_before("models", nth=3)
    with pytest.raises(Stopped):
        jobs.warehouse_release_gate(spark, sample_dir, warehouse.root)
    report_df = jobs.warehouse_release_gate(spark, sample_dir, warehouse.root)
    run_statuses = collect_rows(
        report_df.select("night", "published", "failed_tests").distinct()
    )
    assert run_statuses == [(1, True, 0), (2, False, 4), (3, True, 0), (4, True, 0)]

    source = run_sql(sample_dir, build_statement("load_backfill"))

    def get_full_build_totals(num_nights):
        days = [str(day) for day, _ in jobs.DEFAULT_NIGHTLY_RUNS[:num_nights]]
        is_reloaded = f"invoice_date::date::varchar in {days}"
        reload_sql = f"from {RAW} where not {is_reloaded} union all from source where {is_reloaded}"
        raw_table = run_sql(sample_dir, reload_sql, source=source)
        summary_rows = run_sql(
            sample_dir, build_statement("warehouse_build"), raw_invoice=raw_table
        ).to_pylist()
        return {
            row["model"]: (row["row_count"], row["amount_total"])
            for row in summary_rows
        }

    for night, published_nights in enumerate([1, 1, 3, 4], start=1):
        totals = {
            row.model: row[-2:]
            for row in report_df.filter(f"night = {night}").collect()
        }
        assert totals == get_full_build_totals(published_nights) | {
            STAGING: get_full_build_totals(night)[STAGING]
        }
    assert_matches_full_build(warehouse)
