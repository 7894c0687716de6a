"""Streaming results must not depend on micro-batch boundaries, arrival order or restarts."""

import random
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.crosscheck import build_statement
from tallyhouse.jobs import JOBS
from tallyhouse.models.catalog import MODELS, RAW, STAGING
from tallyhouse.schemas import INPUT_SCHEMAS
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import jobs, models, returns, sessions, trending
from tallyhouse.streaming.sink import MicroBatch, require_unchanged_lookup, reset_stream
from tallyhouse.streaming.source import BatchingOptions
from tests.builders import (
    to_datetime,
    get_data_files,
    make_line,
    make_lookup_df,
    make_star_schema,
    make_raw_df,
    collect_rows,
    write_parquet,
    collect_new_file_values,
)
from tests.comparison import assert_matches_sql, assert_same_table, run_sql
from tests.odd_tables import make_edge_case_tables

# (job, reference SQL statement for its result, last table it writes in each micro-batch)
STREAMS = [
    (jobs.stream_load_exports, "export_file_outcomes", "raw_invoice"),
    (jobs.stream_fact_upsert, "fct_invoice_lines", "fct_invoice_lines"),
    (jobs.stream_revenue_daily, "mart_revenue_daily", "counted_invoice_days"),
    (jobs.stream_dim_products, "dim_products", "dim_products"),
    (jobs.stream_customer_rfm_base, "customer_rfm_base", "customer_totals"),
    (jobs.stream_load_monitor, "load_log", "load_log"),
    (jobs.stream_return_cover, "return_cover", "return_cover"),
    (jobs.stream_order_sessions, "order_sessions", "order_sessions"),
    (jobs.stream_trending_products, "trending_products", "trending_products"),
]


def land_half_of_rows(data_dir: Path, half: int) -> None:
    """Write a random half of the edge-case rows as a new file in each source directory."""
    tables = make_edge_case_tables()
    for name in ("raw_invoice", "export_lines"):
        random.Random(0).shuffle(tables[name])
        source_dir = data_dir / f"{name}.parquet"
        source_dir.mkdir(exist_ok=True)
        write_parquet(
            source_dir / f"{half}.parquet", tables[name][half::2], INPUT_SCHEMAS[name]
        )


@pytest.mark.parametrize(("job", "statement", "last_table"), STREAMS)
def test_stream_handles_out_of_order_data_and_mid_batch_failure(
    spark, odd_dir, tmp_path, stop_before, job, statement, last_table
):
    def run_stream():
        return job(spark, str(tmp_path), str(tmp_path / "warehouse"))

    shutil.copy(Path(odd_dir, "stock_code_type.parquet"), tmp_path)
    land_half_of_rows(tmp_path, 0)
    run_stream()
    land_half_of_rows(tmp_path, 1)
    stop_before(last_table)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_stream()
    assert_matches_sql(run_stream(), odd_dir, statement)


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (jobs.stream_fact_upsert, "fct_invoice_lines"),
        (jobs.stream_revenue_daily, "mart_revenue_daily"),
    ],
)
def test_stream_takes_over_batch_built_table_and_detects_later_rebuild(
    spark, warehouse, odd_dir, tmp_path, job, name
):
    job_args = spark, str(tmp_path), warehouse.root
    shutil.copy(Path(odd_dir, "stock_code_type.parquet"), tmp_path)
    land_half_of_rows(tmp_path, 0)
    JOBS[name](*job_args)
    assert_matches_sql(job(*job_args), str(tmp_path), name)

    land_half_of_rows(tmp_path, 1)
    JOBS[name](*job_args)
    with pytest.raises(StreamingQueryException, match="another job has written"):
        job(*job_args)
    assert_matches_sql(warehouse.read(name), odd_dir, name)
    reset_stream(warehouse, name)
    assert_matches_sql(job(*job_args), odd_dir, name)


@pytest.mark.parametrize(
    ("job", "name", "key", "changed"),
    [
        (jobs.stream_dim_products, "dim_products", "stock_code", "10001"),
        (jobs.stream_customer_rfm_base, "customer_totals", "customer_id", 7),
        (
            jobs.stream_revenue_daily,
            "mart_revenue_daily",
            "invoice_date",
            to_datetime("2011-01-10").date(),
        ),
    ],
)
def test_single_line_batch_writes_one_row(
    spark, warehouse, tmp_path, job, name, key, changed
):
    write_parquet(
        tmp_path / "stock_code_type.parquet", [], INPUT_SCHEMAS["stock_code_type"]
    )
    (source_dir := tmp_path / "raw_invoice.parquet").mkdir()
    history = [
        make_line(str(n), f"1000{n}", when=f"2011-01-1{n}", customer=n)
        for n in range(10)
    ]
    table, files = warehouse.table(name), []
    for batch_id, lines in enumerate([history, [make_line()]]):
        write_parquet(source_dir / f"{batch_id}.parquet", lines, INPUT_SCHEMAS[RAW])
        job(spark, str(tmp_path), warehouse.root, BatchingOptions(state_partitions=2))
        files.append(get_data_files(table))
    assert files[0] < files[1] and collect_new_file_values(files[0], table, key) == [
        changed
    ]
    state_partitions = {
        path.name for path in Path(warehouse.root).glob("streams/*/*/state/*/[0-9]*")
    }
    assert (
        state_partitions <= {"0", "1"}
        and spark.conf.get("spark.sql.shuffle.partitions") == "8"
    )


def test_exports_propagate_to_all_models_after_restart(
    spark, warehouse, odd_dir, stop_before
):
    stop_before("mart_revenue_by_country", nth=2)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        jobs.stream_exports_to_marts(
            spark, odd_dir, warehouse.root, BatchingOptions(least_batches=2)
        )
    summary_df = jobs.stream_exports_to_marts(spark, odd_dir, warehouse.root)

    exported = run_sql(odd_dir, build_statement("load_csv_exports"))
    loaded_sql = "select * exclude (file_name, line_no, status) from exported where status = 'loaded'"
    raw = run_sql(
        odd_dir, f"from {RAW} union all by name {loaded_sql}", exported=exported
    )
    for name in MODELS.keys() - {STAGING, "stock_code_type"}:
        expected = run_sql(odd_dir, build_statement(name), raw_invoice=raw)
        assert_same_table(warehouse.read(name).toArrow(), expected)
    for phase, tables in (("before", {}), ("after", {RAW: raw})):
        expected = run_sql(
            odd_dir, build_statement("warehouse_build"), **tables
        ).drop_columns("status")
        actual_df = summary_df.select("model", f"rows_{phase}", f"amount_{phase}")
        assert_same_table(actual_df.toDF(*expected.column_names).toArrow(), expected)


def test_changed_lookup_requires_stream_reset(spark, warehouse):
    for _ in range(2):
        require_unchanged_lookup(warehouse, "test", make_lookup_df(spark))
    with pytest.raises(ValueError, match="lookup has changed"):
        require_unchanged_lookup(warehouse, "test", make_lookup_df(spark, []))
    reset_stream(warehouse, "test")
    require_unchanged_lookup(warehouse, "test", make_lookup_df(spark, []))


@pytest.mark.parametrize("load", ["load_csv_exports", "stream_load_exports"])
def test_exports_extend_fact_table_built_from_input_directory(
    spark, warehouse, odd_dir, load
):
    initial_count = JOBS["fct_invoice_lines"](spark, odd_dir, warehouse.root).count()
    JOBS[load](spark, odd_dir, warehouse.root)
    updated_df = JOBS["fct_invoice_lines_incremental"](spark, odd_dir, warehouse.root)
    assert updated_df.count() == initial_count + 6


def list_version_files(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.root).glob("*/versions/*.json"))


@pytest.mark.parametrize(
    "apply",
    [
        models.apply_to_fact,
        models.apply_to_daily_revenue,
        models.apply_to_customer_totals,
        returns.apply_to_return_cover,
        sessions.apply_to_sessions,
        trending.apply_to_trending,
    ],
)
def test_replaying_applied_batch_is_a_noop(spark, warehouse, apply):
    star_schema = make_star_schema(spark, [make_line()])
    batch = MicroBatch(
        "test",
        0,
        star_schema[RAW] if apply is sessions.apply_to_sessions else star_schema.lines,
    )
    apply(warehouse, batch)
    version_files = list_version_files(warehouse)
    apply(warehouse, batch)
    assert list_version_files(warehouse) == version_files != set()


def test_late_arriving_line_merges_sessions_across_month_boundary(spark, warehouse):
    initial_lines = [
        make_line("1", when="2011-01-31 23:00"),
        make_line("2", when="2011-02-01 01:00"),
    ]
    for batch_id, lines in enumerate(
        [initial_lines, [make_line("1", when="2011-02-01 00:00")]]
    ):
        sessions.apply_to_sessions(
            warehouse, MicroBatch("test", batch_id, make_raw_df(spark, lines))
        )
        assert warehouse.read(sessions.ORDER_SESSIONS).count() == 2 - batch_id
    merged_session = (
        7,
        to_datetime("2011-01-31 23:00"),
        to_datetime("2011-02-01 01:00"),
        2,
        3,
        3,
    )
    assert collect_rows(warehouse.read(sessions.ORDER_SESSIONS)) == [merged_session]


def test_late_arriving_purchases_update_return_coverage(spark, warehouse):
    boundary_times = [
        "2011-01-10 09:59:59",
        "2011-01-10 10:00",
        "2011-02-09 10:00",
        "2011-02-09 10:00:01",
    ]
    batches = [
        [make_line("C1", quantity=-2, when="2011-02-09 10:00")],
        [make_line(when=t) for t in boundary_times],
    ]
    for batch_id, expected in enumerate([(0, False), (2, True)]):
        batch = MicroBatch(
            "test", batch_id, make_star_schema(spark, batches[batch_id]).lines
        )
        returns.apply_to_return_cover(warehouse, batch)
        stored_df = warehouse.read(returns.RETURN_COVER)
        assert collect_rows(stored_df, "bought_quantity", "is_covered") == [expected]
