"""Streaming job entry points. Each processes all available input and then stops.

Rerunning a job with the same `warehouse_dir` resumes from its checkpoint and ingests any new files
in the input directory. A stream's first batch replaces a table built by another job, while later
batches fail if another job has written to the table in the meantime.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.loading.exports import summarize_export_files
from tallyhouse.models.catalog import LINES, LOOKUP, RAW, STAGING, StarSchema
from tallyhouse.models.stored import resolve_inputs, preserve_raw_history, model_sizes
from tallyhouse.plans.build import set_up_warehouse
from tallyhouse.schemas import INPUT_SCHEMAS
from tallyhouse.sources.inputs import input_path
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import loads, models, returns, sessions, trending
from tallyhouse.streaming.sink import run_available_now, require_unchanged_lookup
from tallyhouse.streaming.source import BatchingOptions, read_backlog_stream

_SIZES_AT_START = "model_sizes_before_exports"


def _input_stream(
    warehouse: Warehouse, data_dir: str, name: str, pace: BatchingOptions
) -> DataFrame:
    return read_backlog_stream(
        warehouse, input_path(data_dir, name), INPUT_SCHEMAS[name], pace
    )


def _build_streaming_models(
    warehouse: Warehouse, data_dir: str, pace: BatchingOptions, stream_name: str
) -> StarSchema:
    lookup = resolve_inputs(warehouse, data_dir)[LOOKUP]
    require_unchanged_lookup(warehouse, stream_name, lookup)
    return StarSchema(_input_stream(warehouse, data_dir, RAW, pace), lookup)


def stream_load_exports(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: BatchingOptions = BatchingOptions(),
) -> DataFrame:
    """Load each incoming export line exactly once and return a per-file load summary."""
    warehouse = Warehouse(spark, warehouse_dir)
    preserve_raw_history(warehouse, data_dir)
    export_lines = _input_stream(warehouse, data_dir, "export_lines", pace)
    run_available_now(models.export_loader(export_lines, warehouse))
    return summarize_export_files(warehouse)


def stream_exports_to_marts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: BatchingOptions = BatchingOptions(),
) -> DataFrame:
    """Propagate incoming exports to all models and return each model's size before and after."""
    warehouse = Warehouse(spark, warehouse_dir)
    set_up_warehouse(warehouse, data_dir)
    warehouse.store_missing({_SIZES_AT_START: model_sizes(warehouse)}, _SIZES_AT_START)
    export_lines = _input_stream(warehouse, data_dir, "export_lines", pace)
    run_available_now(models.warehouse_writer(export_lines, warehouse))
    before = warehouse.read(_SIZES_AT_START).toDF(
        "model", "rows_before", "amount_before"
    )
    return before.join(
        model_sizes(warehouse).toDF("model", "rows_after", "amount_after"), "model"
    )


def stream_fact_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: BatchingOptions = BatchingOptions(),
) -> DataFrame:
    """Upsert a stream of raw lines into the invoice line fact table and return the table."""
    warehouse = Warehouse(spark, warehouse_dir)
    lines = _build_streaming_models(warehouse, data_dir, pace, LINES).lines
    run_available_now(models.fact_writer(lines, warehouse))
    return warehouse.read(LINES)


def stream_revenue_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: BatchingOptions = BatchingOptions(),
) -> DataFrame:
    """Update and return daily revenue, restating it for late-arriving lines and cancellations."""
    warehouse = Warehouse(spark, warehouse_dir)
    lines = _build_streaming_models(
        warehouse, data_dir, pace, "mart_revenue_daily"
    ).lines
    run_available_now(models.daily_revenue_writer(lines, warehouse))
    return warehouse.read("mart_revenue_daily")


def stream_dim_products(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: BatchingOptions = BatchingOptions(),
) -> DataFrame:
    """Update and return the product dimension. Late lines never overwrite newer descriptions."""
    warehouse = Warehouse(spark, warehouse_dir)
    star_schema = _build_streaming_models(warehouse, data_dir, pace, "dim_products")
    run_available_now(
        models.product_writer(star_schema[STAGING], star_schema[LOOKUP], warehouse)
    )
    return warehouse.read("dim_products")


def stream_customer_rfm_base(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: BatchingOptions = BatchingOptions(),
) -> DataFrame:
    """Update and return each customer's recency, frequency and monetary value for RFM scoring."""
    warehouse = Warehouse(spark, warehouse_dir)
    lines = _build_streaming_models(
        warehouse, data_dir, pace, models.CUSTOMER_TOTALS
    ).lines
    run_available_now(models.customer_totals_writer(lines, warehouse))
    return models.current_rfm_base(warehouse)


def stream_load_monitor(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: BatchingOptions = BatchingOptions(),
) -> DataFrame:
    """Track each load's size and lateness, and whether the source was stale before it arrived."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_available_now(
        loads.load_log_writer(_input_stream(warehouse, data_dir, RAW, pace), warehouse)
    )
    return warehouse.read(loads.LOAD_LOG)


def stream_return_cover(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: BatchingOptions = BatchingOptions(),
) -> DataFrame:
    """Check each return against the customer's purchases of that product in the prior 30 days."""
    warehouse = Warehouse(spark, warehouse_dir)
    lines = _build_streaming_models(
        warehouse, data_dir, pace, returns.RETURN_COVER
    ).lines
    run_available_now(returns.return_coverage_writer(lines, warehouse))
    return warehouse.read(returns.RETURN_COVER)


def stream_order_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: BatchingOptions = BatchingOptions(),
) -> DataFrame:
    """Sessionize each customer's orders so an order split across invoices counts as one visit."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_available_now(
        sessions.session_writer(
            _input_stream(warehouse, data_dir, RAW, pace), warehouse
        )
    )
    return warehouse.read(sessions.ORDER_SESSIONS)


def stream_trending_products(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: BatchingOptions = BatchingOptions(),
) -> DataFrame:
    """Update and return the top ten products by units sold in each one-week sliding window."""
    warehouse = Warehouse(spark, warehouse_dir)
    lines = _build_streaming_models(
        warehouse, data_dir, pace, trending.TRENDING_PRODUCTS
    ).lines
    run_available_now(trending.create_trending_writer(lines, warehouse))
    return warehouse.read(trending.TRENDING_PRODUCTS)
