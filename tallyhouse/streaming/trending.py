"""Streaming top ten products by units sold over a seven-day sliding window."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, date_sub, desc, explode
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import date_range, is_on_days, year_months_in_range
from tallyhouse.functions.lines import is_purchase
from tallyhouse.functions.measures import money_sum, integer_sum
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.operators.skew import num_partitions_for_rows
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.sink import MicroBatch, create_warehouse_writer

TRENDING_PRODUCTS = "trending_products"
WINDOW_DAYS = 7
TOP_N = 10
_PRODUCT_DAYS_PER_TASK = 150_000


def create_trending_writer(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Create a writer that maintains each window's top products, however late purchases arrive."""
    purchases_df = lines.filter(is_purchase())
    return create_warehouse_writer(
        purchases_df, warehouse, TRENDING_PRODUCTS, apply_to_trending
    )


def apply_to_trending(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Append the batch's daily product sales and re-rank the windows that contain those days.

    Storing days instead of windows makes the state seven times smaller. Rows are repartitioned by
    product before days are exploded into windows, so each task aggregates few groups and emits
    only its local top N per window.
    """
    rankings_table = warehouse.table(TRENDING_PRODUCTS)
    sales_table = warehouse.table("product_day_sales", month_of="invoice_date")
    if not batch.claims(rankings_table):
        return
    aggregates = [
        integer_sum("units").alias("units"),
        money_sum("revenue").alias("revenue"),
    ]
    purchases_df = batch.rows.withColumnsRenamed(
        {"quantity": "units", "line_amount": "revenue"}
    )
    incoming_df = materialize(
        purchases_df.groupBy("invoice_date", "stock_code").agg(*aggregates)
    )
    if batch.claims(sales_table):
        sales_table.append(incoming_df, batch.receipt)

    max_offset = timedelta(days=WINDOW_DAYS - 1)
    days = [day for (day,) in incoming_df.select("invoice_date").distinct().collect()]
    months = {
        month
        for day in days
        for month in year_months_in_range(day - max_offset, day + max_offset)
    }
    affected_starts = {
        start for day in days for start in date_range(day - max_offset, day)
    }
    window_starts = array(
        *(date_sub("invoice_date", offset) for offset in range(WINDOW_DAYS))
    )
    sales_df = sales_table.read(months)
    totals_df = (
        sales_df.repartition(
            num_partitions_for_rows(sales_df, _PRODUCT_DAYS_PER_TASK), "stock_code"
        )
        .withColumn("window_start", explode(window_starts))
        .filter(is_on_days("window_start", affected_starts))
        .groupBy("window_start", "stock_code")
        .agg(*aggregates)
    )
    rank_order = [desc("units"), "stock_code"]
    top_df = top_per_group(totals_df, ["window_start"], rank_order, TOP_N, "units_rank")
    top_df = top_df.select(
        "window_start", "units_rank", "stock_code", "units", "revenue"
    )
    rankings_table.replace(top_df, days=affected_starts, notes=batch.receipt)
