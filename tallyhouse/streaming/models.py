"""Streaming writers for the core tables: raw lines, line fact, product dimension and marts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.lines import is_return
from tallyhouse.loading.exports import load_exports
from tallyhouse.models import marts, rfm
from tallyhouse.models.catalog import LINES
from tallyhouse.models.dimensions import (
    activity_span,
    classify_products,
    latest_non_null,
)
from tallyhouse.plans.incremental import merge_lines
from tallyhouse.plans.refresh import refresh_models
from tallyhouse.quality.suite import LINES_MATCH_RAW
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.sink import MicroBatch, create_warehouse_writer

CUSTOMER_TOTALS = "customer_totals"


def export_loader(export_lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Return a writer that loads export lines. The loader's ledger makes replays idempotent."""
    return create_warehouse_writer(
        export_lines,
        warehouse,
        "exports",
        lambda target, batch: load_exports(target, batch.rows),
    )


def warehouse_writer(export_lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Return a writer that loads each batch of export lines and refreshes all warehouse models.

    Both steps rely on stored state rather than batch IDs, so other jobs may run between batches.
    """

    def load_and_refresh(target: Warehouse, batch: MicroBatch) -> None:
        load_exports(target, batch.rows)
        refresh_models(target, checks=[LINES_MATCH_RAW])

    return create_warehouse_writer(
        export_lines, warehouse, "exports_to_marts", load_and_refresh
    )


def fact_writer(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Return a writer that merges into the fact table, renumbering lines of affected invoices."""
    return create_warehouse_writer(lines, warehouse, LINES, apply_to_fact)


def apply_to_fact(warehouse: Warehouse, batch: MicroBatch) -> None:
    if batch.claims(warehouse.table(LINES)):
        merge_lines(warehouse, batch.rows, notes=batch.receipt)


def product_writer(
    staged: DataFrame, lookup: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Return a product dimension writer that keeps the latest description by event time."""
    products = staged.groupBy("stock_code").agg(
        latest_non_null("description", "invoice_ts"), *activity_span()
    )
    return create_warehouse_writer(
        products, warehouse, "dim_products", partial(apply_to_products, lookup)
    )


def apply_to_products(
    lookup: DataFrame, warehouse: Warehouse, batch: MicroBatch
) -> None:
    _upsert(
        warehouse.table("dim_products"), classify_products(batch.rows, lookup), batch
    )


def _upsert(table: Table, updates: DataFrame, batch: MicroBatch) -> None:
    """Upsert the changed rows. Replays write to a noop sink so Spark still commits its state."""
    if batch.claims(table):
        table.append(materialize(updates), batch.receipt)
    else:
        updates.write.format("noop").mode("append").save()


def daily_revenue_writer(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Return a writer that maintains daily revenue, restating past days for late-arriving lines."""
    return create_warehouse_writer(
        lines, warehouse, "mart_revenue_daily", apply_to_daily_revenue
    )


def apply_to_daily_revenue(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Add the batch's subtotals to daily revenue, counting each invoice only once per day.

    Counted invoices are committed last, so a replay after a failure finds the same uncounted ones.
    """
    mart = warehouse.table("mart_revenue_daily")
    counted = warehouse.table("counted_invoice_days", month_of="invoice_date")
    if not batch.claims(counted):
        return
    join_keys = ["invoice_date", "invoice_id"]
    subtotals = materialize(
        marts.aggregate_invoice_subtotals(batch.rows, "invoice_date")
    )
    counted.create_if_missing(subtotals.select(*join_keys).schema)
    days = [day for (day,) in subtotals.select("invoice_date").distinct().collect()]
    uncounted = materialize(
        subtotals.join(counted.read_days(days), join_keys, "left_anti")
    )
    if batch.claims(mart):
        count_cols = ["invoices", "cancelled_invoices"]
        increments = subtotals.drop(*count_cols).unionByName(
            uncounted.select(*join_keys, *count_cols), allowMissingColumns=True
        )
        delta = marts.aggregate_revenue_measures(increments, "invoice_date")
        mart.create_if_missing(delta.schema)
        sum_exprs = [
            F.sum(name).cast(dtype).alias(name) for name, dtype in delta.dtypes[1:]
        ]
        updated = (
            mart.read_days(days)
            .unionByName(delta)
            .groupBy("invoice_date")
            .agg(*sum_exprs)
        )
        mart.replace(updated, days=days, notes=batch.receipt)
    counted.append(uncounted.select(*join_keys), batch.receipt)


def customer_totals_writer(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Return a writer that maintains each customer's last purchase date, order count and spend.

    Spark's state store tracks the counted orders and per-customer totals, so a batch reads no
    history and writes only the customers that changed.
    """
    orders = (
        lines.filter(~is_return()).select("customer_id", "invoice_id").dropDuplicates()
    )
    increments = lines.select(
        "customer_id",
        col("invoice_date").alias("last_purchase_date"),
        when(col("is_merchandise"), col("line_amount")).alias("monetary"),
    ).unionByName(orders.withColumn("is_order", lit(True)), allowMissingColumns=True)
    totals = rfm.customer_totals(increments)
    return create_warehouse_writer(
        totals, warehouse, CUSTOMER_TOTALS, apply_to_customer_totals
    )


def apply_to_customer_totals(warehouse: Warehouse, batch: MicroBatch) -> None:
    _upsert(warehouse.table(CUSTOMER_TOTALS), batch.rows, batch)


def current_rfm_base(warehouse: Warehouse) -> DataFrame:
    """Return the customer totals with recency, computed on read because it changes daily."""
    return rfm.with_recency(warehouse.read(CUSTOMER_TOTALS))
