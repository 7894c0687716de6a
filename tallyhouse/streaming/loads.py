"""Streaming load log that tracks load sizes, late-arriving lines and gaps between loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import day_of, duration
from tallyhouse.functions.lines import signed_amount
from tallyhouse.functions.measures import money_sum
from tallyhouse.operators.ordered import accumulate_in_slices, preceding_last
from tallyhouse.quality.freshness import FRESHNESS_LIMIT
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.sink import MicroBatch, create_warehouse_writer

LOAD_LOG = "load_log"
# A line is on time if it is loaded by the day after the sale.
ON_TIME_DAYS = 1


def load_log_writer(raw_lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Return a writer that maintains one row per load timestamp, even if a load spans batches."""
    delay_days = datediff(day_of("_loaded_at"), day_of("invoice_date"))
    loads = raw_lines.groupBy("_loaded_at").agg(
        count("*").alias("row_count"),
        money_sum(signed_amount()).alias("amount"),
        count_if(delay_days > ON_TIME_DAYS).alias("late_rows"),
        F.max(delay_days).alias("max_delay_days"),
    )
    return create_warehouse_writer(loads, warehouse, LOAD_LOG, _update_log)


def _update_log(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Upsert the changed loads and recompute gaps, as a late-arriving load may have closed one."""
    log_table = warehouse.table(LOAD_LOG)
    loads = materialize(batch.rows)
    if not batch.claims(log_table):
        return
    if log_table.exists():
        unchanged = log_table.read().join(loads, "_loaded_at", "left_anti")
        loads = loads.unionByName(unchanged.select(*loads.columns))
    loaded_at = col("_loaded_at")
    lagged = accumulate_in_slices(
        [], loads, [loaded_at], previous_loaded_at=preceding_last(loaded_at)
    )
    was_stale = loaded_at > col("previous_loaded_at") + duration(FRESHNESS_LIMIT)
    log_table.overwrite(
        lagged.withColumn("was_stale", was_stale.eqNullSafe(True)), batch.receipt
    )
