"""Check incoming returns against each customer's recent purchases."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import (
    day_of,
    duration,
    year_months_in_range,
    year_month_of,
)
from tallyhouse.functions.lines import (
    has_account,
    is_goods_return,
    is_purchase,
    is_return,
)
from tallyhouse.functions.measures import integer_sum
from tallyhouse.operators.ordered import accumulate, running_sum
from tallyhouse.operators.skew import HotGroups, skewed_join
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.sink import MicroBatch, create_warehouse_writer

RETURN_COVER = "return_cover"
COVERAGE_WINDOW = timedelta(hours=720)
_TIMELINE_KEY = ["customer_id", "stock_code"]
_RETURN_KEY = ["invoice_id", *_TIMELINE_KEY]
_RETURN_COLUMNS = [*_RETURN_KEY, "return_ts", "returned_quantity"]


def return_coverage_writer(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Return a writer that maintains coverage per return invoice, customer and product.

    Existing results are recomputed when late-arriving lines affect them.
    """
    events = lines.filter(has_account() & (is_purchase() | is_goods_return()))
    return create_warehouse_writer(
        events, warehouse, RETURN_COVER, apply_to_return_cover
    )


def apply_to_return_cover(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Log the batch's purchases, then compute coverage for new and affected earlier returns."""
    coverage_table = warehouse.table(RETURN_COVER, month_of="return_ts")
    purchase_log = warehouse.table("purchase_log", month_of="invoice_ts")
    if not batch.claims(coverage_table):
        return
    events = materialize(
        batch.rows.groupBy(
            *_RETURN_KEY, "invoice_ts", is_return().alias("is_return")
        ).agg(F.abs(F.sum("quantity")).alias("units"))
    )
    purchases = events.filter(~col("is_return")).select(
        *_TIMELINE_KEY, "invoice_ts", "units"
    )
    if batch.claims(purchase_log):
        purchase_log.append(purchases, batch.receipt)

    returns = (
        events.filter("is_return")
        .select(*_RETURN_KEY, "invoice_ts", "units")
        .toDF(*_RETURN_COLUMNS)
    )
    if coverage_table.exists():
        returns = materialize(
            returns.unionByName(
                _find_affected_returns(coverage_table, returns, purchases)
            )
        )
    days = [day for (day,) in returns.select(day_of("return_ts")).distinct().collect()]
    lookback_months = {
        month
        for day in days
        for month in year_months_in_range(day - COVERAGE_WINDOW, day)
    }
    coverage = _with_purchase_coverage(returns, purchase_log.read(lookback_months))

    return_months = {year_month_of(day) for day in days}
    if coverage_table.exists():
        unchanged = coverage_table.read(return_months).join(
            returns, _RETURN_KEY, "left_anti"
        )
        coverage = coverage.unionByName(unchanged)
    coverage_table.replace_months(return_months, coverage, batch.receipt)


def _find_affected_returns(
    coverage_table: Table, returns: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Find stored returns that have new lines or whose coverage window may include a new purchase.

    Full rows are read only from months that a new purchase can affect or that contain one of the
    incoming return invoices.
    """
    days = [
        day for (day,) in purchases.select(day_of("invoice_ts")).distinct().collect()
    ]
    invoice_ids = returns.select("invoice_id").distinct()
    return_times = coverage_table.read().select("invoice_id", "return_ts")
    months = {
        month
        for day in days
        for month in year_months_in_range(day, day + COVERAGE_WINDOW)
    }
    months.update(
        coverage_table.months_of(
            skewed_join(return_times, invoice_ids, ["invoice_id"], "left_semi")
        )
    )
    affected_ranges = purchases.groupBy(*_TIMELINE_KEY).agg(
        F.min("invoice_ts").alias("reach_start"),
        (F.max("invoice_ts") + duration(COVERAGE_WINDOW)).alias("reach_end"),
    )
    incoming_keys = returns.select(
        *_RETURN_KEY, lit(True).alias("gains_lines")
    ).distinct()
    return (
        skewed_join(coverage_table.read(months), affected_ranges, _TIMELINE_KEY, "left")
        .join(incoming_keys, _RETURN_KEY, "left")
        .filter("gains_lines or return_ts between reach_start and reach_end")
        .select(*_RETURN_COLUMNS)
    )


def _with_purchase_coverage(return_lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute the units purchased in each return's window and whether they cover the return.

    Units purchased are the running total at the window end minus that at its start, so each return
    adds two boundary rows to its timeline instead of joining to every purchase. Timestamp ties sort
    as start, purchases, end, which makes both bounds inclusive.
    """
    return_ts = col("return_ts")
    bounds = create_map(
        lit(-1), return_ts - duration(COVERAGE_WINDOW), lit(1), return_ts
    )
    boundary_events = (
        return_lines.groupBy(*_RETURN_KEY)
        .agg(
            F.min(return_ts).alias("return_ts"),
            F.sum("returned_quantity").alias("returned_quantity"),
        )
        .select("*", explode(bounds).alias("sign", "invoice_ts"), lit(0).alias("units"))
    )
    keys_with_returns = return_lines.select(*_TIMELINE_KEY)
    hot_groups = HotGroups.find(
        purchases.select(*_TIMELINE_KEY).union(keys_with_returns), _TIMELINE_KEY
    )
    purchases = hot_groups.join(purchases, keys_with_returns.distinct(), "left_semi")
    events = boundary_events.unionByName(
        purchases.withColumn("sign", lit(0)), allowMissingColumns=True
    )
    return (
        accumulate(
            events, hot_groups, ["invoice_ts", "sign"], so_far=running_sum(col("units"))
        )
        .filter("sign != 0")
        .groupBy(*_RETURN_COLUMNS)
        .agg(integer_sum(expr("sign * so_far")).alias("bought_quantity"))
        .withColumn("is_covered", expr("bought_quantity >= returned_quantity"))
    )
