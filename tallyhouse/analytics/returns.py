"""Match returns, which do not reference their original invoice, to earlier purchases.

Purchases and returns are processed in order on a single timeline per customer and product.
A join would instead pair every return with every earlier purchase.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    datediff,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from tallyhouse.functions.dates import day_of
from tallyhouse.functions.lines import (
    has_account,
    is_account_purchase,
    is_adjustment,
    is_cancelled_invoice,
    is_goods_return,
    is_purchase,
    is_return,
    is_sale,
)
from tallyhouse.functions.measures import MONEY, money_sum, safe_ratio, integer_sum
from tallyhouse.models.facts import LINE_KEY, number_lines
from tallyhouse.operators.ordered import (
    Accumulate,
    accumulate,
    preceding_last,
    preceding_max,
    apply_per_group,
    running_sum,
)
from tallyhouse.operators.skew import HotGroups
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize

TIMELINE_KEY = ("customer_id", "stock_code")
# Purchases sort before returns with the same timestamp.
_TIMELINE_ORDER = ("invoice_ts", "is_return", *LINE_KEY)


def return_rates(lines: DataFrame) -> DataFrame:
    """Compute sales, returns, adjustments, customers with returns and return rate per product."""
    return_customer_id = when(is_return() & has_account(), col("customer_id"))
    return (
        lines.filter("is_merchandise")
        .groupBy("stock_code")
        .agg(
            integer_sum("quantity", is_sale()).alias("sold_quantity"),
            money_sum("line_amount", is_sale()).alias("sold_revenue"),
            (-integer_sum("quantity", is_return())).alias("returned_quantity"),
            (-money_sum("line_amount", is_return())).alias("returned_revenue"),
            integer_sum("quantity", is_adjustment()).alias("adjustment_quantity"),
            count_distinct(return_customer_id).alias("returning_customers"),
        )
        .withColumn("return_rate", safe_ratio("returned_quantity", "sold_quantity"))
    )


def _build_timelines(lines: DataFrame, is_event: Column) -> tuple[DataFrame, HotGroups]:
    """Return line-numbered events for timelines that contain a return, and the hot timeline keys.

    Only invoices containing one of these events are sorted to assign line numbers.
    """
    return_keys = lines.filter(is_event & is_cancelled_invoice()).select(*TIMELINE_KEY)
    hot_timelines, hot_invoices, distinct_return_keys = run_concurrently(
        lines.sparkSession,
        [
            lambda: HotGroups.find(lines.filter(is_event), TIMELINE_KEY),
            lambda: HotGroups.find(lines, ["invoice_id"]),
            lambda: materialize(return_keys.distinct()),
        ],
    )
    numbered_lines = lines
    if "line_number" not in lines.columns:
        relevant_lines = hot_timelines.join(
            lines.filter(is_event), distinct_return_keys, "left_semi"
        )
        invoices = materialize(relevant_lines.select("invoice_id").distinct())
        numbered_lines = number_lines(
            hot_invoices.join(lines, invoices, "left_semi"), hot_invoices
        )
    events = numbered_lines.filter(is_event).withColumn("is_return", is_return())
    events = events.select(*TIMELINE_KEY, *_TIMELINE_ORDER, "quantity", "unit_price")
    return hot_timelines.join(events, distinct_return_keys, "left_semi"), hot_timelines


def match_returns(lines: DataFrame) -> DataFrame:
    """Match each merchandise return to the customer's latest preceding purchase of the product."""
    events, hot_timelines = _build_timelines(
        lines, is_account_purchase() | (is_return() & col("is_merchandise"))
    )
    purchase = when(~col("is_return"), struct(*LINE_KEY, "invoice_ts", "unit_price"))
    return (
        accumulate(
            events, hot_timelines, _TIMELINE_ORDER, bought=preceding_last(purchase)
        )
        .filter("is_return")
        .select(
            *LINE_KEY,
            *TIMELINE_KEY,
            col("bought.invoice_id").alias("purchase_invoice_id"),
            col("bought.line_number").alias("purchase_line_number"),
            datediff(day_of("invoice_ts"), day_of("bought.invoice_ts")).alias(
                "days_to_return"
            ),
            (col("unit_price") - col("bought.unit_price"))
            .cast("decimal(18,2)")
            .alias("price_difference"),
        )
    )


def allocate_returns(lines: DataFrame) -> DataFrame:
    """Allocate returned units to earlier purchases in FIFO order.

    Units that cannot be allocated get a row with null purchase columns.
    """
    events, hot_timelines = _build_timelines(
        lines, has_account() & (is_purchase() | is_goods_return())
    )
    return apply_per_group(events, hot_timelines, _allocate_fifo).select(
        col("returned.invoice_id").alias("return_invoice_id"),
        col("returned.line_number").alias("return_line_number"),
        col("bought.invoice_id").alias("purchase_invoice_id"),
        col("bought.line_number").alias("purchase_line_number"),
        *TIMELINE_KEY,
        "units",
        (col("units") * col("bought.unit_price")).cast(MONEY).alias("purchase_value"),
    )


def _allocate_fifo(events: DataFrame, add: Accumulate) -> DataFrame:
    """Allocate returns by intersecting ranges over each timeline's cumulative purchased units.

    Purchase ranges are contiguous, as are return ranges. From the start of each range, the latest
    purchase and the latest return overlap until either one ends.
    """
    quantity = col("quantity")
    is_return_event = col("is_return")
    events = add(
        events,
        _TIMELINE_ORDER,
        units_bought=running_sum(when(is_return_event, 0).otherwise(quantity)),
        units_asked=running_sum(when(is_return_event, -quantity).otherwise(0)),
    )
    # Unallocated units are never allocated later, so their total is the running maximum shortfall.
    shortfall = col("units_asked") - col("units_bought")
    events = add(events, _TIMELINE_ORDER, worst_shortfall=preceding_max(shortfall))
    prior_unallocated = greatest("worst_shortfall", lit(0))
    unallocated = greatest(shortfall - prior_unallocated, lit(0))
    cumulative_allocated = col("units_asked") - prior_unallocated - unallocated
    end = when(is_return_event, cumulative_allocated).otherwise(col("units_bought"))
    ranges = events.withColumns(
        {
            "start": end - F.abs(quantity) + unallocated,
            "end": end,
            "uncovered": unallocated,
        }
    )

    line = struct(*LINE_KEY, "unit_price", "end")
    purchase_line = when(~is_return_event, line)
    return_line = when(is_return_event, line)
    ranges = add(
        ranges,
        ["start", "end"],
        earlier_purchase=preceding_last(purchase_line),
        earlier_return=preceding_last(return_line),
    )
    latest_purchase = coalesce(purchase_line, "earlier_purchase")
    latest_return = coalesce(return_line, "earlier_return")
    overlap = when(
        latest_purchase.isNotNull() & latest_return.isNotNull(),
        least(latest_purchase["end"], latest_return["end"]) - col("start"),
    )
    allocations = array(
        struct(latest_purchase.alias("bought"), overlap.alias("units")),
        struct(lit(None).alias("bought"), col("uncovered").alias("units")),
    )
    return ranges.select(
        *TIMELINE_KEY, latest_return.alias("returned"), inline(allocations)
    ).filter(col("units") > 0)
