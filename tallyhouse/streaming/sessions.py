"""Order sessionization: group a customer's closely spaced invoices into one session.

Spark's session windows require a watermark in any output mode but complete, which would drop late
lines. Sessions are therefore merged in a state table, which holds one row per session and invoice
so that invoice counts stay exact when sessions merge.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import duration
from tallyhouse.functions.lines import has_account, signed_amount
from tallyhouse.functions.measures import money_sum, integer_sum
from tallyhouse.operators.intervals import merge_intervals
from tallyhouse.operators.skew import HotGroups
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.sink import MicroBatch, create_warehouse_writer

ORDER_SESSIONS = "order_sessions"
# Maximum inactivity gap within a session.
SESSION_GAP = timedelta(minutes=60)
_SESSION_KEY = ["customer_id", "session_start", "session_end"]


def session_writer(raw_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Create a writer that maintains account customers' sessions; late lines may merge sessions."""
    return create_warehouse_writer(
        raw_df.filter(has_account()), warehouse, ORDER_SESSIONS, apply_to_sessions
    )


def apply_to_sessions(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Merge the batch into the session invoices table, then re-aggregate the changed months."""
    state_table = warehouse.table("order_session_invoices", month_of="session_end")
    sessions_table = warehouse.table(ORDER_SESSIONS, month_of="session_end")
    if batch.claims(state_table):
        _merge_batch(state_table, batch)
    if batch.claims(sessions_table):
        months = state_table.notes()["changed_months"]
        invoice_count = count("*").alias("invoice_count")
        totals_df = (
            state_table.read(months)
            .groupBy(*_SESSION_KEY)
            .agg(invoice_count, *_session_aggregates())
        )
        sessions_table.replace_months(months, totals_df, batch.receipt)


def _session_aggregates() -> list[Column]:
    return [
        integer_sum("line_count").alias("line_count"),
        money_sum("net_revenue").alias("net_revenue"),
    ]


def _merge_batch(state_table: Table, batch: MicroBatch) -> None:
    event_time = col("invoice_date")
    incoming_df = materialize(
        batch.rows.groupBy(
            "customer_id",
            event_time.alias("session_start"),
            event_time.alias("session_end"),
            "invoice_id",
        ).agg(
            count("*").alias("line_count"),
            money_sum(signed_amount()).alias("net_revenue"),
        )
    )
    state_table.create_if_missing(incoming_df.schema)
    bounds_df = incoming_df.groupBy("customer_id").agg(
        (F.min("session_start") - duration(SESSION_GAP)).alias("reach_start"),
        (F.max("session_end") + duration(SESSION_GAP)).alias("reach_end"),
    )
    overlaps_bounds = expr(
        "(session_end >= reach_start and session_start <= reach_end) is true"
    )

    # The table is partitioned by session end, so months too old to merge with the batch are pruned.
    min_start = incoming_df.agg(F.min("session_start")).first()[0]
    recent_df = state_table.read(
        state_table.months_between(min_start - SESSION_GAP, date.max)
        if min_start
        else []
    )
    hot_keys = HotGroups.find(recent_df.unionByName(incoming_df), ["customer_id"])
    reopened_df = (
        hot_keys.join(recent_df, bounds_df)
        .filter(overlaps_bounds)
        .select(*incoming_df.columns)
    )
    affected_df = reopened_df.unionByName(incoming_df)
    months = state_table.months_of(affected_df)

    unchanged_df = hot_keys.join(state_table.read(months), bounds_df, "left").filter(
        ~overlaps_bounds
    )
    merged_df = merge_intervals(
        affected_df, hot_keys, "session_start", "session_end", SESSION_GAP
    )
    merged_df = merged_df.groupBy(*_SESSION_KEY, "invoice_id").agg(
        *_session_aggregates()
    )
    state_table.replace_months(
        months,
        merged_df.unionByName(unchanged_df.select(*incoming_df.columns)),
        {**batch.receipt, "changed_months": months},
    )
