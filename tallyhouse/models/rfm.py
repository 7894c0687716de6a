"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    greatest,
    unix_date,
    when,
)

from tallyhouse.functions.lines import has_account, is_return
from tallyhouse.functions.measures import money_sum
from tallyhouse.operators.ranking import with_ntiles
from tallyhouse.sources.scratch import materialize

SCORE_LEVELS = 5
CHAMPIONS, RECENT, AT_RISK, OTHERS = SEGMENTS = (
    "Champions",
    "Recent/New",
    "At Risk",
    "Others",
)


def aggregate_customer_invoices(
    lines: DataFrame, *extra_keys: Column | str
) -> DataFrame:
    """Aggregate the RFM inputs by customer and invoice. `is_order` is false for returns."""
    return lines.groupBy("customer_id", "invoice_id", *extra_keys).agg(
        F.max("invoice_date").alias("last_purchase_date"),
        bool_or(~is_return()).alias("is_order"),
        money_sum("line_amount", col("is_merchandise")).alias("monetary"),
    )


def customer_totals(invoices_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Roll up the output of `aggregate_customer_invoices` by customer."""
    return invoices_df.groupBy("customer_id", *extra_keys).agg(
        F.max("last_purchase_date").alias("last_purchase_date"),
        count_if("is_order").alias("frequency"),
        money_sum("monetary").alias("monetary"),
    )


def with_recency(totals_df: DataFrame) -> DataFrame:
    """Add `recency` and drop the guest row, which still counts toward the as-of date.

    The data is historical, so recency is relative to its latest date, not the current date.
    """
    as_of_date = totals_df.agg(F.max("last_purchase_date")).scalar()
    return totals_df.filter(has_account()).select(
        "customer_id",
        "last_purchase_date",
        datediff(as_of_date, "last_purchase_date").alias("recency"),
        "frequency",
        "monetary",
    )


def rfm_base(lines: DataFrame) -> DataFrame:
    """Compute each customer's recency, order count and merchandise spend net of returns."""
    return with_recency(
        materialize(customer_totals(aggregate_customer_invoices(lines)))
    )


def rfm_segment() -> Column:
    """Derive the customer segment from `r_score`, `f_score` and `m_score`."""
    is_high_value = greatest("f_score", "m_score") >= 4
    return (
        when(col("r_score") >= 4, when(is_high_value, CHAMPIONS).otherwise(RECENT))
        .when((col("r_score") <= 2) & is_high_value, AT_RISK)
        .otherwise(OTHERS)
    )


def with_rfm_scores(
    customers_df: DataFrame, snapshot_cols: Sequence[str] = ()
) -> DataFrame:
    """Add exact quintile scores (5 is best) and the segment. Ties are broken by customer ID.

    If `snapshot_cols` is given, customers are scored separately within each snapshot.
    """
    score_inputs = {
        "r_score": unix_date("last_purchase_date"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    scored_df = with_ntiles(
        customers_df, score_inputs, "customer_id", SCORE_LEVELS, snapshot_cols
    )
    return scored_df.withColumn("rfm_segment", rfm_segment())


def customer_rfm(lines: DataFrame) -> DataFrame:
    """Return one row per non-guest customer with their RFM measures, scores and segment."""
    return with_rfm_scores(rfm_base(lines)).select(
        "customer_id",
        "last_purchase_date",
        "recency",
        "r_score",
        "frequency",
        "f_score",
        "monetary",
        "m_score",
        "rfm_segment",
    )
