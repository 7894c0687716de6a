"""Approximate aggregates from bounded-size sketches, and audit sampling. Each scans lines once."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from tallyhouse.functions.dates import day_of, month_start, quarter_start
from tallyhouse.functions.lines import (
    has_account,
    is_cancelled_invoice,
    is_purchase,
    signed_amount,
)
from tallyhouse.functions.measures import ceil_div, money_sum, safe_ratio, integer_sum
from tallyhouse.models import rfm
from tallyhouse.operators.ordered import accumulate_in_slices, group_size, row_number

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 1000
PERCENTILES = (1, 25, 50, 75, 99)
_SKETCH_NAMES = ("invoices", "customers", "products")


def build_daily_sketches(staged: DataFrame) -> DataFrame:
    """Count lines and build invoice, customer and product HLL sketches per day and country."""
    # Hash strings first, since the sketch ignores empty strings.
    sketch_cols = (
        xxhash64("invoice_id"),
        when(has_account(), col("customer_id")),
        xxhash64("stock_code"),
    )
    return staged.groupBy(day_of("invoice_ts").alias("invoice_date"), "country").agg(
        count("*").alias("line_count"),
        *(
            hll_sketch_agg(c, HLL_PRECISION).alias(name)
            for name, c in zip(_SKETCH_NAMES, sketch_cols)
        ),
    )


def rollup_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct counts by month and country, with all cube totals."""
    dimensions = ["invoice_month", "country"]
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in _SKETCH_NAMES
    ]
    cube = (
        sketches.withColumn("invoice_month", month_start("invoice_date"))
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rollup_level"),
            integer_sum("line_count").alias("line_count"),
            *estimates,
        )
    )
    return cube.select("rollup_level", *cube.drop("rollup_level").columns)


def line_amount_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the signed line amount per month and transaction type."""
    amounts = percentile_approx(
        "line_amount", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    amount_by_percentile = map_from_arrays(lit(list(percentiles)), "amounts")
    return (
        lines.groupBy(
            month_start("invoice_date").alias("invoice_month"), "transaction_type"
        )
        .agg(count("*").alias("line_count"), amounts.alias("amounts"))
        .select(
            "*", explode(amount_by_percentile).alias("percent_point", "approx_amount")
        )
        .select(
            "invoice_month",
            "transaction_type",
            "percent_point",
            "line_count",
            "approx_amount",
        )
    )


def score_by_approx_quintiles(customers: DataFrame) -> DataFrame:
    """Assign RFM scores from approximate quintiles without sorting. Ties get the same score."""
    metrics = {
        "r_score": -col("recency"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    quantiles = [level / rfm.SCORE_LEVELS for level in range(1, rfm.SCORE_LEVELS)]
    cut_points = customers.agg(
        *(
            percentile_approx(m, quantiles, QUANTILE_ACCURACY).alias(n)
            for n, m in metrics.items()
        )
    ).first()

    def score(name: str) -> Column:
        above_cutoff = [
            (metrics[name] > cutoff).cast("int") for cutoff in cut_points[name] or ()
        ]
        return sum(above_cutoff, lit(1)).alias(name)

    base_cols = ["customer_id", "recency", "frequency", "monetary"]
    return customers.select(*base_cols, *map(score, metrics)).withColumn(
        "rfm_segment", rfm.rfm_segment()
    )


def find_frequent_products(
    lines: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find products on at least `min_share` of each quarter's purchase lines, within `error`.

    A frequent-items sketch with n counters has an error below 4/n of the line count. It is sized
    for `error / 2` and the threshold is `min_share - error / 2`, so all products at or above
    `min_share` are returned and none below `min_share - error`.
    """
    threshold = min_share - error / 2
    max_items = math.ceil(1 / (min_share - error))
    num_counters = math.ceil(8 / error)
    return (
        lines.filter(is_purchase())
        .groupBy(quarter_start("invoice_date").alias("quarter_start"))
        .agg(
            expr(f"approx_top_k(stock_code, {max_items}, {num_counters})").alias("top"),
            count("*").alias("quarter_lines"),
        )
        .selectExpr(
            "quarter_start",
            "inline(top) as (stock_code, approx_lines)",
            "quarter_lines",
        )
        .filter(col("approx_lines") >= threshold * col("quarter_lines"))
    )


def sample_invoices_for_audit(
    raw: DataFrame, one_in_n: int = 50, seed: int = 0
) -> DataFrame:
    """Sample 1/`one_in_n` of invoices, stratified by month and cancellation, with sampling weights.

    Whole invoices are selected in order of a hash of their id and `seed`, for reproducibility.
    """
    strata_cols = ["invoice_month", "is_cancelled"]
    invoices = raw.groupBy("invoice_id").agg(
        F.min(month_start("invoice_date")).alias("invoice_month"),
        is_cancelled_invoice().alias("is_cancelled"),
        count("*").alias("line_count"),
        money_sum(signed_amount()).alias("net_revenue"),
    )
    hash_order = [xxhash64(lit(seed), "invoice_id"), "invoice_id"]
    sample_size = ceil_div(col("stratum_size"), one_in_n)
    ranked = accumulate_in_slices(
        strata_cols, invoices, hash_order, place=row_number(), stratum_size=group_size()
    )
    return (
        ranked.filter(col("place") <= sample_size)
        .withColumn("weight", safe_ratio("stratum_size", sample_size))
        .drop("place")
    )
