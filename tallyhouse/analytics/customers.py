"""Customer analytics over time: country history, retention and segment migration.

Standard window functions here run on one row per customer and day, month or quarter, so partition
size is bounded by the date range regardless of how many lines a customer has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    first,
    get,
    isnull,
    lag,
    lead,
    least,
    lit,
    map_from_arrays,
    sequence,
    sort_array,
    when,
)

from tallyhouse.functions.dates import (
    explode_date_range,
    month_index,
    month_start,
    quarter_start,
)
from tallyhouse.functions.lines import has_account, is_account_purchase
from tallyhouse.functions.measures import (
    MONEY,
    ceil_div,
    money_sum,
    safe_ratio,
    integer_sum,
)
from tallyhouse.models import rfm
from tallyhouse.operators.ordered import (
    Accumulate,
    preceding_last,
    next_value,
    apply_per_group,
    row_number,
)
from tallyhouse.operators.skew import HotGroups, skewed_join
from tallyhouse.sources.scratch import materialize

ACTIVITY_WINDOWS = (1, 7, 30, 90)
ABSENT_SEGMENT = "Absent"


def country_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of customer countries; moving back starts a new version."""
    observations = raw.filter(has_account()).selectExpr(
        "customer_id", "invoice_date as valid_from", "country"
    )
    deduped = (
        observations.distinct()
        .groupBy("customer_id", "valid_from")
        .agg(F.max("country").alias("country"))
    )

    def build_periods(df: DataFrame, accumulate: Accumulate) -> DataFrame:
        df = accumulate(df, ["valid_from"], previous=preceding_last(col("country")))
        changes = df.filter(~col("country").eqNullSafe(col("previous")))
        return accumulate(
            changes,
            ["valid_from"],
            version=row_number(),
            valid_to=next_value(col("valid_from")),
        )

    return apply_per_group(
        deduped, HotGroups.find(observations, ["customer_id"]), build_periods
    ).select(
        "customer_id",
        col("version").cast("int").alias("version_number"),
        "country",
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def _aggregate_customer_months(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(is_account_purchase())
        .groupBy("customer_id", month_start("invoice_date").alias("invoice_month"))
        .agg(money_sum("line_amount").alias("revenue"))
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    first_month = F.min("invoice_month").over(Window.partitionBy("customer_id"))
    activity = materialize(
        _aggregate_customer_months(lines)
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", month_index("invoice_month").alias("month"))
        .agg(
            count("*").alias("active_customers"), money_sum("revenue").alias("revenue")
        )
    )
    month_spine = (
        activity.select(
            "cohort_month", activity.agg(F.max("month")).scalar().alias("last")
        )
        .distinct()
        .select("cohort_month", explode(sequence(month_index("cohort_month"), "last")))
        .toDF("cohort_month", "month")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month")
    cohort_size = first("active_customers").over(cohort_window)
    return (
        activity.unionByName(month_spine, allowMissingColumns=True)
        .groupBy("cohort_month", "month")
        .agg(
            integer_sum("active_customers").alias("active_customers"),
            money_sum("revenue").alias("revenue"),
        )
        .select(
            "cohort_month",
            (col("month") - month_index("cohort_month")).alias("months_since"),
            cohort_size.alias("cohort_size"),
            "active_customers",
            safe_ratio("active_customers", cohort_size).alias("retention"),
            "revenue",
            F.sum("revenue")
            .over(cohort_window)
            .cast(MONEY)
            .alias("cumulative_revenue"),
        )
    )


def lifecycle(lines: DataFrame) -> DataFrame:
    """Aggregate monthly customers and revenue by stage: new, retained, reactivated or lapsed."""
    window = Window.partitionBy("customer_id").orderBy("invoice_month")
    month = col("invoice_month")
    revenue = col("revenue")
    zero = lit(0).cast(MONEY)
    prev_month = lag(month).over(window)
    next_month = lead(month).over(window)
    is_retained = prev_month == add_months(month, -1)
    stage = (
        when(prev_month.isNull(), "new")
        .when(is_retained, "retained")
        .otherwise("reactivated")
    )
    active = materialize(
        _aggregate_customer_months(lines)
        .withColumns(
            {
                "stage": stage,
                "previous_revenue": when(is_retained, lag(revenue).over(window)),
                "stays": next_month.eqNullSafe(add_months(month, 1)),
            }
        )
        .groupBy("invoice_month", "stage", "stays")
        .agg(
            count("*").alias("customer_count"),
            money_sum(revenue).alias("revenue"),
            money_sum("previous_revenue").alias("previous_revenue"),
        )
    )
    lapsed = active.filter(
        ~col("stays") & (month < active.agg(F.max(month)).scalar())
    ).select(
        add_months(month, 1).alias("invoice_month"),
        lit("lapsed").alias("stage"),
        "customer_count",
        zero.alias("revenue"),
        revenue.alias("previous_revenue"),
    )
    return (
        active.drop("stays")
        .unionByName(lapsed)
        .groupBy("invoice_month", "stage")
        .agg(
            integer_sum("customer_count").alias("customer_count"),
            money_sum(revenue).alias("revenue"),
            money_sum("previous_revenue").alias("previous_revenue"),
        )
    )


def _get_order_days_with_gaps(lines: DataFrame) -> DataFrame:
    """Return distinct purchase days per customer, with the `gap` to the next (null if last)."""
    window = Window.partitionBy("customer_id").orderBy("invoice_date")
    days = (
        lines.filter(is_account_purchase())
        .select("customer_id", "invoice_date")
        .distinct()
    )
    return days.withColumn(
        "gap", datediff(lead("invoice_date").over(window), "invoice_date")
    )


def reorder_gaps(lines: DataFrame) -> DataFrame:
    """Summarize order gaps per repeat customer; overdue means inactive for over two median gaps."""
    as_of_date = lines.agg(F.max("invoice_date")).scalar()
    median_index = ceil_div(count("gap"), 2).cast("int") - 1
    return (
        _get_order_days_with_gaps(lines)
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_days"),
            avg("gap").alias("mean_gap"),
            get(sort_array(collect_list("gap")), median_index).alias("median_gap"),
            F.max("gap").alias("max_gap"),
            F.max("invoice_date").alias("last_order"),
        )
        .filter(col("order_days") > 1)
        .withColumn("days_since_last", datediff(as_of_date, "last_order"))
        .withColumn("is_overdue", col("days_since_last") > 2 * col("median_gap"))
        .drop("last_order")
    )


def count_rolling_active_customers(
    lines: DataFrame, windows: Sequence[int] = ACTIVITY_WINDOWS
) -> DataFrame:
    """Compute exact distinct buyer counts for each day and trailing window.

    Each purchase day counts only until the customer's next one, which avoids double counting. The
    distinct counts then reduce to sums over a table whose size is bounded by the date range.
    """
    intervals = materialize(
        _get_order_days_with_gaps(lines)
        .groupBy("invoice_date", least("gap", lit(max(windows))).alias("length"))
        .agg(count("*").alias("customers"))
    )
    age = col("age")
    counts = (
        intervals.withColumn("age", explode(sequence(lit(0), col("length") - 1)))
        .groupBy(date_add("invoice_date", age).alias("date_day"))
        .agg(
            *(
                integer_sum("customers", age < days).alias(f"active_{days}")
                for days in windows
            )
        )
    )
    bounds = intervals.agg(
        F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last")
    )
    date_spine = bounds.select(
        explode_date_range(col("first"), col("last")).alias("date_day")
    )
    return date_spine.join(counts, "date_day", "left").fillna(0)


def segment_product_mix(lines: DataFrame, scored_customers: DataFrame) -> DataFrame:
    """Compute product penetration per RFM segment and its lift relative to all customers."""
    segments = materialize(scored_customers.select("customer_id", "rfm_segment"))
    segment_counts = dict(segments.groupBy("rfm_segment").count().collect())
    sizes = [segment_counts.get(segment, 0) for segment in rfm.SEGMENTS]
    size_map = map_from_arrays(
        lit(list(rfm.SEGMENTS)), lit(sizes).cast("array<bigint>")
    )
    purchases = lines.filter(is_account_purchase())
    all_buyers = F.sum("buyers").over(Window.partitionBy("stock_code"))
    return (
        skewed_join(purchases, segments, ["customer_id"])
        .groupBy("rfm_segment", "stock_code")
        .agg(
            count_distinct("customer_id").alias("buyers"),
            money_sum("line_amount").alias("revenue"),
        )
        .withColumn("segment_customers", size_map[col("rfm_segment")])
        .withColumn("penetration", safe_ratio("buyers", "segment_customers"))
        .withColumn(
            "lift", safe_ratio("penetration", safe_ratio(all_buyers, lit(sum(sizes))))
        )
    )


def segment_migration(lines: DataFrame) -> DataFrame:
    """Count RFM segment transitions, rescoring all customers at the end of each quarter.

    Scans the lines once: snapshots are running totals per customer, and are scored together.
    """
    invoices = rfm.aggregate_customer_invoices(
        lines, quarter_start("invoice_date").alias("quarter")
    )
    # An invoice that spans quarters counts as one order, in the earliest of them.
    order_quarter = F.min(when(col("is_order"), col("quarter")))
    is_first = col("quarter") == order_quarter.over(
        Window.partitionBy("customer_id", "invoice_id")
    )
    quarterly_totals = materialize(
        rfm.customer_totals(invoices.withColumn("is_order", is_first), "quarter")
    )

    running_window = Window.partitionBy("customer_id").orderBy("quarter")
    quarters = (
        quarterly_totals.select("quarter")
        .distinct()
        .agg(collect_list("quarter"))
        .scalar()
    )
    snapshots = (
        quarterly_totals.filter(has_account())
        .withColumns(
            {
                "frequency": F.sum("frequency").over(running_window),
                "monetary": F.sum("monetary").over(running_window).cast(MONEY),
                "next_step": lead("quarter").over(running_window),
            }
        )
        .withColumn("quarters", quarters)
        .withColumn("quarter_start", explode("quarters"))
        .filter(
            "quarter_start >= quarter and (next_step is null or quarter_start < next_step)"
        )
        .select(
            "quarter_start",
            "customer_id",
            "last_purchase_date",
            "frequency",
            "monetary",
        )
    )
    snapshot_window = Window.partitionBy("customer_id").orderBy("quarter_start")
    return (
        rfm.with_rfm_scores(snapshots, ["quarter_start"])
        .withColumn(
            "from_segment", lag("rfm_segment", 1, ABSENT_SEGMENT).over(snapshot_window)
        )
        .groupBy(
            "quarter_start", "from_segment", col("rfm_segment").alias("to_segment")
        )
        .agg(
            count("*").alias("customer_count"), money_sum("monetary").alias("monetary")
        )
    )
