"""Revenue over time and by country.

Functions that take `raw` need no classification, so they also work before the lookup table exists.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    element_at,
    explode,
    greatest,
    grouping_id,
    hour,
    least,
    lit,
    rank,
    sequence,
    size,
    sort_array,
    transform,
    trunc,
    unix_date,
    when,
    year,
)

from tallyhouse.functions.dates import (
    day_of,
    explode_date_range,
    iso_weekday,
    month_index,
    month_start,
)
from tallyhouse.functions.lines import (
    has_account,
    is_cancelled_invoice,
    is_purchase,
    is_return,
    signed_amount,
)
from tallyhouse.functions.measures import (
    MONEY,
    money_sum,
    prorate,
    safe_ratio,
    integer_sum,
)
from tallyhouse.models.dimensions import STANDARD_CALENDAR, with_product_type
from tallyhouse.operators.ordered import accumulate, running_sum
from tallyhouse.operators.ranking import percentile_of, value_histogram
from tallyhouse.operators.skew import HotGroups
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Table

ORDER_VALUE_PERCENTILES = (25, 50, 75, 90, 99)
# Exactly 52 weeks, so the prior-year comparison falls on the same weekday.
DAYS_TO_PRIOR_YEAR = 364


def date_range_report(fact: Table, first_day: date, last_day: date) -> DataFrame:
    """Aggregate lines, invoices, units and revenue by day and type, reading only months in range."""
    return (
        fact.read(fact.months_between(first_day, last_day))
        .filter(col("invoice_date").between(first_day, last_day))
        .groupBy("invoice_date", "transaction_type")
        .agg(
            count("*").alias("line_count"),
            count_distinct("invoice_id").alias("invoice_count"),
            integer_sum("quantity").alias("total_quantity"),
            money_sum("line_amount").alias("net_revenue"),
        )
    )


def aggregate_by_dimensions(enriched_lines: DataFrame) -> DataFrame:
    """Aggregate `with_dimensions` output by quarter, weekend flag, product type and home country."""
    return enriched_lines.groupBy(
        "year", "quarter", "is_weekend", "product_type", "home_country"
    ).agg(
        count("*").alias("line_count"),
        integer_sum("quantity").alias("total_quantity"),
        money_sum("line_amount").alias("net_revenue"),
    )


def find_restatements(raw: DataFrame) -> DataFrame:
    """Find loads that changed a closed month. A month closes on the 2nd of the following month."""
    loads = materialize(
        raw.groupBy(
            month_start("invoice_date").alias("invoice_month"), "_loaded_at"
        ).agg(
            count("*").alias("late_lines"),
            money_sum(signed_amount()).alias("net_change"),
        )
    )
    hot_months = HotGroups.find(loads, ["invoice_month"])
    net_after = col("so_far").cast(MONEY)
    close_date = date_add(add_months("invoice_month", 1), 1)
    return (
        accumulate(
            loads, hot_months, ["_loaded_at"], so_far=running_sum(col("net_change"))
        )
        .select(
            "invoice_month",
            "_loaded_at",
            datediff(day_of("_loaded_at"), close_date).alias("days_after_close"),
            "late_lines",
            "net_change",
            (net_after - col("net_change")).cast(MONEY).alias("net_before"),
            net_after.alias("net_after"),
        )
        .filter(col("days_after_close") >= 0)
    )


def _aggregate_daily_country_revenue(
    raw: DataFrame,
) -> tuple[DataFrame, Column, Column]:
    """Return daily net revenue per country, and the overall min and max dates (null if empty)."""
    daily_revenue = materialize(
        raw.groupBy("country", day_of("invoice_date").alias("date_day")).agg(
            money_sum(signed_amount()).alias("net_revenue")
        )
    )
    min_date, max_date = daily_revenue.agg(F.min("date_day"), F.max("date_day")).first()
    return daily_revenue, lit(min_date).cast("date"), lit(max_date).cast("date")


def detect_anomalous_days(
    raw: DataFrame, weeks: int = 8, mad_threshold: int = 5
) -> DataFrame:
    """Detect daily revenue outliers per country against the same weekday of the last `weeks` weeks.

    Uses the median and the median absolute deviation (MAD), which are robust to earlier anomalies.
    Days without lines count as 0, so missed loads are detected too.
    """
    daily_revenue, first_day, last_day = _aggregate_daily_country_revenue(raw)
    revenue = col("net_revenue")
    week_offset = col("weeks_on")

    def median(values: Column) -> Column:
        return element_at(sort_array(values), (weeks + 1) // 2).cast(MONEY)

    observed = collect_list(when(week_offset > 0, revenue))
    history = concat(observed, array_repeat(lit(0).cast(MONEY), weeks - size(observed)))
    expected = col("expected_revenue")
    mad = col("usual_deviation")
    abs_deviations = transform("history", lambda value: F.abs(value - expected))
    return (
        daily_revenue.withColumn("weeks_on", explode(sequence(lit(0), lit(weeks))))
        .groupBy("country", date_add("date_day", week_offset * 7).alias("invoice_day"))
        .agg(
            money_sum(revenue, week_offset == 0).alias("net_revenue"),
            history.alias("history"),
        )
        .filter(col("invoice_day").between(date_add(first_day, weeks * 7), last_day))
        .withColumn("expected_revenue", median(col("history")))
        .withColumn("usual_deviation", median(abs_deviations))
        .filter((mad > 0) & (F.abs(revenue - expected) > mad * mad_threshold))
        .withColumn("direction", when(revenue > expected, "high").otherwise("low"))
        .drop("history")
    )


def calendar_trend(
    raw: DataFrame, calendar: tuple[date, date] = STANDARD_CALENDAR
) -> DataFrame:
    """Build a gap-free daily series per country with trailing, to-date and prior-year revenue.

    Dates outside `calendar` are not returned, but still count in any window that covers them.
    """
    daily_revenue, first_day, last_day = _aggregate_daily_country_revenue(raw)
    start = greatest(first_day, lit(calendar[0]))
    end = least(last_day, lit(calendar[1]))
    date_spine = (
        daily_revenue.select("country")
        .distinct()
        .withColumn("date_day", explode_date_range(start, end))
    )
    country_window = Window.partitionBy("country").orderBy(unix_date("date_day"))

    def trailing_sum(max_lag_days: int, min_lag_days: int = 0) -> Column:
        total = F.sum("net_revenue").over(
            country_window.rangeBetween(-max_lag_days, -min_lag_days)
        )
        return coalesce(total, lit(0)).cast(MONEY)

    def period_to_date_sum(period: str) -> Column:
        window = Window.partitionBy("country", trunc("date_day", period)).orderBy(
            "date_day"
        )
        return F.sum("net_revenue").over(window).cast(MONEY)

    return (
        daily_revenue.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("country", "date_day")
        .agg(money_sum("net_revenue").alias("net_revenue"))
        .withColumns(
            {
                "net_7_days": trailing_sum(6),
                "net_28_days": trailing_sum(27),
                "month_to_date": period_to_date_sum("month"),
                "year_to_date": period_to_date_sum("year"),
                "net_prior_year": trailing_sum(DAYS_TO_PRIOR_YEAR, DAYS_TO_PRIOR_YEAR),
            }
        )
        .filter(col("date_day").between(start, end))
    )


def country_growth(raw: DataFrame) -> DataFrame:
    """Compute each country's monthly revenue rank, revenue share, and MoM and YoY growth."""
    revenue = col("net_revenue")
    month_window = Window.partitionBy("invoice_month")
    country_window = Window.partitionBy("country").orderBy(month_index("invoice_month"))

    def growth_rate(lag_months: int) -> Column:
        prior_revenue = F.max(revenue).over(
            country_window.rangeBetween(-lag_months, -lag_months)
        )
        return safe_ratio(revenue - prior_revenue, prior_revenue)

    return (
        raw.groupBy("country", month_start("invoice_date").alias("invoice_month"))
        .agg(money_sum(signed_amount()).alias("net_revenue"))
        .withColumns(
            {
                "revenue_rank": rank().over(month_window.orderBy(revenue.desc())),
                "revenue_share": safe_ratio(revenue, F.sum(revenue).over(month_window)),
                "month_growth": growth_rate(1),
                "year_growth": growth_rate(12),
            }
        )
    )


def cube(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build a cube of revenue and exact distinct counts over month, country and product type.

    Lines are pre-aggregated by invoice before being expanded into the eight grouping sets. Each
    distinct count uses its own cube, because combining them would make Spark triple the rows again.
    """
    dimensions = ["invoice_month", "country", "product_type"]
    invoices = materialize(
        with_product_type(lines, lookup)
        .withColumn("invoice_month", month_start("invoice_date"))
        .groupBy(*dimensions, "invoice_id", "customer_id")
        .agg(
            money_sum("line_amount").alias("net"),
            money_sum("line_amount", is_return()).alias("back"),
        )
    )
    rollup_level = grouping_id().cast("int").alias("rollup_level")

    def cube_distinct_count(df: DataFrame, id_col: str, alias: str) -> DataFrame:
        distinct_ids = df.select(*dimensions, id_col).distinct()
        return distinct_ids.cube(*dimensions).agg(
            rollup_level, count_distinct(id_col).alias(alias)
        )

    sums = [money_sum("net").alias("net"), money_sum("back").alias("back")]
    cells = (
        invoices.groupBy(*dimensions)
        .agg(*sums)
        .cube(*dimensions)
        .agg(rollup_level, *sums)
    )
    for counts in (
        cube_distinct_count(invoices, "invoice_id", "invoice_count"),
        cube_distinct_count(
            invoices.filter(has_account()), "customer_id", "customer_count"
        ),
    ):
        cells = cells.unionByName(counts, allowMissingColumns=True)
    return cells.groupBy("rollup_level", *dimensions).agg(
        money_sum(col("net") - col("back")).alias("gross_revenue"),
        (-money_sum("back")).alias("cancelled_revenue"),
        money_sum("net").alias("net_revenue"),
        integer_sum("invoice_count").alias("invoice_count"),
        integer_sum("customer_count").alias("customer_count"),
    )


def price_volume_bridge(lines: DataFrame) -> DataFrame:
    """Split monthly YoY sales change exactly into volume, price, new and lost product effects."""
    sales = (
        lines.filter(is_purchase())
        .groupBy("stock_code", month_start("invoice_date").alias("month"))
        .agg(
            F.sum("quantity").alias("units"), money_sum("line_amount").alias("revenue")
        )
    )
    is_prior = col("months_on") > 0
    yoy_sales = (
        sales.withColumn("months_on", explode(lit([0, 12])))
        .groupBy(
            "stock_code", add_months("month", col("months_on")).alias("invoice_month")
        )
        .agg(
            integer_sum("units", is_prior).alias("prior_units"),
            integer_sum("units", ~is_prior).alias("units"),
            money_sum("revenue", is_prior).alias("prior"),
            money_sum("revenue", ~is_prior).alias("current"),
        )
    )
    prior_revenue = col("prior")
    current_revenue = col("current")
    prior_units = col("prior_units")
    units = col("units")
    is_new, is_lost = prior_units == 0, units == 0
    revenue_at_prior_prices = when(
        ~is_new & ~is_lost, prorate(prior_revenue, units, prior_units)
    )
    return (
        yoy_sales.withColumn("at_prior_prices", revenue_at_prior_prices)
        .groupBy("invoice_month")
        .agg(
            money_sum(prior_revenue).alias("prior_revenue"),
            money_sum(col("at_prior_prices") - prior_revenue).alias("volume_effect"),
            money_sum(current_revenue - col("at_prior_prices")).alias("price_effect"),
            money_sum(current_revenue, is_new).alias("new_product_effect"),
            money_sum(-prior_revenue, is_lost).alias("lost_product_effect"),
            money_sum(current_revenue).alias("current_revenue"),
        )
        .filter("prior_revenue > 0 and current_revenue > 0")
    )


def aggregate_by_trading_hour(lines: DataFrame) -> DataFrame:
    """Aggregate purchases by weekday and hour, separately for guests and account customers."""
    group_cols = ["day_of_week", "hour_of_day", "is_guest"]
    hourly_invoices = (
        lines.filter(is_purchase())
        .withColumns({"hour_of_day": hour("invoice_ts"), "is_guest": ~has_account()})
        .groupBy("invoice_date", "hour_of_day", "is_guest", "invoice_id")
        .agg(count("*").alias("line_count"), F.sum("line_amount").alias("revenue"))
        .withColumn("day_of_week", iso_weekday("invoice_date"))
    )
    # An invoice can appear in the same group on several dates; count it once, on the earliest.
    first_date = F.min("invoice_date").over(
        Window.partitionBy(*group_cols, "invoice_id")
    )
    profile = materialize(
        hourly_invoices.withColumn("is_first", col("invoice_date") == first_date)
        .groupBy(*group_cols, "invoice_date")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("revenue").alias("revenue"),
            count_if("is_first").alias("first_seen"),
            count("*").alias("invoices"),
        )
        .groupBy(*group_cols)
        .agg(
            integer_sum("line_count").alias("line_count"),
            money_sum("revenue").alias("revenue"),
            integer_sum("first_seen").alias("invoice_count"),
            count("*").alias("trading_days"),
            F.max("invoices").alias("peak_invoices"),
        )
    )
    total_revenue = profile.agg(F.sum("revenue")).scalar()
    return profile.withColumn("revenue_share", safe_ratio("revenue", total_revenue))


def order_value_distribution(raw: DataFrame) -> DataFrame:
    """Compute exact percentiles, maximum and mean of order value per country and year."""
    group_cols = ["country", "invoice_year"]
    orders = (
        raw.filter(~is_cancelled_invoice())
        .groupBy(
            "invoice_id", "country", year(day_of("invoice_date")).alias("invoice_year")
        )
        .agg(money_sum(signed_amount()).alias("value"))
    )
    total_value = F.sum(col("value") * col("occurrences"))
    return (
        value_histogram(orders, group_cols, "value")
        .groupBy(*group_cols)
        .agg(
            integer_sum("occurrences").alias("order_count"),
            *(
                percentile_of("value", p).alias(f"p{p}")
                for p in ORDER_VALUE_PERCENTILES
            ),
            F.max("value").alias("max_value"),
            safe_ratio(total_value, F.sum("occurrences")).alias("mean_value"),
        )
    )
