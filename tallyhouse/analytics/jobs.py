"""Job entry points that run each report against a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    approximate,
    baskets,
    customers,
    products,
    returns,
    revenue,
)
from tallyhouse.models.catalog import (
    LINES,
    LOOKUP,
    RAW,
    STAGING,
    StarSchema,
    read_lines,
)
from tallyhouse.models.dimensions import get_calendar_bounds, build_date_dimension
from tallyhouse.models.rfm import rfm_base
from tallyhouse.models.star import with_dimensions
from tallyhouse.models.stored import resolve_inputs
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.warehouse import Warehouse


def fact_date_range_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = date(2010, 11, 15),
    last_day: date = date(2011, 1, 14),
) -> DataFrame:
    """Aggregate a date range of the stored line fact table (built if missing) by day and type."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.store_missing(resolve_inputs(warehouse, data_dir), LINES)
    return revenue.date_range_report(warehouse.table(LINES), first_day, last_day)


def revenue_by_dimensions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate revenue by attributes of the date, product and customer dimensions.

    The date dimension covers every line. The other two come from the warehouse, built if missing.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    dimensions = ("dim_products", "dim_customers")
    models = resolve_inputs(warehouse, data_dir)
    warehouse.store_missing(models, *dimensions)
    dim_date = build_date_dimension(spark, *get_calendar_bounds(models[RAW]))
    wide_lines = with_dimensions(
        models.lines, dim_date, *map(warehouse.read, dimensions)
    )
    return revenue.aggregate_by_dimensions(wide_lines)


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving data changed the net revenue of closed months."""
    return revenue.find_restatements(read_input(spark, data_dir, RAW))


def revenue_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a country deviates sharply from recent weeks, e.g. after a missed load."""
    return revenue.detect_anomalous_days(read_input(spark, data_dir, RAW))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of revenue and exact distinct counts by month, country and product type."""
    models = StarSchema.over(spark, data_dir)
    return revenue.cube(models.lines, models[LOOKUP])


def revenue_calendar_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per country with trailing, to-date and prior-year revenue."""
    return revenue.calendar_trend(read_input(spark, data_dir, RAW))


def country_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries each month, with revenue share, month-over-month and year-over-year growth."""
    return revenue.country_growth(read_input(spark, data_dir, RAW))


def revenue_price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each month's year-over-year change to volume, price, new and lost products."""
    return revenue.price_volume_bridge(read_lines(spark, data_dir))


def trading_hours_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate guest and account customer orders by weekday and hour."""
    return revenue.aggregate_by_trading_hour(read_lines(spark, data_dir))


def invoice_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact percentiles of order value per country and year."""
    return revenue.order_value_distribution(read_input(spark, data_dir, RAW))


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per country and month by revenue net of returns."""
    models = StarSchema.over(spark, data_dir)
    return products.top_products(models.lines, models["dim_products"])


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all merchandise by net revenue and assign ABC classes."""
    return products.abc_classes(read_lines(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build validity periods for each product's most frequently charged daily price."""
    return products.price_history(read_lines(spark, data_dir))


def product_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each product."""
    return products.price_elasticity(read_lines(spark, data_dir))


def recoded_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes that refer to the same product by matching their descriptions."""
    models = StarSchema.over(spark, data_dir)
    return products.group_recoded_products(models[STAGING], models[LOOKUP])


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's returns and write-offs relative to its sales."""
    return returns.return_rates(read_lines(spark, data_dir))


def return_to_purchase_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return line to the customer's most recent prior purchase of that product."""
    return returns.match_returns(read_lines(spark, data_dir))


def return_fifo_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate returned units to purchases in FIFO order."""
    return returns.allocate_returns(read_lines(spark, data_dir))


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's country history with validity periods, which the dimension lacks."""
    return customers.country_history(read_input(spark, data_dir, RAW))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue for each monthly cohort of new customers."""
    return customers.cohort_retention(read_lines(spark, data_dir))


def customer_lifecycle_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly customers and revenue by stage: new, retained, reactivated or lapsed."""
    return customers.lifecycle(read_lines(spark, data_dir))


def customer_reorder_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days between orders per repeat customer and flag overdue customers."""
    return customers.reorder_gaps(read_lines(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct buyer counts for each day over the trailing 1, 7, 30 and 90 days."""
    return customers.count_rolling_active_customers(read_lines(spark, data_dir))


def rfm_segment_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product penetration per RFM segment and its lift relative to all customers."""
    models = StarSchema.over(spark, data_dir)
    return customers.segment_product_mix(models.lines, models["mart_customer_rfm"])


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between RFM segments from one quarter end to the next."""
    return customers.segment_migration(read_lines(spark, data_dir))


def basket_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for product pairs, with confidence and lift, for cross-selling."""
    return baskets.mine_pair_rules(read_lines(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of two or more products as candidates for bundles."""
    return baskets.mine_frequent_itemsets(read_lines(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequently co-purchased products into families, as a proxy for missing categories."""
    return baskets.find_product_families(read_lines(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the co-purchase graph to identify the most central products."""
    return baskets.compute_product_pagerank(read_lines(spark, data_dir))


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with similar purchases, such as lookalikes and duplicate accounts."""
    return baskets.find_similar_customers(read_lines(spark, data_dir))


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store daily sketches and use them to estimate distinct counts by month and country."""
    sketches = approximate.build_daily_sketches(
        StarSchema.over(spark, data_dir)[STAGING]
    )
    stored = Warehouse(spark, warehouse_dir).store("daily_sketches", sketches)
    return approximate.rollup_distinct_counts(stored)


def approx_line_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line amount quantiles per month and transaction type, to monitor drift."""
    return approximate.line_amount_quantiles(read_lines(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign RFM scores from approximate quintiles. Ties get the same score."""
    return approximate.score_by_approx_quintiles(rfm_base(read_lines(spark, data_dir)))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each quarter's most frequently ordered products, within 0.1% of its purchase lines."""
    return approximate.find_frequent_products(read_lines(spark, data_dir))


def invoice_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible stratified sample of whole invoices, with weights, for manual audit."""
    return approximate.sample_invoices_for_audit(read_input(spark, data_dir, RAW))
