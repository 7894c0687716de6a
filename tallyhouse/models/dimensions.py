"""Date, product and customer dimensions, keyed by their natural keys."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_set,
    date_format,
    dayofmonth,
    dayofyear,
    explode,
    isnull,
    lit,
    month,
    quarter,
    struct,
    weekofyear,
    when,
    year,
)

from tallyhouse.functions.dates import (
    day_of,
    explode_date_range,
    iso_weekday,
    month_start,
)
from tallyhouse.functions.lines import GUEST_ID, has_account
from tallyhouse.operators.skew import prepare_lookup
from tallyhouse.sources.inputs import create_literal_df

CALENDAR_START, CALENDAR_END = STANDARD_CALENDAR = (
    date(2009, 1, 1),
    date(2012, 12, 31),
)
MERCHANDISE = "merchandise"
# Product types that the lookup table can assign to non-merchandise stock codes.
LISTED_TYPES = ("postage", "fee", "adjustment", "charity", "voucher", "test", "other")
UNKNOWN_COUNTRY = "UNKNOWN"


def build_date_dimension(
    spark: SparkSession,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
) -> DataFrame:
    """Return one row per calendar day, with ISO weeks and weekdays."""
    dates_df = spark.range(1, numPartitions=1).select(
        explode_date_range(lit(start_date), lit(end_date)).alias("date_day")
    )
    return dates_df.withColumns(
        {
            "year": year("date_day"),
            "quarter": quarter("date_day"),
            "month": month("date_day"),
            "month_start_date": month_start("date_day"),
            "month_name": date_format("date_day", "MMMM"),
            "week_of_year": weekofyear("date_day"),
            "day_of_year": dayofyear("date_day"),
            "day_of_month": dayofmonth("date_day"),
            "day_of_week": iso_weekday("date_day"),
            "day_name": date_format("date_day", "EEEE"),
            "is_weekend": iso_weekday("date_day") >= 6,
        }
    )


def get_calendar_bounds(raw_df: DataFrame) -> tuple[date, date]:
    """Return the standard calendar's bounds, extended by whole years to cover every line."""
    ts_bounds = raw_df.agg(F.min("invoice_date"), F.max("invoice_date")).first()
    years = [bound.year for bound in (*STANDARD_CALENDAR, *ts_bounds) if bound]
    return date(min(years), 1, 1), date(max(years), 12, 31)


def latest_non_null(value_col: str, ts_col: str) -> Column:
    """Aggregate to the latest non-null value, taking the greatest on ties for determinism."""
    timestamped_value = when(col(value_col).isNotNull(), struct(ts_col, value_col))
    return F.max(timestamped_value)[value_col].alias(value_col)


def activity_span(
    start_col: str = "invoice_ts", end_col: str = "invoice_ts"
) -> list[Column]:
    """Return aggregate expressions for a group's first and last invoice timestamps."""
    return [
        F.min(start_col).alias("first_invoice_ts"),
        F.max(end_col).alias("last_invoice_ts"),
    ]


def _aggregate_activity(staged: DataFrame, key: str, attribute: str) -> DataFrame:
    # Comparing strings needs a sort aggregate, so hash-aggregate to a few rows per key first.
    return staged.groupBy(key, attribute).agg(*activity_span())


def aggregate_monthly_activity(
    staged: DataFrame, key: str, attribute: str
) -> DataFrame:
    """Return each month's first and last invoice timestamps per `key` and `attribute`.

    These rows are sufficient to build a dimension.
    """
    monthly_df = staged.groupBy(key, attribute, month_start("invoice_ts")).agg(
        *activity_span()
    )
    ts_bounds = array_distinct(array("first_invoice_ts", "last_invoice_ts"))
    return monthly_df.select(key, attribute, explode(ts_bounds).alias("invoice_ts"))


def _get_latest_attributes(
    activity_df: DataFrame, key: str, attribute: str
) -> DataFrame:
    return activity_df.groupBy(key).agg(
        latest_non_null(attribute, "last_invoice_ts"),
        *activity_span("first_invoice_ts", "last_invoice_ts"),
    )


def with_product_type(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Set `product_type` and `is_merchandise` by stock code. Unmatched codes are merchandise."""
    # A validated lookup has one type per code. Unlike `min`, this selects it without a sort.
    listed_type = array_min(collect_set("product_type")).alias("listed_type")
    type_cols = {
        "product_type": coalesce("listed_type", lit(MERCHANDISE)),
        "is_merchandise": isnull("listed_type"),
    }
    joined_df = df.join(
        prepare_lookup(lookup, "stock_code", listed_type), "stock_code", "left"
    )
    return joined_df.withColumns(type_cols).drop("listed_type")


def classify_products(products_df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Assign product types from `lookup` and select the product dimension's columns."""
    return with_product_type(products_df, lookup).select(
        "stock_code",
        "description",
        "product_type",
        "is_merchandise",
        "first_invoice_ts",
        "last_invoice_ts",
    )


def product_dimension(staged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return each invoiced stock code with its latest known description, type and activity span."""
    activity_df = _aggregate_activity(staged, "stock_code", "description")
    return classify_products(
        _get_latest_attributes(activity_df, "stock_code", "description"), lookup
    )


def customer_dimension(
    staged: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Return one row per customer with their latest country, plus the unknown member for guests.

    For an incremental load, pass the existing dimension as `earlier`; `staged` then only needs
    the new lines. The merge uses only min and max, so it is order-independent and idempotent.
    """
    activity_df = _aggregate_activity(staged, "customer_id", "country")
    if earlier is not None:
        activity_df = activity_df.unionByName(earlier.select(*activity_df.columns))
    unknown_member_df = create_literal_df(
        staged.sparkSession,
        [(GUEST_ID, UNKNOWN_COUNTRY)],
        "customer_id bigint, country string",
    )
    return (
        _get_latest_attributes(
            activity_df.filter(has_account()), "customer_id", "country"
        )
        .unionByName(unknown_member_df, allowMissingColumns=True)
        .withColumn("first_invoice_date", day_of("first_invoice_ts"))
    )
