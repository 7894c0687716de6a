"""Product analytics: sales rankings, ABC classification, pricing and stock code matching."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    log,
    min_by,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    when,
)

from tallyhouse.functions.dates import descending_time_key, month_start
from tallyhouse.functions.lines import is_account_purchase, is_purchase, signed_amount
from tallyhouse.functions.measures import MONEY, money_sum, safe_ratio
from tallyhouse.functions.text import normalize_code
from tallyhouse.models.facts import classify
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.ordered import (
    accumulate_in_slices,
    group_sum,
    row_number,
    running_sum,
)
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.operators.skew import skewed_join
from tallyhouse.sources.scratch import materialize

# A product is in a class if higher-ranked products make up less than this percentage of revenue.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95
# Fitted values below this magnitude are treated as floating-point noise.
_EPSILON = 1e-9


def top_products(lines: DataFrame, products: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top merchandise per country and month by revenue net of returns."""
    group_cols = ["country", "invoice_month"]
    sales = materialize(
        lines.filter("is_merchandise")
        .groupBy(
            "country", month_start("invoice_date").alias("invoice_month"), "stock_code"
        )
        .agg(
            F.sum("quantity").alias("net_quantity"),
            money_sum("line_amount").alias("net_revenue"),
        )
        .filter(col("net_revenue") > 0)
    )
    totals = sales.groupBy(*group_cols).agg(
        F.sum("net_revenue").alias("market_revenue")
    )
    return (
        top_per_group(
            sales,
            group_cols,
            [desc("net_revenue"), "stock_code"],
            limit,
            "revenue_rank",
        )
        .join(totals, group_cols)
        .join(products.select("stock_code", "description"), "stock_code")
        .select(
            *group_cols,
            "revenue_rank",
            "stock_code",
            "description",
            "net_quantity",
            "net_revenue",
            safe_ratio("net_revenue", "market_revenue").alias("revenue_share"),
        )
    )


def abc_classes(lines: DataFrame) -> DataFrame:
    """Rank all merchandise by net revenue and assign class A, B or C by cumulative share."""
    revenue = col("net_revenue")
    is_positive = revenue > 0
    positive_revenue = when(is_positive, revenue).otherwise(0)
    products = lines.filter("is_merchandise").groupBy("stock_code")
    ranked = accumulate_in_slices(
        [],
        products.agg(money_sum("line_amount").alias("net_revenue")),
        [-revenue, "stock_code"],
        place=row_number(),
        so_far=running_sum(positive_revenue),
        total=group_sum(positive_revenue),
    )
    running_total = col("so_far").cast(MONEY)
    total = col("total").cast(MONEY)

    def is_preceding_share_below(percent: int) -> Column:
        return (running_total - positive_revenue) * 100 < total * percent

    return ranked.select(
        "stock_code",
        "net_revenue",
        when(is_positive, col("place")).alias("revenue_rank"),
        when(is_positive, safe_ratio(running_total, total)).alias("cumulative_share"),
        when(is_preceding_share_below(CLASS_A_PERCENT), "A")
        .when(is_preceding_share_below(CLASS_B_PERCENT), "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def price_history(lines: DataFrame) -> DataFrame:
    """Build validity periods for each product's most frequent daily purchase price.

    Windows run on one row per product and day, so partitions stay small even for best sellers.
    """
    price = col("unit_price")
    daily_prices = (
        lines.filter(is_purchase())
        .groupBy("stock_code", col("invoice_date").alias("valid_from"), "unit_price")
        .count()
        .groupBy("stock_code", "valid_from")
        .agg(min_by(price, struct(-col("count"), price)).alias("unit_price"))
    )
    product_window = Window.partitionBy("stock_code")
    ordered_window = product_window.orderBy("valid_from")
    changes = daily_prices.withColumns(
        {
            "previous_price": lag(price).over(ordered_window),
            "days_before": F.row_number().over(ordered_window) - 1,
            "all_days": count("*").over(product_window),
        }
    ).filter(~price.eqNullSafe(col("previous_price")))
    cumulative_days = coalesce(lead("days_before").over(ordered_window), "all_days")
    return changes.select(
        "stock_code",
        "valid_from",
        lead("valid_from").over(ordered_window).alias("valid_to"),
        "unit_price",
        "previous_price",
        (cumulative_days - col("days_before")).alias("purchase_days"),
    )


def price_elasticity(lines: DataFrame, min_observations: int = 10) -> DataFrame:
    """Fit an OLS regression of log quantity on log price per product, using account purchases."""
    log_cols = log("quantity"), log(col("unit_price").cast("double"))
    fit = {
        "elasticity": regr_slope(*log_cols),
        "intercept": regr_intercept(*log_cols),
        "r_squared": regr_r2(*log_cols),
    }
    has_variance = (F.min("unit_price") < F.max("unit_price")) & (
        F.min("quantity") < F.max("quantity")
    )
    return (
        lines.filter(is_account_purchase())
        .groupBy("stock_code")
        .agg(
            count("*").alias("observations"),
            *(
                when(F.abs(v) < _EPSILON, 0.0).otherwise(v).alias(name)
                for name, v in fit.items()
            ),
            has_variance.alias("varies"),
        )
        .filter(col("varies") & (col("observations") >= min_observations))
        .drop("varies")
    )


def group_recoded_products(staged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Group purchased stock codes transitively by shared description, under the last code sold."""
    sales = materialize(
        classify(staged, lookup)
        .filter(is_purchase())
        .groupBy("stock_code", normalize_code("description").alias("name"))
        .agg(
            F.max("invoice_ts").alias("last_sold"),
            money_sum(signed_amount()).alias("revenue"),
        )
    )
    # Linking codes to one anchor per description gives the same components as linking all pairs.
    with_description = sales.filter(col("name") != "")
    anchors = with_description.groupBy("name").agg(F.min("stock_code").alias("anchor"))
    edges = skewed_join(with_description, anchors, ["name"]).select(
        "stock_code", "anchor"
    )
    members = materialize(
        sales.groupBy("stock_code")
        .agg(
            F.max("last_sold").alias("last_sold"), money_sum("revenue").alias("revenue")
        )
        .join(
            connected_components(edges).toDF("stock_code", "article"),
            "stock_code",
            "left",
        )
        .withColumn("article", coalesce("article", "stock_code"))
    )
    recency_key = struct(descending_time_key("last_sold"), "stock_code")
    product_groups = members.groupBy("article").agg(
        min_by("stock_code", recency_key).alias("current_code"),
        count("*").alias("group_size"),
        money_sum("revenue").alias("group_revenue"),
    )
    return skewed_join(members, product_groups, ["article"]).drop(
        "article", "last_sold", "revenue"
    )
