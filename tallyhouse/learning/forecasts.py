"""Four-week forecasts of product demand and daily revenue by country.

Both use weekly time series, with one series per weekday for each country. Most series are too
sparse to model individually, so one global blend of recent levels and last year's seasonality is
fitted. Weeks are indexed back from the cutoff: week 0 ends on it, and negative weeks are held out.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    element_at,
    explode,
    floor,
    lit,
    map_from_arrays,
    map_from_entries,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from tallyhouse.functions.lines import is_purchase
from tallyhouse.functions.measures import MONEY, money_sum
from tallyhouse.learning.fitting import fit_blend
from tallyhouse.learning.holdout import (
    Backtest,
    days_before,
    get_latest_invoice_date,
    mean_absolute_errors,
)
from tallyhouse.operators.skew import num_partitions_for_fanout
from tallyhouse.sources.scratch import materialize

WEEKS_AHEAD = 4
_LEVEL_WEEKS = 13
_WEEKS_PER_YEAR = 52
# Rolling forecast origins for training, in weeks back. Their actuals are known by the cutoff.
_TRAINING_ORIGINS = (4, 8, 12, 16, 20, 24, _WEEKS_PER_YEAR)


def last_full_weeks_cutoff(lines: DataFrame) -> date:
    """Return the Sunday cutoff that holds out four full weeks before the latest invoice's week."""
    latest_date = get_latest_invoice_date(lines)
    return latest_date - timedelta(days=latest_date.isoweekday(), weeks=WEEKS_AHEAD)


def product_demand(lines: DataFrame, cutoff: date) -> Backtest:
    """Forecast product units for four weeks after `cutoff`. The baseline repeats the last week."""
    weekly_sales = (
        lines.filter(is_purchase())
        .groupBy("stock_code", _weeks_before_cutoff(cutoff))
        .agg(F.sum("quantity").alias("value"), count("*").alias("lines"))
    )
    predictions = _forecast(materialize(weekly_sales), ["stock_code"]).select(
        "stock_code",
        date_add(lit(cutoff), col("ahead") * 7 - 6).alias("week_start"),
        col("actual").alias("actual_units"),
        col("naive").alias("naive_units"),
        col("forecast").alias("forecast_units"),
    )
    metrics = mean_absolute_errors(
        predictions, "actual_units", "forecast_units", "naive_units"
    )
    return Backtest(predictions, metrics)


def daily_revenue(lines: DataFrame, cutoff: date) -> Backtest:
    """Forecast revenue by country for 28 days after `cutoff`, with a same-weekday baseline."""
    daily_sales = materialize(
        lines.filter(is_purchase())
        .groupBy(
            "country",
            pmod(days_before(cutoff), lit(7)).alias("days_back"),
            _weeks_before_cutoff(cutoff),
        )
        .agg(money_sum("line_amount").alias("value"), count("*").alias("lines"))
    )
    # Start all seven weekday series in the country's first sales week, even those with no sales.
    padding_rows = (
        daily_sales.groupBy("country")
        .agg(F.max("week").alias("week"))
        .withColumn("days_back", explode(lit(list(range(7)))))
        .join(daily_sales, ["country", "week", "days_back"], "left_anti")
    )
    series = daily_sales.unionByName(padding_rows, allowMissingColumns=True)
    predictions = _forecast(series, ["country", "days_back"]).select(
        "country",
        date_add(lit(cutoff), col("ahead") * 7 - col("days_back")).alias("date_day"),
        col("actual").cast(MONEY).alias("actual_revenue"),
        col("naive").cast(MONEY).alias("naive_revenue"),
        col("forecast").alias("forecast_revenue"),
    )
    metrics = mean_absolute_errors(
        predictions, "actual_revenue", "forecast_revenue", "naive_revenue"
    )
    return Backtest(predictions, metrics)


def _weeks_before_cutoff(cutoff: date) -> Column:
    return floor(days_before(cutoff) / 7).cast("int").alias("week")


def _compute_seasonal_factor(
    activity: Mapping[int, int], origin: int, ahead: int
) -> float:
    """Return last year's ratio of activity around the target week to the level at `origin`."""
    level_weeks = [origin + _WEEKS_PER_YEAR + lag for lag in range(_LEVEL_WEEKS)]
    target_weeks = [origin + _WEEKS_PER_YEAR - ahead + shift for shift in (-1, 0, 1)]
    level, target = (
        fmean(activity.get(w, 0) for w in ws) for ws in (level_weeks, target_weeks)
    )
    if not level or max(activity) < level_weeks[-1]:
        return 1.0
    return target / level


def _forecast(weekly_df: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Compute `actual`, `naive` and `forecast` from each series' weekly `value` and `lines`."""
    activity = dict(
        weekly_df.filter("week >= 0").groupBy("week").agg(F.sum("lines")).collect()
    )
    origins = [0, *_TRAINING_ORIGINS]
    seasonal_factors = [
        [
            _compute_seasonal_factor(activity, origin, ahead)
            for ahead in range(1, WEEKS_AHEAD + 1)
        ]
        for origin in origins
    ]

    def value_at(week: Column) -> Column:
        return coalesce(try_element_at("history", week), lit(0))

    def recent_values(num_weeks: int) -> Column:
        return F.slice("recent", 1, num_weeks)

    def rolling_mean(num_weeks: int) -> Column:
        return (
            aggregate(recent_values(num_weeks), lit(0.0), lambda acc, x: acc + x)
            / num_weeks
        )

    def rolling_median(num_weeks: int) -> Column:
        return sort_array(recent_values(num_weeks))[num_weeks // 2]

    origin = col("origin")
    levels = {
        "long_mean": rolling_mean(_LEVEL_WEEKS),
        "long_median": rolling_median(_LEVEL_WEEKS),
        "short_mean": rolling_mean(4),
        "short_median": rolling_median(5),
        "naive": value_at(origin),
    }
    factor = element_at("seasons", col("ahead"))
    seasonal = {
        f"seasonal_{name}": col(name) * factor for name in ("long_mean", "long_median")
    }
    feature_cols = [*seasonal, *levels]
    recent = transform(sequence(origin, origin + _LEVEL_WEEKS - 1), value_at)
    factors_by_origin = map_from_arrays(lit(origins), lit(seasonal_factors))
    examples = materialize(
        weekly_df.repartition(num_partitions_for_fanout(weekly_df), *series_keys)
        .groupBy(*series_keys)
        .agg(
            map_from_entries(collect_list(struct("week", "value"))).alias("history"),
            F.max("week").alias("first_week"),
        )
        .select("*", explode(factors_by_origin).alias("origin", "seasons"))
        .filter(origin <= col("first_week"))
        .withColumn("recent", recent.cast("array<double>"))
        .withColumns(levels)
        .withColumn("ahead", explode(sequence(lit(1), lit(WEEKS_AHEAD))))
        .withColumns({**seasonal, "actual": value_at(origin - col("ahead"))})
        .select(*series_keys, "origin", "ahead", *feature_cols, "actual")
    )
    forecast = fit_blend(examples.filter(origin > 0), feature_cols, "actual")
    return examples.filter(origin == 0).withColumn("forecast", forecast)
