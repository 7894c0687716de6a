"""Customer repurchase and spend prediction.

Both models train on historical snapshots: customer features as of an earlier date, labeled with
the outcome observed by the cutoff.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    explode,
    greatest,
    lit,
    ln,
    log1p,
    when,
)

from tallyhouse.functions.lines import is_account_purchase
from tallyhouse.functions.measures import money_sum
from tallyhouse.learning.fitting import fit_blend, fit_probability
from tallyhouse.learning.holdout import (
    Backtest,
    roc_auc_scores,
    days_before,
    mean_absolute_errors,
)
from tallyhouse.sources.scratch import materialize

REPURCHASE_DAYS = 90
SPEND_DAYS = 180
# Training snapshot offsets in days before the cutoff; the last covers the same season a year ago.
_SNAPSHOT_AGES = (90, 180, 270, 364)
# Number of order days at which a customer's own history gets a shrinkage weight of 0.5.
_SHRINKAGE_ORDERS = 10
# Inactivity of up to this many days is not treated as a churn signal.
_GRACE_DAYS = 30


def _build_snapshots(
    lines: DataFrame, cutoff: date, horizon: int
) -> tuple[DataFrame, DataFrame]:
    """Return training snapshots whose `horizon` ends by the cutoff, and the cutoff snapshot."""
    snapshot_ages = sorted(
        {0, horizon, *(age for age in _SNAPSHOT_AGES if age >= horizon)}
    )
    age = col("age") - col("snapshot")
    observed_age = when(age >= 0, age)
    snapshots = materialize(
        lines.filter(is_account_purchase())
        .groupBy("customer_id", days_before(cutoff).alias("age"))
        .agg(F.sum("line_amount").alias("spend"))
        .withColumn("snapshot", explode(lit(snapshot_ages)))
        .groupBy("customer_id", "snapshot")
        .agg(
            F.min(observed_age).alias("recency"),
            (F.max(observed_age) + 1).alias("tenure"),
            count(observed_age).alias("order_days"),
            F.sum(exp(-observed_age / horizon)).alias("fading_order_days"),
            money_sum("spend", age >= 0).alias("lifetime_spend"),
            money_sum("spend", observed_age < horizon).alias("previous_spend"),
            money_sum("spend", age.between(-horizon, -1)).alias("actual_spend"),
        )
        .filter(col("order_days") > 0)
    )
    return snapshots.filter("snapshot > 0"), snapshots.filter("snapshot = 0")


def _estimate_missed_orders(horizon: int) -> Column:
    """Estimate the orders missed during inactivity from the customer's historical order rate."""
    order_rate = col("order_days") / greatest("tenure", lit(horizon))
    return order_rate * greatest(col("recency") - _GRACE_DAYS, lit(0))


def repurchase(
    lines: DataFrame, cutoff: date, horizon: int = REPURCHASE_DAYS
) -> Backtest:
    """Predict repurchase probability within `horizon` days, with recency as the baseline."""
    train_df, test_df = _build_snapshots(lines, cutoff, horizon)
    features = [
        col("recency"),
        ln(col("fading_order_days") + 1e-9),
        log1p(_estimate_missed_orders(horizon)),
    ]
    bought_again = col("actual_spend") > 0
    probability = fit_probability(
        train_df,
        features,
        bought_again,
        untrained=horizon / (horizon + 1 + col("recency")),
        penalty=0.01,
    )
    predictions = test_df.select(
        "customer_id",
        "recency",
        bought_again.alias("bought_again"),
        probability.alias("probability"),
    )
    metrics = roc_auc_scores(
        predictions, "bought_again", col("probability"), -col("recency")
    )
    return Backtest(predictions, metrics)


def spend(lines: DataFrame, cutoff: date, horizon: int = SPEND_DAYS) -> Backtest:
    """Predict customer spend over `horizon` days, with the previous period as the baseline."""
    daily_spend = col("lifetime_spend").cast("double") / greatest(
        "tenure", lit(horizon)
    )
    expected_spend = daily_spend * horizon * exp(-_estimate_missed_orders(horizon) / 2)
    shrinkage_weight = col("order_days") / (col("order_days") + _SHRINKAGE_ORDERS)
    previous_spend = col("previous_spend").cast("double")
    features = {
        "previous": previous_spend,
        "usual": expected_spend,
        "trusted_usual": expected_spend * shrinkage_weight,
        "trusted_previous": previous_spend * shrinkage_weight,
    }
    train_df, test_df = (
        df.withColumns(features) for df in _build_snapshots(lines, cutoff, horizon)
    )
    predictions = test_df.select(
        "customer_id",
        "previous_spend",
        "actual_spend",
        fit_blend(train_df, list(features), "actual_spend").alias("predicted_spend"),
    )
    metrics = mean_absolute_errors(
        predictions, "actual_spend", "predicted_spend", "previous_spend"
    )
    return Backtest(predictions, metrics)
