"""Time-based holdout splits and metrics for comparing a model with its baseline."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    create_map,
    datediff,
    explode,
    expr,
    lit,
)

from tallyhouse.functions.measures import safe_ratio
from tallyhouse.operators.ordered import accumulate_in_slices, running_sum


class Backtest(NamedTuple):
    predictions: DataFrame
    quality: DataFrame
    """A single row with the `metric` name and its `model` and `baseline` values."""


def get_latest_invoice_date(lines: DataFrame) -> date:
    """Return the latest invoice date, or an arbitrary default if there are no lines."""
    return lines.agg(F.max("invoice_date")).first()[0] or date(2000, 1, 1)


def get_cutoff_date(lines: DataFrame, holdout_days: int) -> date:
    return get_latest_invoice_date(lines) - timedelta(days=holdout_days)


def days_before(cutoff: date) -> Column:
    """Return a line's age in days at the cutoff: non-negative for history, negative for holdout."""
    return datediff(lit(cutoff), "invoice_date")


def mean_absolute_errors(
    df: DataFrame, actual: str, model: str, baseline: str
) -> DataFrame:
    def mae(prediction: str) -> Column:
        return avg(F.abs(col(prediction).cast("double") - col(actual).cast("double")))

    return df.agg(
        lit("mean_absolute_error").alias("metric"),
        mae(model).alias("model"),
        mae(baseline).alias("baseline"),
    )


def roc_auc_scores(
    df: DataFrame, label: str, model: Column, baseline: Column
) -> DataFrame:
    """Compute the exact ROC AUC of the model and the baseline, counting ties as half."""
    scores = create_map(lit("model"), model, lit("baseline"), baseline)
    score_counts = (
        df.select(label, explode(scores).alias("scorer", "score"))
        .groupBy("scorer", "score")
        .agg(
            count_if(label).alias("positives"), count_if(~col(label)).alias("negatives")
        )
    )
    positives = col("positives").cast("double")
    negatives = col("negatives")
    u_statistic = F.sum(positives * (col("so_far") - negatives / 2))
    return (
        accumulate_in_slices(
            ["scorer"], score_counts, ["score"], so_far=running_sum(negatives)
        )
        .groupBy("scorer")
        .agg(safe_ratio(u_statistic, F.sum(positives) * F.sum(negatives)).alias("area"))
        .agg(
            lit("area_under_roc").alias("metric"),
            expr("max(area) filter (where scorer = 'model')").alias("model"),
            expr("max(area) filter (where scorer = 'baseline')").alias("baseline"),
        )
    )
