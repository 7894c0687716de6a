"""Return risk prediction for purchases."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    ln,
    pmod,
    unix_date,
    when,
    xxhash64,
)

from tallyhouse.functions.lines import has_account, is_purchase, is_return
from tallyhouse.functions.measures import money_sum, safe_ratio, integer_sum
from tallyhouse.learning.fitting import fit_probability
from tallyhouse.learning.holdout import Backtest, roc_auc_scores, days_before
from tallyhouse.operators.skew import HotGroups
from tallyhouse.sources.scratch import materialize

RETURN_DAYS = 30
SCORED_DAYS = 90
_EXAMPLE_KEY = ["customer_id", "stock_code", "invoice_date"]
_FOLDS = 5
# Pseudocount of returns used to smooth each return rate toward the overall rate.
_PRIOR_RETURNS = 1.0


def return_risk(lines: DataFrame, cutoff: date) -> Backtest:
    """Predict the return probability per customer, product and purchase date after `cutoff`.

    The model trains on purchases whose 30-day return window closed by the cutoff. The baseline is
    the product's unsmoothed return rate in that training set.
    """
    age = days_before(cutoff)
    is_train = age >= RETURN_DAYS
    is_test = age.between(-SCORED_DAYS, -1)
    fold = when(is_train, pmod(xxhash64("customer_id", "stock_code"), lit(_FOLDS)))
    examples = materialize(
        _build_labeled_examples(lines)
        .filter(is_train | is_test)
        .withColumn("fold", fold)
    )
    train_df = examples.filter(is_train)
    (overall_rate,) = train_df.agg(
        (count_if("was_returned") + 1) / (count("*") + 2)
    ).first()

    encoded_df = examples
    for key in ("stock_code", "customer_id"):
        encoded_df = _with_out_of_fold_counts(
            encoded_df, train_df, HotGroups.find(examples, [key])
        )
    encoded_df = materialize(encoded_df)

    def smoothed_rate(key: str) -> Column:
        prior_count = _PRIOR_RETURNS / overall_rate
        return (col(f"{key}_returns") + _PRIOR_RETURNS) / (
            col(f"{key}_cases") + prior_count
        )

    features = [
        smoothed_rate("stock_code"),
        smoothed_rate("customer_id"),
        "units",
        "unit_price",
    ]
    risk = fit_probability(
        encoded_df.filter(is_train),
        [ln(feature) for feature in features],
        col("was_returned"),
        untrained=smoothed_rate("stock_code"),
        penalty=0.001,
    )
    predictions = encoded_df.filter(is_test).withColumn("risk", risk)
    baseline_rate = coalesce(
        safe_ratio("stock_code_returns", "stock_code_cases"), lit(0.0)
    )
    metrics = roc_auc_scores(predictions, "was_returned", col("risk"), baseline_rate)
    return Backtest(predictions.select(*_EXAMPLE_KEY, "was_returned", "risk"), metrics)


def _build_labeled_examples(lines: DataFrame) -> DataFrame:
    """Build one row per customer, product and purchase date, flagging returns within the window."""
    return_window = (
        Window.partitionBy("customer_id", "stock_code")
        .orderBy(unix_date("invoice_date"))
        .rangeBetween(0, RETURN_DAYS)
    )
    units = integer_sum("quantity", is_purchase())
    return (
        lines.filter(has_account() & (is_purchase() | is_return()))
        .groupBy(*_EXAMPLE_KEY)
        .agg(
            units.alias("units"),
            safe_ratio(money_sum("line_amount", is_purchase()), units).alias(
                "unit_price"
            ),
            bool_or(is_return()).alias("has_return"),
        )
        .withColumn("was_returned", F.max("has_return").over(return_window))
        .filter(col("units") > 0)
        .drop("has_return")
    )


def _with_out_of_fold_counts(
    examples: DataFrame, train_df: DataFrame, hot: HotGroups
) -> DataFrame:
    """Add out-of-fold counts of training examples and returns, grouped by the key of `hot`.

    A training example's own fold is excluded to prevent target leakage.
    """
    (key,) = hot.keys
    filters = [col("fold") != fold for fold in range(_FOLDS + 1)]
    counts = train_df.groupBy(key).agg(
        array(*map(count_if, filters)).alias(f"{key}_cases"),
        array(*(count_if(f & col("was_returned")) for f in filters)).alias(
            f"{key}_returns"
        ),
    )
    fold_index = coalesce("fold", lit(_FOLDS)).cast("int")
    return hot.join(examples, counts, "left").withColumns(
        {name: coalesce(get(name, fold_index), lit(0)) for name in counts.columns[1:]}
    )
