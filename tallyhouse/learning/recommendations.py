"""Product recommendations based on association rules mined from invoice baskets."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sequence,
    struct,
)

from tallyhouse.analytics.baskets import build_invoice_baskets
from tallyhouse.functions.lines import is_account_purchase
from tallyhouse.functions.measures import ceil_div
from tallyhouse.learning.holdout import Backtest, days_before
from tallyhouse.operators.ordered import (
    accumulate,
    accumulate_in_slices,
    next_value,
    row_number,
)
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.operators.skew import HotGroups, skewed_join, num_partitions_for_rows
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize

HELD_OUT_DAYS = 90
LIST_LENGTH = 10
# Minimum support (in baskets) and minimum confidence for an association rule.
_MIN_RULE_BASKETS = 3
_MIN_CONFIDENCE = Fraction(1, 10)
# Added to a product's basket count so rare products cannot yield high-confidence rules by chance.
_SHRINKAGE_BASKETS = 10
_CUSTOMER_PRODUCT_KEY = ["customer_id", "stock_code"]
_OWNED_PER_TASK = 200_000


def recommend(lines: DataFrame, cutoff: date, length: int = LIST_LENGTH) -> Backtest:
    """Recommend the top `length` products that each customer had not purchased by `cutoff`.

    A product's score is the total confidence of the rules linking the customer's past purchases
    to it. Popularity breaks ties and pads short lists. The baseline ranks by popularity alone.
    """
    purchases = lines.filter(is_account_purchase())
    is_train = days_before(cutoff) >= 0
    interactions = materialize(
        purchases.groupBy(*_CUSTOMER_PRODUCT_KEY).agg(
            bool_or(is_train).alias("is_owned")
        )
    )
    owned = interactions.filter("is_owned").select(*_CUSTOMER_PRODUCT_KEY)
    rules, popular = run_concurrently(
        lines.sparkSession,
        [
            lambda: materialize(_rules(purchases.filter(is_train))),
            lambda: materialize(_recommend_by_popularity(owned, length)),
        ],
    )
    tie_break = float(_MIN_CONFIDENCE) / 100 / col("popularity_rank")
    candidates = HotGroups.find(owned, ["stock_code"]).join(owned, rules, "left")
    candidates = candidates.unionByName(
        popular.select(*_CUSTOMER_PRODUCT_KEY, tie_break.alias("confidence")),
        allowMissingColumns=True,
    )
    # Shuffle once, before exploding the rules, for both aggregation and top-N ranking. Only skewed
    # customers with very many products have their candidates spread across multiple tasks.
    hot_customers = HotGroups.find(owned, ["customer_id"])
    regular_df, skewed_df = hot_customers.split(candidates)
    num_partitions = num_partitions_for_rows(owned, _OWNED_PER_TASK)
    ranked = _recommend_by_score(
        regular_df.repartition(num_partitions, "customer_id"), length
    )
    if hot_customers:
        ranked = ranked.unionByName(_recommend_by_score(skewed_df, length))
    holdout = interactions.filter(~col("is_owned")).select(
        *_CUSTOMER_PRODUCT_KEY, lit(True).alias("was_bought")
    )
    predictions = materialize(
        ranked.join(holdout, _CUSTOMER_PRODUCT_KEY, "left")
        .fillna({"was_bought": False})
        .select(
            "customer_id", "recommendation_rank", "stock_code", "score", "was_bought"
        )
    )

    def count_customers(hits: DataFrame) -> DataFrame:
        return hits.agg(count_distinct("customer_id").cast("double").alias("model"))

    metrics = count_customers(predictions.filter("was_bought")).select(
        lit("customers_with_a_hit").alias("metric"),
        "model",
        count_customers(popular.join(holdout, _CUSTOMER_PRODUCT_KEY))
        .scalar()
        .alias("baseline"),
    )
    return Backtest(predictions, metrics)


def _recommend_by_score(candidates: DataFrame, length: int) -> DataFrame:
    """Return each customer's top products, scoring both candidates and their `leads_to` products.

    A row with a null `confidence` marks an already purchased product, which is excluded.
    """
    item = array(struct("stock_code", "confidence"))
    scores = (
        candidates.select(
            "customer_id", inline(coalesce(concat("leads_to", item), item))
        )
        .groupBy(*_CUSTOMER_PRODUCT_KEY)
        .agg(
            F.round(F.sum("confidence"), 10).alias("score"),
            bool_or(isnull("confidence")).alias("is_owned"),
        )
        .filter("not is_owned")
        .drop("is_owned")
    )
    order_by = [desc("score"), "stock_code"]
    return top_per_group(
        scores, ["customer_id"], order_by, length, "recommendation_rank"
    )


def _rules(purchases: DataFrame) -> DataFrame:
    """Mine each product's rules into `leads_to` (at most mean basket size / min confidence)."""
    directions = [
        struct(
            col(f"item_{lhs}").alias("stock_code"),
            col(f"item_{rhs}").alias("target"),
            (col("shared") / (col(f"baskets_{lhs}") + _SHRINKAGE_BASKETS)).alias(
                "confidence"
            ),
        )
        for lhs, rhs in ("ab", "ba")
    ]
    rule = struct(col("target").alias("stock_code"), "confidence")
    # The rule with the rarer antecedent has higher confidence, so it determines if a pair is kept.
    scaled_count = (col("baskets") + _SHRINKAGE_BASKETS) * _MIN_CONFIDENCE.numerator
    min_support = greatest(
        lit(_MIN_RULE_BASKETS), ceil_div(scaled_count, _MIN_CONFIDENCE.denominator)
    )
    return (
        build_invoice_baskets(purchases)
        .pairs(min_support)
        .select(inline(array(*directions)))
        .filter(col("confidence") >= float(_MIN_CONFIDENCE))
        .groupBy("stock_code")
        .agg(collect_list(rule).alias("leads_to"))
    )


def _recommend_by_popularity(owned: DataFrame, length: int) -> DataFrame:
    """Return each customer's top `length` unpurchased products, ranked by number of buyers.

    Candidates come from the gaps between the ranks of purchased products, which avoids a cross
    join of customers with the full catalog.
    """
    ranking = accumulate_in_slices(
        [],
        owned.groupBy("stock_code").count(),
        [-col("count"), "stock_code"],
        popularity_rank=row_number(),
    )
    ranking = materialize(ranking.drop("count"))
    rank = col("popularity_rank")
    sentinel_rows = owned.select("customer_id", lit(0)).distinct()
    owned_ranks = skewed_join(owned, ranking, ["stock_code"]).select(
        "customer_id", rank
    )
    owned_ranks = accumulate(
        owned_ranks.union(sentinel_rows),
        HotGroups.find(owned, ["customer_id"]),
        [rank],
        place=row_number(),
        next_taken=next_value(rank),
    )
    gap_end = least(col("next_taken") - 1, col("place") - 1 + length)
    candidate_ranks = owned_ranks.filter(rank < gap_end).select(
        "customer_id", explode(sequence(rank + 1, gap_end)).alias("popularity_rank")
    )
    return skewed_join(materialize(candidate_ranks), ranking, ["popularity_rank"])
