"""Set similarity self-join that avoids an all-pairs comparison."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.measures import safe_ratio
from tallyhouse.operators.cooccurrence import LIST_WIDTH, Baskets


def jaccard_similarity_join(
    memberships: DataFrame, threshold: Fraction, width: int = LIST_WIDTH
) -> DataFrame:
    """Return exactly the pairs `owner_a` < `owner_b` with Jaccard `similarity` >= `threshold`.

    `memberships` has `owner` and `member` columns. Each member is treated as a basket of its
    owners, which turns the co-occurrence count into a prefix-filtered join. Sets of sizes
    `a` <= `b` need an overlap (`shared`) of at least `threshold * (a + b) / (1 + threshold)`, so
    the smaller set can omit its most frequent members without missing a match. Those members are
    then looked up only for candidates that pass the size filter. `width` controls how the work is
    partitioned and does not affect the result.
    """
    union_size = col("baskets_a") + col("baskets_b") - col("shared")
    return (
        Baskets.of(memberships.select("member", "owner"), width)
        .pairs(1, threshold)
        .select("item_a", "item_b", "shared", safe_ratio("shared", union_size))
        .toDF("owner_a", "owner_b", "shared", "similarity")
    )
