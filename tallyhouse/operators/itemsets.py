"""Frequent itemset mining with no limit on itemset size."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
    sort_array,
)

from tallyhouse.operators.cooccurrence import Baskets, explode_with_suffix
from tallyhouse.operators.skew import skewed_join, num_partitions_for_fanout
from tallyhouse.sources.scratch import materialize, materialize_with_cleanup


def find_frequent_itemsets(baskets: Baskets, min_support: int) -> DataFrame:
    """Return all itemsets of two or more items that occur in at least `min_support` baskets.

    Each row has the sorted `items` and their support count, `shared`. Derive `min_support` from a
    fraction of all baskets: the number of frequent items, and so every array length, is then
    bounded by the mean basket size divided by that fraction. Itemsets start as the frequent pairs
    and grow by one item per pass. Only frequent extensions are expanded, and identical basket
    suffixes are aggregated into one weighted row.
    """
    return materialize_with_cleanup(
        baskets.items.sparkSession, lambda: _grow_itemsets(baskets, min_support)
    )


def _grow_itemsets(baskets: Baskets, min_support: int) -> DataFrame:
    frequent_pairs = baskets.coded_pairs(lit(min_support))
    level = frequent_pairs.selectExpr(
        "array(anchor) as prefix", "partner as code", "shared"
    )
    levels = [level]
    candidates = _expand_prefixes(_prune_baskets(baskets, frequent_pairs))
    while len(level.take(2)) == 2:
        extensions = level.groupBy("prefix").agg(
            collect_list("code").alias("extensions")
        )
        suffixes = materialize(
            skewed_join(candidates, extensions, ["prefix"])
            .withColumn("codes", array_intersect("codes", "extensions"))
            .filter(size("codes") > 1)
            .groupBy("prefix", "codes")
            .agg(F.sum("copies").alias("copies"))
        )
        candidates = _expand_prefixes(suffixes)
        level = materialize(
            candidates.select("prefix", explode("codes").alias("code"), "copies")
            .groupBy("prefix", "code")
            .agg(F.sum("copies").alias("shared"))
            .filter(col("shared") >= min_support)
        )
        levels.append(level)
    exploded_itemsets = (
        reduce(DataFrame.union, levels)
        .selectExpr("array_append(prefix, code) as codes", "shared")
        .withColumn("code", explode("codes"))
    )
    return (
        skewed_join(exploded_itemsets, baskets.items, ["code"])
        .groupBy("codes", "shared")
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("items", "shared")
    )


def _prune_baskets(baskets: Baskets, frequent_pairs: DataFrame) -> DataFrame:
    """Filter baskets to items in `frequent_pairs`, dropping baskets left with fewer than three."""
    frequent_codes = materialize(
        frequent_pairs.selectExpr("explode(array(anchor, partner)) as code").distinct()
    )
    basket_items = baskets.narrow.selectExpr("basket", "explode(codes) as code").union(
        baskets.wide
    )
    return materialize(
        skewed_join(basket_items, frequent_codes, ["code"], "left_semi")
        .groupBy("basket")
        .agg(sort_array(collect_list("code")).alias("codes"))
        .filter(size("codes") > 2)
        .groupBy(F.slice("codes", 1, 0).alias("prefix"), "codes")
        .agg(count("*").alias("copies"))
    )


def _expand_prefixes(suffixes: DataFrame) -> DataFrame:
    """Emit one row per suffix item, appending it to the prefix and keeping only later items."""
    repartitioned = suffixes.repartition(
        num_partitions_for_fanout(suffixes), "prefix", "codes"
    )
    return explode_with_suffix(repartitioned, "codes", "code").selectExpr(
        "array_append(prefix, code) as prefix", "codes", "copies"
    )
