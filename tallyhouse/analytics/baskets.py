"""Market basket analysis and customer similarity. A basket is one invoice's purchased products."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    explode,
    lit,
    size,
)

from tallyhouse.functions.lines import is_account_purchase, is_purchase
from tallyhouse.functions.measures import safe_ratio
from tallyhouse.operators.cooccurrence import PAIR, Baskets
from tallyhouse.operators.graphs import connected_components, pagerank
from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.operators.similarity import jaccard_similarity_join
from tallyhouse.operators.skew import skewed_join
from tallyhouse.sources.scratch import materialize


def build_invoice_baskets(lines: DataFrame) -> Baskets:
    return Baskets.of(lines.filter(is_purchase()).select("invoice_id", "stock_code"))


def mine_pair_rules(lines: DataFrame, min_shared: int = 5) -> DataFrame:
    """Mine association rules for product pairs, with confidence in each direction and lift."""
    baskets = build_invoice_baskets(lines)
    confidence_a_to_b = safe_ratio("shared", "baskets_a")
    return baskets.pairs(min_shared).select(
        col("item_a").alias("stock_code_a"),
        col("item_b").alias("stock_code_b"),
        col("shared").alias("pair_baskets"),
        "baskets_a",
        "baskets_b",
        confidence_a_to_b.alias("confidence_a_to_b"),
        safe_ratio("shared", "baskets_b").alias("confidence_b_to_a"),
        (confidence_a_to_b * baskets.count() / col("baskets_b")).alias("lift"),
    )


def mine_frequent_itemsets(
    lines: DataFrame, min_support: Fraction = Fraction(1, 500), min_baskets: int = 20
) -> DataFrame:
    """Find all itemsets of two or more products that meet both `min_support` and `min_baskets`."""
    baskets = build_invoice_baskets(lines)
    basket_count = baskets.count()
    return find_frequent_itemsets(
        baskets, max(min_baskets, math.ceil(basket_count * min_support))
    ).select(
        array_join("items", "|").alias("stock_codes"),
        size("items").alias("set_size"),
        col("shared").alias("basket_count"),
        safe_ratio("shared", lit(basket_count)).alias("support"),
    )


def find_product_families(
    lines: DataFrame, min_shared: int = 3, min_similarity: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Group products into connected components, each identified by its smallest stock code.

    An edge requires `min_shared` common baskets and Jaccard similarity of `min_similarity` or more.
    """
    baskets = build_invoice_baskets(lines)
    edges = materialize(baskets.pairs(min_shared, min_similarity).select(*PAIR))
    endpoints = edges.select(
        explode(array(*PAIR)).alias("stock_code"), lit(1).alias("links")
    )
    members = materialize(
        endpoints.union(baskets.items.select("item", lit(0)))
        .groupBy("stock_code")
        .agg(F.sum("links").alias("link_count"))
        .join(
            connected_components(edges).toDF("stock_code", "family_id"),
            "stock_code",
            "left",
        )
        .withColumn("family_id", coalesce("family_id", "stock_code"))
    )
    family_sizes = members.groupBy("family_id").agg(count("*").alias("family_size"))
    return skewed_join(members, family_sizes, ["family_id"]).select(
        "stock_code", "family_id", "family_size", "link_count"
    )


def compute_product_pagerank(
    lines: DataFrame, min_shared: int = 3, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for each product with at least one edge in the co-purchase graph."""
    baskets = build_invoice_baskets(lines)
    scores = pagerank(baskets.coded_pairs(lit(min_shared)), iterations, damping)
    node_lookup = baskets.items.selectExpr("code as node", "item as stock_code")
    return node_lookup.join(scores, "node").drop("node")


def find_similar_customers(
    lines: DataFrame, min_products: int = 5, min_similarity: Fraction = Fraction(3, 10)
) -> DataFrame:
    """Find all customer pairs whose purchased product sets meet a Jaccard similarity threshold."""
    purchases = lines.filter(is_account_purchase()).select("customer_id", "stock_code")
    product_sets = materialize(purchases.distinct().toDF("owner", "member"))
    eligible = (
        product_sets.groupBy("owner").count().filter(col("count") >= min_products)
    )
    product_sets = skewed_join(product_sets, eligible, ["owner"], "left_semi")
    return jaccard_similarity_join(product_sets, min_similarity).toDF(
        "customer_a", "customer_b", "shared_products", "similarity"
    )
