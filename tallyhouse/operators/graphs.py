"""Connected components and PageRank, using joins and aggregations that handle degree skew."""

import math
from itertools import cycle, permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    element_at,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.operators.skew import (
    materialize_compact,
    skewed_join,
    num_partitions_for_fanout,
)
from tallyhouse.sources.scratch import materialize, materialize_with_cleanup

_CHECKPOINT_INTERVAL = 5
_NODES_PER_BLOCK = 500_000


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the smallest node reachable from it.

    `links` is a two-column undirected edge list. A component's smallest node has no output row.
    Uses alternating large-star and small-star steps (Kiveris et al., 2014), which never increase
    the edge count and converge in few iterations, even on long chains.
    """
    return materialize_with_cleanup(
        links.sparkSession, lambda: _contract_to_stars(links)
    )


def _contract_to_stars(links: DataFrame) -> DataFrame:
    endpoints = greatest(*links.columns).alias("high"), least(*links.columns).alias(
        "low"
    )
    links = materialize_compact(
        links.select(*endpoints).filter("high != low").distinct(), links
    )
    steps = cycle((_large_star, _small_star))
    while not _is_star_forest(links):
        links = materialize_compact(next(steps)(links).distinct(), links)
    return links.toDF("node", "component")


def _with_min_neighbour(links: DataFrame, join_key: str) -> DataFrame:
    # Materialize first: Spark cannot split skewed partitions if a join reads an aggregate directly.
    min_neighbours = materialize_compact(links.groupBy("high").agg(F.min("low")), links)
    return skewed_join(
        links, min_neighbours.toDF(join_key, "lowest"), [join_key], "left"
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    return _with_min_neighbour(links, "low").selectExpr(
        "high", "coalesce(lowest, low) as low"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to the smallest node in its neighbourhood."""
    return _with_min_neighbour(links, "high").selectExpr(
        "if(low = lowest, high, low) as high", "lowest as low"
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = links.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return nodes.filter("is_high = 1 and links > 1").isEmpty()


def pagerank(links: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank over materialized, undirected `links` (two endpoints, a weight).

    Returns each `node` with its `link_count`, `link_weight` and `score`. Nodes are hashed into
    blocks, and edges are partitioned once into one tile per pair of blocks, which distributes the
    edges of high-degree nodes. Each iteration shuffles only scores: one to and one from each block
    per node, regardless of its degree.
    """
    return materialize_with_cleanup(
        links.sparkSession, lambda: _run_pagerank_iterations(links, iterations, damping)
    )


def _run_pagerank_iterations(
    links: DataFrame, iterations: int, damping: float
) -> DataFrame:
    links = links.toDF("node", "target", "weight").dropna(subset=["node", "target"])
    endpoints = links.select(explode(array("node", "target")).alias("node"), "weight")
    link_count = count("*").alias("link_count")
    nodes = materialize(
        endpoints.groupBy("node").agg(link_count, F.sum("weight").alias("link_weight"))
    )
    node_count = max(nodes.count(), 1)
    uniform_score = 1 / node_count
    num_blocks = math.ceil(
        max(math.sqrt(num_partitions_for_fanout(links)), node_count / _NODES_PER_BLOCK)
    )
    slot = row_number().over(Window.partitionBy("block").orderBy("node"))
    block = pmod(xxhash64("node"), lit(num_blocks))
    nodes = materialize(nodes.withColumn("block", block).withColumn("slot", slot))

    edge_blocks = (
        _build_edge_blocks(links, nodes, num_blocks)
        .repartition(num_blocks**2, "tile")
        .persist()
    )
    scores_by_slot = sort_array(collect_list(struct("slot", "score")))["score"]
    first_tile = col("block") * num_blocks
    tile = explode(sequence(first_tile, first_tile + num_blocks - 1)).alias("tile")
    incoming_score = F.sum(element_at("scores", col("source_slot")) * col("share"))
    scores = nodes.withColumn("score", lit(uniform_score))
    try:
        # Populate the cache: Spark only knows its partitioning once it has been computed.
        edge_blocks.count()
        for iteration in range(1, iterations + 1):
            block_scores = scores.groupBy("block").agg(scores_by_slot.alias("scores"))
            tile_scores = block_scores.select(tile, "scores").repartition(
                num_blocks**2, "tile"
            )
            scores = (
                edge_blocks.join(tile_scores.hint("shuffle_hash"), "tile")
                .groupBy("block", "slot")
                .agg(
                    ((1 - damping) * uniform_score + damping * incoming_score).alias(
                        "score"
                    )
                )
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materialize(scores)
    finally:
        edge_blocks.unpersist()
    join_keys = ["block", "slot"]
    return nodes.join(scores.select(*join_keys, "score"), join_keys).drop(*join_keys)


def _build_edge_blocks(
    links: DataFrame, nodes: DataFrame, num_blocks: int
) -> DataFrame:
    """Emit `tile`, `source_slot`, `share` and the target `block` and `slot` per edge direction."""
    node_index = nodes.select("node", struct("block", "slot", "link_weight"))
    for endpoint in ("node", "target"):
        links = skewed_join(
            links, node_index.toDF(endpoint, f"{endpoint}_place"), [endpoint]
        ).drop(endpoint)
    directed_edges = (
        struct(
            (source["block"] * num_blocks + target["block"]).alias("tile"),
            source["slot"].alias("source_slot"),
            (col("weight") / source["link_weight"]).alias("share"),
            target["block"].alias("block"),
            target["slot"].alias("slot"),
        )
        for source, target in permutations((col("node_place"), col("target_place")))
    )
    return links.select(inline(array(*directed_edges)))
