"""Self-join documents on the Jaccard similarity of their word shingles.

1. All documents with identical shingle sets are deduplicated into a single *node*.
2. Nodes that match on a MinHash band are candidates. Bayesian pruning drops dissimilar pairs using
   only their signatures. The connected components of the remaining pairs are called *families*.
3. Text is joined back only for family members. Pairs within a family that survive pruning are
   verified against their shingle sets.

Pairs are never materialized as rows. They exist only within tasks, which emit link counts and a
spanning forest. A bucket too large for one task is split into slices, and each pair of slices is
compared in its own *tile*. Nodes in an oversized bucket, such as one caused by a very common
passage, are rebucketed by their rarest shingles instead. A family too large for one task is
verified in bulk against its `consensus`, and only the unresolved pairs are compared in tiles.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    signum,
    struct,
    substring,
    when,
    xxhash64,
)

from tallyhouse.functions.measures import meets_min_share
from tallyhouse.llm import consensus
from tallyhouse.llm.arrays import (
    bounded_slices,
    from_lists,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_offsets,
    to_lists,
    to_structs,
)
from tallyhouse.llm.minhash import (
    BayesianPruner,
    build_shingle_sets,
    compute_signatures,
)
from tallyhouse.llm.tasks import (
    BATCH_BYTES,
    doc_sort_key,
    estimate_row_bytes,
    make_text_udf,
    rebatch_by_key,
)
from tallyhouse.llm.texts import Texts
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.skew import coalesce_by_size, materialize_compact, skewed_join
from tallyhouse.sources.scratch import materialize, materialize_with_cleanup

_PAIR_BATCH_SIZE = 1 << 16
_LINKS_SCHEMA = "node long, root long, links long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose shingle sets have a similarity of at least `threshold`.

    Each shingle has `shingle_words` words. There are no false positives. A pair exactly at the
    threshold is missed with probability about `(1 - threshold ** band_values) ** bands` because no
    band matches, plus a few times `tolerance` due to pruning. With the defaults, this totals about
    1 in 100,000, and far less above the threshold. A lower threshold requires shorter bands. The
    remaining size settings only control how the work is partitioned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 5
    tolerance: float = 1e-6
    slice_nodes: int = 500
    slice_shingles: int = 400_000
    crowd_nodes: int = 4000

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be over 0 and at most 1")

    @property
    def signature_length(self) -> int:
        return self.bands * self.band_values

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @cached_property
    def pruner(self) -> BayesianPruner:
        return BayesianPruner.of(self.signature_length, self.threshold, self.tolerance)


def assign_similarity_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the `doc_id`, `class_id` and `n_links` of each document.

    `n_links` counts the other rows linked to the document, including exact duplicates. A class is
    a connected component of the link graph, identified by its smallest id. Words are split on
    ASCII whitespace and compared without normalization. A text shorter than one shingle links only
    to texts with the same words.

    Null texts and texts without words have no links. The output has one row per input row, and
    repeated rows count as duplicates of each other. Rows with a null id are linked like any other;
    a class containing only such rows has a null `class_id`. Other columns are ignored.
    """
    classify = partial(_classify_rows, docs, similarity, all_links=True)
    classified = materialize_with_cleanup(docs.sparkSession, classify)
    return classified.select(
        "identity.doc_id", col("leader.doc_id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the smallest id in each class (see `assign_similarity_classes`).

    Ties on id are broken by a hash of the text, then by the other columns. Link counts are not
    needed here, so near-duplicates of a heavily duplicated text are not compared pairwise.
    """
    classify = partial(_classify_rows, docs, similarity, all_links=False)
    classified = materialize_with_cleanup(docs.sparkSession, classify)
    leaders = classified.filter("identity = leader").select(
        "leader.precedence", "leader.text_hash"
    )
    metadata = docs.drop("text")
    keyed_docs = docs.select(
        struct("*").alias("row"),
        doc_sort_key().alias("precedence"),
        xxhash64("text").alias("text_hash"),
        xxhash64(struct(metadata["*"]).cast("string")).alias("tie"),
    )
    dedup_window = Window.partitionBy(*leaders.columns).orderBy("tie")
    return (
        keyed_docs.withColumn("number", row_number().over(dedup_window))
        .filter("number = 1")
        .join(leaders.distinct(), leaders.columns, "left_semi")
        .select("row.*")
    )


def _row_identity() -> Column:
    """Build a key that sorts by precedence and distinguishes rows with null or duplicate ids."""
    return struct(
        doc_sort_key().alias("precedence"),
        xxhash64("text").alias("text_hash"),
        col("doc_id").cast("long").alias("doc_id"),
    ).alias("identity")


def _classify_rows(
    docs: DataFrame, similarity: SimilarityConfig, all_links: bool
) -> DataFrame:
    """Return each row's `identity`, `n_links` and `leader` (its class representative's identity).

    If `all_links` is false, links that cannot affect class membership may not be counted.
    """
    sketch_udf = make_text_udf(
        docs.sparkSession,
        partial(_compute_sketches, similarity=similarity),
        "struct<digest: binary, size: long, signature: binary>",
    )
    sketched = docs.select(_row_identity(), sketch_udf(col("text")).alias("sketch"))
    sketches = materialize(sketched.select("identity", "sketch.*"))
    unique_sketches = (
        sketches.filter("size > 0")
        .groupBy("digest", "size", "signature")
        .agg(F.count("*").alias("copies"), F.min("identity").alias("identity"))
    )
    nodes = coalesce_by_size(unique_sketches, sketches).withColumn(
        "node", monotonically_increasing_id()
    )
    nodes = materialize(nodes)
    families = _find_candidate_families(docs, nodes, similarity)
    verified_links = materialize(
        _find_verified_links(docs, nodes, families, similarity, all_links)
    )

    members = materialize(
        verified_links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(
            connected_components(verified_links.select("node", "root")), "node", "left"
        )
        .join(nodes, "node", "right")
        .select(
            "digest",
            "identity",
            coalesce("component", "node").alias("component"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    leaders = members.groupBy("component").agg(F.min("identity").alias("leader"))
    classes = skewed_join(members, leaders, ["component"]).select(
        "digest", "leader", "n_links"
    )
    return skewed_join(sketches, classes, ["digest"], "left").select(
        "identity",
        coalesce("leader", "identity").alias("leader"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _find_candidate_families(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `family` of each `node` with at least one candidate that survives pruning."""
    band_width = similarity.band_values
    buckets = (
        xxhash64(lit(band), substring("signature", band * band_width + 1, band_width))
        for band in range(similarity.bands)
    )
    banded = nodes.select("node", explode(array(*buckets)).alias("group"))
    sizes = materialize_compact(
        banded.groupBy("group").count().filter("count > 1"), nodes
    )
    entries = skewed_join(banded, sizes, ["group"])
    edges = []
    is_oversized = col("count") > similarity.crowd_nodes
    if not sizes.filter(is_oversized).isEmpty():
        skewed_nodes = nodes.join(entries.filter(is_oversized), "node", "left_semi")
        rebucketed = _group_by_rarest_shingles(docs, skewed_nodes, similarity)
        entries = entries.filter(~is_oversized).unionByName(rebucketed.drop("root"))
        # If a bucket is still oversized, merge its nodes into one family without comparing them.
        edges.append(rebucketed.filter(is_oversized).select("node", "root"))

    candidates = (
        entries.filter(~is_oversized)
        .select(
            "node", "group", ceil(col("count") / similarity.slice_nodes).alias("slices")
        )
        .withColumn("slice", _assign_slice("slices"))
        .join(nodes.select("node", "signature"), "node")
    )
    forest = _by_tile(
        candidates,
        partial(_connect_candidates, similarity=similarity),
        "node long, root long",
    )
    families = connected_components(reduce(DataFrame.union, edges, forest)).toDF(
        "node", "family"
    )
    return families.union(families.select("family", "family").distinct())


def _group_by_rarest_shingles(
    docs: DataFrame, skewed_nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each `node` to one `group` per rare shingle (prefix filtering).

    Each row includes the group's node `count` and its smallest node, `root`.

    Two linked texts share at least a `threshold` fraction of each one's shingles, so in rarity
    order their rarest shared shingle is followed by at least that many minus one in both texts.
    No link among `skewed_nodes` is lost.
    """
    shingles = _shingles(docs.sparkSession, similarity)
    texts = _with_text(
        materialize(skewed_nodes.select("identity", "node", "size")), docs
    )
    entries = materialize(
        texts.select("node", "size", explode(shingles).alias("group"))
    )
    frequencies = entries.groupBy("group").agg(
        F.count("*").alias("count"), F.min("node").alias("root")
    )
    rarity_rank = (
        row_number().over(Window.partitionBy("node").orderBy("count", "group")) - 1
    )
    is_rare = meets_min_share(
        col("size") - rarity_rank, col("size"), similarity.exact_threshold
    )
    return materialize(
        skewed_join(entries, materialize_compact(frequencies, entries), ["group"])
        .withColumn("is_rare", is_rare)
        .filter("is_rare and count > 1")
        .select("group", "node", "count", "root")
    )


def _shingles(spark: SparkSession, similarity: SimilarityConfig) -> Column:
    """Return an expression for the distinct shingles of the `text` column."""

    def compute_shingles(column: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(
            Texts.of(column), similarity.shingle_words
        )
        return to_lists(shingles.view(np.int64), offsets)

    return make_text_udf(spark, compute_shingles, "array<long>")(col("text"))


def _with_text(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Replace each node's `identity` with its document's `text`, deduplicating repeated rows."""
    return (
        nodes.join(docs.select(_row_identity(), "text"), "identity")
        .drop("identity")
        .distinct()
    )


def _find_verified_links(
    docs: DataFrame,
    nodes: DataFrame,
    families: DataFrame,
    similarity: SimilarityConfig,
    all_links: bool,
) -> DataFrame:
    """Return rows with a `node`, a `root` it is connected to, and a partial `links` count."""
    members = materialize(
        nodes.join(families.withColumnRenamed("family", "group"), "node")
    )
    slices = _slice_count(lit(True), similarity).alias("slices")
    sizes = members.groupBy("group").agg(F.count("*").alias("count"), slices)
    with_text = _with_text(
        skewed_join(members.drop("digest", "size"), sizes, ["group"]), docs
    )
    with_text = with_text.withColumn("slice", _assign_slice("slices"))
    is_large = col("slices") > 1
    verify = partial(_verify_texts, similarity=similarity)
    if sizes.filter(is_large).isEmpty():
        return _by_tile(with_text, verify, _LINKS_SCHEMA)
    with_text = materialize_compact(with_text, docs)
    large_family_links = _verify_large_families(
        with_text.filter(is_large), similarity, all_links
    )
    return _by_tile(with_text.filter(~is_large), verify, _LINKS_SCHEMA).union(
        large_family_links
    )


def _verify_large_families(
    members: DataFrame, similarity: SimilarityConfig, all_links: bool
) -> DataFrame:
    """Compute the `_find_verified_links` rows for large families.

    Members are *settled* if they are guaranteed to link to each other or, when `all_links` is
    false, to a common root. They go into separate slices, which are numbered last and compared
    only with the slices of unsettled members.
    """
    shingles = _shingles(members.sparkSession, similarity)
    compared = consensus.compare_with_core(
        members, shingles, similarity.exact_threshold
    )
    members = consensus.with_guaranteed_links(materialize_compact(compared, members))
    guaranteed_links = members.filter(col("links") > 0).select("node", "root", "links")

    is_settled = col("excess") <= 0 if all_links else col("root").isNotNull()
    unresolved = materialize_compact(
        consensus.get_unresolved_members(members.withColumn("is_settled", is_settled))
        .select(
            "node", "group", "copies", "signature", "excess", "is_settled", "deviations"
        )
        .withColumn("size", F.size("deviations").cast("long")),
        members,
    )
    is_settled = col("is_settled")
    slices = unresolved.groupBy("group").agg(
        _slice_count(~is_settled, similarity).alias("open"),
        _slice_count(is_settled, similarity).alias("settled"),
    )
    slice_id = when(is_settled, col("open") + _assign_slice("settled")).otherwise(
        _assign_slice("open")
    )
    slices_to_compare = col("open") + when(is_settled, 0).otherwise(col("settled"))
    sliced = skewed_join(unresolved, slices, ["group"]).withColumns(
        {"slice": slice_id, "slices": slices_to_compare}
    )
    verify = partial(_verify_deviations, similarity=similarity)
    return guaranteed_links.union(
        _by_tile(sliced.drop("open", "settled", "is_settled"), verify, _LINKS_SCHEMA)
    )


def _slice_count(condition: Column, similarity: SimilarityConfig) -> Column:
    """Aggregate to the slice count for nodes matching `condition`, by node count and `size`."""
    count = count_if(condition)
    size = F.sum(when(condition, col("size")))
    return greatest(
        ceil(count / similarity.slice_nodes),
        least(ceil(size / similarity.slice_shingles), count),
    )


def _assign_slice(slices: str) -> Column:
    return pmod(xxhash64("node"), col(slices))


def _by_tile(
    members: DataFrame,
    compare: Callable[[pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Pair each `slice` with the first `slices` slices of its `group` and apply `compare`.

    `compare` receives complete tiles, each sorted by `side`: 0 when a slice is paired with itself,
    otherwise -1 or 1.
    """
    own_slice = col("slice")
    other_slice = col("other")
    tiles = (
        members.withColumn("other", explode(sequence(lit(0), col("slices") - 1)))
        .withColumn(
            "tile",
            xxhash64(
                "group", least(own_slice, other_slice), greatest(own_slice, other_slice)
            ),
        )
        .withColumn("side", signum(own_slice - other_slice).cast("byte"))
        .drop("group", "slice", "slices", "other")
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "tile"):
            yield from compare(table)

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "side")
    return sorted_tiles.mapInArrow(compare_partition, schema)


def _compute_sketches(column: pa.Array, similarity: SimilarityConfig) -> pa.StructArray:
    shingles, offsets = build_shingle_sets(Texts.of(column), similarity.shingle_words)
    digest_halves = [
        row_sums(mix64(values).view(np.int64), offsets)
        for values in (shingles, ~shingles)
    ]
    return to_structs(
        digest=_as_binary(np.column_stack(digest_halves).view(np.uint8)),
        size=np.diff(offsets),
        signature=_as_binary(
            compute_signatures(shingles, offsets, similarity.signature_length)
        ),
    )


def _as_binary(rows: np.ndarray) -> pa.Array:
    return Texts(rows.ravel(), rows.shape[1] * np.arange(len(rows) + 1)).to_arrow(
        pa.binary()
    )


def _signature_matrix(tiles: pa.Table) -> np.ndarray:
    return Texts.of(tiles["signature"]).data.reshape(len(tiles), -1)


def _pairs(tiles: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs to compare within each tile, in batches of bounded size."""
    rows = np.arange(len(tiles))
    sides = tiles["side"].to_numpy()
    tile_offsets = run_offsets(tiles["tile"].to_numpy())
    right_side_starts = np.repeat(
        tile_offsets[:-1] + row_sums(sides < 0, tile_offsets), np.diff(tile_offsets)
    )
    starts = np.where(sides == 0, rows + 1, right_side_starts)
    counts = np.where(
        sides > 0, 0, np.repeat(tile_offsets[1:], np.diff(tile_offsets)) - starts
    )
    for batch_slice in bounded_slices(counts, _PAIR_BATCH_SIZE):
        yield np.repeat(rows[batch_slice], counts[batch_slice]), concat_ranges(
            starts[batch_slice], counts[batch_slice]
        )


class _UnionFind:
    """Union-find over the nodes in a batch of tiles. Each tree is rooted at its smallest node."""

    def __init__(self, tiles: pa.Table):
        self._nodes, self._codes = np.unique(
            tiles["node"].to_numpy(), return_inverse=True
        )
        self._roots = np.arange(len(self._nodes))

    def apart(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs that are not yet connected."""
        is_disconnected = (
            self._roots[self._codes[left]] != self._roots[self._codes[right]]
        )
        return left[is_disconnected], right[is_disconnected]

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            pair_roots = self._roots[self._codes[left]], self._roots[self._codes[right]]
            np.minimum.at(self._roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
            while not np.array_equal(
                self._roots, grandparents := self._roots[self._roots]
            ):
                self._roots = grandparents
            left, right = self.apart(left, right)

    def edges(self) -> pa.RecordBatch:
        """Return the `node` and `root` of each row."""
        roots = self._roots[self._codes]
        return pa.record_batch(
            {"node": self._nodes[self._codes], "root": self._nodes[roots]}
        )


def _connect_candidates(
    tiles: pa.Table, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    signatures = _signature_matrix(tiles)
    forest = _UnionFind(tiles)
    for pairs in _pairs(tiles):
        forest.join(*similarity.pruner.survivors(signatures, *forest.apart(*pairs)))
    yield forest.edges()


def _verify_texts(
    tiles: pa.Table, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Compare full shingle sets, treating them as deviations from an empty core."""
    for batch in _iter_tile_batches(tiles, estimate_row_bytes(tiles["text"])):
        shingle_sets = _ShingleSets(
            *build_shingle_sets(Texts.of(batch["text"]), similarity.shingle_words)
        )
        excess = consensus.compute_excess(
            similarity.exact_threshold, added=shingle_sets.sizes
        )
        yield _verify_candidate_pairs(batch, shingle_sets, excess, similarity)


def _verify_deviations(
    tiles: pa.Table, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in _iter_tile_batches(
        tiles, 8 * tiles["size"].to_numpy() + similarity.signature_length
    ):
        shingle_sets = _ShingleSets(*from_lists(batch["deviations"]))
        yield _verify_candidate_pairs(
            batch, shingle_sets, batch["excess"].to_numpy(), similarity
        )


def _iter_tile_batches(tiles: pa.Table, sizes: np.ndarray) -> Iterator[pa.Table]:
    """Yield complete tiles in batches of about `BATCH_BYTES`, based on the per-row `sizes`."""
    tile_offsets = run_offsets(tiles["tile"].to_numpy())
    for batch_slice in bounded_slices(row_sums(sizes, tile_offsets), BATCH_BYTES):
        yield tiles[tile_offsets[batch_slice.start] : tile_offsets[batch_slice.stop]]


def _verify_candidate_pairs(
    tiles: pa.Table,
    shingle_sets: "_ShingleSets",
    excess: np.ndarray,
    similarity: SimilarityConfig,
) -> pa.RecordBatch:
    """Prune and then verify the pairs that cannot be accepted or rejected on `excess` alone."""
    allowance = partial(consensus.allowance, similarity.exact_threshold)
    signatures = _signature_matrix(tiles)
    forest = _UnionFind(tiles)
    copies = tiles["copies"].to_numpy()
    links = np.zeros(len(tiles), np.int64)
    max_allowance = allowance(shingle_sets.sizes)
    for left, right in _pairs(tiles):
        pair_excess = excess[left] + excess[right]
        is_unresolved = (pair_excess > 0) & (
            pair_excess <= np.minimum(max_allowance[left], max_allowance[right])
        )
        left, right = similarity.pruner.survivors(
            signatures, left[is_unresolved], right[is_unresolved]
        )
        is_link = excess[left] + excess[right] <= allowance(
            shingle_sets.common(left, right)
        )
        left, right = left[is_link], right[is_link]
        np.add.at(links, left, copies[right])
        np.add.at(links, right, copies[left])
        forest.join(left, right)
    return forest.edges().append_column("links", pa.array(links)).filter(links > 0)


class _ShingleSets:
    """Per-row shingle sets for computing exact intersection sizes."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray):
        unique_shingles, self._codes = np.unique(shingles, return_inverse=True)
        self._offsets = offsets
        self._marks = np.zeros(len(unique_shingles), bool)
        self.sizes = np.diff(offsets)

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count the shingles shared by each pair. Pairs must be sorted by `left`."""
        counts = np.empty(len(left), np.int64)
        left_offsets = run_offsets(left)
        for start, stop in zip(left_offsets[:-1], left_offsets[1:], strict=True):
            counts[start:stop] = self._in_common(left[start], right[start:stop])
        return counts

    def _in_common(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        row_codes = self._codes[self._offsets[row] : self._offsets[row + 1]]
        sizes = self.sizes[other_rows]
        self._marks[row_codes] = True
        hits = self._marks[self._codes[concat_ranges(self._offsets[other_rows], sizes)]]
        self._marks[row_codes] = False
        return np.add.reduceat(hits, lengths_to_offsets(sizes)[:-1], dtype=np.int64)
