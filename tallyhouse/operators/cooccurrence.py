"""Exact item co-occurrence counts, without exploding each basket into one row per pair.

Each pair is counted under its less frequent item, the anchor. For each of its items, a basket
emits one list of the more frequent items, the partners. The lists are shuffled by anchor, and each
task outputs only partners that can still reach the support threshold. A very frequent item has
few such partners, so its lists are short.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.measures import ceil_div, meets_min_share
from tallyhouse.operators.ordered import accumulate, row_number
from tallyhouse.operators.skew import (
    HotGroups,
    get_hot_group_threshold,
    salted_join,
    skewed_join,
    num_partitions_for_fanout,
)
from tallyhouse.sources.scratch import materialize, materialize_all

# Approximate upper bound on the number of basket items stored in a single row.
LIST_WIDTH = 1024
PAIR = ["item_a", "item_b"]
# The high bits of a code store the item's basket count, capped at `_MAX_ENCODED_BASKETS`.
_SERIAL_BITS = 53
_MAX_ENCODED_BASKETS = (1 << 63 - _SERIAL_BITS) - 1


@dataclass(frozen=True)
class Baskets:
    """Baskets of distinct items, encoded and materialized for cheap repeated reads."""

    items: DataFrame
    """Each `item`, its `baskets` count, and an integer `code` that increases with frequency."""
    narrow: DataFrame
    """One row per `basket` of up to `width` items, with its sorted `codes`."""
    wide: DataFrame
    """Baskets of more than `width` items, as one row per `basket` and `code`."""
    width: int

    @classmethod
    def of(cls, df: DataFrame, width: int = LIST_WIDTH) -> "Baskets":
        """Build baskets from a two-column (basket, item) DataFrame, ignoring duplicate rows."""
        df = materialize(df.toDF("basket", "item").distinct())
        item_counts_df = df.groupBy("item").agg(F.count("*").alias("baskets"))
        frequency_bits = shiftleft(
            least("baskets", lit(_MAX_ENCODED_BASKETS)), _SERIAL_BITS
        )
        code = frequency_bits + monotonically_increasing_id()
        items_df, oversized_df = materialize_all(
            item_counts_df.orderBy("baskets", "item").withColumn("code", code),
            df.groupBy("basket").count().filter(col("count") > width),
        )
        encoded_df = materialize(
            skewed_join(
                skewed_join(df, items_df, ["item"]), oversized_df, ["basket"], "left"
            )
            .groupBy("basket", when(isnotnull("count"), col("code")).alias("lone_code"))
            .agg(sort_array(collect_list("code")).alias("codes"))
        )
        return cls(
            items=items_df,
            narrow=encoded_df.filter("lone_code is null").select("basket", "codes"),
            wide=encoded_df.filter("lone_code is not null").selectExpr(
                "basket", "lone_code as code"
            ),
            width=width,
        )

    def count(self) -> int:
        return (
            self.narrow.select("basket")
            .union(self.wide.select("basket").distinct())
            .count()
        )

    def pairs(
        self, min_support: int | Column, min_jaccard: Fraction = Fraction(0)
    ) -> DataFrame:
        """Return every pair `item_a` < `item_b` that co-occurs in at least `min_support` baskets.

        Pairs must also have a Jaccard similarity of at least `min_jaccard`. `shared` counts the
        baskets with both items, and `baskets_a` and `baskets_b` count those with each item.
        `min_support` may reference the less frequent item's `baskets` column.
        """
        pairs_df = self.coded_pairs(lit(min_support), min_jaccard)
        for side in ("anchor", "partner"):
            lookup_df = self.items.select("code", struct("item", "baskets"))
            pairs_df = skewed_join(
                pairs_df, lookup_df.toDF(side, f"{side}_item"), [side]
            )
        a = least("anchor_item", "partner_item")
        b = greatest("anchor_item", "partner_item")
        union_size = a["baskets"] + b["baskets"] - col("shared")
        return (
            pairs_df.filter(meets_min_share(col("shared"), union_size, min_jaccard))
            .select(a["item"], b["item"], "shared", a["baskets"], b["baskets"])
            .toDF(*PAIR, "shared", "baskets_a", "baskets_b")
        )

    def coded_pairs(
        self, min_support: Column, min_jaccard: Fraction = Fraction(0)
    ) -> DataFrame:
        """Materialize the code pairs `anchor` < `partner` with `shared` of at least `min_support`.

        `min_support` must be at least 1 and may reference the anchor's `baskets` column. Pairs
        whose encoded basket counts rule out `min_jaccard` are pruned: a qualifying pair shares at
        least `min_jaccard / (1 + min_jaccard)` of the sum of its items' basket counts, of which
        the anchor's is the smaller.
        """
        min_share = min_jaccard / (1 + min_jaccard)
        support_bound = ceil_div(
            2 * col("baskets") * min_share.numerator, min_share.denominator
        )
        min_support = (
            greatest(min_support, support_bound).cast("bigint").alias("needed")
        )
        anchors_df = self.items.select(
            col("code").alias("anchor"), "baskets", min_support
        )
        lists_df = explode_with_suffix(self.narrow, "codes", "anchor")
        lists_df = lists_df.withColumn("is_whole", lit(True))
        if self.wide.isEmpty():
            counts_df = _count_cooccurrences(lists_df, anchors_df, min_share)
        else:
            deferred_df, wide_lists_df = self._split_wide(anchors_df)
            counts_df = _count_cooccurrences(
                lists_df.unionByName(wide_lists_df), anchors_df, min_share
            )
            counts_df = self._add_held_back(counts_df, deferred_df)
        return materialize(counts_df.filter("shared >= needed").drop("needed"))

    def _split_wide(self, anchors_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each anchor's deferred wide baskets and its partner lists from the remaining ones.

        Prefix filtering avoids quadratic cost on very large baskets. An anchor can defer its
        `needed - 1` widest baskets, since any qualifying partner must also occur in another one.
        """
        sizes_df = materialize(
            self.wide.groupBy("basket").agg(F.count("*").alias("size"))
        )
        entries_df = skewed_join(
            self.wide.toDF("basket", "anchor"), sizes_df, ["basket"]
        )
        ranked_df = materialize(
            accumulate(
                skewed_join(entries_df, anchors_df, ["anchor"]),
                HotGroups.find(entries_df, ["anchor"]),
                [-col("size"), "basket"],
                rank=row_number(),
            )
        )
        num_buckets = ceil_div(col("size"), self.width)
        bucket = pmod(xxhash64("anchor"), num_buckets).alias("strip")
        buckets_df = entries_df.groupBy("basket", bucket).agg(
            collect_list("anchor").alias("codes")
        )
        partner_codes = F.filter("codes", lambda code: code > col("anchor")).alias(
            "codes"
        )
        lists_df = (
            ranked_df.filter("rank >= needed")
            .repartition(num_partitions_for_fanout(ranked_df), "basket", "anchor")
            .withColumn("strip", explode(sequence(lit(0), num_buckets - 1)))
            .join(buckets_df, ["basket", "strip"])
            .select("basket", "anchor", partner_codes, lit(False).alias("is_whole"))
        )
        return ranked_df.filter("rank < needed").select("anchor", "basket"), lists_df

    def _add_held_back(self, counts_df: DataFrame, deferred_df: DataFrame) -> DataFrame:
        """Add each candidate pair's co-occurrences in its anchor's deferred baskets."""
        deferred_counts_df = deferred_df.groupBy("anchor").agg(
            F.count("*").alias("held")
        )
        candidates_df = skewed_join(
            materialize(counts_df), deferred_counts_df, ["anchor"], "left"
        )
        counts_df = materialize(
            candidates_df.filter("shared + nvl(held, 0) >= needed").drop("held")
        )
        probes_df = materialize(
            salted_join(counts_df, deferred_df, "anchor", spread_by="partner")
        )
        basket_items_df = self.wide.selectExpr("basket", "code as partner")
        matched_df = skewed_join(
            probes_df, basket_items_df, ["basket", "partner"], "left_semi"
        )
        return (
            counts_df.unionByName(
                matched_df.withColumn("shared", lit(1)).drop("basket")
            )
            .groupBy("anchor", "partner", "needed")
            .agg(F.sum("shared").alias("shared"))
        )


def explode_with_suffix(df: DataFrame, array_col: str, element_col: str) -> DataFrame:
    """Explode `array_col` into `element_col`, keeping only the subsequent elements in the array."""
    return (
        df.select("*", posexplode(array_col).alias("_place", element_col))
        .withColumn(array_col, F.slice(array_col, col("_place") + 2, size(array_col)))
        .drop("_place")
    )


def _count_cooccurrences(
    lists_df: DataFrame, anchors_df: DataFrame, min_share: Fraction
) -> DataFrame:
    """Count each partner's occurrences in an anchor's lists, exactly if it can reach `needed`.

    Arrow batches are counted independently. A batch prunes a partner only if it would miss the
    threshold even by occurring in all of the anchor's baskets not fully seen by that batch. An
    anchor's rows can therefore be split anywhere, and hot anchors are salted across several tasks.
    A pair's count must also reach `min_share` of the sum of its items' basket counts.
    """
    numerator = min_share.numerator
    denominator = min_share.denominator

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, first_idx, anchor_idx = np.unique(
                batch["anchor"], return_index=True, return_inverse=True
            )
            min_support, basket_counts = (
                np.asarray(batch[name])[first_idx] for name in ("needed", "baskets")
            )
            unseen_counts = basket_counts - np.bincount(anchor_idx, batch["is_whole"])
            partners = batch["codes"].flatten().dictionary_encode()
            num_partners = max(len(partners.dictionary), 1)
            pair_ids = (
                np.repeat(anchor_idx * num_partners, batch["codes"].value_lengths())
                + partners.indices
            )
            pair_ids, support = np.unique(pair_ids, return_counts=True)
            is_candidate = (
                support >= (min_support - unseen_counts)[pair_ids // num_partners]
            )
            anchor, partner = np.divmod(pair_ids[is_candidate], num_partners)
            partner = np.asarray(partners.dictionary)[partner]
            support = support[is_candidate]
            combined_counts = basket_counts[anchor] + (partner >> _SERIAL_BITS)
            min_support = np.maximum(
                min_support[anchor], -(-combined_counts * numerator // denominator)
            )
            yield pa.record_batch(
                {
                    "anchor": codes[anchor],
                    "partner": partner,
                    "needed": min_support,
                    "shared": support,
                }
            ).filter(support + unseen_counts[anchor] >= min_support)

    num_salts = ceil_div(col("baskets"), get_hot_group_threshold(lists_df.sparkSession))
    salt = pmod(xxhash64("basket"), num_salts)
    return (
        skewed_join(lists_df, anchors_df, ["anchor"])
        .select("anchor", salt.alias("lane"), "baskets", "needed", "is_whole", "codes")
        .repartition(num_partitions_for_fanout(lists_df), "anchor", "lane")
        .sortWithinPartitions("anchor")
        .drop("lane")
        .mapInArrow(
            count_pairs, "anchor bigint, partner bigint, needed bigint, shared bigint"
        )
        .groupBy("anchor", "partner", "needed")
        .agg(F.sum("shared").alias("shared"))
    )
