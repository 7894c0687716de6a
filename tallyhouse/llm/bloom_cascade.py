"""Exact set membership as a column expression: a Bloom filter cascade (Larisch et al., 2017).

The first level encodes the member keys. Each subsequent level encodes the false positives of the
previous one, so levels alternate between members and non-members until no false positives remain.
The cascade is exact over the universe of keys it was built for.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_get,
    col,
    explode,
    expr,
    forall,
    lit,
    pmod,
    shiftright,
    split,
    xxhash64,
)

from tallyhouse.sources.scratch import materialize

# Levels are embedded in the query plan, so cap each at 64 MB (tens of millions of keys).
MAX_LEVEL_BITS = 1 << 29
_ERROR_RATE = 1 / 16


def _bits(key: Column, level: int, hash_count: int, words: int) -> list[Column]:
    seeds = (lit(f"{level}/{i}") for i in range(hash_count))
    return [pmod(xxhash64(seed, key), lit(64 * words)) for seed in seeds]


@dataclass(frozen=True)
class BloomFilter:
    level: int
    hash_count: int
    words: tuple[int, ...]

    @classmethod
    def of(
        cls, keys: DataFrame, count: int, error_rate: float, level: int
    ) -> "BloomFilter":
        """Build a filter for `count` keys on the executors, collecting only the non-zero words."""
        hash_count = math.ceil(-math.log2(error_rate))
        num_words = math.ceil(count * hash_count / math.log(2) / 64)
        if 64 * num_words > MAX_LEVEL_BITS:
            raise ValueError(
                f"{count} keys need a filter of more than {MAX_LEVEL_BITS} bits"
            )
        bit = explode(array(*_bits(col("key"), level, hash_count, num_words)))
        nonzero_words = dict(
            keys.select(bit.alias("bit"))
            .groupBy(shiftright("bit", 6))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
            .collect()
        )
        return cls(
            level, hash_count, tuple(nonzero_words.get(i, 0) for i in range(num_words))
        )

    def may_contain(self, key: Column) -> Column:
        # A string sends all words to the JVM in one call; the optimizer constant-folds the array.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<long>")
        bits = _bits(key, self.level, self.hash_count, len(self.words))
        return forall(
            array(*bits),
            lambda bit: bit_get(words[shiftright(bit, 6).cast("int")], bit % 64) == 1,
        )


@dataclass(frozen=True)
class Cascade:
    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, members: DataFrame, universe: DataFrame) -> "Cascade":
        """Build a cascade that identifies `members` within `universe`. Both need a `key` column.

        The universe may contain duplicates and is never shuffled. The first level is sized to yield
        fewer false positives than there are members, so the cascade grows linearly with the member
        count and only logarithmically with the universe.
        """
        included = materialize(members.select("key").distinct())
        count, levels = included.count(), []
        error_rate = _ERROR_RATE * count / max(universe.count(), count, 1)
        excluded = universe.select("key")
        while count:
            level = BloomFilter.of(included, count, error_rate, len(levels))
            levels.append(level)
            matches = excluded.filter(level.may_contain(col("key")))
            false_positives = (
                matches.distinct().subtract(included) if level.level == 0 else matches
            )
            included, excluded = materialize(false_positives), included
            count, error_rate = included.count(), _ERROR_RATE
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test membership of a key from the universe. Each level corrects the previous one."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.may_contain(key) & ~is_member
        return is_member
