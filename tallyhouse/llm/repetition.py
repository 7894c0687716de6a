"""Quality filters based on repetition within a document."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    Groups,
    spans_to_mask,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    to_structs,
    find_true_runs,
)
from tallyhouse.llm.tasks import make_text_udf
from tallyhouse.llm.texts import Texts

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WINDOW = 3
_COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a text must meet. Shares are fractions of its non-whitespace characters."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_line_share: float = 0.2
    # Keyed by n-gram size in words. Longer repeats are less likely to occur by chance.
    max_ngram_shares: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.25, 6: 0.24, 7: 0.23, 8: 0.22, 9: 0.21, 10: 0.2}
    )

    def limits(self) -> dict[str, float]:
        """Return the maximum allowed shares, keyed by column name."""
        ngram_limits = {
            _share_column_name(size): limit
            for size, limit in sorted(self.max_ngram_shares.items())
        }
        return {"dup_line_share": self.max_line_share, **ngram_limits}


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return each document's `doc_id`, repetition metrics and filter result.

    - `n_words`: words, split on ASCII whitespace
    - `word_chars`: code points in those words
    - `n_symbols`: characters among `#*$%&|<>`
    - `n_dup_lines`: non-blank lines that duplicate an earlier line
    - `n_repeat_words`: words in repeated three-word windows, including the first occurrence
    - `dup_line_share`, `dup_<n>gram_share`: the fraction of `word_chars` in lines or n-grams that
      duplicate an earlier one; a character in overlapping n-grams counts once
    - `base_failed`: too few words, or too many repeated words
    - `kept`: not `base_failed`, and no share above its limit; a value at its limit passes

    A null or empty text gets all-zero metrics and fails. Returns one row per input row, including
    duplicates and null ids. Other columns are ignored. No shuffle is required.
    """
    metrics_df = docs.select(
        "doc_id", _metrics_column(docs.sparkSession, rules).alias("measures")
    )
    metrics = col("measures")
    return metrics_df.select(
        "doc_id",
        "measures.*",
        _fails_base_rules(metrics, rules).alias("base_failed"),
        _kept(metrics, rules).alias("kept"),
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that `measure_repetition` marks as `kept`, with all columns unchanged."""
    return docs.filter(_kept(_metrics_column(docs.sparkSession, rules), rules))


def _share_column_name(size: int) -> str:
    return f"dup_{size}gram_share"


def _metrics_column(spark: SparkSession, rules: RepetitionRules) -> Column:
    fields = [f"{name}: long" for name in _COUNT_FIELDS] + [
        f"{name}: double" for name in rules.limits()
    ]
    metrics_fn = partial(_compute_metrics, sizes=sorted(rules.max_ngram_shares))
    return make_text_udf(spark, metrics_fn, f"struct<{', '.join(fields)}>")(col("text"))


def _fails_base_rules(metrics: Column, rules: RepetitionRules) -> Column:
    n_words = metrics["n_words"]
    n_repeated = metrics["n_repeat_words"]
    return (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_word_percent * n_words
    )


def _kept(metrics: Column, rules: RepetitionRules) -> Column:
    within_limits = (metrics[name] <= limit for name, limit in rules.limits().items())
    return reduce(and_, within_limits, ~_fails_base_rules(metrics, rules))


def _compute_metrics(column: pa.Array, sizes: list[int]) -> pa.StructArray:
    texts = Texts.of(column)
    char_offsets = lengths_to_offsets(texts.starts_character() & ~texts.is_space())
    word_chars = np.diff(char_offsets[texts.offsets])
    denominator = np.maximum(word_chars, 1)

    starts, ends = find_true_runs(texts.data != ord("\n"), texts.offsets)
    line_offsets = texts.by_text(starts)
    char_counts = char_offsets[ends] - char_offsets[starts]
    line_groups = Groups(
        texts.hashes(starts, ends) + mix64(offsets_to_row_indices(line_offsets))
    )
    is_dup_line = (line_groups.least(starts) < starts) & (char_counts > 0)
    line_share = row_sums(char_counts * is_dup_line, line_offsets) / denominator

    starts, ends = texts.words()
    word_offsets = texts.by_text(starts)
    char_counts = char_offsets[ends] - char_offsets[starts]
    repeats = dict(
        _find_repeated_ngrams(
            texts.hashes(starts, ends), word_offsets, {_REPEAT_WINDOW, *sizes}
        )
    )
    window_starts, _ = repeats[_REPEAT_WINDOW]
    shares = {}
    for size in sizes:
        _, dup_starts = repeats[size]
        in_dup_ngram = spans_to_mask(dup_starts, dup_starts + size, len(starts))
        shares[_share_column_name(size)] = (
            row_sums(char_counts * in_dup_ngram, word_offsets) / denominator
        )

    return to_structs(
        n_words=np.diff(word_offsets),
        word_chars=word_chars,
        n_symbols=np.diff(texts.by_text(np.flatnonzero(_IS_SYMBOL[texts.data]))),
        n_dup_lines=row_sums(is_dup_line, line_offsets),
        n_repeat_words=row_sums(
            spans_to_mask(window_starts, window_starts + _REPEAT_WINDOW, len(starts)),
            word_offsets,
        ),
        dup_line_share=line_share,
        **shares,
    )


def _find_repeated_ngrams(
    word_hashes: np.ndarray, word_offsets: np.ndarray, sizes: set[int]
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """Yield the start positions of n-grams repeated within a text, for each size.

    Each size has two arrays: all occurrences, and all occurrences after the first.

    The rolling hash is seeded with the text index and extended one word at a time. Only a repeated
    n-gram can be the prefix of a longer repeated one, so unique n-grams are pruned as it goes.
    """
    text_indices = offsets_to_row_indices(word_offsets)
    starts = np.arange(len(word_hashes))
    text_ends = word_offsets[1:][text_indices]
    hashes = mix64(text_indices)
    for size in range(1, max(sizes) + 1):
        in_bounds = starts + size <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * GOLDEN_GAMMA + word_hashes[starts + size - 1]
        if size in sizes:
            ngram_groups = Groups(hashes)
            dup_starts = starts[ngram_groups.least(starts) < starts]
            is_repeated = ngram_groups.spread(ngram_groups.sizes > 1)
            starts = starts[is_repeated]
            hashes = hashes[is_repeated]
            yield size, (starts, dup_starts)
