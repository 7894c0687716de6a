"""Exact byte-level BPE token counts, using vectorized merges over batches of pre-tokens."""

import json
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.arrays import lengths_to_offsets, row_sums
from tallyhouse.llm.tasks import sanitize_utf8, make_text_udf
from tallyhouse.llm.texts import Texts
from tallyhouse.llm.tokenizing import WordCache, supports_wordwise_encoding, split_words

_NO_MERGE = np.iinfo(np.int32).max
_UNSUPPORTED_OPTIONS = (
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_tokens`, the token count of the full `text` under the given byte-level BPE tokenizer.

    No BOS or EOS token is added, and a special token that appears in a text counts as one token.
    This needs no shuffle and never builds a document's token id sequence.

    Null and empty texts have 0 tokens. All rows are preserved, including duplicates and null ids.
    Other columns pass through, and an existing `n_tokens` column is overwritten.
    """
    spark = docs.sparkSession
    counter = spark.sparkContext.broadcast(TokenCounter(tokenizer_path))
    count_udf = make_text_udf(spark, lambda texts: counter.value.count(texts), "long")
    return docs.withColumn("n_tokens", count_udf(sanitize_utf8("text")))


class MergeTable:
    """BPE merge rules with vectorized lookup of adjacent symbol pairs."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        pairs = np.array(
            [vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64
        )
        order = np.argsort(pairs)
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE)
        self._merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_MERGE)

    def surviving_symbols(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the length of each non-empty symbol sequence after applying all merges.

        Each iteration merges all occurrences of each sequence's lowest-ranked pair and drops the
        sequences with nothing left to merge. Ranks are recomputed only for pairs next to a merge.
        """
        counts = lengths.copy()
        active_indices = np.arange(len(lengths))
        ranks = np.empty_like(symbols)
        is_stale = np.ones(len(symbols), bool)
        while len(active_indices):
            offsets = lengths_to_offsets(lengths)
            stale_indices = np.flatnonzero(is_stale[:-1])
            ranks[stale_indices] = self._rank(
                symbols[stale_indices], symbols[stale_indices + 1]
            )
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            has_merge = min_ranks != _NO_MERGE
            keep_mask = np.repeat(has_merge, lengths)
            merge_indices = _select_non_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )

            symbols[merge_indices] = self._merged[ranks[merge_indices]]
            keep_mask[merge_indices + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[merge_indices] = is_stale[merge_indices - 1] = True
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            is_stale = is_stale[keep_mask]
            active_indices = active_indices[has_merge]
            lengths = row_sums(keep_mask, offsets)[has_merge]
            counts[active_indices] = lengths
        return counts


def _select_non_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Select every other pair, from the left, in each run of overlapping pairs such as `aaaaa`."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


class TokenCounter:
    """Counts tokens using a `tokenizers` file. The library only pre-tokenizes uncached words."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        if (
            model["type"] != "BPE"
            or not supports_wordwise_encoding(spec)
            or any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = MergeTable(model["vocab"], merges)
        alphabet = {ord(char): model["vocab"][char] for char in ByteLevel.alphabet()}
        self._symbols = np.array(
            [alphabet.get(code, 0) for code in range(max(alphabet) + 1)]
        )
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )

    @cached_property
    def _memory(self) -> WordCache:
        return WordCache(self._count_each, pa.int32())

    def _count_each(self, words: list[str]) -> np.ndarray:
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        pre_tokens = []
        word_offsets = [0]
        special_counts = []
        for word in words:
            parts = self._special.split(word)
            pre_tokens += [
                pre_token for part in parts for pre_token, _ in pre_tokenize(part)
            ]
            word_offsets.append(len(pre_tokens))
            special_counts.append(len(parts) - 1)
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-16-le"), "<u2")
        lengths = np.fromiter(map(len, pre_tokens), np.int64)
        counts = self._merges.surviving_symbols(self._symbols[code_points], lengths)
        return row_sums(counts, np.array(word_offsets)) + special_counts

    def count(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = split_words(Texts.of(texts))
        return pa.array(row_sums(self._memory.look_up(words).to_numpy(), text_offsets))
