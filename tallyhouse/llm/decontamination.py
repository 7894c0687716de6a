"""Benchmark contamination detection in training documents using BM25 retrieval.

Benchmark items are split into parts and stored in an inverted index. Documents are split into
passages that overlap by one part length, so every leaked part falls entirely within a passage. Each
passage is a query that retrieves all parts meeting the score threshold. BM25 ignores word order, so
matching passages are then verified by n-gram overlap with the item's question and answer. Verbatim
excerpts may cover too little of any part to meet the threshold, so they are also looked up by hash.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    count,
    expr,
    inline,
    length,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.arrays import (
    bounded_slices,
    spans_to_mask,
    find,
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    find_row_indices,
    offsets_to_row_indices,
    to_lists,
    find_true_runs,
    valid_window_mask,
    window_hashes,
)
from tallyhouse.llm.block_max_wand import InvertedIndex
from tallyhouse.llm.tasks import sanitize_utf8, make_text_udf
from tallyhouse.llm.texts import Texts
from tallyhouse.sources.scratch import materialize

# Standard BM25 parameters for term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75
_MATCH_BATCH_SIZE = 1 << 18
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "score": pa.float64(),
            "question_overlap": pa.float64(),
            "answer_overlap": pa.float64(),
        }
    )
)
_LEAKS_SPARK_TYPE = from_arrow_type(_LEAKS_ARROW_TYPE).simpleString()


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding whether a benchmark item has leaked into a document.

    A passage retrieves a part if it scores at least `min_score` times the part's self-score. The
    item has leaked if n-grams of length `ngram_words` from the matching passages cover `min_overlap`
    of its question or answer, and at least `min_words` words (all words for a shorter item). It has
    also leaked if the document contains `excerpt_words` consecutive words of the item, regardless
    of overlap or score.

    Each index is limited to roughly `index_words` words, which bounds the data collected and
    broadcast. Larger benchmarks take multiple passes over the corpus and give the same result.
    """

    min_score: float = 0.45
    min_overlap: float = 0.5
    min_words: int = 8
    ngram_words: int = 4
    part_words: int = 32
    passage_words: int = 128
    index_words: int = 1_000_000
    excerpt_words: int = 13

    def __post_init__(self):
        if self.passage_words < 2 * self.part_words or self.min_score < 0.01:
            raise ValueError(
                "a passage must hold two parts, and min_score be 0.01 or more"
            )

    @property
    def stride(self) -> int:
        return self.passage_words - self.part_words


def split_questions_and_answers(benchmark: DataFrame) -> DataFrame:
    """Split each `item_id`'s `text` into a question and an answer, which is its last sentence."""
    question = regexp_extract(sanitize_utf8("text"), r"(?s)\A(.*[.?!])\s+\S", 1)
    return benchmark.select(
        "item_id",
        when(question == "", col("text")).otherwise(question).alias("question"),
        when(question != "", substr("text", length(question) + 1)).alias("answer"),
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per document and item (`item_id`, `question`, `answer`) leaked into it.

    The output has `doc_id`, `item_id`, the best retrieval `score`, and the fractions
    `question_overlap` and `answer_overlap`, which are null if that field has no words. Words are
    case-insensitive runs of letters and digits. Documents are only scanned, never shuffled.

    Null text is treated as empty, and items shorter than one n-gram cannot be detected. Duplicate
    documents each produce their own rows, duplicate items count once, and null ids are passed
    through. Other columns are ignored.
    """
    leak_dfs = (
        docs.select("doc_id", inline(leaks)) for leaks in _leak_columns(items, rules)
    )
    return reduce(DataFrame.union, leak_dfs)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a leak, leaving all columns unchanged."""
    for shard, leaks in enumerate(_leak_columns(items, rules)):
        # Materialize between passes so executors do not hold multiple indexes at once.
        docs = (materialize(docs) if shard else docs).where(F.size(leaks) == 0)
    return docs


def hash_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of case-folded alphanumeric words and each text's offset into them."""
    texts = Texts.of(
        pa.array([text.casefold() for text in column.to_pylist()], pa.string())
    )
    data = texts.data
    in_word = ((data >= ord("a")) & (data <= ord("z"))) | (
        (data >= ord("0")) & (data <= ord("9"))
    )
    multibyte_starts = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[multibyte_starts] >= 0xE0) + (data[multibyte_starts] >= 0xF0)
    unique_chars, inverse = np.unique(
        texts.leading_bytes(multibyte_starts, widths), return_inverse=True
    )
    is_alnum = np.array(
        [char.decode().isalnum() for char in unique_chars.view("S8")], bool
    )[inverse]
    in_word[concat_ranges(multibyte_starts[is_alnum], widths[is_alnum])] = True
    starts, ends = find_true_runs(in_word, texts.offsets)
    return texts.hashes(starts, ends).view(np.int64), texts.by_text(starts)


def _leak_columns(items: DataFrame, rules: LeakRules) -> Iterator[Column]:
    """Yield one column expression per index shard, listing the leaks it finds in `text`."""
    spark = items.sparkSession
    hash_words_udf = make_text_udf(
        spark, lambda texts: to_lists(*hash_words(texts)), "array<long>"
    )
    question = hash_words_udf(sanitize_utf8("question"))
    answer = hash_words_udf(sanitize_utf8("answer"))
    items = materialize(
        items.select(col("item_id").cast("long"), "question", "answer")
        .distinct()
        .select(
            "item_id",
            F.size(question).alias("question_words"),
            concat(question, answer).alias("words"),
        )
        .withColumn("item", monotonically_increasing_id())
        .withColumn("parts", ceil(F.size("words") / rules.part_words))
    ).where(F.size("words") >= rules.ngram_words)
    word_count, part_count = items.agg(F.sum(F.size("words")), F.sum("parts")).first()
    if not word_count:
        yield array().cast(_LEAKS_SPARK_TYPE)
        return

    postings = _build_bm25_postings(items, word_count, part_count)
    shard_count = -(-word_count // rules.index_words)
    postings = materialize(postings) if shard_count > 1 else postings
    for shard in range(shard_count):
        in_shard = pmod(xxhash64("item"), lit(shard_count)) == shard
        shard_items = items.where(in_shard).toArrow().sort_by("item")
        if len(shard_items):
            finder = _LeakFinder(shard_items, postings.where(in_shard).toArrow(), rules)
            finder_bc = spark.sparkContext.broadcast(finder)
            find_leaks_udf = make_text_udf(
                spark,
                lambda texts, finder_bc=finder_bc: finder_bc.value.leaks(texts),
                _LEAKS_SPARK_TYPE,
            )
            yield find_leaks_udf(sanitize_utf8("text"))


def _build_bm25_postings(
    items: DataFrame, word_count: int, part_count: int
) -> DataFrame:
    """Return one row per (`item`, `part`, `term`) with its `share` of the part's BM25 self-score."""
    part_window = Window.partitionBy("item", "part")
    term_freqs = (
        items.select(
            "item", "parts", F.size("words").alias("size"), posexplode("words")
        )
        .groupBy(
            "item", expr("pos * parts div size").alias("part"), col("col").alias("term")
        )
        .agg(count("*").alias("frequency"))
    )
    doc_freqs = term_freqs.groupBy("term").agg(count("*").alias("holders"))
    idf = log1p((part_count - col("holders") + 0.5) / (col("holders") + 0.5))
    tf = col("frequency")
    length_ratio = F.sum(tf).over(part_window) / (word_count / part_count)
    saturated_tf = tf * (_K1 + 1) / (tf + _K1 * (1 - _B + _B * length_ratio))
    share = col("weight") / F.sum("weight").over(part_window)
    return (
        term_freqs.join(doc_freqs, "term")
        .withColumn("weight", idf * saturated_tf)
        .select("item", "part", "term", share.alias("share"))
    )


class _LeakFinder:
    """Inverted index over a shard of items, plus their words for verifying candidate matches."""

    def __init__(self, items: pa.Table, postings: pa.Table, rules: LeakRules):
        self._rules = rules
        self._item_ids = items["item_id"].to_pylist()
        self._question_words = items["question_words"].to_numpy()
        self._words, self._by_item = from_lists(items["words"])
        self._first_parts = lengths_to_offsets(items["parts"].to_numpy())
        item_indices = np.searchsorted(
            items["item"].to_numpy(), postings["item"].to_numpy()
        )
        parts = self._first_parts[item_indices] + postings["part"].to_numpy()
        terms = postings["term"].to_numpy()
        shares = postings["share"].to_numpy()
        self._index = InvertedIndex(terms, parts, shares)
        order = np.argsort(parts, kind="stable")
        self._parts = parts[order]
        self._terms = terms[order]
        self._shares = shares[order]

        starts, excerpts = self._excerpts_of(self._words, self._by_item)
        pairs = np.unique(
            np.column_stack((excerpts, find_row_indices(self._by_item, starts))), axis=0
        )
        self._excerpts, self._excerpt_items = pairs.T.copy()

    def leaks(self, column: pa.Array) -> pa.Array:
        rules = self._rules
        words, text_offsets = hash_words(column)
        passage_counts = np.maximum(
            -((rules.part_words - np.diff(text_offsets)) // rules.stride), 1
        )
        passage_offsets = lengths_to_offsets(passage_counts)

        candidates = defaultdict(dict)
        queries = self._queries(words, text_offsets, passage_offsets)
        for passages, parts, scores in self._index.search(*queries, rules.min_score):
            texts = find_row_indices(passage_offsets, passages)
            items = find_row_indices(self._first_parts, parts)
            starts = (passages - passage_offsets[texts]) * rules.stride
            for text, item, start, score in zip(
                texts, items, starts, scores, strict=True
            ):
                best_scores = candidates[text, item]
                best_scores[start] = max(score, best_scores.get(start, 0))

        excerpt_matches = set()
        for text, item, start in self._quotations(words, text_offsets, passage_counts):
            excerpt_matches.add((text, item))
            if start not in (best_scores := candidates[text, item]):
                text_words = words[text_offsets[text] : text_offsets[text + 1]]
                best_scores[start] = self._score(
                    item, text_words[start : start + rules.passage_words]
                )

        leaks = [[] for _ in range(len(column))]
        for (text, item), best_scores in candidates.items():
            text_words = words[text_offsets[text] : text_offsets[text + 1]]
            if overlaps := self._verified(
                item, text_words, list(best_scores), (text, item) in excerpt_matches
            ):
                leaks[text].append(
                    (
                        self._item_ids[item],
                        round(max(best_scores.values()), 6),
                        *overlaps,
                    )
                )
        return pa.array(leaks, _LEAKS_ARROW_TYPE)

    def _queries(
        self, words: np.ndarray, text_offsets: np.ndarray, passage_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (passage, term id) pairs. Words in an overlap belong to both passages."""
        term_ids = self._index.term_numbers(words)
        positions = np.flatnonzero(term_ids >= 0)
        term_ids = term_ids[positions]
        texts = offsets_to_row_indices(np.searchsorted(positions, text_offsets))
        strides, remainders = np.divmod(
            positions - text_offsets[texts], self._rules.stride
        )
        passages = passage_offsets[texts] + strides
        in_current = passages < passage_offsets[texts + 1]
        in_previous = (remainders < self._rules.part_words) & (strides > 0)
        return (
            np.append(passages[in_current], passages[in_previous] - 1),
            np.append(term_ids[in_current], term_ids[in_previous]),
        )

    def _excerpts_of(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and hash of every window of `excerpt_words` consecutive words."""
        width = self._rules.excerpt_words
        starts = np.flatnonzero(valid_window_mask(offsets, width))
        return starts, window_hashes(words.view(np.uint64), width)[starts].view(
            np.int64
        )

    def _quotations(
        self, words: np.ndarray, text_offsets: np.ndarray, passage_counts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield (text, item, passage start) for each passage where an item's excerpt begins."""
        starts, excerpts = self._excerpts_of(words, text_offsets)
        found, first_matches = find(self._excerpts, excerpts)
        item_counts = (
            np.searchsorted(self._excerpts, excerpts[found], side="right")
            - first_matches
        )
        texts = find_row_indices(text_offsets, starts[found])
        stride = self._rules.stride
        passages = np.minimum(
            (starts[found] - text_offsets[texts]) // stride, passage_counts[texts] - 1
        )
        for batch in bounded_slices(item_counts, _MATCH_BATCH_SIZE):
            items = self._excerpt_items[
                concat_ranges(first_matches[batch], item_counts[batch])
            ]
            text, passage = np.repeat(
                [texts[batch], passages[batch]], item_counts[batch], axis=1
            )
            yield from np.unique(
                np.column_stack((text, items, passage * stride)), axis=0
            )

    def _score(self, item: int, passage: np.ndarray) -> float:
        """Return the passage's best score across the item's parts, ignoring `min_score`."""
        item_slice = slice(
            *np.searchsorted(self._parts, self._first_parts[item : item + 2])
        )
        shares = self._shares[item_slice] * np.isin(self._terms[item_slice], passage)
        return np.bincount(
            self._parts[item_slice] - self._first_parts[item], shares
        ).max()

    def _verified(
        self,
        item: int,
        text_words: np.ndarray,
        passage_starts: list[int],
        has_excerpt: bool,
    ) -> list[float | None]:
        """Return the question and answer overlaps, or `[]` if too low and no excerpt matched.

        An item may extend past a passage, so each passage is padded by the item's length.
        """
        rules = self._rules
        item_words = self._words[self._by_item[item] : self._by_item[item + 1]]
        padded_passages = (
            text_words[
                max(start - len(item_words), 0) : start
                + rules.passage_words
                + len(item_words)
            ]
            for start in passage_starts
        )
        passage_ngrams = np.concatenate(
            [self._ngrams(passage) for passage in padded_passages]
        )
        match_starts = np.flatnonzero(np.isin(self._ngrams(item_words), passage_ngrams))
        is_covered = spans_to_mask(
            match_starts, match_starts + rules.ngram_words, len(item_words)
        )
        qa_masks = np.split(is_covered, [self._question_words[item]])
        overlaps = [mask.mean() if len(mask) else None for mask in qa_masks]
        has_min_words = is_covered.sum() >= min(rules.min_words, len(item_words))
        is_leak = (
            has_min_words
            and max(overlap or 0 for overlap in overlaps) >= rules.min_overlap
        )
        return overlaps if is_leak or has_excerpt else []

    def _ngrams(self, words: np.ndarray) -> np.ndarray:
        size = self._rules.ngram_words
        return window_hashes(words.view(np.uint64), size)[
            : max(len(words) - size + 1, 0)
        ]
