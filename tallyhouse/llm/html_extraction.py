"""Extract the main text of web pages by removing content repeated across pages of the same host.

Each page is tokenized into its words plus a start and end token for each text block. The token
streams of a host are concatenated, and a suffix array finds the long token runs shared by distinct
pages. Blocks covered by those runs are boilerplate; unique runs are the page's own content.

Large hosts are partitioned into *lanes* of bounded size, each with its own suffix array. Each
distinct page is counted in exactly one lane. Every lane first emits its locally frequent runs as
candidates, then counts every candidate that could be frequent across the host. The counts are
therefore exact regardless of the number of lanes.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sqrt,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import (
    spans_to_mask,
    find,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    to_lists,
    combine_chunks,
    valid_window_mask,
    window_hashes,
)
from tallyhouse.llm.html_blocks import ContentHint, parse_page
from tallyhouse.llm.suffix_arrays import build_suffix_array
from tallyhouse.llm.tasks import sanitize_utf8, make_text_udf, flatten_list_columns
from tallyhouse.llm.texts import Texts
from tallyhouse.llm.url_filter import url_host
from tallyhouse.operators.skew import skewed_join
from tallyhouse.sources.scratch import materialize

_BLOCK_TYPE = pa.struct(
    {
        "text": pa.string(),
        "mark": pa.int8(),
        "path": pa.int64(),
        "parent": pa.int32(),
        "is_headline": pa.bool_(),
        "is_links": pa.bool_(),
        "is_paragraph": pa.bool_(),
    }
)
_CONTAINER_TYPE = pa.struct(
    {"first": pa.int32(), "stop": pa.int32(), "is_article": pa.bool_()}
)
_PAGE_TYPE = pa.struct(
    {"blocks": pa.list_(_BLOCK_TYPE), "containers": pa.list_(_CONTAINER_TYPE)}
)
_RUN_COUNTS_SCHEMA = "host string, lanes long, host_pages long, run long, pages long"
# Minimum share of a page's content words for an element to start the article, with and without a
# headline.
_SHARE_WITH_HEADLINE = 0.25
_SHARE_WITHOUT_HEADLINE = 0.6


@dataclass(frozen=True)
class BoilerplateRules:
    """Distinct-page thresholds for classifying runs of `run_tokens` tokens as boilerplate.

    A run is *shared* if it appears on at least two pages and at least a `shared_from` fraction of
    the host's pages. It is *fixed* if it appears on at least `fixed_pages` pages and at least a
    `fixed_from` fraction of the host's pages.
    """

    run_tokens: int = 6
    shared_from: float = 0.05
    fixed_from: float = 0.8
    fixed_pages: int = 5
    lane_pages: int = 200
    lane_bytes: int = 16 << 20


def extract_main_text(
    pages: DataFrame, rules: BoilerplateRules = BoilerplateRules()
) -> DataFrame:
    """Return each row's `page_id` and `url`, and the main `text` extracted from its `html`.

    Blocks mostly covered by shared runs are dropped, and unique blocks are kept. Markup resolves
    two cases that repetition alone cannot:

    - Comments, teasers and the menus of a single-page host are also unique. Blocks marked as such
      are dropped, as are blocks outside the article. The article is the element marked as one, or
      otherwise the range from the headline through the last container of unique body paragraphs.
    - Articles quote and copy each other, so a shared paragraph within the article is kept unless
      it is a fixed part of the host's pages. Exact duplicates of a page count as one page.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space
    in page order. Null or empty HTML yields empty text. Pages without a host are not compared with
    other pages. The output has one row per input row, including duplicates and null ids. Other
    columns are ignored.
    """
    pages = pages.select("page_id", "url", url_host(col("url")).alias("host"), "html")
    lanes_needed = greatest(
        count("*") / rules.lane_pages, F.sum(octet_length("html")) / rules.lane_bytes
    )
    hosts = pages.groupBy("host").agg(ceil(lanes_needed).alias("lanes"))
    parse_udf = make_text_udf(
        pages.sparkSession, _parse_pages, from_arrow_type(_PAGE_TYPE).simpleString()
    )
    parsed = pages.withColumns(
        {"page": parse_udf(sanitize_utf8("html")), "lane": xxhash64("*")}
    )
    parsed = (
        skewed_join(
            parsed.drop("html"), materialize(hosts.where("lanes > 1")), ["host"], "left"
        )
        .fillna({"lanes": 1})
        .withColumn("lane", pmod("lane", "lanes"))
    )

    def apply_per_lane(
        func: Callable, side_input: DataFrame, schema: StructType | str
    ) -> DataFrame:
        cogrouped = parsed.groupBy("host", "lane").cogroup(
            _realias_columns(side_input).groupBy("host", "lane")
        )
        return cogrouped.applyInArrow(
            lambda lane, told: func(lane, told, rules), schema
        )

    digests = parsed.groupBy("host", "lane").applyInArrow(
        _compute_page_digests, "host string, lanes long, lane long, digest long"
    )
    assigned = _assign_distinct_pages(digests)
    candidates = _replicate_to_lanes(
        _select_candidate_runs(
            apply_per_lane(_find_local_candidate_runs, assigned, _RUN_COUNTS_SCHEMA),
            rules,
        )
    )
    counts = apply_per_lane(
        _count_runs,
        assigned.join(candidates, ["host", "lanes", "lane"]),
        _RUN_COUNTS_SCHEMA,
    )
    boilerplate = _replicate_to_lanes(_select_boilerplate_runs(counts, rules))
    schema = pages.select("page_id", "url").schema.add("text", "string")
    return apply_per_lane(_extract_lane_text, boilerplate, schema)


def _parse_pages(column: pa.Array) -> pa.Array:
    return pa.array([vars(parse_page(html)) for html in column.to_pylist()], _PAGE_TYPE)


def _realias_columns(df: DataFrame) -> DataFrame:
    """Give the columns new expression IDs so Spark can distinguish them from their source's."""
    return df.toDF(*df.columns)


def _assign_distinct_pages(digests: DataFrame) -> DataFrame:
    """Return the page `digests` assigned to each lane, with the host's distinct page count."""
    lanes = (
        digests.where(col("host") != "")
        .groupBy("host", "lanes", "digest")
        .agg(F.min("lane").alias("lane"))
        .groupBy("host", "lanes", "lane")
        .agg(collect_list("digest").alias("digests"))
    )
    hosts = lanes.groupBy("host", "lanes").agg(
        F.sum(size("digests")).alias("host_pages")
    )
    return lanes.join(_replicate_to_lanes(hosts), ["host", "lanes", "lane"])


def _aggregate_host_counts(counts: DataFrame, min_share: float) -> DataFrame:
    """Sum the per-lane counts and keep runs on at least `min_share` of a host's distinct pages."""
    return (
        counts.groupBy("host", "lanes", "host_pages", "run")
        .agg(F.sum("pages").alias("pages"))
        .withColumn("share", col("pages") / col("host_pages"))
        .where(col("share") >= min_share)
    )


def _select_candidate_runs(
    local_candidates: DataFrame, rules: BoilerplateRules
) -> DataFrame:
    """Collect each host's potentially shared `runs`, at most 2 * mean page length / `shared_from`.

    A lane that did not emit a run has it on less than `shared_from / 2` of its pages, so a shared
    run must reach the other half of the threshold in the lanes that did emit it.
    """
    candidates = _aggregate_host_counts(local_candidates, rules.shared_from / 2)
    return candidates.groupBy("host", "lanes").agg(collect_list("run").alias("runs"))


def _select_boilerplate_runs(counts: DataFrame, rules: BoilerplateRules) -> DataFrame:
    """Collect each host's `shared` and `fixed` runs, at most mean page length / `shared_from`."""
    is_fixed = (col("pages") >= rules.fixed_pages) & (col("share") >= rules.fixed_from)
    return (
        _aggregate_host_counts(counts, rules.shared_from)
        .where("pages > 1")
        .groupBy("host", "lanes")
        .agg(
            collect_list("run").alias("shared"),
            collect_list(when(is_fixed, col("run"))).alias("fixed"),
        )
    )


def _replicate_to_lanes(hosts: DataFrame) -> DataFrame:
    """Replicate each host row per `lane`, exploding in two stages so no task creates every copy."""
    last_lane = col("lanes") - 1
    step = ceil(sqrt("lanes"))
    return (
        hosts.withColumn("first", explode(sequence(lit(0), step - 1)))
        .repartition("host", "first")
        .withColumn("lane", explode(sequence("first", last_lane, step)))
        .drop("first")
    )


class _TokenStreams:
    """The concatenated token streams of a lane's pages."""

    def __init__(self, lane: pa.Table):
        self.pages = combine_chunks(lane["page"])
        blocks = self.pages.field("blocks")
        self.blocks = blocks.flatten()
        self.page_blocks = lengths_to_offsets(blocks.value_lengths().to_numpy())
        texts = Texts.of(self.blocks.field("text"))
        starts, ends = texts.words()
        self.words = np.diff(texts.by_text(starts))
        self.by_block = lengths_to_offsets(self.words + 2)
        self.by_page = self.by_block[self.page_blocks]
        self.tokens = np.empty(self.by_block[-1], np.uint64)
        self.tokens[concat_ranges(self.by_block[:-1] + 1, self.words)] = texts.hashes(
            starts, ends
        )
        self.tokens[self.by_block[:-1]] = mix64(self.column("path"))
        self.tokens[self.by_block[1:] - 1] = mix64(~self.column("path"))

    def column(self, name: str) -> np.ndarray:
        return self.blocks.field(name).to_numpy(zero_copy_only=False)

    def digests(self) -> np.ndarray:
        """Return a hash of each page's token stream."""
        lengths = np.diff(self.by_page)
        positional_hashes = mix64(
            self.tokens + mix64(concat_ranges(np.zeros_like(lengths), lengths))
        )
        return row_sums(positional_hashes.view(np.int64), self.by_page)

    def of_pages(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens and page offsets of one page per digest in `digests`."""
        unique_digests, first_indices = np.unique(self.digests(), return_index=True)
        page_indices = first_indices[find(unique_digests, digests)[1]]
        lengths = np.diff(self.by_page)[page_indices]
        return self.tokens[
            concat_ranges(self.by_page[page_indices], lengths)
        ], lengths_to_offsets(lengths)

    def covered_blocks(self, width: int, *run_sets: np.ndarray) -> Iterator[np.ndarray]:
        """For each set of runs, yield a mask of the blocks with over half their words covered."""
        starts = np.flatnonzero(valid_window_mask(self.by_page, width))
        hashes = window_hashes(self.tokens, width)[starts].view(np.int64)
        for runs in run_sets:
            match_starts = starts[find(np.sort(runs), hashes)[0]]
            is_covered = spans_to_mask(
                match_starts, match_starts + width, len(self.tokens)
            )
            is_covered[self.by_block[:-1]] = is_covered[self.by_block[1:] - 1] = False
            yield 2 * row_sums(is_covered, self.by_block) > self.words


def _compute_page_digests(lane: pa.Table) -> pa.Table:
    digests = np.unique(_TokenStreams(lane).digests())
    return _prepend_labels(lane.select(["host", "lanes", "lane"]), digest=digests)


def _find_local_candidate_runs(
    lane: pa.Table, told: pa.Table, rules: BoilerplateRules
) -> pa.Table:
    """Return page counts for runs on at least `shared_from / 2` of the lane's assigned pages."""
    width = rules.run_tokens
    tokens, page_offsets = _TokenStreams(lane).of_pages(
        *flatten_list_columns(told, "digests")
    )
    suffixes = build_suffix_array(tokens, 1, width)
    suffixes = suffixes[valid_window_mask(page_offsets, width)[suffixes]]
    repeat_indices = np.arange(1, len(suffixes))
    for depth in range(width):
        repeat_indices = repeat_indices[
            tokens[suffixes[repeat_indices] + depth]
            == tokens[suffixes[repeat_indices - 1] + depth]
        ]
    intervals = np.delete(np.arange(len(suffixes) + 1), repeat_indices)

    counts = _count_pages_per_run(
        offsets_to_row_indices(intervals), suffixes, page_offsets
    )
    # A run seen on one page can only be assumed unique if the host has no other lanes.
    min_pages = 2 if lane["lanes"][0].as_py() == 1 else 1
    is_frequent = (counts >= min_pages) & (
        counts / (len(page_offsets) - 1) >= rules.shared_from / 2
    )
    frequent = np.flatnonzero(is_frequent)
    runs = window_hashes(tokens, width)[suffixes[intervals[frequent]]].view(np.int64)
    return _prepend_labels(
        told.select(["host", "lanes", "host_pages"]), run=runs, pages=counts[frequent]
    )


def _count_runs(lane: pa.Table, told: pa.Table, rules: BoilerplateRules) -> pa.Table:
    """Count the lane's assigned pages containing each host candidate run, omitting zero counts."""
    digests, runs = flatten_list_columns(told, "digests", "runs")
    tokens, page_offsets = _TokenStreams(lane).of_pages(digests)
    runs = np.sort(runs)
    starts = np.flatnonzero(valid_window_mask(page_offsets, rules.run_tokens))
    matches, run_indices = find(
        runs, window_hashes(tokens, rules.run_tokens)[starts].view(np.int64)
    )
    counts = _count_pages_per_run(run_indices, starts[matches], page_offsets)
    nonzero = np.flatnonzero(counts)
    return _prepend_labels(
        told.select(["host", "lanes", "host_pages"]),
        run=runs[nonzero],
        pages=counts[nonzero],
    )


def _count_pages_per_run(
    run_indices: np.ndarray, starts: np.ndarray, page_offsets: np.ndarray
) -> np.ndarray:
    """Count distinct pages per run, given the run index and start position of each occurrence."""
    page_count = len(page_offsets) - 1
    run_page_keys = np.sort(
        run_indices * page_count + offsets_to_row_indices(page_offsets)[starts]
    )
    return np.bincount(run_page_keys[run_offsets(run_page_keys)[:-1]] // page_count)


def _prepend_labels(labels: pa.Table, **columns: np.ndarray) -> pa.Table:
    """Build a table from `columns`, prefixing every row with the first row of `labels`."""
    repeated = labels.take(np.zeros(len(next(iter(columns.values()))), np.int64))
    return pa.table(
        {**dict(zip(repeated.column_names, repeated.columns, strict=True)), **columns}
    )


def _extract_lane_text(
    lane: pa.Table, runs: pa.Table, rules: BoilerplateRules
) -> pa.Table:
    streams = _TokenStreams(lane)
    width = rules.run_tokens
    is_shared, is_fixed = streams.covered_blocks(
        width, *flatten_list_columns(runs, "shared", "fixed")
    )
    markup = {
        name: streams.column(name) for name in _BLOCK_TYPE.names if name != "text"
    }
    columns = {
        "words": streams.words,
        "is_shared": is_shared,
        "is_fixed": is_fixed,
        **markup,
    }

    keep_mask = np.zeros(len(streams.blocks), bool)
    for page, containers in enumerate(streams.pages.field("containers").to_pylist()):
        page_slice = slice(*streams.page_blocks[page : page + 2])
        blocks = _PageBlocks(
            **{name: values[page_slice] for name, values in columns.items()}
        )
        keep_mask[page_slice] = blocks.main_text(containers)
    main_blocks = to_lists(
        streams.blocks.field("text").filter(keep_mask),
        lengths_to_offsets(keep_mask)[streams.page_blocks],
    )
    return lane.select(["page_id", "url"]).append_column(
        "text", pc.binary_join(main_blocks, " ")
    )


@dataclass(frozen=True)
class _PageBlocks:
    """Per-block features of a single page."""

    words: np.ndarray
    is_shared: np.ndarray
    is_fixed: np.ndarray
    mark: np.ndarray
    path: np.ndarray
    parent: np.ndarray
    is_headline: np.ndarray
    is_links: np.ndarray
    is_paragraph: np.ndarray

    def main_text(self, containers: list[dict]) -> np.ndarray:
        """Return a mask of the blocks that make up the main text."""
        best_hint = self.mark.max(initial=ContentHint.NONE)
        is_candidate = self.mark == best_hint
        has_article_hint = best_hint == ContentHint.ARTICLE
        if has_article_hint:
            containers = [
                container for container in containers if container["is_article"]
            ]
            is_candidate = self._if_most(is_candidate & ~self.is_fixed, is_candidate)
        else:
            is_candidate &= ~self.is_fixed & (self.is_headline | ~self.is_links)
        # A mostly shared page is a near-duplicate of another, so its shared text counts as content.
        is_content = (
            self._if_most(is_candidate & ~self.is_shared, is_candidate)
            & ~self.is_headline
        )
        is_headline = is_candidate & self.is_headline

        spans = [
            slice(container["first"], container["stop"]) for container in containers
        ]
        article_mask = is_candidate.copy()
        if has_article_hint or is_headline.any():
            article_mask &= self._around_headline(is_content, is_headline, spans)
        if not has_article_hint:
            article_mask &= self._through_body(
                is_content & article_mask, is_headline & article_mask, spans
            )
            article_mask |= is_candidate & self._further_body(
                article_mask, is_content, spans
            )
            article_mask &= is_headline | np.isin(self.path, self.path[is_content])
        return article_mask

    def _if_most(self, subset_mask: np.ndarray, full_mask: np.ndarray) -> np.ndarray:
        return (
            subset_mask
            if 2 * self.words[subset_mask].sum() >= self.words[full_mask].sum()
            else full_mask
        )

    def _around_headline(
        self, is_content: np.ndarray, is_headline: np.ndarray, spans: list[slice]
    ) -> np.ndarray:
        """Select the smallest container with enough content words and a headline, if one exists."""
        cum_words = lengths_to_offsets(self.words * is_content)
        cum_headlines = lengths_to_offsets(is_headline)
        min_words = cum_words[-1] * (
            _SHARE_WITH_HEADLINE if cum_headlines[-1] else _SHARE_WITHOUT_HEADLINE
        )
        return self._smallest(
            span
            for span in spans
            if cum_words[span.stop] - cum_words[span.start] >= min_words
            and cum_headlines[span.stop] - cum_headlines[span.start]
            >= min(cum_headlines[-1], 1)
        )

    def _through_body(
        self, is_content: np.ndarray, is_headline: np.ndarray, spans: list[slice]
    ) -> np.ndarray:
        """Select the blocks from the headline to the end of the body paragraphs' container.

        Body paragraphs are siblings, whereas each comment or teaser has its own parent element.
        """
        sibling_words = self._sibling_words(np.flatnonzero(is_content))
        if not sibling_words:
            return is_headline
        path, _ = max(sibling_words, key=sibling_words.get)
        body = np.flatnonzero(is_content & (self.path == path))
        mask = self._smallest(
            s for s in spans if s.start <= body[0] and body[-1] < s.stop
        )
        mask[(mask | is_headline).argmax() : body[0]] = True
        return mask

    def _further_body(
        self, article_mask: np.ndarray, is_content: np.ndarray, spans: list[slice]
    ) -> np.ndarray:
        """Select the blocks after `article_mask`, through the last section with more body text.

        A section is an outermost container or the blocks between two of them. Its content
        paragraphs count as body text, except for a single paragraph next to a link or in a nested
        container, which is typical of comments and teasers. Any group of sibling content blocks
        with more words than the initial article also counts as body text.
        """
        block_count = len(self.words)
        extension_mask = np.zeros(len(self.words), bool)
        extension_start = start = (
            np.flatnonzero(article_mask)[-1] + 1 if article_mask.any() else block_count
        )
        stops, depth_deltas = np.zeros((2, block_count + 1), np.int64)
        for span in spans:
            if span.start >= extension_start:
                stops[span.start] = max(stops[span.start], span.stop)
                depth_deltas[[span.start, span.stop]] += 1, -1
        is_top_level = depth_deltas.cumsum() <= 1
        article_words = self.words[article_mask].sum()
        container_starts = np.append(np.flatnonzero(stops), block_count)
        while start < block_count:
            stop = (
                stops[start]
                or container_starts[np.searchsorted(container_starts, start)]
            )
            content_blocks = start + np.flatnonzero(is_content[start:stop])
            paragraphs = content_blocks[self.is_paragraph[content_blocks]]
            has_siblings = len(self._sibling_words(paragraphs)) < len(paragraphs)
            is_plain_text = (
                is_top_level[paragraphs].any() and not self.is_links[start:stop].any()
            )
            has_more_words = (
                max(self._sibling_words(content_blocks).values(), default=0)
                > article_words
            )
            if has_siblings or is_plain_text or has_more_words:
                extension_mask[extension_start:stop], extension_start = True, stop
            start = stop
        return extension_mask

    def _sibling_words(self, blocks: np.ndarray) -> Counter:
        """Count the words in each sibling group of `blocks`, keyed by path and parent."""
        word_counts = Counter()
        for block in blocks:
            word_counts[self.path[block], self.parent[block]] += self.words[block]
        return word_counts

    def _smallest(self, spans: Iterator[slice]) -> np.ndarray:
        mask = np.zeros(len(self.words), bool)
        mask[
            min(spans, key=lambda span: span.stop - span.start, default=slice(None))
        ] = True
        return mask
