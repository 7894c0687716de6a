import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.arrays import Groups, bounded_slices, spans_to_mask, sliding_extreme
from tallyhouse.llm.tasks import rebatch_by_key
from tallyhouse.llm.texts import Texts

many = settings(max_examples=150)
small_int_lists = st.lists(st.integers(0, 9), max_size=30)


@many
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 6))))
def test_mask_covers_union_of_overlapping_spans(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    expected = {start + offset for start, length in spans for offset in range(length)}
    mask = spans_to_mask(starts, starts + lengths, 26)
    assert len(mask) == 26 and set(np.flatnonzero(mask)) == expected


@many
@given(small_int_lists, st.integers(1, 12))
def test_sliding_minimum(values, width):
    expected = [min(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert sliding_extreme(np.minimum, np.array(values), width).tolist() == expected


@many
@given(small_int_lists)
def test_slices_cover_all_rows_and_only_single_rows_exceed_limit(sizes):
    batches = [
        sizes[row_slice] for row_slice in bounded_slices(np.array(sizes, np.int64), 7)
    ]
    assert sum(batches, []) == sizes
    assert all(sum(batch) <= 7 or len(batch) == 1 for batch in batches)


@many
@given(small_int_lists)
def test_group_minimum_is_returned_for_each_row(keys):
    first_indices = Groups(np.array(keys, np.int64)).least(np.arange(len(keys)))
    assert first_indices.tolist() == [keys.index(key) for key in keys]


@many
@given(st.lists(st.none() | st.text("ab\x00é \n", max_size=40), min_size=1))
def test_words_respect_text_boundaries_and_hash_by_content(strings):
    texts = Texts.of(pa.array(["skipped", *strings], pa.string())[1:])
    starts, ends = texts.words()
    words = [(string or "").encode().split() for string in strings]
    assert np.diff(texts.by_text(starts)).tolist() == list(map(len, words))
    word_hashes = set(zip(sum(words, []), texts.hashes(starts, ends), strict=True))
    assert (
        len(word_hashes)
        == len(dict(word_hashes))
        == len({value for _, value in word_hashes})
    )


@many
@given(small_int_lists, st.integers(1, 5))
def test_rebatch_by_key_keeps_each_key_in_one_batch(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    keys_by_batch = [
        table["key"].to_pylist()
        for table in rebatch_by_key(filter(len, batches), "key")
    ]
    assert sum(keys_by_batch, []) == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in keys_by_batch) == len(set(keys))
