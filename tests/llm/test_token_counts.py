import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import jobs, tokenizing
from tallyhouse.llm.token_counts import TokenCounter, count_tokens
from tallyhouse.llm.tokenizing import Encoder, get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)

FRAGMENTS = [*"as.,' \n\t1=éß\u00a0\u0085\u2003\x1c語", "'ll", "the", "<|endoftext|>"]
tricky_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(get_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(get_tokenizer_path())


@settings(max_examples=400)
@given(tricky_texts)
def test_counter_and_encoder_match_reference_tokenizer(
    counter, encoder, library_ids, texts
):
    expected = [library_ids(text) for text in texts]
    assert counter.count(pa.array(texts)).to_pylist() == list(map(len, expected))
    assert encoder.encode(pa.array(texts), 7).to_pylist() == [
        [*token_ids, 7] for token_ids in expected
    ]


def test_handles_very_long_pre_tokens(counter, library_ids):
    texts = [
        "a" * 100_001,
        "=" * 4099,
        " " * 3000,
        "".join(filter(str.isalpha, generate_text(1, 9000))),
    ]
    assert counter.count(pa.array(texts)).to_pylist() == [
        len(library_ids(text)) for text in texts
    ]


def test_word_cache_eviction_does_not_affect_encoding(library_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
    small_cache_encoder = Encoder(get_tokenizer_path())
    for text in (generate_text(seed, 400) for seed in range(4)):
        assert small_cache_encoder.encode(pa.array([text]), 0).to_pylist() == [
            [*library_ids(text), 0]
        ]


def test_non_byte_level_tokenizer_supports_encoding_but_not_counting():
    path = get_tokenizer_path(name="word_bpe_49k.json")
    texts = EDGE_CASE_TEXTS[1:]
    tokenizer = Tokenizer.from_file(path)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts
    ]
    assert Encoder(path).encode(pa.array(texts), 0).to_pylist() == expected
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(path)


def test_handles_edge_case_rows(spark, library_ids):
    docs = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    result = count_tokens(docs, get_tokenizer_path())
    expected = [
        (doc_id, len(library_ids(text))) for doc_id, text in make_edge_case_rows()
    ]
    assert sort_rows(result.select("doc_id", "n_tokens").collect()) == sort_rows(
        expected
    )
    assert result.columns == docs.columns
    assert count_tokens(make_documents_df(spark, []), get_tokenizer_path()).isEmpty()


def test_counts_invalid_utf8_as_replacement_characters(spark, library_ids):
    # The text intentionally contains an invalid UTF-8 byte.
    docs = spark.sql("select 1L as doc_id, cast(x'61ff62' as string) as text")
    assert count_tokens(docs, get_tokenizer_path()).first().n_tokens == len(
        library_ids("a\ufffdb")
    )


def test_job_matches_reference_tokenizer_on_sample_data(
    spark, larger_sample_dir, library_ids
):
    expected = [
        (doc_id, len(text.encode()), count := len(library_ids(text)), count > 1024)
        for doc_id, text in read_stored_rows(
            larger_sample_dir, "documents", "doc_id", "text"
        )
    ]
    assert sort_rows(
        jobs.token_counts(spark, larger_sample_dir).collect()
    ) == sort_rows(expected)
