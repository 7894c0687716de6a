"""Tokenize text using a `tokenizers` file, caching the encodings of frequent words per worker."""

import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import bounded_slices, to_lists
from tallyhouse.llm.tasks import iter_batch_slices, estimate_row_bytes
from tallyhouse.llm.texts import Texts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_REMEMBERED_BYTES = 16 << 20
_SLOT_BITS = 22
_NEW_WORD_BYTES = 1 << 18


def get_tokenizer_path(folder: str | None = None, name: str = DEFAULT_TOKENIZER) -> str:
    """Return a tokenizer's path. `folder` defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_words(texts: Texts) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts at byte-level pre-token boundaries and return the words and per-text offsets.

    Splits occur before whitespace that follows a visible character, and before a comma or period
    that follows a letter. A word may still contain several pre-tokens.
    """
    data = texts.data
    is_boundary = np.zeros(len(data) + 1, bool)
    is_visible_end = (data > 0x20) & (data < 0x7F)
    is_visible_end[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_punct = (data == ord(",")) | (data == ord("."))
    is_boundary[1:-1] = (is_visible_end[:-1] & texts.is_space()[1:]) | (
        is_letter[:-1] & is_punct[1:]
    )
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Texts(data, boundaries).to_arrow(pa.string()), texts.by_text(boundaries)


def supports_wordwise_encoding(spec: dict) -> bool:
    """Return whether encoding each word from `split_words` matches encoding the full text."""
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    token_strings = pa.array([token["content"] for token in added_tokens], pa.string())
    return (
        spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not spec["model"].get("dropout")
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and len(split_words(Texts.of(token_strings))[0]) == len(token_strings)
    )


class WordCache:
    """Size-bounded cache of per-word values. Misses are computed once per distinct word in a batch.

    Each word hashes to a single slot, and lookups compare the full word to detect collisions.
    Frequent words tend to appear early, so entries are never evicted and a full cache stops growing.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], kind: pa.DataType):
        self._compute = compute
        # Free slots point to index 0, which holds the empty string as a sentinel.
        self._places = np.zeros(1 << _SLOT_BITS, np.int32)
        self._words = pa.array([""])
        self._values = pa.array(compute([""]), kind)

    def look_up(self, words: pa.StringArray) -> pa.Array:
        encoded = words.dictionary_encode()
        distinct = Texts.of(encoded.dictionary)
        slots = (
            distinct.hashes(distinct.offsets[:-1], distinct.offsets[1:])
            >> 64 - _SLOT_BITS
        )
        indices = self._places[slots]
        is_hit = np.asarray(pc.equal(self._words.take(indices), encoded.dictionary))
        misses = encoded.dictionary.filter(~is_hit)
        values = [self._values.take(indices[is_hit])]
        for batch_slice in bounded_slices(estimate_row_bytes(misses), _NEW_WORD_BYTES):
            values.append(
                pa.array(
                    self._compute(misses[batch_slice].to_pylist()), self._values.type
                )
            )

        if self._words.nbytes + self._values.nbytes + misses.nbytes < _REMEMBERED_BYTES:
            insertable = np.flatnonzero(indices[~is_hit] == 0)
            self._places[slots[~is_hit][insertable]] = len(self._words) + insertable
            self._words = pa.concat_arrays([self._words, misses])
            self._values = pa.concat_arrays([self._values, *values[1:]])
        rows = (
            np.where(is_hit, np.cumsum(is_hit), len(values[0]) + np.cumsum(~is_hit)) - 1
        )
        return pa.concat_arrays(values).take(rows[encoded.indices.to_numpy()])


class Encoder:
    """Encodes texts to the same ids as `tokenizers`, with no added special tokens, truncation or padding.

    Broadcast the encoder so each worker loads the tokenizer once and reuses its cache across tasks.
    """

    def __init__(self, path: str):
        self._json = Path(path).read_text(encoding="utf-8")
        self._by_word = supports_wordwise_encoding(json.loads(self._json))
        self.greatest_id = max(Tokenizer.from_str(self._json).get_vocab().values())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memory(self) -> WordCache:
        return WordCache(self._encode_each, pa.list_(pa.int32()))

    def _encode_each(self, strings: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Return the token ids of each text, with `end_id` appended."""
        if self._by_word:
            words, text_offsets = split_words(Texts.of(texts))
        else:
            words = Texts.of(texts).to_arrow(pa.string())
            text_offsets = np.arange(len(texts) + 1)
        ids_by_word = self._memory.look_up(words)
        token_offsets = ids_by_word.offsets.to_numpy()[text_offsets]
        ids = np.insert(ids_by_word.values.to_numpy(), token_offsets[1:], end_id)
        return to_lists(ids, token_offsets + np.arange(len(token_offsets)))

    def encode_documents(
        self, batches: Iterable[pa.RecordBatch], end_id: int
    ) -> Iterator[pa.RecordBatch]:
        """Encode batches of `doc_id` and `text` into size-bounded batches of `doc_id` and `ids`."""
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                ids = self.encode(batch["text"][batch_slice], end_id)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][batch_slice], "ids": ids}
                )
