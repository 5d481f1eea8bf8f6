"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import itertools
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from civicmill.llm.batches import (
    Texts,
    binary_array,
    lengths_to_offsets,
    iter_text_slices,
)

TOKEN_DTYPE = np.dtype("<u4")

# Yields the concatenated token ids and per-text offsets for each consecutive slice of a text column.
EncodeFn = Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]

_SLICE_BYTES = 4 << 20
_CACHE_BYTES = 24 << 20
_WORDS_PER_CALL = 256
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def default_tokenizer() -> str:
    """Return the path of the byte-level tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def make_text_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> EncodeFn:
    """Return an executor-side function that encodes texts, appending ``end_id`` but no other special tokens.

    The tokenizer file, whose size is bounded by its vocabulary, is read on the driver and broadcast, so executors
    do not need a local copy.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def encode(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        for texts in iter_text_slices(column, _SLICE_BYTES):
            ids, offsets = broadcast.value["encoder"].encode(texts)
            yield np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    return encode


class Encoder:
    """Caching tokenizer wrapper that produces the same ids as tokenizing each full text.

    A byte-level tokenizer never merges across the boundary at a word's leading whitespace, so each distinct word
    is encoded once and stored in a size-bounded cache. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str, cache_bytes: int = _CACHE_BYTES) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                tokenizer.token_to_id(byte) is not None
                for byte in pre_tokenizer.alphabet()
            )
            and not any(token.lstrip or token.rstrip for token in added_tokens)
            and all(
                token.content.isascii() and token.content.split() == [token.content]
                for token in added_tokens
            )
        )
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        unsafe_bytes = {
            *range(0x21),
            *_MULTIBYTE_SPACE_LEAD_BYTES,
            *(token.content.encode()[0] for token in added_tokens),
        }
        self._starts_word = bytes(value not in unsafe_bytes for value in range(256))
        self._cache_bytes = cache_bytes
        self._words = self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        if not (self._by_word and texts.data):
            encoded = [
                self._ids([texts.data[start:end].decode()])
                for start, end in itertools.pairwise(texts.offsets)
            ]
            return np.concatenate(encoded), lengths_to_offsets(
                np.array([len(ids) for ids in encoded])
            )

        data = np.frombuffer(texts.data, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        is_boundary[:-2] &= np.frombuffer(
            texts.data.translate(self._starts_word), bool
        )[1:]
        # A text's trailing whitespace must not be treated as the prefix of the next text's first word.
        is_boundary[texts.offsets - 1] = False
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(texts.data, boundaries).dictionary_encode()
        _, offsets, ids = self._look_up(words.dictionary).take(words.indices).buffers()
        offsets = (
            np.frombuffer(offsets, np.int32)[np.searchsorted(boundaries, texts.offsets)]
            // TOKEN_DTYPE.itemsize
        )
        return np.frombuffer(ids, TOKEN_DTYPE, offsets[-1]), offsets.astype(np.int64)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, encoding and caching any misses. ``words`` must be distinct."""
        if self._words.nbytes + self._word_ids.nbytes > self._cache_bytes:
            # Evict the newer half of the cache, since frequent words tend to be cached early.
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        input_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        if len(misses):
            cache_idx[misses] = len(self._words) + np.arange(len(misses))
            new_words = words.take(misses)
            batches = itertools.batched(
                new_words.cast(pa.string()).to_numpy(zero_copy_only=False),
                _WORDS_PER_CALL,
            )
            ids = np.concatenate([self._ids(batch) for batch in batches])
            word_offsets = lengths_to_offsets(pc.binary_length(new_words).to_numpy())
            offsets = np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), word_offsets
            )
            self._words = pa.concat_arrays([self._words, new_words])
            self._word_ids = pa.concat_arrays(
                [self._word_ids, binary_array(ids, offsets * TOKEN_DTYPE.itemsize)]
            )
        return self._word_ids.take(cache_idx)

    def _ids(self, parts: list[str] | tuple[str, ...]) -> np.ndarray:
        """Encode each part separately and return the concatenated token ids."""
        [encoding] = self._tokenizer.encode_batch_fast(
            [list(parts)], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_DTYPE)
