"""Encode texts to token ids using a Hugging Face ``tokenizers`` file."""

import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from rookmill.llm.batches import to_binary_array, flat, lengths_to_offsets

TOKEN_ID_DTYPE = "<u4"
TEXT_BYTES_PER_CALL = 4 * 2**20
CACHE_BYTES = 96 * 2**20
WORDS_PER_CALL = 500
# UTF-8 lead bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Cannot occur inside a word, because texts are split at the spaces it contains.
WORD_SEPARATOR = "<end of word>"
PROBE_TEXT = " It's  a test,\n of\tthe \n\n 12 345 cuts: ΟΔΟΣ é ́   漢字 'll (end).\nA.com,b.\n\nC.\r\nD "


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class SharedTokenizer:
    """A tokenizer for use in Spark tasks. Its fixed-size definition is broadcast to executors."""

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids, with ``eos_id`` after each text, and per-text offsets."""
        # Workers reuse broadcast values across tasks, so the encoder's cache is reused too.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        ids, offsets = worker_state["encoder"].encode(texts)
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))


class Encoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` using a word cache.

    If no token spans a word boundary, a text's ids are the concatenation of its words' ids. Each
    distinct word is then encoded once and looked up afterwards, which is several times faster.

    Falls back to whole-text encoding if word-level encoding gives different ids for ``PROBE_TEXT``.
    Texts containing an added token also use the fallback, because the library splits on added
    tokens first, which changes how adjacent whitespace is grouped.
    """

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES):
        self._cache_bytes = cache_bytes
        self._words = self._word_ids = pa.array([], pa.binary())
        self._definition = definition
        self._tokenizer = _load_tokenizer(definition)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = "|".join(re.escape(token.content) for token in added_tokens)
        normalizes_added_tokens = any(
            t.normalized for t in added_tokens if self._tokenizer.normalizer is not None
        )
        expected_ids = _encode_text(self._tokenizer, PROBE_TEXT)
        self._tokenizer.add_tokens([AddedToken(WORD_SEPARATOR, normalized=False)])
        actual_ids, _ = self._encode_by_words(pa.array([PROBE_TEXT]))
        self.by_words = (
            np.array_equal(actual_ids, expected_ids) and not normalizes_added_tokens
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        needs_fallback = np.full(len(texts), not self.by_words)
        if self._added:
            needs_fallback |= pc.match_substring_regex(texts, self._added).to_numpy(
                zero_copy_only=False
            )
        if needs_fallback.all() or not needs_fallback.any():
            return (
                self._encode_whole(texts)
                if needs_fallback.any()
                else self._encode_by_words(texts)
            )
        word_level_ids = to_binary_array(
            *self._encode_by_words(texts.filter(~needs_fallback))
        )
        fallback_ids = to_binary_array(
            *self._encode_whole(texts.filter(needs_fallback))
        )
        original_order = np.argsort(np.argsort(needs_fallback, kind="stable"))
        return flat(
            pa.concat_arrays([word_level_ids, fallback_ids]).take(original_order),
            TOKEN_ID_DTYPE,
        )

    @cached_property
    def _without_separator(self) -> Tokenizer:
        return _load_tokenizer(self._definition)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            _encode_text(self._without_separator, text) for text in texts.to_pylist()
        ]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flat(texts)
        boundaries = _find_word_boundaries(data, text_offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = flat(
            self._look_up(words.dictionary).take(words.indices), TOKEN_ID_DTYPE
        )
        return ids, word_offsets[np.searchsorted(boundaries, text_offsets)]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``words``, encoding and caching any misses.

        A full cache evicts its newer half, since frequent words tend to be cached first.
        """
        while self._words.nbytes + self._word_ids.nbytes > self._cache_bytes:
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        input_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = words.take(misses)
            self._word_ids = pa.concat_arrays(
                [self._word_ids, self._encode_each(new_words)]
            )
            self._words = pa.concat_arrays([self._words, new_words])
        return self._word_ids.take(cache_indices)

    def _encode_each(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.string()).to_pylist()
        batches = (
            texts[i : i + WORDS_PER_CALL] for i in range(0, len(texts), WORDS_PER_CALL)
        )
        ids = np.concatenate(
            [
                _encode_text(self._tokenizer, WORD_SEPARATOR.join([*batch, ""]))
                for batch in batches
            ]
        )
        separator_indices = np.flatnonzero(
            ids == self._tokenizer.token_to_id(WORD_SEPARATOR)
        )
        return to_binary_array(
            np.delete(ids, separator_indices),
            np.append(0, separator_indices - np.arange(len(separator_indices))),
        )


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, TOKEN_ID_DTYPE)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Splits before a word's leading space, on both sides of its leading newline, and before a period
    or comma that follows a lowercase ASCII letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    space_offsets = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    next_bytes = data[1:][space_offsets]
    space_offsets = space_offsets[
        (next_bytes > ord(" "))
        & ~np.isin(next_bytes, UNICODE_SPACE_LEAD_BYTES)
        & ~is_boundary[1:][space_offsets]
    ]
    is_boundary[space_offsets] = is_boundary[
        space_offsets[data[space_offsets] == ord("\n")] + 1
    ] = True
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    return np.flatnonzero(is_boundary)


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
