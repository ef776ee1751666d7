"""Encode batches of texts as token ids, tokenizing each distinct word only once."""

from __future__ import annotations

import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from planremit.llm.arrays import sizes_to_bounds, from_binary, concat_ranges, to_binary

# Each Python worker has its own cache. Tripling this limit costs 50 MB more and saves 7% CPU.
MAX_CACHED_WORDS = 500_000
_WORDS_PER_CALL = 256


def _is_word_bounded_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether this is a plain byte-level BPE whose tokens never cross word boundaries."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            all("!" <= char <= "~" for char in token.content)
            and not (token.lstrip or token.rstrip or token.single_word)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


class CachedEncoder:
    """Tokenizer wrapper with a bounded word cache. Does not add special tokens."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._by_word = _is_word_bounded_bpe(tokenizer)
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        added_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._punctuation = np.zeros(256, bool)
        self._punctuation[
            [ord(char) for char in string.punctuation if char not in added_chars]
        ] = True
        self._words = pa.array([], pa.binary())
        self._ids = np.zeros(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text's ids."""
        if not self._by_word:
            return self._tokenize(texts.to_pylist(), is_pretokenized=False)
        data, text_bounds = from_binary(texts)
        word_bounds = self._word_bounds(data, text_bounds)
        words = pc.dictionary_encode(to_binary(data, word_bounds))
        cache_indices = self._entries(words.dictionary)
        starts = self._bounds[cache_indices]
        ends = self._bounds[cache_indices + 1]
        word_indices = words.indices.to_numpy()
        sizes = (ends - starts)[word_indices]
        ids = self._ids[concat_ranges(starts[word_indices], sizes)]
        return ids, sizes_to_bounds(sizes)[np.searchsorted(word_bounds, text_bounds)]

    def _tokenize(
        self, inputs: list, is_pretokenized: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(inputs, is_pretokenized, False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return ids, sizes_to_bounds(
            np.array([len(encoding) for encoding in encodings], np.int64)
        )

    def _word_bounds(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Return byte offsets that are guaranteed token boundaries.

        Splits at a space or newline after a visible character, and at punctuation after a letter.
        """
        is_visible = data - ord("!") <= ord("~") - ord("!")
        # No character from U+00C0 to U+07FF (UTF-8 lead byte 0xC3 to 0xDF) is whitespace.
        is_visible[1:] |= data[:-1] - 0xC3 <= 0xDF - 0xC3
        is_letter = (data | 0x20) - ord("a") < 26
        is_space = (data == ord(" ")) | (data == ord("\n"))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_visible[:-1] & is_space[1:] | is_letter[
            :-1
        ] & self._punctuation.take(data[1:])
        is_boundary[text_bounds] = True
        return np.flatnonzero(is_boundary)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, adding any that are not yet cached."""
        if len(self._words) > MAX_CACHED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            num_kept = MAX_CACHED_WORDS // 2
            self._words, self._bounds = (
                self._words[:num_kept],
                self._bounds[: num_kept + 1],
            )
            self._ids = self._ids[: self._bounds[-1]]
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._add(words.take(misses))
        return cache_indices

    def _add(self, words: pa.Array) -> None:
        decoded = words.cast(pa.string()).to_pylist()
        batch_starts = range(0, len(decoded), _WORDS_PER_CALL)
        ids, _ = self._tokenize(
            [decoded[i : i + _WORDS_PER_CALL] for i in batch_starts], True
        )
        ends = np.searchsorted(
            sizes_to_bounds(self._token_bytes[ids]), from_binary(words)[1][1:]
        )
        self._words = pa.concat_arrays([self._words, words])
        self._bounds = np.concatenate([self._bounds, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])
