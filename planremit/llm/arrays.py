"""Executor-side helpers that convert Arrow text batches to NumPy byte, word and hash arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20
CHUNK_ROWS = 8192

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


class TokenizedTexts(NamedTuple):
    """The words of several texts in flat arrays. Text `i` has words `bounds[i]:bounds[i + 1]`.

    `starts` and `ends` are byte offsets into `data`, the lowercased, space-padded texts.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def chunks(
    batches: Iterable[pa.RecordBatch], col_name: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by a column's byte size to keep intermediate arrays small."""
    for batch in batches:
        sizes = pc.binary_length(batch[col_name]).fill_null(0).to_numpy()
        chunk_ids = (
            np.cumsum(np.maximum(sizes, CHUNK_BYTES // CHUNK_ROWS)) // CHUNK_BYTES
        )
        for start, end in pairwise(run_bounds(chunk_ids)):
            yield batch.slice(start, end - start)
        # Workers are reused across tasks, and Arrow's pool would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert contiguous segment sizes to start offsets, followed by the final end offset."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each (start, size) pair."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the bounds of contiguous segments."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def from_binary(
    values: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return non-null string or binary values as one flat `dtype` array, plus their bounds."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    content = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return content, (offsets - offsets[0]) // content.itemsize


def to_binary(content: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a flat array and bounds; the inverse of `from_binary`."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * content.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(content))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def padded_bytes(
    texts: pa.Array, before: str, after: str
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with `before` and `after`, and return the UTF-8 bytes and their bounds."""
    texts = texts.cast(pa.string()).fill_null("")
    return from_binary(pc.binary_join_element_wise(before, texts, after, ""))


def loads(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the `dtype` value starting at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def find_word_offsets(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return `bounds`, `data`, `starts` and `ends` as in `split_words`, without hashing cost."""
    data, text_bounds = padded_bytes(texts, " ", " ")
    data = data | ((data - ord("A") < 26).view(np.uint8) << 5)
    is_whitespace = (data == ord(" ")) | (data - ord("\t") < 5)
    offsets = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    return np.searchsorted(offsets[::2], text_bounds), data, offsets[::2], offsets[1::2]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace, lowercase A-Z and hash each word to 64 bits."""
    bounds, data, starts, ends = find_word_offsets(texts)
    sizes, blocks = ends - starts, loads(data, "<u8")

    hashes = mix64(
        sizes.view(np.uint64) * GOLDEN_RATIO_64
        + (blocks[starts] & _LOW_BYTE_MASKS[sizes.clip(max=8)])
    )
    pending_indices = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        bytes_left = sizes[pending_indices] - offset
        block = (
            blocks[starts[pending_indices] + offset]
            & _LOW_BYTE_MASKS[bytes_left.clip(max=8)]
        )
        hashes[pending_indices] = mix64(hashes[pending_indices] + block)
        pending_indices = pending_indices[bytes_left > 8]
    for word_index in pending_indices:
        hashes[word_index] = xxhash.xxh3_64_intdigest(
            data[starts[word_index] : ends[word_index]]
        )
    return TokenizedTexts(hashes, bounds, data, starts, ends)


def phrase_hashes(
    words: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each `words[start:end]`, in O(1) per phrase using prefix sums."""
    prefix_sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(
        words * np.cumprod(np.full(len(words), GOLDEN_RATIO_64)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(np.full(len(words), _GOLDEN_RATIO_64_INVERSE))
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])
