"""Executor-side helpers that represent a batch of texts as flat arrays of words or byte windows."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.runtime.tasks import register_module_by_value

register_module_by_value(__name__)

SLICE_BYTES = 2**21
WINDOW_BYTES = 8

# 2^64 divided by the golden ratio, the usual multiplier for hashing integers.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words in order: word ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``rows[i]``."""

    rows: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


Splitter = Callable[[pa.Array], EncodedWords]


def iter_batch_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of about ``size`` bytes for processing, keeping each text whole."""
    end_offsets = np.cumsum(byte_lengths(texts) + 1)
    split_points = np.flatnonzero(np.diff(end_offsets // size)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for nulls."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def concatenated_bytes(texts: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of ``texts``, which must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)
    return np.frombuffer(data or b"", np.uint8)[
        offsets[binary.offset] : offsets[binary.offset + len(binary)]
    ]


def to_list_array(values, lengths) -> pa.ListArray:
    """Group flat values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """Tokenize texts on ASCII whitespace, preserving case."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_non_empty = (byte_lengths(encoded.dictionary) > 0)[codes]
    return EncodedWords(
        pc.list_parent_indices(word_lists).to_numpy()[is_non_empty],
        codes[is_non_empty],
        encoded.dictionary,
    )


def folded_words(texts: pa.Array) -> EncodedWords:
    """Tokenize texts after lowercasing ASCII letters."""
    return split_words(pc.ascii_lower(texts))


def hash_words(words: EncodedWords) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[words.codes]


def hash_ngrams(
    hashes: np.ndarray, row_indices: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Hash the n-gram starting at each word, truncating n-grams at the end of their text."""
    ngram_hashes = hashes.copy()
    for offset in range(1, min(ngram_size, len(hashes))):
        np.copyto(
            ngram_hashes[:-offset],
            mix64(ngram_hashes[:-offset]) + hashes[offset:],
            where=row_indices[offset:] == row_indices[:-offset],
        )
    return ngram_hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to unsigned 64-bit values, so that every input bit affects every output bit."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * _GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(32))


def hash_to_slots(values: np.ndarray, seed: int, bits: int) -> np.ndarray:
    """Hash unsigned 64-bit values into ``2**bits`` slots. Feature groups that share a table use different seeds."""
    return (
        ((values ^ np.uint64(seed << 58)) * _GOLDEN_RATIO_64) >> np.uint64(64 - bits)
    ).view(np.int64)


def iter_byte_windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each byte's text index and the 8-byte sliding window ending at it, in chunks of bounded size.

    Each window is an unsigned integer with the last byte in the most significant position. Windows
    at the start of a text are left-padded with spaces.
    """
    lengths = byte_lengths(texts)
    data = concatenated_bytes(texts)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    for begin in range(0, len(data), SLICE_BYTES):
        end = min(begin + SLICE_BYTES, len(data))
        overlap = min(begin, WINDOW_BYTES - 1)
        padded = np.pad(data[begin - overlap : end], (WINDOW_BYTES - 1 - overlap, 0))
        windows = np.ndarray(end - begin, "<u8", padded, strides=(1,)).copy()
        for prefix_len in range(1, WINDOW_BYTES):
            positions = starts[lengths >= prefix_len] + prefix_len - 1
            positions = positions[(positions >= begin) & (positions < end)] - begin
            padding_bits = np.uint64(8 * (WINDOW_BYTES - prefix_len))
            space_padding = np.uint64(
                int.from_bytes(b" " * (WINDOW_BYTES - prefix_len))
            )
            windows[positions] = (
                windows[positions] >> padding_bits << padding_bits | space_padding
            )
        yield np.repeat(
            np.arange(len(texts), dtype=np.int32),
            ends.clip(begin, end) - starts.clip(begin, end),
        ), windows


def trailing_bytes(windows: np.ndarray, count: int) -> np.ndarray:
    """Return the last ``count`` bytes of each window."""
    return windows >> np.uint64(8 * (WINDOW_BYTES - count))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
