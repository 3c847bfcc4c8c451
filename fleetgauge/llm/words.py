"""Split batches of texts into words, hash the words, and cache expensive per-word computations."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetgauge.llm.batches import (
    to_binary_array,
    byte_lengths,
    chunk_by_size,
    sliding_uint64,
    flatten_bytes,
    lengths_to_offsets,
    ranges,
)

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
NOT_ALPHABETIC = bytes(code for code in range(128) if not chr(code).isalpha())

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function that diffuses each input bit across the output."""
    for multiplier in _MULTIPLIERS:
        values = values * multiplier
        values ^= values >> np.uint64(32)
    return values


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return an order-sensitive hash of each window of ``ngram_size`` consecutive hashes."""
    ngram_count = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:ngram_count].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += hashes[offset : offset + ngram_count]
    return ngram_hashes


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts. Text ``t`` contains the words at indices ``firsts[t]:firsts[t + 1]``."""

    data: np.ndarray
    text_offsets: np.ndarray
    is_word_byte: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes, lower: bool = True) -> "Words":
        """Split texts into non-empty words on any byte in ``separators``. ``lower`` only lowercases A to Z."""
        data, offsets = flatten_bytes(texts)
        content = data.tobytes().lower() if lower else data.tobytes()
        is_word_byte = np.frombuffer(
            content.translate(bytes(code not in separators for code in range(256))),
            bool,
        )
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            np.frombuffer(content, np.uint8),
            offsets,
            is_word_byte,
            starts,
            ends,
            np.searchsorted(starts, offsets),
        )

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary_array(
            self.data[self.is_word_byte], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        chunks = sliding_uint64(self.data)
        lengths = self.ends - self.starts

        def hash_chunks(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            bytes_left = bytes_left.astype(np.uint64)
            return mix64(
                (chunks[starts] << (64 - 8 * np.minimum(bytes_left, 8)))
                + bytes_left * GOLDEN_GAMMA
            )

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunk_counts)
        offsets = 8 * ranges(1, extra_chunk_counts)
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(
                self.starts[word_indices] + offsets, lengths[word_indices] - offsets
            ),
        )
        return hashes

    def text_numbers(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.firsts, word_indices, "right") - 1

    def begin_runs(self, word_indices: np.ndarray, ngram_size: int) -> np.ndarray:
        """Return whether the n-gram starting at each given word fits within that word's text."""
        return (
            word_indices + ngram_size
            <= self.firsts[self.text_numbers(word_indices) + 1]
        )


class WordCache:
    """Size-bounded cache of one function's per-word results, backed by Arrow arrays.

    A broadcast cache is shared by all tasks on a Python worker. It does not store the function, which avoids a
    reference cycle so its owner is freed with the broadcast. When full, it evicts all but the current batch's words.
    """

    def __init__(self, value_type: pa.DataType, max_bytes: int = 32 * 2**20) -> None:
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._values = pa.array([], value_type)

    def look_up(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words' values and each word's index into them, calling ``compute`` on cache misses."""
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary
        cache_indices = np.full(len(distinct_words), -1)
        matches = pc.index_in(self._words, value_set=distinct_words)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()

        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        computed = (
            compute(misses[chunk])
            for chunk in chunk_by_size(byte_lengths(misses), 2**16)
        )
        self._values = pa.concat_arrays([self._values, *computed])
        self._words = pa.concat_arrays([self._words, misses])

        values = self._values.take(cache_indices)
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            self._words, self._values = distinct_words, values
        # Release the old buffers left by concatenation, which Arrow's memory pool would otherwise retain.
        pa.default_memory_pool().release_unused()
        return values, encoded.indices.to_numpy()

    def joined(
        self,
        words: pa.Array,
        word_offsets: np.ndarray,
        compute: Callable[[pa.Array], pa.Array],
    ) -> pa.ListArray:
        """Look up each word's list value and concatenate the lists for each text."""
        values, indices = self.look_up(words, compute)
        lists = values.take(indices)
        return pa.ListArray.from_arrays(lists.offsets.take(word_offsets), lists.values)
