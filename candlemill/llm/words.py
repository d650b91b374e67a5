"""Flat-array representations of the words in a text batch, avoiding per-word Python overhead."""

import itertools
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text a task processes at a time. Intermediate arrays take about 20x the input size.
SLICE_BYTES = 4 * 1024 * 1024

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Ragged(NamedTuple):
    """A ragged array with one list per text; list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def lengths(self) -> np.ndarray:
        """Return the length of each list."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def totals(self, amounts: np.ndarray) -> np.ndarray:
        """Return the per-list sum of ``amounts``, which holds one integer per value."""
        return np.diff(lengths_to_offsets(amounts)[self.offsets])

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter the values in each list by a boolean mask."""
        return self._replace(
            values=self.values[mask], offsets=lengths_to_offsets(mask)[self.offsets]
        )

    def lists(self) -> Iterator[np.ndarray]:
        """Iterate over the lists as views of ``values``."""
        return (
            self.values[start:end]
            for start, end in itertools.pairwise(self.offsets.tolist())
        )

    def to_binary(self) -> pa.Array:
        """Serialize each list to raw bytes so it can be shuffled as an opaque value."""
        byte_offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def from_binary(column: pa.Array | pa.ChunkedArray, dtype: type) -> Ragged:
    """Deserialize a column produced by ``Ragged.to_binary``."""
    lengths = pc.binary_length(column).to_numpy() // np.dtype(dtype).itemsize
    return Ragged(
        np.frombuffer(b"".join(column.to_pylist()), dtype), lengths_to_offsets(lengths)
    )


def from_lists(lists: list[list[int]], dtype: type) -> Ragged:
    """Build a ragged array from Python lists of integers."""
    values = np.fromiter(itertools.chain.from_iterable(lists), dtype)
    return Ragged(values, lengths_to_offsets(list(map(len, lists))))


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def ragged_ranges(starts: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Return a range of consecutive integers for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return Ragged(
        np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1]), offsets
    )


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, about ``target_bytes`` per slice. Texts must not be null.

    Unused Arrow memory is released to the OS after the last slice. Workers outlive their tasks
    and would otherwise hold on to it while idle.
    """
    slice_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // target_bytes
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    yield from itertools.starmap(slice, itertools.pairwise(boundaries))
    pa.default_memory_pool().release_unused()


def dictionary_encode_lists(string_lists: pa.ListArray) -> tuple[pa.Array, Ragged]:
    """Return a dictionary of the distinct strings, and each list as indices into it."""
    encoded = string_lists.flatten().dictionary_encode()
    offsets = lengths_to_offsets(string_lists.value_lengths().to_numpy())
    return encoded.dictionary, Ragged(encoded.indices.to_numpy(), offsets)


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split on ASCII whitespace and return the vocabulary and each text's word indices."""
    vocabulary, word_ids = dictionary_encode_lists(pc.ascii_split_whitespace(texts))
    empty_id = pc.index(vocabulary, "").as_py()
    return vocabulary, (
        word_ids if empty_id < 0 else word_ids.keep(word_ids.values != empty_id)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    as_bytes = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(strings))


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each complete sliding window of ``window_size`` values."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        window_hashes += hashes[offset : offset + num_windows]
        window_hashes *= _ODD_MULTIPLIER
    return window_hashes


class WordEncodingCache:
    """Encodes texts word by word, calling ``encode_words`` only for cache misses.

    ``encode_words`` returns a list of integers per word. The cache is cleared once it exceeds
    ``max_bytes``.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], list[list[int]]],
        dtype: type,
        max_bytes: int = 48 * 1024 * 1024,
    ):
        self._expand = encode_words
        self._dtype = dtype
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_string())
        self._numbers = pa.array([], pa.large_list(pa.from_numpy_dtype(dtype)))

    def __call__(self, texts: pa.Array) -> Ragged:
        vocabulary, word_ids = split_words(texts)
        cache_indices = self._learn(vocabulary.cast(pa.large_string()))
        encodings = self._numbers.take(cache_indices).take(word_ids.values)
        return Ragged(
            encodings.values.to_numpy(), encodings.offsets.to_numpy()[word_ids.offsets]
        )

    def _learn(self, vocabulary: pa.Array) -> np.ndarray:
        """Add missing words to the cache and return the cache index of every vocabulary word."""
        if self._words.nbytes + self._numbers.nbytes > self._max_bytes:
            self._words, self._numbers = self._words[:0], self._numbers[:0]
        # It is cheaper to build the hash table on the small vocabulary and probe with the large cache.
        matches = pc.index_in(self._words, value_set=vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        new_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        batches = (
            new_words[start : start + 1000] for start in range(0, len(new_words), 1000)
        )
        self._numbers = pa.concat_arrays([self._numbers, *map(self._expanded, batches)])
        self._words = pa.concat_arrays([self._words, new_words])
        return cache_indices

    def _expanded(self, words: pa.Array) -> pa.Array:
        encodings = self._expand(words.to_numpy(zero_copy_only=False).tolist())
        ragged = from_lists(encodings, self._dtype)
        return pa.LargeListArray.from_arrays(ragged.offsets, ragged.values)
