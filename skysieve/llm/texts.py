"""Executor-side helpers for processing batches of texts as flat arrays."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Approximate bytes of text a task processes at a time, regardless of Spark's batch size.
SLICE_BYTES = 2**19
# Odd multipliers of two independent rolling hashes.
FIRST_BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD1342543DE82EF95


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``size`` bytes of texts or id lists."""
    for batch in batches:
        values = batch[column]
        if pa.types.is_list(values.type):
            sizes = 4 * values.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        else:
            sizes = pc.binary_length(values).fill_null(0).to_numpy()
        for start, end in pairwise(run_bounds(sizes_to_offsets(sizes)[:-1] // size)):
            yield batch.slice(start, end - start)
        # Arrow would retain this memory, even while the worker is idle and the executor needs it.
        pa.default_memory_pool().release_unused()


def group_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group of consecutive rows with equal ``keys``. Each must fit in memory."""
    buffer, current_key = [], None
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        for start, end in pairwise(run_bounds(*columns)):
            key = [column[start] for column in columns]
            if buffer and key != current_key:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, end - start))
            current_key = key
    if buffer:
        yield pa.concat_batches(buffer)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    return np.append(np.flatnonzero(run_starts(*columns)), len(columns[0]))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each flattened element's parent list, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def flatten_to_bytes(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets.

    Each text is followed by ``terminator``. Nulls are treated as empty strings.
    """
    suffix, separator = (
        pa.scalar(value, pa.large_binary()) for value in (terminator, b"")
    )
    joined = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(b""), suffix, separator
    )
    offsets = sizes_to_offsets(pc.binary_length(joined).to_numpy())
    return np.frombuffer(joined.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_to_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values, with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def hash_all(values: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each value."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def span_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = FIRST_BASE
) -> np.ndarray:
    """Compute the polynomial rolling hash of each ``values[start:end]`` in constant time per span."""
    powers = np.cumprod(np.full(len(values), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(values), pow(base, -1, 2**64), np.uint64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


class Words:
    """The whitespace-delimited words of a batch of texts, indexed consecutively across the batch.

    ``data`` holds the texts, each followed by a line feed, and ``text_offsets`` their byte offsets.
    A word is ``data[start:end]``. Text ``i`` has ``counts[i]`` words, starting at ``offsets[i]``.
    """

    def __init__(self, texts: pa.Array, lower_ascii: bool = False):
        data, self.text_offsets = flatten_to_bytes(texts, b"\n")
        if lower_ascii:
            data = np.frombuffer(data.tobytes().lower(), np.uint8)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.data = data
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)
        self._inside = is_word_byte

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        words = binary_array(
            self.data[self._inside], sizes_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        return hash_all(encoded.dictionary.to_numpy(zero_copy_only=False))[
            encoded.indices.to_numpy()
        ]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``length``-word window within a text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return parent_indices(counts), concat_ranges(self.offsets[:-1], counts)
