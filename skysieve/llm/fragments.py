"""Cached tokenization that encodes each distinct word once instead of at every occurrence."""

import os
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from skysieve.llm.texts import (
    binary_array,
    flatten_to_bytes,
    list_array,
    sizes_to_offsets,
)

# Pre-tokenization regex for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes of text to encode per call. Larger slices have a higher share of duplicate words.
SLICE_BYTES = 2**20
# Per-worker cache limits: maximum number of entries and maximum fragment length in bytes.
MEMO_ENTRIES, _MEMO_BYTES = 600_000, 32

_BYTES = np.arange(256)
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in _BYTES])
_IS_ASCII_NON_LETTER = (_BYTES < 0x80) & ~_IS_ASCII_LETTER
# In UTF-8, all non-ASCII whitespace starts with one of these four lead bytes.
_IS_NEVER_WHITESPACE = (_BYTES > 0x20) & ~np.isin(_BYTES, (0xC2, 0xE1, 0xE2, 0xE3))

# Maps fragments to a flat array of token ids and each fragment's offset into it.
FragmentEncoder = Callable[[Sequence[bytes]], tuple[np.ndarray, np.ndarray]]


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def create_worker_cache(spark: SparkSession) -> Broadcast:
    """Broadcast an empty dict that each Python worker reuses as a local cache across tasks."""
    return spark.sparkContext.broadcast({})


def encode_texts(
    texts: pa.Array, encode_fn: FragmentEncoder, cache: dict
) -> pa.ListArray:
    """Return each text's token ids, treating null as empty. Only cache misses are encoded."""
    data, offsets = flatten_to_bytes(texts)
    boundaries = _find_safe_boundaries(data, offsets)
    dict_encoded = binary_array(data, boundaries).dictionary_encode()
    fragments = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    packed_ids = [*map(cache.get, fragments)]
    cache_misses = [idx for idx, ids in enumerate(packed_ids) if ids is None]
    # Evict the newest entries first, since the words seen earliest tend to be the most frequent.
    while cache and len(cache) + len(cache_misses) > MEMO_ENTRIES:
        cache.popitem()
    if cache_misses:
        ids, id_offsets = encode_fn(fragments[cache_misses])
        id_bytes = ids.astype(np.int32).tobytes()
        for idx, (start, end) in zip(cache_misses, pairwise((4 * id_offsets).tolist())):
            packed_ids[idx] = id_bytes[start:end]
            if len(fragments[idx]) <= _MEMO_BYTES:
                cache[fragments[idx]] = packed_ids[idx]
    sizes = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
    id_lookup = list_array(
        np.frombuffer(b"".join(packed_ids), np.int32), sizes_to_offsets(sizes)
    )
    ordered_ids = id_lookup.take(dict_encoded.indices)
    return list_array(
        ordered_ids.values,
        ordered_ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
    )


def starts_at_safe_boundary(fragment: bytes) -> bool:
    """Check if a fragment starts at a safe boundary, so no prefix can change its pre-tokens."""
    return (
        len(fragment) > 1 and fragment[0] == 0x20 and _IS_NEVER_WHITESPACE[fragment[1]]
    )


def _find_safe_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets where ``SPLIT_PATTERN`` starts a pre-token regardless of context.

    These fall before a space followed by non-whitespace, and between an ASCII letter and a
    following ASCII non-letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _IS_ASCII_LETTER[data[:-1]] & _IS_ASCII_NON_LETTER[data[1:]]
    is_boundary[:-2] |= (data[:-1] == 0x20) & _IS_NEVER_WHITESPACE[data[1:]]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
