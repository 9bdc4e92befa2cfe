"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every n-gram of ``ngram_size`` code points is hashed. From each sliding window of ``window`` hashes,
the minimum is selected with its position, taking the rightmost on ties. Two texts that share a
substring of ``ngram_size + window - 1`` code points are guaranteed to share a selected hash, while
matches shorter than ``ngram_size`` are ignored.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    coalesce,
    concat_ws,
    lit,
    make_valid_utf8,
    size,
    try_divide,
    zip_with,
)

from skysieve.llm.texts import (
    list_array,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    slice_batches,
    span_hashes,
)

GRAM, WINDOW = 16, 35
# Pack a hash and its position within a chunk into 64 bits, so that a plain minimum breaks ties.
_POSITION_BITS = 16
_CHUNK_SIZE = 1 << _POSITION_BITS
_NO_HASH = (1 << 64 - _POSITION_BITS) - 1


def fingerprint(
    text: Column | str, ngram_size: int = GRAM, window: int = WINDOW
) -> Column:
    """Return a struct of the selected ``hashes`` and their code point ``positions``, in text order.

    Null and empty texts have no hashes. A text shorter than ``ngram_size`` is treated as one n-gram,
    and one with fewer than ``window`` n-grams as one window. Long texts are not truncated.
    Identical texts have identical fingerprints.
    """
    if ngram_size < 1 or not 1 <= window <= _CHUNK_SIZE // 2:
        raise ValueError(
            f"need a gram of at least 1, and a window from 1 to {_CHUNK_SIZE // 2}"
        )

    @arrow_udf("hashes array<long>, positions array<int>")
    def winnow_udf(texts: pa.Array) -> pa.Array:
        batches = slice_batches(
            [pa.record_batch({"text": texts})], size=4 * _CHUNK_SIZE
        )
        return pa.concat_arrays(
            [_winnow(batch["text"], ngram_size, window) for batch in batches]
        )

    return winnow_udf(make_valid_utf8(text))


def with_fingerprints(
    documents: DataFrame, ngram_size: int = GRAM, window: int = WINDOW
) -> DataFrame:
    """Add a ``fingerprint`` column computed from each row's text, regardless of its id."""
    return documents.withColumn("fingerprint", fingerprint("text", ngram_size, window))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hashes"], right["hashes"]))
    union_size = size(array_union(left["hashes"], right["hashes"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def format_fingerprint(column: Column) -> Column:
    """Format a fingerprint as comma-separated ``<hash in hex>@<position>`` entries."""
    entries = zip_with(
        column["hashes"],
        column["positions"],
        lambda value, pos: concat_ws("@", F.hex(value), pos),
    )
    return concat_ws(",", entries)


def _winnow(texts: pa.Array, ngram_size: int, window: int) -> pa.StructArray:
    strings = texts.fill_null("").to_pylist()
    lengths = np.array([*map(len, strings)])
    code_points = np.frombuffer(
        "".join(strings).encode("utf-32-le"), "<u4"
    ) + np.uint64(1)
    ngram_counts = np.maximum(lengths - ngram_size + 1, np.minimum(lengths, 1))
    starts = concat_ranges(sizes_to_offsets(lengths)[:-1], ngram_counts)
    ends = starts + np.repeat(np.minimum(lengths, ngram_size), ngram_counts)

    # Pad short texts to one full window with a sentinel greater than any hash.
    padded_counts = np.where(ngram_counts > 0, np.maximum(ngram_counts, window), 0)
    offsets = sizes_to_offsets(padded_counts)
    hashes = np.full(offsets[-1], _NO_HASH, np.uint64)
    hashes[concat_ranges(offsets[:-1], ngram_counts)] = (
        span_hashes(code_points, starts, ends) >> _POSITION_BITS + 1
    )

    window_starts = concat_ranges(
        offsets[:-1], np.maximum(padded_counts - window + 1, 0)
    )
    min_indices = _rightmost_minima(hashes, window)[window_starts]
    min_indices = min_indices[run_starts(min_indices)]
    bounds = np.searchsorted(min_indices, offsets)
    positions = min_indices - np.repeat(offsets[:-1], np.diff(bounds))
    fields = {
        "hashes": list_array(hashes[min_indices].view(np.int64), bounds),
        "positions": list_array(positions.astype(np.int32), bounds),
    }
    return pa.record_batch(fields).to_struct_array()


def _rightmost_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the index of the rightmost minimum in each sliding window, found by span doubling."""
    min_indices = np.empty(max(len(hashes) - window + 1, 0), np.int64)
    reversed_positions = np.arange(_CHUNK_SIZE, dtype=np.uint64)[::-1]
    for start in range(0, len(min_indices), _CHUNK_SIZE - window + 1):
        chunk = hashes[start : start + _CHUNK_SIZE]
        packed_minima = chunk << _POSITION_BITS | reversed_positions[: len(chunk)]
        span = 1
        while span < window:
            step = min(span, window - span)
            packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
            span = span + step
        min_indices[start : start + len(packed_minima)] = start + (
            ~packed_minima & _CHUNK_SIZE - 1
        )
    return min_indices
