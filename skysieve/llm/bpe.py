"""Byte-level byte-pair encoding (BPE) and decoding with a two-tier lookup.

Pre-tokens that map to a single token are resolved by a minimal perfect hash of the vocabulary.
The rest are merged from their bytes using a linked list and a heap of candidate merges.
"""

import base64
from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skysieve.llm.fragments import (
    SLICE_BYTES,
    SPLIT_PATTERN,
    encode_texts,
    create_worker_cache,
)
from skysieve.llm.perfect_hash import build_displacements, lookup_slots
from skysieve.llm.texts import list_array, sizes_to_offsets, slice_batches


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a tiktoken-format vocabulary with one Base64 token and its rank per line."""
    with open(path, "rb") as vocab_file:
        entries = filter(None, map(bytes.split, vocab_file))
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Tokenize each row and return its ``doc_id`` and token ``ids``, without special tokens.

    Rows are independent, so null and duplicate document ids pass through. Null and empty texts
    yield no tokens. An n-byte pre-token takes O(n log n) time, so no length limit is needed.
    Merges of equal rank are applied leftmost first. Other columns are ignored.
    """
    tokens = list(ranks)
    displacements = build_displacements(tokens)
    by_slot = [
        entry
        for _, entry in sorted(zip(lookup_slots(tokens, displacements), ranks.items()))
    ]
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast((displacements, by_slot))
    cache = create_worker_cache(docs.sparkSession)

    def encode_batches(batches):
        encoder = _Encoder(*vocab_broadcast.value)
        for batch in slice_batches(batches, size=SLICE_BYTES):
            ids = encode_texts(batch["text"], encoder.encode, cache.value)
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    input_df = docs.select(col("doc_id").cast("long"), "text")
    return input_df.mapInArrow(encode_batches, "doc_id long, ids array<int>")


def decode(encoded_df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode each row and return its ``doc_id``, ``ids`` and ``decoded`` bytes.

    ``decoded`` is binary because a token sequence may end mid-character. It is null if ``ids`` is
    null or contains a null or out-of-vocabulary id. Other columns are ignored.
    """
    tokens = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    vocab_broadcast = encoded_df.sparkSession.sparkContext.broadcast(tokens)

    def decode_batches(batches):
        vocab = pa.array(vocab_broadcast.value, pa.binary())
        for batch in slice_batches(batches, "ids"):
            ids = batch["ids"].flatten()
            sizes = batch["ids"].value_lengths().fill_null(0)
            in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(vocab)))
            parts = list_array(
                vocab.take(pc.if_else(in_range, ids, None)), sizes_to_offsets(sizes)
            )
            decoded = pc.if_else(
                batch["ids"].is_valid(), pc.binary_join(parts, b""), None
            )
            yield batch.append_column("decoded", decoded)

    input_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").cast("array<int>")
    )
    return input_df.mapInArrow(
        decode_batches, "doc_id long, ids array<int>, decoded binary"
    )


class _Encoder:
    def __init__(self, displacements: np.ndarray, by_slot: list[tuple[bytes, int]]):
        self._displacements = displacements
        self._by_slot = by_slot
        self._ranks = dict(by_slot)
        self._split = regex.compile(SPLIT_PATTERN).findall

    def encode(self, fragments: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each fragment's offset into it."""
        by_fragment = [*map(self._pre_tokens, fragments)]
        pre_tokens = [*chain.from_iterable(by_fragment)]
        slots = lookup_slots(pre_tokens, self._displacements).tolist()
        entries = (self._by_slot[slot] for slot in slots)
        ids = [
            (rank,) if token == pre_token else merge_bytes(pre_token, self._ranks)
            for pre_token, (token, rank) in zip(pre_tokens, entries)
        ]
        offsets = sizes_to_offsets([*map(len, ids)])[
            sizes_to_offsets([*map(len, by_fragment)])
        ]
        return np.fromiter(chain.from_iterable(ids), np.int32), offsets

    def _pre_tokens(self, fragment: bytes) -> Sequence[bytes]:
        parts = self._split(fragment.decode(errors="surrogateescape"))
        if len(parts) == 1:
            return (fragment,)
        return [part.encode(errors="surrogateescape") for part in parts]


def merge_bytes(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges, lowest rank first, until none remain, and return the token ids.

    Symbols form a doubly linked list indexed by start offset. A heap entry is stale if its two
    symbols no longer span exactly its byte range.
    """
    n, get_rank = len(data), ranks.get
    next_start = [*range(1, n + 2), 0]
    prev_start = [*range(-1, n)]
    tombstone = n + 1
    heap = [
        (rank, start, start + 2)
        for start in range(n - 1)
        if (rank := get_rank(data[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, tombstone, start
        if start and (rank := get_rank(data[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if end < n and (rank := get_rank(data[start : next_start[end]])) is not None:
            heappush(heap, (rank, start, next_start[end]))
    ids, start = [], 0
    while start < n:
        ids.append(ranks[data[start : (start := next_start[start])]])
    return ids
