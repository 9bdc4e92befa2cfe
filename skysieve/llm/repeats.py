"""Substring deduplication: remove long repeated passages, detected with fixed-block anchors.

Each text is split into non-overlapping blocks of half a window, so every window contains a whole
block. If the window occurs elsewhere, so does that block, though not necessarily block-aligned.

1. Index the blocks and probe the index with the rolling hash at every word. An occurrence of a
   block that is found at least twice is a hit.
2. Extend each hit left and right to all windows that contain it. Matching extensions are grouped
   by hash, so a passage with many copies takes linear work and no pairwise comparisons.
3. Merge the confirmed windows into maximal repeats.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct

from skysieve.llm.parcels import (
    PAYLOAD_SCHEMA,
    shuffle_payloads,
    decode_payloads,
    encode_payloads,
)
from skysieve.llm.texts import (
    SECOND_BASE,
    Words,
    binary_array,
    list_array,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_bounds,
    run_starts,
    slice_batches,
    span_hashes,
)
from skysieve.storage import ScratchSpace, checkpoint

# Approximate bytes of input text per hash bucket. A task holds one bucket in memory.
BUCKET_BYTES = 2**23
# Bytes of input text whose records are encoded into payloads together.
_SLICE_BYTES = 2**21
_RECORDS_PER_SORT = 2**20
# Payload kinds, in the order they are read within a bucket: keys of indexed blocks, occurrences
# to look up, and occurrences that the sending task has already identified as duplicates.
_BLOCKS, _PROBES, _REPEATS = range(3)
_RUNS_SCHEMA = "doc_id long, variant int, runs array<struct<start long, end long>>"
_TEXT_KEY = ["doc_id", "variant"]
_RESULT_SCHEMA = "text string, n_words long, n_removed long, repeats array<struct<start long, end long>>"


def remove_repeats(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, both within and across documents, and all are detected on the
    original input. Words are compared without normalisation, using hashes of at least 64 bits.

    Returns every row with its rewritten ``text``, the original ``n_words``, ``n_removed``, and the
    maximal ``repeats`` as end-exclusive ranges of word indices. A word is removed together with its
    trailing whitespace. Existing columns with these names are replaced; others pass through. A null
    text stays null and has no words; long texts are not truncated. Duplicate rows count as copies
    of each other. Rows with a null ``doc_id`` are excluded from matching and keep their text.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    # ``variant`` distinguishes different texts that share an id.
    key_columns = [
        col("doc_id").cast("long").alias("doc_id"),
        F.hash("text").alias("variant"),
    ]
    texts_df = documents.select(*key_columns, "text").filter("doc_id IS NOT NULL")
    (n_bytes,) = texts_df.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
    n_buckets = max(
        n_bytes // BUCKET_BYTES, texts_df.sparkSession.sparkContext.defaultParallelism
    )
    block_size = (window + 1) // 2

    with ScratchSpace(documents.sparkSession) as scratch:
        probes_df = texts_df.mapInArrow(
            lambda batches: _build_anchor_payloads(batches, block_size, n_buckets),
            PAYLOAD_SCHEMA,
        )
        hits_df = scratch.table(
            _find_repeated_runs(probes_df, n_buckets, indexed=True).drop("variant")
        )
        extensions_df = texts_df.join(hits_df, "doc_id").mapInArrow(
            lambda batches: _build_extension_payloads(
                batches, block_size, window, n_buckets
            ),
            PAYLOAD_SCHEMA,
        )
        confirmed_df = checkpoint(
            _find_repeated_runs(extensions_df, n_buckets, indexed=False)
        )

    @arrow_udf(_RESULT_SCHEMA)
    def remove_spans_udf(texts: pa.Array, runs: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts, "runs": runs})
        return pa.concat_arrays(
            [_remove_repeated_spans(chunk, window) for chunk in slice_batches([batch])]
        )

    df = documents.select(struct("*").alias("row"), *key_columns)
    df = df.join(confirmed_df, _TEXT_KEY, "left")
    df = df.select("row", remove_spans_udf("row.text", "runs").alias("new"))
    row = col("row")
    for name in df.schema["new"].dataType.names:
        row = row.withField(name, col("new")[name])
    return df.select(row.alias("row")).select("row.*")


def _build_anchor_payloads(
    batches: Iterable[pa.RecordBatch], block_size: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield index payloads for aligned blocks and probes for every span of ``block_size`` words.

    A false positive only costs an extra extension, so a 32-bit key within each bucket is enough,
    and texts that share an id need not be distinguished.
    """
    for batch in slice_batches(batches, size=_SLICE_BYTES):
        words = Words(batch["text"])
        text_indices, starts = words.windows(block_size)
        hashes = span_hashes(words.hashes(), starts, starts + block_size)
        bucket = (hashes >> 32) % n_buckets
        keys = (hashes & 0xFFFFFFFF).view(np.int64)
        positions = starts - words.offsets[text_indices]
        is_aligned = positions % block_size == 0
        yield encode_payloads(
            _BLOCKS, bucket[is_aligned], keys[None, is_aligned], n_buckets
        )
        records = np.stack(
            (
                keys,
                batch["doc_id"].to_numpy()[text_indices],
                np.zeros_like(text_indices),
                positions,
            )
        )
        yield from _build_occurrence_payloads(hashes, bucket, records, n_buckets)


def _build_extension_payloads(
    batches: Iterable[pa.RecordBatch], block_size: int, window: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash every window that contains a hit, with one hash for its bucket and one for its key."""
    for batch in slice_batches(batches, size=_SLICE_BYTES):
        words = Words(batch["text"])
        is_candidate = _coverage_mask(words, batch["runs"], before=window - block_size)
        text_indices, starts = words.windows(window)
        text_indices, starts = (
            text_indices[is_candidate[starts]],
            starts[is_candidate[starts]],
        )
        hashes = words.hashes()
        keys = span_hashes(hashes, starts, starts + window)
        bucket = span_hashes(hashes, starts, starts + window, SECOND_BASE) % n_buckets
        locations = (
            *(batch[name].to_numpy()[text_indices] for name in _TEXT_KEY),
            starts - words.offsets[text_indices],
        )
        records = np.stack((keys.view(np.int64), *locations))
        yield from _build_occurrence_payloads(keys, bucket, records, n_buckets)


def _build_occurrence_payloads(
    hashes: np.ndarray, bucket: np.ndarray, records: np.ndarray, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Route the first two occurrences of each hash to that hash's bucket.

    Later occurrences are known duplicates and go to their document's bucket instead, so frequent
    passages do not cause skew. A record is a key and its location: document id, variant and word
    position.
    """
    order = np.argsort(hashes, kind="stable")
    sorted_hashes = hashes[order]
    is_excess = np.zeros(len(hashes), bool)
    is_excess[order[2:]] = sorted_hashes[2:] == sorted_hashes[:-2]
    yield encode_payloads(
        _PROBES, bucket[~is_excess], records.compress(~is_excess, axis=1), n_buckets
    )
    yield _route_to_document_buckets(records[1:].compress(is_excess, axis=1), n_buckets)


def _route_to_document_buckets(locations: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Encode repeated occurrences as payloads bucketed by document id."""
    records = np.vstack((np.zeros_like(locations[0]), locations))
    return encode_payloads(
        _REPEATS, mix64(records[1].view(np.uint64)) % n_buckets, records, n_buckets
    )


def _find_repeated_runs(
    payloads_df: DataFrame, n_buckets: int, indexed: bool
) -> DataFrame:
    """Return each text's ``runs`` of positions whose key occurs at least twice.

    If ``indexed`` is set, the key must also match an indexed block.
    """

    def match_occurrences(batches):
        for _, payloads in groupby(decode_payloads(batches), key=itemgetter(0)):
            yield from (
                _route_to_document_buckets(locations, n_buckets)
                for locations in _find_repeated_occurrences(payloads, indexed)
            )

    def merge_occurrences(batches):
        for _, payloads in groupby(decode_payloads(batches), key=itemgetter(0)):
            yield _merge_into_runs(records[1:] for *_, records in payloads)

    matches_df = shuffle_payloads(payloads_df, n_buckets).mapInArrow(
        match_occurrences, PAYLOAD_SCHEMA
    )
    return shuffle_payloads(matches_df, n_buckets).mapInArrow(
        merge_occurrences, _RUNS_SCHEMA
    )


def _find_repeated_occurrences(
    payloads: Iterable[tuple], indexed: bool
) -> Iterator[np.ndarray]:
    """Yield the locations of one bucket's repeated occurrences, as arrays of shape ``(3, n)``.

    Occurrences are matched in chunks, and only one per key is carried over to the next chunk.
    """
    index = np.empty(0, np.int64)
    buffer = []
    n_pending = 0
    for _, kind, records in payloads:
        if kind == _BLOCKS:
            index = np.sort(np.concatenate((index, records[0])))
            index = index[run_starts(index)]
        elif kind == _REPEATS:
            yield records[1:]
        else:
            buffer.append(
                records[:, _is_in_index(records[0], index)] if indexed else records
            )
            n_pending += buffer[-1].shape[1]
        if n_pending >= _RECORDS_PER_SORT:
            repeats, distinct_records = _find_duplicate_keys(buffer)
            buffer, n_pending = [distinct_records], 0
            yield repeats
    if n_pending:
        yield _find_duplicate_keys(buffer)[0]


def _is_in_index(keys: np.ndarray, index: np.ndarray) -> np.ndarray:
    return pc.is_in(keys, pa.array(index)).to_numpy(zero_copy_only=False)


def _find_duplicate_keys(chunks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the locations of all records with a duplicate key, and one record per key."""
    records = np.concatenate(chunks, axis=1)
    records = records[:, np.argsort(records[0])]
    is_first = run_starts(records[0])
    is_unique = is_first & np.append(is_first[1:], True)
    return records[1:, ~is_unique], records[:, is_first]


def _merge_into_runs(chunks: Iterable[np.ndarray]) -> pa.RecordBatch:
    """Merge a bucket's locations into runs of consecutive positions per text."""
    locations = np.empty((3, 0), np.int64)
    for chunk in chunks:
        locations = np.hstack((locations, chunk))
        locations = locations[:, np.lexsort(locations[::-1])]
        locations = locations[:, run_starts(*locations)]
    doc_ids, variants, positions = locations
    bounds = run_bounds(doc_ids, variants, positions - np.arange(len(positions)))
    runs = _spans(positions[bounds[:-1]], positions[bounds[1:] - 1] + 1)
    text_bounds = run_bounds(doc_ids, variants)
    return pa.record_batch(
        {
            "doc_id": doc_ids[text_bounds[:-1]],
            "variant": variants[text_bounds[:-1]].astype(np.int32),
            "runs": list_array(runs, np.searchsorted(bounds, text_bounds)),
        }
    )


def _spans(starts: np.ndarray, ends: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays([starts, ends], ["start", "end"])


def _coverage_mask(
    words: Words, runs: pa.Array, before: int = 0, after: int = 0
) -> np.ndarray:
    """Return a mask of the words in each text's runs, padded by ``before`` and ``after`` words."""
    text_indices = parent_indices(runs.value_lengths().fill_null(0).to_numpy())
    spans = runs.flatten()
    deltas = np.zeros(len(words.starts) + 1, np.int64)
    for field, shift, delta in (("start", -before, 1), ("end", after, -1)):
        positions = np.clip(
            spans.field(field).to_numpy() + shift, 0, words.counts[text_indices]
        )
        np.add.at(deltas, words.offsets[text_indices] + positions, delta)
    return np.cumsum(deltas[:-1]) > 0


def _remove_repeated_spans(batch: pa.RecordBatch, window: int) -> pa.StructArray:
    """Merge the windows that start in ``runs`` into maximal repeats and remove them from the text."""
    words = Words(batch["text"])
    is_removed = _coverage_mask(words, batch["runs"], after=window - 1)
    word_to_text = parent_indices(words.counts)
    bounds = run_bounds(is_removed, word_to_text)
    starts, ends = (edge[is_removed[bounds[:-1]]] for edge in (bounds[:-1], bounds[1:]))
    text_indices = word_to_text[starts]

    terminators = words.text_offsets[1:] - 1
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], terminators[text_indices]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[terminators] = False
    keep_mask[concat_ranges(byte_starts, byte_ends - byte_starts)] = False
    sizes = np.add.reduceat(keep_mask, words.text_offsets[:-1], dtype=np.int64)
    cleaned_texts = (
        binary_array(words.data[keep_mask], sizes_to_offsets(sizes))
        .cast(pa.binary())
        .view(pa.string())
    )

    repeats = _spans(
        starts - words.offsets[text_indices], ends - words.offsets[text_indices]
    )
    fields = {
        "text": pc.if_else(batch["text"].is_valid(), cleaned_texts, None),
        "n_words": words.counts,
        "n_removed": np.bincount(word_to_text[is_removed], minlength=len(batch)),
        "repeats": list_array(
            repeats, np.searchsorted(text_indices, np.arange(len(batch) + 1))
        ),
    }
    return pa.record_batch(fields).to_struct_array()
