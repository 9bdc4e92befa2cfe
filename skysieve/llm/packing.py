"""Pack tokenized documents into fixed-length training sequences with little padding.

Each document first fills as many full sequences as possible. Its remaining tokens (the tail) are
bin-packed with the tails of a random group of other documents using multiway differencing.
"""

import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain, count, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    make_valid_utf8,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer, models, pre_tokenizers

from skysieve.llm.differencing import pack_windows
from skysieve.llm.fragments import (
    SLICE_BYTES,
    encode_texts,
    starts_at_safe_boundary,
    create_worker_cache,
)
from skysieve.llm.texts import list_array, sizes_to_offsets, slice_batches

# Target number of documents whose tails are packed together.
DOCUMENTS_PER_GROUP = 512
_FRAGMENTS_PER_CALL = 200
_PIECES_PER_BATCH = 1024
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long,"
    " offset long, ids array<int>"
)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    sequence_length: int = 1024,
    end_id: int = 0,
    longest_tail: int | None = None,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its position in a sequence.

    Each text is encoded with the given ``tokenizers`` file and terminated with ``end_id``. Special
    token strings are treated as ordinary text. A piece holds ``length`` token ``ids`` beginning at
    ``start`` in a document of ``doc_tokens`` tokens, and is placed at ``offset`` in the sequence
    ``sequence_id``. Sequence ids are unique but not consecutive, and do not depend on input
    partitioning. ``ids_crc32`` is the checksum of the token ids as little-endian 32-bit integers,
    which a data loader can use to verify the piece.

    Tails are split into pieces of at most ``longest_tail`` tokens, by default half a sequence.
    Setting it to ``sequence_length`` avoids splitting documents that fit in one sequence, but
    raises padding from under one percent to a few percent.

    Null and empty texts produce only ``end_id``. Every row is packed, including those with null or
    duplicate ids. Other columns are ignored.
    """
    longest_tail = longest_tail or (sequence_length + 1) // 2
    if not 1 <= longest_tail <= sequence_length:
        raise ValueError("need 1 <= longest_tail <= sequence_length")
    spark = documents.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    worker_cache = create_worker_cache(spark)

    def pack_partition(batches):
        # A tokenizer's native caches outlive it, so build only one per worker.
        if not worker_cache.value:
            worker_cache.value["encoder"] = _build_text_encoder(tokenizer_json.value)
        tokenized = _tokenize_documents(batches, worker_cache.value["encoder"], end_id)
        for group_id, group_docs in groupby(
            tokenized, key=lambda document: document[0]
        ):
            sequences = _pack_sequences(group_docs, sequence_length, longest_tail)
            pieces = chain.from_iterable(
                map(_iter_piece_rows, count(group_id << 32), sequences)
            )
            yield from map(_build_piece_batch, batched(pieces, _PIECES_PER_BATCH))

    n_groups = documents.count() // DOCUMENTS_PER_GROUP + 1
    grouped_docs = documents.select(
        pmod(xxhash64("doc_id", "text"), lit(n_groups)).alias("group"),
        col("doc_id").cast("long"),
        make_valid_utf8("text").alias("text"),
    )
    sorted_docs = grouped_docs.repartition("group").sortWithinPartitions(
        "group", "doc_id", "text"
    )
    return sorted_docs.mapInArrow(pack_partition, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Return padded ``ids`` and ``piece_lengths`` (for attention masks) per ``sequence_id``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = flatten("pieces.ids")
    padding = array_repeat(lit(padding_id), sequence_length - size(ids))
    return sequences.select(
        "sequence_id",
        concat(ids, padding).alias("ids"),
        col("pieces.length").alias("piece_lengths"),
    )


def _build_text_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.ListArray]:
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragment_cache = {}
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True

    def encode_batch(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    if not _is_plain_byte_level(tokenizer):
        return lambda texts: pa.array(
            encode_batch(texts.fill_null("").to_pylist()), pa.list_(pa.int32())
        )

    # Byte-level vocabularies use one character per byte, so token lengths give fragment boundaries.
    token_byte_lengths = np.zeros(tokenizer.get_vocab_size(), np.int64)
    vocabulary = tokenizer.get_vocab()
    token_byte_lengths[[*vocabulary.values()]] = [*map(len, vocabulary)]

    def encode_fragments(fragments):
        can_concat = np.array(
            [starts_at_safe_boundary(fragment) for fragment in fragments]
        )
        can_concat[::_FRAGMENTS_PER_CALL] = False
        chunk_bounds = pairwise([*np.flatnonzero(~can_concat), len(fragments)])
        encoded = encode_batch(
            [b"".join(fragments[start:end]).decode() for start, end in chunk_bounds]
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        byte_offsets = sizes_to_offsets([*map(len, fragments)])
        return ids, np.searchsorted(
            sizes_to_offsets(token_byte_lengths[ids]), byte_offsets
        )

    return lambda texts: encode_texts(texts, encode_fragments, fragment_cache)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Check that the tokenizer just encodes each ``fragments.SPLIT_PATTERN`` match independently."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(tokenizer.model, models.BPE)
        and not (
            tokenizer.model.continuing_subword_prefix
            or tokenizer.model.end_of_word_suffix
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _tokenize_documents(
    batches: Iterable[pa.RecordBatch],
    encode: Callable[[pa.Array], pa.ListArray],
    end_id: int,
) -> Iterator[tuple[int, int | None, np.ndarray]]:
    """Yield (group_id, doc_id, token ids) for each document, with ``end_id`` appended."""
    end_token = np.array([end_id], np.int32)
    for batch in slice_batches(batches, size=SLICE_BYTES):
        encoded = encode(batch["text"])
        ids = encoded.values.to_numpy()
        bounds = pairwise(encoded.offsets.to_pylist())
        doc_keys = zip(batch["group"].to_pylist(), batch["doc_id"].to_pylist())
        for (group_id, doc_id), (start, stop) in zip(doc_keys, bounds):
            yield group_id, doc_id, np.concatenate((ids[start:stop], end_token))


def _pack_sequences(
    documents: Iterable[tuple], sequence_length: int, longest_tail: int
) -> Iterator[list[tuple]]:
    """Pack one group of documents into sequences, each a list of (doc_id, start, doc_tokens, ids)."""
    tails = []
    for n_docs, (_, doc_id, ids) in enumerate(documents, 1):
        tail_start = len(ids) - len(ids) % sequence_length
        for start in range(0, tail_start, sequence_length):
            yield [(doc_id, start, len(ids), ids[start : start + sequence_length])]
        for start in range(tail_start, len(ids), longest_tail):
            tails.append(
                (doc_id, start, len(ids), ids[start : start + longest_tail].copy())
            )
        # Flush the tails of an oversized group. Only duplicate rows can cause this much skew.
        if n_docs % (4 * DOCUMENTS_PER_GROUP) == 0:
            yield from _pack_tails(tails, sequence_length)
            tails = []
    yield from _pack_tails(tails, sequence_length)


def _pack_tails(tails: list[tuple], sequence_length: int) -> list[list[tuple]]:
    windows = pack_windows([len(tail[-1]) for tail in tails], sequence_length)
    return [[tails[index] for index in sorted(window)] for window in windows]


def _iter_piece_rows(sequence_id: int, pieces: list[tuple]) -> Iterator[tuple]:
    offset = 0
    for doc_id, start, doc_tokens, ids in pieces:
        checksum = zlib.crc32(ids.astype("<u4"))
        yield doc_id, start, len(ids), checksum, doc_tokens, sequence_id, offset, ids
        offset += len(ids)


def _build_piece_batch(pieces: Iterable[tuple]) -> pa.RecordBatch:
    *scalar_columns, ids = zip(*pieces)
    columns = [pa.array(values, pa.int64()) for values in scalar_columns]
    columns.append(list_array(np.concatenate(ids), sizes_to_offsets([*map(len, ids)])))
    return pa.record_batch(
        columns, [field.split()[0] for field in _PIECE_SCHEMA.split(",")]
    )
